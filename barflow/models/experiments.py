"""Compare feature sets using the same model, walk-forward folds and rows.

Features are computed once for all sets, and all models are trained in the same few passes over
the data. Sets with identical features reuse the same models.
"""

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from statistics import fmean

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    bit_xor,
    coalesce,
    col,
    count_if,
    forall,
    inline,
    isnotnull,
    struct,
    when,
    xxhash64,
)

from barflow.columns import BAR_KEY, LABELED_VALUES
from barflow.functions.bars import in_date_range
from barflow.functions.numeric import all_not_null, nested_literal
from barflow.functions.scores import is_correct, log_loss, share, sigmoid
from barflow.models.linear import DEFAULT_PENALTY, LinearModel, fit_logistic_sets
from barflow.operators.cleaning import dedupe_dates
from barflow.operators.feature_configs import add_feature_values
from barflow.operators.folds import Fold, add_next_date, is_known_before
from barflow.sources.workspace import materialize
from barflow.spec import Feature

_SCORERS_SCHEMA = (
    "array<struct<number int, intercept double, terms array<struct<{}>>>>".format(
        "slot int, mean double, slope double"
    )
)


@dataclass(frozen=True)
class Trial:
    """The result of training one feature set on the data before a fold and testing on that fold.

    ``data_digest`` is a checksum of the fold's training and test rows.
    """

    experiment: str
    fold: Fold
    model: LinearModel
    train_start: dt.date
    train_end: dt.date
    test_rows: int
    data_digest: int
    log_loss: float
    accuracy: float


def run_trials(
    labeled_df: DataFrame,
    feature_sets: Mapping[str, Sequence[Feature]],
    folds: Sequence[Fold],
) -> list[Trial]:
    """Evaluate every feature set on every fold that has test rows and both training classes.

    Only rows that are complete for all sets are used, so no set benefits from skipping hard days.
    """
    feature_indices = {
        f: i for i, f in enumerate(dict.fromkeys(chain(*feature_sets.values())))
    }
    complete_df = _select_complete_rows(labeled_df, list(feature_indices))
    fold_stats = {
        fold: row
        for fold, row in _compute_fold_stats(complete_df, folds).items()
        if row.test_rows
    }
    if not fold_stats:
        return []
    indices_by_set = {
        tuple(fs): {f.name: feature_indices[f] for f in fs}
        for fs in feature_sets.values()
    }
    train_filters = {fold: is_known_before(fold.start) for fold in fold_stats}
    values, label = col("values"), col("target")
    fitted = fit_logistic_sets(
        complete_df, values, indices_by_set, label, train_filters, [DEFAULT_PENALTY]
    )
    models = {(features, fold): model for (features, fold, _), model in fitted.items()}
    metrics = _evaluate_models(complete_df, models, feature_indices)
    return [
        Trial(name, fold, models[key], *fold_stats[fold], *metrics[key])
        for name, features in feature_sets.items()
        for fold in fold_stats
        if (key := (tuple(features), fold)) in models
    ]


def mean_loss_by_experiment(trials: Sequence[Trial]) -> dict[str, float]:
    """Return each experiment's mean log loss across folds, sorted by ascending loss, then name."""
    losses: dict[str, list[float]] = {}
    for trial in trials:
        losses.setdefault(trial.experiment, []).append(trial.log_loss)
    return {
        name: mean
        for mean, name in sorted((fmean(ls), name) for name, ls in losses.items())
    }


def _select_complete_rows(
    labeled_df: DataFrame, features: Sequence[Feature]
) -> DataFrame:
    features_df = add_feature_values(add_next_date(dedupe_dates(labeled_df)), features)
    valid_df = features_df.filter(
        all_not_null(LABELED_VALUES) & col("target").isin(0, 1)
    )
    materialized_df = materialize(
        valid_df.select(*BAR_KEY, "next_date", "stored_at", "target", "values")
    )
    # Filter after the checkpoint, or the optimizer spends minutes inlining every feature expression.
    return materialized_df.filter(forall("values", isnotnull))


def _compute_fold_stats(df: DataFrame, folds: Sequence[Fold]) -> dict[Fold, Row]:
    def build_stats_struct(fold: Fold) -> Column:
        is_train = is_known_before(fold.start)
        is_test = in_date_range(*fold)
        return struct(
            F.min(when(is_train, col("date"))),
            F.max(when(is_train, col("date"))),
            count_if(is_test).alias("test_rows"),
            bit_xor(when(is_train | is_test, col("digest"))),
        )

    hashed_df = df.withColumn("digest", xxhash64(*BAR_KEY, "target", "values"))
    return dict(
        zip(folds, hashed_df.agg(*map(build_stats_struct, folds)).first(), strict=True)
    )


def _evaluate_models(
    df: DataFrame,
    models: Mapping[tuple, LinearModel],
    feature_indices: Mapping[Feature, int],
) -> dict[tuple, list[float]]:
    """Compute the log loss and accuracy of every model on its test fold in a single pass."""
    scorers_by_fold: dict[Fold, list[dict]] = {}
    for model_index, ((features, fold), model) in enumerate(models.items()):
        params = zip(features, model.means, model.weights * model.scales, strict=True)
        terms = [
            {"slot": feature_indices[f], "mean": mean, "slope": slope}
            for f, mean, slope in params
        ]
        scorer = {"number": model_index, "intercept": model.intercept, "terms": terms}
        scorers_by_fold.setdefault(fold, []).append(scorer)
    if not scorers_by_fold:
        return {}

    def add_term(score: Column, term: Column) -> Column:
        return score + (col("values")[term["slot"]] - term["mean"]) * term["slope"]

    fold_cases = (
        when(in_date_range(*fold), nested_literal(scorers, _SCORERS_SCHEMA))
        for fold, scorers in scorers_by_fold.items()
    )
    test_df = df.select("target", "values", inline(coalesce(*fold_cases)))
    test_df = test_df.withColumn(
        "probability", aggregate("terms", "intercept", add_term, sigmoid)
    )
    metrics_df = test_df.groupBy("number").agg(
        avg(log_loss(col("probability"))), share(is_correct())
    )
    model_keys = list(models)
    return {
        model_keys[model_index]: metrics
        for model_index, *metrics in metrics_df.collect()
    }
