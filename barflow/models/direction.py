"""Direction models pooled across all symbols, with walk-forward validation."""

import datetime as dt
from collections.abc import Mapping, Sequence
from statistics import fmean

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    expr,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from barflow.columns import BAR_KEY, SYMBOL
from barflow.functions.bars import in_date_range
from barflow.functions.scores import log_loss, sigmoid
from barflow.models.linear import (
    DEFAULT_PENALTY,
    LinearModel,
    fit_logistic,
    fit_logistic_grid,
)
from barflow.operators.evaluation import ranking_metrics
from barflow.operators.features import feature_matrix, select_features
from barflow.operators.folds import (
    Fold,
    add_next_date,
    is_known_before,
    is_settled_before,
)
from barflow.operators.partitions import spread
from barflow.sources.workspace import materialize, create_small_df
from barflow.spec import DEFAULT_SPEC, FeatureSpec

DRIFT_AUC_THRESHOLD = 0.55
PENALTY_EXPONENTS = (-3, -2, -1, 0)

_FOLD_MODEL_SCHEMA = "fold_start date, penalty double, train_rows bigint, intercept double, slopes array<double>"


def build_examples(
    labeled_df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return rows with complete features and a binary target, adding the next such row's date.

    Every training iteration reuses the partitioning set here, so partitions are kept small.
    """
    valid_df = feature_matrix(spread(labeled_df, SYMBOL), spec).filter(
        "target IN (0, 1)"
    )
    return add_next_date(select_features(valid_df, spec, "target"))


def split_train_test(
    examples: DataFrame, split_date: dt.date
) -> tuple[DataFrame, DataFrame]:
    """Split :func:`build_examples` output by date. No training label uses a test-period close."""
    return examples.filter(is_settled_before(split_date)), examples.filter(
        col("date") >= split_date
    )


def fit_gbt(train_df: DataFrame, features: Sequence[str]) -> PipelineModel | None:
    """Fit gradient-boosted trees on ``target``, or return ``None`` unless both classes are present.

    The signal is weak, so the trees are shallow with large leaves. The assembler stage records
    the ordered feature names, and its output is the only feature input to the trees.
    """
    if train_df.select("target").distinct().count() < 2:
        return None
    classifier = GBTClassifier(
        labelCol="target",
        maxIter=12,
        maxDepth=2,
        stepSize=0.2,
        minWeightFractionPerNode=0.05,
        seed=0,
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return Pipeline(stages=[assembler, classifier]).fit(train_df)


def score_gbt(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the GBT model's predicted ``probability`` of a price increase."""
    up_probability = vector_to_array(col("probability"))[1]
    return model.transform(df).select(*df.columns, up_probability.alias("probability"))


def walk_forward_predictions(
    labeled_df: DataFrame, folds: Sequence[Fold], spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Predict each fold with a model trained only on labels stored before the fold starts."""
    features_df = feature_matrix(
        add_next_date(labeled_df), spec, "next_date", "stored_at"
    )
    valid_df = features_df.filter("target IN (0, 1)")
    examples = materialize(
        select_features(valid_df, spec, "target", "next_date", "stored_at")
    )
    train_filters = {fold: is_known_before(fold.start) for fold in folds}
    models = fit_logistic_grid(
        examples, spec.names, col("target"), train_filters, [DEFAULT_PENALTY]
    )
    predictions = _predict_folds(examples, spec.names, models)
    return predictions.select(
        *BAR_KEY, "fold_start", "train_rows", "target", "probability"
    )


def tune_penalty(
    examples: DataFrame,
    features: Sequence[str],
    folds: Sequence[Fold],
    exponents: Sequence[int] = PENALTY_EXPONENTS,
) -> DataFrame:
    """Return the mean test log loss across folds for each penalty ``10**exponent``.

    The lowest is ``chosen``; ties go to the stronger penalty. ``examples`` should be materialized.
    """
    penalties = {exponent: 10.0**exponent for exponent in exponents}
    train_filters = {fold: is_settled_before(fold.start) for fold in folds}
    models = fit_logistic_grid(
        examples, features, col("target"), train_filters, list(penalties.values())
    )
    grouped_predictions = _predict_folds(examples, features, models).groupBy(
        "penalty", "fold_start"
    )
    fold_losses: dict[float, list[float]] = {
        penalty: [] for penalty in penalties.values()
    }
    for penalty, _, loss in grouped_predictions.agg(
        avg(log_loss(col("probability")))
    ).collect():
        fold_losses[penalty].append(loss)

    mean_losses = {
        e: fmean(fold_losses[p]) for e, p in penalties.items() if fold_losses[p]
    }
    best_exponent = min(
        mean_losses,
        key=lambda exponent: (mean_losses[exponent], -exponent),
        default=None,
    )
    return create_small_df(
        examples.sparkSession,
        [
            (e, len(fold_losses[p]), mean_losses.get(e), e == best_exponent)
            for e, p in penalties.items()
        ],
        "penalty_exponent int, folds int, log_loss double, chosen boolean",
    )


def feature_importance(model: LinearModel | None, test_df: DataFrame) -> DataFrame:
    """Rank features by the increase in test log loss when each is held at its training mean."""
    losses = {} if model is None else _compute_ablation_losses(model, test_df)
    baseline_loss = losses.pop(None, None)
    ranking = [
        (feature, baseline_loss, loss, loss - baseline_loss)
        for feature, loss in losses.items()
    ]
    ranking.sort(key=lambda row: (-row[-1], row[0]))
    return create_small_df(
        test_df.sparkSession,
        [(*row, rank) for rank, row in enumerate(ranking, start=1)],
        "feature string, log_loss double, log_loss_without double, importance double, place int",
    )


def drift_by_classifier(
    features_df: DataFrame, features: Sequence[str], split_date: dt.date
) -> DataFrame:
    """Measure multivariate drift by how well a classifier separates the rows at ``split_date``."""
    is_current = (col("date") >= split_date).cast("int")
    examples = materialize(features_df.select(*features, is_current.alias("target")))
    model = fit_logistic(examples, features, col("target"))
    probability = lit(0.5) if model is None else model.probability()
    metrics_df = ranking_metrics(
        examples.withColumns({"model_id": lit(0), "probability": probability})
    )
    return metrics_df.agg(
        zeroifnull(F.sum("down_rows")).alias("baseline_rows"),
        zeroifnull(F.sum("up_rows")).alias("current_rows"),
        F.max("auc").alias("auc"),
        (F.max("auc") > DRIFT_AUC_THRESHOLD).alias("drifted"),
    )


def _predict_folds(
    examples: DataFrame,
    features: Sequence[str],
    models: Mapping[tuple[Fold, float], LinearModel],
) -> DataFrame:
    """Return each row with ``probability``, once per model of the fold containing its date."""
    fold_start = lit(None).cast("date")
    for fold in sorted({fold for fold, _ in models}):
        fold_start = when(in_date_range(*fold), fold.start).otherwise(fold_start)
    model_rows = [
        (fold.start, penalty, model.train_rows, *model.unscaled())
        for (fold, penalty), model in models.items()
    ]
    models_df = create_small_df(examples.sparkSession, model_rows, _FOLD_MODEL_SCHEMA)
    logit_expr = " + ".join(
        ["intercept", *(f"slopes[{i}] * {name}" for i, name in enumerate(features))]
    )
    # The model table has one row per fold and penalty, so it is always small enough to broadcast.
    joined_df = examples.withColumn("fold_start", fold_start).join(
        broadcast(models_df), "fold_start"
    )
    return joined_df.withColumn("probability", sigmoid(expr(logit_expr)))


def _compute_ablation_losses(
    model: LinearModel, df: DataFrame
) -> dict[str | None, float]:
    """Compute the log loss with each feature ablated, in one pass. ``None`` keys the full model."""
    contributions = {None: lit(0.0)} | model.contributions()
    ablated_contribution = posexplode(array(*contributions.values())).alias(
        "index", "part"
    )
    ablations_df = df.withColumn("score", model.score()).select(
        "target", "score", ablated_contribution
    )
    losses_df = ablations_df.groupBy("index").agg(
        avg(log_loss(sigmoid(expr("score - part"))))
    )
    return {list(contributions)[index]: loss for index, loss in losses_df.collect()}
