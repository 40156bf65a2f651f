"""Jobs that train and save direction models, then evaluate them on later, held-out dates."""

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit

from barflow.columns import BAR_KEY
from barflow.functions.scores import is_predicted_up, is_correct, log_loss, share
from barflow.models import direction, per_symbol
from barflow.models.linear import LinearModel, fit_logistic
from barflow.operators.folds import Fold, is_settled_before
from barflow.sources.workspace import cached, materialize
from barflow.sources.writers import write_table
from barflow.spec import DEFAULT_SPEC, FeatureSpec

LOGISTIC_MODEL = "logistic_model"
BOOSTED_MODEL = "boosted_model"
SYMBOL_MODELS_TABLE = "symbol_models"
SKIPPED_TABLE = "untrained_symbols"
BACKTEST_TABLE = "backtest_predictions"
FOLD_METRICS_TABLE = "backtest_metrics"

log = logging.getLogger(__name__)


def train_logistic(
    labeled: DataFrame,
    output_dir: str,
    split_date: dt.date,
    spec: FeatureSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Fit logistic regression on data before ``split_date``, save, reload and score the rest."""
    train_df, test_df = direction.split_train_test(
        materialize(direction.build_examples(labeled, spec)), split_date
    )
    with cached(train_df.select(*spec.names, "target")) as cached_train_df:
        model = fit_logistic(cached_train_df, spec.names, col("target"))
    if model is None:
        return _empty_predictions(test_df)
    spark = labeled.sparkSession
    path = f"{output_dir}/{LOGISTIC_MODEL}"
    model.save(spark, path)
    probability = LinearModel.load(spark, path).probability()
    return test_df.select(*BAR_KEY, "target", probability.alias("probability"))


def train_boosted(
    labeled: DataFrame,
    output_dir: str,
    split_date: dt.date,
    spec: FeatureSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Fit boosted trees on data before ``split_date``, save, reload and score the rest."""
    train_df, test_df = direction.split_train_test(
        materialize(direction.build_examples(labeled, spec)), split_date
    )
    model = direction.fit_gbt(train_df, spec.names)
    if model is None:
        scored = _empty_predictions(test_df)
    else:
        path = f"{output_dir}/{BOOSTED_MODEL}"
        model.write().overwrite().save(path)
        scored = direction.score_gbt(PipelineModel.load(path), test_df)
    predicted_class = is_predicted_up().cast("int").alias("predicted_class")
    return scored.select(*BAR_KEY, "target", "probability", predicted_class)


def train_per_symbol(
    labeled: DataFrame,
    output_dir: str,
    split_date: dt.date,
    spec: FeatureSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Fit and save one model per symbol on data before ``split_date``, and score the rest.

    Symbols with insufficient training data are written to a separate table.
    """
    examples = direction.build_examples(labeled, spec)
    flagged = materialize(
        per_symbol.mark_training_rows(examples, is_settled_before(split_date))
    )
    write_table(
        per_symbol.find_untrainable_symbols(labeled, flagged),
        f"{output_dir}/{SKIPPED_TABLE}",
    )
    models = write_table(
        per_symbol.fit_per_symbol(flagged, spec), f"{output_dir}/{SYMBOL_MODELS_TABLE}"
    )
    scored = per_symbol.score_per_symbol(
        flagged.filter(col("date") >= split_date), models, spec.names
    )
    return scored.select(*BAR_KEY, "train_rows", "target", "probability")


def backtest(
    labeled: DataFrame,
    output_dir: str,
    folds: Sequence[Fold],
    spec: FeatureSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Write walk-forward predictions and per-fold metrics, and return the predictions."""
    predictions = write_table(
        direction.walk_forward_predictions(labeled, folds, spec),
        f"{output_dir}/{BACKTEST_TABLE}",
    )
    metrics = predictions.groupBy("fold_start", "train_rows").agg(
        count("*").alias("test_rows"),
        share(is_correct()).alias("accuracy"),
        avg(log_loss(col("probability"))).alias("log_loss"),
    )
    write_table(metrics, f"{output_dir}/{FOLD_METRICS_TABLE}")
    return predictions


def _empty_predictions(test_df: DataFrame) -> DataFrame:
    log.warning("trained no model: the training rows do not have both classes")
    null_probability = lit(None).cast("double").alias("probability")
    return test_df.filter("false").select(*BAR_KEY, "target", null_probability)
