"""Queries that generate predictions, join them to labels and evaluate model performance."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barflow.jobs import serving
from barflow.models.recalibration import fit_recalibration
from barflow.operators import evaluation
from barflow.operators.conform import get_tracked_symbols
from barflow.operators.predictions import log_health, join_predictions_to_labels
from barflow.plans.defaults import AS_OF
from barflow.sources.readers import load, load_all
from barflow.sources.schemas import (
    INSTRUMENTS,
    LABELED_BARS,
    MODELS,
    PREDICTIONS,
    PROVIDER_BARS,
)
from barflow.sources.workspace import resolve_output_folder


def daily_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: dt.date = AS_OF,
) -> DataFrame:
    """Score each symbol's latest bar with the champion and challengers, and log the predictions."""
    raw_bars_df, models_df = load_all(spark, data_dir, PROVIDER_BARS, MODELS)
    return serving.score_latest(
        raw_bars_df, models_df, resolve_output_folder(spark, output_dir), as_of
    )


def prediction_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: dt.date = AS_OF,
) -> DataFrame:
    """Replay each serving model's daily predictions on point-in-time data and write the results."""
    raw_bars_df, models_df, instruments_df = load_all(
        spark, data_dir, PROVIDER_BARS, MODELS, INSTRUMENTS
    )
    output_dir = resolve_output_folder(spark, output_dir)
    tracked_symbols = get_tracked_symbols(instruments_df)
    return serving.replay_predictions(
        raw_bars_df, models_df, output_dir, as_of, tracked_symbols
    )


def serving_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: dt.date = AS_OF,
) -> DataFrame:
    """Publish each symbol's latest champion prediction, recent accuracy and health status."""
    tables = load_all(spark, data_dir, PREDICTIONS, LABELED_BARS, MODELS, INSTRUMENTS)
    return serving.publish_snapshot(
        *tables, resolve_output_folder(spark, output_dir), as_of
    )


def prediction_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: dt.date = AS_OF,
) -> DataFrame:
    """Record the outcome of each prediction whose label is available; leave the rest pending."""
    predictions_df, labeled_df = load_all(spark, data_dir, PREDICTIONS, LABELED_BARS)
    return serving.settle_predictions(
        predictions_df, labeled_df, resolve_output_folder(spark, output_dir), as_of
    )


def prediction_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, invalid, late and missing predictions per model and day."""
    return log_health(*load_all(spark, data_dir, PREDICTIONS, LABELED_BARS))


def model_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each model's monthly confusion matrix counts and evaluation metrics."""
    predictions_df, labeled_df = load_all(spark, data_dir, PREDICTIONS, LABELED_BARS)
    return serving.publish_scorecard(
        predictions_df, labeled_df, resolve_output_folder(spark, output_dir)
    )


def rolling_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling metrics over the last 20 predictions per model and symbol."""
    return evaluation.rolling_metrics(_load_scored_predictions(spark, data_dir))


def model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC and average precision."""
    return evaluation.ranking_metrics(_load_scored_predictions(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision and recall across classification thresholds."""
    return evaluation.threshold_sweep(_load_scored_predictions(spark, data_dir))


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's accuracy to the always-up, always-down and persistence baselines."""
    return evaluation.compare_to_baselines(
        _load_scored_predictions(spark, data_dir, "daily_return")
    )


def accuracy_by_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's metrics by volatility regime (calm, normal, turbulent)."""
    predictions_df, labeled_df = load_all(spark, data_dir, PREDICTIONS, LABELED_BARS)
    scored_df = join_predictions_to_labels(
        predictions_df, evaluation.add_regime(labeled_df), "regime"
    )
    return evaluation.accuracy_by_segment(scored_df, ["regime"])


def sector_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's metrics by sector and quarter, with subtotals."""
    return evaluation.sector_scorecard(
        _load_scored_predictions(spark, data_dir), load(spark, data_dir, INSTRUMENTS)
    )


def weakest_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten symbols with the lowest accuracy for each model."""
    return evaluation.weakest_symbols(_load_scored_predictions(spark, data_dir))


def reliability_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities to the observed rate of price increases."""
    return evaluation.reliability_table(_load_scored_predictions(spark, data_dir))


def accuracy_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each model's accuracy."""
    return evaluation.bootstrap_accuracy_interval(
        _load_scored_predictions(spark, data_dir)
    )


def probability_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's over- or under-confidence and the improvement from recalibration."""
    return fit_recalibration(_load_scored_predictions(spark, data_dir))


def _load_scored_predictions(
    spark: SparkSession, data_dir: str, *carry: str
) -> DataFrame:
    return join_predictions_to_labels(
        *load_all(spark, data_dir, PREDICTIONS, LABELED_BARS), *carry
    )
