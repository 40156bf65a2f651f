"""Queries that decide when a model is retrained or replaced."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barflow.jobs import governance
from barflow.jobs.lifecycle import Lifecycle
from barflow.operators import contests, gates
from barflow.operators.conform import get_tracked_symbols
from barflow.operators.predictions import join_predictions_to_labels
from barflow.plans.defaults import AS_OF, LIFECYCLE_START
from barflow.sources.readers import load, load_all
from barflow.sources.schemas import (
    INSTRUMENTS,
    LABELED_BARS,
    MODELS,
    PREDICTIONS,
    PROVIDER_BARS,
)
from barflow.sources.workspace import resolve_output_folder


def retraining_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a retraining decision per model and symbol, based on accuracy loss and drift."""
    predictions_df, labeled_df = load_all(spark, data_dir, PREDICTIONS, LABELED_BARS)
    return governance.publish_retraining_gate(
        predictions_df, labeled_df, resolve_output_folder(spark, output_dir)
    )


def gated_retraining(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain for symbols where the champion fails the gate, keeping models that outperform it."""
    tables = load_all(spark, data_dir, PREDICTIONS, LABELED_BARS, MODELS)
    return governance.retrain_failing_symbols(
        *tables, resolve_output_folder(spark, output_dir)
    )


def degradation_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alarm each time a model's cumulative error score for a symbol hits the threshold."""
    return gates.detect_degradation(_load_scored_predictions(spark, data_dir))


def champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each challenger with the champion on the rows that both predicted."""
    return contests.compare_models(
        _load_scored_predictions(spark, data_dir), load(spark, data_dir, MODELS)
    )


def model_promotion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Promote the best eligible challenger and write the updated model stages."""
    tables = load_all(spark, data_dir, PREDICTIONS, LABELED_BARS, MODELS)
    return governance.promote_best_challenger(
        *tables, resolve_output_folder(spark, output_dir)
    )


def champion_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model that would have been champion for each symbol and month."""
    return contests.replay_champion_history(_load_scored_predictions(spark, data_dir))


def model_lifecycle_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: dt.date = LIFECYCLE_START,
    end: dt.date = AS_OF,
) -> DataFrame:
    """Generate and evaluate predictions daily over ``[start, end)``, reviewing models every four weeks.

    Returns one row per day. History before ``start`` is loaded and used for training.
    """
    deliveries_df, instruments_df, models_df = load_all(
        spark, data_dir, PROVIDER_BARS, INSTRUMENTS, MODELS
    )
    lifecycle = Lifecycle(spark, resolve_output_folder(spark, output_dir))
    return lifecycle.run(
        start, end, deliveries_df, get_tracked_symbols(instruments_df), models_df
    )


def _load_scored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_predictions_to_labels(
        *load_all(spark, data_dir, PREDICTIONS, LABELED_BARS)
    )
