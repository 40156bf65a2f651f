"""Queries that read the tables as streams, process all available data and return the result.

Rerunning with the same ``output_dir`` processes only files that have arrived since the last run.
``files_per_batch`` splits a backlog into micro-batches. If ``every`` is set, e.g. ``"1 minute"``,
the query keeps running and polls for new files at that trigger interval. Each incoming file is
validated against its table's declared schema and cast to it.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barflow.jobs.features import publish_drift_baseline
from barflow.plans.defaults import YEAR_START
from barflow.sources.readers import load
from barflow.sources.schemas import (
    LABELED_BARS,
    MONITORED_BARS,
    PREDICTIONS,
    PROVIDER_BARS,
    PROVIDER_FILES,
    TRADES,
    Table,
)
from barflow.sources.workspace import resolve_output_folder
from barflow.streaming import bars, predictions
from barflow.streaming.landing import LandingSource


def stream_daily_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally aggregate the trade feed into daily bars."""
    trade_source = _create_landing_source(spark, data_dir, TRADES, files_per_batch)
    return bars.maintain_daily_bars(
        trade_source, resolve_output_folder(spark, output_dir), every
    )


def stream_file_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest provider files, keeping the latest record for each symbol and date."""
    file_source = _create_landing_source(
        spark, data_dir, PROVIDER_FILES, files_per_batch
    )
    return bars.maintain_downloaded_bars(
        file_source, resolve_output_folder(spark, output_dir), every
    )


def stream_labeled_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally clean and label provider bars."""
    bar_source = _create_landing_source(spark, data_dir, PROVIDER_BARS, files_per_batch)
    return bars.maintain_labeled_bars(
        bar_source, resolve_output_folder(spark, output_dir), every
    )


def stream_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally compute model features from provider bars."""
    bar_source = _create_landing_source(spark, data_dir, PROVIDER_BARS, files_per_batch)
    return bars.maintain_features(
        bar_source, resolve_output_folder(spark, output_dir), every
    )


def stream_feature_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
    baseline_end: dt.date = YEAR_START,
) -> DataFrame:
    """Track each feature's weekly drift from the stored baseline as provider bars arrive."""
    output_dir = resolve_output_folder(spark, output_dir)
    baseline = publish_drift_baseline(
        load(spark, data_dir, LABELED_BARS), output_dir, baseline_end
    )
    bar_source = _create_landing_source(spark, data_dir, PROVIDER_BARS, files_per_batch)
    return bars.monitor_feature_drift(bar_source, baseline, output_dir, every)


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain running counts of data quality issues in the bar feed by fetch date."""
    bar_source = _create_landing_source(
        spark, data_dir, MONITORED_BARS, files_per_batch
    )
    return bars.monitor_feed(
        bar_source, resolve_output_folder(spark, output_dir), every
    )


def stream_prediction_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join predictions to their labels as both arrive."""
    prediction_source = _create_landing_source(
        spark, data_dir, PREDICTIONS, files_per_batch
    )
    label_source = _create_landing_source(
        spark, data_dir, LABELED_BARS, files_per_batch
    )
    return predictions.maintain_outcomes(
        prediction_source, label_source, resolve_output_folder(spark, output_dir), every
    )


def stream_model_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track each model's accuracy over a sliding four-week window from the prediction log."""
    prediction_source = _create_landing_source(
        spark, data_dir, PREDICTIONS, files_per_batch
    )
    labeled_path = LABELED_BARS.path(data_dir)
    output_dir = resolve_output_folder(spark, output_dir)
    return predictions.maintain_model_health(
        prediction_source, labeled_path, output_dir, every
    )


def _create_landing_source(
    spark: SparkSession, data_dir: str, table: Table, files: int | None
) -> LandingSource:
    return LandingSource(spark, table.path(data_dir), table, files)
