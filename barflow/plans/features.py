"""Queries that compute, audit and publish model features."""

import datetime as dt
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barflow.columns import BAR_KEY, LABELED_VALUES
from barflow.functions.bars import in_date_range
from barflow.jobs import features as jobs
from barflow.jobs.daily import run_daily, run_on_downloads
from barflow.jobs.release import publish_release, release_changes
from barflow.operators import feature_audit, features, point_in_time, trades
from barflow.operators.causality import hash_sampled_cutoffs
from barflow.operators.cleaning import dedupe_dates
from barflow.operators.conform import get_tracked_symbols
from barflow.plans.defaults import AS_OF, BACKFILL_START, FIRST_LOAD_END
from barflow.sources.readers import load, load_all
from barflow.sources.schemas import (
    FEATURE_CONFIGS,
    INSTRUMENTS,
    LABELED_BARS,
    PROVIDER_BARS,
    PROVIDER_FILES,
    TRADES,
)
from barflow.sources.workspace import resolve_output_folder
from barflow.spec import LONG_HORIZON_SPEC


def daily_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: dt.date = AS_OF,
) -> DataFrame:
    """Refresh, validate and build the feature matrix for the tracked symbols."""
    tracked_symbols = get_tracked_symbols(load(spark, data_dir, INSTRUMENTS))
    source_path = PROVIDER_BARS.path(data_dir)
    return run_daily(
        spark,
        source_path,
        resolve_output_folder(spark, output_dir),
        tracked_symbols,
        as_of,
    )


def dataset_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: dt.date = AS_OF,
    since: dt.date = FIRST_LOAD_END,
) -> DataFrame:
    """Publish daily run releases for ``since`` and ``as_of``, and diff their training data."""
    tracked_symbols = get_tracked_symbols(load(spark, data_dir, INSTRUMENTS))
    output_dir = resolve_output_folder(spark, output_dir)
    for release_date in (since, as_of):
        publish_release(
            spark,
            PROVIDER_BARS.path(data_dir),
            output_dir,
            tracked_symbols,
            release_date,
        )
    return release_changes(spark, output_dir, as_of, since)


def files_to_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: dt.date = AS_OF,
) -> DataFrame:
    """Parse, clean, label and validate the downloads, and build their feature matrix."""
    downloads_df = load(spark, data_dir, PROVIDER_FILES)
    return run_on_downloads(
        downloads_df, resolve_output_folder(spark, output_dir), as_of
    )


def feature_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the feature matrix from the labeled table."""
    source_path = LABELED_BARS.path(data_dir)
    return jobs.refresh_features(
        spark, source_path, resolve_output_folder(spark, output_dir)
    )


def trades_to_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write a feature matrix directly from raw trades."""
    return jobs.features_from_trades(
        spark, TRADES.path(data_dir), resolve_output_folder(spark, output_dir)
    )


def feature_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: dt.date = BACKFILL_START,
    end: dt.date = AS_OF,
    first_load_end: dt.date = FIRST_LOAD_END,
) -> DataFrame:
    """Write model inputs for the initial load, then backfill a date range from the full table."""
    labeled_df = load(spark, data_dir, LABELED_BARS)
    output_dir = resolve_output_folder(spark, output_dir)
    jobs.write_model_inputs(
        labeled_df.filter(col("stored_at") < first_load_end), output_dir
    )
    inputs_df = jobs.backfill_model_inputs(labeled_df, output_dir, start, end)
    return inputs_df.withColumn("rebuilt", in_date_range(start, end))


def latest_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: dt.date = AS_OF,
) -> DataFrame:
    """Write the model inputs for each symbol's latest bar."""
    raw_bars_df = load(spark, data_dir, PROVIDER_BARS)
    return jobs.publish_latest_features(
        raw_bars_df, resolve_output_folder(spark, output_dir), as_of
    )


def lagged_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns lagged by 1, 2, 3, 5 and 10 bars."""
    return _select_added_columns(
        features.add_lagged_returns, load(spark, data_dir, LABELED_BARS)
    )


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 5, 10 and 20-bar moving averages and the close's relative deviation from each."""
    return _select_added_columns(
        features.add_moving_averages, load(spark, data_dir, LABELED_BARS)
    )


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling standard deviation of returns over 5, 10 and 20 bars."""
    return _select_added_columns(
        features.add_rolling_volatility, load(spark, data_dir, LABELED_BARS)
    )


def volume_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 5, 10 and 20-bar moving averages of volume and the ratio of volume to each."""
    return _select_added_columns(
        features.add_volume_features, load(spark, data_dir, LABELED_BARS)
    )


def price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's high-low spread and the position of its close within that range."""
    return _select_added_columns(
        features.add_price_features, load(spark, data_dir, LABELED_BARS)
    )


def long_horizon_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50 and 200-bar trend, volatility over up to a year, and yearly volume features."""
    add_long_horizon = partial(features.add_features, spec=LONG_HORIZON_SPEC)
    labeled_df = load(spark, data_dir, LABELED_BARS)
    requested_features = LONG_HORIZON_SPEC.features
    partitioned_df = features.repartition_for_long_windows(
        dedupe_dates(labeled_df), requested_features, labeled_df.count()
    )
    return _select_added_columns(add_long_horizon, partitioned_df)


def causality_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check whether truncating history at any quarter end changes a feature or a leaky control."""
    return jobs.audit_features(
        spark, LABELED_BARS.path(data_dir), resolve_output_folder(spark, output_dir)
    )


def label_leak_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check each feature matrix column for lookahead leakage at three sampled cutoff dates."""

    def add_audit_columns(bars: DataFrame, keys: Sequence[str]) -> DataFrame:
        stored_columns = {f"stored_{name}": col(name) for name in LABELED_VALUES}
        return features.add_features(bars.withColumns(stored_columns), keys=keys)

    labeled_df = load(spark, data_dir, LABELED_BARS)
    output_dir = resolve_output_folder(spark, output_dir)
    return jobs.publish_causality_audit(
        labeled_df, output_dir, add_audit_columns, hash_sampled_cutoffs(3)
    )


def warmup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each feature of each series is null during its warm-up period."""
    return feature_audit.audit_warmup(
        features.add_features(load(spark, data_dir, LABELED_BARS))
    )


def leakage_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the warm-up audit as one result per series, listing the failing features."""
    return feature_audit.summarize_leakage(warmup_audit(spark, data_dir))


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the features of complete rows in model order, excluding forward-looking columns."""
    return features.select_features(
        features.feature_matrix(load(spark, data_dir, LABELED_BARS))
    )


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows kept and dropped by feature generation per series, with drop reasons."""
    return feature_audit.summarize_feature_rows(
        features.add_features(load(spark, data_dir, LABELED_BARS))
    )


def feature_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the saved configs and write the ordered list of model inputs for each."""
    configs_df = load(spark, data_dir, FEATURE_CONFIGS)
    return jobs.publish_manifest(
        configs_df, resolve_output_folder(spark, output_dir)
    ).drop("kind")


def features_by_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the features specified by each valid saved config."""
    return jobs.compare_configs(
        *load_all(spark, data_dir, LABELED_BARS, FEATURE_CONFIGS)
    )


def intraday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute bars with rolling features."""
    return trades.intraday_features(load(spark, data_dir, TRADES))


def trade_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling features for each trade."""
    return trades.trade_features(load(spark, data_dir, TRADES))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features using only the data available at the time of each daily run."""
    return point_in_time.point_in_time_features(load(spark, data_dir, PROVIDER_BARS))


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often point-in-time features differ from those of the corrected history."""
    return point_in_time.training_serving_skew(load(spark, data_dir, PROVIDER_BARS))


def _select_added_columns(
    operator: Callable[[DataFrame], DataFrame], bars: DataFrame
) -> DataFrame:
    return operator(bars).drop(*(name for name in bars.columns if name not in BAR_KEY))
