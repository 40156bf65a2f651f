"""Data quality queries for the labeled bars table and the trade feed."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barflow.functions import checks
from barflow.jobs.validation import validate_labeled
from barflow.operators import quality, sketches
from barflow.plans.defaults import AS_OF
from barflow.sources.census import FileInventory
from barflow.sources.readers import load, read_validated, list_stored_types
from barflow.sources.schemas import LABELED_BARS, TRADES


def validation_report(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Return summary statistics and all quality check results, one row per symbol."""
    return validate_labeled(spark, LABELED_BARS.path(data_dir), as_of)


def quality_verdicts(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Return a pass or warn status for each symbol and check."""
    return quality.quality_verdicts(load(spark, data_dir, LABELED_BARS), as_of)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric column across all symbols."""
    inventory = FileInventory(spark, LABELED_BARS.path(data_dir))
    labeled_df = read_validated(inventory, LABELED_BARS)
    return quality.profile_dataset(
        labeled_df, stored_types=list_stored_types(inventory)
    )


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per symbol and column, with their date range and longest consecutive run."""
    return quality.count_missing_values(load(spark, data_dir, LABELED_BARS))


def date_order_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows dated earlier than the previous stored row for the same symbol."""
    return quality.find_out_of_order_dates(load(spark, data_dir, LABELED_BARS))


def suspect_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars with an invalid OHLC range, a negative value or zero volume."""
    return quality.find_suspect_bars(load(spark, data_dir, LABELED_BARS))


def label_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored labels that differ from those recomputed from closing prices."""
    return quality.find_label_mismatches(load(spark, data_dir, LABELED_BARS))


def label_spot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing targets and spot-check label alignment at four fixed rows per symbol."""
    spot_check = checks.label_alignment(checks.SPOT_CHECK_ROWS)
    labeled_df = load(spark, data_dir, LABELED_BARS)
    return quality.run_checks(labeled_df, checks.label_completeness(), spot_check)


def label_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize label arrival delays by month."""
    return quality.label_delays(load(spark, data_dir, LABELED_BARS))


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing trading days in each symbol's stored history."""
    return quality.find_calendar_gaps(load(spark, data_dir, LABELED_BARS))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of up days by month and overall."""
    return quality.class_balance_by_month(load(spark, data_dir, LABELED_BARS))


def series_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three and last three bars for each symbol."""
    return quality.series_preview(load(spark, data_dir, LABELED_BARS))


def return_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of daily returns by month and overall."""
    return sketches.return_quantiles(load(spark, data_dir, LABELED_BARS))


def feed_health_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the trade feed's daily coverage and reporting delay."""
    return sketches.feed_health(load(spark, data_dir, TRADES))
