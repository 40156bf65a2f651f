"""Daily refresh job: builds the cleaned and labeled tables from provider deliveries."""

import datetime as dt
import logging
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by, struct

from barflow.columns import BAR_KEY, LABELS
from barflow.functions import checks
from barflow.functions.numeric import named
from barflow.operators.cleaning import aggregate_by_day, forward_fill, get_value_columns
from barflow.operators.conform import (
    Symbols,
    history_range,
    filter_symbols,
    require_rows,
    select_bars,
)
from barflow.operators.labels import add_labels, drop_unlabeled
from barflow.sources.buckets import default_bucket_count
from barflow.sources.readers import DateRange, read_table
from barflow.sources.schemas import PROVIDER_BARS
from barflow.sources.staging import staged
from barflow.sources.workspace import cached
from barflow.sources.writers import read_with_schema_of, write_series

CLEANED_TABLE = "cleaned_bars"
LABELED_TABLE = "labeled_bars"

log = logging.getLogger(__name__)


def scan_bars(
    spark: SparkSession,
    source: str,
    symbols: Symbols = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    source_format: str = "parquet",
) -> DataFrame:
    """Read the deliveries for ``[start, end)``, by default the two years before today.

    Raises ``ValueError`` if any file lacks a required column or no row is found.
    """
    default_start, end = history_range(end or dt.date.today())
    date_range = start or default_start, end
    deliveries = read_deliveries(spark, source, symbols, date_range, source_format)
    return require_rows(select_bars(deliveries, symbols, *date_range), "bars")


def read_deliveries(
    spark: SparkSession,
    source: str,
    symbols: Symbols,
    date_range: DateRange,
    source_format: str,
) -> DataFrame:
    """Read the deliveries for a date range.

    The symbol column is optional if exactly one symbol is requested.
    """
    default_symbol = (
        min(symbols) if isinstance(symbols, Collection) and len(symbols) == 1 else None
    )
    return read_table(
        spark, source, PROVIDER_BARS, source_format, default_symbol, date_range
    )


def refresh_bars(
    spark: SparkSession,
    source: str,
    output_dir: str,
    symbols: Symbols = None,
    as_of: dt.date | None = None,
    source_format: str = "parquet",
    output_format: str = "parquet",
    buckets: int | None = None,
) -> DataFrame:
    """Clean and label the two years before ``as_of``, and return the stored labeled table.

    The whole period is rewritten to pick up late and corrected bars. If there would be no labeled
    rows, ``ValueError`` is raised before the existing tables are modified.
    """
    date_range = history_range(as_of or dt.date.today())
    deliveries = read_deliveries(spark, source, symbols, date_range, source_format)
    return write_bars(deliveries, output_dir, symbols, output_format, buckets=buckets)


def write_bars(
    deliveries: DataFrame,
    output_dir: str,
    symbols: Symbols = None,
    output_format: str = "parquet",
    carry: Sequence[str] = (),
    buckets: int | None = None,
) -> DataFrame:
    """Overwrite the cleaned and labeled tables together, and return the labeled table.

    ``carry`` lists extra columns to keep from each day's latest delivery. Parquet tables are
    bucketed by symbol so that validation and feature generation need no shuffle. ``buckets``
    defaults to the number of shuffle partitions; 0 writes unbucketed files and skips the catalog.
    """
    spark = deliveries.sparkSession
    buckets = default_bucket_count(spark) if buckets is None else buckets
    value_columns = get_value_columns(deliveries)
    null_counts = checks.null_counts(value_columns)
    aggregations = {"deliveries": F.count("*")} | {
        name: max_by(name, "seq") for name in carry
    }
    daily_bars = aggregate_by_day(deliveries, *named(aggregations | null_counts))

    # Filter after aggregating to avoid skew in a shuffle join with the symbols. If the symbols are
    # few enough to broadcast, the optimizer pushes the join down to the scan.
    daily_bars = filter_symbols(daily_bars, symbols)
    if buckets and output_format == "parquet":
        daily_bars = daily_bars.repartition(buckets, "symbol")
    with cached(add_labels(forward_fill(daily_bars))) as bars, staged(
        spark, output_dir
    ) as staging_dir:
        stats = _compute_quality_stats(bars, list(null_counts))
        _log_quality_stats(stats)
        _validate_quality_stats(stats)
        cleaned = bars.select(*BAR_KEY, *carry, *value_columns)
        labeled = drop_unlabeled(bars).select(*cleaned.columns, *LABELS)
        write_series(
            cleaned, f"{staging_dir}/{CLEANED_TABLE}", output_format, buckets=buckets
        )
        write_series(
            labeled, f"{staging_dir}/{LABELED_TABLE}", output_format, buckets=buckets
        )
    return read_with_schema_of(labeled, f"{output_dir}/{LABELED_TABLE}", output_format)


def _compute_quality_stats(bars: DataFrame, null_count_columns: Sequence[str]) -> Row:
    return bars.agg(
        expr("coalesce(sum(deliveries), 0) AS fetched_rows"),
        expr(
            "coalesce(sum(deliveries) FILTER (WHERE deliveries > 1), 0) AS repeated_rows"
        ),
        struct(*(F.sum(name).alias(name) for name in null_count_columns)).alias(
            "missing"
        ),
        struct(*named(checks.negative_values())).alias("negative"),
        expr("count_if(has_next) AS labeled_rows"),
        expr("count_if(has_next AND target = 1) AS up_days"),
        expr("count_if(has_next AND target = 0) AS down_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    ).first()


def _log_quality_stats(stats: Row) -> None:
    def filter_nonzero(counts: Row) -> Mapping[str, int]:
        return {name: count for name, count in counts.asDict().items() if count}

    log.info(
        "fetched %(fetched_rows)d rows, %(first_date)s to %(last_date)s", stats.asDict()
    )
    if filter_nonzero(stats.missing):
        log.warning(
            "missing values, filled forward where possible: %s",
            filter_nonzero(stats.missing),
        )
    if stats.repeated_rows:
        log.warning("%d rows share their date with another", stats.repeated_rows)
    if filter_nonzero(stats.negative):
        log.warning("negative values, kept: %s", filter_nonzero(stats.negative))
    log.info(
        "labeled %(labeled_rows)d rows: %(up_days)d up, %(down_days)d down",
        stats.asDict(),
    )


def _validate_quality_stats(stats: Row) -> None:
    if not stats.fetched_rows:
        raise ValueError("found no bars for these symbols and dates")
    if not stats.labeled_rows:
        raise ValueError("no symbol has the two bars that a label needs")
    if stats.up_days + stats.down_days < stats.labeled_rows:
        raise ValueError("a labeled row has no target")
