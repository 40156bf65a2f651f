"""Data quality reports on raw provider deliveries and the effects of cleaning them.

A symbol may be downloaded many times, so each report aggregates deliveries by day before applying
window functions over the series.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from barflow.columns import BAR_KEY, OHLCV, SYMBOL
from barflow.functions import checks
from barflow.functions.bars import in_date_range, direction_label
from barflow.functions.numeric import named
from barflow.functions.rolling import date_window
from barflow.operators.cleaning import (
    filter_dated_deliveries,
    forward_fill,
    latest_non_null,
    last_delivery_of,
    get_value_columns,
)
from barflow.operators.conform import history_range, normalize_date
from barflow.operators.long_series import TASK_ROWS, over_long_series


def cleaning_diagnostics(
    deliveries: DataFrame, task_rows: int = TASK_ROWS
) -> DataFrame:
    """Count nulls, duplicates and out-of-order rows in each symbol's input.

    Also counts the negative values that remain after cleaning.
    """
    deliveries = normalize_date(deliveries)
    value_cols = get_value_columns(deliveries)
    null_counts = checks.null_counts(["date", *value_cols])
    negative_counts = checks.negative_values()

    # Rows with a null date form an extra group, which counts as input but produces no bar.
    has_date = isnotnull("date")
    daily = deliveries.groupBy(*BAR_KEY).agg(
        count("*").alias("deliveries"),
        *named(null_counts),
        *(when(has_date, latest_non_null(name)).alias(name) for name in OHLCV),
    )
    duplicates = when(has_date & (col("deliveries") > 1), col("deliveries")).otherwise(
        0
    )
    counts = (
        forward_fill(daily)
        .groupBy("symbol")
        .agg(
            F.sum("deliveries").alias("input_rows"),
            *(F.sum(name).alias(name) for name in null_counts),
            F.sum(duplicates).alias("duplicate_rows"),
            count("date").alias("clean_rows"),
            *named(negative_counts),
        )
    )
    return counts.join(
        _count_out_of_order(deliveries, task_rows), "symbol", "left"
    ).select(
        "symbol",
        "input_rows",
        *null_counts,
        "duplicate_rows",
        zeroifnull("order_breaks").alias("order_breaks"),
        "clean_rows",
        *negative_counts,
    )


def _count_out_of_order(deliveries: DataFrame, task_rows: int) -> DataFrame:
    """Count, per symbol, the deliveries dated earlier than the previous one in arrival order."""

    def add_previous_date(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("previous_date", lag("date").over(window))

    arrivals = filter_dated_deliveries(deliveries).select("symbol", "seq", "date")
    lagged = over_long_series(
        arrivals, SYMBOL, ["seq"], add_previous_date, lookback=1, task_rows=task_rows
    )
    return lagged.groupBy("symbol").agg(
        count_if(checks.is_out_of_order()).alias("order_breaks")
    )


def find_filled_cells(deliveries: DataFrame) -> DataFrame:
    """Return every cell filled by cleaning, with its source delivery and that delivery's age."""
    value_cols = get_value_columns(deliveries)
    daily = (
        filter_dated_deliveries(deliveries)
        .groupBy(*BAR_KEY)
        .agg(
            F.max("seq").alias("kept_seq"),
            *(latest_non_null(name).alias(name) for name in value_cols),
            *map(last_delivery_of, value_cols),
        )
    )
    lineage_cols = {
        name: when(
            isnotnull(name),
            struct(
                lit(name).alias("column_name"),
                col(name).cast("double").alias("filled_value"),
                col(f"{name}_seq").alias("source_seq"),
                col("date").alias("source_date"),
            ),
        )
        for name in value_cols
    }
    filled = forward_fill(daily.repartition("symbol").withColumns(lineage_cols))
    return (
        filled.select(*BAR_KEY, "kept_seq", inline(array(*value_cols)))
        .filter("source_seq != kept_seq")
        .withColumn("age_days", datediff("date", "source_date"))
        .drop("kept_seq")
    )


def find_duplicate_dates(deliveries: DataFrame) -> DataFrame:
    """Return duplicated dates with delivery and version counts and the first and kept delivery."""

    def first_last_aggs(
        first_seq: str, kept_seq: str, first_close: str, kept_close: str
    ) -> list[Column]:
        return [
            F.min(first_seq).alias("first_seq"),
            F.max(kept_seq).alias("kept_seq"),
            min_by(first_close, first_seq).alias("first_close"),
            max_by(kept_close, kept_seq).alias("kept_close"),
        ]

    versions = (
        filter_dated_deliveries(deliveries)
        .groupBy(*BAR_KEY, *OHLCV)
        .agg(
            count("*").alias("copies"), *first_last_aggs("seq", "seq", "close", "close")
        )
    )
    daily = versions.groupBy(*BAR_KEY).agg(
        F.sum("copies").alias("deliveries"),
        count("*").alias("versions"),
        *first_last_aggs("first_seq", "kept_seq", "first_close", "kept_close"),
    )
    return daily.filter("deliveries > 1")


def find_label_restatements(deliveries: DataFrame) -> DataFrame:
    """Return the days whose label differs between the first deliveries and the corrected data."""
    daily = (
        filter_dated_deliveries(deliveries)
        .groupBy(*BAR_KEY)
        .agg(
            min_by("close", "seq").alias("first_close"),
            latest_non_null("close").alias("final_close"),
        )
    )
    close_cols = ["first_close", "final_close"]
    window = date_window(daily)
    with_next = forward_fill(daily, close_cols).withColumns(
        {f"next_{name}": lead(name).over(window) for name in ("date", *close_cols)}
    )
    labeled = with_next.filter("next_date IS NOT NULL").select(
        *BAR_KEY,
        *close_cols,
        direction_label(col("first_close"), col("next_first_close")).alias(
            "first_target"
        ),
        direction_label(col("final_close"), col("next_final_close")).alias(
            "final_target"
        ),
    )
    return labeled.filter("first_target != final_target")


def summarize_refresh(
    deliveries: DataFrame, symbols: DataFrame, as_of: dt.date
) -> DataFrame:
    """Summarize the daily refresh for each of ``symbols``, including those with no data."""
    in_range = filter_dated_deliveries(
        deliveries.filter(in_date_range(*history_range(as_of)))
    )
    stats = in_range.groupBy("symbol").agg(
        count("*").alias("fetched_rows"),
        count_distinct("date").alias("clean_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        *named(checks.freshness(as_of)),
    )
    clean_rows = col("clean_rows")
    status = (
        when(clean_rows == 0, "empty")
        .when(clean_rows == 1, "too_short")
        .when(~col("fresh"), "stale")
        .otherwise("ok")
    )
    summary = symbols.join(stats, "symbol", "left").fillna(
        0, ["fetched_rows", "clean_rows"]
    )
    return summary.select(
        "symbol",
        "fetched_rows",
        "clean_rows",
        greatest(clean_rows - 1, lit(0)).alias("labeled_rows"),
        "first_date",
        "last_date",
        "age_days",
        status.alias("status"),
    )
