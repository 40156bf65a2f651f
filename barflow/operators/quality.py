"""Data quality reports on labeled bars.

Findings are returned as rows; they never modify the data or fail the pipeline.
"""

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    broadcast,
    col,
    count_if,
    date_format,
    datediff,
    equal_null,
    explode,
    expr,
    inline,
    isnull,
    lag,
    lead,
    lit,
    min_by,
    row_number,
    struct,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from barflow.columns import LABELED_VALUES, OHLCV, PRICES, SYMBOL
from barflow.functions import checks
from barflow.functions.bars import (
    any_negative,
    has_invalid_range,
    direction_label,
    high_violation,
    low_violation,
    month_start,
)
from barflow.functions.numeric import any_of, null_as_false, named, null_count
from barflow.functions.rolling import date_window
from barflow.operators.conform import standard_name
from barflow.operators.feature_audit import add_row_index
from barflow.operators.labels import add_next_close


def run_checks(
    bars: DataFrame, *selected_checks: checks.Check, keys: Sequence[str] = SYMBOL
) -> DataFrame:
    """Evaluate any set of :mod:`barflow.functions.checks` in one pass, with one row per series.

    The optimizer prunes the window columns that no check reads, along with their sorts.
    """
    df = _add_previous_row(bars, keys) if "seq" in bars.columns else bars
    df = add_row_index(add_next_close(df, keys), keys)
    return df.groupBy(*keys).agg(
        *(metric for check in selected_checks for metric in named(check))
    )


def validation_report(
    labeled_df: DataFrame, as_of: dt.date, keys: Sequence[str] = SYMBOL
) -> DataFrame:
    """Return summary statistics and every quality check as one wide row per series.

    Without a ``seq`` column there is no stored order to check, and ``dates_ordered`` is null.
    """
    skipped_order_check = {"dates_ordered": lit(None).cast("boolean")}
    return run_checks(
        labeled_df,
        checks.summary_stats(),
        checks.missing_cells(),
        checks.date_order() if "seq" in labeled_df.columns else skipped_order_check,
        checks.price_ranges(),
        checks.ohlc_integrity(),
        checks.volume_stats(),
        checks.return_stats(),
        checks.class_distribution(),
        checks.class_balance(),
        checks.label_alignment(),
        checks.freshness(as_of),
        keys=keys,
    )


def quality_verdicts(
    labeled_df: DataFrame, as_of: dt.date, keys: Sequence[str] = SYMBOL
) -> DataFrame:
    """Return a ``pass`` or ``warn`` status and its metric per series and check, for alerting."""
    # The first bar of a series cannot have a return, so that null is not a violation.
    first_return_missing = min_by(isnull("daily_return").cast("int"), "date")
    violation_counts = {
        "missing_values": checks.missing_cells()["missing_cells"]
        - first_return_missing,
        "date_order": count_if(checks.is_out_of_order()),
        "negative_values": count_if(any_negative(OHLCV)),
        "ohlc_integrity": count_if(has_invalid_range()),
        "label_completeness": checks.label_completeness()["missing_target"],
        "label_alignment": checks.label_alignment()["misaligned"],
    }
    metrics_df = run_checks(
        labeled_df,
        violation_counts,
        checks.class_balance(),
        checks.freshness(as_of),
        keys=keys,
    )

    def build_check_result(check_name: str, metric_name: str, passed: Column) -> Column:
        return struct(
            lit(check_name).alias("check_name"),
            col(metric_name).cast("double").alias("measure"),
            when(passed, "pass").otherwise("warn").alias("status"),
        )

    check_results = array(
        *(build_check_result(name, name, col(name) == 0) for name in violation_counts),
        build_check_result("class_balance", "up_share", col("balanced")),
        build_check_result("freshness", "age_days", col("fresh")),
    )
    return metrics_df.select(*keys, inline(check_results))


def profile_dataset(
    df: DataFrame,
    columns: Sequence[str] = LABELED_VALUES,
    stored_types: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """Type, missing values, signs, range, mean and spread of each column over the whole table.

    ``stored_types`` are those of the files, should the reader have converted them.
    """
    types = dict(df.dtypes) | {
        standard_name(name): dtype for name, dtype in stored_types[::-1]
    }

    def profile_column(name: str) -> Column:
        return expr(f"""struct(
                '{name}' AS column_name,
                '{types[name]}' AS data_type,
                count({name}) AS value_count,
                count(*) - count({name}) AS null_count,
                count_if({name} = 0) AS zero_count,
                count_if({name} < 0) AS negative_count,
                double(min({name})) AS min_value,
                double(max({name})) AS max_value,
                avg({name}) AS mean_value,
                stddev_samp({name}) AS std_value
            )""")

    profiles_df = df.agg(array(*map(profile_column, columns)).alias("profiles"))
    return profiles_df.select(inline("profiles"))


def count_missing_values(
    bars: DataFrame,
    columns: Sequence[str] = LABELED_VALUES,
    keys: Sequence[str] = SYMBOL,
) -> DataFrame:
    """Return the count, date range and longest run of nulls for each affected series and column."""
    null_columns = array_compact(array(*(when(isnull(name), name) for name in columns)))
    incomplete_df = add_row_index(bars, keys).filter(null_count(columns) > 0)
    nulls_df = incomplete_df.select(
        *keys, "date", "row_index", explode(null_columns).alias("column_name")
    )

    # Gaps and islands: row index minus row number among the nulls is constant within a run.
    null_window = Window.partitionBy(*keys, "column_name").orderBy("row_index")
    runs_df = (
        nulls_df.withColumn("run", col("row_index") - row_number().over(null_window))
        .groupBy(*keys, "column_name", "run")
        .agg(*named(checks.summary_stats()))
    )
    return runs_df.groupBy(*keys, "column_name").agg(
        F.sum("row_count").alias("missing_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.max("row_count").alias("longest_run"),
    )


def find_out_of_order_dates(bars: DataFrame, keys: Sequence[str] = SYMBOL) -> DataFrame:
    """Return the rows dated earlier than the previous row in stored order."""
    out_of_order_df = _add_previous_row(bars, keys).filter(checks.is_out_of_order())
    days_back = datediff("previous_date", "date").alias("days_back")
    return out_of_order_df.select(
        "seq", *keys, "date", "previous_seq", "previous_date", days_back
    )


def find_calendar_gaps(
    bars: DataFrame, keys: Sequence[str] = SYMBOL, min_share: float = 0.5
) -> DataFrame:
    """Return the gaps where a series skips trading days.

    A trading day has bars for at least ``min_share`` of the active series (started and not yet
    ended), so an isolated weekend bar does not create one. Returns and windows are row-based, so
    each gap silently extends the time they span.
    """
    window = date_window(bars, keys)
    intervals_df = bars.select(
        *keys,
        "date",
        lag("date").over(window).alias("previous_date"),
        isnull(lead("date").over(window)).alias("is_last"),
    )
    daily_df = intervals_df.groupBy("date").agg(
        count_if(~equal_null("date", "previous_date")).alias("present"),
        count_if(isnull("previous_date")).alias("begun"),
        count_if("is_last").alias("ended"),
    )
    # At most one row per calendar day, so an unpartitioned window and a broadcast are safe.
    cumulative_window = Window.orderBy("date")
    active_count = F.sum(col("begun") - col("ended")).over(cumulative_window) + col(
        "ended"
    )
    daily_df = daily_df.withColumn(
        "trading", (col("present") >= min_share * active_count).cast("int")
    )
    calendar_df = daily_df.select(
        "date", "trading", F.sum("trading").over(cumulative_window).alias("day_no")
    )

    numbered_df = intervals_df.join(broadcast(calendar_df), "date")
    series_window = Window.partitionBy(*keys).orderBy("date", "previous_date")
    missed_days = col("day_no") - col("trading") - lag("day_no").over(series_window)
    intervals_df = numbered_df.select(
        *keys, "date", "previous_date", missed_days.cast("int").alias("missed_days")
    )
    return intervals_df.filter("missed_days > 0")


def label_delays(
    labeled_df: DataFrame, late_after_days: int = checks.MAX_AGE_DAYS
) -> DataFrame:
    """Report label latency in days per month, which is how long evaluation must wait."""
    delay_days = datediff(to_date("stored_at"), "date")
    return labeled_df.groupBy(month_start()).agg(
        F.count("*").alias("row_count"),
        avg(delay_days).alias("mean_wait_days"),
        F.max(delay_days).alias("max_wait_days"),
        count_if(delay_days > late_after_days).alias("late_rows"),
    )


def find_suspect_bars(bars: DataFrame, keys: Sequence[str] = SYMBOL) -> DataFrame:
    """Return bars with an invalid range, a negative value or zero volume, with a flag for each."""
    flags = {
        "high_violation": high_violation(),
        "low_violation": low_violation(),
        "negative_price": any_negative(PRICES),
        "negative_volume": any_negative(["volume"]),
        "zero_volume": null_as_false(col("volume") == 0),
    }
    return bars.select(*keys, "date", *OHLCV, *named(flags)).filter(
        any_of(map(col, flags))
    )


def find_label_mismatches(
    labeled_df: DataFrame, keys: Sequence[str] = SYMBOL
) -> DataFrame:
    """Return the rows whose stored return or target is inconsistent with the closing prices.

    ``spot_checked`` marks the few that a spot check of fixed positions would have caught.
    """
    expected_target = direction_label(col("close"), col("next_close"))
    checkable_df = add_row_index(add_next_close(labeled_df, keys), keys).filter(
        "has_next"
    )
    compared_df = checkable_df.select(
        *keys,
        "date",
        "row_index",
        "next_day_return",
        checks.expected_return().alias("expected_return"),
        "target",
        checks.has_return_mismatch().alias("return_wrong"),
        (~equal_null("target", expected_target)).alias("target_wrong"),
        col("row_index").isin(*checks.SPOT_CHECK_ROWS).alias("spot_checked"),
    )
    return compared_df.filter("return_wrong OR target_wrong")


def class_balance_by_month(labeled_df: DataFrame) -> DataFrame:
    """Return the class distribution across all series, per month and overall (period ``all``)."""
    counts = {"row_count": F.count("*"), **checks.class_distribution()}
    monthly_df = labeled_df.groupBy(month_start()).agg(*named(counts))
    total_df = monthly_df.agg(*(zeroifnull(F.sum(name)).alias(name) for name in counts))
    periods_df = monthly_df.select(
        date_format("month_start", "yyyy-MM").alias("period"), *counts
    )
    periods_df = periods_df.unionByName(total_df.withColumn("period", lit("all")))

    up_share = try_divide("up_days", "row_count")
    return periods_df.withColumns(
        {
            "unlabeled": col("row_count") - col("down_days") - col("up_days"),
            "down_share": try_divide("down_days", "row_count"),
            "up_share": up_share,
            "balanced": null_as_false(
                up_share.between(checks.BALANCED_LOW, checks.BALANCED_HIGH)
            ),
        }
    )


def sort_bars(bars: DataFrame, keys: Sequence[str] = SYMBOL) -> DataFrame:
    """Repartition by series and sort each one by date, avoiding a global sort."""
    return bars.repartition(*keys).sortWithinPartitions(*keys, "date")


def first_bars(
    bars: DataFrame, count: int = 3, keys: Sequence[str] = SYMBOL
) -> DataFrame:
    """Return the earliest ``count`` bars of each series, with a 1-based rank in ``place``."""
    rank = row_number().over(date_window(bars, keys))
    return bars.withColumn("place", rank).filter(col("place") <= count)


def last_bars(
    bars: DataFrame, count: int = 3, keys: Sequence[str] = SYMBOL
) -> DataFrame:
    """Return the latest ``count`` bars of each series, ranked newest first in ``place``."""
    rank = row_number().over(date_window(bars, keys, descending=True))
    return bars.withColumn("place", rank).filter(col("place") <= count)


def series_preview(
    labeled_df: DataFrame, count: int = 3, keys: Sequence[str] = SYMBOL
) -> DataFrame:
    """Return the head and tail of every series, limited before the shuffle to keep it small."""

    def preview_side(side: str, select_bars: Callable[..., DataFrame]) -> DataFrame:
        df = select_bars(labeled_df, count, keys)
        return df.select(
            *keys, lit(side).alias("side"), "place", "date", *LABELED_VALUES
        )

    return preview_side("first", first_bars).unionByName(
        preview_side("last", last_bars)
    )


def _add_previous_row(bars: DataFrame, keys: Sequence[str]) -> DataFrame:
    seq_window = Window.partitionBy(*keys).orderBy("seq")
    return bars.withColumns(
        {f"previous_{n}": lag(n).over(seq_window) for n in ("seq", "date")}
    )
