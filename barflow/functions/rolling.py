"""Window expressions for time series. Frames are row-based and end at the current row."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    desc,
    lag,
    last,
    lit,
    nanvl,
    row_number,
    sqrt,
    stddev_samp,
    when,
)

from barflow.columns import SYMBOL


def date_window(
    bars: DataFrame, keys: Sequence[str] = SYMBOL, descending: bool = False
) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by date, then by ``seq`` if present.

    Intended for tables with one row per series and day, where each partition grows by only a few
    hundred rows a year. Partitions of raw deliveries and trades are unbounded: aggregate them to
    daily rows first, or use :mod:`barflow.operators.long_series`.
    """
    sort_cols = ["date", "seq"] if "seq" in bars.columns else ["date"]
    return Window.partitionBy(*keys).orderBy(
        *(map(desc, sort_cols) if descending else sort_cols)
    )


def trailing_window(window: WindowSpec, rows: int) -> WindowSpec:
    """Return a frame over the last ``rows`` rows, including the current row."""
    return window.rowsBetween(1 - rows, Window.currentRow)


def expanding_window(window: WindowSpec) -> WindowSpec:
    """Return a frame from the start of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def carry_forward(value: Column | str, window: WindowSpec) -> Column:
    """Forward-fill nulls with the latest non-null value, with no lookback limit."""
    return last(value, ignorenulls=True).over(expanding_window(window))


def lagged(value: Column | str, rows: int, window: WindowSpec) -> Column:
    """Return the value from ``rows`` rows earlier."""
    return lag(value, rows).over(window)


def rolling_mean(value: Column | str, rows: int, window: WindowSpec) -> Column:
    """Return the mean of the last ``rows`` values, or null if any is missing."""
    return _rolling_aggregate(F.sum, value, rows, window) / rows


def rolling_std(value: Column | str, rows: int, window: WindowSpec) -> Column:
    """Return the sample stddev of the last ``rows`` values, or null if any is missing."""
    return _rolling_aggregate(stddev_samp, value, rows, window)


def list_mean(values: Column, count: int) -> Column:
    """Return the mean of an array's first ``count`` values, or null if any is null."""
    return (
        aggregate(F.slice(values, 1, count), lit(0.0), lambda acc, x: acc + x) / count
    )


def list_std(values: Column, count: int) -> Column:
    """Return the sample stddev of an array's first ``count`` values, or null if any is null."""
    sample = F.slice(values, 1, count)

    def sum_sq_dev(total: Column) -> Column:
        return aggregate(
            sample, lit(0.0), lambda acc, x: acc + (x - total / count) ** 2
        )

    return sqrt(
        aggregate(sample, lit(0.0), lambda acc, x: acc + x, sum_sq_dev) / (count - 1)
    )


def _rolling_aggregate(
    agg_func: Callable[[Column], Column],
    value: Column | str,
    rows: int,
    window: WindowSpec,
) -> Column:
    # Aggregates skip nulls but propagate NaN, so replacing nulls with NaN invalidates every frame
    # that contains one. This avoids a second sliding aggregate to count non-null values, which
    # would nearly double the cost.
    result = agg_func(coalesce(value, lit(math.nan))).over(
        trailing_window(window, rows)
    )
    return when(row_number().over(window) >= rows, nanvl(result, lit(None)))
