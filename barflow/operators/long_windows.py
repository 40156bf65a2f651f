"""Rolling means and standard deviations with a per-row cost independent of the window size.

Spark re-aggregates a sliding frame for every row, so a one-year window costs twelve times as much
as a one-month window. This module splits each series into blocks of the window size, so any window
is a suffix of one block plus a prefix of the next. Both are running aggregates, which Spark updates
incrementally, and their moments can be merged exactly.

Unlike differencing cumulative sums, this never subtracts old values, so an outlier or a null has no
effect once it has left the window.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    expr,
    lag,
    lit,
    nanvl,
    row_number,
    sqrt,
    struct,
    var_pop,
    when,
)

from barflow.functions.rolling import expanding_window

# Up to this window size, a sliding frame is cheaper than the two sorts needed here per size.
SLIDING_ROWS = 64

_PLACE, _BLOCK = "_window_place", "_window_block"


class Rolling(NamedTuple):
    """A rolling mean over ``rows`` values, or a sample standard deviation if ``spread`` is set."""

    column: str
    rows: int
    spread: bool = False


def add_rolling_statistics(
    df: DataFrame,
    stats: Mapping[str, Rolling],
    window: WindowSpec,
    partition_keys: Sequence[str],
) -> DataFrame:
    """Add each statistic as a column named by its key. Incomplete windows yield null.

    ``partition_keys`` must be the columns that ``window`` is partitioned by. No shuffle is added.
    """
    if not stats:
        return df
    moments_df = df.withColumn(_PLACE, row_number().over(window) - 1)
    for window_size in sorted({stat.rows for stat in stats.values()}):
        moments_df = moments_df.withColumn(_BLOCK, expr(f"{_PLACE} DIV {window_size}"))
        stats_for_size = {
            name: stat for name, stat in stats.items() if stat.rows == window_size
        }
        for side, sort_order in (("suffix", desc), ("prefix", asc)):
            frame = expanding_window(
                Window.partitionBy(*partition_keys, _BLOCK).orderBy(sort_order(_PLACE))
            )
            moments_df = moments_df.withColumns(
                {
                    f"{n}_{side}": _window_moments(s, frame)
                    for n, s in stats_for_size.items()
                }
            )
    suffix_lags = {f"{n}_suffix": s.rows - 1 for n, s in stats.items()}
    moments_df = moments_df.withColumns(
        {n: lag(n, offset).over(window) for n, offset in suffix_lags.items()}
    )
    merged_stats = {
        name: _merge_block_moments(name, stat) for name, stat in stats.items()
    }
    prefix_columns = (f"{name}_prefix" for name in stats)
    return moments_df.withColumns(merged_stats).drop(
        _PLACE, _BLOCK, *suffix_lags, *prefix_columns
    )


def _window_moments(stat: Rolling, frame: WindowSpec) -> Column:
    # Replace nulls with NaN so they propagate to exactly the prefixes and suffixes containing them.
    value = coalesce(stat.column, lit(math.nan))
    variance_fields = [var_pop(value).over(frame).alias("variance")] * stat.spread
    return struct(F.sum(value).over(frame).alias("total"), *variance_fields)


def _merge_block_moments(name: str, stat: Rolling) -> Column:
    """Compute the statistic from the current block's prefix and the previous block's suffix."""
    window_size = stat.rows
    prefix = col(f"{name}_prefix")
    suffix = col(f"{name}_suffix")
    prefix_count = (col(_PLACE) % window_size + 1).cast("double")
    suffix_count = window_size - prefix_count
    if stat.spread:
        mean_delta = prefix["total"] / prefix_count - suffix["total"] / suffix_count
        suffix_term = suffix_count * (
            suffix["variance"] + mean_delta * mean_delta * prefix_count / window_size
        )
        sum_squared_deviations = prefix_count * prefix["variance"] + when(
            suffix_count > 0, suffix_term
        ).otherwise(0.0)
        result = sqrt(sum_squared_deviations / (window_size - 1))
    else:
        result = (
            prefix["total"] + when(suffix_count > 0, suffix["total"]).otherwise(0.0)
        ) / window_size
    return nanvl(result, lit(None))
