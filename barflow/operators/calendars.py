"""Per-symbol bitmap calendars that record which days have a bar, using one bit per day.

Windows are row-based, so their lookback is not a fixed number of days. A calendar gives the exact
start date without scanning the bars. It maps each non-empty block of 64 days to a bitmask.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    date_from_unix_date,
    expr,
    flatten,
    getbit,
    map_from_entries,
    map_keys,
    map_zip_with,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    unix_date,
    zeroifnull,
)

CALENDAR_SCHEMA = "symbol string, days map<int, bigint>"


def extend_calendars(calendars_df: DataFrame, bars_df: DataFrame) -> DataFrame:
    """Return the calendars of the symbols in ``bars_df``, updated with the dates of those bars."""
    by_block = bars_df.groupBy("symbol", shiftright(unix_date("date"), 6).alias("run"))
    bitmasks_df = by_block.agg(
        expr("bit_or(shiftleft(1L, unix_date(date) & 63)) AS bits")
    )
    new_days_df = bitmasks_df.groupBy("symbol").agg(
        map_from_entries(collect_list(struct("run", "bits"))).alias("added")
    )
    merged_days = map_zip_with(
        "days", "added", lambda _, old, new: zeroifnull(old).bitwiseOR(zeroifnull(new))
    )
    days = coalesce(merged_days, "added").alias("days")
    return new_days_df.join(calendars_df, "symbol", "left").select("symbol", days)


def lookback_start_date(date: Column, num_bars: int) -> Column:
    """Return the date ``num_bars`` bars before ``date``, clamped to the ``days`` calendar's start."""
    epoch_day = unix_date(date)

    def decode_earlier_days(block: Column) -> Column:
        days = sequence(block * 64 + 63, block * 64)
        bitmask = col("days")[block]
        return F.filter(
            days, lambda d: (d < epoch_day) & (getbit(bitmask, d - block * 64) == 1)
        )

    blocks = sort_array(
        F.filter(map_keys("days"), lambda block: block * 64 < epoch_day), asc=False
    )
    earlier_days = flatten(
        transform(F.slice(blocks, 1, num_bars + 1), decode_earlier_days)
    )
    return coalesce(
        date_from_unix_date(array_min(F.slice(earlier_days, 1, num_bars))), date
    )
