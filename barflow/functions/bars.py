"""Formulas on the open, high, low, close and volume columns of one bar."""

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, least, trunc, when

from barflow.functions.numeric import any_of, null_as_false, ratio, relative_change


def direction_label(close: Column, next_close: Column) -> Column:
    """Return 1 if the next return is positive, or 0 if it is negative, zero or null.

    An increase from a close of zero has no finite return but is still labeled 1.
    """
    is_up = (relative_change(next_close, close) > 0) | ((close == 0) & (next_close > 0))
    return when(is_up, 1).otherwise(0)


def high_low_spread() -> Column:
    """Return the high-low range as a fraction of the close."""
    return ratio(col("high") - col("low"), "close")


def close_position_in_range() -> Column:
    """Return the close scaled from 0 (low) to 1 (high), or 0.5 if the range is not positive."""
    high, low = col("high"), col("low")
    return when(high > low, ratio(col("close") - low, high - low)).otherwise(0.5)


def high_violation() -> Column:
    """Return whether the high is below the open, low or close."""
    return null_as_false(col("high") < greatest("open", "low", "close"))


def low_violation() -> Column:
    """Return whether the low is above the open, high or close."""
    return null_as_false(col("low") > least("open", "high", "close"))


def has_invalid_range() -> Column:
    """Return whether the high or low is inconsistent with the bar's other prices."""
    return high_violation() | low_violation()


def any_negative(columns: Iterable[str]) -> Column:
    """Return whether any of the given columns is negative."""
    return null_as_false(any_of(col(name) < 0 for name in columns))


def in_date_range(start: dt.date, end: dt.date, column: str = "date") -> Column:
    """Return whether a date or timestamp column is in ``[start, end)``."""
    return (col(column) >= start) & (col(column) < end)


def month_start(column: str = "date") -> Column:
    """Truncate a date to the first day of its month, aliased as ``month_start``."""
    return trunc(column, "month").alias("month_start")
