"""Data quality checks for a time series, each defined as a dict of named aggregates.

:func:`barflow.operators.quality.run_checks` evaluates any combination of checks in a single pass.
It also adds the window columns (``previous_date``, ``next_close``, ``has_next`` and ``row_index``)
that the ordering and alignment checks require.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    isnull,
    lit,
    stddev_samp,
    try_divide,
)

from barflow.columns import LABELED_VALUES, OHLCV, PRICES
from barflow.functions.bars import high_violation, low_violation
from barflow.functions.numeric import is_close, null_count, relative_change

Check = dict[str, Column]

# Check settings: class balance bounds (fraction of up days), the freshness threshold in days,
# tolerances for stored returns, and the row indexes sampled by spot checks.
BALANCED_LOW, BALANCED_HIGH = 0.4, 0.6
MAX_AGE_DAYS = 7
RETURN_RTOL, RETURN_ATOL = 1e-5, 1e-8
SPOT_CHECK_ROWS = (0, 100, 250, 400)


def summary_stats() -> Check:
    """Compute the row count, first and last dates, and date span in calendar days."""
    first_date = F.min("date")
    last_date = F.max("date")
    return {
        "row_count": count("*"),
        "first_date": first_date,
        "last_date": last_date,
        "span_days": datediff(last_date, first_date),
    }


def null_counts(columns: Sequence[str] = LABELED_VALUES) -> Check:
    """Count the nulls in each column."""
    return {f"missing_{name}": count_if(isnull(name)) for name in columns}


def missing_cells(columns: Sequence[str] = LABELED_VALUES) -> Check:
    """Count the total nulls across the given columns."""
    return {"missing_cells": F.sum(null_count(columns))}


def date_order() -> Check:
    """Check that dates are non-decreasing in stored order; duplicate dates are allowed."""
    return {"dates_ordered": count_if(is_out_of_order()) == 0}


def negative_values(columns: Sequence[str] = OHLCV) -> Check:
    """Count the negative values in each column."""
    return {f"negative_{name}": count_if(col(name) < 0) for name in columns}


def price_ranges() -> Check:
    """Compute the minimum and maximum of each price column."""
    return {
        f"{name}_{suffix}": agg_func(name)
        for name in PRICES
        for suffix, agg_func in (("min", F.min), ("max", F.max))
    }


def ohlc_integrity() -> Check:
    """Count bars whose high is not the highest price, and bars whose low is not the lowest."""
    return {
        "high_violations": count_if(high_violation()),
        "low_violations": count_if(low_violation()),
    }


def volume_stats() -> Check:
    """Compute the minimum, maximum and mean volume, and count zero-volume days."""
    return {
        "volume_min": F.min("volume"),
        "volume_max": F.max("volume"),
        "volume_mean": avg("volume"),
        "zero_volume_days": count_if(col("volume") == 0),
    }


def return_stats() -> Check:
    """Compute the mean, sample standard deviation, minimum and maximum of the daily return."""
    return {
        "return_mean": avg("daily_return"),
        "return_std": stddev_samp("daily_return"),
        "return_min": F.min("daily_return"),
        "return_max": F.max("daily_return"),
    }


def class_distribution() -> Check:
    """Count the rows in each label class, reporting zero for a missing class."""
    target = col("target")
    return {"down_days": count_if(target == 0), "up_days": count_if(target == 1)}


def class_balance(low: float = BALANCED_LOW, high: float = BALANCED_HIGH) -> Check:
    """Compute the fraction of all rows that are up days and check that it is in ``[low, high]``."""
    up_share = try_divide(count_if(col("target") == 1), count("*"))
    return {"up_share": up_share, "balanced": up_share.between(low, high)}


def label_completeness() -> Check:
    """Count the rows with a null label."""
    return null_counts(["target"])


def label_alignment(row_indexes: Sequence[int] | None = None) -> Check:
    """Count rows whose stored next-day return differs from the one recomputed from the closes.

    All rows are checked unless ``row_indexes`` (zero-based, in date order) is given. A short series
    may not contain every index, so ``checked_rows`` then reports how many rows were checked.
    """
    if row_indexes is None:
        return {"misaligned": count_if(col("has_next") & has_return_mismatch())}
    is_sampled = col("has_next") & col("row_index").isin(*row_indexes)
    return {
        "checked_rows": count_if(is_sampled),
        "misaligned": count_if(is_sampled & has_return_mismatch()),
    }


def freshness(as_of: dt.date, max_age_days: int = MAX_AGE_DAYS) -> Check:
    """Compute the latest bar's age in days at ``as_of`` and check it against ``max_age_days``."""
    age_days = datediff(lit(as_of), F.max("date"))
    return {"age_days": age_days, "fresh": age_days <= max_age_days}


def is_out_of_order() -> Column:
    """Return whether a row's date is earlier than the previous row's in stored order."""
    return col("date") < col("previous_date")


def expected_return() -> Column:
    """Recompute the next-day return from the close prices."""
    return relative_change("next_close", "close")


def has_return_mismatch() -> Column:
    """Return whether the stored next-day return is null, undefined or outside tolerance."""
    return ~is_close(
        expected_return(), col("next_day_return"), RETURN_RTOL, RETURN_ATOL
    )
