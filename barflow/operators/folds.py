"""Walk-forward folds. Labels depend on the next close, so the last row before a split is purged."""

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lead, lit, struct, when

from barflow.columns import BAR_KEY
from barflow.functions.numeric import null_as_false
from barflow.functions.rolling import date_window


class Fold(NamedTuple):
    """A test period, ``[start, end)``. Training uses the data before ``start``."""

    start: dt.date
    end: dt.date


def quarterly_folds(year: int) -> list[Fold]:
    """Return one fold for each quarter of ``year``."""
    bounds = [dt.date(year, month, 1) for month in (1, 4, 7, 10)] + [
        dt.date(year + 1, 1, 1)
    ]
    return [Fold(start, end) for start, end in zip(bounds, bounds[1:])]


def add_next_date(df: DataFrame) -> DataFrame:
    """Add ``next_date``, the date of the next row of the same series in ``df``."""
    return df.withColumn("next_date", lead("date").over(date_window(df)))


def is_settled_before(split_date: dt.date | Column) -> Column:
    """Return whether a row and the next row, which determines its label, precede ``split_date``."""
    return null_as_false(col("next_date") < split_date)


def is_known_before(split_date: dt.date | Column) -> Column:
    """Return whether a row's label was both settled and stored before ``split_date``."""
    return is_settled_before(split_date) & (col("stored_at") < split_date)


def assign_folds(labeled_bars: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """For each fold, assign every row dated before its end to ``train``, ``purged`` or ``test``."""
    test_periods = array(
        *(
            struct(lit(f.start).alias("fold_start"), lit(f.end).alias("end"))
            for f in folds
        )
    )
    fold_start = col("fold_start")
    split = when(col("date") >= fold_start, "test").when(
        is_known_before(fold_start), "train"
    )
    fold_rows = add_next_date(labeled_bars).select(
        *BAR_KEY, "next_date", "stored_at", inline(test_periods)
    )
    return fold_rows.filter(col("date") < col("end")).select(
        "fold_start", *BAR_KEY, split.otherwise("purged").alias("split")
    )
