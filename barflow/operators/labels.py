"""Returns and next-day direction labels for cleaned bars. Offsets are in bars, not calendar days."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lag, lead

from barflow.columns import SYMBOL
from barflow.functions.bars import direction_label
from barflow.functions.numeric import relative_change
from barflow.functions.rolling import date_window


def add_daily_return(bars: DataFrame, keys: Sequence[str] = SYMBOL) -> DataFrame:
    """Add ``daily_return``, the relative change in the close since the previous bar."""
    with_previous_close = bars.withColumn(
        "previous_close", lag("close").over(date_window(bars, keys))
    )
    daily_return = relative_change("close", "previous_close")
    return with_previous_close.withColumn("daily_return", daily_return).drop(
        "previous_close"
    )


def add_next_close(bars: DataFrame, keys: Sequence[str] = SYMBOL) -> DataFrame:
    """Add ``next_close``, and ``has_next`` to distinguish a null close from the end of a series."""
    window = date_window(bars, keys)
    return bars.withColumns(
        {
            "next_close": lead("close").over(window),
            "has_next": isnotnull(lead("date").over(window)),
        }
    )


def add_labels(bars: DataFrame, keys: Sequence[str] = SYMBOL) -> DataFrame:
    """Add ``daily_return``, ``next_day_return``, ``target`` and ``has_next``, keeping every bar.

    ``next_day_return`` and ``target`` use future data and must never be model inputs.
    """
    labels = {
        "next_day_return": relative_change("next_close", "close"),
        "target": direction_label(col("close"), col("next_close")),
    }
    with_next_close = add_daily_return(add_next_close(bars, keys), keys)
    return with_next_close.withColumns(labels).drop("next_close")


def drop_unlabeled(bars: DataFrame) -> DataFrame:
    """Drop each series' last bar from the result of :func:`add_labels`; its label is unknown."""
    return bars.filter("has_next").drop("has_next")


def label_bars(bars: DataFrame, keys: Sequence[str] = SYMBOL) -> DataFrame:
    """Add returns and direction labels, dropping the last bar of each series."""
    return drop_unlabeled(add_labels(bars, keys))
