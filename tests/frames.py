"""Helpers for building small test DataFrames and inspecting results."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barflow.sources.workspace import create_small_df
from tests.market import weekdays

BARS_SCHEMA = "symbol string, date date, open double, high double, low double, close double, volume bigint"
DELIVERIES_SCHEMA = f"seq bigint, {BARS_SCHEMA}"


def jan(day: int) -> dt.date:
    """Return the given day of January 2024."""
    return dt.date(2024, 1, day)


def make_bars(
    spark: SparkSession, closes: Sequence[float | None], symbol: str = "A"
) -> DataFrame:
    """Build one symbol's bars with the given closes on consecutive weekdays from 2 January 2024."""
    dates = weekdays(jan(2), len(closes))
    rows = [
        (symbol, date, 1.0, 999.0, -9.0, close, 100 + i)
        for i, (date, close) in enumerate(zip(dates, closes))
    ]
    return create_small_df(spark, rows, BARS_SCHEMA)


def make_deliveries(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Deliveries from (symbol, date, close, volume) in order of arrival; all prices are equal."""
    full_rows = [
        (seq, symbol, date, *[close] * 4, volume)
        for seq, (symbol, date, close, volume) in enumerate(rows)
    ]
    return create_small_df(spark, full_rows, DELIVERIES_SCHEMA)


def zigzag_closes(count: int) -> list[float]:
    """Return positive closing prices that change every day."""
    return [100.0 + i % 7 * 3 - i % 3 for i in range(count)]


def column(df: DataFrame, name: str, order: str = "date") -> list:
    """Collect the values of one column, sorted by the ``order`` column."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order])]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
