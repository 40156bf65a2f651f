"""Conform bars from any provider to the standard schema, and filter them by symbol and date."""

import datetime as dt
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barflow.columns import BAR_VALUES, OHLCV, SYMBOL
from barflow.functions.bars import in_date_range
from barflow.functions.numeric import finite_or_null
from barflow.operators.joins import lookup_join

REQUIRED_COLUMNS = ("date", *OHLCV)
HISTORY_DAYS = 730

Symbols = DataFrame | Collection[str] | None


def standard_name(name: str) -> str:
    """Convert a column name to lower case with underscores: ``Adj Close`` becomes ``adj_close``."""
    return name.lower().replace(" ", "_")


def standardize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its standard name."""
    return df.toDF(*map(standard_name, df.columns))


def require_columns(
    df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return ``df``, or raise ``ValueError`` if a required column is missing. Triggers no job."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise ValueError(f"required columns are absent: {', '.join(missing)}")
    return df


def require_rows(df: DataFrame, description: str = "rows") -> DataFrame:
    """Return ``df``, or raise ``ValueError`` if it is empty. Scans only up to the first row."""
    if df.isEmpty():
        raise ValueError(f"found no {description}")
    return df


def select_ohlcv(df: DataFrame, keys: Sequence[str] = SYMBOL) -> DataFrame:
    """Select the bar columns in standard order, including ``seq`` and ``adj_close`` if present."""
    require_columns(df, (*keys, *REQUIRED_COLUMNS))
    output_cols = ("seq", *keys, "date", *BAR_VALUES)
    return df.select(*(name for name in output_cols if name in df.columns))


def normalize_date(df: DataFrame) -> DataFrame:
    """Drop the time of day. Strings are cast directly, so a UTC offset cannot shift the date."""
    return df.withColumn("date", col("date").cast("date"))


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in every floating-point column."""
    float_cols = [
        name for name, data_type in df.dtypes if data_type in ("double", "float")
    ]
    return df.withColumns(
        {name: finite_or_null(df[f"`{name}`"]) for name in float_cols}
    )


def history_range(as_of: dt.date, days: int = HISTORY_DAYS) -> tuple[dt.date, dt.date]:
    """Return the inclusive start and exclusive end of the ``days`` days before ``as_of``."""
    return as_of - dt.timedelta(days=days), as_of


def get_tracked_symbols(instruments_df: DataFrame) -> DataFrame:
    """Return the symbols covered by the daily refresh."""
    return instruments_df.filter("tracked").select("symbol")


def filter_symbols(df: DataFrame, symbols: Symbols) -> DataFrame:
    """Filter ``df`` to ``symbols``, which is a collection, a DataFrame, or ``None`` for all.

    A symbol table can be large, so Spark is left to choose the join strategy based on its size.
    """
    if symbols is None:
        return df
    if isinstance(symbols, DataFrame):
        return df.join(symbols.select("symbol"), "symbol", "left_semi").select(
            *df.columns
        )
    return df.filter(col("symbol").isin(*symbols))


def select_bars(
    deliveries_df: DataFrame, symbols: Symbols, start: dt.date, end: dt.date
) -> DataFrame:
    """Return the uncleaned deliveries for ``symbols`` in ``[start, end)``, in the standard schema.

    Repeated deliveries of one symbol can cause skew, so a join with a large symbol table is salted.
    """
    bars_df = normalize_date(
        select_ohlcv(deliveries_df).filter(in_date_range(start, end))
    )
    if not isinstance(symbols, DataFrame):
        return filter_symbols(bars_df, symbols)
    symbols_df = symbols.select("symbol")
    matched_df = lookup_join(
        bars_df, symbols_df, "symbol", "left_semi", spread_by=bars_df.columns
    )
    return matched_df.select(*bars_df.columns)
