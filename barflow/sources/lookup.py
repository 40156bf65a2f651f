"""Look up the rows of a large stored table that are affected by an incremental batch.

A join alone would scan the whole table. A lookup therefore also exposes its date span, for pruning
month partitions, and adds a simple filter that Spark can push down to Parquet.
"""

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit

from barflow.sources.workspace import broadcast_if_small, create_small_df

MAX_LISTED_SYMBOLS = 100
# Date bounds for up to this many symbols are cached on the driver to avoid rescanning the batch.
MAX_KEPT_SYMBOLS = 20_000

DateSpan = tuple[dt.date, dt.date]
ALL_DATES: DateSpan = (dt.date.min, dt.date.max)
NO_DATES: DateSpan = (dt.date.max, dt.date.min)


class KeyLookup:
    """A lookup by the keys of a batch: ``symbol``, and optionally ``date`` and other columns."""

    def __init__(self, batch_df: DataFrame, *keys: str) -> None:
        self.wanted = batch_df.select(*keys)
        self._is_dated = "date" in keys

    @property
    def span(self) -> DateSpan:
        """The minimum and maximum date to look up."""
        if not self._is_dated:
            return ALL_DATES
        return (
            (self._earliest[0].since, self._last_date) if self._earliest else NO_DATES
        )

    def within(self, stored_df: DataFrame) -> DataFrame:
        """Return the rows of ``stored_df`` that match a lookup key."""
        keys = self.wanted.distinct()
        matched_df = self.candidates(stored_df).join(keys, keys.columns, "left_semi")
        return matched_df.select(*stored_df.columns)

    def candidates(self, stored_df: DataFrame) -> DataFrame:
        """Prefilter to a superset of each symbol's rows from its earliest lookup date onward.

        The symbols with the earliest dates are listed explicitly in the filter, so that a few late
        corrections do not widen the scanned date range for all other symbols.
        """
        listed, condition = self._earliest[:MAX_LISTED_SYMBOLS], lit(False)
        if len(self._earliest) > len(listed):
            cutoff = self._earliest[len(listed)].since
            listed, condition = [
                row for row in listed if row.since != cutoff
            ], self._from(cutoff)
        if listed:
            is_listed = col("symbol").isin([row.symbol for row in listed])
            condition |= is_listed & self._from(listed[0].since)
        return stored_df.filter(condition)

    def _from(self, since: dt.date) -> Column:
        return col("date") >= since if self._is_dated else lit(True)

    def _by_symbol(self) -> DataFrame:
        date = col("date") if self._is_dated else lit(None)
        bounds = F.min(date).alias("since"), F.max(date).alias("until")
        return self.wanted.groupBy("symbol").agg(*bounds)

    @cached_property
    def _earliest(self) -> list[Row]:
        limit = max(MAX_LISTED_SYMBOLS, MAX_KEPT_SYMBOLS) + 1
        return self._by_symbol().orderBy("since").take(limit)

    @property
    def _knows_every_symbol(self) -> bool:
        return len(self._earliest) <= MAX_KEPT_SYMBOLS

    @cached_property
    def _last_date(self) -> dt.date:
        if self._knows_every_symbol:
            return max(row.until for row in self._earliest)
        return self.wanted.agg(F.max("date")).first()[0]


class SinceLookup(KeyLookup):
    """A lookup of each symbol's rows on or after its ``since`` date in ``starts_df``."""

    _last_date = dt.date.max

    def __init__(self, starts_df: DataFrame) -> None:
        super().__init__(starts_df.withColumnRenamed("since", "date"), "symbol", "date")
        self.starts = starts_df

    def within(self, stored_df: DataFrame) -> DataFrame:
        """Return the rows dated on or after ``since``, joined with the other ``starts`` columns."""
        joined_df = self.candidates(stored_df).join(self._joined_starts, "symbol")
        return joined_df.filter("date >= since").drop("since")

    def pick(self, stored_df: DataFrame) -> DataFrame:
        """Return the same rows as :meth:`within`, without adding columns.

        Spark pushes a downstream anti join below an inner join, but not below this semi join.
        """
        starts_df = self._joined_starts.select(col("symbol").alias("_wanted"), "since")
        join_condition = expr("symbol = _wanted AND date >= since")
        return self.candidates(stored_df).join(starts_df, join_condition, "left_semi")

    @cached_property
    def _joined_starts(self) -> DataFrame:
        starts_df = self.starts
        if self._knows_every_symbol:
            return broadcast(
                create_small_df(
                    starts_df.sparkSession, self._earliest, starts_df.schema
                )
            )
        return broadcast_if_small(starts_df)

    def _by_symbol(self) -> DataFrame:
        return self.starts
