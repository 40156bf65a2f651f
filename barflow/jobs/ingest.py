"""Jobs that load provider data into stored bar tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, lit, struct, when

from barflow.columns import BAR_KEY, BAR_VALUES, SYMBOL
from barflow.functions.rolling import date_window
from barflow.operators.calendars import (
    CALENDAR_SCHEMA,
    lookback_start_date,
    extend_calendars,
)
from barflow.operators.cleaning import get_latest_daily_values, build_bar_upserts
from barflow.operators.conform import Symbols, filter_symbols
from barflow.operators.downloads import parse_accepted_downloads, get_rejected_downloads
from barflow.sources.keyed_table import VERSION_COLUMN, KeyedTable
from barflow.sources.lookup import SinceLookup
from barflow.sources.schemas import BAR_COLUMNS
from barflow.sources.staging import staged
from barflow.sources.writers import read_with_schema_of, write_table

PARSED_TABLE = "downloaded_bars"
QUARANTINE_TABLE = "quarantined_downloads"
MERGED_TABLE = "merged_bars"
CALENDARS_TABLE = "merged_bar_calendars"


def ingest_downloads(downloads: DataFrame, output_dir: str) -> DataFrame:
    """Parse downloaded text into typed bars, overwrite their table and quarantine invalid files."""
    with staged(downloads.sparkSession, output_dir) as staging_dir:
        rejected = write_table(
            get_rejected_downloads(downloads), f"{staging_dir}/{QUARANTINE_TABLE}"
        )
        accepted = downloads.join(rejected.select("file_id"), "file_id", "left_anti")
        bars = write_table(
            parse_accepted_downloads(accepted), f"{staging_dir}/{PARSED_TABLE}"
        )
    return read_with_schema_of(bars, f"{output_dir}/{PARSED_TABLE}")


class MergedBars:
    """A table of cleaned bars that merges new, late and corrected deliveries incrementally.

    For each incoming symbol, a merge reads only the bars from the earliest incoming date onward,
    plus the required lookback. The cost of adding a day is therefore independent of history length.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        seq_columns = ", ".join(f"{name}_seq bigint" for name in BAR_VALUES)
        schema = f"{BAR_COLUMNS}, {seq_columns}, changed boolean"
        self.table = KeyedTable(spark, f"{output_dir}/{MERGED_TABLE}", schema, BAR_KEY)
        # Snapshot often: most merges touch most symbols, so storing deltas saves little.
        self.calendars = KeyedTable(
            spark,
            f"{output_dir}/{CALENDARS_TABLE}",
            CALENDAR_SCHEMA,
            SYMBOL,
            snapshot_every=4,
        )

    def merge(
        self, deliveries: DataFrame, version: int | None = None, symbols: Symbols = None
    ) -> int:
        """Upsert deliveries and return the table version.

        The resulting table is the same as if all deliveries so far were cleaned in one batch.
        """
        incoming = filter_symbols(get_latest_daily_values(deliveries), symbols)
        return self._merge(incoming, self._lookup(incoming, 1), version)

    def take_in(
        self, deliveries: DataFrame, version: int, lookback: int, lookahead: int
    ) -> DataFrame:
        """:meth:`merge` a batch and return its :meth:`changed_series`, with one lookup for both."""
        incoming = get_latest_daily_values(deliveries)
        lookup = self._lookup(incoming, max(lookback + lookahead, 1))
        self._merge(incoming, lookup, version)
        return self._marked_stale(lookup, version, lookback, lookahead)

    def reached_by(
        self, incoming: DataFrame, lookback: int, before: int | None = None
    ) -> DataFrame:
        """Return the stored bars that ``incoming`` can affect, plus ``lookback`` earlier bars.

        The earlier bars cannot be affected and are flagged as ``final``.
        """
        return self._stored(self._lookup(incoming, lookback), before)

    def compared_with(self, version: int) -> DataFrame:
        """Return all bars and their ``change`` since a version: inserted, updated or unchanged."""
        values = struct(*BAR_VALUES)
        previous = self.table.read(before=version + 1).select(
            *BAR_KEY, values.alias("then")
        )
        change_type = when(isnull("then"), "inserted").when(
            values == col("then"), "unchanged"
        )
        bars = self.table.read().join(previous, list(BAR_KEY), "left")
        return bars.select(
            *BAR_KEY, *BAR_VALUES, change_type.otherwise("updated").alias("change")
        )

    def changed_series(self, version: int, lookback: int, lookahead: int) -> DataFrame:
        """Return the bars changed by a merge and their neighbors, for updating derived tables.

        A derived row that depends on ``lookback`` preceding and ``lookahead`` following bars is
        ``stale`` if any bar in that window changed. Only stale rows need to be rewritten, and only
        they are guaranteed to have their full window in the result.
        """
        lookup = self._lookup(
            self.table.written_by(version).filter("changed"), lookback + lookahead
        )
        return self._marked_stale(lookup, version, lookback, lookahead)

    def _lookup(self, bar_keys: DataFrame, lookback: int) -> SinceLookup | None:
        """Build a lookup of each symbol's read start date, or ``None`` if nothing is stored yet."""
        if self.table.latest_version() is None:
            return None
        self._update_calendars()
        first_dates = bar_keys.groupBy("symbol").agg(F.min("date").alias("first_date"))
        since = lookback_start_date(col("first_date"), lookback).alias("since")
        with_calendars = first_dates.join(self.calendars.read(), "symbol", "left")
        return SinceLookup(with_calendars.select(*first_dates.columns, since))

    def _stored(
        self, lookup: SinceLookup | None, before: int | None = None
    ) -> DataFrame:
        if lookup is None:
            return self.table.read_versioned(before).withColumn("final", lit(False))
        bars = lookup.within(
            self.table.read_versioned(before, lookup.span, lookup.pick)
        )
        return bars.withColumn("final", col("date") < col("first_date")).drop(
            "first_date"
        )

    def _merge(
        self, incoming: DataFrame, lookup: SinceLookup | None, version: int | None
    ) -> int:
        version = self.table.upsert(
            build_bar_upserts(self._stored(lookup), incoming), version
        )
        self._update_calendars()
        return version

    def _marked_stale(
        self, lookup: SinceLookup | None, version: int, lookback: int, lookahead: int
    ) -> DataFrame:
        if self.table.latest_version(before=version) is None:
            bars = self.table.written_by(version).filter("changed")
            return bars.select(*BAR_KEY, *BAR_VALUES, lit(True).alias("stale"))
        bars = self._stored(lookup, before=version + 1)
        is_changed = (col(VERSION_COLUMN) == version) & col("changed")
        is_stale = bool_or(is_changed).over(
            date_window(bars).rowsBetween(-lookback, lookahead)
        )
        return bars.select(*BAR_KEY, *BAR_VALUES, is_stale.alias("stale"))

    def _update_calendars(self) -> None:
        """Add the dates of the latest merge to the calendars, unless they are up to date."""
        version = self.table.latest_version()
        if version != self.calendars.latest_version():
            merged = self.table.written_by(version)
            self.calendars.upsert(
                extend_calendars(self.calendars.read(), merged), version
            )
