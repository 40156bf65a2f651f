"""Upserts by key on plain Parquet, which has no native MERGE support."""

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, isnull, lit, row_number
from pyspark.sql.types import StructType

from barflow.functions.bars import month_start
from barflow.functions.numeric import all_of
from barflow.sources import files
from barflow.sources.lookup import ALL_DATES, KeyLookup, DateSpan
from barflow.sources.monthly import MONTH, list_month_partitions, date_span_filter
from barflow.sources.workspace import create_small_df
from barflow.sources.writers import create_writer

VERSION_COLUMN = "table_version"
_TOMBSTONE_COLUMN = "removed"
_CHANGES, _SNAPSHOT = "changes", "snapshot"

# Filters stored rows. Must depend only on the key columns.
RowSelector = Callable[[DataFrame], DataFrame]


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus later changes.

    An upsert is atomic: it writes only its own rows to a new directory, which becomes visible once
    Spark writes the ``_SUCCESS`` marker. Each upsert has a version, such as a streaming batch id.
    Replaying a committed version is a no-op, which makes restarts safe.
    Every ``snapshot_every`` upserts, changes are compacted into a new snapshot to keep reads fast.
    Files are never deleted; :meth:`superseded_folders` lists the directories safe to clean up.

    If ``date`` is a key, the table is partitioned by month. Reads are then pruned to the months in
    the requested date span, and a snapshot contains only the months that changed.

    Keys must not be null. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        snapshot_every: int = 20,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        self._partitions = [MONTH] if "date" in self.keys else []

    def latest_version(self, before: int | None = None) -> int | None:
        """Return the latest committed version, or the latest one prior to version ``before``."""
        committed = filter(self._is_finished, reversed(self._folders(before)))
        return next(map(_parse_version, committed), None)

    def next_version(self) -> int:
        """Return the version after the latest committed one, or 0 if there is none."""
        latest = self.latest_version()
        return 0 if latest is None else latest + 1

    def read(self, before: int | None = None, span: DateSpan = ALL_DATES) -> DataFrame:
        """Read the rows dated within ``span``, either current or prior to version ``before``."""
        return self.read_versioned(before, span).drop(VERSION_COLUMN)

    def read_versioned(
        self,
        before: int | None = None,
        span: DateSpan = ALL_DATES,
        selector: RowSelector | None = None,
    ) -> DataFrame:
        """Like :meth:`read`, but include the version that last wrote each row in ``table_version``.

        ``selector`` runs before the snapshot and changes are merged, so only its rows are shuffled.
        """
        rows = self._newest(*self._live(before), selector)
        if span != ALL_DATES:
            rows = rows.filter(date_span_filter(span))
        return rows.filter(~col(_TOMBSTONE_COLUMN)).drop(
            _TOMBSTONE_COLUMN, *self._partitions
        )

    def written_by(self, version: int) -> DataFrame:
        """Return the rows inserted or updated by a committed version."""
        rows = self._scan([_folder_name(version, _CHANGES)])
        return rows.filter(~col(_TOMBSTONE_COLUMN)).drop(
            VERSION_COLUMN, _TOMBSTONE_COLUMN, *self._partitions
        )

    def displaced_by(self, version: int) -> DataFrame:
        """Return the previous values of the rows updated or deleted by a committed version."""
        changes_df = self._scan([_folder_name(version, _CHANGES)])
        return self.matching(KeyLookup(changes_df, *self.keys), before=version)

    def matching(self, lookup: KeyLookup, before: int | None = None) -> DataFrame:
        """Return the rows whose keys are in ``lookup``."""
        if self.latest_version(before) is None:
            return self.read(before)
        return lookup.within(self.read(before, lookup.span))

    def differing(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` that are new or differ from the stored row with the same key."""
        stored_df = self.read().toDF(*(f"stored_{name}" for name in self.schema.names))
        value_columns = [name for name in self.schema.names if name not in self.keys]
        same_key = [col(name) == col(f"stored_{name}") for name in self.keys]
        same_values = [
            col(name).eqNullSafe(col(f"stored_{name}")) for name in value_columns
        ]
        return rows.join(stored_df, all_of(same_key + same_values), "left_anti")

    def upsert(
        self,
        rows: DataFrame,
        version: int | None = None,
        remove_if: Column | None = None,
    ) -> int:
        """Insert or update ``rows``, which must have unique keys, and return the version.

        Rows matching ``remove_if`` are written as tombstones, which delete their keys.
        """
        next_version = self.next_version()
        version = next_version if version is None else version
        if version >= next_version:
            is_deleted = lit(False) if remove_if is None else remove_if
            version_col = lit(version).cast("bigint").alias(VERSION_COLUMN)
            changes_df = rows.select(
                *self.schema.names, version_col, is_deleted.alias(_TOMBSTONE_COLUMN)
            )
            self._write(changes_df, _folder_name(version, _CHANGES))
            self._snapshot_if_due(version)
        return version

    def replace(self, rows: DataFrame, where: Column | str = "true") -> int:
        """Replace the stored rows matching ``where`` with ``rows`` in a single upsert."""
        source_df = rows.select(*self.schema.names, lit(True).alias("_stays"))
        joined_df = source_df.join(
            self.read().filter(where).select(*self.keys), self.keys, "full"
        )
        return self.upsert(joined_df, remove_if=isnull("_stays"))

    def superseded_folders(self) -> list[str]:
        """List the directories no longer needed to read the table or replay the last upsert."""
        before = self.latest_version()
        base, changes = self._live(before)
        older_folders = [name for name in self._folders(before) if name not in changes]
        subpaths = (
            subpath for name in older_folders for subpath in self._parts(name).values()
        )
        return [f"{self.path}/{subpath}" for subpath in subpaths if subpath not in base]

    def _snapshot_if_due(self, version: int) -> None:
        if len(self._folders()) <= self.snapshot_every:
            return
        base, changes = self._live()
        if len(changes) >= self.snapshot_every:
            rows = self._newest(base, changes)
            if self._partitions:
                months = self._scan(changes).select(MONTH).distinct().collect()
                rows = rows.filter(
                    col(MONTH).isin([month for (month,) in months])
                ).drop(MONTH)
            self._write(rows, _folder_name(version, _SNAPSHOT))

    def _newest(
        self,
        base: Sequence[str],
        changes: Sequence[str],
        selector: RowSelector | None = None,
    ) -> DataFrame:
        """Return the latest row per key. Keeps tombstones so emptied months stay in snapshots."""
        selector = selector or (lambda df: df)
        base_df = selector(self._scan(base))
        if not changes:
            return base_df
        # Including the month in the join keys lets a month filter be pushed down to both scans.
        changes_df = selector(self._scan(changes))
        keys = self.keys + self._partitions
        unchanged_df = base_df.join(changes_df, keys, "left_anti").select(
            *base_df.columns
        )
        if len(changes) > 1:
            newest_first = Window.partitionBy(*keys).orderBy(desc(VERSION_COLUMN))
            changes_df = changes_df.withColumn("_age", row_number().over(newest_first))
            changes_df = changes_df.filter("_age = 1").drop("_age")
        return unchanged_df.unionByName(changes_df)

    def _write(self, rows: DataFrame, folder: str) -> None:
        if self._partitions:
            # Sort by symbol so that Parquet statistics can skip data when reading a few symbols.
            rows = rows.select("*", month_start()).hint("rebalance", MONTH)
            rows = rows.sortWithinPartitions(MONTH, "symbol", "date")
        writer = create_writer(rows).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(
            *self._partitions
        )
        writer.mode("overwrite").parquet(f"{self.path}/{folder}")

    def _scan(self, subpaths: Sequence[str]) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add(VERSION_COLUMN, "long")
            .add(_TOMBSTONE_COLUMN, "boolean")
        )
        if self._partitions:
            schema.add(MONTH, "date")
        if not subpaths:
            return create_small_df(self.spark, [], schema)
        # ignoreInvalidPartitionPaths lets one scan read month partitions from several versions.
        reader = self.spark.read.options(
            basePath=self.path, ignoreInvalidPartitionPaths=True
        )
        return reader.schema(schema).parquet(
            *(f"{self.path}/{subpath}" for subpath in subpaths)
        )

    def _live(self, before: int | None = None) -> tuple[list[str], list[str]]:
        """Return the path of each month's latest full copy, and the later change directories."""
        folders = self._folders(before)
        first_commit = next(filter(self._is_finished, folders), None)
        if first_commit is None:
            return [], []
        snapshots = [
            first_commit,
            *(n for n in folders if n.endswith(_SNAPSHOT) and self._is_finished(n)),
        ]
        base = {
            month: subpath
            for name in snapshots
            for month, subpath in self._parts(name).items()
        }
        return list(base.values()), [
            n for n in folders if n > snapshots[-1] and self._is_finished(n)
        ]

    def _parts(self, folder: str) -> dict[dt.date | None, str]:
        if not self._partitions:
            return {None: folder}
        months = list_month_partitions(self.spark, f"{self.path}/{folder}")
        return {month: f"{folder}/{MONTH}={month}" for month in months}

    def _folders(self, before: int | None = None) -> list[str]:
        names = files.child_names(self.spark, self.path)
        version_folders = (
            name for name in names if name.endswith((_CHANGES, _SNAPSHOT))
        )
        return [
            name
            for name in version_folders
            if before is None or _parse_version(name) < before
        ]

    def _is_finished(self, folder: str) -> bool:
        return files.exists(self.spark, f"{self.path}/{folder}/_SUCCESS")


def _folder_name(version: int, suffix: str) -> str:
    return f"{version:012d}-{suffix}"


def _parse_version(folder: str) -> int:
    return int(folder.partition("-")[0])
