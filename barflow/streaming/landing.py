"""Stream a directory of Parquet files, validating and casting each file by its footer schema.

A regular file stream assumes a single schema. It reads a column missing from a file as null, which
cleaning then forward-fills with an earlier day's prices. To avoid this, only file paths are
streamed here, and each micro-batch reads its files the same way the batch jobs do.
"""

import dataclasses

from pyspark.sql import DataFrame, SparkSession

from barflow.sources.census import FileInventory
from barflow.sources.readers import read_with_full_schema, stream_files
from barflow.sources.schemas import Table
from barflow.sources.workspace import create_small_df

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class LandingSource:
    """Streaming source for ``table``'s Parquet files at ``path``. Batches default to all new files.

    Files may differ in column spelling, order and types. A file that is unreadable or lacks a
    required column fails the stream, with an error naming the file, before its batch writes
    anything; fix or remove the file and restart. A table's ``seq`` column is also required, since
    nothing else orders its rows across batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table: Table,
        files_per_batch: int | None = None,
    ) -> None:
        self.sparkSession = spark
        self.path = path
        self.schema = table.schema
        optional_columns = tuple(name for name in table.optional if name != "seq")
        self.table = dataclasses.replace(table, optional=optional_columns)
        self.arrivals = stream_files(
            spark, path, "binaryFile", _BINARY_FILE_SCHEMA, files_per_batch
        )[["path"]]

    def rows_of(self, paths_df: DataFrame) -> DataFrame:
        """Read the files listed in one micro-batch of :attr:`arrivals`."""
        # Safe to collect: the file source already planned the batch from this same list.
        paths = [path for (path,) in paths_df.collect()]
        if not paths:
            return no_rows(self)
        return read_with_full_schema(
            FileInventory(self.sparkSession, self.path, only=paths), self.table
        )


StreamSource = DataFrame | LandingSource


def no_rows(source: StreamSource) -> DataFrame:
    """Return an empty DataFrame with the source's schema."""
    return create_small_df(source.sparkSession, [], source.schema)
