"""Writers for plain Parquet and CSV tables. Each returns the table as read back from storage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter

from barflow.columns import SYMBOL
from barflow.sources.buckets import save_bucketed
from barflow.sources.formats import validate_format
from barflow.sources.readers import read_files
from barflow.sources.staging import replacement_for

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_table(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows``. A failed write leaves the old table intact."""
    writer = (
        create_writer(rows).mode("overwrite").option("partitionOverwriteMode", "static")
    )
    writer = writer.partitionBy(*partition_by)
    with replacement_for(rows.sparkSession, path) as target_path:
        if validate_format(file_format) == "parquet":
            writer.parquet(target_path)
        else:
            writer.options(**_CSV_OPTIONS).csv(target_path)
    return read_with_schema_of(rows, path, file_format)


def write_series(
    bars: DataFrame,
    path: str,
    file_format: str = "parquet",
    keys: Sequence[str] = SYMBOL,
    buckets: int = 0,
) -> DataFrame:
    """Overwrite a bar table, with each series sorted by date.

    The output of a per-series window is already partitioned and sorted this way, so each series
    is written to one file at no extra cost. Setting ``buckets`` for a Parquet table also lets
    callers of :func:`~barflow.sources.readers.read_table` avoid a shuffle on the series keys.
    """
    if not buckets or file_format != "parquet":
        return write_table(bars.sortWithinPartitions(*keys, "date"), path, file_format)
    writer = create_writer(bars.repartition(buckets, *keys))
    with replacement_for(bars.sparkSession, path) as target_path:
        save_bucketed(bars.sparkSession, writer, target_path, keys, buckets)
    return read_with_schema_of(bars, path)


def create_writer(rows: DataFrame) -> DataFrameWriter:
    """Create a writer that disables Parquet dictionary encoding for doubles, which rarely repeat."""
    double_columns = (name for name, data_type in rows.dtypes if data_type == "double")
    return rows.write.options(
        **{f"parquet.enable.dictionary#{name}": False for name in double_columns}
    )


def read_with_schema_of(
    rows: DataFrame, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the table at ``path`` using the schema of ``rows``."""
    if file_format == "parquet":
        return (
            rows.sparkSession.read.schema(rows.schema)
            .parquet(path)
            .select(*rows.columns)
        )
    return read_files(rows.sparkSession, path, rows.schema, file_format).select(
        *rows.columns
    )
