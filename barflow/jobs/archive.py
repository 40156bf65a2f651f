"""Jobs for an archive of downloaded files whose schema has drifted over time."""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from barflow.columns import BAR_VALUES
from barflow.operators.conform import REQUIRED_COLUMNS, history_range
from barflow.operators.schema_census import schema_census
from barflow.sources.census import FileInventory
from barflow.sources.readers import read_permissive
from barflow.sources.schemas import ARCHIVED_BARS
from barflow.sources.staging import staged
from barflow.sources.writers import read_with_schema_of, write_table

ARCHIVE_TABLE = ARCHIVED_BARS.name
REJECTED_TABLE = "rejected_files"
CENSUS_TABLE = "schema_census"
FILE_COLUMNS_TABLE = "file_columns"
REJECTED_VALUES_TABLE = "rejected_values"

log = logging.getLogger(__name__)


def load_archive(
    spark: SparkSession,
    source: str,
    output_dir: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    strict: bool = False,
    source_format: str = "parquet",
    symbol: str | None = None,
) -> DataFrame:
    """Load bars in ``[start, end)`` from downloaded files into one table with a fixed schema.

    The range defaults to the two years before today. Each file is validated individually before
    any bars are written. A file is skipped and listed in ``rejected_files`` if it is unreadable,
    or if a date, price or volume column is missing, duplicated or of an incompatible type. A
    malformed value, such as a close of ``n/a`` or a fractional volume, rejects only its row; see
    :func:`rejected_values`. In ``strict`` mode, both cases raise ``ValueError`` instead.
    Nulls are not filled and duplicate dates are kept. ``symbol`` supplies the symbol for files
    without a symbol column.
    """
    inventory = FileInventory(spark, source, source_format)
    if strict:
        inventory.require(ARCHIVED_BARS)
    for layout in inventory.layouts:
        if reason := layout.defect(ARCHIVED_BARS):
            log.warning(
                "%s in %d files such as %s",
                reason,
                layout.file_count,
                layout.first_file,
            )

    default_start, end = history_range(end or dt.date.today())
    bars, malformed = read_permissive(
        inventory, ARCHIVED_BARS, symbol, (start or default_start, end)
    )
    if strict and (bad_row := malformed.first()):
        raise ValueError(
            f"malformed {bad_row.column_name}: {bad_row.value} in {bad_row.file}"
        )
    with staged(spark, output_dir) as staging_dir:
        write_table(
            inventory.rejected_files(ARCHIVED_BARS), f"{staging_dir}/{REJECTED_TABLE}"
        )
        rejected = write_table(
            malformed.drop(*BAR_VALUES), f"{staging_dir}/{REJECTED_VALUES_TABLE}"
        )
        if rejected_count := rejected.count():
            log.warning("left out the rows of %d malformed values", rejected_count)
        write_table(bars, f"{staging_dir}/{ARCHIVE_TABLE}")
    return read_with_schema_of(bars, f"{output_dir}/{ARCHIVE_TABLE}")


def rejected_values(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the malformed values whose rows were rejected by the last archive load.

    Each record has the source row's ``seq``, ``symbol`` and ``date`` where valid, along with the
    ``column_name``, source ``data_type``, raw string ``value`` and ``file``.
    """
    return spark.read.parquet(f"{output_dir}/{REJECTED_VALUES_TABLE}")


def inspect_archive(spark: SparkSession, source: str, output_dir: str) -> DataFrame:
    """Report the columns, types and schema conflicts in a directory of Parquet bar files.

    Also writes ``file_columns``, which traces each report row back to its source files.
    """
    inventory = FileInventory(spark, source)
    report = schema_census(inventory, REQUIRED_COLUMNS)
    with staged(spark, output_dir) as staging_dir:
        write_table(inventory.file_columns(), f"{staging_dir}/{FILE_COLUMNS_TABLE}")
        write_table(report, f"{staging_dir}/{CENSUS_TABLE}")
    return read_with_schema_of(report, f"{output_dir}/{CENSUS_TABLE}")
