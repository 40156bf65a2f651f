"""Job that validates a stored labeled table before features are built from it."""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from barflow.operators.quality import validation_report
from barflow.operators.schema_census import build_schema_report
from barflow.sources.census import FileInventory
from barflow.sources.readers import (
    get_expected_table,
    read_validated,
    list_stored_types,
)
from barflow.sources.schemas import LABELED_BARS
from barflow.sources.staging import staged
from barflow.sources.writers import read_with_schema_of, write_table

REPORT_TABLE = "validation_report"
COLUMNS_TABLE = "validated_columns"

log = logging.getLogger(__name__)


def validate_labeled(
    spark: SparkSession,
    source: str,
    as_of: dt.date | None = None,
    source_format: str = "parquet",
    output_dir: str | None = None,
    symbol: str | None = None,
) -> DataFrame:
    """Log the columns and types of all files, and return the quality report, one row per series.

    If ``output_dir`` is set, also write the quality report and a schema report (the file count for
    each column and type) in the source format. ``symbol`` identifies the series for files that
    have no symbol column.
    """
    inventory = FileInventory(spark, source, source_format)
    labeled = read_validated(inventory, LABELED_BARS, symbol)
    log.info(
        "columns of %s: %s",
        source,
        ", ".join(map(" ".join, list_stored_types(inventory))),
    )
    report = validation_report(labeled, as_of or dt.date.today())
    if output_dir is None:
        return report
    schema_report = build_schema_report(
        inventory, get_expected_table(LABELED_BARS, symbol).required
    )
    with staged(spark, output_dir) as staging_dir:
        write_table(schema_report, f"{staging_dir}/{COLUMNS_TABLE}", source_format)
        write_table(report, f"{staging_dir}/{REPORT_TABLE}", source_format)
    return read_with_schema_of(report, f"{output_dir}/{REPORT_TABLE}", source_format)
