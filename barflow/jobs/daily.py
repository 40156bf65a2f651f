"""Refresh, validation and feature generation as one restartable job."""

import datetime as dt
import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barflow.jobs.features import MATRIX_TABLE, refresh_features, write_features
from barflow.jobs.ingest import QUARANTINE_TABLE
from barflow.jobs.refresh import LABELED_TABLE, refresh_bars, write_bars
from barflow.jobs.validation import REPORT_TABLE, validate_labeled
from barflow.operators.conform import Symbols
from barflow.operators.downloads import (
    line_sequence_number,
    parse_downloads,
    get_rejected_downloads,
)
from barflow.sources import files
from barflow.sources.staging import staged
from barflow.sources.writers import read_with_schema_of, write_table
from barflow.spec import DEFAULT_SPEC, FeatureSpec

log = logging.getLogger(__name__)


def run_daily(
    spark: SparkSession,
    source: str,
    output_dir: str,
    symbols: Symbols = None,
    as_of: dt.date | None = None,
    spec: FeatureSpec = DEFAULT_SPEC,
    source_format: str = "parquet",
    output_format: str = "parquet",
    run_id: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Run the daily pipeline on raw bars and return the written feature matrix.

    Stages pass data through staged tables, and the outputs of all three are committed together at
    the end. An interrupted run therefore leaves the published tables unchanged and is safe to
    retry. Retry with the same ``run_id`` to skip completed stages. Raises ``ValueError`` if the
    input is empty. For ``buckets``, see :func:`~barflow.jobs.refresh.write_bars`.
    """
    as_of = as_of or dt.date.today()

    def run_stage(
        table_path: str, stage_func: Callable[[], DataFrame], can_skip: bool
    ) -> bool:
        # The success marker lives in the table directory, so overwriting the table clears it.
        marker_path = f"{table_path}/_finished_by_{run_id}"
        if can_skip and files.exists(spark, marker_path):
            log.info("run %s has already written %s", run_id, table_path)
            return True
        stage_func()
        if run_id is not None:
            files.write_text(spark, marker_path, "")
        return False

    with staged(spark, output_dir, run_id) as staging_dir:
        labeled_path = f"{staging_dir}/{LABELED_TABLE}"
        formats = (source_format, output_format)
        refresh = partial(
            refresh_bars, spark, source, staging_dir, symbols, as_of, *formats, buckets
        )
        validate = partial(
            validate_labeled, spark, labeled_path, as_of, output_format, staging_dir
        )
        refresh_skipped = run_stage(labeled_path, refresh, can_skip=run_id is not None)
        run_stage(f"{staging_dir}/{REPORT_TABLE}", validate, can_skip=refresh_skipped)
        matrix = refresh_features(
            spark, labeled_path, staging_dir, spec, output_format, output_format
        )
    log.info("the feature matrix for %s is in %s/%s", as_of, output_dir, MATRIX_TABLE)
    return read_with_schema_of(matrix, f"{output_dir}/{MATRIX_TABLE}", output_format)


def run_on_downloads(
    downloads: DataFrame,
    output_dir: str,
    as_of: dt.date | None = None,
    spec: FeatureSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Parse raw text downloads and build the feature matrix over their full date range.

    Each bar keeps the ``file_id`` of its last source line. Raises ``ValueError`` before writing
    anything if no bar can be labeled. For downloads stored as separate CSV or Parquet files, use
    :func:`run_daily` instead.
    """
    seq = line_sequence_number(col("file_id"), col("line_no"))
    parsed = parse_downloads(downloads).withColumn("seq", seq)
    with staged(downloads.sparkSession, output_dir) as staging_dir:
        labeled = write_bars(parsed, staging_dir, carry=["file_id"])
        write_table(
            get_rejected_downloads(downloads), f"{staging_dir}/{QUARANTINE_TABLE}"
        )
        labeled_path = f"{staging_dir}/{LABELED_TABLE}"
        validate_labeled(
            downloads.sparkSession, labeled_path, as_of, output_dir=staging_dir
        )
        matrix = write_features(labeled, staging_dir, spec, carry=["file_id"])
    return read_with_schema_of(matrix, f"{output_dir}/{MATRIX_TABLE}")
