"""Publish the outputs of a daily run atomically as one release.

Each attempt writes to a new, uniquely named directory, then commits by placing a manifest next to
it. A release is visible only once its manifest exists. Tables are never moved, overwritten or
deleted, so earlier releases stay readable even if a later one fails.
"""

import datetime as dt
import json
import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from barflow.jobs.features import CONFIG_FILE, MATRIX_TABLE, refresh_features
from barflow.jobs.refresh import (
    CLEANED_TABLE,
    LABELED_TABLE,
    read_deliveries,
    write_bars,
)
from barflow.jobs.validation import REPORT_TABLE, validate_labeled
from barflow.operators.conform import Symbols, history_range
from barflow.operators.revisions import diff_feature_matrices
from barflow.sources import files
from barflow.sources.staging import StagingPath
from barflow.sources.workspace import create_small_df
from barflow.spec import DEFAULT_SPEC, FeatureSpec

RELEASES_FOLDER = "releases"
TABLES = (CLEANED_TABLE, LABELED_TABLE, REPORT_TABLE, MATRIX_TABLE)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Release:
    """A published release. ``folder`` has the same layout as a daily run's output directory."""

    as_of: dt.date
    folder: str
    row_counts: Mapping[str, int]

    def table(self, spark: SparkSession, name: str = MATRIX_TABLE) -> DataFrame:
        """Read a table from this release, by default the feature matrix."""
        return spark.read.parquet(f"{self.folder}/{name}")

    def spec(self, spark: SparkSession) -> FeatureSpec:
        """Load the feature spec used to build this release's feature matrix."""
        return FeatureSpec.from_config(
            files.read_json(spark, f"{self.folder}/{CONFIG_FILE}")
        )


def publish_release(
    spark: SparkSession,
    source: str,
    output_dir: str,
    symbols: Symbols = None,
    as_of: dt.date | None = None,
    spec: FeatureSpec = DEFAULT_SPEC,
    source_format: str = "parquet",
    buckets: int | None = None,
) -> DataFrame:
    """Run the daily job on data fetched before ``as_of``, and publish the output as a release.

    An existing release for the same date is left unchanged, so an interrupted run is safe to retry.
    Rows without ``fetched_at`` are treated as on time. Empty input raises ``ValueError`` and
    publishes nothing. Returns the :func:`release_log`.
    """
    as_of = as_of or dt.date.today()
    manifest_path = f"{output_dir}/{RELEASES_FOLDER}/{as_of}.json"
    if files.exists(spark, manifest_path):
        log.info("the release of %s has been published before", as_of)
        return release_log(spark, output_dir)

    deliveries = read_deliveries(
        spark, source, symbols, history_range(as_of), source_format
    )
    if "fetched_at" in deliveries.columns:
        deliveries = deliveries.filter(
            isnull("fetched_at") | (col("fetched_at") < as_of)
        )
    name = f"{as_of}-{uuid.uuid4().hex}"
    release_dir = StagingPath(f"{output_dir}/{RELEASES_FOLDER}/{name}")
    write_bars(deliveries, release_dir, symbols, buckets=buckets)
    validate_labeled(
        spark, f"{release_dir}/{LABELED_TABLE}", as_of, output_dir=release_dir
    )
    refresh_features(spark, f"{release_dir}/{LABELED_TABLE}", release_dir, spec)

    row_counts = {
        table: spark.read.parquet(f"{release_dir}/{table}").count() for table in TABLES
    }
    manifest = {"as_of": as_of.isoformat(), "folder": name, "row_counts": row_counts}
    files.write_text(
        spark, f"{release_dir}/_manifest.json", json.dumps(manifest, indent=2)
    )
    files.rename(spark, f"{release_dir}/_manifest.json", manifest_path)
    log.info("published the release of %s: %s", as_of, row_counts)
    return release_log(spark, output_dir)


def releases(spark: SparkSession, output_dir: str) -> list[Release]:
    """List the published releases in as-of date order. The last one is the current release."""
    root = f"{output_dir}/{RELEASES_FOLDER}"
    manifest_names = (
        name for name in files.child_names(spark, root) if name.endswith(".json")
    )
    return [
        Release(
            dt.date.fromisoformat(m["as_of"]), f"{root}/{m['folder']}", m["row_counts"]
        )
        for m in (files.read_json(spark, f"{root}/{name}") for name in manifest_names)
    ]


def get_current_release(
    spark: SparkSession, output_dir: str, as_of: dt.date | None = None
) -> Release:
    """Return the latest release, on or before ``as_of`` if given.

    Raises ``LookupError`` if there is none.
    """
    candidates = [
        r for r in releases(spark, output_dir) if r.as_of <= (as_of or dt.date.max)
    ]
    if not candidates:
        raise LookupError(
            f"{output_dir} has no release{f' up to {as_of}' if as_of else ''}"
        )
    return candidates[-1]


def release_log(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return one row per release with its as-of date, directory and table row counts."""
    published = releases(spark, output_dir)
    rows = ((r.as_of, r.folder, *map(r.row_counts.get, TABLES)) for r in published)
    count_columns = ", ".join(f"{table}_rows bigint" for table in TABLES)
    return create_small_df(spark, rows, f"as_of date, folder string, {count_columns}")


def release_changes(
    spark: SparkSession,
    output_dir: str,
    as_of: dt.date | None = None,
    since: dt.date | None = None,
) -> DataFrame:
    """Diff the feature matrices of two releases, by default the latest and its predecessor."""
    newer = get_current_release(spark, output_dir, as_of)
    older = get_current_release(
        spark, output_dir, since or newer.as_of - dt.timedelta(1)
    )
    return diff_feature_matrices(older.table(spark), newer.table(spark))


def find_orphaned_folders(spark: SparkSession, output_dir: str) -> list[str]:
    """List directories left by failed attempts. They are safe to delete while no job is running."""
    root = f"{output_dir}/{RELEASES_FOLDER}"
    published_dirs = {r.folder for r in releases(spark, output_dir)}
    paths = (f"{root}/{name}" for name in files.child_names(spark, root))
    return [
        path
        for path in paths
        if path not in published_dirs and not path.endswith(".json")
    ]
