"""Bucketed Parquet tables that can be read without a shuffle or a persistent catalog entry.

Spark stores the bucket spec only in its catalog. This module stores it in a sidecar metadata file
and registers a temporary catalog entry just long enough to plan a write or a scan. Other readers
see the directory as a plain Parquet table.
"""

import hashlib
import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from barflow.sources import files

BUCKET_METADATA_FILE = "_buckets.json"


def default_bucket_count(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, capped at Spark's maximum bucket count."""
    conf_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    return min(int(spark.conf.get(key)) for key in conf_keys)


def save_bucketed(
    spark: SparkSession,
    writer: DataFrameWriter,
    path: str,
    keys: Sequence[str],
    num_buckets: int,
) -> None:
    """Overwrite ``path`` with one file per bucket, each sorted by ``keys`` and date.

    The writer's DataFrame must be hash-partitioned by ``keys`` into ``num_buckets`` partitions.
    """
    with _temp_table_name(spark) as table_name:
        writer = writer.bucketBy(num_buckets, *keys).sortBy(*keys, "date")
        writer.saveAsTable(
            table_name, "parquet", "overwrite", path=files.qualify_path(spark, path)
        )
    metadata = {
        "keys": list(keys),
        "buckets": num_buckets,
        "files": _hash_file_names(spark, path),
    }
    files.write_text(spark, f"{path}/{BUCKET_METADATA_FILE}", json.dumps(metadata))


def read_bucketed(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame | None:
    """Read a table written by :func:`save_bucketed`; ``None`` if its metadata is missing or stale.

    Windows, aggregations and joins on the bucket keys then need no shuffle.
    """
    metadata = files.read_json(spark, f"{path}/{BUCKET_METADATA_FILE}")
    if metadata is None or metadata["files"] != _hash_file_names(spark, path):
        return None
    keys = ", ".join(metadata["keys"])
    location = files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(f"""CREATE TABLE {table_name} ({schema_ddl}) USING parquet
            CLUSTERED BY ({keys}) SORTED BY ({keys}, date) INTO {metadata["buckets"]:d} BUCKETS
            LOCATION '{location}'""")
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, keeping its files."""
    table_name = f"barflow_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _hash_file_names(spark: SparkSession, path: str) -> str:
    names = (
        name
        for name in files.child_names(spark, path)
        if not name.startswith(("_", "."))
    )
    return hashlib.sha256("/".join(names).encode()).hexdigest()
