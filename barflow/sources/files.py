"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

import json
from typing import Any
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory, rather than a file or a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(hadoop_path)
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return sorted(path.rpartition("/")[2] for path in _fetch_java_strings(spark, paths))


def full_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, as Spark resolves it, for use outside the JVM."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified Hadoop path, as Spark resolves it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def count_input_files(rows: DataFrame) -> int:
    """Count a DataFrame's input files without triggering a Spark job."""
    return len(rows._jdf.inputFiles())


def list_input_files(rows: DataFrame, count: int | None = None) -> list[str]:
    """List up to ``count`` input files as Hadoop paths, without triggering a Spark job."""
    uris = _fetch_java_strings(rows.sparkSession, rows._jdf.inputFiles(), count)
    return [unquote(uri.replace(":///", ":/", 1)) for uri in uris]


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or directory to a path that must not exist yet, creating parent directories."""
    (fs, source), (_, target) = _resolve_hadoop_path(spark, path), _resolve_hadoop_path(
        spark, new_path
    )
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"cannot move {path} to {new_path}")


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a small JSON file. Return ``None`` if it is missing or invalid, e.g. truncated."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except ValueError:
        return None
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string, such as a config, to a single UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def _fetch_java_strings(
    spark: SparkSession, array: JavaObject, count: int | None = None
) -> list[str]:
    """Fetch up to ``count`` entries, joined in the JVM to avoid one Py4J call per entry."""
    entries = getattr(spark._jvm, "scala.Predef").genericWrapArray(array)
    joined = (entries if count is None else entries.take(count)).mkString("\0")
    return [entry for entry in joined.split("\0") if entry]


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
