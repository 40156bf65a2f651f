"""Read per-file metadata from Parquet footers and CSV headers."""

import csv
import io
import json
import re
import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.errors import PySparkTypeError
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Nanosecond timestamps, as written by pandas. Spark can only read them as integers.
NANOS = "timestamp_ns"
NANOS_NTZ = "timestamp_ntz_ns"

FILE_COLUMNS = "file string, layout string, row_count bigint"

_FILE_ARROW_SCHEMA = pa.schema(
    {"file": pa.string(), "layout": pa.string(), "row_count": pa.int64()}
)
_UNSIGNED_TO_SPARK_TYPE = {
    "uint8": "smallint",
    "uint16": "int",
    "uint32": "bigint",
    "uint64": "decimal(20,0)",
}
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_CODECS = {"gz": "gzip", "bz2": "bz2", "zst": "zstd"}
# The head read must cover a full bzip2 block. The tail read is an estimate of the footer size.
_START_BYTES, _END_BYTES = 1 << 20, 1 << 16
_PARQUET_MAGIC = b"PAR1"


class ArrowFileSystems:
    """Opens Hadoop paths through Arrow, caching one connection per file system."""

    def __init__(self) -> None:
        self._roots: dict[str, tuple[FileSystem, str]] = {}

    def open(self, path: str) -> pa.NativeFile:
        """Open a fully qualified path for random-access reads."""
        scheme, authority, file_path = re.fullmatch(
            r"(?s)([^:]+):(?://([^/]*))?(.*)", path
        ).groups("")
        root = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
        if root not in self._roots:
            self._roots[root] = FileSystem.from_uri(root)
        fs, prefix = self._roots[root]
        return fs.open_input_file(prefix.rstrip("/") + file_path)

    def can_open(self, path: str) -> bool:
        """Return whether Arrow supports the path's file system and has read access to it."""
        try:
            self.open(path).close()
        except (OSError, pa.ArrowException):
            return False
        return True


def describe_files(
    listing: Iterable[pa.RecordBatch], file_format: str
) -> Iterator[pa.RecordBatch]:
    """Yield the ``FILE_COLUMNS`` metadata for each ``path``, using its ``content`` if provided.

    ``layout`` is a JSON list of (name, type) pairs, or ``null`` if the file is corrupt or in a
    different format. CSV files have no type information or row count.

    Arrow raises the same errors for corrupt files and storage failures, so fetching and parsing
    are separate steps. A fetch error fails the task, which Spark retries; only a parse error marks
    the file as unreadable.
    """
    fetch, parse = (
        (_read_tail, _read_parquet_footer)
        if file_format == "parquet"
        else (_read_head, _read_csv_header)
    )
    filesystems = ArrowFileSystems()
    for batch in listing:
        records = []
        for entry in batch.to_pylist():
            path = entry["path"]
            content = entry.get("content")
            with (
                filesystems.open(path) if content is None else pa.BufferReader(content)
            ) as file:
                buffer = pa.BufferReader(fetch(file))
            try:
                columns, row_count = parse(buffer, path)
            except (OSError, ValueError, csv.Error):
                columns = row_count = None
            records.append(
                {"file": path, "layout": json.dumps(columns), "row_count": row_count}
            )
        yield pa.RecordBatch.from_pylist(records, _FILE_ARROW_SCHEMA)


def _read_head(file: pa.NativeFile) -> bytes:
    return file.read(_START_BYTES)


def _read_tail(file: pa.NativeFile) -> bytes:
    """Read the end of a file, including the complete Parquet footer if there is one."""

    def read_last(num_bytes: int) -> bytes:
        return file.read_at(
            min(num_bytes, file.size()), max(file.size() - num_bytes, 0)
        )

    tail = read_last(_END_BYTES)
    footer_size = int.from_bytes(tail[-8:-4], "little") + 8
    is_partial = (
        tail.endswith(_PARQUET_MAGIC) and len(tail) < footer_size <= file.size()
    )
    return read_last(footer_size) if is_partial else tail


def _read_parquet_footer(
    file: pa.NativeFile, _: str
) -> tuple[list[tuple[str, str]], int]:
    footer = pq.read_metadata(file)
    leaves = {leaf.path: leaf for leaf in footer.schema}
    fields = footer.schema.to_arrow_schema()
    return [
        (f.name, _to_spark_type(f.type, leaves.get(f.name))) for f in fields
    ], footer.num_rows


def _read_csv_header(
    file: pa.NativeFile, path: str
) -> tuple[list[tuple[str, str]], None]:
    stream = pa.input_stream(file, _CODECS.get(path.rpartition(".")[2]))
    lines = io.TextIOWrapper(stream, "utf-8-sig", errors="replace", newline="")
    return [
        (name, "string") for name in next(filter(None, csv.reader(lines)), [])
    ], None


def _to_spark_type(arrow_type: pa.DataType, leaf: pq.ColumnSchema | None) -> str:
    """Return a column's Spark type name, or its Arrow type name if Spark cannot read it."""
    if pa.types.is_dictionary(arrow_type):
        arrow_type = arrow_type.value_type
    if pa.types.is_timestamp(arrow_type):
        if leaf.physical_type == "INT96":
            return "timestamp"
        if "nanoseconds" in str(leaf.logical_type):
            return NANOS if arrow_type.tz else NANOS_NTZ
    if str(arrow_type) in _UNSIGNED_TO_SPARK_TYPE:
        return _UNSIGNED_TO_SPARK_TYPE[str(arrow_type)]
    try:
        return from_arrow_type(arrow_type, prefer_timestamp_ntz=True).simpleString()
    except PySparkTypeError:
        return str(arrow_type)
