"""Discover the schema of every file in a directory, where Spark would infer it from just one.

Executors read the Parquet footers or CSV headers. Files with the same column names, order and
types share a *layout*, and only the distinct layouts are collected to the driver. Each layout is
validated and scanned separately.
"""

from __future__ import annotations

import copy
import dataclasses
import json
import re
from collections.abc import Iterable, Sequence
from functools import cached_property, partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_millis
from pyspark.sql.types import StructType

from barflow.operators.conform import standard_name
from barflow.sources.conversions import is_convertible, get_scan_type
from barflow.sources.files import count_input_files, is_folder, list_input_files
from barflow.sources.footers import FILE_COLUMNS, ArrowFileSystems, describe_files
from barflow.sources.formats import validate_format, create_reader
from barflow.sources.schemas import Table
from barflow.sources.workspace import materialize, create_small_df

# Up to this many files, reading footers on the driver is faster than launching a Spark job.
SMALL_FILE_COUNT = 32

_BINARY_FILE_COLUMNS = ("path", "modificationTime", "length", "content")


class StoredColumn(NamedTuple):
    """A column as declared in a file's schema or in the name of a partition directory."""

    stored_name: str
    data_type: str

    @property
    def name(self) -> str:
        """The standardized column name."""
        return standard_name(self.stored_name)


class LayoutError(NamedTuple):
    """The reason a layout fails validation against a table, and the offending columns."""

    reason: str
    columns: Sequence[str] = ()

    def __str__(self) -> str:
        return f"{self.reason.replace('_', ' ')} {', '.join(self.columns)}".strip()


@dataclasses.dataclass(frozen=True)
class FileLayout:
    """A group of files with the same schema. The layout of unreadable files has no columns."""

    key: str
    columns: tuple[StoredColumn, ...]
    file_count: int
    row_count: int | None
    first_file: str

    @property
    def is_readable(self) -> bool:
        """Whether the files are in the expected format."""
        return self.key != json.dumps(None)

    def named(self, names: Iterable[str]) -> dict[str, StoredColumn]:
        """Map each standardized name to its first matching column, omitting unmatched names."""
        columns_by_name = {column.name: column for column in reversed(self.columns)}
        return {
            name: columns_by_name[name] for name in names if name in columns_by_name
        }

    def defect(self, table: Table) -> LayoutError | None:
        """Validate this layout against ``table`` and return the first error, if any."""
        if not self.is_readable:
            return LayoutError("unreadable")
        names = [column.name for column in self.columns]
        matched = self.named(table.types)
        errors = {
            "missing_columns": [name for name in table.required if name not in matched],
            "repeated_columns": [name for name in matched if names.count(name) > 1],
            "mistyped_columns": [
                name
                for name, column in matched.items()
                if not is_convertible(column.data_type, table.types[name])
            ],
        }
        return next((LayoutError(*error) for error in errors.items() if error[1]), None)


class FileInventory:
    """An inventory of the files at a path: a file, a directory (optionally partitioned) or a glob.

    Footers are fetched through Arrow. On a file system that only Spark can open, executors must
    read each file in full to reach its footer, which limits the file size to 2 GB.

    ``only`` restricts the inventory to a subset of the files at the path.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        only: Sequence[str] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.file_format = validate_format(file_format)
        self._only, self._since = only, None
        self.listing = self._load_files(spark.read.format("binaryFile"), only)
        self._first_paths = list_input_files(self.listing, SMALL_FILE_COUNT + 1)
        # Partition type inference would otherwise parse "symbol=0700" as a number.
        self._partitions = [
            StoredColumn(
                name, "string" if standard_name(name) == "symbol" else data_type
            )
            for name, data_type in self.listing.dtypes
            if name not in _BINARY_FILE_COLUMNS
        ]

    @cached_property
    def files(self) -> DataFrame:
        """One row per ``file``, with its ``layout`` key and ``row_count``."""
        if self._few_files is not None:
            return create_small_df(self.spark, self._few_files, FILE_COLUMNS)
        input_columns = ["path"] if self.is_open_to_arrow else ["path", "content"]
        describe = partial(describe_files, file_format=self.file_format)
        metadata_df = materialize(
            self.listing.select(*input_columns).mapInArrow(describe, FILE_COLUMNS)
        )
        if metadata_df.count() == count_input_files(self.listing):
            return metadata_df
        # Spark lists zero-byte files but skips them in every scan.
        listed_df = create_small_df(
            self.spark, zip(list_input_files(self.listing)), "file string"
        )
        skipped_df = listed_df.join(metadata_df, "file", "left_anti")
        empty_files_df = skipped_df.select(
            col("file").alias("path"), lit(b"").alias("content")
        )
        return metadata_df.union(
            materialize(empty_files_df.mapInArrow(describe, FILE_COLUMNS))
        )

    @cached_property
    def layouts(self) -> list[FileLayout]:
        """The distinct layouts, sorted by the path of their first file."""
        layouts = []
        for key, *stats in self._tally_layouts():
            fields = json.loads(key)
            columns = (
                []
                if fields is None
                else [*map(StoredColumn._make, fields), *self._partitions]
            )
            if self.file_format == "parquet":
                # Some writers also store partition columns in the files. Spark uses the directory's.
                columns = {column.stored_name: column for column in columns}.values()
            layouts.append(FileLayout(key, tuple(columns), *stats))
        return sorted(layouts, key=lambda layout: layout.first_file)

    @cached_property
    def typed_layouts(self) -> list[FileLayout]:
        """The layouts, with CSV column types inferred from all rows."""
        if self.file_format == "parquet":
            return self.layouts

        def infer_types(layout: FileLayout) -> FileLayout:
            dtypes = self._load(
                self._reader().option("inferSchema", True), [layout]
            ).dtypes
            pairs = zip(layout.columns, dtypes, strict=True)
            columns = tuple(
                column._replace(data_type=dtype) for column, (_, dtype) in pairs
            )
            return dataclasses.replace(layout, columns=columns)

        return [
            infer_types(layout) if layout.columns else layout for layout in self.layouts
        ]

    def file_columns(self) -> DataFrame:
        """Return one row per file and column, with its 1-based ``position``, names and type."""
        rows = (
            (layout.key, position, column.name, *column)
            for layout in self.layouts
            for position, column in enumerate(layout.columns, start=1)
        )
        schema = (
            "position int, column_name string, stored_name string, data_type string"
        )
        return self._by_file(rows, schema)

    def rejected_files(self, table: Table) -> DataFrame:
        """Return the files invalid for ``table``, with the ``reason`` and offending ``columns``."""
        errors = ((layout.key, layout.defect(table)) for layout in self.layouts)
        rows = (
            (key, error.reason, ",".join(error.columns))
            for key, error in errors
            if error
        )
        return self._by_file(rows, "reason string, columns string")

    def require(self, table: Table) -> None:
        """Raise ``ValueError`` if any layout is invalid for ``table``, naming one file of each."""
        messages = [
            f"{layout.first_file}{f' and {others} more' if (others := layout.file_count - 1) else ''}"
            f": {error}"
            for layout in self.layouts
            if (error := layout.defect(table))
        ]
        if messages:
            raise ValueError(f"cannot read {table.name} from {'; '.join(messages)}")

    def scan(
        self, layouts: Sequence[FileLayout], columns: Sequence[StoredColumn]
    ) -> DataFrame:
        """Read ``columns`` in their stored types from ``layouts``, which must all contain them.

        Output columns are named by their index in ``columns``: ``_0``, ``_1`` and so on. CSV is
        read by position, so each CSV layout needs a separate scan.
        """
        if self.file_format == "parquet":
            scan_names = {
                column: _quote_identifier(column.stored_name) for column in columns
            }
            fields = [
                f"{name} {get_scan_type(c.data_type)}" for c, name in scan_names.items()
            ]
        else:
            all_columns = layouts[0].columns
            num_data_columns = len(all_columns) - len(self._partitions)
            names = [f"_c{i}" for i in range(num_data_columns)] + [
                _quote_identifier(n) for n, _ in self._partitions
            ]
            scan_names = {
                column: names[all_columns.index(column)] for column in columns
            }
            fields = [
                f"{name} {c.data_type}"
                for name, c in zip(names, all_columns, strict=True)
            ]
        df = self._load(self._reader().schema(", ".join(fields)), layouts)
        return df.select(
            *(col(scan_names[c]).alias(f"_{i}") for i, c in enumerate(columns))
        )

    def scan_all(self, schema: StructType) -> DataFrame:
        """Read all Parquet files with ``schema``, whose names and types must match every file."""
        return self._load_files(self._reader().schema(schema), self._only)

    def modified_since(self, epoch_millis: int) -> FileInventory:
        """Return a copy whose scans skip files last modified before ``epoch_millis``."""
        inventory = copy.copy(self)
        inventory._since = timestamp_millis(lit(epoch_millis))
        return inventory

    def _reader(self) -> DataFrameReader:
        # Headers have already been compared, and may contain duplicate or blank column names.
        return create_reader(self.spark, self.file_format).option("enforceSchema", True)

    def _load(
        self, reader: DataFrameReader, layouts: Sequence[FileLayout]
    ) -> DataFrame:
        if len(layouts) == len(self.layouts):
            return self._load_files(reader, self._only)
        return self._load_files(
            reader, [p for layout in layouts for p in self._paths[layout.key]]
        )

    def _load_files(
        self, reader: DataFrameReader, paths: Sequence[str] | None
    ) -> DataFrame:
        if paths is None:
            df = reader.load(self.path)
        else:
            if is_folder(self.spark, self.path):
                reader = reader.option("basePath", self.path)
            df = reader.load(
                [re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path) for path in paths]
            )
        if self._since is None:
            return df
        return df.filter(col("_metadata.file_modification_time") >= self._since)

    @cached_property
    def _paths(self) -> dict[str, list[str]]:
        """File paths by layout key. Spark already keeps such a list on the driver to plan scans."""
        paths: dict[str, list[str]] = {}
        for path, key, _ in self._few_files or self.files.toLocalIterator(
            prefetchPartitions=True
        ):
            paths.setdefault(key, []).append(path)
        return paths

    def _tally_layouts(self) -> Iterable[tuple[str, int, int | None, str]]:
        if self._few_files is None:
            aggregates = F.count("*"), F.sum("row_count"), F.min("file")
            return self.files.groupBy("layout").agg(*aggregates).collect()
        row_counts = {path: count for path, _, count in self._few_files}

        def sum_rows(paths: list[str]) -> int | None:
            return (
                None
                if row_counts[paths[0]] is None
                else sum(map(row_counts.get, paths))
            )

        return [
            (key, len(paths), sum_rows(paths), min(paths))
            for key, paths in self._paths.items()
        ]

    @cached_property
    def _few_files(self) -> list[tuple] | None:
        """The rows of :attr:`files`, computed on the driver, or ``None`` if a job is needed."""
        if len(self._first_paths) > SMALL_FILE_COUNT or not self.is_open_to_arrow:
            return None
        path_batch = pa.record_batch({"path": pa.array(self._first_paths, pa.string())})
        (metadata_batch,) = describe_files([path_batch], self.file_format)
        return [tuple(row.values()) for row in metadata_batch.to_pylist()]

    @cached_property
    def is_open_to_arrow(self) -> bool:
        """Whether Arrow can open the files, and so fetch a footer without reading a whole file."""
        return all(map(ArrowFileSystems().can_open, self._first_paths[:1]))

    def _by_file(self, layout_rows: Iterable[tuple], schema: str) -> DataFrame:
        layout_df = create_small_df(self.spark, layout_rows, f"layout string, {schema}")
        return self.files.join(layout_df, "layout").drop("layout")


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
