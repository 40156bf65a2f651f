"""Batch and streaming readers. All use explicit schemas and convert NaN and infinity to null."""

import dataclasses
import datetime as dt
import logging
import re
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    inline,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from barflow.columns import OHLCV
from barflow.functions.numeric import all_of, any_of, null_as_false
from barflow.operators.conform import nullify_non_finite
from barflow.operators.downloads import line_sequence_number
from barflow.operators.joins import lookup_join
from barflow.sources import files
from barflow.sources.buckets import read_bucketed
from barflow.sources.census import FileInventory, FileLayout, StoredColumn
from barflow.sources.conversions import (
    try_convert,
    convert_or_fail,
    source_file_path,
    stored_date_in_range,
)
from barflow.sources.formats import create_reader
from barflow.sources.schemas import Table
from barflow.sources.workspace import create_small_df

# Inclusive start date and exclusive end date.
DateRange = tuple[dt.date, dt.date]

_SCHEME_PATTERN = r"^[^/]*/+"
_ERRORS_COLUMN = "_faults"
_ERROR_FIELDS = "column_name string, data_type string, value string, file string"
_ERRORS_TYPE = f"array<struct<{_ERROR_FIELDS}>>"

log = logging.getLogger(__name__)


def load(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Load a table from a data directory; see :func:`load_files`."""
    return load_files(FileInventory(spark, table.path(data_dir)), table)


def load_files(inventory: FileInventory, table: Table) -> DataFrame:
    """Load Parquet files as ``table``, validating each file as in :func:`read_with_full_schema`.

    On storage that only Spark can access, validation would scan every column of every row, even if
    the query needs only a few. In that case, log a warning and assume the files match the schema.
    """
    if inventory.is_open_to_arrow:
        return read_with_full_schema(inventory, table)
    log.warning(
        "the columns of %s are not checked, since Arrow cannot open it", inventory.path
    )
    return nullify_non_finite(inventory.scan_all(table.schema))


def load_all(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Load multiple tables from a data directory."""
    return [load(spark, data_dir, table) for table in tables]


def read_files(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read files with exactly this schema. A malformed CSV row fails the job that reads it."""
    if file_format == "parquet":
        return nullify_non_finite(spark.read.schema(schema).parquet(path))
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    raw_df = create_reader(spark, file_format).schema(string_schema).load(path)
    typed_columns = {
        f.name: convert_or_fail(
            col(f"`{f.name}`"), "string", f.dataType.simpleString(), f.name
        )
        for f in schema
    }
    return nullify_non_finite(raw_df.withColumns(typed_columns))


def read_table(
    spark: SparkSession,
    path: str,
    table: Table,
    file_format: str = "parquet",
    symbol: str | None = None,
    dates: DateRange | None = None,
) -> DataFrame:
    """Read an externally produced table, normalizing and validating the columns of every file.

    Raises ``ValueError`` naming any file that is missing a required column. See
    :func:`read_compatible_files` for details.
    """
    return read_validated(FileInventory(spark, path, file_format), table, symbol, dates)


def read_validated(
    inventory: FileInventory,
    table: Table,
    symbol: str | None = None,
    dates: DateRange | None = None,
) -> DataFrame:
    """Read a table like :func:`read_table`, using an existing file inventory."""
    inventory.require(get_expected_table(table, symbol))
    return read_compatible_files(inventory, table, symbol, dates)


def read_with_full_schema(inventory: FileInventory, table: Table) -> DataFrame:
    """Read all declared columns like :func:`read_validated`; missing optional ones are null."""
    declared_columns = [StoredColumn(*column) for column in table.types.items()]
    inventory.require(table)
    matches_schema = all(
        set(declared_columns) <= set(layout.columns) for layout in inventory.layouts
    )
    if matches_schema and inventory.file_format == "parquet":
        return nullify_non_finite(inventory.scan_all(table.schema))
    return _add_missing_columns(read_compatible_files(inventory, table), table).select(
        *table.types
    )


def read_compatible_files(
    inventory: FileInventory,
    table: Table,
    symbol: str | None = None,
    dates: DateRange | None = None,
) -> DataFrame:
    """Read the files compatible with ``table`` into one DataFrame with the declared types.

    Column names may vary in case and spacing, and extra columns are dropped. An optional column is
    included if any file has it, and is null for the other files. Columns stored in another type are
    cast, and a malformed value fails the job with the name of its file. A second header row of
    tickers is skipped. ``symbol`` supplies the symbol for files without that column. If ``dates``
    is given, only that range is read.

    For files without a ``seq`` column, arrival order is derived from ``file_id`` and ``line_no``.
    If those are also missing, it is derived from the natural sort order of the file paths (9 before
    10), then from the row's position in its file.
    """
    return _union_layouts(inventory, table, symbol, dates, lenient=False)


def read_permissive(
    inventory: FileInventory,
    table: Table,
    symbol: str | None = None,
    dates: DateRange | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return valid rows and malformed values where :func:`read_compatible_files` would fail.

    Both DataFrames have all declared columns. The second has one row per malformed value, with its
    ``column_name``, stored ``data_type``, string ``value`` and ``file``. It scans only files that
    store a declared column as a string, or an integer column as a fractional type. Rows with a
    malformed date are reported regardless of ``dates``.
    """
    df = _add_missing_columns(
        _union_layouts(inventory, table, symbol, dates, lenient=True), table
    )
    invalid_df = df.filter(isnotnull(_ERRORS_COLUMN))
    errors_df = invalid_df.select(*table.types, inline(array_compact(_ERRORS_COLUMN)))
    return df.filter(isnull(_ERRORS_COLUMN)).select(*table.types), errors_df


def get_expected_table(table: Table, symbol: str | None) -> Table:
    """Return ``table``, with its symbol column marked optional if ``symbol`` is given."""
    if symbol is None:
        return table
    return dataclasses.replace(table, optional=(*table.optional, "symbol"))


def list_stored_types(inventory: FileInventory) -> list[tuple[str, str]]:
    """List the distinct (name, type) pairs read from Parquet footers or inferred from CSV rows."""
    return list(
        dict.fromkeys(c for layout in inventory.typed_layouts for c in layout.columns)
    )


def read_stream(
    spark: SparkSession, path: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving at ``path``, which must match the declared schema."""
    return nullify_non_finite(
        stream_files(spark, path, "parquet", table.schema, files_per_batch)
    )


def stream_files(
    spark: SparkSession,
    path: str,
    source: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream files from ``path`` in the ``source`` format, with no per-batch limit by default."""
    if files.is_file(spark, path):
        # The file source requires a directory or glob, so express a single file as a glob.
        parent_dir, separator, name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{name}}}"
    reader = spark.readStream.format(source).schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path)


def _select_relevant_columns(
    layout: FileLayout, table: Table
) -> dict[str, StoredColumn]:
    return layout.named([*table.types, "file_id", "line_no"])


def _add_missing_columns(df: DataFrame, table: Table) -> DataFrame:
    """Add any declared columns missing from ``df`` as typed nulls."""
    missing_columns = (name for name in table.types if name not in df.columns)
    return df.withColumns(
        {name: lit(None).cast(table.types[name]) for name in missing_columns}
    )


def _union_layouts(
    inventory: FileInventory,
    table: Table,
    symbol: str | None,
    dates: DateRange | None,
    lenient: bool,
) -> DataFrame:
    """Union the scans of all compatible layouts. If ``lenient``, add a conversion errors column."""
    scan_groups: dict[object, list[FileLayout]] = {}
    for layout in inventory.layouts:
        if not layout.defect(get_expected_table(table, symbol)):
            # Parquet files that differ only in column order or extra columns can share a scan.
            relevant_columns = tuple(_select_relevant_columns(layout, table).values())
            scan_key = (
                relevant_columns if inventory.file_format == "parquet" else layout
            )
            scan_groups.setdefault(scan_key, []).append(layout)
    if not scan_groups:
        empty_df = create_small_df(inventory.spark, [], table.schema)
        return (
            empty_df.withColumn(_ERRORS_COLUMN, lit(None).cast(_ERRORS_TYPE))
            if lenient
            else empty_df
        )
    scans = (
        _scan_and_conform(inventory, group, table, symbol, dates, lenient)
        for group in scan_groups.values()
    )
    df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), scans)
    if "_file" in df.columns:
        df = _add_file_rank_to_seq(df, inventory)
    output_columns = (
        name for name in (*table.types, _ERRORS_COLUMN) if name in df.columns
    )
    return nullify_non_finite(df.select(*output_columns))


def _scan_and_conform(
    inventory: FileInventory,
    layouts: list[FileLayout],
    table: Table,
    symbol: str | None,
    dates: DateRange | None,
    lenient: bool,
) -> DataFrame:
    """Scan ``layouts`` and cast to the declared types. If ``_file`` is added, ``seq`` is per file."""
    stored_columns = _select_relevant_columns(layouts[0], table)
    raw_columns = {name: col(f"_{index}") for index, name in enumerate(stored_columns)}
    bucketed_df = _try_bucketed_scan(inventory, stored_columns)
    df = (
        inventory.scan(layouts, list(stored_columns.values()))
        if bucketed_df is None
        else bucketed_df
    )
    if inventory.file_format != "parquet" and stored_columns.keys() >= {"date", *OHLCV}:
        df = df.filter(
            ~_is_ticker_header(*(raw_columns[name] for name in ("date", *OHLCV)))
        )
    if dates is not None:
        df = df.filter(
            stored_date_in_range(
                raw_columns["date"], stored_columns["date"].data_type, *dates
            )
        )

    casts = {
        name: (raw_columns[name], stored_columns[name].data_type, target_type)
        for name, target_type in table.types.items()
        if name in stored_columns
    }
    columns = (
        _convert_with_errors(casts)
        if lenient
        else {n: convert_or_fail(*casts[n], n) for n in casts}
    )
    if symbol is not None:
        columns.setdefault("symbol", lit(symbol))
    if "seq" in table.types and "seq" not in stored_columns:
        if stored_columns.keys() >= {"file_id", "line_no"}:
            columns["seq"] = line_sequence_number(
                raw_columns["file_id"], raw_columns["line_no"]
            )
        else:
            columns["seq"] = _position_in_file(inventory.file_format)
            # A bucketed table stores each series in one file, so the file rank is unnecessary.
            if (
                bucketed_df is None
                and sum(layout.file_count for layout in inventory.layouts) > 1
            ):
                columns["_file"] = regexp_replace(
                    "_metadata.file_path", _SCHEME_PATTERN, ""
                )
    return df.select(*(value.alias(name) for name, value in columns.items()))


def _convert_with_errors(
    casts: Mapping[str, tuple[Column, str, str]],
) -> dict[str, Column]:
    """Cast each column to its target type and add an array of errors, or null if there are none."""
    columns, malformed_flags, errors = {}, [], []
    for name, (value, stored_type, target_type) in casts.items():
        result = try_convert(value, stored_type, target_type, name)
        columns[name] = result.value
        malformed_flags.append(result.is_malformed)
        error = struct(lit(name), lit(stored_type), result.text, source_file_path())
        errors.append(when(malformed_flags[-1], error.cast(f"struct<{_ERROR_FIELDS}>")))
    return columns | {_ERRORS_COLUMN: when(any_of(malformed_flags), array(*errors))}


def _try_bucketed_scan(
    inventory: FileInventory, stored_columns: Mapping[str, StoredColumn]
) -> DataFrame | None:
    if inventory.file_format != "parquet" or len(inventory.layouts) > 1:
        return None
    schema_ddl = ", ".join(
        f"`{name}` {data_type}" for name, data_type in inventory.layouts[0].columns
    )
    df = read_bucketed(inventory.spark, inventory.path, schema_ddl)
    projection = (
        col(f"`{c.stored_name}`").alias(f"_{i}")
        for i, c in enumerate(stored_columns.values())
    )
    return None if df is None else df.select(*projection)


def _is_ticker_header(
    date: Column, first_value: Column, *other_values: Column
) -> Column:
    """Check whether a CSV row has no date and the same non-numeric text in every value column."""
    all_equal = all_of(value == first_value for value in other_values)
    return null_as_false(
        (coalesce(date, lit("")) == "")
        & all_equal
        & first_value.try_cast("double").isNull()
    )


def _position_in_file(file_format: str) -> Column:
    if file_format == "parquet":
        return col("_metadata.row_index")
    # Positions stay ordered because a split has more bytes than rows, and only a file's last
    # split shares a task with other splits.
    return col("_metadata.file_block_start") + monotonically_increasing_id() % (1 << 33)


def _add_file_rank_to_seq(df: DataFrame, inventory: FileInventory) -> DataFrame:
    """Encode the 1-based rank of each row's ``_file`` in the high bits of its ``seq``."""

    def natural_sort_key(path: str) -> list[str | int]:
        return [
            int(part) if i % 2 else part
            for i, part in enumerate(re.split(r"(\d+)", path))
        ]

    paths = sorted(
        re.sub(_SCHEME_PATTERN, "", path) for path in inventory.listing.inputFiles()
    )
    file_ranks = enumerate(sorted(paths, key=natural_sort_key), start=1)
    file_ranks_df = create_small_df(
        df.sparkSession, file_ranks, "_rank long, _file string"
    )
    ranked_df = lookup_join(df, file_ranks_df, "_file", "left", spread_by=["seq"])
    unlisted_file_error = raise_error(concat(lit("unlisted file "), "_file"))
    rank = coalesce("_rank", when(isnull("_file"), 0), unlisted_file_error)
    return ranked_df.withColumn("seq", rank * (1 << 40) + col("seq"))
