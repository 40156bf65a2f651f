"""Reconcile the schemas of a table's files and report schema drift."""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count_if, get, isnull, lit, when

from barflow.functions.numeric import finite_or_null
from barflow.sources.census import FileInventory, FileLayout, StoredColumn
from barflow.sources.conversions import FLOAT_TYPES, convert_or_fail, is_convertible
from barflow.sources.workspace import create_small_df

ABSENT = "absent"

_ENTRY_SCHEMA = (
    "column_name string, data_type string, file_count bigint, row_count bigint"
)
_LAYOUT_STATS_SCHEMA = (
    "layout int, missing array<bigint>, first_fetched date, last_fetched date"
)
_NESTED_TYPE_PREFIXES = ("array<", "map<", "struct<")


def build_schema_report(
    inventory: FileInventory, required: Sequence[str] = ()
) -> DataFrame:
    """Return file and row counts for each observed combination of column and data type.

    A column that is ``required`` or present in another file has the type ``absent`` in files that
    lack it; all columns are absent in an unreadable file. ``status`` describes the whole column:
    ``missing`` (required and absent somewhere), else ``mixed`` (several types), ``partial`` (absent
    somewhere) or ``uniform``. All timestamp variants count as one type. Parquet rows are not read.
    """
    entries = (
        entry[2:] for entry in _iter_column_entries(inventory.typed_layouts, required)
    )
    return _reconcile_schemas(
        create_small_df(inventory.spark, entries, _ENTRY_SCHEMA), required
    )


def schema_census(inventory: FileInventory, required: Sequence[str] = ()) -> DataFrame:
    """Extend :func:`build_schema_report` with statistics from one scan of the Parquet files.

    ``missing_values`` counts the nulls, NaNs and infinities of a column that is present and has a
    type Spark can read. ``first_fetched`` and ``last_fetched`` are the range of ``fetched_at`` in
    those files, which shows when the provider's format changed.
    """
    layout_stats = (
        _compute_layout_stats(inventory, layout).withColumn("layout", lit(layout_index))
        for layout_index, layout in enumerate(inventory.layouts)
        if _get_readable_columns(layout)
    )
    stats_df = reduce(
        DataFrame.unionByName,
        layout_stats,
        create_small_df(inventory.spark, [], _LAYOUT_STATS_SCHEMA),
    )
    schema = f"layout int, place int, {_ENTRY_SCHEMA}"
    entries_df = create_small_df(
        inventory.spark, _iter_column_entries(inventory.layouts, required), schema
    )
    return _reconcile_schemas(
        entries_df.join(stats_df, "layout", "left"),
        required,
        F.sum(get("missing", col("place"))).alias("missing_values"),
        F.min("first_fetched").alias("first_fetched"),
        F.max("last_fetched").alias("last_fetched"),
    )


def _iter_column_entries(
    layouts: Sequence[FileLayout], required: Sequence[str]
) -> Iterator[tuple]:
    """Yield both indices and the ``_ENTRY_SCHEMA`` fields for each layout and known column."""
    names = dict.fromkeys(
        [*required, *(c.name for layout in layouts for c in layout.columns)]
    )
    for layout_index, layout in enumerate(layouts):
        positions = {
            name: position
            for position, name in enumerate(_get_readable_columns(layout))
        }
        types = {name: column.data_type for name, column in layout.named(names).items()}
        for name in names:
            data_type = types.get(name, ABSENT)
            data_type = "timestamp" if data_type.startswith("timestamp") else data_type
            yield layout_index, positions.get(
                name
            ), name, data_type, layout.file_count, layout.row_count


def _get_readable_columns(layout: FileLayout) -> dict[str, StoredColumn]:
    """Return the columns with a type Spark supports and a case-insensitively unique name."""
    lowercase_names = [column.stored_name.lower() for column in layout.columns]
    return {
        name: column
        for name, column in layout.named(c.name for c in layout.columns).items()
        if lowercase_names.count(column.stored_name.lower()) == 1
        and (
            is_convertible(column.data_type, "string")
            or column.data_type.startswith(_NESTED_TYPE_PREFIXES)
        )
    }


def _compute_layout_stats(inventory: FileInventory, layout: FileLayout) -> DataFrame:
    """One row for all files of a layout: the missing values of each column, and their days."""
    columns = _get_readable_columns(layout)
    missing_counts = []
    fetch_date = lit(None).cast("date")
    for position, (name, (_, data_type)) in enumerate(columns.items()):
        value = col(f"_{position}")
        missing_counts.append(
            count_if(
                isnull(finite_or_null(value) if data_type in FLOAT_TYPES else value)
            )
        )
        if name == "fetched_at" and data_type == "string":
            fetch_date = value.try_cast("date")
        elif name == "fetched_at" and is_convertible(data_type, "date"):
            fetch_date = convert_or_fail(value, data_type, "date", name)
    return inventory.scan([layout], list(columns.values())).agg(
        array(*missing_counts).alias("missing"),
        F.min(fetch_date).alias("first_fetched"),
        F.max(fetch_date).alias("last_fetched"),
    )


def _reconcile_schemas(
    entries_df: DataFrame, required: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    is_required = col("column_name").isin(*required)
    is_absent = col("data_type") == ABSENT
    types_df = entries_df.groupBy(
        "column_name", "data_type", is_required.alias("required")
    ).agg(
        F.sum("file_count").alias("file_count"),
        F.sum("row_count").alias("row_count"),
        *extra_aggs,
    )
    column_window = Window.partitionBy("column_name")
    any_absent = bool_or(is_absent).over(column_window)
    type_count = count_if(~is_absent).over(column_window)
    status = when(col("required") & any_absent, "missing").when(type_count > 1, "mixed")
    return types_df.withColumn(
        "status", status.when(any_absent, "partial").otherwise("uniform")
    )
