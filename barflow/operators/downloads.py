"""Validate and parse raw CSV downloads, each of which has its own header.

A download is one row with its CSV text in ``body``. The text is parsed in place and never shuffled.
"""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_union,
    coalesce,
    col,
    exists,
    explode,
    forall,
    format_string,
    get,
    isnull,
    lag,
    lit,
    map_from_arrays,
    map_keys,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from barflow.columns import BAR_KEY, BAR_VALUES, SYMBOL
from barflow.functions.text import parse_day, parse_number, parse_whole_number
from barflow.operators.conform import REQUIRED_COLUMNS
from barflow.operators.long_series import over_long_series
from barflow.sources.workspace import materialize

_FIRST_LINE_PATTERN = r"\A([^\n]*?)(?:\r?\n|\z)"
# Captures the non-empty field after %d commas on every line except the header.
_NTH_FIELD_PATTERN = r"\n(?:[^,\n]*+,){%d}(?!\r\n)([^,\n]+)"
_NULL_TOKENS = ("", "NaN", "n/a")
_INTEGER_PATTERN = r"\A-?\d+\z"
_FLOAT_PATTERN = r"\A-?(?:\d+(?:\.\d+)?(?:[eE][+-]?\d+)?|inf)\z"


def audit_downloads(downloads: DataFrame) -> DataFrame:
    """Add a validation ``status`` and the supporting audit columns to each download.

    The status is the first match among ``empty``, ``missing_columns``, ``no_rows``,
    ``bad_date`` and ``ok``.
    """
    audit_cols = ("status", "missing_columns", "has_adj_close", "dated_lines")
    return _inspect_downloads(downloads).select(*downloads.columns, *audit_cols)


def get_rejected_downloads(downloads: DataFrame) -> DataFrame:
    """Return the full rows that fail validation, with the ``reason`` and any missing columns."""
    rejected = audit_downloads(downloads).filter("status != 'ok'")
    return rejected.select(
        *downloads.columns, col("status").alias("reason"), "missing_columns"
    )


def parse_downloads(downloads: DataFrame) -> DataFrame:
    """Parse valid downloads into one typed bar per dated line. Unparseable values become null."""
    return parse_accepted_downloads(audit_downloads(downloads).filter("status = 'ok'"))


def parse_accepted_downloads(downloads: DataFrame) -> DataFrame:
    """Parse downloads that have already passed the audit. See :func:`parse_downloads`."""
    parsers = {"date": parse_day, **dict.fromkeys(BAR_VALUES, parse_number)}
    parsers["volume"] = parse_whole_number
    with_header = downloads.withColumn("header", _parse_header())
    lines = (
        with_header.withColumns({f"{name}_at": _header_index(name) for name in parsers})
        .select("*", posexplode(split("body", r"\r?\n")).alias("index", "line"))
        .filter("index > 0")
        .withColumn("fields", split("line", ","))
    )
    raw_bars = lines.withColumns(
        {name: get("fields", f"{name}_at") for name in parsers}
    )
    return raw_bars.filter("date != ''").select(
        "file_id",
        (col("index") + 1).alias("line_no"),
        "symbol",
        *(parse(col(name)).alias(name) for name, parse in parsers.items()),
    )


def dedupe_parsed_bars(bars: DataFrame) -> DataFrame:
    """Deduplicate bars by symbol and date, keeping the latest download's last line in full."""
    line = struct("file_id", "line_no", *BAR_VALUES)
    return (
        bars.groupBy(*BAR_KEY).agg(F.max(line).alias("line")).select(*BAR_KEY, "line.*")
    )


def line_sequence_number(file_id: Column, line_no: Column) -> Column:
    """Return a sequence number that orders parsed bars by download, then by line number."""
    return file_id.cast("decimal(19,0)") * (1 << 32) + line_no.cast("int")


def detect_schema_changes(downloads: DataFrame) -> DataFrame:
    """Compare each download's columns with those of the symbol's previous download.

    ``change`` is ``first``, ``added``, ``dropped``, ``retyped`` or ``same``. Downloads without
    dated lines are skipped. Each download is reduced to its column types before any shuffle.
    """
    lines = F.filter(split("body", r"\r?\n"), lambda _, index: index > 0)
    fields = transform(lines, lambda line: split(line, ","))
    with_header = downloads.withColumn("header", _parse_header()).withColumn(
        "date_at", _header_index("date")
    )
    with_rows = with_header.withColumn(
        "rows", F.filter(fields, lambda row: get(row, "date_at") != "")
    )
    names = array_distinct("header")
    types = when(
        size("rows") > 0, map_from_arrays(names, transform(names, _infer_column_type))
    )
    schemas = materialize(
        with_rows.select("file_id", "symbol", types.alias("types"))
    ).dropna(subset="types")

    def add_previous_schema(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("previous", lag("types").over(window))

    name, current_type, previous_type = map(
        col, ("column_name", "data_type", "previous_type")
    )
    role = when(name.isin(*REQUIRED_COLUMNS), "required").when(
        name == "adj_close", "optional"
    )
    change = (
        when(isnull("previous"), "first")
        .when(previous_type.isNull(), "added")
        .when(current_type.isNull(), "dropped")
        .when(current_type != previous_type, "retyped")
    )
    all_names = array_union(map_keys("types"), map_keys(coalesce("previous", "types")))
    lagged = over_long_series(
        schemas, SYMBOL, ["file_id"], add_previous_schema, lookback=1
    )
    columns = lagged.withColumn("column_name", explode(all_names)).withColumns(
        {"data_type": col("types")[name], "previous_type": col("previous")[name]}
    )
    role = role.otherwise("extra").alias("role")
    change = change.otherwise("same").alias("change")
    return columns.select(
        "file_id", name, "symbol", role, current_type, previous_type, change
    )


def _infer_column_type(name: Column) -> Column:
    """Infer the narrowest type that fits all of a column's values in ``rows``."""
    position = _header_index(name)

    def all_match(predicate: Callable[[Column], Column]) -> Column:
        cells = transform("rows", lambda row: coalesce(get(row, position), lit("")))
        return forall(cells, lambda cell: cell.isin(*_NULL_TOKENS) | predicate(cell))

    return (
        when(all_match(isnull), "empty")
        .when(all_match(lambda cell: cell.rlike(_INTEGER_PATTERN)), "integer")
        .when(all_match(lambda cell: cell.rlike(_FLOAT_PATTERN)), "float")
        .when(all_match(lambda cell: parse_day(cell).isNotNull()), "date")
        .otherwise("text")
    )


def _parse_header() -> Column:
    first_line = regexp_extract(coalesce("body", lit("")), _FIRST_LINE_PATTERN, 1)
    return split(
        translate(first_line, f"{ascii_uppercase} ", f"{ascii_lowercase}_"), ","
    )


def _header_index(name: Column | str) -> Column:
    """Return the zero-based index of a column's first occurrence in the header, or -1 if absent."""
    return (array_position("header", name) - 1).cast("int")


def _inspect_downloads(downloads: DataFrame) -> DataFrame:
    body = coalesce("body", lit(""))
    date_index = _header_index("date")
    dates = regexp_extract_all(body, format_string(_NTH_FIELD_PATTERN, date_index))
    missing_cols = array_except(lit(list(REQUIRED_COLUMNS)), "header")
    audit_cols = {
        "dates": when(date_index >= 0, dates).otherwise(array()),
        "missing_columns": array_join(missing_cols, ","),
        "has_adj_close": array_contains("header", "adj_close"),
    }
    status = (
        when(body == "", "empty")
        .when(col("missing_columns") != "", "missing_columns")
        .when(size("dates") == 0, "no_rows")
        .when(exists("dates", lambda field: parse_day(field).isNull()), "bad_date")
        .otherwise("ok")
    )
    inspected = downloads.withColumn("header", _parse_header()).withColumns(audit_cols)
    return inspected.withColumns(
        {"status": status, "dated_lines": size("dates").cast("bigint")}
    )
