"""Validated casts from a column's stored type to the type declared in the table schema."""

import datetime as dt
import re
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    floor,
    lit,
    pmod,
    raise_error,
    replace,
    rint,
    timestamp_add,
    timestamp_micros,
    url_decode,
    when,
)

from barflow.functions.numeric import null_as_false
from barflow.sources.footers import NANOS, NANOS_NTZ

FLOAT_TYPES = ("float", "double")

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_NUMERIC_TYPES = ("boolean", "decimal", *_INTEGER_TYPES, *FLOAT_TYPES)
_TEMPORAL_TYPES = ("date", "timestamp", "timestamp_ntz")
_TYPE_FAMILIES = dict.fromkeys(_NUMERIC_TYPES, "number") | dict.fromkeys(
    (*_TEMPORAL_TYPES, NANOS, NANOS_NTZ), "time"
)
_MISSING_VALUE_PATTERN = r"(?i)\A([+-]?(inf|infinity|nan))?\z"


def get_scan_type(source_type: str) -> str:
    """Return the type to use in the read schema for a column stored as ``source_type``."""
    return {NANOS: "bigint", NANOS_NTZ: "bigint", "void": "int"}.get(
        source_type, source_type
    )


def is_convertible(source_type: str, target_type: str) -> bool:
    """Return whether ``source_type`` converts to ``target_type``. Strings convert to any type."""
    if target_type == "string" and _type_family(source_type) in (
        "number",
        "time",
        "binary",
    ):
        return True
    return source_type in ("string", "void") or _type_family(
        source_type
    ) == _type_family(target_type)


class ConversionResult(NamedTuple):
    """The result of converting a stored column to its declared type.

    Attributes:
        value: The converted value, or null if the source value is missing or malformed.
        text: The source value as a string.
        is_lost: Whether a null ``value`` indicates malformed input; None if that cannot happen.
    """

    value: Column
    text: Column
    is_lost: Column | None = None

    @property
    def is_malformed(self) -> Column:
        """Whether the source value is invalid for the target type. Never null."""
        return (
            lit(False)
            if self.is_lost is None
            else null_as_false(self.value.isNull() & self.is_lost)
        )


def try_convert(
    value: Column, source_type: str, target_type: str, column_name: str
) -> ConversionResult:
    """Convert a stored column, producing null for malformed values instead of failing.

    ``100.0`` is a valid integer and ``100.5`` is not. A numeric value that overflows the target
    type is treated as missing, like infinity. A UTC offset in a ``date`` column string does not
    shift the date.
    """
    if source_type in (NANOS, NANOS_NTZ):
        value, source_type = _from_nanos(value, source_type)
    text = value.cast("string")
    if source_type == target_type:
        return ConversionResult(value, text)
    if source_type == "void":
        return ConversionResult(lit(None).cast(target_type), text)
    if target_type in _INTEGER_TYPES and source_type != "string":
        integral_value, has_fraction = _check_integral(value, source_type)
        return ConversionResult(
            integral_value.try_cast(target_type), text, has_fraction
        )
    if target_type in _INTEGER_TYPES:
        as_bigint = when(~text.contains("."), text.try_cast("bigint"))
        as_decimal = text.try_cast("decimal(38,18)")
        value = coalesce(
            as_bigint,
            when(as_decimal == floor(as_decimal), as_decimal.try_cast("bigint")),
        )
    elif column_name == "date":
        value = value.try_cast("date")
    elif source_type == "float":
        # Cast via the shortest string form so that a price of 0.1 does not become 0.10000000149.
        value = text
    is_lost = ~text.rlike(_MISSING_VALUE_PATTERN) if source_type == "string" else None
    return ConversionResult(value.try_cast(target_type), text, is_lost)


def convert_or_fail(
    value: Column, source_type: str, target_type: str, column_name: str
) -> Column:
    """Convert a scanned column. A malformed value fails the job with an error naming its file."""
    value, text, is_lost = try_convert(value, source_type, target_type, column_name)
    if is_lost is None:
        return value
    message = concat(
        lit(f"malformed {column_name}: "), text, lit(" in "), source_file_path()
    )
    return coalesce(value, when(is_lost, raise_error(message)))


def source_file_path() -> Column:
    """Return the path of each row's source file, in Hadoop path format."""
    return url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))


def stored_date_in_range(
    value: Column, source_type: str, start: dt.date, end: dt.date
) -> Column:
    """Build a filter for stored ``date`` values that are in ``[start, end)`` or are malformed.

    Dates and timestamps are compared in their stored type, with the bounds cast instead. This is
    required for predicate pushdown, which prunes row groups and partitions outside the range.
    """
    if source_type in _TEMPORAL_TYPES:
        return (value >= start) & (value < end)
    converted = try_convert(value, source_type, "date", "date")
    return (converted.value >= start) & (converted.value < end) | converted.is_malformed


def _type_family(data_type: str) -> str:
    base_type = re.match(r"\w*", data_type)[0]
    return _TYPE_FAMILIES.get(base_type, base_type)


def _check_integral(value: Column, source_type: str) -> tuple[Column, Column | None]:
    """Return the value where integral, and a has-fraction flag (``None`` for integral types)."""
    if source_type in FLOAT_TYPES:
        # A cast would silently clamp 2**63 to the maximum bigint, 2**63 - 1.
        in_range = (value >= -(2.0**63)) & (value < 2.0**63)
        return when(in_range & (value == rint(value)), value), value != rint(value)
    if source_type.startswith("decimal"):
        return when(value == floor(value), value), value != floor(value)
    return value, None


def _from_nanos(nanos: Column, source_type: str) -> tuple[Column, str]:
    micros = call_function("div", nanos - pmod(nanos, 1000), lit(1000))
    if source_type == NANOS:
        return timestamp_micros(micros), "timestamp"
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", micros, epoch), "timestamp_ntz"
