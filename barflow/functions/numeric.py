"""Arithmetic helpers that return null for undefined results, regardless of ANSI mode."""

import json
import math
import operator
from collections.abc import Iterable, Mapping
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    from_json,
    greatest,
    lit,
    rint,
    signum,
    try_divide,
    when,
)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, value)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or null if the denominator is zero."""
    return try_divide(numerator, denominator)


def relative_change(value: Column | str, base: Column | str) -> Column:
    """Return the fractional change from ``base`` to ``value``; 0.01 is one percent."""
    return ratio(value, base) - 1


def is_close(value: Column, expected: Column, rtol: float, atol: float) -> Column:
    """Return whether both values are non-null and differ by at most ``atol + rtol*|expected|``."""
    return null_as_false(F.abs(value - expected) <= atol + rtol * F.abs(expected))


def values_differ(
    value: Column, expected: Column, data_type: str, tolerance: float = 1e-9
) -> Column:
    """Return whether exactly one value is null, or the two differ by more than the tolerance.

    ``tolerance`` applies only to floating-point types, where NaN and infinity are treated as null.
    It is relative when ``|expected|`` exceeds 1 and absolute otherwise.
    """
    if data_type not in ("float", "double"):
        return ~value.eqNullSafe(expected)
    value = finite_or_null(value)
    expected = finite_or_null(expected)
    is_mismatch = F.abs(value - expected) > tolerance * greatest(
        F.abs(expected), lit(1.0)
    )
    return coalesce(is_mismatch, value.isNull() != expected.isNull())


def ratio_exceeds(
    numerator: Column, denominator: Column, threshold: Fraction
) -> Column:
    """Return whether a ratio of integers exceeds ``threshold``, without floating-point error."""
    return numerator * threshold.denominator > denominator * threshold.numerator


def to_decimals(value: Column, decimals: int) -> Column:
    """Round to ``decimals`` decimal places, with ties rounded away from zero.

    Spark's built-in ``round`` converts every value to a BigDecimal, which is many times slower.
    """
    scale = 10.0**decimals
    magnitude = F.abs(value) * scale
    nearest = rint(magnitude)
    rounded = when(magnitude - nearest == 0.5, nearest + 1).otherwise(nearest)
    return when(magnitude < 2.0**52, signum(value) * rounded / scale).otherwise(value)


def null_as_false(condition: Column) -> Column:
    """Return ``condition`` with null treated as false."""
    return condition.eqNullSafe(True)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def null_count(columns: Iterable[str]) -> Column:
    """Count the nulls across the given columns in each row."""
    return expr(" + ".join(["0", *(f"int(`{name}` IS NULL)" for name in columns)]))


def all_not_null(columns: Iterable[str]) -> Column:
    """Return whether all of the given columns are non-null in a row.

    Prefer this to ``dropna``, whose single predicate over n derived columns makes the optimizer
    infer 2**n constraints. That takes about a minute for a feature matrix. The optimizer splits a
    conjunction into separate predicates, which avoids the problem.
    """
    return expr(" AND ".join(["true", *(f"`{name}` IS NOT NULL" for name in columns)]))


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a single literal from a nested value; ``lit`` creates one expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def named(expressions: Mapping[str, Column]) -> list[Column]:
    """Alias each expression to its key, for use in ``select`` and ``agg``."""
    return [expression.alias(name) for name, expression in expressions.items()]
