"""Clean raw deliveries, which may contain duplicate dates and nulls, into one bar per day.

``seq`` is a delivery's arrival sequence number; higher is later.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by

from barflow.columns import BAR_KEY, BAR_VALUES, SYMBOL
from barflow.functions.rolling import date_window, carry_forward
from barflow.operators.conform import normalize_date


def get_value_columns(bars_df: DataFrame) -> list[str]:
    """Return the price and volume columns present in ``bars_df``."""
    return [name for name in BAR_VALUES if name in bars_df.columns]


def filter_dated_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Drop deliveries with a null date and remove the time of day from the rest."""
    return normalize_date(deliveries_df.filter("date IS NOT NULL"))


def latest_non_null(name: str, order_by: str = "seq") -> Column:
    """Return an aggregate expression for the column's latest non-null value."""
    return F.expr(f"max_by({name}, nvl2({name}, {order_by}, NULL))")


def last_delivery_of(name: str) -> Column:
    """Return the aggregate ``<name>_seq``: the ``seq`` of the column's latest non-null value."""
    return F.expr(f"max(nvl2({name}, seq, NULL)) AS {name}_seq")


def forward_fill(
    bars_df: DataFrame,
    columns: Sequence[str] | None = None,
    keys: Sequence[str] = SYMBOL,
) -> DataFrame:
    """Fill nulls in each daily series with the last non-null value. Leading nulls remain."""
    window = date_window(bars_df, keys)
    fill_cols = get_value_columns(bars_df) if columns is None else columns
    return bars_df.withColumns(
        {name: carry_forward(name, window) for name in fill_cols}
    )


def dedupe_dates(deliveries_df: DataFrame, keys: Sequence[str] = SYMBOL) -> DataFrame:
    """Deduplicate by series and date, keeping the latest delivery including its nulls."""
    non_key_cols = [
        name for name in deliveries_df.columns if name not in (*keys, "date")
    ]
    by_day = filter_dated_deliveries(deliveries_df).groupBy(*keys, "date")
    deduped_df = by_day.agg(*(max_by(name, "seq").alias(name) for name in non_key_cols))
    return deduped_df.select(*deliveries_df.columns)


def aggregate_by_day(
    deliveries_df: DataFrame, *extra_aggs: Column, keys: Sequence[str] = SYMBOL
) -> DataFrame:
    """Return one row per series and day with the latest non-null values and any ``extra_aggs``.

    Without a ``seq`` column, duplicate dates resolve to each column's maximum value.
    """
    has_seq = "seq" in deliveries_df.columns
    value_aggs = [
        latest_non_null(name, "seq" if has_seq else name).alias(name)
        for name in get_value_columns(deliveries_df)
    ]
    return (
        filter_dated_deliveries(deliveries_df)
        .groupBy(*keys, "date")
        .agg(*value_aggs, *extra_aggs)
    )


def clean_bars(deliveries_df: DataFrame, keys: Sequence[str] = SYMBOL) -> DataFrame:
    """Return one bar per series and day, forward-filling nulls and keeping the latest delivery.

    Logically the fill comes first, so a null in a correction keeps that day's earlier value.
    Aggregating by day and then filling across days gives the same result, and reduces a heavily
    duplicated series to one row per day before the shuffle.
    """
    return forward_fill(aggregate_by_day(deliveries_df, keys=keys), keys=keys)


def get_latest_daily_values(
    deliveries_df: DataFrame, keys: Sequence[str] = SYMBOL
) -> DataFrame:
    """Return each day's latest non-null values, each with its source delivery's ``<column>_seq``."""
    if "adj_close" not in deliveries_df.columns:
        deliveries_df = deliveries_df.withColumn("adj_close", lit(None).cast("double"))
    return aggregate_by_day(
        deliveries_df, *map(last_delivery_of, BAR_VALUES), keys=keys
    )


def build_bar_upserts(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the rows to upsert to merge ``incoming_df`` into the cleaned bars.

    ``incoming_df`` is the output of :func:`get_latest_daily_values`. Each stored value has the
    ``<column>_seq`` of its source delivery, or null if it was forward-filled. This makes the merge
    idempotent and order-independent without rereading earlier deliveries. A correction also
    propagates to later bars that were filled from it. ``changed`` is false if only a row's sequence
    numbers changed.

    ``existing_df`` only needs each symbol's bars from its first incoming date onward, plus the
    preceding bar, marked ``final``. That bar is already filled and seeds the forward fill.
    """
    tracked_cols = [*BAR_VALUES, *(f"{name}_seq" for name in BAR_VALUES)]

    def prefix_columns(df: DataFrame, prefix: str, *extra_cols: str) -> DataFrame:
        return df.selectExpr(
            *BAR_KEY,
            *extra_cols,
            *(f"{n} AS {prefix}_{n}" for n in ("date", *tracked_cols)),
        )

    def build_merge_exprs(name: str) -> list[str]:
        latest_seq = f"greatest(old_{name}_seq, new_{name}_seq)"
        value = f"""CASE WHEN new_{name}_seq = {latest_seq} THEN new_{name}
            WHEN final OR old_{name}_seq IS NOT NULL THEN old_{name} END"""
        return [f"{value} AS {name}", f"{latest_seq} AS {name}_seq"]

    def has_changes(columns: Sequence[str]) -> Column:
        return ~F.expr(
            " AND ".join(f"{name} <=> old_{name}" for name in ("date", *columns))
        )

    joined_df = prefix_columns(existing_df, "old", "final").join(
        prefix_columns(incoming_df, "new"), list(BAR_KEY), "full"
    )
    merged_df = joined_df.selectExpr(
        "*", *(expr for name in BAR_VALUES for expr in build_merge_exprs(name))
    )
    upserts_df = forward_fill(merged_df).filter(has_changes(tracked_cols))
    return upserts_df.select(
        *BAR_KEY, *tracked_cols, has_changes(BAR_VALUES).alias("changed")
    )
