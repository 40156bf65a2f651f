"""Detect look-ahead leakage by recomputing features on truncated histories.

A feature is causal if truncating a history changes none of its values up to the cutoff. Each
series is copied once per cutoff, the computation runs on all copies and on the full series in one
query plan, and the values are compared. The features are treated as a black box.

The cost is the total size of the truncated histories: quadratic in the history length for calendar
periods, and linear for :func:`hash_sampled_cutoffs`. Bars and copies are counted first, so that
each step's partition count matches its row count. Copies are created within the series' partition
and are never shuffled. If they are too large for one task, the cutoffs are split into batches, and
each batch is partitioned separately with its own copy of the series' bars.
"""

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    explode,
    first,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    md5,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    trunc,
    when,
)

from barflow.columns import LOOKAHEAD, SYMBOL
from barflow.functions.numeric import values_differ, named
from barflow.functions.rolling import date_window, rolling_mean
from barflow.operators.cleaning import filter_dated_deliveries, dedupe_dates
from barflow.operators.partitions import PARTITION_ROWS, spread

# Adds columns to bars without dropping any rows. Called as ``compute(bars_df, keys=...)``.
Computation = Callable[..., DataFrame]
# Given the keys, returns a predicate marking the cutoff rows. May read ``date`` and ``next_date``.
CutoffStrategy = Callable[[Sequence[str]], Column]

_CUT = "history_end"
_UNCUT = dt.date(9999, 12, 31)
_BATCH_COLUMN = "history_batch"


def period_end_cutoffs(period: str = "quarter") -> CutoffStrategy:
    """Place a cutoff at each series' last row in every calendar week, month, quarter or year."""
    return lambda _: trunc("date", period) != trunc("next_date", period)


def hash_sampled_cutoffs(num_cutoffs: int) -> CutoffStrategy:
    """Sample ``num_cutoffs`` cutoff dates per series by hash, or all dates if there are fewer."""

    def is_sampled(keys: Sequence[str]) -> Column:
        row_hash = md5(concat_ws("/", *keys, "date"))
        window = Window.partitionBy(*keys).orderBy(isnull("next_date"), row_hash)
        return row_number().over(window) <= num_cutoffs

    return is_sampled


def causality_audit(
    bars_df: DataFrame,
    compute: Computation,
    cutoff_strategy: CutoffStrategy = period_end_cutoffs(),
    keys: Sequence[str] = SYMBOL,
    lookahead_cols: Sequence[str] = LOOKAHEAD,
    task_rows: int = PARTITION_ROWS,
) -> DataFrame:
    """Return a leakage ``verdict`` for each series and each column that ``compute`` adds.

    ``cuts`` counts the cutoffs and ``compared`` the rows of all truncated histories. ``changed``
    counts the rows whose value differs from the full history's, and ``first_changed`` is the
    earliest such date. The verdict is ``leaks`` or ``passes``, or ``untested`` for a series with no
    cutoff. Duplicate dates keep their latest row. ``task_rows`` controls task size and never
    affects the report.
    """
    histories_df = build_truncated_histories(
        bars_df, cutoff_strategy, keys, lookahead_cols, task_rows
    )
    batch_keys = (
        [*keys, _BATCH_COLUMN] if _BATCH_COLUMN in histories_df.columns else keys
    )
    computed_df = compute(histories_df, keys=[*batch_keys, _CUT])
    feature_types = {
        name: dtype
        for name, dtype in computed_df.dtypes
        if name not in histories_df.columns
    }
    if not feature_types:
        raise ValueError("the computation adds no column to audit")

    values = struct(*(f"`{name}`" for name in feature_types))
    full_history_values = first("values").over(
        Window.partitionBy(*batch_keys, "date").orderBy(desc(_CUT))
    )
    comparison_df = computed_df.select(
        *batch_keys, "date", _CUT, values.alias("values")
    )
    comparison_df = comparison_df.withColumn("whole", full_history_values)
    mismatch_dates = {
        f"_{index}": when(
            values_differ(col("values")[name], col("whole")[name], dtype),
            comparison_df.date,
        )
        for index, (name, dtype) in enumerate(feature_types.items())
    }
    findings = (
        struct(
            lit(name).alias("feature"),
            F.count(date_col).alias("changed"),
            F.min(date_col).alias("first_changed"),
        )
        for name, date_col in zip(feature_types, mismatch_dates, strict=True)
    )
    by_series = comparison_df.select(
        *keys, "date", _CUT, *named(mismatch_dates)
    ).groupBy(*keys)
    is_truncated = col(_CUT) != _UNCUT
    by_series = by_series.agg(
        count_if(is_truncated & (col("date") == col(_CUT))).alias("cuts"),
        count_if(is_truncated).alias("compared"),
        array(*findings).alias("findings"),
    )
    verdict = when(col("cuts") == 0, "untested").when(col("changed") > 0, "leaks")
    report_df = by_series.select(*keys, "cuts", "compared", inline("findings"))
    report_cols = ("feature", "cuts", "compared", "changed", "first_changed")
    return report_df.select(
        *keys, *report_cols, verdict.otherwise("passes").alias("verdict")
    )


def build_truncated_histories(
    bars_df: DataFrame,
    cutoff_strategy: CutoffStrategy,
    keys: Sequence[str] = SYMBOL,
    lookahead_cols: Sequence[str] = LOOKAHEAD,
    task_rows: int = PARTITION_ROWS,
) -> DataFrame:
    """Return each series in full and truncated at each cutoff, identified by ``history_end``.

    The stored ``lookahead_cols`` depend on the next bar, so they are unknown for the last row of a
    truncated history. They are set to null there, which exposes features that just copy a label.

    If any series' length times its number of cutoffs exceeds ``task_rows``, the cutoffs are split
    into batches, identified by ``history_batch``. Each batch includes the full series as a baseline.
    """
    daily_df, bar_count = bars_df, bars_df.count()
    if "seq" in bars_df.columns:
        daily_df = dedupe_dates(
            spread(
                filter_dated_deliveries(bars_df), [*keys, "date"], bar_count, task_rows
            ),
            keys,
        )

    def repartition_with_cutoffs(row_count: int) -> DataFrame:
        return _add_cutoffs(
            spread(daily_df, keys, row_count, task_rows),
            cutoff_strategy,
            keys,
            task_rows,
        )

    history_ends = array_append(
        F.filter("_cuts", lambda cutoff: cutoff >= col("date")), lit(_UNCUT)
    )
    counts_df = repartition_with_cutoffs(bar_count).agg(
        F.sum(size(history_ends)), F.sum(col("_batches") - 1)
    )
    history_rows, extra_batch_rows = (count or 0 for count in counts_df.first())
    if extra_batch_rows:
        batched_df = _explode_cutoff_batches(
            repartition_with_cutoffs(bar_count + extra_batch_rows)
        )
        partitioned_df = spread(
            batched_df,
            [*keys, _BATCH_COLUMN],
            history_rows + extra_batch_rows,
            task_rows,
        )
    else:
        partitioned_df = repartition_with_cutoffs(history_rows)
    histories_df = partitioned_df.withColumn(_CUT, explode(history_ends)).drop(
        "_cuts", "_batch_size", "_batches"
    )
    is_before_cutoff = col("date") < col(_CUT)
    cols_to_mask = (name for name in lookahead_cols if name in bars_df.columns)
    return histories_df.withColumns(
        {name: when(is_before_cutoff, col(name)) for name in cols_to_mask}
    )


def add_leaky_controls(bars_df: DataFrame, keys: Sequence[str] = SYMBOL) -> DataFrame:
    """Add three deliberately leaky features as positive controls, to show the audit can fail.

    They are a lead instead of a lag, a centered moving average and a full-series aggregate.
    """
    window = date_window(bars_df, keys)
    controls = {
        "next_return": lead("daily_return").over(window),
        "centered_ma_5": lead("_trailing", 2).over(window),
        "series_max_close": F.max("close").over(Window.partitionBy(*keys)),
    }
    trailing_mean_df = bars_df.withColumn("_trailing", rolling_mean("close", 5, window))
    return trailing_mean_df.withColumns(controls).drop("_trailing")


def _add_cutoffs(
    daily_df: DataFrame,
    cutoff_strategy: CutoffStrategy,
    keys: Sequence[str],
    task_rows: int,
) -> DataFrame:
    """Add each series' ``_cuts``, the ``_batch_size`` that fits a task, and the ``_batches`` count."""
    series_window = Window.partitionBy(*keys)
    marked_df = daily_df.withColumn(
        "next_date", lead("date").over(date_window(daily_df, keys))
    )
    marked_df = marked_df.withColumn(
        _CUT, when(cutoff_strategy(keys) & isnotnull("next_date"), col("date"))
    )
    batch_size = greatest(floor(task_rows / F.count("*").over(series_window)), lit(1))
    cutoffs_df = marked_df.select(
        *daily_df.columns,
        collect_list(_CUT).over(series_window).alias("_cuts"),
        batch_size.alias("_batch_size"),
    )
    num_batches = ceil(size("_cuts") / col("_batch_size"))
    return cutoffs_df.withColumn("_batches", greatest(num_batches, lit(1)))


def _explode_cutoff_batches(daily_df: DataFrame) -> DataFrame:
    """Replicate each row once per batch of its series, keeping only that batch's ``_cuts``."""
    # Sort so that a retried task assigns the same cutoffs to the same batches.
    sorted_cutoffs_df = daily_df.withColumn("_cuts", sort_array("_cuts"))
    batched_df = sorted_cutoffs_df.withColumn(
        _BATCH_COLUMN, explode(sequence(lit(0), col("_batches") - 1))
    )
    batch_index = col(_BATCH_COLUMN).cast("int")
    batch_size = col("_batch_size").cast("int")
    return batched_df.withColumn(
        "_cuts", F.slice("_cuts", batch_index * batch_size + 1, batch_size)
    )
