"""Point-in-time features for each daily run, excluding later corrections and late-arriving bars.

Every run sees its own snapshot of the history. In SQL that requires a copy of the lookback window
for each run, twenty times the input. Here Spark reduces the deliveries to *versions*, one row per
symbol, date and run day, and each run's window is looked up among them by index.

For a symbol that is downloaded repeatedly, the version count grows quadratically with the number
of days. Its run days are split into blocks, and each block starts from a snapshot holding the
latest version of every date.
"""

import datetime as dt
import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    inline,
    isnotnull,
    lead,
    lit,
    max_by,
    pmod,
    sequence,
    to_date,
    unix_date,
    when,
    zeroifnull,
)

from barflow.columns import BAR_KEY, BAR_VALUES
from barflow.functions.bars import month_start
from barflow.functions.numeric import all_not_null, is_close
from barflow.functions.rolling import date_window
from barflow.operators.cleaning import (
    clean_bars,
    filter_dated_deliveries,
    get_latest_daily_values,
)
from barflow.operators.features import add_features, add_features_from_lists
from barflow.operators.labels import add_daily_return, add_labels
from barflow.operators.long_series import MAX_BROADCAST_KEYS
from barflow.sources.workspace import materialize, create_small_df
from barflow.spec import FeatureSpec

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A symbol with more than TASK_ROWS rows is replayed in blocks of BLOCK_DAYS run days.
TASK_ROWS = 50_000
BLOCK_DAYS = 16

_FLOAT_TOLERANCE = 1e-9


def add_known_date(
    deliveries: DataFrame, start: dt.date | None, end: dt.date
) -> DataFrame:
    """Add ``known_on``, the later of bar date and fetch date, and filter it to ``[start, end)``."""
    known_df = deliveries.where((col("date") < end) & (col("fetched_at") < end))
    if start:
        known_df = known_df.where((col("date") >= start) | (col("fetched_at") >= start))
    return filter_dated_deliveries(known_df).withColumn(
        "known_on", greatest("date", to_date("fetched_at"))
    )


def add_label_settlement_date(bars: DataFrame) -> DataFrame:
    """Label bars and add ``settled_on``, the earliest ``known_on`` of any later bar.

    The ``target`` of a series' last bar is null.
    """
    later_bars_window = date_window(bars, descending=True).rowsBetween(
        Window.unboundedPreceding, -1
    )
    labeled_df = add_labels(
        bars.withColumn("settled_on", F.min("known_on").over(later_bars_window))
    )
    return labeled_df.withColumn("target", when(col("has_next"), col("target")))


def build_daily_versions(deliveries: DataFrame, run_day: Column) -> DataFrame:
    """Return the latest values delivered for each bar on each ``run_day``."""
    return get_latest_daily_values(
        deliveries.withColumn("run_day", run_day), keys=("symbol", "run_day")
    )


def stored_bars_to_versions(bars: DataFrame, run_day: Column) -> DataFrame:
    """Convert merged bars to versions for one run day, nulling values that may be filled again."""
    columns = []
    for name in BAR_VALUES:
        keep_value = isnotnull(name) & (col("final") | isnotnull(f"{name}_seq"))
        columns.append(when(keep_value, col(name)).alias(name))
        columns.append(when(keep_value, zeroifnull(f"{name}_seq")).alias(f"{name}_seq"))
    return bars.select(*BAR_KEY, run_day.alias("run_day"), *columns)


def assign_run_blocks(
    versions: DataFrame,
    sizing_df: DataFrame,
    task_rows: int = TASK_ROWS,
    days: int = BLOCK_DAYS,
) -> DataFrame:
    """Add ``block_start`` for symbols with more than ``task_rows`` rows in ``sizing_df``.

    Each block holds the versions from its ``days`` run days, plus a snapshot dated the day before
    the block starts, with one version for each date known by then.
    """
    large_symbols = sizing_df.groupBy("symbol").agg(
        count("*").alias("rows"), F.max("run_day").alias("end")
    )
    large_symbols = large_symbols.where(col("rows") > task_rows).drop("rows")
    collected_rows = large_symbols.take(MAX_BROADCAST_KEYS + 1)
    if not collected_rows:
        return versions.withColumn("block_start", lit(None).cast("date"))
    if len(collected_rows) <= MAX_BROADCAST_KEYS:
        large_symbols = broadcast(
            create_small_df(versions.sparkSession, collected_rows, large_symbols.schema)
        )
    block_start = when(
        isnotnull("end"), date_sub("run_day", pmod(unix_date("run_day"), days))
    )
    assigned_df = versions.join(large_symbols, "symbol", "left").withColumn(
        "block_start", block_start
    )

    latest_aggs = {name: max_by(name, f"{name}_seq") for name in BAR_VALUES}
    latest_aggs |= {f"{name}_seq": F.max(f"{name}_seq") for name in BAR_VALUES}
    by_block = assigned_df.where("end IS NOT NULL").groupBy(
        *BAR_KEY, "end", "block_start"
    )
    cumulative_window = Window.partitionBy(*BAR_KEY).orderBy("block_start")
    snapshots_df = by_block.agg(
        *(agg.alias(name) for name, agg in latest_aggs.items())
    ).withColumns(
        {name: agg.over(cumulative_window) for name, agg in latest_aggs.items()}
        | {"end": coalesce(lead("block_start").over(cumulative_window), "end")}
    )
    offsets = array_remove(
        sequence(lit(0), datediff("end", "block_start"), lit(days)), 0
    )
    carried_forward_df = snapshots_df.withColumn(
        "offset", explode(offsets)
    ).withColumns(
        {
            "block_start": date_add("block_start", "offset"),
            "run_day": date_add("block_start", col("offset") - 1),
        }
    )
    return assigned_df.unionByName(carried_forward_df.drop("offset")).drop("end")


def build_as_of_windows(
    blocks: DataFrame, columns: Sequence[str], window_size: int
) -> DataFrame:
    """Return ``bars_known``, the latest ``date`` and lookback arrays per symbol and run day.

    Each of ``columns`` gets a ``<name>_list`` array with the cleaned values of the latest
    ``window_size`` bars, newest first, padded with nulls.
    """
    list_fields = "".join(f", {name}_list array<double>" for name in columns)
    schema = f"symbol string, block_start date, run_day date, bars_known bigint, date date{list_fields}"

    def replay(block: pa.Table) -> pa.Table:
        return _replay_block(block, columns, window_size)

    input_df = blocks.select(
        *BAR_KEY, "block_start", "run_day", *columns, *(f"{n}_seq" for n in columns)
    )
    runs_df = input_df.groupBy("symbol", "block_start").applyInArrow(replay, schema)
    return runs_df.where("block_start IS NULL OR run_day >= block_start").drop(
        "block_start"
    )


def build_serving_inputs(versions: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return complete point-in-time model inputs for bars that were known on their own date."""
    columns = sorted({"high", "low", "close", "volume", spec.price_column})
    windows_df = build_as_of_windows(
        assign_run_blocks(versions, versions), columns, spec.warmup + 1
    )
    inputs_df = add_features_from_lists(windows_df.where("date = run_day"), spec)
    return materialize(inputs_df.select(*BAR_KEY, *spec.names)).where(
        all_not_null(spec.names)
    )


def point_in_time_features(
    deliveries: DataFrame, window_size: int = 20, **block_sizes: int
) -> DataFrame:
    """Return the latest known bar and its rolling features for each symbol and fetch date.

    Features cover ``window_size`` bars. ``block_sizes`` are passed to :func:`assign_run_blocks`
    and never change the result.
    """
    fetched_df = deliveries.withColumn("run_day", to_date("fetched_at"))
    blocks_df = assign_run_blocks(
        build_daily_versions(fetched_df, col("run_day")), fetched_df, **block_sizes
    )
    spec = FeatureSpec(
        [], [window_size], [window_size], [window_size], range_features=False
    )
    features_df = add_features_from_lists(
        build_as_of_windows(blocks_df, ["close", "volume"], window_size + 1), spec
    )
    rolling_columns = (
        f"{prefix}_{window_size}" for prefix in ("ma", "volatility", "volume_ma")
    )
    latest_bar_columns = ("date", "close", "daily_return")
    return features_df.select(
        "symbol", "run_day", "bars_known", *latest_bar_columns, *rolling_columns
    )


def training_serving_skew(deliveries: DataFrame, window_size: int = 20) -> DataFrame:
    """Report how many runs saw a value that was later revised, and by how much.

    Returns one row per month and feature. Models are trained on the corrected history but served
    the uncorrected one.
    """
    feature_names = [
        "close",
        "daily_return",
        f"ma_{window_size}",
        f"volatility_{window_size}",
        f"volume_ma_{window_size}",
    ]
    spec = FeatureSpec(
        [], [window_size], [window_size], [window_size], range_features=False
    )
    corrected_df = add_features(add_daily_return(clean_bars(deliveries)), spec)
    training_df = corrected_df.select(*BAR_KEY, array(*feature_names).alias("final"))
    serving_df = point_in_time_features(deliveries, window_size).select(
        *BAR_KEY, month_start("run_day"), array(*feature_names).alias("seen")
    )
    joined_df = serving_df.join(training_df, list(BAR_KEY)).withColumn(
        "feature", lit(feature_names)
    )
    unpivoted_df = joined_df.select(
        "month_start", inline(arrays_zip("feature", "seen", "final"))
    )

    served, final = col("seen"), col("final")
    is_revised = ~(
        is_close(served, final, _FLOAT_TOLERANCE, _FLOAT_TOLERANCE)
        | served.eqNullSafe(final)
    )
    return unpivoted_df.groupBy("month_start", "feature").agg(
        count("*").alias("runs"),
        count_if(is_revised).alias("revised_runs"),
        F.max(when(is_revised, F.abs(served - final))).alias("largest_revision"),
    )


def _replay_block(
    block: pa.Table, columns: Sequence[str], window_size: int
) -> pa.Table:
    """Build the as-of windows for one block. Dates and run days are encoded as sorted indices."""
    dates, date_idx = np.unique(block["date"].to_numpy(), return_inverse=True)
    run_days, run_idx = np.unique(block["run_day"].to_numpy(), return_inverse=True)
    first_run_idx = np.full(len(dates), len(run_days))
    np.minimum.at(first_run_idx, date_idx, run_idx)
    bars_known = np.cumsum(np.bincount(first_run_idx, minlength=len(run_days)))
    windows = _running_top_k(np.argsort(first_run_idx, kind="stable"), window_size)[
        bars_known - 1
    ]

    def build_list_array(name: str) -> pa.Array:
        values = pa.array(
            _values_as_of(block, name, date_idx, run_idx, windows), from_pandas=True
        )
        return pa.ListArray.from_arrays(
            np.arange(len(run_days) + 1, dtype=np.int32) * window_size, values
        )

    return pa.table(
        {
            **{
                key: pa.repeat(block[key][0], len(run_days))
                for key in ("symbol", "block_start")
            },
            "run_day": run_days,
            "bars_known": bars_known,
            "date": dates[windows[:, 0]],
            **{f"{name}_list": build_list_array(name) for name in columns},
        }
    )


def _running_top_k(values: np.ndarray, k: int) -> np.ndarray:
    """Return the ``k`` largest values of each prefix in descending order, padded with -1."""
    columns = [np.maximum.accumulate(values)]
    for _ in range(k - 1):
        # The candidate for this rank is the smaller of the new value and the prior one a rank up.
        previous_higher_rank = np.concatenate(([-1], columns[-1][:-1]))
        columns.append(np.maximum.accumulate(np.minimum(values, previous_higher_rank)))
    return np.column_stack(columns)


def _values_as_of(
    block: pa.Table,
    name: str,
    date_idx: np.ndarray,
    run_idx: np.ndarray,
    windows: np.ndarray,
) -> np.ndarray:
    """Return the forward-filled value of each window date as of each run (a row of ``windows``)."""
    not_null = block[name].is_valid().to_numpy()
    values, seq = (
        block[column].drop_null().to_numpy() for column in (name, f"{name}_seq")
    )
    run_count, window_size = windows.shape
    date_idx, version_keys = (
        date_idx[not_null],
        date_idx[not_null] * run_count + run_idx[not_null],
    )

    # Within each date, in run order, the current version is the one with the highest seq so far.
    seq_order = np.lexsort((seq, date_idx))
    key_order = np.argsort(version_keys)
    latest_values = values[seq_order][
        np.maximum.accumulate(np.argsort(seq_order)[key_order])
    ]
    version_keys = version_keys[key_order]

    result = np.full(windows.size, np.nan)
    pending = np.arange(windows.size)
    lookup_date = windows.ravel()
    while len(pending):
        match_idx = (
            np.searchsorted(
                version_keys,
                lookup_date * run_count + pending // window_size,
                side="right",
            )
            - 1
        )
        pending = pending[match_idx >= 0]
        match_idx = match_idx[match_idx >= 0]
        # A version from a later run is not visible yet, so repeat the search within its date.
        lookup_date, match_run = np.divmod(version_keys[match_idx], run_count)
        is_visible = match_run <= pending // window_size
        result[pending[is_visible]] = latest_values[match_idx[is_visible]]
        pending = pending[~is_visible]
        lookup_date = lookup_date[~is_visible]
    return result
