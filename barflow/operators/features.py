"""Backward-looking features for bars that have a ``daily_return`` column.

A row's features depend only on that row and earlier rows in its series. Any set of features
requires one shuffle, and one sort unless it includes long windows.
"""

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import col, expr, get, lead, row_number

from barflow.columns import LABELED_VALUES, SYMBOL
from barflow.functions.bars import (
    close_position_in_range,
    in_date_range,
    high_low_spread,
)
from barflow.functions.numeric import all_not_null, ratio, relative_change
from barflow.functions.rolling import (
    date_window,
    lagged,
    list_mean,
    list_std,
    rolling_mean,
    rolling_std,
)
from barflow.operators.labels import add_daily_return
from barflow.operators.long_series import BLOCK, TASK_ROWS, over_long_series
from barflow.operators.long_windows import SLIDING_ROWS, Rolling, add_rolling_statistics
from barflow.operators.partitions import spread
from barflow.spec import DEFAULT_SPEC, Feature, FeatureSpec

# Feature kind -> (window statistic, optional function comparing the current value to it).
_WINDOW_FEATURES = {
    "return_lag": (lagged, None),
    "ma": (rolling_mean, None),
    "price_to_ma": (rolling_mean, relative_change),
    "volatility": (rolling_std, None),
    "volume_ma": (rolling_mean, None),
    "volume_ratio": (rolling_mean, ratio),
}
_LIST_EQUIVALENTS = {lagged: get, rolling_mean: list_mean, rolling_std: list_std}
_PER_BAR_FEATURES = {
    "high_low_spread": high_low_spread,
    "close_position_in_range": close_position_in_range,
}


def compute_features(
    bars: DataFrame,
    features: Mapping[str, Feature],
    window: WindowSpec,
    partition_keys: Sequence[str] = SYMBOL,
) -> DataFrame:
    """Add each feature as a column named by its key. Shared window statistics are computed once.

    ``partition_keys`` must be the columns that ``window`` is partitioned by.
    """
    sliding_stats: dict[str, Column] = {}
    long_window_stats: dict[str, Rolling] = {}
    feature_exprs: dict[str, Column] = {}
    for name, feature in features.items():
        if feature.kind in _PER_BAR_FEATURES:
            feature_exprs[name] = _PER_BAR_FEATURES[feature.kind]()
            continue
        stat_fn, compare_fn = _WINDOW_FEATURES[feature.kind]
        column = feature.input_column
        window_size = feature.parameter
        stat_name = f"_{stat_fn.__name__}_{column}_{window_size}"
        if _has_long_window(feature):
            long_window_stats[stat_name] = Rolling(
                column, window_size, spread=stat_fn is rolling_std
            )
        elif stat_name not in sliding_stats:
            sliding_stats[stat_name] = stat_fn(column, window_size, window)
        feature_exprs[name] = (
            compare_fn(column, stat_name) if compare_fn else col(stat_name)
        )
    with_stats = add_rolling_statistics(
        bars, long_window_stats, window, partition_keys
    ).withColumns(sliding_stats)
    return with_stats.withColumns(feature_exprs).drop(
        *sliding_stats, *long_window_stats
    )


def add_features(
    bars: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, keys: Sequence[str] = SYMBOL
) -> DataFrame:
    """Add all features in ``spec``, keeping every row. Features without enough history are null."""
    return _add_named_features(bars, spec.features, keys)


def repartition_for_long_windows(
    bars: DataFrame,
    features: Sequence[Feature],
    row_count: int | None = None,
    keys: Sequence[str] = SYMBOL,
) -> DataFrame:
    """Repartition ``bars`` to bound the partition size if any feature has a long window.

    A task buffers two extra copies of its rows for each distinct long window size. Pass an upper
    bound on the number of bars as ``row_count`` if that is cheaper than counting them.
    """
    return (
        spread(bars, keys, row_count) if any(map(_has_long_window, features)) else bars
    )


def add_features_in_blocks(
    bars: DataFrame,
    order_by: Sequence[str],
    spec: FeatureSpec = DEFAULT_SPEC,
    keys: Sequence[str] = SYMBOL,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Like :func:`add_features`, for intraday bars whose series may be too long for one task."""
    features_by_name = {feature.name: feature for feature in spec.features}

    def compute_block_features(df: DataFrame, window: WindowSpec) -> DataFrame:
        partition_keys = [*keys, BLOCK] if BLOCK in df.columns else keys
        return compute_features(df, features_by_name, window, partition_keys)

    return over_long_series(
        bars, keys, order_by, compute_block_features, spec.warmup, task_rows=task_rows
    )


def add_features_from_lists(
    df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Like :func:`add_features`, but read history from array columns instead of a window.

    Each ``<column>_list`` holds the current value and at least ``spec.warmup`` earlier values,
    newest first. The corresponding scalar columns and ``daily_return`` are also added.
    """
    return_template = "try_divide(get(close_list, {0}), get(close_list, {0} + 1)) - 1"
    return_exprs = map(return_template.format, range(spec.warmup + 1))
    df = df.withColumn("daily_return_list", expr(f"array({', '.join(return_exprs)})"))
    list_columns = [name for name in df.columns if name.endswith("_list")]
    df = df.withColumns(
        {name.removesuffix("_list"): col(name)[0] for name in list_columns}
    )

    def build_feature_expr(feature: Feature) -> Column:
        if feature.kind in _PER_BAR_FEATURES:
            return _PER_BAR_FEATURES[feature.kind]()
        stat_fn, compare_fn = _WINDOW_FEATURES[feature.kind]
        value = _LIST_EQUIVALENTS[stat_fn](
            col(f"{feature.input_column}_list"), feature.parameter
        )
        return compare_fn(feature.input_column, value) if compare_fn else value

    return df.withColumns(
        {feature.name: build_feature_expr(feature) for feature in spec.features}
    )


def add_lagged_returns(
    bars: DataFrame,
    lags: Sequence[int] = DEFAULT_SPEC.lags,
    keys: Sequence[str] = SYMBOL,
) -> DataFrame:
    """Add ``return_lag_k``, the daily return lagged by ``k`` bars."""
    return _add_named_features(
        bars, FeatureSpec(lags=lags).group("lagged_returns"), keys
    )


def add_moving_averages(
    bars: DataFrame,
    windows: Sequence[int] = DEFAULT_SPEC.price_windows,
    price_column: str = DEFAULT_SPEC.price_column,
    keys: Sequence[str] = SYMBOL,
) -> DataFrame:
    """Add ``ma_n``, the ``n``-bar mean price, and ``price_to_ma_n``, the relative distance from it."""
    spec = FeatureSpec(price_windows=windows, price_column=price_column)
    return _add_named_features(bars, spec.group("moving_averages"), keys)


def add_rolling_volatility(
    bars: DataFrame,
    windows: Sequence[int] = DEFAULT_SPEC.volatility_windows,
    keys: Sequence[str] = SYMBOL,
) -> DataFrame:
    """Add ``volatility_n``, the sample standard deviation of ``n`` returns, not annualized."""
    return _add_named_features(
        bars, FeatureSpec(volatility_windows=windows).group("rolling_volatility"), keys
    )


def add_volume_features(
    bars: DataFrame,
    windows: Sequence[int] = DEFAULT_SPEC.volume_windows,
    keys: Sequence[str] = SYMBOL,
) -> DataFrame:
    """Add ``volume_ma_n``, the ``n``-bar mean volume, and ``volume_ratio_n``, volume divided by it."""
    return _add_named_features(
        bars, FeatureSpec(volume_windows=windows).group("volume_features"), keys
    )


def add_price_features(bars: DataFrame) -> DataFrame:
    """Add each bar's high-low spread and close position in that range, without a shuffle."""
    return bars.withColumns(
        {name: feature_fn() for name, feature_fn in _PER_BAR_FEATURES.items()}
    )


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any column, including features, prices and labels."""
    return df.filter(all_not_null(df.columns))


def select_features(
    df: DataFrame,
    spec: FeatureSpec = DEFAULT_SPEC,
    *extra_columns: str,
    keys: Sequence[str] = SYMBOL,
) -> DataFrame:
    """Select the model inputs in order. Prices and labels are omitted unless in ``extra_columns``."""
    return df.select(*keys, "date", *spec.names, *extra_columns)


def feature_matrix(
    labeled_bars: DataFrame,
    spec: FeatureSpec = DEFAULT_SPEC,
    *extra_columns: str,
    keys: Sequence[str] = SYMBOL,
) -> DataFrame:
    """Add features to labeled bars and return only the complete rows.

    ``extra_columns`` are passed through and excluded from the null check.
    """
    required = [*keys, "date", *LABELED_VALUES, *spec.names]
    return (
        add_features(labeled_bars, spec, keys)
        .select(*required, *extra_columns)
        .filter(all_not_null(required))
    )


def feature_matrix_between(
    labeled_bars: DataFrame,
    start: dt.date,
    end: dt.date,
    spec: FeatureSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Compute :func:`feature_matrix` only for rows dated in ``[start, end)``.

    Windows are row-based, so a date filter cannot bound the lookback. Instead, each input partition
    keeps the last ``spec.warmup`` earlier bars per series, and only that history is shuffled.
    """
    prior_bars = labeled_bars.filter(col("date") < start)
    ranked = prior_bars.withColumn(
        "_place", row_number().over(date_window(prior_bars, descending=True))
    )
    warmup_bars = ranked.filter(col("_place") <= spec.warmup).drop("_place")
    input_bars = labeled_bars.filter(in_date_range(start, end)).unionByName(warmup_bars)
    return feature_matrix(input_bars, spec).filter(col("date") >= start)


def latest_features(bars: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Return the features of each symbol's latest cleaned bar; ``ready`` means none are null."""
    window = date_window(bars)
    with_lead_dates = bars.withColumns(
        {
            "_next": lead("date").over(window),
            "_beyond_reach": lead("date", spec.warmup + 1).over(window),
        }
    )
    recent_bars = add_daily_return(with_lead_dates.filter("_beyond_reach IS NULL"))
    latest_bars = add_features(recent_bars, spec).filter("_next IS NULL")
    return select_features(latest_bars, spec).withColumn(
        "ready", all_not_null(spec.names)
    )


def _has_long_window(feature: Feature) -> bool:
    if feature.kind in _PER_BAR_FEATURES:
        return False
    stat_fn, _ = _WINDOW_FEATURES[feature.kind]
    return stat_fn is not lagged and feature.parameter > SLIDING_ROWS


def _add_named_features(
    bars: DataFrame, features: Sequence[Feature], keys: Sequence[str]
) -> DataFrame:
    features_by_name = {feature.name: feature for feature in features}
    return compute_features(bars, features_by_name, date_window(bars, keys), keys)
