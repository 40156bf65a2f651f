"""Bars and rolling features from the trade tape, where one symbol may dwarf all others."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lag,
    last,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    shiftright,
    struct,
    timestamp_diff,
    to_date,
)

from barflow.columns import SYMBOL
from barflow.functions.numeric import ratio, relative_change
from barflow.functions.rolling import carry_forward, rolling_mean, rolling_std
from barflow.operators.long_series import TASK_ROWS, over_long_series
from barflow.operators.partitions import spread

TRADE_COLUMNS = ("trade_id", "symbol", "traded_at", "price", "shares")
_TRADE_SORT_KEYS = ("traded_at", "trade_id")
_OPENING = ("opened_at", "opened_by")
_CLOSING = ("closed_at", "closed_by")
# Adjacent trade ids share a salt, so a bar with few trades produces few partial bars.
_SALTS, _IDS_PER_SALT_BITS = 64, 14
# Trade rows are narrow, so a partition can hold more of them than of feature rows.
_TRADES_PER_PARTITION = 250_000


def filter_valid_trades(trades: DataFrame) -> DataFrame:
    """Return the trades with a non-null symbol, timestamp and price."""
    valid_condition = (
        "symbol IS NOT NULL AND traded_at IS NOT NULL AND price IS NOT NULL"
    )
    return trades.select(*TRADE_COLUMNS).filter(valid_condition)


def build_partial_bars(
    trades: DataFrame, period_column: str, count: int | None = None
) -> DataFrame:
    """Aggregate :func:`filter_valid_trades` output into partial bars per symbol and period.

    Trades are shuffled once, by bar and a salt derived from the trade id. This spreads a hot key
    across many tasks while keeping duplicates of a trade together for deduplication. The partition
    count scales with the trade count; pass ``count``, an upper bound on it, to avoid counting.
    """
    salt = pmod(shiftright("trade_id", _IDS_PER_SALT_BITS), lit(_SALTS))
    window = Window.partitionBy("symbol", period_column, "_salt").orderBy(
        *_TRADE_SORT_KEYS
    )
    salted_df = trades.withColumn("_salt", salt)
    ordered_df = spread(
        salted_df, ["symbol", period_column, "_salt"], count, _TRADES_PER_PARTITION
    ).withColumns(
        {"_place": row_number().over(window), "_previous": lag("trade_id").over(window)}
    )
    deduplicated_df = ordered_df.filter("_place = 1 OR NOT trade_id <=> _previous")
    partial_bars_df = deduplicated_df.groupBy("symbol", period_column, "_salt").agg(
        min_by("price", "_place").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        max_by("price", "_place").alias("close"),
        F.sum("shares").alias("volume"),
        F.count("*").alias("trade_count"),
        *(
            min_by(name, "_place").alias(alias)
            for name, alias in zip(_TRADE_SORT_KEYS, _OPENING)
        ),
        *(
            max_by(name, "_place").alias(alias)
            for name, alias in zip(_TRADE_SORT_KEYS, _CLOSING)
        ),
    )
    return partial_bars_df.drop("_salt")


def merge_partial_bars(partial_bars_df: DataFrame, period_column: str) -> DataFrame:
    """Merge :func:`build_partial_bars` output into one partial bar per symbol and period.

    The input bars must not share any trades.
    """
    opening = struct(*_OPENING, "open")
    closing = struct(*_CLOSING, "close")
    return partial_bars_df.groupBy("symbol", period_column).agg(
        F.min(opening)["open"].alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max(closing)["close"].alias("close"),
        *(F.sum(name).alias(name) for name in ("volume", "trade_count")),
        *(F.min(opening)[name].alias(name) for name in _OPENING),
        *(F.max(closing)[name].alias(name) for name in _CLOSING),
    )


def finalize_bars(merged_df: DataFrame) -> DataFrame:
    """Drop the columns used only for merging from the output of :func:`merge_partial_bars`."""
    return merged_df.drop(*_OPENING, *_CLOSING)


def aggregate_trades_to_bars(
    trades: DataFrame, period_column: str, period_expr: Column
) -> DataFrame:
    """Aggregate deduplicated trades into one bar per symbol and value of ``period_expr``."""
    valid_df = filter_valid_trades(trades).withColumn(period_column, period_expr)
    count = trades.count()
    # Short periods produce nearly as many partial bars as there are trades.
    partial_bars_df = spread(
        build_partial_bars(valid_df, period_column, count),
        ["symbol", period_column],
        count,
        _TRADES_PER_PARTITION,
    )
    return finalize_bars(merge_partial_bars(partial_bars_df, period_column))


def daily_bars(trades: DataFrame) -> DataFrame:
    """Return one bar per symbol and trade date, including late-arriving trades."""
    return aggregate_trades_to_bars(trades, "date", to_date("traded_at"))


def intraday_features(
    trades: DataFrame, bars: int = 20, task_rows: int = TASK_ROWS
) -> DataFrame:
    """One-minute bars with rolling features over the last ``bars`` of them, across days."""

    def compute_features(df: DataFrame, window: WindowSpec) -> DataFrame:
        df = df.withColumn("_previous", lag("close").over(window))
        return _add_rolling_features(df, window, "close", "volume", "bar_return", bars)

    lengths_df = (
        filter_valid_trades(trades)
        .groupBy("symbol")
        .agg(_minute_count_upper_bound().alias("count"))
    )
    minute_bars_df = aggregate_trades_to_bars(
        trades, "bar_start", _minute_start()
    ).drop("trade_count")
    return over_long_series(
        minute_bars_df,
        SYMBOL,
        ["bar_start"],
        compute_features,
        bars,
        lengths=lengths_df,
        task_rows=task_rows,
    )


def trade_features(
    trades: DataFrame, count: int = 20, task_rows: int = TASK_ROWS
) -> DataFrame:
    """Every trade with gaps filled forward and rolling features over the last ``count`` trades."""
    fill_columns = ("price", "shares")

    def compute_features(df: DataFrame, window: WindowSpec) -> DataFrame:
        fill_exprs = {name: carry_forward(name, window) for name in fill_columns}
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        previous_price = last("price", ignorenulls=True).over(preceding_window)
        df = df.withColumns(fill_exprs | {"_previous": previous_price})
        return _add_rolling_features(
            df, window, "price", "shares", "trade_return", count
        )

    valid_df = trades.select(*TRADE_COLUMNS).filter(
        "symbol IS NOT NULL AND traded_at IS NOT NULL"
    )
    lengths_df = valid_df.groupBy("symbol").count()
    features_df = over_long_series(
        valid_df.distinct(),
        SYMBOL,
        _TRADE_SORT_KEYS,
        compute_features,
        count,
        fill_columns,
        lengths_df,
        task_rows,
    )
    return features_df.drop(f"price_to_ma_{count}")


def _minute_start() -> Column:
    # date_trunc would convert through the session time zone, which has daylight-saving gaps.
    return expr("traded_at - make_dt_interval(0, 0, 0, extract(SECOND FROM traded_at))")


def _minute_count_upper_bound() -> Column:
    """Return an aggregate expression for an upper bound on the number of minutes with a trade."""
    span_minutes = timestamp_diff("minute", F.min("traded_at"), F.max("traded_at")) + 2
    return least(F.count("*"), span_minutes)


def _add_rolling_features(
    df: DataFrame,
    window: WindowSpec,
    price_column: str,
    volume_column: str,
    return_column: str,
    window_size: int,
) -> DataFrame:
    """Turn ``_previous``, the price one row earlier, into the return and the rolling features."""
    ma_column = f"ma_{window_size}"
    returns_df = df.withColumn(
        return_column, relative_change(price_column, "_previous")
    )
    rolling_stats = {
        ma_column: rolling_mean(price_column, window_size, window),
        "_volatility": rolling_std(return_column, window_size, window),
        "_mean_size": rolling_mean(volume_column, window_size, window),
    }
    features = {
        f"price_to_ma_{window_size}": relative_change(price_column, ma_column),
        f"volatility_{window_size}": col("_volatility"),
        f"volume_ratio_{window_size}": ratio(volume_column, "_mean_size"),
    }
    features_df = returns_df.withColumns(rolling_stats).withColumns(features)
    return features_df.drop("_previous", "_volatility", "_mean_size")
