"""Shared DuckDB SQL fragments, derived from the definitions independently of the Spark plans."""

from collections.abc import Iterable

from barflow.columns import BAR_VALUES, LABELED_VALUES, PRICES
from barflow.spec import DEFAULT_SPEC

AS_OF_DATE = "DATE '2025-01-01'"
SYMBOL_DATE_WINDOW = "PARTITION BY symbol ORDER BY date"
FEATURE_NAMES = ", ".join(DEFAULT_SPEC.names)


def format_each(template: str, names: Iterable[object], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def select_finite(*columns: str) -> str:
    """Build a select list that replaces NaN and infinity with null in the given columns."""
    return f"* REPLACE ({format_each('CASE WHEN isfinite({0}) THEN {0} END AS {0}', columns)})"


def full_window_aggregate(
    aggregate: str, value: str, window_size: int, series: str = SYMBOL_DATE_WINDOW
) -> str:
    """Build a rolling aggregate that is null unless all ``window_size`` values are non-null."""
    frame = f"OVER ({series} ROWS {window_size - 1} PRECEDING)"
    return f"(CASE WHEN count({value}) {frame} = {window_size} THEN {aggregate}({value}) {frame} END)"


def direction_label_sql(close: str, next_close: str) -> str:
    """Build the direction label expression from the current and next close (1 for up, else 0)."""
    return f"""CASE WHEN {next_close} / nullif({close}, 0) - 1 > 0
        OR ({close} = 0 AND {next_close} > 0) THEN 1 ELSE 0 END"""


DELIVERIES = f"""
SELECT * REPLACE (CAST(date AS DATE) AS date)
FROM (SELECT {select_finite(*PRICES, "adj_close")} FROM provider_bars)
"""

LABELED = f"SELECT {select_finite(*PRICES, 'daily_return', 'next_day_return')} FROM labeled_bars"

LATEST_LABELED = f"{LABELED} QUALIFY seq = max(seq) OVER (PARTITION BY symbol, date)"

TRADES = f"SELECT DISTINCT {select_finite('price')} FROM trades"

IS_TRACKED = "symbol IN (SELECT symbol FROM instruments WHERE tracked)"
IN_REFRESH_SCOPE = (
    f"{IS_TRACKED} AND date >= {AS_OF_DATE} - 730 AND date < {AS_OF_DATE}"
)

LATEST_PREDICTIONS = """
SELECT * FROM predictions WHERE probability BETWEEN 0 AND 1
QUALIFY row_number() OVER (PARTITION BY model_id, symbol, date ORDER BY prediction_id) = 1
"""

LABELED_PREDICTIONS = f"""
SELECT p.*, b.target, b.daily_return, b.stored_at,
    CAST(date_trunc('month', p.date) AS DATE) AS month_start,
    CAST(probability >= 0.5 AS INT) AS called,
    CAST(called = target AS INT) AS hit,
    (probability - target) ** 2 AS squared_error,
    -ln(greatest(CASE WHEN target = 1 THEN probability ELSE 1 - probability END, 1e-15)) AS loss
FROM ({LATEST_PREDICTIONS}) p JOIN ({LABELED}) b USING (symbol, date)
WHERE target IN (0, 1)
"""


def clean_bars_sql(
    condition: str = "true", source: str = DELIVERIES, series: str = "symbol"
) -> str:
    """Build a query that filters on ``condition``, forward-fills, then deduplicates by date."""
    filled_columns = format_each(
        "last_value({0} IGNORE NULLS) OVER arrival AS {0}", BAR_VALUES
    )
    return f"""
    SELECT {series}, date, {filled_columns}
    FROM ({source}) WHERE date IS NOT NULL AND {condition}
    WINDOW arrival AS (PARTITION BY {series} ORDER BY date, seq ROWS UNBOUNDED PRECEDING)
    QUALIFY seq = max(seq) OVER (PARTITION BY {series}, date)
    """


def with_returns(bars_sql: str) -> str:
    """Add the daily return column to ``bars_sql``."""
    return f"""
    SELECT *, close / nullif(lag(close) OVER ({SYMBOL_DATE_WINDOW}), 0) - 1 AS daily_return FROM ({bars_sql})
    """


def with_labels(bars_sql: str) -> str:
    """Add the return and target columns to ``bars_sql``, dropping each symbol's last bar."""
    return f"""
    SELECT *, lead(daily_return) OVER w AS next_day_return,
        {direction_label_sql("close", "lead(close) OVER w")} AS target
    FROM ({with_returns(bars_sql)}) WINDOW w AS ({SYMBOL_DATE_WINDOW})
    QUALIFY lead(date) OVER w IS NOT NULL
    """


def with_features(bars_sql: str, series: str = SYMBOL_DATE_WINDOW) -> str:
    """Add the 22 default feature columns to ``bars_sql``."""
    lags = (1, 2, 3, 5, 10)
    columns = [
        f"lag(daily_return, {k}) OVER ({series}) AS return_lag_{k}" for k in lags
    ]
    for n in (5, 10, 20):
        close_ma, volume_ma = (
            full_window_aggregate("avg", name, n, series)
            for name in ("close", "volume")
        )
        columns += [
            f"{close_ma} AS ma_{n}",
            f"close / nullif({close_ma}, 0) - 1 AS price_to_ma_{n}",
            f"{full_window_aggregate('stddev_samp', 'daily_return', n, series)} AS volatility_{n}",
            f"{volume_ma} AS volume_ma_{n}",
            f"volume / nullif({volume_ma}, 0) AS volume_ratio_{n}",
        ]
    return f"""
    SELECT *, {", ".join(columns)},
        (high - low) / nullif(close, 0) AS high_low_spread,
        CASE WHEN high > low THEN (close - low) / (high - low) ELSE 0.5 END
            AS close_position_in_range
    FROM ({bars_sql})
    """


def feature_matrix_sql(labeled_sql: str = LABELED) -> str:
    """Build a query that adds the default features to ``labeled_sql`` and drops rows with nulls."""
    columns = [*LABELED_VALUES, *DEFAULT_SPEC.names]
    return f"""
    SELECT symbol, date, {", ".join(columns)} FROM ({with_features(labeled_sql)})
    WHERE {format_each("{0} IS NOT NULL", columns, " AND ")}
    """


def aggregate_trades_sql(period_expr: str) -> str:
    """Build a query that aggregates trades into bars by symbol and the aliased ``period_expr``."""
    return f"""
    SELECT symbol, {period_expr},
        first(price ORDER BY traded_at, trade_id) AS open, max(price) AS high, min(price) AS low,
        last(price ORDER BY traded_at, trade_id) AS close,
        CAST(sum(shares) AS BIGINT) AS volume, count(*) AS trade_count
    FROM ({TRADES}) WHERE symbol IS NOT NULL AND traded_at IS NOT NULL AND price IS NOT NULL
    GROUP BY ALL
    """


def psi_term(actual: str, expected: str) -> str:
    """Build one bin's population stability index term from its actual and expected proportions."""
    actual = f"greatest({actual}, 0.0001)"
    expected = f"greatest({expected}, 0.0001)"
    return f"({actual} - {expected}) * ln({actual} / {expected})"
