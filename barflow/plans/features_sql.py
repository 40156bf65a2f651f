"""DuckDB SQL equivalents of the queries in :mod:`barflow.plans.features`."""

from barflow.columns import LABELED_VALUES, LOOKAHEAD
from barflow.plans.bars_sql import BARS_FROM_TRADES, DAILY_REFRESH, PROVIDER_FILE_INGEST
from barflow.plans.common_sql import (
    SYMBOL_DATE_WINDOW,
    DELIVERIES,
    FEATURE_NAMES,
    IS_TRACKED,
    LABELED,
    LATEST_LABELED,
    AS_OF_DATE,
    TRADES,
    clean_bars_sql,
    format_each,
    full_window_aggregate,
    feature_matrix_sql,
    aggregate_trades_sql,
    with_features,
    with_labels,
    with_returns,
)
from barflow.spec import DEFAULT_SPEC

_BARS_WITH_FEATURES = with_features(LABELED)
_WINDOWS = (5, 10, 20)

DAILY_RUN = feature_matrix_sql(DAILY_REFRESH)


def _release_sql(release_date: str) -> str:
    as_of = f"DATE '{release_date}'"
    predicate = f"{IS_TRACKED} AND date >= {as_of} - 730 AND date < {as_of} AND fetched_at < {as_of}"
    return feature_matrix_sql(with_labels(clean_bars_sql(predicate)))


_CHANGED_COLUMN_EXPRS = ", ".join(
    (
        f"CASE WHEN n.{name} <> o.{name} THEN '{name}' END"
        if name in ("volume", "target")
        else f"CASE WHEN abs(n.{name} - o.{name}) > 1e-9 * greatest(1, abs(o.{name})) THEN '{name}' END"
    )
    for name in (*LABELED_VALUES, *DEFAULT_SPEC.names)
)

DATASET_RELEASE = f"""
SELECT symbol, date,
    CASE WHEN old_target IS NULL THEN 'added' WHEN new_target IS NULL THEN 'removed'
        WHEN old_target <> new_target THEN 'relabeled' WHEN names <> '' THEN 'revised'
        ELSE 'unchanged' END AS change,
    CASE WHEN change NOT IN ('added', 'removed') THEN names END AS changed_columns,
    old_target, new_target
FROM (
    SELECT symbol, date, concat_ws(',', {_CHANGED_COLUMN_EXPRS}) AS names,
        o.target AS old_target, n.target AS new_target
    FROM ({_release_sql("2024-12-01")}) o FULL JOIN ({_release_sql("2025-01-01")}) n USING (symbol, date)
)
"""

_SEQUENCED_LINES = (
    "SELECT *, row_number() OVER (ORDER BY file_id, line_no) AS seq FROM parsed"
)

FILES_TO_FEATURES = f"""
WITH parsed AS ({PROVIDER_FILE_INGEST})
SELECT * FROM (SELECT symbol, date, max(file_id) AS file_id FROM parsed GROUP BY ALL)
JOIN ({feature_matrix_sql(with_labels(clean_bars_sql(source=_SEQUENCED_LINES)))}) USING (symbol, date)
"""

FEATURE_REFRESH = feature_matrix_sql()

TRADES_TO_FEATURES = feature_matrix_sql(with_labels(BARS_FROM_TRADES))

_BACKFILL_FILTER = f"(date >= DATE '2024-11-01' AND date < {AS_OF_DATE})"

FEATURE_BACKFILL = f"""
SELECT symbol, date, {FEATURE_NAMES}, target, false AS rebuilt
FROM ({feature_matrix_sql(LABELED + " WHERE stored_at < DATE '2024-12-01'")}) WHERE NOT {_BACKFILL_FILTER}
UNION ALL
SELECT symbol, date, {FEATURE_NAMES}, target, true FROM ({feature_matrix_sql()}) WHERE {_BACKFILL_FILTER}
"""

LATEST_FEATURES = f"""
SELECT symbol, date, {FEATURE_NAMES},
    {format_each("{0} IS NOT NULL", DEFAULT_SPEC.names, " AND ")} AS ready
FROM ({with_features(with_returns(clean_bars_sql(f"date < {AS_OF_DATE}")))})
QUALIFY date = max(date) OVER (PARTITION BY symbol)
"""

LAGGED_RETURNS = f"""
SELECT symbol, date, {format_each("return_lag_{0}", (1, 2, 3, 5, 10))} FROM ({_BARS_WITH_FEATURES})
"""

MOVING_AVERAGES = f"""
SELECT symbol, date, {format_each("ma_{0}, price_to_ma_{0}", _WINDOWS)} FROM ({_BARS_WITH_FEATURES})
"""

ROLLING_VOLATILITY = f"SELECT symbol, date, {format_each('volatility_{0}', _WINDOWS)} FROM ({_BARS_WITH_FEATURES})"

VOLUME_FEATURES = f"""
SELECT symbol, date, {format_each("volume_ma_{0}, volume_ratio_{0}", _WINDOWS)} FROM ({_BARS_WITH_FEATURES})
"""

PRICE_FEATURES = f"SELECT symbol, date, high_low_spread, close_position_in_range FROM ({_BARS_WITH_FEATURES})"

_LONG_MA_EXPRS = [
    f"{full_window_aggregate('avg', 'close', n)} AS ma_{n}" for n in (50, 200)
]
_LONG_VOLATILITY_EXPRS = [
    f"{full_window_aggregate('stddev_samp', 'daily_return', n)} AS volatility_{n}"
    for n in (63, 126, 252)
]

LONG_HORIZON_FEATURES = f"""
SELECT symbol, date,
    {format_each("ma_{0}, close / nullif(ma_{0}, 0) - 1 AS price_to_ma_{0}", (50, 200))},
    volatility_63, volatility_126, volatility_252,
    volume_ma_252, volume / nullif(volume_ma_252, 0) AS volume_ratio_252
FROM (
    SELECT *, {", ".join(_LONG_MA_EXPRS + _LONG_VOLATILITY_EXPRS)},
        {full_window_aggregate("avg", "volume", 252)} AS volume_ma_252
    FROM ({LATEST_LABELED})
)
"""

_BY_CUTOFF = "PARTITION BY symbol, cut ORDER BY date"


def _leakage_audit_sql(cutoffs_sql: str, extra_features: dict[str, str]) -> str:
    """Build a query comparing features computed on truncated and full ``bars`` history.

    Covers the default features and ``extra_features`` at each cutoff from ``cutoffs_sql``.
    """
    feature_names = [*DEFAULT_SPEC.names, *extra_features]
    return f"""
    WITH bars AS (
        SELECT *, date = max(date) OVER (PARTITION BY symbol) AS is_last FROM ({LATEST_LABELED})
    ), histories AS (
        SELECT * REPLACE ({format_each("CASE WHEN date < cut THEN {0} END AS {0}", LOOKAHEAD)})
        FROM bars JOIN ({cutoffs_sql}) USING (symbol) WHERE date <= cut
        UNION ALL BY NAME
        SELECT * FROM bars
    ), computed AS (
        SELECT symbol, date, cut, {FEATURE_NAMES},
            {", ".join(f"CAST({expr} AS DOUBLE) AS {name}" for name, expr in extra_features.items())}
        FROM ({with_features("FROM histories", _BY_CUTOFF)})
    ), cells AS (
        FROM computed UNPIVOT INCLUDE NULLS (cell FOR feature IN ({", ".join(feature_names)}))
    ), pairs AS (
        SELECT symbol, feature, date, part.cut, part.cut IS NOT NULL AND coalesce(
            abs(part.cell - whole.cell) > 1e-9 * greatest(1, abs(whole.cell)),
            (part.cell IS NULL) <> (whole.cell IS NULL)
        ) AS differs
        FROM (FROM cells WHERE cut IS NULL) whole
        LEFT JOIN (FROM cells WHERE cut IS NOT NULL) part USING (symbol, feature, date)
    )
    SELECT symbol, feature, count(DISTINCT cut) AS cuts, count(cut) AS compared,
        count(*) FILTER (differs) AS changed, min(date) FILTER (differs) AS first_changed,
        CASE WHEN cuts = 0 THEN 'untested' WHEN changed > 0 THEN 'leaks' ELSE 'passes' END
            AS verdict
    FROM pairs GROUP BY symbol, feature
    """


CAUSALITY_AUDIT = _leakage_audit_sql(
    """SELECT symbol, max(date) AS cut FROM bars
    GROUP BY symbol, date_trunc('quarter', date) HAVING NOT bool_or(is_last)""",
    {
        "next_return": f"lead(daily_return) OVER ({_BY_CUTOFF})",
        "centered_ma_5": f"lead(ma_5, 2) OVER ({_BY_CUTOFF})",
        "series_max_close": "max(close) OVER (PARTITION BY symbol, cut)",
    },
)

LABEL_LEAK_AUDIT = _leakage_audit_sql(
    """SELECT symbol, date AS cut FROM bars WHERE NOT is_last
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY md5(symbol || '/' || date)) <= 3""",
    {f"stored_{name}": name for name in LABELED_VALUES},
)

WARMUP_AUDIT = rf"""
WITH numbered AS (
    SELECT symbol, row_number() OVER ({SYMBOL_DATE_WINDOW}) AS place, {FEATURE_NAMES} FROM ({_BARS_WITH_FEATURES})
), cells AS (
    SELECT *, try_cast(regexp_extract(feature, '\d+$') AS INT) AS n,
        CASE WHEN feature LIKE 'return_lag%' THEN n + 1 WHEN feature LIKE 'volatility%' THEN n
            ELSE coalesce(n - 1, 0) END AS expected_warmup
    FROM numbered UNPIVOT INCLUDE NULLS (cell FOR feature IN ({FEATURE_NAMES}))
)
SELECT symbol, feature,
    coalesce(min(place) FILTER (cell IS NOT NULL) - 1, count(*)) AS leading_nulls, expected_warmup,
    count(cell) FILTER (place <= expected_warmup) = 0 AS warmup_ok,
    count(cell) FILTER (place <= 19) = 0 AS null_through_max_window
FROM cells GROUP BY symbol, feature, expected_warmup
"""

LEAKAGE_VERDICTS = f"""
SELECT symbol, bool_and(audit.warmup_ok) AS warmup_ok,
    coalesce(string_agg(feature, ',' ORDER BY feature) FILTER (NOT audit.warmup_ok), '')
        AS early_features
FROM ({WARMUP_AUDIT}) audit GROUP BY symbol
"""

MODEL_INPUTS = f"SELECT symbol, date, {FEATURE_NAMES} FROM ({feature_matrix_sql()})"

FEATURE_SUMMARY = f"""
WITH marked AS (
    SELECT symbol, date, row_number() OVER ({SYMBOL_DATE_WINDOW}) AS place, m.target IS NOT NULL AS kept
    FROM labeled_bars LEFT JOIN ({feature_matrix_sql()}) m USING (symbol, date)
)
SELECT symbol, count(*) AS rows_in, count(*) FILTER (kept) AS rows_out,
    count(*) FILTER (NOT kept AND place <= 20) AS warmup_dropped,
    count(*) FILTER (NOT kept AND place > 20) AS other_dropped,
    min(date) FILTER (kept) AS first_date, max(date) FILTER (kept) AS last_date,
    22 AS feature_count
FROM marked GROUP BY symbol
"""

FEATURE_MANIFEST = r"""
WITH documents AS (
    SELECT config_id, try_cast(config AS JSON) AS doc FROM feature_configs
), sections(section_no, section, list_key, minimum, kinds, input_column) AS (VALUES
    (1, 'lagged_returns', 'lags', 0, ['return_lag'], 'daily_return'),
    (2, 'moving_averages', 'windows', 1, ['ma', 'price_to_ma'], NULL),
    (3, 'rolling_volatility', 'windows', 2, ['volatility'], 'daily_return'),
    (4, 'volume_features', 'windows', 1, ['volume_ma', 'volume_ratio'], 'volume')
), lists AS (
    SELECT *, json_extract(doc, '$.' || section || '.' || list_key) AS written,
        try_cast(written AS INT[]) AS sizes,
        json_extract_string(doc, '$.moving_averages.price_col') AS price_col,
        json_extract(doc, '$.price_features.enabled') AS enabled
    FROM documents, sections
), valid AS (
    SELECT * FROM lists
    WHERE regexp_full_match(written, '\[(-?\d+(,-?\d+)*)?\]') AND list_unique(sizes) = len(sizes)
        AND coalesce(list_min(sizes) >= minimum, true)
        AND price_col IN ('open', 'high', 'low', 'close') AND json_type(enabled) = 'BOOLEAN'
    QUALIFY count(*) OVER (PARTITION BY config_id) = 4
), entries AS (
    SELECT config_id, section_no, size_no, kind_no, kind || '_' || size AS feature, section, size,
        coalesce(input_column, price_col) AS input_column
    FROM valid, unnest(sizes) WITH ORDINALITY AS s(size, size_no),
        unnest(kinds) WITH ORDINALITY AS k(kind, kind_no)
    UNION ALL
    SELECT config_id, 5, 1, kind_no, kind, 'price_features', NULL, NULL
    FROM valid,
        unnest(['high_low_spread', 'close_position_in_range']) WITH ORDINALITY AS k(kind, kind_no)
    WHERE section_no = 1 AND CAST(enabled AS VARCHAR) = 'true'
)
SELECT config_id,
    CAST(row_number() OVER (PARTITION BY config_id ORDER BY section_no, size_no, kind_no) AS INT)
        AS ordinal,
    feature, section AS feature_group, size AS parameter, input_column
FROM entries
"""

FEATURES_BY_CONFIG = f"""
WITH manifest AS ({FEATURE_MANIFEST}), cells AS (
    SELECT *, coalesce(parameter, 1) AS n,
        CASE input_column {format_each("WHEN '{0}' THEN {0}", LABELED_VALUES, " ")} END AS own
    FROM manifest, ({LABELED})
), windowed AS (
    SELECT *, lag(own, n) OVER w AS earlier,
        CASE WHEN count(own) OVER last_n = n THEN avg(own) OVER last_n END AS mean,
        CASE WHEN count(own) OVER last_n = n THEN stddev_samp(own) OVER last_n END AS spread
    FROM cells
    WINDOW w AS (PARTITION BY config_id, feature, symbol ORDER BY date),
        last_n AS (w ROWS greatest(n - 1, 0) PRECEDING)
), computed AS (
    SELECT config_id, symbol, date, feature, CASE
        WHEN feature LIKE 'return_lag%' THEN earlier
        WHEN feature LIKE 'volatility%' THEN spread
        WHEN feature LIKE 'price_to_ma%' THEN own / nullif(mean, 0) - 1
        WHEN feature LIKE 'volume_ratio%' THEN own / nullif(mean, 0)
        WHEN feature = 'high_low_spread' THEN (high - low) / nullif(close, 0)
        WHEN feature = 'close_position_in_range'
            THEN CASE WHEN high > low THEN (close - low) / (high - low) ELSE 0.5 END
        ELSE mean END AS feature_value
    FROM windowed WHERE {format_each("{0} IS NOT NULL", LABELED_VALUES, " AND ")}
)
SELECT * FROM computed
QUALIFY bool_and(feature_value IS NOT NULL) OVER (PARTITION BY config_id, symbol, date)
"""

_BY_MINUTE = "PARTITION BY symbol ORDER BY bar_start"

INTRADAY_FEATURES = f"""
WITH minutes AS (
    SELECT * EXCLUDE (trade_count),
        close / nullif(lag(close) OVER ({_BY_MINUTE}), 0) - 1 AS bar_return
    FROM ({aggregate_trades_sql("date_trunc('minute', traded_at) AS bar_start")})
)
SELECT *, {full_window_aggregate("avg", "close", 20, _BY_MINUTE)} AS ma_20,
    close / nullif(ma_20, 0) - 1 AS price_to_ma_20,
    {full_window_aggregate("stddev_samp", "bar_return", 20, _BY_MINUTE)} AS volatility_20,
    volume / nullif({full_window_aggregate("avg", "volume", 20, _BY_MINUTE)}, 0) AS volume_ratio_20
FROM minutes
"""

_BY_TRADE = "PARTITION BY symbol ORDER BY traded_at, trade_id"

TRADE_FEATURES = f"""
WITH filled AS (
    SELECT trade_id, symbol, traded_at,
        last_value(price IGNORE NULLS) OVER ({_BY_TRADE}) AS price,
        last_value(shares IGNORE NULLS) OVER ({_BY_TRADE}) AS shares
    FROM ({TRADES}) WHERE symbol IS NOT NULL AND traded_at IS NOT NULL
), changes AS (
    SELECT *, price / nullif(lag(price) OVER ({_BY_TRADE}), 0) - 1 AS trade_return FROM filled
)
SELECT *, {full_window_aggregate("avg", "price", 20, _BY_TRADE)} AS ma_20,
    {full_window_aggregate("stddev_samp", "trade_return", 20, _BY_TRADE)} AS volatility_20,
    shares / nullif({full_window_aggregate("avg", "shares", 20, _BY_TRADE)}, 0) AS volume_ratio_20
FROM changes
"""

_DELIVERIES_AS_OF_RUN = f"""
SELECT d.*, run_day FROM ({DELIVERIES}) d JOIN (
    SELECT DISTINCT symbol, CAST(fetched_at AS DATE) AS run_day
    FROM provider_bars WHERE date IS NOT NULL
) r ON d.symbol = r.symbol AND CAST(fetched_at AS DATE) <= run_day
"""
_BY_RUN = "PARTITION BY symbol, run_day ORDER BY date"

POINT_IN_TIME_FEATURES = f"""
WITH histories AS (
    SELECT *, close / nullif(lag(close) OVER ({_BY_RUN}), 0) - 1 AS daily_return,
        count(*) OVER (PARTITION BY symbol, run_day) AS bars_known
    FROM ({clean_bars_sql(source=_DELIVERIES_AS_OF_RUN, series="symbol, run_day")})
    QUALIFY row_number() OVER ({_BY_RUN}) > bars_known - 20
)
SELECT symbol, run_day, bars_known, date, close, daily_return,
    {full_window_aggregate("avg", "close", 20, _BY_RUN)} AS ma_20,
    {full_window_aggregate("stddev_samp", "daily_return", 20, _BY_RUN)} AS volatility_20,
    {full_window_aggregate("avg", "volume", 20, _BY_RUN)} AS volume_ma_20
FROM histories QUALIFY date = max(date) OVER (PARTITION BY symbol, run_day)
"""

_SKEW_COLUMNS = ("close", "daily_return", "ma_20", "volatility_20", "volume_ma_20")

TRAINING_SERVING_SKEW = f"""
WITH cells AS (
    SELECT CAST(date_trunc('month', run_day) AS DATE) AS month_start,
        unnest([{format_each("'{0}'", _SKEW_COLUMNS)}]) AS feature,
        unnest([{format_each("s.{0}", _SKEW_COLUMNS)}]) AS seen,
        unnest([{format_each("c.{0}", _SKEW_COLUMNS)}]) AS corrected
    FROM ({POINT_IN_TIME_FEATURES}) s
    JOIN ({with_features(with_returns(clean_bars_sql()))}) c USING (symbol, date)
), compared AS (
    SELECT *, abs(seen - corrected) AS revision,
        (seen IS NULL) <> (corrected IS NULL) OR revision > 1e-9 * (1 + abs(corrected)) AS revised
    FROM cells
)
SELECT month_start, feature, count(*) AS runs, count(*) FILTER (revised) AS revised_runs,
    max(revision) FILTER (revised) AS largest_revision
FROM compared GROUP BY ALL
"""
