"""DuckDB SQL equivalents of the non-approximate queries in :mod:`barflow.plans.quality`."""

from barflow.columns import LABELED_VALUES, OHLCV, PRICES
from barflow.plans.common_sql import (
    SYMBOL_DATE_WINDOW,
    LABELED,
    AS_OF_DATE,
    format_each,
    direction_label_sql,
)

_CHECKED_ROWS = f"""
SELECT *, row_number() OVER w - 1 AS row_index, lead(close) OVER w AS next_close,
    lead(date) OVER w IS NOT NULL AS has_next,
    lag(date) OVER stored AS previous_date, lag(seq) OVER stored AS previous_seq,
    next_close / nullif(close, 0) - 1 AS expected_return,
    coalesce(abs(expected_return - next_day_return) > 1e-8 + 1e-5 * abs(next_day_return), true)
        AS return_wrong,
    coalesce(high < open OR high < low OR high < close, false) AS high_violation,
    coalesce(low > open OR low > high OR low > close, false) AS low_violation,
    {format_each("CAST({0} IS NULL AS INT)", LABELED_VALUES, " + ")} AS null_cells
FROM ({LABELED}) WINDOW w AS ({SYMBOL_DATE_WINDOW}), stored AS (PARTITION BY symbol ORDER BY seq)
"""

VALIDATION_REPORT = f"""
SELECT symbol, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date,
    CAST(last_date - first_date AS INT) AS span_days,
    CAST(sum(null_cells) AS BIGINT) AS missing_cells,
    count(*) FILTER (date < previous_date) = 0 AS dates_ordered,
    {format_each("min({0}) AS {0}_min, max({0}) AS {0}_max", PRICES)},
    count(*) FILTER (high_violation) AS high_violations,
    count(*) FILTER (low_violation) AS low_violations,
    min(volume) AS volume_min, max(volume) AS volume_max, avg(volume) AS volume_mean,
    count(*) FILTER (volume = 0) AS zero_volume_days,
    avg(daily_return) AS return_mean, stddev_samp(daily_return) AS return_std,
    min(daily_return) AS return_min, max(daily_return) AS return_max,
    count(*) FILTER (target = 0) AS down_days, count(*) FILTER (target = 1) AS up_days,
    up_days / row_count AS up_share, up_share BETWEEN 0.4 AND 0.6 AS balanced,
    count(*) FILTER (has_next AND return_wrong) AS misaligned,
    CAST({AS_OF_DATE} - last_date AS INT) AS age_days, age_days <= 7 AS fresh
FROM ({_CHECKED_ROWS}) GROUP BY symbol
"""

QUALITY_VERDICTS = f"""
WITH measures AS (
    SELECT symbol,
        sum(null_cells) - count(*) FILTER (row_index = 0 AND daily_return IS NULL)
            AS missing_values,
        count(*) FILTER (date < previous_date) AS date_order,
        count(*) FILTER ({format_each("{0} < 0", OHLCV, " OR ")}) AS negative_values,
        count(*) FILTER (high_violation OR low_violation) AS ohlc_integrity,
        count(*) - count(target) AS label_completeness,
        count(*) FILTER (has_next AND return_wrong) AS label_alignment,
        count(*) FILTER (target = 1) / count(*) AS class_balance,
        {AS_OF_DATE} - max(date) AS freshness
    FROM ({_CHECKED_ROWS}) GROUP BY symbol
)
SELECT symbol, check_name, measure,
    CASE WHEN CASE check_name WHEN 'class_balance' THEN measure BETWEEN 0.4 AND 0.6
        WHEN 'freshness' THEN measure <= 7 ELSE measure = 0 END
    THEN 'pass' ELSE 'warn' END AS status
FROM (UNPIVOT measures ON COLUMNS(* EXCLUDE symbol) INTO NAME check_name VALUE measure)
"""

DATASET_PROFILE = f"WITH bars AS ({LABELED})" + format_each(
    """
    SELECT '{0}' AS column_name, replace(lower(typeof(min({0}))), 'integer', 'int') AS data_type,
        count({0}) AS value_count, count(*) - count({0}) AS null_count,
        count(*) FILTER ({0} = 0) AS zero_count, count(*) FILTER ({0} < 0) AS negative_count,
        CAST(min({0}) AS DOUBLE) AS min_value, CAST(max({0}) AS DOUBLE) AS max_value,
        avg({0}) AS mean_value, stddev_samp({0}) AS std_value
    FROM bars
    """,
    LABELED_VALUES,
    "UNION ALL",
)

_NULL_FLAG_TEMPLATE = (
    "SELECT symbol, date, '{0}' AS column_name, {0} IS NULL AS is_gap FROM bars"
)

MISSING_VALUE_COUNTS = f"""
WITH bars AS ({LABELED}), cells AS (
    SELECT *, count(*) FILTER (NOT is_gap) OVER (PARTITION BY symbol, column_name ORDER BY date)
        AS values_before
    FROM ({format_each(_NULL_FLAG_TEMPLATE, LABELED_VALUES, " UNION ALL ")})
), gaps AS (
    SELECT *, count(*) OVER (PARTITION BY symbol, column_name, values_before) AS run_length
    FROM cells WHERE is_gap
)
SELECT symbol, column_name, count(*) AS missing_count, min(date) AS first_date,
    max(date) AS last_date, max(run_length) AS longest_run
FROM gaps GROUP BY ALL
"""

DATE_ORDER_BREAKS = f"""
SELECT seq, symbol, date, previous_seq, previous_date,
    CAST(previous_date - date AS INT) AS days_back
FROM ({_CHECKED_ROWS}) WHERE date < previous_date
"""

SUSPECT_BARS = f"""
SELECT symbol, date, {", ".join(OHLCV)}, high_violation, low_violation,
    coalesce({format_each("{0} < 0", PRICES, " OR ")}, false) AS negative_price,
    coalesce(volume < 0, false) AS negative_volume, coalesce(volume = 0, false) AS zero_volume
FROM ({_CHECKED_ROWS})
WHERE high_violation OR low_violation OR negative_price OR negative_volume OR zero_volume
"""

LABEL_MISMATCHES = f"""
SELECT symbol, date, row_index, next_day_return, expected_return, target, return_wrong,
    target IS DISTINCT FROM {direction_label_sql("close", "next_close")} AS target_wrong,
    row_index IN (0, 100, 250, 400) AS spot_checked
FROM ({_CHECKED_ROWS}) WHERE has_next AND (return_wrong OR target_wrong)
"""

LABEL_SPOT_CHECK = f"""
SELECT symbol, count(*) - count(target) AS missing_target,
    count(*) FILTER (has_next AND row_index IN (0, 100, 250, 400)) AS checked_rows,
    count(*) FILTER (has_next AND return_wrong AND row_index IN (0, 100, 250, 400)) AS misaligned
FROM ({_CHECKED_ROWS}) GROUP BY symbol
"""

LABEL_DELAYS = """
SELECT CAST(date_trunc('month', date) AS DATE) AS month_start, count(*) AS row_count,
    avg(wait) AS mean_wait_days, max(wait) AS max_wait_days, count(*) FILTER (wait > 7) AS late_rows
FROM (SELECT date, CAST(CAST(stored_at AS DATE) - date AS INT) AS wait FROM labeled_bars)
GROUP BY ALL
"""

CALENDAR_GAPS = f"""
WITH lives AS (
    SELECT min(date) AS first_date, max(date) AS last_date FROM labeled_bars GROUP BY symbol
), days AS (
    SELECT date AS day, count(DISTINCT symbol) AS present FROM labeled_bars GROUP BY date
), trading AS (
    SELECT day FROM days JOIN lives ON day BETWEEN first_date AND last_date
    GROUP BY day, present HAVING 2 * present >= count(*)
)
SELECT symbol, date, previous_date, CAST(count(*) AS INT) AS missed_days
FROM (SELECT symbol, date, lag(date) OVER ({SYMBOL_DATE_WINDOW}) AS previous_date FROM labeled_bars)
JOIN trading ON day > previous_date AND day < date
GROUP BY ALL
"""

CLASS_BALANCE = f"""
SELECT coalesce(month, 'all') AS period, count(*) AS row_count,
    count(*) FILTER (target = 0) AS down_days, count(*) FILTER (target = 1) AS up_days,
    row_count - down_days - up_days AS unlabeled,
    down_days / nullif(row_count, 0) AS down_share, up_days / nullif(row_count, 0) AS up_share,
    coalesce(up_share BETWEEN 0.4 AND 0.6, false) AS balanced
FROM (SELECT strftime(date, '%Y-%m') AS month, target FROM labeled_bars) GROUP BY ROLLUP (month)
"""

_PREVIEW_TEMPLATE = f"""
SELECT symbol, '{{side}}' AS side,
    CAST(row_number() OVER ({SYMBOL_DATE_WINDOW} {{order}}) AS INT) AS place, date, {", ".join(LABELED_VALUES)}
FROM ({LABELED}) QUALIFY place <= 3
"""

SERIES_PREVIEW = f"{_PREVIEW_TEMPLATE.format(side='first', order='ASC')} UNION ALL {_PREVIEW_TEMPLATE.format(side='last', order='DESC')}"
