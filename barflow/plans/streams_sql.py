"""DuckDB SQL for the expected final results of the streams in :mod:`barflow.plans.streams`."""

from barflow.columns import BAR_VALUES, OHLCV
from barflow.plans.bars_sql import BARS_FROM_TRADES, PROVIDER_FILE_INGEST
from barflow.plans.common_sql import (
    DELIVERIES,
    FEATURE_NAMES,
    LABELED_PREDICTIONS,
    clean_bars_sql,
    format_each,
    with_features,
    with_labels,
    with_returns,
)
from barflow.plans.drift_sql import unpivot_features, psi_by_period
from barflow.spec import DEFAULT_SPEC

STREAM_DAILY_BARS = BARS_FROM_TRADES

STREAM_FILE_INGEST = f"""
SELECT symbol, date, {", ".join(BAR_VALUES)}, file_id, line_no FROM ({PROVIDER_FILE_INGEST})
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY file_id DESC, line_no DESC) = 1
"""

STREAM_LABELED_BARS = with_labels(clean_bars_sql())

STREAM_FEATURES = f"""
SELECT symbol, date, {FEATURE_NAMES} FROM ({with_features(with_returns(clean_bars_sql()))})
WHERE {format_each("{0} IS NOT NULL", DEFAULT_SPEC.names, " AND ")}
"""

STREAM_FEATURE_DRIFT = psi_by_period("week", unpivot_features(STREAM_FEATURES))

STREAM_QUALITY_MONITOR = f"""
SELECT CAST(fetched_at AS DATE) AS fetch_day, count(*) AS row_count,
    count(*) - count(date) AS undated_rows,
    count(*) FILTER ({format_each("{0} IS NULL", OHLCV, " OR ")}) AS incomplete_rows,
    count(*) FILTER ({format_each("{0} < 0", OHLCV, " OR ")}) AS negative_rows,
    count(*) FILTER (high < open OR high < close OR high < low OR low > open OR low > close)
        AS broken_range_rows,
    count(*) FILTER (volume = 0) AS zero_volume_rows,
    count(*) FILTER (CAST(fetched_at AS DATE) - date > 7) AS old_rows
FROM ({DELIVERIES}) GROUP BY ALL
"""

STREAM_PREDICTION_OUTCOMES = f"""
SELECT model_id, symbol, date, prediction_id, probability, target, hit = 1 AS hit,
    predicted_at < stored_at AS in_time
FROM ({LABELED_PREDICTIONS})
"""

STREAM_MODEL_HEALTH = f"""
SELECT model_id, CAST(date_trunc('week', date) AS DATE) - CAST(7 * back AS INT) AS window_start,
    count(*) AS scored, avg(hit) AS accuracy, avg(squared_error) AS brier,
    count(*) >= 100 AND 2 * sum(hit) <= count(*) AS degraded
FROM ({LABELED_PREDICTIONS}), range(4) AS weeks(back) GROUP BY ALL
"""
