"""DuckDB SQL equivalents of the exact (non-approximate) :mod:`barflow.plans.evaluation` queries."""

from barflow.plans.common_sql import (
    DELIVERIES,
    FEATURE_NAMES,
    IS_TRACKED,
    LABELED,
    LABELED_PREDICTIONS,
    LATEST_PREDICTIONS,
    AS_OF_DATE,
    clean_bars_sql,
    format_each,
    full_window_aggregate,
    with_features,
    with_labels,
    with_returns,
)
from barflow.plans.features_sql import LATEST_FEATURES
from barflow.spec import DEFAULT_SPEC


def _predictions_sql(features_sql: str) -> str:
    """Build a query that scores complete feature rows with each valid champion or challenger."""
    return f"""
    WITH inputs AS (
        SELECT symbol, date,
            map([{format_each("'{0}'", DEFAULT_SPEC.names)}], [{FEATURE_NAMES}]) AS inputs
        FROM ({features_sql}) WHERE {format_each("{0} IS NOT NULL", DEFAULT_SPEC.names, " AND ")}
    ), products AS (
        SELECT *,
            [CASE WHEN isfinite(w.weight) THEN w.weight * inputs[w.feature] END FOR w IN weights]
                AS terms,
            intercept + coalesce(list_sum(terms), 0) AS score
        FROM models, inputs WHERE stage IN ('champion', 'challenger') AND isfinite(intercept)
    )
    SELECT model_id, symbol, date, 1 / (1 + exp(-score)) AS probability,
        CAST(score >= 0 AS INT) AS predicted_class
    FROM products WHERE list_count(terms) = len(weights)
    """


DAILY_SCORING = _predictions_sql(LATEST_FEATURES)

# Treat each run's point-in-time snapshot of a symbol as a separate series for cleaning and features.
_VIEWS = """
SELECT k.* REPLACE (run_no AS symbol) FROM known k JOIN runs r
    ON k.symbol = r.symbol AND known_on <= r.date
"""
_RECENT = f"""
SELECT * FROM ({clean_bars_sql(source=_VIEWS)})
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC) <= 21
"""
_SEEN = f"""
SELECT f.* REPLACE (r.symbol AS symbol) FROM ({with_features(with_returns(_RECENT))}) f
JOIN runs r ON f.symbol = run_no AND f.date = r.date
"""

PREDICTION_REPLAY = f"""
WITH known AS (
    SELECT *, greatest(date, CAST(fetched_at AS DATE)) AS known_on FROM ({DELIVERIES})
    WHERE date IS NOT NULL AND {IS_TRACKED} AND known_on < {AS_OF_DATE}
), runs AS (
    SELECT symbol, date, min(seq) AS run_no FROM known WHERE date = known_on GROUP BY ALL
)
SELECT p.*,
    (SELECT min(known_on) FROM known k WHERE k.symbol = p.symbol AND k.date > p.date) AS settled_on,
    target
FROM ({_predictions_sql(_SEEN)}) p
LEFT JOIN ({with_labels(clean_bars_sql(source="SELECT * FROM known"))}) USING (symbol, date)
"""

PREDICTION_OUTCOMES = f"""
SELECT model_id, symbol, date, prediction_id, probability,
    CAST(probability >= 0.5 AS INT) AS predicted_class, target,
    CASE WHEN target IS NULL THEN 'pending' WHEN target = predicted_class THEN 'hit'
        ELSE 'miss' END AS status,
    CAST(CAST(stored_at AS DATE) - date AS INT) AS wait_days
FROM ({LATEST_PREDICTIONS}) LEFT JOIN (
    SELECT * FROM labeled_bars WHERE target IN (0, 1) AND stored_at < {AS_OF_DATE}
) USING (symbol, date)
WHERE predicted_at < {AS_OF_DATE}
"""

SERVING_SNAPSHOT = f"""
WITH champion AS (SELECT max(model_id) AS champion_id FROM models WHERE stage = 'champion'),
own AS (SELECT * FROM ({PREDICTION_OUTCOMES}), champion WHERE model_id = champion_id),
newest AS (
    SELECT symbol, date, probability, predicted_class,
        count(*) FILTER (status = 'pending') OVER (PARTITION BY symbol) AS waiting
    FROM own QUALIFY date = max(date) OVER (PARTITION BY symbol)
), recent AS (
    SELECT symbol, count(*) AS settled, avg(CAST(status = 'hit' AS INT)) AS recent_accuracy
    FROM (
        SELECT * FROM own WHERE status <> 'pending'
        QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC) <= 60
    ) GROUP BY symbol
)
SELECT symbol, issuer, sector, champion_id, date, probability, predicted_class,
    coalesce(waiting, 0) AS pending, coalesce(settled, 0) AS recent_rows, recent_accuracy,
    CASE WHEN date IS NULL THEN 'no_prediction' WHEN {AS_OF_DATE} - date > 7 THEN 'stale'
        WHEN recent_rows < 60 THEN 'unproven' WHEN recent_accuracy <= 0.5 THEN 'degraded'
        ELSE 'trusted' END AS health
FROM newest FULL JOIN instruments USING (symbol) LEFT JOIN recent USING (symbol), champion
WHERE tracked OR date IS NOT NULL
"""

PREDICTION_LOG_HEALTH = f"""
WITH logged AS (
    SELECT model_id, date, count(*) AS logged_rows,
        count(DISTINCT prediction_id) AS distinct_predictions,
        count(DISTINCT prediction_id) FILTER (probability BETWEEN 0 AND 1) AS valid
    FROM predictions GROUP BY ALL
), stands AS ({LATEST_PREDICTIONS}), timing AS (
    SELECT model_id, date, count(*) AS standing_rows,
        count(*) FILTER (predicted_at >= stored_at) AS late_rows
    FROM stands LEFT JOIN labeled_bars USING (symbol, date) GROUP BY ALL
)
SELECT model_id, date, logged_rows, distinct_predictions, distinct_predictions - valid AS invalid,
    coalesce(standing_rows, 0) AS standing, valid - standing AS superseded,
    coalesce(late_rows, 0) AS after_label,
    (
        SELECT count(*) FROM labeled_bars b WHERE b.date = logged.date AND NOT EXISTS (
            SELECT 1 FROM stands s
            WHERE s.model_id = logged.model_id AND s.symbol = b.symbol AND s.date = b.date
        )
    ) AS uncovered_bars
FROM logged LEFT JOIN timing USING (model_id, date)
"""

MODEL_SCORECARD = f"""
SELECT model_id, month_start, count(*) AS scored,
    count(*) FILTER (called = 1 AND target = 1) AS true_up,
    count(*) FILTER (called = 1 AND target = 0) AS false_up,
    count(*) FILTER (called = 0 AND target = 0) AS true_down,
    count(*) FILTER (called = 0 AND target = 1) AS false_down,
    avg(hit) AS accuracy, avg(hit) FILTER (called = 1) AS precision_up,
    avg(hit) FILTER (target = 1) AS recall_up, avg(loss) AS log_loss, avg(squared_error) AS brier
FROM ({LABELED_PREDICTIONS}) GROUP BY ALL
"""

_BY_MODEL = "PARTITION BY model_id, symbol ORDER BY date"

ROLLING_EVALUATION = f"""
SELECT model_id, symbol, date, {full_window_aggregate("avg", "hit", 20, _BY_MODEL)} AS accuracy,
    {full_window_aggregate("sum", "hit * called", 20, _BY_MODEL)}
        / nullif({full_window_aggregate("sum", "called", 20, _BY_MODEL)}, 0) AS precision_up,
    {full_window_aggregate("sum", "hit * target", 20, _BY_MODEL)}
        / nullif({full_window_aggregate("sum", "target", 20, _BY_MODEL)}, 0) AS recall_up,
    {full_window_aggregate("avg", "loss", 20, _BY_MODEL)} AS log_loss,
    {full_window_aggregate("avg", "squared_error", 20, _BY_MODEL)} AS brier
FROM ({LABELED_PREDICTIONS})
"""

MODEL_AUC = f"""
WITH ranked AS (
    SELECT model_id, target, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
        avg(target) OVER (PARTITION BY model_id ORDER BY probability DESC) AS precision_here
    FROM ({LABELED_PREDICTIONS}) WINDOW rising AS (PARTITION BY model_id ORDER BY probability)
)
SELECT model_id, count(*) FILTER (target = 1) AS up_rows, count(*) FILTER (target = 0) AS down_rows,
    (sum(mid_rank * target) - up_rows * (up_rows + 1) / 2) / nullif(up_rows * down_rows, 0) AS auc,
    avg(precision_here) FILTER (target = 1) AS average_precision
FROM ranked GROUP BY model_id
"""

THRESHOLD_SWEEP = f"""
WITH calls AS (
    SELECT model_id, CAST(level AS INT) AS threshold_percent, target,
        CAST(probability >= level / 100 AS INT) AS up
    FROM ({LABELED_PREDICTIONS}), range(5, 100, 5) AS thresholds(level)
)
SELECT model_id, threshold_percent, count(*) AS scored, count(*) FILTER (up = 1) AS up_calls,
    count(*) FILTER (up = 1 AND target = 1) AS true_up, avg(CAST(up = target AS INT)) AS accuracy,
    avg(target) FILTER (up = 1) AS precision_up, avg(up) FILTER (target = 1) AS recall_up
FROM calls GROUP BY ALL
"""

BASELINE_COMPARISON = f"""
WITH hits AS (
    SELECT model_id, count(*) AS scored, sum(hit) AS own, sum(target) AS up,
        sum(1 - target) AS down,
        count(*) FILTER (CAST(coalesce(daily_return > 0, false) AS INT) = target) AS same
    FROM ({LABELED_PREDICTIONS}) GROUP BY model_id
)
SELECT model_id, scored, own / scored AS accuracy, up / scored AS always_up_accuracy,
    down / scored AS always_down_accuracy, same / scored AS persistence_accuracy,
    (own - greatest(up, down, same)) / scored AS edge, edge > 0 AS beats_baselines
FROM hits
"""

ACCURACY_BY_VOLATILITY = f"""
SELECT model_id,
    CASE WHEN volatility IS NULL THEN 'unknown' WHEN volatility < 0.015 THEN 'calm'
        WHEN volatility < 0.03 THEN 'normal' ELSE 'turbulent' END AS regime,
    count(*) AS scored, avg(hit) AS accuracy, avg(target) AS up_share, avg(squared_error) AS brier
FROM ({LABELED_PREDICTIONS}) JOIN (
    SELECT symbol, date, {full_window_aggregate("stddev_samp", "daily_return", 20)} AS volatility
    FROM ({LABELED})
) USING (symbol, date)
GROUP BY ALL
"""

SECTOR_SCORECARD = f"""
WITH placed AS (
    SELECT *, coalesce(nullif(lower(trim(sector, ' ')), ''), 'unknown') AS branch,
        year(date) || '-Q' || quarter(date) AS season
    FROM ({LABELED_PREDICTIONS}) LEFT JOIN instruments USING (symbol)
)
SELECT model_id, coalesce(branch, 'ALL') AS sector, coalesce(season, 'ALL') AS period,
    count(*) AS scored, count(DISTINCT symbol) AS symbols, avg(hit) AS accuracy,
    avg(squared_error) AS brier
FROM placed GROUP BY model_id, CUBE (branch, season)
"""

WEAKEST_SYMBOLS = f"""
WITH rated AS (
    SELECT model_id, symbol, count(*) AS scored, count(*) FILTER (hit = 1) AS hits,
        hits / scored AS accuracy
    FROM ({LABELED_PREDICTIONS}) GROUP BY model_id, symbol HAVING count(*) >= 60
)
SELECT model_id, CAST(row_number() OVER worst AS INT) AS place, symbol, scored, hits, accuracy
FROM rated WINDOW worst AS (PARTITION BY model_id ORDER BY accuracy, scored DESC, symbol)
QUALIFY place <= 10
"""

RELIABILITY_TABLE = f"""
WITH bins AS (
    SELECT model_id, CAST(least(floor(10 * probability), 9) AS INT) AS bin, count(*) AS scored,
        avg(probability) AS mean_probability, avg(target) AS up_share,
        avg(probability) - avg(target) AS gap
    FROM ({LABELED_PREDICTIONS}) GROUP BY ALL
)
SELECT *, sum(abs(gap) * scored) OVER model / sum(scored) OVER model AS calibration_error
FROM bins WINDOW model AS (PARTITION BY model_id)
"""
