"""DuckDB SQL equivalents of the exact (non-approximate) queries in :mod:`barflow.plans.drift`."""

from barflow.plans.common_sql import (
    FEATURE_NAMES,
    LATEST_PREDICTIONS,
    feature_matrix_sql,
    psi_term,
)

FEATURE_CORRELATIONS = f"""
WITH cells AS (
    SELECT symbol, date, variable, cell FROM ({feature_matrix_sql()})
    UNPIVOT (cell FOR variable IN ({FEATURE_NAMES}, next_day_return, target))
)
SELECT a.variable AS variable_a, b.variable AS variable_b, count(*) AS row_count,
    CASE WHEN min(a.cell) < max(a.cell) AND min(b.cell) < max(b.cell)
        THEN corr(a.cell, b.cell) END AS correlation
FROM cells a JOIN cells b USING (symbol, date) WHERE a.variable < b.variable GROUP BY ALL
"""


def unpivot_features(features_sql: str) -> str:
    """Build a query that unpivots ``features_sql`` to long format, rounded to 8 decimal places."""
    return f"""
    SELECT date, feature, round(cell, 8) AS cell
    FROM ({features_sql}) UNPIVOT (cell FOR feature IN ({FEATURE_NAMES}))
    """


def psi_by_period(unit: str, current_sql: str) -> str:
    """Build a query for the monthly or weekly PSI of ``current_sql`` against the baseline."""
    period_col = f"{unit}_start"
    return f"""
    WITH cells AS (
        SELECT *, CAST(date_trunc('{unit}', date) AS DATE) AS {period_col} FROM ({current_sql})
        UNION ALL
        SELECT *, NULL FROM ({unpivot_features(feature_matrix_sql())}) WHERE date < DATE '2024-01-01'
    ), baseline AS (
        SELECT feature, cell, row_number() OVER (PARTITION BY feature ORDER BY cell) AS place,
            count(*) OVER (PARTITION BY feature) AS n
        FROM cells WHERE {period_col} IS NULL
    ), edges AS (
        SELECT feature, list(cell) AS edges FROM baseline, range(1, 10) AS deciles(k)
        WHERE place = ceil(k * n / 10) GROUP BY feature
    ), shares AS (
        SELECT feature, {period_col}, bin, count(*) AS row_count,
            count(*) FILTER (len([edge FOR edge IN edges IF edge < cell]) = bin) / count(*) AS part
        FROM cells JOIN edges USING (feature), range(10) AS bins(bin) GROUP BY ALL
    )
    SELECT feature, c.{period_col}, c.row_count, sum({psi_term("c.part", "b.part")}) AS psi,
        psi > 0.2 AS drifted
    FROM shares c JOIN shares b USING (feature, bin)
    WHERE c.{period_col} IS NOT NULL AND b.{period_col} IS NULL
    GROUP BY feature, c.{period_col}, c.row_count
    """


_UNPIVOTED_FEATURES = unpivot_features(feature_matrix_sql())

FEATURE_DRIFT_PSI = psi_by_period(
    "month", f"{_UNPIVOTED_FEATURES} WHERE date >= DATE '2024-01-01'"
)

FEATURE_DRIFT_KS = f"""
WITH counted AS (
    SELECT feature,
        count(*) FILTER (date < DATE '2024-07-01') OVER up_to AS a,
        count(*) FILTER (date >= DATE '2024-07-01') OVER up_to AS b,
        count(*) FILTER (date < DATE '2024-07-01') OVER whole AS baseline_rows,
        count(*) FILTER (date >= DATE '2024-07-01') OVER whole AS current_rows
    FROM ({_UNPIVOTED_FEATURES}) WINDOW whole AS (PARTITION BY feature), up_to AS (whole ORDER BY cell)
), widest AS (
    SELECT feature, baseline_rows, current_rows, nullif(baseline_rows * current_rows, 0) AS scale,
        max(abs(a * current_rows - b * baseline_rows)) AS gap
    FROM counted GROUP BY ALL
)
SELECT feature, baseline_rows, current_rows, gap / scale AS ks_distance, gap * 10 > scale AS drifted
FROM widest
"""

PREDICTION_DRIFT = f"""
WITH standing AS (
    SELECT *, CAST(date_trunc('month', date) AS DATE) AS month_start FROM ({LATEST_PREDICTIONS})
), shares AS (
    SELECT model_id, month_start, bin,
        count(*) FILTER (least(floor(10 * probability), 9) = bin) / count(*) AS part,
        first(part) OVER (PARTITION BY model_id, bin ORDER BY month_start) AS first_part
    FROM standing, range(10) AS bins(bin) GROUP BY model_id, month_start, bin
), stability AS (
    SELECT model_id, month_start, sum({psi_term("part", "first_part")}) AS psi
    FROM shares GROUP BY ALL
)
SELECT model_id, month_start, count(*) AS prediction_count, avg(probability) AS mean_probability,
    avg(CAST(probability >= 0.5 AS INT)) AS up_call_share, psi, psi > 0.2 AS drifted
FROM standing JOIN stability USING (model_id, month_start) GROUP BY ALL
"""
