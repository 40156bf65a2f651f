"""DuckDB SQL equivalents of the exactly reproducible queries in :mod:`barflow.plans.governance`."""

from barflow.plans.common_sql import LABELED_PREDICTIONS

RETRAINING_GATE = f"""
WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY model_id, symbol ORDER BY date DESC) <= 60 AS recent
    FROM ({LABELED_PREDICTIONS})
), sides AS (
    SELECT model_id, symbol,
        count(*) FILTER (recent) AS recent_rows, count(*) FILTER (NOT recent) AS earlier_rows,
        sum(hit) FILTER (recent) AS recent_hits, sum(hit) FILTER (NOT recent) AS earlier_hits,
        list(daily_return) FILTER (recent AND daily_return IS NOT NULL) AS a,
        list(daily_return) FILTER (NOT recent AND daily_return IS NOT NULL) AS b
    FROM marked GROUP BY ALL
), gaps AS (
    SELECT *, len(a) * len(b) AS scale, list_max([
        abs(len([v FOR v IN a IF v <= x]) * len(b) - len([v FOR v IN b IF v <= x]) * len(a))
        FOR x IN list_concat(a, b)
    ]) AS gap
    FROM sides
)
SELECT model_id, symbol, recent_rows, earlier_rows, recent_hits / recent_rows AS recent_accuracy,
    earlier_hits / earlier_rows AS earlier_accuracy, gap / scale AS return_ks,
    CASE WHEN earlier_rows < 60 THEN 'wait'
        WHEN 20 * (earlier_hits * recent_rows - recent_hits * earlier_rows)
            > recent_rows * earlier_rows THEN 'retrain_accuracy'
        WHEN 5 * gap > scale THEN 'retrain_drift' ELSE 'keep' END AS decision
FROM gaps
"""

DEGRADATION_ALARMS = f"""
WITH RECURSIVE calls AS MATERIALIZED (
    SELECT model_id, symbol, date, hit,
        row_number() OVER (PARTITION BY model_id, symbol ORDER BY date) AS step
    FROM ({LABELED_PREDICTIONS})
), watch AS (
    SELECT model_id, symbol, date, step, 1 - hit AS tally, date AS rise_start, step AS rise_step
    FROM calls WHERE step = 1
    UNION ALL
    SELECT c.model_id, c.symbol, c.date, c.step,
        greatest(CASE WHEN tally = 8 THEN 0 ELSE tally END + 1 - 2 * hit, 0),
        CASE WHEN tally IN (0, 8) THEN c.date ELSE rise_start END,
        CASE WHEN tally IN (0, 8) THEN c.step ELSE rise_step END
    FROM watch w JOIN calls c
        ON c.model_id = w.model_id AND c.symbol = w.symbol AND c.step = w.step + 1
)
SELECT model_id, symbol, date,
    CAST(row_number() OVER (PARTITION BY model_id, symbol ORDER BY date) AS INT) AS alarm_no,
    rise_start, step - rise_step + 1 AS rise_rows
FROM watch WHERE tally = 8
"""

CHAMPION_CHALLENGER = f"""
WITH calls AS ({LABELED_PREDICTIONS}), shared AS (
    SELECT a.model_id AS champion_id, b.model_id AS challenger_id, a.hit AS a_hit, b.hit AS b_hit,
        a.squared_error AS a_error, b.squared_error AS b_error
    FROM calls a JOIN calls b USING (symbol, date)
), contests AS (
    SELECT a.model_id AS champion_id, b.model_id AS challenger_id
    FROM models a, models b WHERE a.stage = 'champion' AND b.stage = 'challenger'
)
SELECT champion_id, challenger_id, count(a_hit) AS shared_rows,
    count(*) FILTER (a_hit > b_hit) AS champion_only_hits,
    count(*) FILTER (b_hit > a_hit) AS challenger_only_hits,
    avg(a_hit) AS champion_accuracy, avg(b_hit) AS challenger_accuracy,
    avg(a_error) AS champion_brier, avg(b_error) AS challenger_brier,
    CASE WHEN shared_rows < 100 THEN 'too_few'
        WHEN 100 * sum(b_hit - a_hit) >= shared_rows THEN 'promote' ELSE 'keep' END AS verdict
FROM contests LEFT JOIN shared USING (champion_id, challenger_id)
GROUP BY champion_id, challenger_id
"""

MODEL_PROMOTION = f"""
WITH records AS (
    SELECT champion_id, challenger_id AS model_id, shared_rows, verdict,
        challenger_only_hits - champion_only_hits AS hit_lead
    FROM ({CHAMPION_CHALLENGER})
    WHERE champion_id = (SELECT max(model_id) FROM models WHERE stage = 'champion')
), winner AS (
    SELECT * FROM records WHERE verdict = 'promote'
    QUALIFY row_number() OVER (ORDER BY hit_lead / shared_rows DESC, model_id) = 1
)
SELECT model_id, stage AS old_stage,
    CASE WHEN model_id IN (SELECT model_id FROM winner) THEN 'champion'
        WHEN model_id IN (SELECT champion_id FROM winner) THEN 'retired'
        ELSE stage END AS new_stage,
    shared_rows, hit_lead
FROM models LEFT JOIN records USING (model_id)
"""

CHAMPION_HISTORY = f"""
WITH RECURSIVE calls AS MATERIALIZED ({LABELED_PREDICTIONS}), entrants AS MATERIALIZED (
    SELECT symbol, month_start, model_id, sum(hit) AS hits FROM calls GROUP BY ALL
), months AS MATERIALIZED (
    SELECT symbol, month_start, min(model_id) AS lowest, list(model_id) AS present,
        first(model_id ORDER BY hits DESC, model_id) AS most_hits,
        row_number() OVER (PARTITION BY symbol ORDER BY month_start) AS step
    FROM entrants GROUP BY symbol, month_start
), upsets AS MATERIALIZED (
    SELECT a.symbol, a.month_start, a.model_id AS holder, b.model_id AS rival
    FROM calls a JOIN calls b USING (symbol, date)
    GROUP BY a.symbol, a.month_start, a.model_id, b.model_id
    HAVING count(*) >= 15 AND sum(b.hit - a.hit) >= 2
    QUALIFY row_number() OVER (
        PARTITION BY a.symbol, a.month_start, a.model_id
        ORDER BY sum(b.hit - a.hit) DESC, b.model_id
    ) = 1
), history AS (
    SELECT symbol, month_start, step - 1 AS step, lowest AS incumbent_id, lowest AS winner_id
    FROM months WHERE step = 1
    UNION ALL
    SELECT m.symbol, m.month_start, m.step, h.winner_id,
        CASE WHEN list_contains(present, h.winner_id) THEN coalesce(rival, h.winner_id)
            ELSE most_hits END
    FROM history h JOIN months m ON m.symbol = h.symbol AND m.step = h.step + 1
    LEFT JOIN upsets u
        ON u.symbol = m.symbol AND u.month_start = m.month_start AND u.holder = h.winner_id
)
SELECT symbol, month_start, incumbent_id, winner_id, incumbent_id <> winner_id AS replaced
FROM history WHERE step > 0
"""
