"""DuckDB SQL equivalent of the only query in :mod:`barflow.plans.training` that fits no model."""

WALK_FORWARD_SPLITS = """
WITH folds AS (SELECT make_date(2024, month, 1) AS fold_start FROM range(1, 13, 3) AS q(month))
SELECT fold_start, symbol, date,
    CASE WHEN date >= fold_start THEN 'test'
        WHEN date = max(date) FILTER (date < fold_start) OVER (PARTITION BY fold_start, symbol)
            OR stored_at >= fold_start THEN 'purged'
        ELSE 'train' END AS split
FROM labeled_bars JOIN folds ON date < fold_start + INTERVAL 3 MONTH
"""
