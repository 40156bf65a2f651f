"""Monitoring rules that detect model degradation for a symbol.

Each rule evaluates the scored predictions of a model and symbol, with one prediction per day.
"""

import datetime as dt
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array_append,
    col,
    collect_list,
    count_if,
    datediff,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    max_by,
    posexplode,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
)

from barflow.functions.checks import MAX_AGE_DAYS
from barflow.functions.numeric import ratio_exceeds
from barflow.functions.rolling import date_window
from barflow.functions.scores import is_correct, share

RECENT_ROWS = 60
ACCURACY_DROP_THRESHOLD = Fraction(5, 100)
RETURN_KS_THRESHOLD = Fraction(2, 10)
CUSUM_THRESHOLD = 8

_SERIES_KEYS = ("model_id", "symbol")


def retraining_gate(
    scored_predictions: DataFrame, recent_rows: int = RECENT_ROWS
) -> DataFrame:
    """Compare each model's last ``recent_rows`` predictions for a symbol with the earlier ones.

    The decision is ``wait`` if there are fewer than ``recent_rows`` earlier rows,
    ``retrain_accuracy`` if accuracy dropped, ``retrain_drift`` if the distribution of
    ``daily_return`` drifted (two-sample Kolmogorov-Smirnov statistic), and otherwise ``keep``.
    ``recent_calls`` maps each recent date to whether its prediction was correct, which is the
    baseline a challenger model must beat.
    """
    recency_rank = row_number().over(
        date_window(scored_predictions, _SERIES_KEYS, descending=True)
    )
    flagged = scored_predictions.withColumn("recent", recency_rank <= recent_rows)
    periods = {"recent": col("recent"), "earlier": ~col("recent")}
    cumulative_window = Window.partitionBy(*_SERIES_KEYS).orderBy("daily_return")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ecdf_counts = flagged.withColumns(
        {
            f"{period}_{suffix}": count_if(in_period & isnotnull("daily_return")).over(
                frame
            )
            for period, in_period in periods.items()
            for suffix, frame in (("below", cumulative_window), ("all", full_window))
        }
    )
    recent_outcome = when(periods["recent"], struct("date", is_correct()))
    series_stats = ecdf_counts.groupBy(*_SERIES_KEYS).agg(
        *(
            count_if(in_period).alias(f"{period}_rows")
            for period, in_period in periods.items()
        ),
        *(
            count_if(in_period & is_correct()).alias(f"{period}_hits")
            for period, in_period in periods.items()
        ),
        expr(
            "max(abs(recent_below * earlier_all - earlier_below * recent_all)) AS gap"
        ),
        expr("max(recent_all * earlier_all) AS scale"),
        map_from_entries(collect_list(recent_outcome)).alias("recent_calls"),
    )

    drop_numerator = expr("earlier_hits * recent_rows - recent_hits * earlier_rows")
    accuracy_dropped = ratio_exceeds(
        drop_numerator, expr("earlier_rows * recent_rows"), ACCURACY_DROP_THRESHOLD
    )
    decision = (
        when(col("earlier_rows") < recent_rows, "wait")
        .when(accuracy_dropped, "retrain_accuracy")
        .when(
            ratio_exceeds(col("gap"), col("scale"), RETURN_KS_THRESHOLD),
            "retrain_drift",
        )
        .otherwise("keep")
    )
    return series_stats.select(
        *_SERIES_KEYS,
        "recent_rows",
        "earlier_rows",
        *(
            try_divide(f"{period}_hits", f"{period}_rows").alias(f"{period}_accuracy")
            for period in periods
        ),
        try_divide("gap", "scale").alias("return_ks"),
        decision.alias("decision"),
        "recent_calls",
    )


def serving_snapshot(
    outcomes: DataFrame, instruments: DataFrame, champion_id: int | None, as_of: dt.date
) -> DataFrame:
    """Return the champion's latest prediction and health for each predicted or tracked symbol.

    ``health`` is the first matching status of ``no_prediction``, ``stale``, ``unproven`` (too few
    settled rows), ``degraded`` (no better than chance) and ``trusted``.
    """
    is_pending = col("status") == "pending"
    latest_columns = ("date", "probability", "predicted_class")
    recency_rank = count_if(~is_pending).over(date_window(outcomes, descending=True))
    flagged = outcomes.withColumn("recent", ~is_pending & (recency_rank <= RECENT_ROWS))
    symbol_stats = flagged.groupBy("symbol").agg(
        *(max_by(name, "date").alias(name) for name in latest_columns),
        count_if(is_pending).alias("pending"),
        count_if("recent").alias("recent_rows"),
        share(when(col("recent"), col("status") == "hit")).alias("recent_accuracy"),
    )
    health = (
        when(isnull("date"), "no_prediction")
        .when(datediff(lit(as_of), "date") > MAX_AGE_DAYS, "stale")
        .when(col("recent_rows") < RECENT_ROWS, "unproven")
        .when(col("recent_accuracy") <= 0.5, "degraded")
        .otherwise("trusted")
    )
    joined = symbol_stats.join(instruments, "symbol", "full").filter(
        "tracked OR date IS NOT NULL"
    )
    return joined.fillna(0, ["pending", "recent_rows"]).select(
        "symbol",
        "issuer",
        "sector",
        lit(champion_id).cast("bigint").alias("champion_id"),
        *symbol_stats.columns[1:],
        health.alias("health"),
    )


def detect_degradation(
    scored_predictions: DataFrame, threshold: int = CUSUM_THRESHOLD
) -> DataFrame:
    """Run a cumulative sum (CUSUM) test on prediction errors and return one row per alarm.

    An incorrect prediction adds one to the sum and a correct one subtracts one, floored at zero.
    Reaching ``threshold`` raises an alarm and resets the sum. The reset makes each step depend on
    the previous one, so this uses ``F.aggregate`` rather than a window function.
    """
    initial_state = expr("""struct(
            0 AS tally,
            date(NULL) AS rise_start,
            0L AS rise_rows,
            CAST(array() AS array<struct<date date, rise_start date, rise_rows bigint>>) AS alarms
        )""")

    def update_state(state: Column, observation: Column) -> Column:
        is_zero = state["tally"] == 0
        cusum = greatest(state["tally"] + observation["step"], lit(0))
        rise_fields = [
            when(is_zero, observation["date"])
            .otherwise(state["rise_start"])
            .alias("rise_start"),
            (when(is_zero, 0).otherwise(state["rise_rows"]) + 1).alias("rise_rows"),
        ]
        updated_alarms = array_append(
            state["alarms"], struct(observation["date"].alias("date"), *rise_fields)
        )
        return struct(
            when(cusum < threshold, cusum).otherwise(0).alias("tally"),
            *rise_fields,
            when(cusum < threshold, state["alarms"])
            .otherwise(updated_alarms)
            .alias("alarms"),
        )

    observation = struct("date", when(is_correct(), -1).otherwise(1).alias("step"))
    series = scored_predictions.groupBy(*_SERIES_KEYS).agg(
        sort_array(collect_list(observation)).alias("days")
    )
    alarms = aggregate(
        "days", initial_state, update_state, lambda state: state["alarms"]
    )
    return series.select(
        *_SERIES_KEYS, posexplode(alarms).alias("index", "alarm")
    ).select(
        *_SERIES_KEYS,
        "alarm.date",
        (col("index") + 1).alias("alarm_no"),
        "alarm.rise_start",
        "alarm.rise_rows",
    )
