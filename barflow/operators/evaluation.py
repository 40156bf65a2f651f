"""Metrics over scored predictions: rows of model_id, symbol, date, probability and target.

The prediction log is skewed: one model may account for a third of it. To avoid sending all of a
model's rows to one task, windows partitioned by model only run on pre-aggregated data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    date_sub,
    desc,
    explode,
    expr,
    greatest,
    lit,
    lower,
    pmod,
    quarter,
    rint,
    row_number,
    sequence,
    sort_array,
    struct,
    trim,
    trunc,
    try_divide,
    when,
    xxhash64,
    year,
)

from barflow.columns import PREDICTION_KEY
from barflow.functions.bars import month_start
from barflow.functions.numeric import null_as_false, named
from barflow.functions.rolling import date_window, trailing_window, rolling_std
from barflow.functions.scores import (
    is_predicted_up,
    is_correct,
    log_loss,
    probability_bin,
    share,
    squared_error,
    is_actual_up,
)
from barflow.operators.long_series import TASK_ROWS, running_totals
from barflow.sources.workspace import materialize

CALM_BELOW, NORMAL_BELOW = 0.015, 0.03
HEALTH_WINDOW_WEEKS = 4


def monthly_scorecard(scored: DataFrame) -> DataFrame:
    """Compute monthly confusion counts, accuracy, precision, recall, log loss and Brier score."""
    predicted_up = is_predicted_up()
    actual_up = is_actual_up()
    true_up = count_if(predicted_up & actual_up)
    return scored.groupBy("model_id", month_start()).agg(
        count("*").alias("scored"),
        true_up.alias("true_up"),
        count_if(predicted_up & ~actual_up).alias("false_up"),
        count_if(~predicted_up & ~actual_up).alias("true_down"),
        count_if(~predicted_up & actual_up).alias("false_down"),
        share(is_correct()).alias("accuracy"),
        try_divide(true_up, count_if(predicted_up)).alias("precision_up"),
        try_divide(true_up, count_if(actual_up)).alias("recall_up"),
        avg(log_loss(col("probability"))).alias("log_loss"),
        avg(squared_error()).alias("brier"),
    )


def rolling_metrics(scored: DataFrame, window_size: int = 20) -> DataFrame:
    """Compute metrics over the last ``window_size`` predictions per model and symbol.

    The metrics are null until the window is full.
    """
    window = date_window(scored, ("model_id", "symbol"))
    terms = {
        "hits": is_correct().cast("int"),
        "true_up": (is_predicted_up() & is_actual_up()).cast("int"),
        "up_calls": is_predicted_up().cast("int"),
        "up_rows": col("target"),
        "loss": log_loss(col("probability")),
        "error": squared_error(),
    }
    is_full = row_number().over(window) >= window_size
    frame = trailing_window(window, window_size)
    sums = {
        name: when(is_full, F.sum(term).over(frame)) for name, term in terms.items()
    }
    return scored.withColumns(sums).select(
        *PREDICTION_KEY,
        (col("hits") / window_size).alias("accuracy"),
        try_divide("true_up", "up_calls").alias("precision_up"),
        try_divide("true_up", "up_rows").alias("recall_up"),
        (col("loss") / window_size).alias("log_loss"),
        (col("error") / window_size).alias("brier"),
    )


def ranking_metrics(scored: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """Compute each model's exact ROC AUC and average precision.

    Uses cumulative counts to avoid pairwise comparisons.
    """
    label_counts = scored.groupBy("model_id", (-col("probability")).alias("doubt")).agg(
        count_if(is_actual_up()).alias("ups"), count_if(~is_actual_up()).alias("downs")
    )
    ranked = running_totals(
        materialize(label_counts), ["model_id"], ["doubt"], ["ups", "downs"], task_rows
    )
    positives = col("ups")
    cum_positives = col("ups_so_far")
    concordant_pairs = F.sum(col("downs") * (cum_positives - positives / 2))
    precision = cum_positives / (cum_positives + col("downs_so_far"))
    return ranked.groupBy("model_id").agg(
        F.sum("ups").alias("up_rows"),
        F.sum("downs").alias("down_rows"),
        try_divide(
            concordant_pairs, F.sum("ups").cast("double") * F.sum("downs")
        ).alias("auc"),
        try_divide(F.sum(positives * precision), F.sum("ups")).alias(
            "average_precision"
        ),
    )


def threshold_sweep(scored: DataFrame, step_percent: int = 5) -> DataFrame:
    """Compute accuracy, precision and recall at thresholds spaced ``step_percent`` apart."""
    # Pre-aggregate rows by the highest threshold they meet, so that only the counts are exploded.
    probability = col("probability")
    nearest = rint(probability * 100 / step_percent) * step_percent
    max_threshold = when(probability >= nearest / 100, nearest).otherwise(
        nearest - step_percent
    )
    counts = scored.groupBy(
        "model_id", "target", max_threshold.alias("reached")
    ).count()

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    thresholds = sequence(lit(step_percent), lit(99), lit(step_percent))
    predicted_up = col("reached") >= col("threshold_percent")
    true_up = count_where(predicted_up & is_actual_up())
    return (
        counts.withColumn("threshold_percent", explode(thresholds))
        .groupBy("model_id", "threshold_percent")
        .agg(
            F.sum("count").alias("scored"),
            count_where(predicted_up).alias("up_calls"),
            true_up.alias("true_up"),
            (count_where(predicted_up == is_actual_up()) / F.sum("count")).alias(
                "accuracy"
            ),
            try_divide(true_up, count_where(predicted_up)).alias("precision_up"),
            try_divide(true_up, count_where(is_actual_up())).alias("recall_up"),
        )
    )


def compare_to_baselines(scored: DataFrame) -> DataFrame:
    """Compare each model with three naive baselines on the same rows. Requires ``daily_return``."""
    baselines = {
        "always_up_accuracy": is_actual_up(),
        "always_down_accuracy": ~is_actual_up(),
        "persistence_accuracy": null_as_false(col("daily_return") > 0)
        == is_actual_up(),
    }
    hit_lead = count_if(is_correct()) - greatest(*map(count_if, baselines.values()))
    return scored.groupBy("model_id").agg(
        count("*").alias("scored"),
        share(is_correct()).alias("accuracy"),
        *(share(is_hit).alias(name) for name, is_hit in baselines.items()),
        (hit_lead / count("*")).alias("edge"),
        (hit_lead > 0).alias("beats_baselines"),
    )


def add_regime(labeled: DataFrame, window_size: int = 20) -> DataFrame:
    """Add each bar's ``regime`` from its rolling volatility: calm, normal, turbulent or unknown."""
    volatility = col("_volatility")
    regime = (
        when(volatility.isNull(), "unknown")
        .when(volatility < CALM_BELOW, "calm")
        .when(volatility < NORMAL_BELOW, "normal")
        .otherwise("turbulent")
    )
    bars = labeled.withColumn(
        "_volatility", rolling_std("daily_return", window_size, date_window(labeled))
    )
    return bars.withColumn("regime", regime).drop("_volatility")


def accuracy_by_segment(scored: DataFrame, segment_cols: Sequence[str]) -> DataFrame:
    """Compute accuracy, share of up days and Brier score by model and ``segment_cols``."""
    return scored.groupBy("model_id", *segment_cols).agg(
        count("*").alias("scored"),
        share(is_correct()).alias("accuracy"),
        share(is_actual_up()).alias("up_share"),
        avg(squared_error()).alias("brier"),
    )


def sector_scorecard(scored: DataFrame, instruments: DataFrame) -> DataFrame:
    """Compute each model's metrics by sector and quarter, with ``ALL`` marking the subtotals."""
    by_quarter = scored.groupBy(
        "model_id", "symbol", trunc("date", "quarter").alias("start")
    )
    with_sector = by_quarter.agg(*named(_additive_aggregates())).join(
        instruments.select("symbol", "sector"), "symbol", "left"
    )
    sector = lower(trim("sector"))
    normalized = with_sector.withColumns(
        {
            "sector": when(sector != "", sector).otherwise("unknown"),
            "period": concat_ws("-Q", year("start"), quarter("start")),
        }
    )
    grouping_sets = [
        ["model_id", *dims]
        for dims in (["sector", "period"], ["sector"], ["period"], [])
    ]
    totals = normalized.groupingSets(grouping_sets, "model_id", "sector", "period").agg(
        F.sum("scored").alias("scored"),
        count_distinct("symbol").alias("symbols"),
        *named(_rate_aggregates()),
    )
    return totals.fillna("ALL", ["sector", "period"])


def weakest_symbols(
    scored: DataFrame, limit: int = 10, min_scored: int = 60
) -> DataFrame:
    """Return the ``limit`` lowest-accuracy symbols for each model, ranked worst first."""
    symbol_stats = scored.groupBy("model_id", "symbol").agg(
        *named(_additive_aggregates())
    )
    eligible = symbol_stats.filter(col("scored") >= min_scored)
    eligible = eligible.withColumn("accuracy", col("hits") / col("scored"))
    rank_window = Window.partitionBy("model_id").orderBy(
        "accuracy", desc("scored"), "symbol"
    )
    ranked = eligible.withColumn("place", row_number().over(rank_window))
    return ranked.filter(col("place") <= limit).select(
        "model_id", "place", "symbol", "scored", "hits", "accuracy"
    )


def reliability_table(scored: DataFrame) -> DataFrame:
    """Compare predicted probability with the observed up rate, per model and 0.1-wide bin."""
    bins = scored.groupBy("model_id", probability_bin().alias("bin")).agg(
        count("*").alias("scored"),
        avg("probability").alias("mean_probability"),
        share(is_actual_up()).alias("up_share"),
    )
    window = Window.partitionBy("model_id")
    error = F.sum(F.abs("gap") * col("scored")).over(window) / F.sum("scored").over(
        window
    )
    with_gap = bins.withColumn("gap", col("mean_probability") - col("up_share"))
    return with_gap.withColumn("calibration_error", error)


def bootstrap_accuracy_interval(
    scored: DataFrame, resamples: int = 2500, seed: int = 0
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each model's accuracy.

    Symbols are correlated, so whole days are resampled. This leaves one aggregate per model and day
    to sample from, regardless of log size. Sampling is hash-based, so results are deterministic.
    """
    daily = scored.groupBy("model_id", "date").agg(*named(_additive_aggregates()))
    daily_counts = sort_array(collect_list(struct("date", "scored", "hits")))
    model_stats = daily.groupBy("model_id").agg(
        F.sum("scored").alias("scored"),
        count("*").alias("days"),
        _rate_aggregates()["accuracy"].alias("accuracy"),
        daily_counts["scored"].alias("scored_on"),
        daily_counts["hits"].alias("hits_on"),
    )
    # There is only one row per model, so split the resamples into batches to increase parallelism.
    batches = model_stats.withColumn(
        "first", expr(f"explode(sequence(1, {resamples}, 100))")
    )
    draws = (
        batches.repartition(
            scored.sparkSession.sparkContext.defaultParallelism, "first"
        )
        .withColumn(
            "resample",
            expr(f"explode(sequence(first, least(first + 99, {resamples})))"),
        )
        .withColumn("draw", expr("explode(sequence(1, days))"))
    )

    summary_cols = ["model_id", "scored", "days", "accuracy"]
    day_index = pmod(xxhash64(lit(seed), "resample", "draw"), "days")
    resampled_accuracy = F.sum(col("hits_on")[day_index]) / F.sum(
        col("scored_on")[day_index]
    )
    return (
        draws.groupBy(*summary_cols, "resample")
        .agg(resampled_accuracy.alias("resampled"))
        .groupBy(*summary_cols)
        .agg(
            expr(
                "percentile_disc(0.025) WITHIN GROUP (ORDER BY resampled) AS accuracy_low"
            ),
            expr(
                "percentile_disc(0.975) WITHIN GROUP (ORDER BY resampled) AS accuracy_high"
            ),
        )
    )


def sliding_window_health(scored: DataFrame, min_scored: int = 100) -> DataFrame:
    """Compute each model's accuracy over four-week sliding windows that start every Monday.

    A window is ``degraded`` if it has at least ``min_scored`` predictions and at most 50% accuracy.
    """
    by_week = scored.groupBy("model_id", trunc("date", "week").alias("monday"))
    window_starts = array(
        *(date_sub("monday", 7 * lag) for lag in range(HEALTH_WINDOW_WEEKS))
    )
    row_count = F.sum("scored")
    return (
        by_week.agg(*named(_additive_aggregates()))
        .withColumn("window_start", explode(window_starts))
        .groupBy("model_id", "window_start")
        .agg(
            row_count.alias("scored"),
            *named(_rate_aggregates()),
            ((row_count >= min_scored) & (F.sum("hits") * 2 <= row_count)).alias(
                "degraded"
            ),
        )
    )


def _additive_aggregates() -> dict[str, Column]:
    """Return partial aggregates that can be rolled up by summing."""
    return {
        "scored": count("*"),
        "hits": count_if(is_correct()),
        "error": F.sum(squared_error()),
    }


def _rate_aggregates() -> dict[str, Column]:
    """Return accuracy and Brier score aggregates over :func:`_additive_aggregates` columns."""
    row_count = F.sum("scored")
    return {"accuracy": F.sum("hits") / row_count, "brier": F.sum("error") / row_count}
