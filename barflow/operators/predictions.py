"""Deduplicate the serving log to one prediction per model, symbol and date, and join to labels.

The *standing* prediction is the first one logged for its model, symbol and date with a probability
in [0, 1]; later ones could have look-ahead bias. It is *scored* once its bar has a label.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    max_by,
    min_by,
    to_date,
    when,
    zeroifnull,
)

from barflow.columns import BAR_KEY, PREDICTION_KEY
from barflow.functions.numeric import null_as_false
from barflow.functions.scores import is_predicted_up, is_correct


def is_valid() -> Column:
    """Return whether the logged probability is non-null and within [0, 1]."""
    return null_as_false(col("probability").between(0, 1))


def standing_predictions(predictions: DataFrame) -> DataFrame:
    """Return the first valid prediction for each model, symbol and date."""
    return (
        predictions.filter(is_valid())
        .groupBy(*PREDICTION_KEY)
        .agg(
            F.min("prediction_id").alias("prediction_id"),
            min_by("probability", "prediction_id").alias("probability"),
            min_by("predicted_at", "prediction_id").alias("predicted_at"),
        )
    )


def get_latest_labels(labeled_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the latest 0 or 1 label for each bar, so duplicates cannot fan out a join."""
    latest_aggs = [
        max_by(name, "seq").alias(name) for name in ("target", *extra_columns)
    ]
    return labeled_df.filter("target IN (0, 1)").groupBy(*BAR_KEY).agg(*latest_aggs)


def join_predictions_to_labels(
    predictions: DataFrame, labeled_df: DataFrame, *extra_columns: str
) -> DataFrame:
    """Inner-join standing predictions to labels, adding ``target`` and ``extra_columns``."""
    return standing_predictions(predictions).join(
        get_latest_labels(labeled_df, *extra_columns), list(BAR_KEY)
    )


def prediction_outcomes(
    predictions: DataFrame, labeled_df: DataFrame, as_of: dt.date
) -> DataFrame:
    """Classify standing predictions made before ``as_of`` as ``hit``, ``miss`` or ``pending``."""
    standing_df = standing_predictions(predictions).filter(col("predicted_at") < as_of)
    labels_df = get_latest_labels(
        labeled_df.filter(col("stored_at") < as_of), "stored_at"
    )
    status = (
        when(isnull("target"), "pending").when(is_correct(), "hit").otherwise("miss")
    )
    return standing_df.join(labels_df, list(BAR_KEY), "left").select(
        *PREDICTION_KEY,
        "prediction_id",
        "probability",
        is_predicted_up().cast("int").alias("predicted_class"),
        "target",
        status.alias("status"),
        datediff(to_date("stored_at"), "date").alias("wait_days"),
    )


def log_health(predictions: DataFrame, labeled_df: DataFrame) -> DataFrame:
    """Report duplicate, invalid, superseded and late predictions per model and date.

    ``uncovered_bars`` counts the bars that have no valid prediction.
    """
    deduplicated_df = predictions.groupBy(
        *PREDICTION_KEY, "prediction_id", "predicted_at", is_valid().alias("valid")
    ).count()
    valid = col("valid")
    bar_stats_df = deduplicated_df.groupBy(*PREDICTION_KEY).agg(
        F.sum("count").alias("logged"),
        count("*").alias("distinct_ids"),
        count_if(valid).alias("usable"),
        min_by("predicted_at", when(valid, col("prediction_id"))).alias("predicted_at"),
    )

    label_times_df = labeled_df.groupBy(*BAR_KEY).agg(
        max_by("stored_at", "seq").alias("stored_at")
    )
    has_valid_prediction = col("usable") > 0
    daily_stats_df = (
        bar_stats_df.join(label_times_df, list(BAR_KEY), "left")
        .groupBy("model_id", "date")
        .agg(
            F.sum("logged").alias("logged_rows"),
            F.sum("distinct_ids").alias("distinct_predictions"),
            (F.sum("distinct_ids") - F.sum("usable")).alias("invalid"),
            count_if(has_valid_prediction).alias("standing"),
            (F.sum("usable") - count_if(has_valid_prediction)).alias("superseded"),
            count_if(col("predicted_at") >= col("stored_at")).alias("after_label"),
            count_if(has_valid_prediction & isnotnull("stored_at")).alias("covered"),
        )
    )
    uncovered_count = zeroifnull("count") - col("covered")
    return (
        daily_stats_df.join(labeled_df.groupBy("date").count(), "date", "left")
        .select(*daily_stats_df.columns, uncovered_count.alias("uncovered_bars"))
        .drop("covered")
    )
