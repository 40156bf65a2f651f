"""Use Platt scaling to measure over- or underconfidence in each model's logged probabilities."""

from collections.abc import Sequence
from functools import reduce
from itertools import batched

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    exp,
    expr,
    first,
    greatest,
    least,
    lit,
    log,
    log1p,
)

from barflow.functions.scores import sigmoid, is_actual_up
from barflow.models.newton import Coefficients, minimize
from barflow.sources.workspace import materialize, create_small_df

_MIN_PROBABILITY = 1e-6
_MODEL_BATCH_SIZE = 1000


def fit_recalibration(scored_df: DataFrame) -> DataFrame:
    """Fit a slope and intercept to each model's log-odds and report log loss before and after.

    A slope below 1 indicates overconfidence. A ridge penalty of 1 keeps the coefficients finite
    even under perfect separation. Models are fitted in batches of 1,000 that share their
    aggregation passes.
    """
    clipped_prob = least(
        greatest("probability", lit(_MIN_PROBABILITY)), lit(1 - _MIN_PROBABILITY)
    )
    logit_counts_df = materialize(
        scored_df.groupBy(
            "model_id", log(clipped_prob / (1 - clipped_prob)).alias("x")
        ).agg(count("*").alias("n"), count_if(is_actual_up()).alias("ups"))
    )
    model_ids = (
        model_id
        for (model_id,) in logit_counts_df.select("model_id")
        .distinct()
        .toLocalIterator()
    )
    report_dfs = [
        _fit_and_report(logit_counts_df, batch)
        for batch in batched(model_ids, _MODEL_BATCH_SIZE)
    ]
    return reduce(
        DataFrame.unionAll, report_dfs or [_fit_and_report(logit_counts_df, ())]
    )


def _fit_and_report(logit_counts_df: DataFrame, model_ids: Sequence[int]) -> DataFrame:
    ridge_penalties = dict.fromkeys(model_ids, np.ones(2))
    solutions = minimize(
        lambda candidates: _aggregate_loss_terms(
            _apply_calibration(logit_counts_df, candidates)
        ),
        ridge_penalties,
    )
    row_count = F.sum("n")
    return (
        _apply_calibration(logit_counts_df, solutions)
        .groupBy("model_id")
        .agg(
            row_count.alias("scored"),
            first("slope").alias("slope"),
            first("intercept").alias("intercept"),
            (_total_log_loss(col("x")) / row_count).alias("log_loss_before"),
            (_total_log_loss(col("score")) / row_count).alias("log_loss_after"),
        )
    )


def _apply_calibration(
    logit_counts_df: DataFrame, coefficients: Coefficients
) -> DataFrame:
    """Return the rows of the given models with their intercept, slope and calibrated ``score``."""
    rows = [(model_id, *coefs.tolist()) for model_id, coefs in coefficients.items()]
    coefficients_df = create_small_df(
        logit_counts_df.sparkSession,
        rows,
        "model_id long, intercept double, slope double",
    )
    joined_df = logit_counts_df.join(broadcast(coefficients_df), "model_id")
    return joined_df.withColumn("score", expr("intercept + slope * x"))


def _total_log_loss(score: Column) -> Column:
    softplus = greatest(score, lit(0.0)) + log1p(exp(-F.abs(score)))
    return F.sum(col("n") * softplus - col("ups") * score)


def _aggregate_loss_terms(calibrated_df: DataFrame) -> Coefficients:
    probability = sigmoid(col("score"))
    derivative_cols = {
        "residual": col("n") * probability - col("ups"),
        "curvature": col("n") * probability * (1 - probability),
    }
    gradient = ["residual", "residual * x"]
    hessian = ["curvature", "curvature * x", "curvature * x", "curvature * x * x"]
    agg_exprs = [
        _total_log_loss(col("score")),
        *(expr(f"sum({t})") for t in gradient + hessian),
    ]
    totals_df = (
        calibrated_df.withColumns(derivative_cols).groupBy("model_id").agg(*agg_exprs)
    )
    return {model_id: np.array(terms) for model_id, *terms in totals_df.collect()}
