"""One small direction model per symbol, all fitted in parallel and scored in SQL.

A symbol has one row a day, so its training rows always fit in one task.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    transform,
)

from barflow.functions.scores import sigmoid
from barflow.models.newton import (
    build_design_matrix,
    inverse_std,
    compute_loss_terms,
    minimize,
)
from barflow.spec import DEFAULT_SPEC, FeatureSpec

MIN_TRAIN_ROWS = 100

# A few hundred noisy rows call for heavy shrinkage. Within one symbol, price and volume levels
# mostly tell the date, so they are shrunk harder still, and no input may stray far from training.
_INTERCEPT_PENALTY = 0.3
_PENALTY = 0.5
_LEVEL_PENALTY = 10.0
_LEVEL_KINDS = ("ma", "volume_ma")
_MAX_Z_SCORE = 3.0

_MODEL_SCHEMA = (
    "symbol string, trained_from date, trained_to date, "
    "means array<double>, scales array<double>, weights array<double>, intercept double"
)


def mark_training_rows(
    rows: DataFrame, is_training: Column, minimum: int = MIN_TRAIN_ROWS
) -> DataFrame:
    """Add ``is_training``, the symbol's ``train_rows``, and whether it is ``trainable`` on them."""
    symbol = Window.partitionBy("symbol")
    counted = rows.withColumn("is_training", is_training).withColumns(
        {
            "train_rows": count_if("is_training").over(symbol),
            "_ups": expr("count_if(is_training AND target = 1)").over(symbol),
        }
    )
    trainable = expr("_ups > 0 AND _ups < train_rows") & (col("train_rows") >= minimum)
    return counted.withColumn("trainable", trainable).drop("_ups")


def find_untrainable_symbols(labeled: DataFrame, marked: DataFrame) -> DataFrame:
    """The symbols with too few training rows or only one class, down to those with no row."""
    sizes = marked.select("symbol", "train_rows", "trainable").distinct()
    symbols = labeled.select("symbol").distinct().join(sizes, "symbol", "left")
    return symbols.filter("trainable IS NOT TRUE").drop("trainable").fillna(0)


def fit_per_symbol(marked: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """A ridge logistic regression for each trainable symbol, one model per row."""
    features = spec.names
    penalties = np.array(
        [_INTERCEPT_PENALTY]
        + [
            _LEVEL_PENALTY if f.kind in _LEVEL_KINDS else _PENALTY
            for f in spec.features
        ]
    )

    def fit(history: pa.Table) -> pa.Table:
        # A fixed row order makes the sums, and so the model, the same on every run.
        history = history.sort_by("date")
        values = np.column_stack([history[name].to_numpy() for name in features])
        labels = history["target"].to_numpy()
        means = values.mean(axis=0)
        scales = inverse_std((values - values[0]).std(0, ddof=1))
        design = build_design_matrix(values, means, scales).clip(
            -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        (fitted,) = minimize(
            lambda trials: {
                key: compute_loss_terms(design, labels, at)
                for key, at in trials.items()
            },
            {"model": penalties * len(labels)},
        ).values()
        model = {
            "symbol": history["symbol"][0].as_py(),
            "trained_from": history["date"][0].as_py(),
            "trained_to": history["date"][-1].as_py(),
            "means": means,
            "scales": scales,
            "weights": fitted[1:],
            "intercept": fitted[0],
        }
        return pa.Table.from_pylist([model])

    training = marked.filter("trainable AND is_training")
    histories = training.select("symbol", "date", "target", *features).groupBy("symbol")
    return histories.applyInArrow(fit, _MODEL_SCHEMA).withColumn(
        "features", lit(features)
    )


def score_per_symbol(
    rows: DataFrame, models: DataFrame, features: Sequence[str]
) -> DataFrame:
    """The rows whose symbol has a model, with that model's ``probability`` of a rise."""

    def term(value: Column, index: Column) -> Column:
        deviations = (value - col("means")[index]) * col("scales")[index]
        clipped = greatest(least(deviations, lit(_MAX_Z_SCORE)), lit(-_MAX_Z_SCORE))
        return col("weights")[index] * clipped

    terms = transform(array(*features), term)
    probability = sigmoid(
        aggregate(terms, "intercept", lambda score, part: score + part)
    )
    return rows.join(models, "symbol").select(
        *rows.columns, probability.alias("probability")
    )
