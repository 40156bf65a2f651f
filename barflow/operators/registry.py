"""Model registry of linear models and their lifecycle stages.

Retired models accumulate, so the registry stays a DataFrame and only serving models are collected.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline

from barflow.columns import BAR_KEY, PREDICTION_KEY
from barflow.functions.numeric import nested_literal
from barflow.functions.scores import sigmoid

CHAMPION = "champion"
CHALLENGER = "challenger"
RETIRED = "retired"


def get_champion_id(models: DataFrame) -> int | None:
    """Return the champion's model id, or the highest id if there are several champions."""
    return models.filter(col("stage") == CHAMPION).agg(F.max("model_id")).first()[0]


def get_serving_models(models: DataFrame) -> DataFrame:
    """Return the champion and challenger models."""
    return models.filter(col("stage").isin(CHAMPION, CHALLENGER))


def get_model_validation_error(model: Row, features: Sequence[str]) -> str | None:
    """Return the reason a model cannot score rows with these features, or ``None`` if it can."""
    if not _is_finite(model.intercept):
        return "the intercept is not a finite number"
    if model.weights is None:
        return "it has no list of weights"
    for entry in model.weights:
        if entry is None or not _is_finite(entry.weight):
            return "a weight is not a finite number"
        if entry.feature not in features:
            return f"the feature {entry.feature!r} is unknown"
    return None


def score_with_models(
    inputs: DataFrame, models: Sequence[Row], *extra_columns: str
) -> DataFrame:
    """Score every input row with every model, passing ``extra_columns`` through.

    The weights are embedded in the query plan as one literal, so scoring needs no join or shuffle
    and the generated code is the same size for any number of models.
    """
    features = sorted({entry.feature for model in models for entry in model.weights})
    model_params = [
        {
            "model_id": model.model_id,
            "intercept": model.intercept,
            "slopes": [
                sum(w for name, w in model.weights if name == f) for f in features
            ],
        }
        for model in models
    ]
    params_literal = nested_literal(
        model_params,
        "array<struct<model_id long, intercept double, slopes array<double>>>",
    )
    terms = (f"slopes[{index}] * `{name}`" for index, name in enumerate(features))
    logit = expr(" + ".join([*terms, "intercept"]))
    return inputs.select(
        *BAR_KEY, *features, *extra_columns, inline(params_literal)
    ).select(
        *PREDICTION_KEY,
        sigmoid(logit).alias("probability"),
        (logit >= 0).cast("int").alias("predicted_class"),
        *extra_columns,
    )


def _is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)
