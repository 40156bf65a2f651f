"""Serving jobs: generate daily predictions, settle them against labels and evaluate them."""

import datetime as dt
import logging

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from barflow.columns import BAR_KEY, PREDICTION_KEY, SYMBOL
from barflow.jobs.features import compute_latest_features
from barflow.operators.cleaning import aggregate_by_day, dedupe_dates, forward_fill
from barflow.operators.conform import Symbols, filter_symbols
from barflow.operators.evaluation import monthly_scorecard
from barflow.operators.gates import serving_snapshot
from barflow.operators.point_in_time import (
    add_known_date,
    add_label_settlement_date,
    build_daily_versions,
    build_serving_inputs,
)
from barflow.operators.predictions import (
    is_valid,
    prediction_outcomes,
    join_predictions_to_labels,
)
from barflow.operators.registry import (
    get_model_validation_error,
    get_champion_id,
    score_with_models,
    get_serving_models,
)
from barflow.sources.keyed_table import KeyedTable
from barflow.sources.monthly import replace_months
from barflow.sources.schemas import PREDICTION_KEY_COLUMNS
from barflow.sources.writers import write_table
from barflow.spec import DEFAULT_SPEC, FeatureSpec

PREDICTIONS_TABLE = "daily_predictions"
SCORECARD_TABLE = "model_scorecard"
OUTCOMES_TABLE = "prediction_outcomes"
INVALID_TABLE = "invalid_predictions"
REPLAY_TABLE = "replayed_predictions"
SNAPSHOT_TABLE = "serving_snapshot"

_PREDICTION_COLUMNS = (
    f"{PREDICTION_KEY_COLUMNS}, probability double, predicted_class int"
)
REPLAY_COLUMNS = f"{_PREDICTION_COLUMNS}, settled_on date, target int"
_OUTCOME_COLUMNS = (
    f"{PREDICTION_KEY_COLUMNS}, prediction_id bigint, probability double, predicted_class int, "
    "target int, status string, wait_days int"
)

log = logging.getLogger(__name__)


def get_servable_models(models: DataFrame, spec: FeatureSpec) -> list[Row]:
    """Return the champions and challengers that are valid for ``spec``, and log the invalid ones."""
    valid_models = []
    for model in get_serving_models(models).collect():
        error = get_model_validation_error(model, spec.names)
        if error:
            log.warning(
                "model %d (%s) cannot score: %s",
                model.model_id,
                model.model_name,
                error,
            )
        else:
            valid_models.append(model)
    return valid_models


def score_latest(
    deliveries: DataFrame,
    models: DataFrame,
    output_dir: str,
    as_of: dt.date,
    spec: FeatureSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Upsert and return every serving model's prediction for each symbol's latest bar."""
    inputs = compute_latest_features(deliveries, as_of, spec).filter("ready")
    path = f"{output_dir}/{PREDICTIONS_TABLE}"
    table = KeyedTable(
        deliveries.sparkSession, path, _PREDICTION_COLUMNS, PREDICTION_KEY
    )
    return table.written_by(
        table.upsert(score_with_models(inputs, get_servable_models(models, spec)))
    )


def replay_predictions(
    deliveries: DataFrame,
    models: DataFrame,
    output_dir: str,
    as_of: dt.date,
    symbols: Symbols = None,
    spec: FeatureSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Backfill the serving models' point-in-time predictions for each day before ``as_of``.

    Each bar is scored using only the data available on its bar date; late-arriving bars are not
    scored. ``settled_on`` is the date its label first became available, and ``target`` is the label
    after all corrections so far.
    """
    known_deliveries = add_known_date(deliveries, None, as_of)
    versions = filter_symbols(
        build_daily_versions(known_deliveries, col("known_on")), symbols
    )
    daily_bars = filter_symbols(
        aggregate_by_day(known_deliveries, F.min("known_on").alias("known_on")), symbols
    )
    labels = add_label_settlement_date(forward_fill(daily_bars)).select(
        *BAR_KEY, "settled_on", "target"
    )
    inputs = build_serving_inputs(versions, spec).join(labels, list(BAR_KEY))
    path = f"{output_dir}/{REPLAY_TABLE}"
    table = KeyedTable(models.sparkSession, path, REPLAY_COLUMNS, PREDICTION_KEY)
    table.replace(
        score_with_models(
            inputs, get_servable_models(models, spec), "settled_on", "target"
        )
    )
    return table.read()


def publish_snapshot(
    predictions: DataFrame,
    labeled: DataFrame,
    models: DataFrame,
    instruments: DataFrame,
    output_dir: str,
    as_of: dt.date,
) -> DataFrame:
    """Atomically replace the snapshot of the champion's current prediction for every symbol."""
    champion_id = get_champion_id(models)
    champion_predictions = predictions.filter(col("model_id") == champion_id)
    outcomes = prediction_outcomes(champion_predictions, dedupe_dates(labeled), as_of)
    snapshot = serving_snapshot(outcomes, instruments, champion_id, as_of)
    path = f"{output_dir}/{SNAPSHOT_TABLE}"
    table = KeyedTable(models.sparkSession, path, snapshot.schema, SYMBOL)
    return table.written_by(table.replace(snapshot))


def settle_predictions(
    predictions: DataFrame, labeled: DataFrame, output_dir: str, as_of: dt.date
) -> DataFrame:
    """Update the outcomes table as of ``as_of``, upserting only new and changed rows.

    Predictions without a valid probability are quarantined in a separate table.
    """
    write_table(
        predictions.filter(~is_valid()).distinct(), f"{output_dir}/{INVALID_TABLE}"
    )
    path = f"{output_dir}/{OUTCOMES_TABLE}"
    table = KeyedTable(predictions.sparkSession, path, _OUTCOME_COLUMNS, PREDICTION_KEY)
    table.upsert(table.differing(prediction_outcomes(predictions, labeled, as_of)))
    return table.read()


def publish_scorecard(
    predictions: DataFrame, labeled: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite the metrics for the months in ``predictions``, leaving other months unchanged."""
    metrics = monthly_scorecard(join_predictions_to_labels(predictions, labeled))
    return replace_months(metrics, f"{output_dir}/{SCORECARD_TABLE}")
