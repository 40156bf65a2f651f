"""Model governance jobs: retrain for symbols that fail the gate, and promote challengers."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_min,
    col,
    count,
    count_if,
    map_keys,
    try_element_at,
)

from barflow.functions.scores import is_correct
from barflow.models import direction, per_symbol
from barflow.operators.conform import filter_symbols
from barflow.operators.contests import (
    select_best_challenger,
    evaluate_challengers,
    update_model_stage,
)
from barflow.operators.folds import is_settled_before
from barflow.operators.gates import retraining_gate
from barflow.operators.predictions import join_predictions_to_labels
from barflow.operators.registry import CHAMPION, RETIRED, get_champion_id
from barflow.sources.keyed_table import KeyedTable
from barflow.sources.schemas import MODELS
from barflow.sources.workspace import materialize, create_small_df
from barflow.sources.writers import write_table
from barflow.spec import DEFAULT_SPEC, FeatureSpec

DECISIONS_TABLE = "retraining_decisions"
TRIALS_TABLE = "retraining_trials"
ACCEPTED_TABLE = "accepted_models"
REGISTRY_TABLE = "model_registry"
PROMOTIONS_TABLE = "promotions"

MIN_HOLDOUT_LEAD = 3

_PROMOTION_COLUMNS = (
    "promoted_id bigint, retired_id bigint, shared_rows bigint, hit_lead bigint"
)

log = logging.getLogger(__name__)


def publish_retraining_gate(
    predictions: DataFrame, labeled: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite the table of retraining decisions for each model and symbol."""
    decisions = retraining_gate(
        join_predictions_to_labels(predictions, labeled, "daily_return")
    )
    return write_table(
        decisions.drop("recent_calls"), f"{output_dir}/{DECISIONS_TABLE}"
    )


def retrain_failing_symbols(
    predictions: DataFrame,
    labeled: DataFrame,
    models: DataFrame,
    output_dir: str,
    spec: FeatureSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Train a per-symbol model for each symbol on which the champion fails the retraining gate.

    The champion's recent prediction dates form the holdout set, and earlier dates the training
    set. A model is accepted and stored only if it beats the champion on the holdout set by at
    least ``MIN_HOLDOUT_LEAD`` correct predictions. Returns one row per trial.
    """
    champion_id = get_champion_id(models)
    champion_predictions = predictions.filter(col("model_id") == champion_id)
    decisions = retraining_gate(
        join_predictions_to_labels(champion_predictions, labeled, "daily_return")
    )
    failing = decisions.filter(col("decision").startswith("retrain"))
    holdout_start = array_min(map_keys("recent_calls")).alias("recent_from")
    failing = materialize(failing.select("symbol", "recent_calls", holdout_start))

    history = direction.build_examples(filter_symbols(labeled, failing), spec).join(
        failing, "symbol"
    )
    history = history.withColumn("champion_hit", try_element_at("recent_calls", "date"))
    is_training = is_settled_before(col("recent_from"))
    examples = materialize(
        per_symbol.mark_training_rows(history.drop("recent_calls"), is_training)
    )
    fitted_models = materialize(per_symbol.fit_per_symbol(examples, spec))

    holdout = examples.filter("champion_hit IS NOT NULL")
    scored = per_symbol.score_per_symbol(holdout, fitted_models, spec.names)
    results = scored.groupBy("symbol", "train_rows").agg(
        count("*").alias("holdout_rows"),
        count_if("champion_hit").alias("champion_hits"),
        count_if(is_correct()).alias("new_hits"),
    )
    is_accepted = col("new_hits") >= col("champion_hits") + MIN_HOLDOUT_LEAD
    trials = write_table(
        results.withColumn("accepted", is_accepted), f"{output_dir}/{TRIALS_TABLE}"
    )
    write_table(
        filter_symbols(fitted_models, trials.filter("accepted")),
        f"{output_dir}/{ACCEPTED_TABLE}",
    )
    return trials


def registry_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the model registry table."""
    return KeyedTable(
        spark, f"{output_dir}/{REGISTRY_TABLE}", MODELS.schema, ["model_id"]
    )


def promotions_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the promotion history table, which records which model replaced which."""
    path = f"{output_dir}/{PROMOTIONS_TABLE}"
    return KeyedTable(spark, path, _PROMOTION_COLUMNS, ["promoted_id"])


def promote_best_challenger(
    predictions: DataFrame, labeled: DataFrame, models: DataFrame, output_dir: str
) -> DataFrame:
    """Promote the best challenger if it qualifies, and return each model's old and new stage.

    Both stage changes are written in a single upsert, so the stored registry never shows two
    champions or none, and each promotion is recorded once. If the stored registry has already
    retired the champion of ``models``, that input is stale: the result is still returned, but no
    stored stage is updated.
    """
    spark = models.sparkSession
    champion_id = get_champion_id(models)
    metrics = materialize(
        evaluate_challengers(
            join_predictions_to_labels(predictions, labeled), models, champion_id
        )
    )
    promotion = select_best_challenger(metrics)
    updated_models = models.withColumn("old_stage", col("stage"))
    if promotion:
        updated_models = update_model_stage(
            updated_models, col("model_id") == champion_id, RETIRED
        )
        updated_models = update_model_stage(
            updated_models, col("model_id") == promotion.promoted_id, CHAMPION
        )

    registry = registry_table(spark, output_dir)
    promotions = promotions_table(spark, output_dir)
    stored_models = registry.read()
    if not _has_stage(stored_models, champion_id, RETIRED):
        registry.upsert(registry.differing(updated_models))
    else:
        log.warning(
            "model %d has already been replaced; the stored stages stay", champion_id
        )
        registry.upsert(models.join(stored_models, "model_id", "left_anti"))
    if promotion and _has_stage(registry.read(), promotion.promoted_id, CHAMPION):
        log.info("model %d replaces model %d", promotion.promoted_id, champion_id)
        promotion_df = create_small_df(spark, [promotion], promotions.schema)
        promotions.upsert(
            promotion_df.join(promotions.read(), promotions.keys, "left_anti")
        )

    return updated_models.join(
        metrics, col("model_id") == col("challenger_id"), "left"
    ).select(
        "model_id",
        "old_stage",
        col("stage").alias("new_stage"),
        "shared_rows",
        "hit_lead",
    )


def _has_stage(models: DataFrame, model_id: int | None, stage: str) -> bool:
    return not models.filter(
        (col("model_id") == model_id) & (col("stage") == stage)
    ).isEmpty()
