"""Evaluate each saved feature config, track the runs, and save the best experiment's model."""

import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, struct, to_json

from barflow.jobs.features import CONFIG_FILE
from barflow.models.experiments import Trial, mean_loss_by_experiment, run_trials
from barflow.operators.feature_configs import (
    feature_manifest,
    collect_planned_features,
    rejected_configs,
)
from barflow.operators.folds import Fold
from barflow.sources import files
from barflow.sources.keyed_table import KeyedTable
from barflow.sources.staging import staged
from barflow.sources.workspace import materialize, create_small_df
from barflow.sources.writers import write_table
from barflow.spec import DEFAULT_SPEC

DEFAULT_EXPERIMENT = "default"
RUNS_TABLE = "experiment_runs"
SKIPPED_TABLE = "skipped_configs"
CHOSEN_FOLDER = "chosen_experiment"

_TRIAL_COLUMNS = (
    "experiment string, fold_start date, fold_end date, features array<string>, train_start date, "
    "train_end date, train_rows bigint, test_rows bigint, data_digest bigint, log_loss double, "
    "accuracy double"
)
_RESULT_COLUMNS = (
    "experiment string, fold_start date, feature_count int, train_rows bigint, test_rows bigint, "
    "log_loss double, mean_log_loss double, chosen boolean"
)

log = logging.getLogger(__name__)


def runs_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the run history table: config, ordered features, training period and metrics."""
    schema = f"run_id string, config string, {_TRIAL_COLUMNS}"
    return KeyedTable(spark, f"{output_dir}/{RUNS_TABLE}", schema, ["run_id"])


def run_experiments(
    labeled: DataFrame, configs: DataFrame, output_dir: str, folds: Sequence[Fold]
) -> DataFrame:
    """Evaluate the default features and each saved config; return one row per experiment and fold.

    The run ID is a hash of the experiment, config, fold and data, so reruns are idempotent, while a
    changed config or new data appends new runs. Configs that are invalid or request no features
    are written to ``skipped_configs``. The latest model of the experiment with the lowest mean loss
    is saved to ``chosen_experiment`` along with its config.
    """
    spark = labeled.sparkSession
    manifest = materialize(feature_manifest(configs))
    write_table(
        _get_skipped_configs(configs, manifest), f"{output_dir}/{SKIPPED_TABLE}"
    )
    feature_sets = {
        str(key): features
        for key, features in sorted(collect_planned_features(manifest).items())
    }
    trials = run_trials(
        labeled, {DEFAULT_EXPERIMENT: DEFAULT_SPEC.features} | feature_sets, folds
    )
    mean_losses = mean_loss_by_experiment(trials)
    best_name = next(iter(mean_losses), None)
    if best_name is None:
        log.warning(
            "ran no experiment: no fold has test rows and both training classes"
        )
    else:
        configs_df = _get_config_json(configs)
        _record_runs(trials, configs_df, runs_table(spark, output_dir))
        latest_trial = max(
            (t for t in trials if t.experiment == best_name), key=lambda t: t.fold
        )
        _save_selected_model(latest_trial, configs_df, output_dir)
    rows = (
        (
            t.experiment,
            t.fold.start,
            len(t.model.features),
            t.model.train_rows,
            t.test_rows,
        )
        + (t.log_loss, mean_losses[t.experiment], t.experiment == best_name)
        for t in trials
    )
    return create_small_df(spark, rows, _RESULT_COLUMNS)


def _get_skipped_configs(configs: DataFrame, manifest: DataFrame) -> DataFrame:
    reasons = rejected_configs(configs).select("config_id", "reason")
    skipped = configs.join(manifest, "config_id", "left_anti").join(
        reasons, "config_id", "left"
    )
    return skipped.fillna({"reason": "config must ask for a feature"})


def _get_config_json(configs: DataFrame) -> DataFrame:
    rows = [(DEFAULT_EXPERIMENT, json.dumps(DEFAULT_SPEC.to_config()))]
    default_df = create_small_df(
        configs.sparkSession, rows, "experiment string, config string"
    )
    return default_df.union(configs.select(col("config_id").cast("string"), "config"))


def _record_runs(
    trials: Sequence[Trial], configs_df: DataFrame, runs: KeyedTable
) -> None:
    rows = (
        (t.experiment, *t.fold, list(t.model.features), t.train_start, t.train_end)
        + (t.model.train_rows, t.test_rows, t.data_digest, t.log_loss, t.accuracy)
        for t in trials
    )
    run_key = to_json(
        struct("experiment", "config", "fold_start", "fold_end", "data_digest")
    )
    runs_df = create_small_df(runs.spark, rows, _TRIAL_COLUMNS).join(
        configs_df, "experiment"
    )
    runs_df = runs_df.withColumn("run_id", sha2(run_key, 256))
    runs.upsert(runs_df.join(runs.read(), "run_id", "left_anti"))


def _save_selected_model(trial: Trial, configs_df: DataFrame, output_dir: str) -> None:
    spark = configs_df.sparkSession
    row = configs_df.filter(col("experiment") == trial.experiment).first()
    with staged(spark, output_dir) as staging_dir:
        trial.model.save(spark, f"{staging_dir}/{CHOSEN_FOLDER}/model")
        files.write_text(
            spark, f"{staging_dir}/{CHOSEN_FOLDER}/{CONFIG_FILE}", row.config
        )
    log.info(
        "chose experiment %s, trained through %s", trial.experiment, trial.train_end
    )
