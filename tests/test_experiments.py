"""Feature sets are compared on the same rows, and runs are recorded idempotently."""

import json
import random
from pathlib import Path

import numpy as np
import pytest

from barflow import DEFAULT_SPEC, FeatureSpec
from barflow.jobs import experiments
from barflow.models.linear import LinearModel
from barflow.operators.folds import quarterly_folds
from barflow.operators.labels import label_bars
from barflow.plans import features_sql, training, training_sql
from barflow.plans.common_sql import FEATURE_NAMES
from barflow.sources.workspace import create_small_df
from tests.compare import run_sql
from tests.frames import make_bars

pytestmark = pytest.mark.usefixtures("side_by_side")

LAST_RETURN_SPEC = FeatureSpec([0], [], [], [], range_features=False)
EMPTY_SPEC = FeatureSpec([], [], [], [], range_features=False)

FEATURE_VALUES_SQL = f"""
WITH cells AS (
    SELECT CAST(config_id AS VARCHAR) AS experiment, symbol, date, feature, feature_value
    FROM ({features_sql.FEATURES_BY_CONFIG})
    UNION ALL
    SELECT 'default', * FROM ({features_sql.MODEL_INPUTS})
    UNPIVOT (feature_value FOR feature IN ({FEATURE_NAMES}))
)
SELECT cells.*, fold_start, split, target
FROM cells JOIN labeled_bars USING (symbol, date)
JOIN ({training_sql.WALK_FORWARD_SPLITS}) USING (symbol, date)
WHERE target IN (0, 1)
QUALIFY count(DISTINCT experiment) OVER (PARTITION BY symbol, date)
    = (SELECT count(DISTINCT experiment) FROM cells)
"""


def reference_test_loss(train, test):
    """Fit a ridge logistic regression and return its test log loss. Inputs are indexed by target."""
    std = train.std().replace(0, np.inf)
    x, x_test = (
        np.c_[np.ones(len(pdf)), (pdf - train.mean()) / std] for pdf in (train, test)
    )
    y, y_test = (
        pdf.index.get_level_values("target").to_numpy() for pdf in (train, test)
    )
    weights = np.zeros(x.shape[1])
    l2_penalty = 0.01 * np.sign(range(x.shape[1]))
    for _ in range(3000):
        weights -= 0.5 * (
            (1 / (1 + np.exp(-x @ weights)) - y) @ x / len(x) + l2_penalty * weights
        )
    return (
        np.logaddexp(0, (1 - 2 * y_test) * (x_test @ weights))
        .clip(max=-np.log(1e-15))
        .mean()
    )


def test_trials_match_reference_fit_on_shared_rows(spark, data_dir):
    result = training.feature_set_experiments(spark, data_dir).collect()
    trials = dict(
        list(
            run_sql(FEATURE_VALUES_SQL, data_dir)
            .to_pandas()
            .groupby(["experiment", "fold_start"])
        )
    )
    assert {row[:2] for row in result} == trials.keys() and len(result) == 20
    for row in result:
        index = ["split", "target", "symbol", "date"]
        matrix = trials[row[:2]].pivot(
            index=index, columns="feature", values="feature_value"
        )
        train = matrix.loc["train"]
        test = matrix.loc["test"]
        assert (row.train_rows, row.feature_count, row.test_rows) == (
            *train.shape,
            len(test),
        )
        assert row.log_loss == pytest.approx(reference_test_loss(train, test), abs=1e-5)
        fold_losses = [
            other.log_loss for other in result if other.experiment == row.experiment
        ]
        assert row.mean_log_loss == pytest.approx(np.mean(fold_losses))
        assert row.chosen == (
            row.mean_log_loss == min(other.mean_log_loss for other in result)
        )


def test_records_runs_idempotently_and_saves_best_model(spark, out):
    # A synthetic price that reverses every day, which the default features predict best.
    rng = random.Random(1)
    labeled = label_bars(
        make_bars(spark, [100 + n % 2 * 5 + rng.random() for n in range(150)])
    )
    labeled = labeled.selectExpr(
        "*", "1L AS seq", "CAST(date + 1 AS timestamp_ntz) AS stored_at"
    )
    superseded = labeled.selectExpr(
        *labeled.columns[:9], "1 - target", "0L", "stored_at"
    )
    labeled = labeled.union(superseded)

    def run(specs):
        config_rows = [
            (1, "{"),
            *((key, json.dumps(spec.to_config())) for key, spec in specs.items()),
        ]
        configs = create_small_df(spark, config_rows, "config_id bigint, config string")
        return experiments.run_experiments(
            labeled, configs, out, quarterly_folds(2024)
        ).collect()

    for _ in range(2):
        result = run(
            {2: EMPTY_SPEC, 3: LAST_RETURN_SPEC, 9: DEFAULT_SPEC, 10: DEFAULT_SPEC}
        )
    runs = experiments.runs_table(spark, out)
    assert len(result) == runs.read().count() == 4 * 2
    assert {row.experiment for row in result if row.chosen} == {"10"}
    skipped = spark.read.parquet(f"{out}/{experiments.SKIPPED_TABLE}").select(
        "config_id", "reason"
    )
    expected_reasons = {
        1: "config must be a JSON object",
        2: "config must ask for a feature",
    }
    assert dict(skipped.collect()) == expected_reasons

    latest_run = max(
        runs.read().where("experiment = '10'").collect(), key=lambda row: row.fold_start
    )
    chosen_dir = Path(out, experiments.CHOSEN_FOLDER)
    model = LinearModel.load(spark, str(chosen_dir / "model"))
    assert (model.features, model.train_rows) == (
        latest_run.features,
        latest_run.train_rows,
    )
    assert (
        latest_run.train_start < latest_run.train_end < latest_run.fold_start
        and latest_run.accuracy == 1
    )
    assert (chosen_dir / "feature_config.json").read_text() == latest_run.config
