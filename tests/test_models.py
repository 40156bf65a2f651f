"""Tests for model training: convergence, test-set leakage and out-of-sample performance."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import col, when

from barflow import DEFAULT_SPEC
from barflow.jobs import training as jobs
from barflow.models import newton
from barflow.models.linear import LinearModel, fit_logistic
from barflow.plans import (
    common_sql,
    drift,
    evaluation,
    governance,
    governance_sql,
    training,
)
from barflow.plans.defaults import MID_YEAR
from barflow.sources.readers import load
from barflow.sources.schemas import LABELED_BARS
from tests.compare import assert_same_rows, run_sql

FEATURES = DEFAULT_SPEC.names
QUARTERS = [dt.date(2024, month, 1) for month in (1, 4, 7, 10)] + [dt.date(2025, 1, 1)]


def fit_by_gradient_descent(design, labels, ridge):
    """Fit logistic regression by gradient descent, preconditioned with a fixed Hessian bound.

    This is slow, but simple enough to trust as a reference implementation.
    """
    preconditioner = np.linalg.inv(design.T @ design / 4 + np.diag(ridge))
    weights = np.zeros(design.shape[1])
    for _ in range(20_000):
        gradient = design.T @ (sigmoid(design @ weights) - labels) + ridge * weights
        if np.abs(gradient).max() < 1e-7:
            return weights
        weights -= preconditioner @ gradient
    raise AssertionError("the brute-force fit did not converge")


def fit_reference_model(train, penalty=0.01):
    mean = train[FEATURES].mean()
    std = train[FEATURES].std()

    def build_design_matrix(df):
        return np.column_stack([np.ones(len(df)), (df[FEATURES] - mean) / std])

    ridge = len(train) * penalty * np.array([0] + [1] * len(FEATURES))
    weights = fit_by_gradient_descent(
        build_design_matrix(train), train.target.to_numpy(), ridge
    )
    return lambda df: sigmoid(build_design_matrix(df) @ weights)


def sigmoid(scores):
    return 1 / (1 + np.exp(-scores))


def log_loss(labels, probs):
    return -np.log(np.maximum(np.where(labels == 1, probs, 1 - probs), 1e-15)).mean()


def auc(labels, scores):
    is_positive = np.asarray(labels) == 1
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def load_examples(folder):
    rows = run_sql(
        f"{common_sql.feature_matrix_sql()} AND target IN (0, 1) ORDER BY symbol, date",
        folder,
    )
    return rows.to_pandas()


def before(rows, split_date):
    """Return the rows before the split date, excluding the last such row for each symbol."""
    earlier = rows[rows.date < split_date]
    return earlier[earlier.duplicated("symbol", keep="last")]


def join_features(result, rows):
    predicted = result.toArrow().to_pandas()
    merged = rows.merge(predicted, on=["symbol", "date", "target"], validate="1:1")
    assert len(merged) == len(predicted) == len(rows)
    return merged


@pytest.fixture(params=["data_dir", "market_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_batched_fit_matches_mllib_and_ignores_constant_feature(spark):
    target_expr = "int(a + b / 50 + 2 * sin(id * 7) > 2) AS target"
    rows = spark.range(0, 500, 1, 3).selectExpr(
        "sin(id) AS a", "id % 97 AS b", "0.1D AS c", target_expr
    )
    model = fit_logistic(rows, ["a", "b", "c"], col("target"))
    vectors = VectorAssembler(
        inputCols=["a", "b", "c"], outputCol="features"
    ).transform(rows)
    mllib_model = LogisticRegression(labelCol="target", regParam=0.01, tol=1e-12).fit(
        vectors
    )
    intercept, coefficients = model.unscaled()
    assert intercept == pytest.approx(mllib_model.intercept, abs=1e-5)
    assert coefficients == pytest.approx(list(mllib_model.coefficients), abs=1e-5)
    assert fit_logistic(rows.where("target = 1"), ["a"], col("target")) is None


def test_newton_converges_on_separable_data_with_outlier():
    design = np.array([[1, -1.0], [1, -0.1], [1, 0.1], [1, 900.0]])
    labels = np.array([0, 0, 1, 1])
    ridge = np.array([0, 1e-4])

    def evaluate(candidates):
        return {
            key: newton.compute_loss_terms(design, labels, w)
            for key, w in candidates.items()
        }

    fitted = newton.minimize(evaluate, {"model": ridge})["model"]
    gradient = newton.compute_loss_terms(design, labels, fitted)[1:3] + ridge * fitted
    assert gradient == pytest.approx([0, 0], abs=1e-9)


def test_logistic_model(spark, folder, out):
    rows = load_examples(folder)
    test = join_features(
        training.direction_model_logistic(spark, folder, out),
        rows[rows.date >= MID_YEAR],
    )
    expected = fit_reference_model(before(rows, MID_YEAR))(test)
    np.testing.assert_allclose(test.probability, expected, atol=1e-6)
    assert LinearModel.load(spark, f"{out}/{jobs.LOGISTIC_MODEL}").features == FEATURES


def test_boosted_model_generalizes_out_of_sample(spark, data_dir, out):
    rows = load_examples(data_dir)
    test = join_features(
        training.direction_model_boosted(spark, data_dir, out),
        rows[rows.date >= MID_YEAR],
    )
    base_rate = before(rows, MID_YEAR).target.mean()
    assert log_loss(test.target, test.probability) < log_loss(test.target, base_rate)
    baseline_auc = auc(test.target, test.close_position_in_range)
    assert auc(test.target, test.probability) > baseline_auc - 0.03
    assert (test.predicted_class == (test.probability >= 0.5)).all()
    assert (
        PipelineModel.load(f"{out}/{jobs.BOOSTED_MODEL}").stages[0].getInputCols()
        == FEATURES
    )


def test_per_symbol_models_generalize_and_report_skipped_symbols(spark, data_dir, out):
    rows = load_examples(data_dir)
    stats = before(rows, MID_YEAR).groupby("symbol").target.agg(["size", "nunique"])
    train_sizes = stats[(stats["size"] >= 100) & (stats["nunique"] == 2)]["size"]
    holdout = rows[(rows.date >= MID_YEAR) & rows.symbol.isin(train_sizes.index)]
    test = join_features(training.per_symbol_models(spark, data_dir, out), holdout)

    assert (test.train_rows == test.symbol.map(train_sizes)).all()
    baseline_auc = auc(test.target, test.close_position_in_range)
    assert auc(test.target, test.probability) > baseline_auc - 0.06
    assert spark.read.parquet(f"{out}/{jobs.SYMBOL_MODELS_TABLE}").count() == len(
        train_sizes
    )
    skipped = {
        row.symbol
        for row in spark.read.parquet(f"{out}/{jobs.SKIPPED_TABLE}").collect()
    }
    symbols = run_sql("SELECT DISTINCT symbol FROM labeled_bars", data_dir)[
        "symbol"
    ].to_pylist()
    assert skipped == set(symbols) - set(train_sizes.index)


def test_per_symbol_model_ignores_other_symbols_and_test_labels(
    spark, market_dir, tmp_path
):
    def train_and_predict(labeled, name):
        scored = jobs.train_per_symbol(labeled, str(tmp_path / name), MID_YEAR)
        return scored.where("symbol = 'BUSY'").drop("target")

    labeled = load(spark, market_dir, LABELED_BARS)
    flipped = when(col("date") >= MID_YEAR, 1 - col("target")).otherwise(col("target"))
    altered = labeled.where("symbol = 'BUSY'").withColumn("target", flipped)
    assert_same_rows(
        train_and_predict(altered, "altered"), train_and_predict(labeled, "original")
    )


def test_backtest_trains_each_fold_on_point_in_time_data(spark, folder, out):
    rows = load_examples(folder)
    stored = run_sql(
        "SELECT symbol, date, stored_at FROM labeled_bars ORDER BY date", folder
    )
    fold_rows = rows[(rows.date >= QUARTERS[0]) & (rows.date < QUARTERS[-1])]
    test = join_features(training.walk_forward_backtest(spark, folder, out), fold_rows)
    for start, fold in test.groupby("fold_start"):
        train = before(stored.to_pandas(), start)
        train = rows.merge(
            train[train.stored_at < pd.Timestamp(start)], on=["symbol", "date"]
        )
        assert fold.date.min() >= start
        assert set(fold.train_rows) == {len(train)}
        np.testing.assert_allclose(
            fold.probability, fit_reference_model(train)(fold), atol=1e-6
        )
    baseline_auc = auc(test.target, test.close_position_in_range)
    assert auc(test.target, test.probability) > baseline_auc - (
        0.03 if len(test) > 2000 else 0.1
    )
    assert spark.read.parquet(f"{out}/{jobs.FOLD_METRICS_TABLE}").count() == 4


def test_tuning(spark, data_dir):
    rows = load_examples(data_dir)

    def mean_loss(exponent):
        losses = []
        for start, end in zip(QUARTERS, QUARTERS[1:]):
            test = rows[(rows.date >= start) & (rows.date < end)]
            model = fit_reference_model(before(rows, start), 10.0**exponent)
            losses.append(log_loss(test.target, model(test)))
        return np.mean(losses)

    expected = {exponent: mean_loss(exponent) for exponent in (-3, -2, -1, 0)}
    result = training.model_tuning(spark, data_dir).collect()
    assert {row[0]: row.log_loss for row in result} == pytest.approx(expected, abs=1e-7)
    assert [row[:2] for row in result if row.chosen] == [
        (min(expected, key=expected.get), 4)
    ]


def test_feature_importance(spark, folder, data_dir):
    rows = load_examples(folder)
    train = before(rows, MID_YEAR)
    test = rows[rows.date >= MID_YEAR]
    model = fit_reference_model(train)
    result = sorted(
        training.feature_importance(spark, folder).collect(), key=lambda r: r.place
    )
    assert [row.place for row in result] == list(range(1, 23))
    assert result == sorted(result, key=lambda row: -row.importance)
    if folder == data_dir:
        assert result[0].feature == "close_position_in_range"
    for row in result:
        ablated = model(test.assign(**{row.feature: train[row.feature].mean()}))
        assert row.log_loss == pytest.approx(
            log_loss(test.target, model(test)), abs=1e-6
        )
        assert row.log_loss_without == pytest.approx(
            log_loss(test.target, ablated), abs=1e-6
        )


def test_drift_classifier(spark, data_dir):
    rows = run_sql(common_sql.feature_matrix_sql(), data_dir).to_pandas()
    rows["target"] = (rows.date >= MID_YEAR).astype(int)
    result = drift.drift_classifier(spark, data_dir).first()
    assert result[:2] == (len(rows) - rows.target.sum(), rows.target.sum())
    assert result.auc == pytest.approx(
        auc(rows.target, fit_reference_model(rows)(rows)), abs=1e-5
    )
    assert result.drifted


def test_recalibration(spark, folder):
    scored = run_sql(common_sql.LABELED_PREDICTIONS, folder).to_pandas()
    result = evaluation.probability_recalibration(spark, folder).collect()
    assert len(result) == scored.model_id.nunique()
    for row in result:
        model_rows = scored[scored.model_id == row.model_id]
        probs = model_rows.probability.clip(1e-6, 1 - 1e-6)
        labels = model_rows.target.to_numpy()
        design = np.column_stack(
            [np.ones(len(model_rows)), np.log(probs / (1 - probs))]
        )
        weights = np.array([row.intercept, row.slope])
        calibrated = sigmoid(design @ weights)
        assert design.T @ (calibrated - labels) + weights == pytest.approx(
            [0, 0], abs=1e-4
        )
        assert row.scored == len(model_rows)
        assert row.log_loss_before == pytest.approx(log_loss(labels, probs))
        assert row.log_loss_after == pytest.approx(log_loss(labels, calibrated))


def test_gated_retraining(spark, folder, out):
    champion_filter = (
        "model_id = (SELECT max(model_id) FROM models WHERE stage = 'champion')"
    )
    gate_sql = f"SELECT * FROM ({governance_sql.RETRAINING_GATE}) WHERE decision LIKE 'retrain%'"
    predictions = run_sql(
        f"{common_sql.LABELED_PREDICTIONS} AND {champion_filter} ORDER BY date", folder
    ).to_pandas()
    rows, expected = load_examples(folder), []
    for symbol in run_sql(f"{gate_sql} AND {champion_filter}", folder)[
        "symbol"
    ].to_pylist():
        symbol_rows = rows[rows.symbol == symbol]
        recent = predictions[predictions.symbol == symbol].tail(60)
        train = before(symbol_rows, recent.date.min())
        holdout = recent[recent.date.isin(symbol_rows.date)]
        if len(train) >= 100 and train.target.nunique() == 2 and len(holdout):
            new_hits = count_per_symbol_model_hits(
                train, symbol_rows[symbol_rows.date.isin(holdout.date)]
            )
            expected.append(
                (symbol, len(train), len(holdout), holdout.hit.sum(), new_hits)
            )

    trials = governance.gated_retraining(spark, folder, out).collect()
    assert expected
    assert sorted(row[:5] for row in trials) == sorted(expected)
    assert all(
        row.accepted == (row.new_hits >= row.champion_hits + 3) for row in trials
    )
    saved = spark.read.parquet(f"{out}/accepted_models").collect()
    assert {model.symbol for model in saved} == {
        row.symbol for row in trials if row.accepted
    }
    assert all(m.features == FEATURES and m.trained_from < m.trained_to for m in saved)


def count_per_symbol_model_hits(train, test):
    mean = train[FEATURES].mean()
    std = train[FEATURES].std()

    def build_design_matrix(df):
        return np.column_stack(
            [np.ones(len(df)), ((df[FEATURES] - mean) / std).clip(-3, 3)]
        )

    penalties = [
        0.3,
        *(10 if name.startswith(("ma_", "volume_ma_")) else 0.5 for name in FEATURES),
    ]
    ridge = len(train) * np.array(penalties)
    weights = fit_by_gradient_descent(
        build_design_matrix(train), train.target.to_numpy(), ridge
    )
    return ((build_design_matrix(test) @ weights >= 0) == test.target).sum()
