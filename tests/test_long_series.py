"""Splitting a series into blocks must not change any result. Tiny blocks force many splits."""

import math
import random
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from barflow.columns import OHLCV
from barflow.operators import distributions, features, point_in_time, trades
from barflow.operators.deliveries import cleaning_diagnostics
from barflow.operators.evaluation import ranking_metrics
from barflow.operators.predictions import join_predictions_to_labels
from barflow.plans import bars_sql, evaluation_sql, features_sql
from barflow.sources.readers import load, load_all
from barflow.sources.schemas import LABELED_BARS, PREDICTIONS, PROVIDER_BARS, TRADES
from barflow.sources.workspace import create_small_df
from tests.compare import assert_same_rows, run_sql

pytestmark = pytest.mark.usefixtures("side_by_side")


@pytest.mark.parametrize(
    ("operator", "table", "statement", "task_rows"),
    [
        (trades.trade_features, TRADES, features_sql.TRADE_FEATURES, 50),
        (trades.trade_features, TRADES, features_sql.TRADE_FEATURES, 700),
        (trades.intraday_features, TRADES, features_sql.INTRADAY_FEATURES, 90),
        (cleaning_diagnostics, PROVIDER_BARS, bars_sql.CLEANING_DIAGNOSTICS, 100),
    ],
    ids=[
        "blocks shorter than the window",
        "only the busy series",
        "minutes",
        "arrivals",
    ],
)
def test_blockwise_result_matches_unsplit_series(
    spark, market_dir, operator, table, statement, task_rows
):
    result = operator(load(spark, market_dir, table), task_rows=task_rows)
    assert_same_rows(result, run_sql(statement, market_dir))


def test_all_features_are_exact_across_blocks(spark, market_dir):
    labeled = load(spark, market_dir, LABELED_BARS)
    blockwise = features.add_features_in_blocks(labeled, ["date"], task_rows=200)
    assert_same_rows(blockwise, features.add_features(labeled))


def test_auc_is_exact_across_blocks(spark, market_dir):
    scored = join_predictions_to_labels(
        *load_all(spark, market_dir, PREDICTIONS, LABELED_BARS)
    )
    assert_same_rows(
        ranking_metrics(scored, 200), run_sql(evaluation_sql.MODEL_AUC, market_dir)
    )


@pytest.fixture(scope="module")
def samples():
    """Return edge-case samples: all magnitudes, mostly ties, one bucket, constant and one row."""
    rng = random.Random(1)
    generators = [
        lambda: rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300),
        lambda: rng.choice([0.0, 0.5, 0.5, 0.5, rng.gauss(0, 1)]),
        lambda: 1000.5 + rng.random() / 1e6,
        lambda: 3.0,
    ]
    return [[(gen(), rng.random() < 0.3) for _ in range(333)] for gen in generators] + [
        [(1.0, True)]
    ]


def make_long_form(spark, samples):
    rows = [
        (feature, *point) for feature, sample in enumerate(samples) for point in sample
    ]
    return create_small_df(spark, rows, "feature int, value double, is_first boolean")


def test_quantiles_match_full_sort(spark, samples):
    expected = [
        (feature, k, sorted(sample)[math.ceil(k * len(sample) / 10) - 1][0])
        for feature, sample in enumerate(samples)
        for k in range(1, 10)
    ]
    quantiles = distributions.exact_quantiles(
        make_long_form(spark, samples), task_rows=100
    )
    assert sorted(quantiles.collect()) == expected


def test_ks_distance_matches_brute_force(spark, samples):
    def ks_distance(sample):
        def ecdf(group, threshold):
            values = [value for value, is_first in sample if is_first == group]
            return Fraction(sum(value <= threshold for value in values), len(values))

        return max(abs(ecdf(True, value) - ecdf(False, value)) for value, _ in sample)

    distances = distributions.compute_ks_distances(
        make_long_form(spark, samples), col("is_first"), 100
    ).collect()
    actual = {row.feature: Fraction(int(row.gap), int(row.scale)) for row in distances}
    assert actual == dict(enumerate(map(ks_distance, samples[:-1])))


def test_point_in_time_features_are_exact_across_blocks(spark, market_dir):
    deliveries = load(spark, market_dir, PROVIDER_BARS)
    result = point_in_time.point_in_time_features(deliveries, task_rows=400, days=5)
    assert_same_rows(result, run_sql(features_sql.POINT_IN_TIME_FEATURES, market_dir))


def test_block_size_is_bounded_for_symbol_fully_reloaded_daily(spark):
    deliveries = spark.range(200 * 200).selectExpr(
        "id AS seq",
        "'HOT' AS symbol",
        "date_from_unix_date(int(id % 200)) AS date",
        "date_from_unix_date(int(id DIV 200)) AS day",
        *(f"id AS {name}" for name in OHLCV),
    )
    versions = point_in_time.build_daily_versions(deliveries, col("day"))
    blocks = point_in_time.assign_run_blocks(versions, versions, task_rows=1000, days=4)
    assert blocks.groupBy("symbol", "block_start").count().agg(
        F.max("count")
    ).first() == (5 * 200,)
