"""Long-window statistics, merged from two running aggregates, must match sliding window frames."""

import random

import pytest
from pyspark.sql.functions import count

from barflow import FeatureSpec
from barflow.functions.rolling import date_window, rolling_mean, rolling_std
from barflow.operators.features import add_features, add_features_in_blocks
from barflow.operators.labels import add_daily_return
from barflow.operators.long_windows import Rolling, add_rolling_statistics
from barflow.spec import LONG_HORIZON_SPEC
from tests.compare import assert_same_rows
from tests.frames import make_bars, get_physical_plan, zigzag_closes

pytestmark = pytest.mark.usefixtures("side_by_side")


def make_edge_case_series(spark):
    """Build bars with nulls, an outlier, a constant stretch and a very short series.

    The outlier is large enough to destroy the precision of a running total.
    """
    rng = random.Random(3)
    closes = [1e4 + rng.random() for _ in range(400)]
    closes[40], closes[139], closes[140], closes[230] = 1e15, None, None, None
    closes[300:390] = [0.1] * 90
    return make_bars(spark, closes).union(make_bars(spark, closes[:6], "SHORT"))


@pytest.mark.parametrize("length", [2, 7, 70, 400, 2**31 - 1])
def test_merged_moments_match_sliding_frames(spark, length):
    bars = make_edge_case_series(spark)
    window = date_window(bars)
    stats = {
        "mean": Rolling("close", length),
        "spread": Rolling("close", length, spread=True),
    }
    sliding = {"mean": rolling_mean("close", length, window)}
    sliding["spread"] = rolling_std("close", length, window)
    assert_same_rows(
        add_rolling_statistics(bars, stats, window, ["symbol"]),
        bars.withColumns(sliding),
    )


def test_long_windows_avoid_sliding_frames_and_extra_shuffles(spark):
    spec = FeatureSpec([], [1000], [1000], [500], range_features=False)
    plan = get_physical_plan(
        add_features(
            add_daily_return(make_edge_case_series(spark).repartition(2)), spec
        )
    )
    assert (
        "RowFrame, -999, currentrow" not in plan
        and "RowFrame, -499, currentrow" not in plan
    )
    assert plan.count("Exchange hashpartitioning") == 1


def test_long_windows_span_block_boundaries(spark):
    bars = add_daily_return(make_bars(spark, zigzag_closes(600)))
    blockwise = add_features_in_blocks(bars, ["date"], LONG_HORIZON_SPEC, task_rows=300)
    assert_same_rows(blockwise, add_features(bars, LONG_HORIZON_SPEC))
    assert blockwise.agg(count("volatility_252")).first()[0] == 600 - 252
