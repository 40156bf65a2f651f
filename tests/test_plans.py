"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest

from barflow.operators.cleaning import clean_bars
from barflow.operators.features import feature_matrix
from barflow.operators.labels import label_bars
from barflow.plans.catalog import named_queries
from barflow.sources.readers import load
from barflow.sources.schemas import PROVIDER_BARS
from tests.frames import get_physical_plan


@pytest.fixture
def at_scale(spark):
    """Yield the session with automatic broadcast joins disabled, to simulate large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_deliveries_are_deduplicated_before_shuffle_and_windows_share_one_sort(
    spark, data_dir
):
    plan = get_physical_plan(
        feature_matrix(label_bars(clean_bars(load(spark, data_dir, PROVIDER_BARS))))
    )
    assert (plan.count("Exchange "), plan.count("Sort ")) == (2, 1)
    assert "partial_max_by" in plan[plan.rindex("Exchange ") :]
    assert "SortAggregate" not in plan


def test_champion_challenger_scans_predictions_and_labels_once(at_scale, data_dir):
    plan = get_physical_plan(named_queries()["champion_challenger"](at_scale, data_dir))
    assert [
        plan.count(f"ReadSchema: struct<{key}") for key in ("prediction_id", "seq")
    ] == [1, 1]
    assert plan.count("Exchange hashpartitioning") == 4


def test_all_features_share_one_window_operator(spark, data_dir):
    assert (
        get_physical_plan(named_queries()["model_inputs"](spark, data_dir)).count(
            "Window "
        )
        == 1
    )


def test_filters_and_projections_are_pushed_down(spark, data_dir):
    lags = named_queries()["lagged_returns"](spark, data_dir).filter("symbol = 'A'")
    scan = get_physical_plan(lags).splitlines()[-1]
    assert "EqualTo(symbol,A)" in scan
    assert scan.endswith(
        "struct<seq:bigint,symbol:string,date:date,daily_return:double>"
    )


def test_approx_quantiles_prune_unused_columns(spark, data_dir):
    plan = get_physical_plan(
        named_queries()["return_quantiles_approx"](spark, data_dir)
    )
    assert plan.strip().endswith("struct<date:date,daily_return:double>")


@pytest.mark.parametrize("name", ["series_preview", "weakest_symbols"])
def test_top_n_limit_is_applied_before_shuffle(spark, data_dir, name):
    assert re.search(
        "WindowGroupLimit .*Partial",
        get_physical_plan(named_queries()[name](spark, data_dir)),
    )


@pytest.mark.parametrize(
    "name", ["rolling_evaluation", "threshold_sweep", "weakest_symbols"]
)
def test_predictions_are_deduplicated_per_model_and_bar_before_shuffle(
    spark, data_dir, name
):
    plan = get_physical_plan(named_queries()[name](spark, data_dir))
    assert re.search(
        r"keys=\[model_id#\d+L, symbol#\d+, date#\d+\], functions=\[partial_min", plan
    )
    assert "collect_" not in plan
