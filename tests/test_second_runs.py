"""Tests that stateful queries return correct results when rerun in the same output folder."""

import datetime as dt

import pytest

from barflow.jobs.governance import promotions_table, registry_table
from barflow.plans import evaluation, evaluation_sql, governance, governance_sql
from barflow.sources.keyed_table import KeyedTable
from tests.compare import assert_same_rows, run_sql
from tests.market import write_market

pytestmark = pytest.mark.usefixtures("side_by_side")

EARLIER_DATE = dt.date(2024, 6, 5)


@pytest.mark.parametrize(
    "name", ["daily_scoring", "prediction_replay", "serving_snapshot"]
)
def test_rerun_on_later_date_matches_fresh_run(spark, market_dir, out, name):
    query = getattr(evaluation, name)
    assert query(spark, market_dir, out, EARLIER_DATE).count() > 0
    expected = run_sql(getattr(evaluation_sql, name.upper()), market_dir)
    assert_same_rows(query(spark, market_dir, out), expected)


def test_incomplete_snapshot_falls_back_to_previous_version(
    spark, market_dir, tmp_path, out
):
    previous = evaluation.serving_snapshot(spark, market_dir, out, EARLIER_DATE)
    evaluation.serving_snapshot(spark, market_dir, out)
    max(tmp_path.rglob("_SUCCESS")).unlink()
    table = KeyedTable(spark, f"{out}/serving_snapshot", previous.schema, ["symbol"])
    assert_same_rows(table.read(), previous)


def test_rerun_does_not_revert_promotion(spark, market, market_dir, tmp_path, out):
    governance.model_promotion(spark, market_dir, out)
    models_only_dir = write_market({"models": market["models"]}, tmp_path / "later")
    for folder in (models_only_dir, market_dir):
        stages = governance.model_promotion(spark, folder, out)
        assert_same_rows(stages, run_sql(governance_sql.MODEL_PROMOTION, folder))
        stored_stages = dict(
            registry_table(spark, out).read().select("model_id", "stage").collect()
        )
        assert (stored_stages[2], stored_stages[3]) == ("retired", "champion")
    assert promotions_table(spark, out).read().count() == 1
