"""Tests that jobs impose no limit on the number of models."""

import pytest

from barflow.plans import evaluation, evaluation_sql, governance, governance_sql
from tests.compare import assert_same_rows, run_sql
from tests.market import write_market

pytestmark = pytest.mark.usefixtures("side_by_side")


@pytest.fixture(scope="module")
def crowded(market, tmp_path_factory):
    """Write the market data plus 1,001 challengers and 1,001 retired models, one prediction each."""
    bar = next(row for row in market["labeled_bars"] if row["target"] == 1)
    template = market["predictions"][0] | bar | {"probability": 0.7}
    ids = range(100, 2102)
    stages = ("challenger", "retired")
    models = [
        market["models"][2] | {"model_id": n, "stage": stages[n % 2]} for n in ids
    ]
    predictions = [template | {"model_id": n, "prediction_id": -n} for n in ids]
    overrides = {
        "models": market["models"] + models,
        "predictions": market["predictions"] + predictions,
    }
    return write_market(market | overrides, tmp_path_factory.mktemp("crowded"))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (governance.champion_challenger, governance_sql.CHAMPION_CHALLENGER),
        (governance.model_promotion, governance_sql.MODEL_PROMOTION),
        (evaluation.daily_scoring, evaluation_sql.DAILY_SCORING),
    ],
    ids=["contest", "promotion", "scoring"],
)
def test_results_are_not_truncated(spark, crowded, query, statement):
    assert_same_rows(query(spark, crowded), run_sql(statement, crowded))


def test_every_model_is_recalibrated(spark, crowded):
    assert evaluation.probability_recalibration(spark, crowded).count() == 2006
