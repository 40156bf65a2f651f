"""Sketch and bootstrap estimates stay within their error bounds of a brute-force result."""

import numpy as np
import pytest

from barflow import DEFAULT_SPEC
from barflow.plans import common_sql, drift, evaluation, quality
from tests.compare import assert_same_rows, run_sql


def assert_near_rank(estimate, values, quantile, tolerance):
    min_rank = np.sum(values < estimate - 1e-9) + 1
    max_rank = np.sum(values <= estimate + 1e-9)
    rank_tolerance = tolerance * len(values) + 1
    assert min_rank <= max_rank
    assert (
        min_rank - rank_tolerance <= quantile * len(values) <= max_rank + rank_tolerance
    )


@pytest.fixture(params=["data_dir", "market_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_return_quantiles(spark, folder):
    query = "SELECT strftime(date, '%Y-%m') AS month, daily_return FROM labeled_bars"
    returns = run_sql(f"{query} WHERE isfinite(daily_return)", folder).to_pandas()
    returns_by_period = dict(list(returns.groupby("month"))) | {"all": returns}
    rows = quality.return_quantiles_approx(spark, folder).collect()
    assert sorted(row.period for row in rows) == sorted(returns_by_period)
    for period, count, *estimates in rows:
        assert count == len(returns_by_period[period])
        for estimate, quantile in zip(
            estimates, (0.01, 0.05, 0.5, 0.95, 0.99), strict=True
        ):
            assert_near_rank(
                estimate, returns_by_period[period].daily_return, quantile, 0.001
            )


def test_feature_deciles(spark, folder):
    matrix = run_sql(common_sql.feature_matrix_sql(), folder).to_pandas()
    rows = drift.feature_baseline_approx(spark, folder).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 9 * len(DEFAULT_SPEC.names)
    for row in rows:
        assert row.row_count == len(matrix)
        assert_near_rank(row.edge, matrix[row.feature], row.decile / 10, 0.001)


def test_feed_health(spark, folder):
    trades = run_sql(
        "SELECT * FROM trades WHERE traded_at IS NOT NULL", folder
    ).to_pandas()
    trades_by_date = dict(list(trades.groupby(trades.traded_at.dt.date)))
    rows = quality.feed_health_approx(spark, folder).collect()
    assert sorted(row.date for row in rows) == sorted(trades_by_date)
    for row in rows:
        day_trades = trades_by_date[row.date]
        assert row.row_count == len(day_trades)
        assert row.distinct_trades == pytest.approx(
            day_trades.trade_id.nunique(), rel=0.05, abs=2
        )
        assert row.distinct_symbols == pytest.approx(
            day_trades.symbol.nunique(), rel=0.05, abs=2
        )
        delays = (day_trades.reported_at - day_trades.traded_at).dt.total_seconds()
        assert_near_rank(row.delay_p50, delays, 0.5, 0.002)
        assert_near_rank(row.delay_p99, delays, 0.99, 0.002)


def test_bootstrap_interval(spark, folder):
    scored = run_sql(common_sql.LABELED_PREDICTIONS, folder).to_pandas()
    intervals = evaluation.accuracy_interval(spark, folder).toArrow()
    assert intervals.num_rows == scored.model_id.nunique()
    for row in intervals.to_pandas().itertuples():
        model_predictions = scored[scored.model_id == row.model_id]
        hits, counts = (
            model_predictions.groupby("date").hit.agg(["sum", "count"]).to_numpy().T
        )
        sample_indices = np.random.default_rng(0).integers(
            len(hits), size=(30_000, len(hits))
        )
        accuracies = hits[sample_indices].sum(axis=1) / counts[sample_indices].sum(
            axis=1
        )
        bounds = np.quantile(
            accuracies, [0.01, 0.045, 0.955, 0.99], method="inverted_cdf"
        )
        assert (row.scored, row.days) == (len(model_predictions), len(hits))
        assert row.accuracy == pytest.approx(model_predictions.hit.mean())
        assert bounds[0] <= row.accuracy_low <= bounds[1]
        assert bounds[2] <= row.accuracy_high <= bounds[3]
    assert_same_rows(evaluation.accuracy_interval(spark, folder), intervals)
