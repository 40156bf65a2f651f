"""Tests for the model lifecycle: point-in-time predictions, promotion and crash recovery."""

import datetime as dt
import random
from concurrent.futures import ThreadPoolExecutor

import pytest

from barflow import FeatureSpec
from barflow.jobs.lifecycle import Lifecycle, LifecyclePolicy
from barflow.plans import evaluation_sql
from barflow.plans.governance import model_lifecycle_run
from barflow.sources.schemas import MODELS, PROVIDER_BARS
from barflow.sources.workspace import create_small_df
from tests.compare import assert_same_rows, run_sql
from tests.market import after_close, weekdays

pytestmark = pytest.mark.usefixtures("side_by_side")

SPEC = FeatureSpec([1], [], [], [], range_features=False)
DAY = dt.timedelta(1)
# The first day of a review period.
START = dt.date(2024, 2, 5)


def make_reversing_series(spark, days, symbols=10):
    """Build synthetic bars whose price reverses daily, so each move repeats the one before last."""
    rng = random.Random(0)
    bars = [
        (
            f"S{symbol}",
            after_close(day),
            100.0 + (index + symbol) % 2 * 5 + rng.random(),
        )
        for index, day in enumerate(days)
        for symbol in range(symbols)
    ]
    rows = [
        (n, s, ts, *[close] * 4, 1, close, ts) for n, (s, ts, close) in enumerate(bars)
    ]
    return create_small_df(spark, rows, PROVIDER_BARS.schema)


def make_registry(spark, *models):
    registered_at = after_close(START - 100 * DAY)
    rows = [
        (n, None, stage, registered_at, 0.0, [(f, -9.0)])
        for n, (stage, f) in enumerate(models, 1)
    ]
    return create_small_df(spark, rows, MODELS.schema)


def get_model_stages(lifecycle):
    return [model.stage for model in sorted(lifecycle.registry.read().collect())]


def test_underperforming_champion_is_replaced_despite_crashes(spark, out, crashes):
    models = make_registry(
        spark, ("champion", "return_lag_1"), ("challenger", "return_lag_1")
    )
    run_args = (
        START,
        START + 56 * DAY,
        make_reversing_series(spark, weekdays(START - 28 * DAY, 70)),
        None,
        models,
    )
    lifecycle = Lifecycle(spark, out, SPEC)
    # Crash once after the registry is seeded and again after the first review.
    for _ in range(2):
        crashes.add(lifecycle.registry.path)
        with pytest.raises(OSError):
            lifecycle.run(*run_args)
    log = sorted(lifecycle.run(*run_args).collect())

    assert [day[1:4] for day in log[:2]] == [(20, 0, 20), (20, 20, 20)]
    first, second = (day for day in log if day.reviewed)
    assert (first.settled, first.pending, first.champion_accuracy) == (380, 20, 0)
    assert (first.retrain_reason, first.retrained_id, first.promoted_id) == (
        "accuracy",
        3,
        None,
    )
    assert (second.settled, second.retrained_id, second.promoted_id) == (780, None, 3)
    assert get_model_stages(lifecycle) == ["retired", "retired", "champion"]
    assert lifecycle.promotions.read().collect() == [(3, 1, 190, 190)]

    outcomes = lifecycle.outcomes.read().collect()
    assert len({row[:3] for row in outcomes}) == len(outcomes) == 800
    assert all(row.settled_on > row.date for row in outcomes if row.target is not None)
    assert sorted(lifecycle.run(*run_args).collect()) == log


def test_interrupted_step_resumes_and_leaves_one_valid_champion(spark, out, crashes):
    models = make_registry(spark, ("champion", "return_lag_1"), ("champion", "unknown"))
    inputs = make_reversing_series(spark, weekdays(START, 30)), ["S1", "S2"], models
    lifecycle = Lifecycle(spark, out, SPEC)
    crashes.add(lifecycle.bars.table.path)
    with pytest.raises(OSError):
        lifecycle.run(START, START + 28 * DAY, *inputs)

    review = max(lifecycle.run(START, START, *inputs).collect())
    assert (review.settled, review.retrain_reason, review.promoted_id) == (
        0,
        "no_champion",
        3,
    )
    assert get_model_stages(lifecycle) == ["retired", "retired", "champion"]
    assert lifecycle.promotions.read().first()[:2] == (3, 2)


def test_pending_prediction_settles_after_multi_year_gap(spark, out):
    resume_date = START + 800 * DAY
    deliveries = make_reversing_series(
        spark, [*weekdays(START, 3), resume_date], symbols=1
    )
    lifecycle = Lifecycle(spark, out, SPEC, LifecyclePolicy(review_days=100_000))
    models = make_registry(spark, ("champion", "return_lag_1"))
    for end in (resume_date, resume_date + DAY):
        log = lifecycle.run(START, end, deliveries, None, models)
    assert [day[1:4] for day in sorted(log.collect())[-2:]] == [(0, 0, 1), (1, 1, 1)]
    oldest = min(lifecycle.outcomes.read().collect())
    assert (oldest.date, oldest.settled_on, oldest.target) == (
        START + 2 * DAY,
        resume_date,
        1,
    )


def test_resumed_run_matches_uninterrupted_run_on_real_data(
    spark, data_dir, tmp_path, crashes
):
    start = dt.date(2024, 11, 11)
    folders = [str(tmp_path / name) for name in ("whole", "stopped")]
    crashes.add(f"{folders[1]}/outcomes")
    with ThreadPoolExecutor() as pool:
        baseline_future = pool.submit(
            model_lifecycle_run, spark, data_dir, folders[0], start
        )
        with pytest.raises(OSError):
            model_lifecycle_run(spark, data_dir, folders[1], start, start + 9 * DAY)
        assert_same_rows(
            model_lifecycle_run(spark, data_dir, folders[1], start),
            baseline_future.result(),
        )

    baseline, resumed = (Lifecycle(spark, folder) for folder in folders)
    assert (
        get_model_stages(baseline) == get_model_stages(resumed)
        and get_model_stages(baseline).count("champion") == 1
    )
    outcomes = baseline.outcomes.read()
    assert_same_rows(outcomes, resumed.outcomes.read())
    assert any(day.retrained_id for day in baseline_future.result().collect())
    last_day = max(baseline_future.result().collect())
    assert last_day.pending == outcomes.filter("target IS NULL").count() > 0

    # Until the first review, the champion's outcomes match the point-in-time SQL replay.
    champion_id = min(baseline_future.result().collect()).champion_id
    pre_review_filter = (
        f"model_id = {champion_id} AND date BETWEEN '{start}' AND '2024-12-08'"
    )
    replay_sql = (
        f"SELECT * FROM ({evaluation_sql.PREDICTION_REPLAY}) WHERE {pre_review_filter}"
    )
    assert_same_rows(outcomes.filter(pre_review_filter), run_sql(replay_sql, data_dir))


def test_review_ignores_models_registered_later(spark, tmp_path):
    models = make_registry(spark, ("champion", "return_lag_1"))
    late_model = (
        0,
        None,
        "challenger",
        after_close(START + 40 * DAY),
        0.0,
        [("return_lag_1", 1.0)],
    )
    run_args = (
        START,
        START + 28 * DAY,
        make_reversing_series(spark, weekdays(START - 28 * DAY, 45)),
        None,
    )
    registries = models, models.union(
        create_small_df(spark, [late_model], MODELS.schema)
    )
    baseline_log, late_model_log = (
        sorted(
            Lifecycle(spark, str(tmp_path / str(n)), SPEC)
            .run(*run_args, registry)
            .collect()
        )
        for n, registry in enumerate(registries)
    )
    assert (
        late_model_log == baseline_log
        and late_model_log[-1].retrain_reason == "accuracy"
    )
