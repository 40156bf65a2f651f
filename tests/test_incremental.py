"""Incremental batches read only the affected data and produce the same result as a full rebuild."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from barflow import DEFAULT_SPEC
from barflow.jobs.ingest import MergedBars
from barflow.operators.calendars import (
    CALENDAR_SCHEMA,
    lookback_start_date,
    extend_calendars,
)
from barflow.plans import streams, streams_sql
from barflow.sources import lookup
from barflow.sources.schemas import PROVIDER_BARS
from barflow.sources.workspace import create_small_df
from tests.compare import assert_same_rows, run_sql
from tests.frames import make_deliveries, jan, zigzag_closes
from tests.market import after_close, weekdays, write_rows

DAYS = weekdays(dt.date(2023, 1, 2), 330)


def measure_rows_read(spark, action, metric="inputRecords"):
    """Run ``action`` and sum a stage ``metric`` (input rows by default) across its Spark jobs."""
    sc = spark.sparkContext
    job_group = str(id(action))
    sc.setJobGroup(job_group, "measured")
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        getattr(status_store.lastStageAttempt(stage_id), metric)()
        for stage_id in stage_ids
    )


def test_rows_read_for_new_day_do_not_grow_with_history(spark, tmp_path):
    def make_batch(days):
        return make_deliveries(
            spark, [(f"S{n}", day, 1.0, 1) for day in days for n in range(120)]
        )

    def prepare_merge(history_days):
        bars = MergedBars(spark, str(tmp_path / str(history_days)))
        bars.merge(make_batch(DAYS[-history_days:-1]))

        def merge_new_day():
            version = bars.merge(make_batch(DAYS[-1:]))
            assert (
                bars.changed_series(version, DEFAULT_SPEC.warmup, 1).count() == 120 * 22
            )

        return merge_new_day

    merge_short = prepare_merge(160)
    merge_long = prepare_merge(320)
    assert (
        0
        < measure_rows_read(spark, merge_long)
        <= 1.05 * measure_rows_read(spark, merge_short)
        < 120 * 160
    )


@pytest.mark.parametrize("kept", [1, 1000])
def test_late_corrections_do_not_shuffle_history_of_other_symbols(
    spark, out, monkeypatch, kept
):
    monkeypatch.setattr(lookup, "MAX_LISTED_SYMBOLS", 1)
    monkeypatch.setattr(lookup, "MAX_KEPT_SYMBOLS", kept)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    bars = MergedBars(session, out)
    rows = [(f"S{n}", day, 1.0, 1) for day in DAYS[:302] for n in range(100)]
    deliveries = make_deliveries(
        session, rows + [(f"S{n}", DAYS[0], 2.0, 1) for n in range(2)]
    )
    bars.merge(deliveries.filter("seq < 30000"))
    bars.merge(deliveries.filter("seq BETWEEN 30000 AND 30099"))

    batch = deliveries.filter("seq >= 30100")
    shuffled_rows = measure_rows_read(
        session, lambda: bars.merge(batch), "shuffleWriteRecords"
    )
    assert 0 < shuffled_rows < 6000
    assert bars.table.read().agg(count("*"), F.sum("close")).first() == (30_200, 30_202)


def test_shared_and_separate_lookups_flag_same_stale_bars(spark, tmp_path):
    history = [(symbol, day, 1.0, 1) for day in DAYS[:60] for symbol in "AB"]
    # An old bar for B is redelivered unchanged, which extends the shared lookup further back.
    updates = [("A", DAYS[30], 2.0, 1), ("B", DAYS[5], 1.0, 1), ("B", DAYS[60], 3.0, 1)]
    deliveries = make_deliveries(spark, history + updates).orderBy("seq")
    shared, separate = (
        MergedBars(spark, str(tmp_path / name)) for name in ("together", "apart")
    )
    for bars in (shared, separate):
        bars.merge(deliveries.limit(len(history)))
    batch = deliveries.offset(len(history))

    actual = shared.take_in(batch, 1, lookback=3, lookahead=1).filter("stale").collect()
    expected = separate.changed_series(
        separate.merge(batch), lookback=3, lookahead=1
    ).filter("stale")
    assert sorted(actual) == sorted(expected.collect())
    assert sorted(row.date for row in actual) == [*DAYS[29:34], *DAYS[59:61]]


@pytest.mark.parametrize(("listed", "kept"), [(1, 1), (1, 100), (100, 100)])
def test_late_corrections_and_long_gaps_match_full_rebuild(
    spark, tmp_path, out, monkeypatch, listed, kept
):
    monkeypatch.setattr(lookup, "MAX_LISTED_SYMBOLS", listed)
    monkeypatch.setattr(lookup, "MAX_KEPT_SYMBOLS", kept)
    history = [
        (s, day, close)
        for s in "AB"
        for day, close in zip(DAYS[:-1], zigzag_closes(330))
    ]
    # B has null prices for months, and C has no bars for a year.
    history = [
        (s, d, None if s == "B" and d > DAYS[40] else close) for s, d, close in history
    ]
    history += [("C", day, close) for day, close in zip(DAYS, zigzag_closes(30))]
    updates = [
        ("A", DAYS[60], 55.0),
        ("B", DAYS[100], 66.0),
        *((s, DAYS[-1], None) for s in "ABCD"),
    ]
    landing_dir = str(tmp_path / "landing")
    for batch_id, bars in enumerate((history, updates)):
        rows = [
            {
                "seq": batch_id * 1000 + n,
                "symbol": symbol,
                "date": after_close(day),
                "close": close,
            }
            | {"high": 200.0, "low": 1.0, "volume": n + 1}
            for n, (symbol, day, close) in enumerate(bars)
        ]
        write_rows(
            rows, PROVIDER_BARS, f"{PROVIDER_BARS.path(landing_dir)}/{batch_id}.parquet"
        )
        features = streams.stream_features(spark, landing_dir, out)
    assert_same_rows(features, run_sql(streams_sql.STREAM_FEATURES, landing_dir))


def test_lookback_start_date_counts_bars_across_gaps(spark):
    days = [dt.date(1969, 12, 31), dt.date(2001, 5, 5), *weekdays(jan(1), 70)]
    calendars = create_small_df(spark, [], CALENDAR_SCHEMA)
    for batch_days in (days[::2], days[1::2], days[:5]):
        bars = create_small_df(
            spark, [("A", day) for day in batch_days], "symbol string, date date"
        )
        calendars = extend_calendars(calendars, bars)
    lookbacks = (0, 1, 69, 70, 71, 500)
    start_dates = calendars.select(
        *(lookback_start_date(lit(days[-1]), n) for n in lookbacks)
    ).first()
    assert list(start_dates) == [days[max(71 - n, 0)] for n in lookbacks]
