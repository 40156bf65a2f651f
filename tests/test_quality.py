import datetime as dt

import pytest
from pyspark.sql.functions import col, expr

from barflow.functions import checks
from barflow.operators import quality
from barflow.operators.feature_audit import (
    add_row_index,
    summarize_leakage,
    audit_warmup,
)
from barflow.operators.features import add_features
from barflow.operators.labels import label_bars
from barflow.operators.schema_census import build_schema_report
from barflow.sources.census import FileInventory
from barflow.sources.workspace import create_small_df
from tests.frames import (
    BARS_SCHEMA,
    make_bars,
    column,
    make_deliveries,
    jan,
    zigzag_closes,
)


def run_quality_checks(bars, *selected_checks):
    return quality.run_checks(bars, *selected_checks).first()


def test_summary_stats_nulls_and_negatives(spark):
    bars = make_bars(spark, [1.0, None, -2.0, 0.0, 3.0])
    selected_checks = (
        checks.summary_stats(),
        checks.null_counts(["close"]),
        checks.negative_values(),
    )
    result = run_quality_checks(
        bars, *selected_checks, checks.price_ranges(), checks.volume_stats()
    )
    assert (result.row_count, result.first_date, result.span_days) == (5, jan(2), 6)
    assert (result.missing_close, result.negative_close, result.negative_volume) == (
        1,
        1,
        0,
    )
    assert (result.close_min, result.close_max, result.volume_mean) == (-2, 3, 102)


def test_ohlc_integrity_flags_inverted_high_and_low_and_ignores_nulls(spark):
    rows = [
        ("A", jan(2), 10.0, 9.0, 11.0, 10.0, 1),
        ("A", jan(3), None, 9.0, None, None, 1),
    ]
    result = run_quality_checks(
        create_small_df(spark, rows, BARS_SCHEMA), checks.ohlc_integrity()
    )
    assert (result.high_violations, result.low_violations) == (1, 1)


@pytest.mark.parametrize(
    ("ups", "balanced"), [(0, False), (3, False), (4, True), (6, True)]
)
def test_class_balance_has_inclusive_bounds_and_handles_missing_class(
    spark, ups, balanced
):
    bars = add_row_index(make_bars(spark, zigzag_closes(10)))
    labeled = bars.withColumn("target", (col("row_index") < ups).cast("int"))
    result = run_quality_checks(
        labeled, checks.class_distribution(), checks.class_balance()
    )
    assert (result.up_days, result.down_days, result.balanced) == (
        ups,
        10 - ups,
        balanced,
    )


def test_spot_check_finds_fewer_misaligned_labels_than_full_check(spark):
    labeled = add_row_index(label_bars(make_bars(spark, zigzag_closes(451))))
    error = col("row_index").isin(100, 101).cast("double")
    corrupted = labeled.withColumn("next_day_return", col("next_day_return") + error)
    assert run_quality_checks(corrupted, checks.label_alignment()).misaligned == 2
    assert (
        run_quality_checks(
            corrupted, checks.label_alignment(checks.SPOT_CHECK_ROWS)
        ).misaligned
        == 1
    )
    assert run_quality_checks(
        labeled, checks.label_alignment(), checks.label_completeness()
    )[1:] == (0, 0)


@pytest.mark.parametrize(("age", "fresh"), [(-1, True), (7, True), (8, False)])
def test_freshness(spark, age, fresh):
    result = run_quality_checks(
        make_bars(spark, [1.0]), checks.freshness(jan(2) + dt.timedelta(age))
    )
    assert (result.age_days, result.fresh) == (age, fresh)


@pytest.mark.parametrize(("days", "ordered"), [([2, 3, 3], True), ([2, 4, 3], False)])
def test_date_order_uses_arrival_order_and_allows_ties(spark, days, ordered):
    rows = make_deliveries(spark, [("A", jan(day), 1.0, 1) for day in days])
    assert run_quality_checks(rows, checks.date_order()).dates_ordered is ordered


def test_date_order_is_skipped_without_sequence_column(spark):
    report = quality.validation_report(
        label_bars(make_bars(spark, zigzag_closes(3))), jan(9)
    ).first()
    assert report.dates_ordered is None
    assert report.return_std is None


def test_first_and_last_bars_sorting_and_schema_report(spark, out):
    bars = make_bars(spark, zigzag_closes(5)).repartition(3)
    assert column(quality.first_bars(bars, 2), "date", "place") == [jan(2), jan(3)]
    assert column(quality.last_bars(bars, 2), "date", "place") == [jan(8), jan(5)]
    assert [row.close for row in quality.sort_bars(bars).collect()] == zigzag_closes(5)
    bars.write.parquet(out)
    report = build_schema_report(FileInventory(spark, out))
    assert sorted(row[:2] for row in report.collect()) == sorted(bars.dtypes)


def test_spot_check_reports_checked_row_count(spark):
    spot_check = checks.label_alignment(checks.SPOT_CHECK_ROWS)
    results = [
        run_quality_checks(
            label_bars(make_bars(spark, zigzag_closes(count))), spot_check
        )
        for count in (2, 120)
    ]
    assert [(row.checked_rows, row.misaligned) for row in results] == [(0, 0), (2, 0)]


def test_calendar_gaps_do_not_count_isolated_saturday_as_trading_day(spark):
    days_by_symbol = {
        "A": (4, 5, 8, 9),
        "B": (4, 5, 6, 9),
        "C": (4, 8, 9),
        "ENDED": (2, 3),
    }
    rows = [
        (symbol, jan(day)) for symbol, days in days_by_symbol.items() for day in days
    ]
    gaps = quality.find_calendar_gaps(
        create_small_df(spark, rows, "symbol string, date date")
    )
    assert sorted(gaps.collect()) == [
        ("B", jan(9), jan(6), 1),
        ("C", jan(8), jan(4), 1),
    ]


def test_leakage_summary_reports_feature_populated_during_warmup(spark):
    bars = make_bars(spark, zigzag_closes(30)).union(
        make_bars(spark, zigzag_closes(30), "B")
    )
    features_df = add_features(label_bars(bars))
    leaky_df = features_df.withColumn("ma_5", expr("if(symbol = 'B', close, ma_5)"))
    summary = summarize_leakage(audit_warmup(leaky_df))
    assert sorted(summary.collect()) == [("A", True, ""), ("B", False, "ma_5")]
