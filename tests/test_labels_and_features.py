import pytest
from pyspark.sql.functions import col

from barflow import DEFAULT_SPEC, FeatureSpec
from barflow.operators import features
from barflow.operators.feature_audit import summarize_feature_rows, audit_warmup
from barflow.operators.labels import add_daily_return, label_bars
from barflow.sources.workspace import create_small_df
from tests.compare import assert_same_rows
from tests.frames import BARS_SCHEMA, make_bars, column, jan, zigzag_closes

SHORT_SPEC = FeatureSpec([1], [2], [2], [2])

# Covers a flat day, a zero range, a weekend and two zero-volume days. Results are hand-calculated.
SEVEN_BARS = [
    ("A", jan(2), 99.0, 102.0, 98.0, 100.0, 100),
    ("A", jan(3), 100.0, 112.0, 100.0, 110.0, 200),
    ("A", jan(4), 110.0, 110.0, 110.0, 110.0, 300),
    ("A", jan(5), 110.0, 110.0, 99.0, 99.0, 100),
    ("A", jan(8), 99.0, 132.0, 99.0, 132.0, 0),
    ("A", jan(9), 132.0, 140.0, 120.0, 132.0, 0),
    ("A", jan(10), 132.0, 170.0, 130.0, 165.0, 400),
]
EXPECTED_VALUES = {
    "daily_return": [None, 0.1, 0.0, -0.1, 0.333333, 0.0],
    "next_day_return": [0.1, 0.0, -0.1, 0.333333, 0.0, 0.25],
    "target": [1, 0, 0, 1, 0, 1],
    "return_lag_1": [None, None, 0.1, 0.0, -0.1, 0.333333],
    "ma_2": [None, 105.0, 110.0, 104.5, 115.5, 132.0],
    "price_to_ma_2": [None, 0.047619, 0.0, -0.052632, 0.142857, 0.0],
    "volatility_2": [None, None, 0.070711, 0.070711, 0.306413, 0.235702],
    "volume_ma_2": [None, 150.0, 250.0, 200.0, 50.0, 0.0],
    "volume_ratio_2": [None, 1.333333, 1.2, 0.5, 0.0, None],
    "high_low_spread": [0.04, 0.109091, 0.0, 0.111111, 0.25, 0.151515],
    "close_position_in_range": [0.5, 0.833333, 0.5, 0.0, 1.0, 0.6],
}


def test_labels_and_features_match_hand_calculation(spark):
    features_df = features.add_features(
        label_bars(create_small_df(spark, SEVEN_BARS, BARS_SCHEMA)), SHORT_SPEC
    )
    rows = sorted(features_df.collect())
    for name, expected in EXPECTED_VALUES.items():
        assert [row[name] for row in rows] == pytest.approx(expected, abs=1e-6), name
    assert column(features.drop_incomplete(features_df), "date") == [
        jan(4),
        jan(5),
        jan(8),
    ]


def test_increase_from_zero_has_positive_label_and_null_return(spark):
    rows = sorted(label_bars(make_bars(spark, [None, 10.0, 0.0, 5.0, 5.0])).collect())
    assert [row.daily_return for row in rows] == [None, None, -1.0, None]
    assert [row.next_day_return for row in rows] == [None, -1.0, None, 0.0]
    assert [row.target for row in rows] == [0, 0, 1, 0]


def test_null_close_propagates_only_to_windows_containing_it(spark):
    bars = make_bars(spark, [1.0, 3.0, None, 5.0, 7.0])
    assert column(features.add_moving_averages(bars, [2]), "ma_2") == [
        None,
        2,
        None,
        None,
        6,
    ]


def test_warmup_and_labeling_drop_21_rows_per_series(spark):
    bars = make_bars(spark, zigzag_closes(21), "A").union(
        make_bars(spark, zigzag_closes(22), "B")
    )
    summary = summarize_feature_rows(features.add_features(label_bars(bars)))
    counts = summary.select(
        "symbol", "rows_in", "rows_out", "warmup_dropped", "other_dropped"
    )
    assert sorted(counts.collect()) == [("A", 20, 0, 20, 0), ("B", 21, 1, 20, 0)]


def test_features_do_not_leak_from_future_bars_or_other_symbols(spark):
    def compute_features(bars):
        features_df = features.select_features(
            features.add_features(add_daily_return(bars))
        )
        return features_df.filter("symbol = 'A' AND date < '2024-02-13'")

    extended_bars = make_bars(spark, [*zigzag_closes(30), 0.0, None, 1e6])
    multi_symbol_bars = extended_bars.union(
        make_bars(spark, zigzag_closes(50)[::-1], "B")
    ).repartition(5)
    assert_same_rows(
        compute_features(multi_symbol_bars),
        compute_features(make_bars(spark, zigzag_closes(30))),
    )


def test_warmup_audit_passes_valid_features_and_detects_leakage(spark):
    features_df = features.add_features(label_bars(make_bars(spark, zigzag_closes(30))))
    audit = audit_warmup(features_df.withColumn("ma_10", col("close"))).collect()
    assert [row.feature for row in audit if not row.warmup_ok] == ["ma_10"]
    max_window_features = {row.feature for row in audit if row.null_through_max_window}
    assert max_window_features == {
        name for name in DEFAULT_SPEC.names if name.endswith("_20")
    }


@pytest.mark.parametrize("spec", [DEFAULT_SPEC, FeatureSpec(lags=[25])])
def test_latest_features_match_full_history_computation(spark, spec):
    bars = make_bars(spark, zigzag_closes(40))
    full_history_df = features.select_features(
        features.add_features(add_daily_return(bars), spec), spec
    )
    latest = features.latest_features(bars, spec).first()
    assert latest.ready
    assert latest[:-1] == max(full_history_df.collect())
