import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barflow.operators import conform
from barflow.operators.cleaning import clean_bars, dedupe_dates, forward_fill
from barflow.operators.deliveries import cleaning_diagnostics
from barflow.sources.workspace import create_small_df
from tests.compare import assert_same_rows
from tests.frames import make_deliveries, jan


@pytest.fixture
def dirty(spark):
    return make_deliveries(
        spark,
        [
            ("A", jan(3), 11.0, 300),
            ("A", jan(2), 10.0, None),
            ("A", jan(3), None, 350),
            ("A", jan(5), 12.0, None),
            ("A", jan(8), -1.0, 0),
            ("A", None, 77.0, 7),
            ("B", jan(2), None, 10),
            ("B", jan(3), 50.0, 20),
        ],
    )


def test_forward_fills_within_each_series_before_deduplicating(dirty):
    assert sorted(
        clean_bars(dirty).select("symbol", "date", "close", "volume").collect()
    ) == [
        ("A", jan(2), 10.0, None),
        ("A", jan(3), 11.0, 350),
        ("A", jan(5), 12.0, 350),
        ("A", jan(8), -1.0, 0),
        ("B", jan(2), None, 10),
        ("B", jan(3), 50.0, 20),
    ]


def test_dedupe_dates_keeps_latest_record_including_nulls(dirty):
    deduped_rows = (
        dedupe_dates(dirty).filter("symbol = 'A' AND date = '2024-01-03'").collect()
    )
    assert [(row.close, row.volume) for row in deduped_rows] == [(None, 350)]


def test_clean_bars_is_idempotent(dirty):
    assert_same_rows(clean_bars(clean_bars(dirty)), clean_bars(dirty))


def test_clean_bars_supports_custom_series_keys(dirty):
    renamed = dirty.withColumnRenamed("symbol", "isin")
    expected = clean_bars(dirty).withColumnRenamed("symbol", "isin")
    assert_same_rows(clean_bars(renamed, keys=["isin"]), expected)


def test_diagnostics_count_data_quality_issues(dirty):
    stats = cleaning_diagnostics(dirty).filter("symbol = 'A'").first()
    assert (stats.input_rows, stats.missing_date, stats.clean_rows) == (6, 1, 4)
    assert (stats.missing_close, stats.missing_volume) == (1, 2)
    assert (stats.duplicate_rows, stats.order_breaks, stats.negative_close) == (2, 1, 1)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    rows=st.lists(
        st.tuples(
            st.sampled_from("AB"),
            st.integers(1, 5).map(jan),
            st.none() | st.floats(-5, 5),
            st.none() | st.integers(-1, 9),
        ),
        min_size=6,
        max_size=30,
    )
)
def test_clean_bars_matches_forward_fill_then_dedupe(spark, rows):
    deliveries = make_deliveries(spark, rows)
    expected = dedupe_dates(forward_fill(deliveries)).drop("seq")
    assert_same_rows(clean_bars(deliveries.repartition(3)), expected)


def test_provider_columns_are_standardized_and_selected(spark):
    names = [
        "symbol",
        "VOLUME",
        "Date",
        "Open",
        "High",
        "Low",
        "Close",
        "Adj Close",
        "Dividends",
    ]
    raw_df = spark.range(1).selectExpr(*(f"id AS `{name}`" for name in names))
    standardized_df = conform.standardize_columns(raw_df)
    expected = ["symbol", "date", "open", "high", "low", "close", "volume", "adj_close"]
    assert conform.select_ohlcv(standardized_df).columns == expected
    assert (
        conform.select_ohlcv(standardized_df.drop("adj_close")).columns == expected[:-1]
    )
    with pytest.raises(ValueError, match="low, volume"):
        conform.select_ohlcv(standardized_df.drop("volume", "low"))


def test_normalize_date_ignores_utc_offset(spark):
    rows = [("2024-01-02 23:30:00-11:00",), ("2024-01-02 00:10:00+09:00",)]
    normalized_df = conform.normalize_date(create_small_df(spark, rows, "date string"))
    assert normalized_df.collect() == [(jan(2),)] * 2


def test_nan_and_infinity_become_null(spark):
    df = create_small_df(
        spark, [(math.nan,), (math.inf,), (-math.inf,), (-1.5,)], "x double"
    )
    assert [row.x for row in conform.nullify_non_finite(df).collect()] == [None] * 3 + [
        -1.5
    ]
