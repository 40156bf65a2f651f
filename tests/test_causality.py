"""The causality audit detects look-ahead leakage in any computation from its output alone."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import avg, col, explode, first, lag, lead, lit

from barflow import DEFAULT_SPEC, FeatureSpec
from barflow.functions.rolling import date_window
from barflow.jobs.features import audit_features
from barflow.operators.causality import (
    add_leaky_controls,
    causality_audit,
    hash_sampled_cutoffs,
    period_end_cutoffs,
)
from barflow.operators.features import add_features
from barflow.operators.labels import label_bars
from barflow.sources.readers import load
from barflow.sources.schemas import LABELED_BARS
from tests.frames import make_bars, jan, get_physical_plan, zigzag_closes

pytestmark = pytest.mark.usefixtures("side_by_side")


def test_detects_stored_label_aliased_as_feature_in_every_series(spark, data_dir):
    def add_leaky_features(bars, keys):
        return add_features(bars, keys=keys).withColumn(
            "return_lag_1", col("next_day_return")
        )

    report = causality_audit(
        load(spark, data_dir, LABELED_BARS), add_leaky_features, hash_sampled_cutoffs(4)
    )
    tested_rows = report.filter("cuts > 0").collect()
    assert len(tested_rows) > 20 * len(DEFAULT_SPEC.names)
    assert all(
        (row.verdict == "leaks") == (row.feature == "return_lag_1")
        for row in tested_rows
    )


def test_report_counts_rows_changed_by_each_cutoff(spark):
    def compute(bars, keys):
        window = date_window(bars, keys)
        forward_window = window.rowsBetween(0, Window.unboundedFollowing)
        means = bars.groupBy(*keys).agg(avg("close").alias("series mean"))
        return bars.join(means, keys).withColumns(
            {
                "next_of_kin": lag("close").over(window),
                "filled_backward": first("close", ignorenulls=True).over(
                    forward_window
                ),
                "is_last": lead("date").over(window).isNull(),
            }
        )

    # Four days in week 1, five in week 2 and one in week 3. The first Friday has a null close.
    bars = make_bars(spark, [1.0, 2.0, 3.0, None, *zigzag_closes(6)]).union(
        make_bars(spark, [1.0], "NEW")
    )
    report = causality_audit(bars, compute, period_end_cutoffs("week")).collect()
    assert {row.feature: row[2:] for row in report if row.symbol == "A"} == {
        "next_of_kin": (2, 13, 0, None, "passes"),
        "filled_backward": (2, 13, 1, jan(5), "leaks"),
        "is_last": (2, 13, 2, jan(5), "leaks"),
        "series mean": (2, 13, 13, jan(2), "leaks"),
    }
    assert {row[2:] for row in report if row.symbol == "NEW"} == {
        (0, 0, 0, None, "untested")
    }


def test_same_quarter_in_different_years_is_separate_period(spark):
    bars = make_bars(spark, [1.0]).withColumn(
        "date", explode(lit([jan(2), dt.date(2025, 1, 2)]))
    )
    report = causality_audit(bars, lambda df, keys: df.withColumn("copy", col("close")))
    assert report.first()[2:] == (1, 1, 0, None, "passes")


def test_audit_job_passes_long_window_features_and_flags_leaky_controls(
    spark, tmp_path, out
):
    spec = FeatureSpec([0], [70], [80], [], range_features=False)
    source = str(tmp_path / "labeled")
    rising_closes = [close + day for day, close in enumerate(zigzag_closes(200))]
    label_bars(make_bars(spark, rising_closes)).write.parquet(source)
    verdicts = dict(
        audit_features(spark, source, out, spec).select("feature", "verdict").collect()
    )
    control_verdicts = dict.fromkeys(
        ["next_return", "centered_ma_5", "series_max_close"], "leaks"
    )
    assert verdicts == dict.fromkeys(spec.names, "passes") | control_verdicts


def test_no_shuffle_after_exploding_history(spark, data_dir):
    plan = get_physical_plan(
        causality_audit(load(spark, data_dir, LABELED_BARS), add_features)
    )
    assert "Exchange" not in plan[: plan.rindex("Generate explode")]


@pytest.mark.parametrize(
    "cuts",
    [period_end_cutoffs("week"), hash_sampled_cutoffs(5)],
    ids=["weeks", "hashed"],
)
def test_batched_cutoffs_match_unbatched_report(spark, cuts):
    def compute(bars, keys):
        new_columns = {
            "lag": lag("close").over(date_window(bars, keys)),
            "label": col("target"),
        }
        return add_leaky_controls(bars.withColumns(new_columns), keys)

    # Synthetic bars: every date is duplicated, one series has a null symbol, and one has a
    # single date. The first series ends on the maximum supported date.
    bars = spark.range(162).selectExpr(
        "id AS seq",
        "CASE id % 81 DIV 40 WHEN 0 THEN 'A' WHEN 2 THEN 'NEW' END AS symbol",
        "if(id % 81 = 39, DATE '9999-12-31', DATE '2024-01-01' + int(id % 81 % 40)) AS date",
        "nullif(double(id % 13), 5) AS close",
        "id % 7 / 100 AS daily_return",
        "int(id % 2) AS target",
    )
    unbatched = causality_audit(bars, compute, cuts).collect()
    assert {row.verdict for row in unbatched} == {"passes", "leaks", "untested"}
    for task_rows in (30, 100):
        batched = causality_audit(bars, compute, cuts, task_rows=task_rows).collect()
        assert sorted(batched, key=str) == sorted(unbatched, key=str)


def test_computation_without_new_columns_raises(spark):
    with pytest.raises(ValueError, match="no column"):
        causality_audit(make_bars(spark, [1.0]), lambda bars, keys: bars)
