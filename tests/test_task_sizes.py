"""Test that expensive steps scale task count with row count, even with few shuffle partitions."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    to_date,
)

from barflow.models.direction import build_examples
from barflow.operators import trades
from barflow.operators.causality import (
    causality_audit,
    build_truncated_histories,
    hash_sampled_cutoffs,
    period_end_cutoffs,
)
from barflow.operators.feature_configs import add_feature_values
from barflow.operators.features import add_features
from barflow.plans.features import long_horizon_features
from barflow.sources.schemas import LABELED_BARS
from barflow.spec import FeatureSpec
from tests.frames import get_physical_plan


@pytest.fixture(scope="module")
def cramped(spark):
    """Return a session that defaults to a single shuffle partition."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    return session


def labeled_bars(spark, num_symbols, num_days):
    """Generate synthetic daily bars from 1 January 2021, with the close rising by 1 each day."""
    return spark.range(num_symbols * num_days).selectExpr(
        "id AS seq",
        f"concat('S', id DIV {num_days}) AS symbol",
        f"date_add(DATE '2021-01-01', int(id % {num_days})) AS date",
        *(
            f"double(id % {num_days} + 1) AS {name}"
            for name in ("open", "high", "low", "close")
        ),
        "100L AS volume",
        *(f"0.01D AS {name}" for name in ("daily_return", "next_day_return")),
        "int(id % 2) AS target",
        "TIMESTAMP_NTZ '2025-01-01 00:00:00' AS stored_at",
    )


def get_max_partition_size_and_total(df, value_expr):
    """Return the largest partition's row count and the sum of ``value_expr`` over all rows."""
    tagged_df = df.select(
        spark_partition_id().alias("task"), expr(value_expr).alias("value")
    )
    stats_df = tagged_df.groupBy("task").agg(
        count("*").alias("rows"), F.sum("value").alias("total")
    )
    return stats_df.agg(F.max("rows"), F.sum("total")).first()


def test_hash_sampled_histories_are_distributed_without_shuffle_after_explode(cramped):
    bars_df = labeled_bars(cramped, 1000, 90)
    histories_df = build_truncated_histories(bars_df, hash_sampled_cutoffs(3))
    max_rows, num_cutoffs = get_max_partition_size_and_total(
        histories_df, "int(date = history_end)"
    )
    assert max_rows < 125_000 and num_cutoffs == 3 * 1000
    plan = get_physical_plan(
        causality_audit(bars_df, add_features, hash_sampled_cutoffs(3))
    )
    assert plan.count("Exchange ") == 2
    assert "Exchange" not in plan[: plan.rindex("Generate explode")]


def test_small_input_with_many_cutoffs_is_partitioned_by_exploded_row_count(cramped):
    histories_df = build_truncated_histories(
        labeled_bars(cramped, 60, 1461), period_end_cutoffs()
    )
    max_rows, num_cutoffs = get_max_partition_size_and_total(
        histories_df, "int(date = history_end)"
    )
    assert max_rows < 180_000 and num_cutoffs == 15 * 60


def test_deduplication_and_exploded_row_count_use_bounded_partitions(cramped):
    def quarter_end_cutoffs_with_size_check(keys):
        index_in_partition = monotonically_increasing_id() % 2**33
        return assert_true(
            index_in_partition < 125_000
        ).isNull() & period_end_cutoffs()(keys)

    bars_df = labeled_bars(cramped, 3000, 100)
    histories_df = build_truncated_histories(
        bars_df.union(bars_df.filter("seq < 1000")), quarter_end_cutoffs_with_size_check
    )
    assert "ENSURE_REQUIREMENTS" not in get_physical_plan(histories_df)
    max_rows, total_rows = get_max_partition_size_and_total(histories_df, "1")
    assert max_rows < 125_000 and total_rows == 3000 * (100 + 90)


def test_truncated_histories_of_one_long_series_span_multiple_partitions(cramped):
    histories_df = build_truncated_histories(
        labeled_bars(cramped, 1, 14_610), period_end_cutoffs()
    )
    max_rows, num_cutoffs = get_max_partition_size_and_total(
        histories_df, "int(date = history_end)"
    )
    assert max_rows < 400_000 and num_cutoffs == 40 * 4 - 1


def test_long_horizon_features_use_bounded_partitions(cramped, tmp_path):
    labeled_bars(cramped, 800, 201).write.parquet(LABELED_BARS.path(str(tmp_path)))
    features_df = long_horizon_features(cramped, str(tmp_path))
    assert get_physical_plan(features_df).count("Exchange ") == 2
    max_rows, ma_sum = get_max_partition_size_and_total(features_df, "ma_200")
    assert max_rows < 125_000 and ma_sum == 800 * (100.5 + 101.5)


def test_long_window_config_uses_bounded_partitions(cramped):
    ma_feature = FeatureSpec([], [200], [], [], range_features=False).features[0]
    features_df = add_feature_values(labeled_bars(cramped, 800, 201), [ma_feature])
    max_rows, ma_sum = get_max_partition_size_and_total(features_df, "`values`[0]")
    assert max_rows < 125_000 and ma_sum == 800 * (100.5 + 101.5)


@pytest.mark.parametrize(
    "step",
    [
        lambda df: trades.build_partial_bars(
            df.withColumn("day", to_date("traded_at")), "day"
        ),
        trades.daily_bars,
        lambda df: trades.intraday_features(df, bars=1).withColumn(
            "close", col("ma_1")
        ),
    ],
    ids=["partial bars", "merged bars", "rolling features"],
)
def test_aggregating_one_trade_per_bar_uses_bounded_partitions(cramped, step):
    # Generate one synthetic trade per symbol and day, and duplicate 1,000 of them.
    trade_ids_df = cramped.range(300_000).union(cramped.range(1000))
    trades_df = trade_ids_df.selectExpr(
        "id AS trade_id",
        "concat('S', id % 1000) AS symbol",
        "TIMESTAMP_NTZ '2024-01-01 10:00:00' + make_dt_interval(int(id DIV 1000)) AS traded_at",
        "2D AS price",
        "5L AS shares",
    )
    max_rows, turnover = get_max_partition_size_and_total(
        step(trades_df), "close * volume"
    )
    assert max_rows < 250_000 and turnover == 10 * 300_000


def test_training_examples_use_bounded_partitions(cramped):
    examples_df = build_examples(labeled_bars(cramped, 1000, 180))
    max_rows, num_with_next_date = get_max_partition_size_and_total(
        examples_df, "int(next_date IS NOT NULL)"
    )
    assert max_rows < 125_000 and num_with_next_date == 1000 * (180 - 20)
