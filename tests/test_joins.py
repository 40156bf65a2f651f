"""Salting distributes hot keys across tasks without changing the join result."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from barflow.operators import joins
from barflow.operators.joins import lookup_join, salted_join


def make_skewed_rows(spark, count):
    """Return skewed rows: a third with key 0, a third with a null key, the rest with rare keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id DIV 6 END AS key"
    return spark.range(count).selectExpr(key_expr, "id")


def make_even_keys(spark, count):
    return spark.range(0, count, 2).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, monkeypatch, salt_every_join, how):
    salt_every_join(monkeypatch)
    skewed_df = make_skewed_rows(spark, 90).unionAll(make_skewed_rows(spark, 9))
    lookup_df = make_even_keys(spark, 20)
    salted_df = lookup_join(skewed_df, lookup_df, "key", how, spread_by=["id"])
    expected_df = skewed_df.join(lookup_df, "key", how)
    assert salted_df.columns == expected_df.columns
    assert Counter(salted_df.collect()) == Counter(expected_df.collect())


def test_hot_and_null_keys_are_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    skewed_df = make_skewed_rows(session, 900_000)
    lookup_df = make_even_keys(session, 150_000)
    joined_df = salted_join(skewed_df, lookup_df, "key", "left", spread_by=["id"])
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 900_000
    assert max(partition_sizes) < 90_000


def test_no_rows_are_lost_when_hot_keys_exceed_broadcast_limit(
    spark, monkeypatch, salt_every_join
):
    salt_every_join(monkeypatch)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 4)
    skewed_df = make_skewed_rows(spark, 300)
    lookup_df = make_even_keys(spark, 50)
    salted_df = salted_join(skewed_df, lookup_df, "key", spread_by=["id"])
    assert Counter(salted_df.collect()) == Counter(
        skewed_df.join(lookup_df, "key").collect()
    )
    assert salted_join(
        skewed_df.filter("false"), lookup_df, "key", spread_by=["id"]
    ).isEmpty()
