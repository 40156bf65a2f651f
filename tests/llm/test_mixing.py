"""Tests that source mixing meets its targets using Poisson inverse CDF sampling."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import collect_list, lit, xxhash64

from barflow.llm import mixing
from barflow.llm.mixing import mix_sources, compute_source_rates
from barflow.sources.workspace import create_small_df
from tests.frames import get_physical_plan

pytestmark = pytest.mark.usefixtures("side_by_side")

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["hot"] * 3600 + ["rare"] * 400 + [None] * 100
    return create_small_df(
        spark, [(n, "0123456789", s) for n, s in enumerate(sources)], SCHEMA
    )


def poisson_quantile(rate, probability):
    count, cdf = 0, math.exp(-rate)
    while cdf <= probability:
        count += 1
        cdf += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
    return count


def test_target_shares_are_proportional_to_sqrt_of_source_size(docs):
    rates = {row.source: row for row in compute_source_rates(docs).collect()}
    assert [rates[s].target_share for s in ("hot", "rare", None)] == pytest.approx(
        [6 / 9, 2 / 9, 1 / 9]
    )
    assert sum(row.rate * row.size for row in rates.values()) == pytest.approx(41_000)


def test_copy_counts_match_poisson_quantiles_and_meet_targets(docs):
    rates = compute_source_rates(docs, {"hot": 1, None: 1, "absent": 5}, epochs=2)
    mixed_df = mix_sources(docs, rates, seed=3)
    assert "Python" not in get_physical_plan(mixed_df)
    rows = mixed_df.collect()
    rate_by_source = {row.source: row.rate for row in rates.collect()}
    assert Counter(row.source for row in rows) == pytest.approx(
        {"hot": 4100, None: 4100}, rel=0.06
    )

    counts = Counter(row.doc_id for row in rows)
    hashes_df = docs.select(
        "doc_id", "source", xxhash64(lit("count"), lit(3), "doc_id")
    )
    for doc_id, source, hashed in hashes_df.collect():
        assert counts[doc_id] == poisson_quantile(
            rate_by_source[source], hashed % 2**64 / 2**64
        )
    assert {row[::3] for row in rows} == {
        (n, copy) for n in counts for copy in range(counts[n])
    }

    assert rows == sorted(rows, key=lambda row: row.shuffle_key)
    assert 170 < sum(row.source == "hot" for row in rows[:400]) < 230
    assert mix_sources(docs.repartition(5), rates, seed=3).collect() == rows


def test_large_sampling_rate_does_not_underflow(spark):
    docs = create_small_df(spark, [(1, "a", "tiny"), (2, "b", "plain")], SCHEMA)
    rates = create_small_df(
        spark, [("tiny", 20_000.0), ("plain", 30.0)], "source string, rate double"
    )
    copies_df = (
        mix_sources(docs, rates).groupBy("doc_id").agg(collect_list("copy_index"))
    )
    (_, high_rate_copies), (_, low_rate_copies) = sorted(copies_df.collect())
    assert sorted(high_rate_copies) == list(range(len(high_rate_copies)))
    assert (
        abs(len(high_rate_copies) - 20_000) < 600
        and abs(len(low_rate_copies) - 30) < 22
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, "a", "s"),
        (1, "a", "s"),
        (None, "b" * 200_000, "s"),
        (2, None, "s"),
        (3, "", "t"),
    ]
    docs = create_small_df(spark, rows, SCHEMA)
    docs = docs.withColumns(
        dict.fromkeys(["rate", "count", "size", "copy_index"], lit("own"))
    )
    mixed_rows = mix_sources(docs, compute_source_rates(docs, epochs=12)).collect()
    assert {row.doc_id for row in mixed_rows} == {1, 2, None}
    assert {(row.rate, row["count"], row.size) for row in mixed_rows} == {("own",) * 3}
    assert set(
        Counter(row.copy_index for row in mixed_rows if row.doc_id == 1).values()
    ) == {2}


def test_salted_join_fallback_matches_broadcast_join(
    docs, monkeypatch, salt_every_join
):
    docs = docs.withColumns(dict.fromkeys(["key", "doc", "_salt", "a.b"], lit("own")))
    rates = compute_source_rates(docs)
    broadcast_df = mix_sources(docs, rates)
    monkeypatch.setattr(mixing, "_BROADCAST_BYTES", 0)
    salt_every_join(monkeypatch)
    salted_df = mix_sources(docs, rates)
    assert "_hot_key" in get_physical_plan(salted_df)
    assert salted_df.columns == broadcast_df.columns
    assert salted_df.collect() == broadcast_df.collect()
    assert mix_sources(docs.filter("false"), rates).isEmpty()


def test_rejects_negative_weights(docs):
    with pytest.raises(ValueError, match="weights"):
        compute_source_rates(docs, {"hot": -1})
