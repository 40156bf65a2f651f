"""Tests that hard negative mining by columnar scan exactly matches brute-force scoring."""

import math
from operator import mul

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

from barflow.llm import negatives
from barflow.llm.bond import ColumnBlock
from barflow.llm.negatives import MiningRule, mine_hard_negatives
from barflow.sources.workspace import create_small_df

SCHEMA = "vec_id long, embedding array<double>, label int"


def make_edge_case_rows():
    """Return rows of random vectors, a third of them identical, plus invalid and edge-case rows."""
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(600, 20)) / 4
    vectors[::3] = vectors[0]
    rows = [
        (n, vector.tolist(), int(rng.integers(4))) for n, vector in enumerate(vectors)
    ]
    invalid = [None, [1.0, None], [math.nan] * 20, [math.inf] * 20]
    edge_cases = [[], [0.0] * 20, [0.9], [0.3] * 30, [1e9] * 20, [1e300] * 20]
    rows += [
        (1000 + 20 * n, vector, 1) for n, vector in enumerate(invalid + edge_cases)
    ]
    rows += [(2000, rows[1][1], None), (None, rows[1][1], 1), (2020, rows[2][1], 77)]
    return rows + [(2040, [1.0] * 20, 9), (2041, [-1.0] * 20, 9)] + rows[:50]


def reference_hard_negatives(rows, rule):
    valid = {
        vec_id: ([math.floor(rule.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and None not in vector
        and np.isfinite(vector).all()
    }
    for anchor_id, (anchor, anchor_label) in (
        (n, row) for n, row in valid.items() if n % 20 == 0
    ):
        scored = sorted(
            (-sum(map(mul, anchor, v)), n, label) for n, (v, label) in valid.items()
        )
        ranked = [
            (n, -s, label)
            for s, n, label in scored
            if n != anchor_id and abs(s) < 2**63
        ]
        for positive, pos_score, _ in [row for row in ranked if row[2] == anchor_label][
            : rule.positives
        ]:
            window = range(
                rule.min_percent * pos_score, rule.max_percent * pos_score + 1
            )
            hard_negatives = [
                (n, s)
                for n, s, label in ranked
                if label != anchor_label and 100 * s in window
            ]
            for rank, (negative, neg_score) in enumerate(
                hard_negatives[: rule.negatives], 1
            ):
                yield anchor_id, positive, rank, negative, pos_score, neg_score


def run_mining(spark, rows, rule=MiningRule()):
    df = create_small_df(spark, rows, SCHEMA).repartition(3)
    df = df.withColumns({name: lit("own") for name in ("score", "block", "positives")})
    return mine_hard_negatives(df, df.filter("vec_id % 20 = 0"), rule)


def test_triplets_match_brute_force(spark):
    expected = sorted(reference_hard_negatives(make_edge_case_rows(), MiningRule()))
    assert len(expected) > 700
    assert sorted(run_mining(spark, make_edge_case_rows()).collect()) == expected


def test_triplets_match_brute_force_with_small_tiles(spark, monkeypatch):
    monkeypatch.setattr(negatives, "MAX_BLOCK_CELLS", 3000)
    monkeypatch.setattr(negatives, "MAX_GROUP_CELLS", 300)
    rows = make_edge_case_rows()
    rule = MiningRule(2, 3, min_percent=50, max_percent=95, scale=10)
    assert sorted(run_mining(spark, rows, rule).collect()) == sorted(
        reference_hard_negatives(rows, rule)
    )


def test_triplets_match_brute_force_with_small_anchor_batches(spark, monkeypatch):
    monkeypatch.setattr(negatives, "_ANCHORS_AT_ONCE", 7)
    rows = make_edge_case_rows()
    assert sorted(run_mining(spark, rows).collect()) == sorted(
        reference_hard_negatives(rows, MiningRule())
    )


def test_tiles_are_evenly_distributed_across_partitions(spark, tmp_path):
    def record_partition(labels, ids, anchor):
        partition_id = TaskContext.get().partitionId()
        (tmp_path / f"{partition_id} {anchor['block']} {anchor['group']}").touch()
        return labels == anchor["label"], []

    df = create_small_df(
        spark, [(n, [1.0], 0) for n in range(400)], SCHEMA
    ).repartition(3)
    tiles = negatives._Tiles(df, blocks=16, groups=3, width=1, scale=1)
    tiles.search(df.filter("vec_id < 30"), record_partition, 1).collect()
    partition_ids = sorted(int(path.name.split()[0]) for path in tmp_path.iterdir())
    assert partition_ids == sorted([*range(16)] * 3)


@pytest.mark.parametrize("rows", [[], [(0, [1.0], 1)], [(1, [1.0], 1), (2, [1.0], 2)]])
def test_returns_no_triplets_without_anchor_positive_pair(spark, rows):
    result = run_mining(spark, rows)
    assert result.count() == 0 and dict(result.dtypes)["rank"] == "int"


@pytest.mark.parametrize("seed", range(30))
def test_pruning_preserves_top_k_in_each_score_window(seed):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-3, 4, (300, 27))
    candidates = rng.random(300) < 0.7
    scores = vectors @ vectors[0]
    windows = np.sort(rng.integers(-70, 70, (4, 2))).tolist()
    ranked = sorted(zip(-scores[candidates], np.flatnonzero(candidates)))
    expected = [
        [(n, -s) for s, n in ranked if low <= -s <= high][:5] for low, high in windows
    ]
    assert (
        ColumnBlock(vectors).best_within(vectors[0] * 1.0, candidates, windows, 5)
        == expected
    )


@pytest.mark.parametrize("anchor_bits", [1, 8, 12, 24, 40, 200])
@pytest.mark.parametrize("row_bits", [0, 9, 12, 22, 25, 50])
def test_scores_are_exact_at_every_magnitude(anchor_bits, row_bits):
    rng = np.random.default_rng(row_bits)
    vectors = np.trunc(rng.uniform(-1, 1, (200, 19)) * 2.0**row_bits)
    anchor = np.trunc(rng.uniform(-1, 1, 19) * 2.0**anchor_bits)
    scores = [sum(map(mul, map(int, row), map(int, anchor))) for row in vectors]
    ranked = sorted(enumerate(scores), key=lambda row: -row[1])
    windows = [(ranked[90][1], ranked[40][1]), (ranked[3][1] + 1, ranked[0][1] - 1)]
    expected = [
        [(n, s) for n, s in ranked if low <= s <= high][:5] for low, high in windows
    ]
    assert (
        ColumnBlock(vectors).best_within(anchor, np.ones(200, bool), windows, 5)
        == expected
    )


def test_pruning_skips_most_cells_when_few_dimensions_dominate():
    rng = np.random.default_rng(1)
    vectors = np.floor(
        256 * rng.normal(size=(5000, 64)) * rng.permutation(0.93 ** np.arange(64))
    )
    block = ColumnBlock(vectors)
    block.best_within(vectors[0], np.ones(5000, bool), [(-(2**63), 2**63)], 5)
    assert block.cells_read < 0.4 * vectors.size
