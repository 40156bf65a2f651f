"""Tests for inverted multi-index search: recall against brute force and exact distances."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from barflow.llm.neighbors import Cells, build_index, nearest_neighbors
from barflow.sources.workspace import create_small_df

SCHEMA = "vec_id long, embedding array<double>"


def test_cells_are_ordered_by_summed_distance():
    rng = np.random.default_rng(0)
    left = rng.random((7, 2))
    right = rng.random((5, 1))
    query = rng.random(3)
    sizes = rng.integers(0, 4, 35)
    centroids = np.array([[*a, *b] for a in left for b in right])
    order = [
        cell
        for cell in np.linalg.norm(centroids - query, axis=1).argsort()
        if sizes[cell]
    ]
    expected = list(zip(order, sizes[order].cumsum() - sizes[order]))
    assert list(Cells((left, right), sizes).nearest_first(query)) == expected


def test_last_cell_determines_probed_cells_even_with_ties():
    grid = np.arange(-2.0, 3.0)[:, None]
    cells = Cells((grid, grid[:4]), np.ones(20, int))
    query = np.zeros(2)
    order = [cell for cell, _ in cells.nearest_first(query)]
    for count, last_cell in enumerate(order, 1):
        probed_mask = cells.reached(query, np.arange(20), last_cell)
        assert np.flatnonzero(probed_mask).tolist() == sorted(order[:count])


def test_results_are_independent_of_shard_size(spark):
    vectors = np.random.default_rng(1).integers(-2, 3, (12_000, 40)).astype(float)
    embeddings = create_small_df(
        spark, enumerate(vectors.tolist()), SCHEMA
    ).repartition(3)
    index = build_index(embeddings)
    queries = embeddings.filter("vec_id % 400 = 0")
    sharded, unsharded = (
        sorted(nearest_neighbors(index, queries, shard_rows=n).collect())
        for n in (50, 12_000)
    )
    assert len(unsharded) == 300 and sharded == unsharded


def test_recall_generalizes_beyond_calibration_queries(spark, caplog):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(40, 9))[rng.integers(40, size=6000)]
    vectors += rng.normal(0, 0.2, vectors.shape)
    vectors[:2000] = vectors[0]
    embeddings = create_small_df(
        spark, enumerate(vectors.tolist()), SCHEMA
    ).repartition(3)
    index = build_index(embeddings, max_training_rows=1500)
    queries = embeddings.filter("vec_id % 15 = 0")
    with caplog.at_level("INFO", "barflow"):
        neighbors_df = nearest_neighbors(
            index, queries, max_calibration_queries=100, shard_rows=300
        )
    search_depth, total_rows = caplog.records[-1].args[:2]
    assert search_depth < total_rows / 4 and total_rows == 6000

    rows, hits = sorted(neighbors_df.collect()), 0
    assert [row[:2] for row in rows] == [
        (q, r) for q in range(0, 6000, 15) for r in range(1, 11)
    ]
    for start in range(0, len(rows), 10):
        query_ids, _, ids, scores = zip(*rows[start : start + 10])
        distances = np.linalg.norm(vectors - vectors[query_ids[0]], axis=1)
        assert scores == pytest.approx(distances[list(ids)], rel=1e-12)
        distances[query_ids[0]] = np.inf
        expected_ids = tuple(distances.argsort(kind="stable")[:10])
        hits += len(set(ids) & set(expected_ids))
        assert query_ids[0] >= 2000 or ids == expected_ids
    assert hits / len(rows) >= 0.93


def test_ignores_invalid_vectors(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [
        (1, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        *[(2, [1.0, -2.0])] * 2,
        (None, [1.0, 1.0]),
    ]
    embeddings = create_small_df(spark, rows + list(enumerate(invalid, 10)), SCHEMA)
    embeddings = embeddings.withColumns(
        {"vector": lit("clashes"), "score": lit("clashes")}
    )
    assert sorted(nearest_neighbors(build_index(embeddings), embeddings).collect()) == [
        *((1, 1, 2, 2.0), (1, 2, 3, 2.0)),
        *((2, 1, 1, 2.0), (2, 2, 3, 4.0)),
        *((3, 1, 1, 2.0), (3, 2, 2, 4.0)),
    ]
