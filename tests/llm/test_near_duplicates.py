"""Tests for near-duplicate clustering against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from barflow.llm.components import connected_components
from barflow.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from barflow.llm.shingles import SimilarityConfig
from barflow.sources.workspace import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, make_docs, replace_words, make_text, words

pytestmark = pytest.mark.usefixtures("side_by_side")


def shingle_set(text):
    tokens = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, bool(tokens)))}


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def make_adversarial_corpus():
    rng = random.Random(0)
    base = words(1, 120)
    boilerplate = words(2, 100)
    texts = [replace_words(base, [rng.randrange(120)], n) for n in range(60)]
    # Most pairs in this group fall just below the threshold, so pivot comparisons miss its edges.
    texts += [
        replace_words(words(3, 70), rng.sample(range(70), 2), n) for n in range(120)
    ]
    texts += [boilerplate + words(100 + n, rng.randrange(8, 60)) for n in range(100)]
    texts += [words(4, 400)[n : n + 100] for n in range(0, 300, 10)]
    texts += [words(5, 44)[:count] for count in (44, 34)] + [
        words(6, 44)[:n] for n in (44, 33)
    ]
    texts = (
        [" ".join(text) for text in texts]
        + [make_text(7, 50)] * 80
        + EDGE_CASE_TEXTS * 2
    )
    texts += ["a b", "A\tb ", "b a", "É", "é", "a " * 9, "a " * 5, "a " * 4]
    texts += [make_text(8, 30_000), make_text(8, 30_000) + " tail"]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


def test_clusters_match_brute_force_with_small_blocks(spark):
    texts = make_adversarial_corpus()
    shingles = {doc_id: shingle_set(text) for doc_id, text in texts.items()}

    def is_similar(a, b):
        overlap = len(shingles[a] & shingles[b])
        return overlap and 100 * overlap >= 75 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        )

    roots = reference_connected_components(
        shingles, (pair for pair in combinations(shingles, 2) if is_similar(*pair))
    )
    docs = make_docs(spark, texts).withColumn("component_id", lit("clashes"))
    actual = near_duplicate_classes(docs, block_shingles=4000).collect()
    assert sorted(actual) == sorted(
        (n, len(shingles[n]), roots[n], n == roots[n]) for n in texts
    )


def test_keeps_one_unmodified_row_per_cluster(spark):
    text = make_text(1, 60)
    rows = [
        (5, text),
        (5, text),
        (6, text + " more"),
        (None, text),
        (7, None),
        (8, None),
        (9, "x"),
    ]
    docs = make_docs(spark, rows).withColumn("kept", lit("own"))
    deduplicated = drop_near_duplicates(docs).collect()
    assert len(deduplicated) == 5
    assert set(deduplicated) == {(*row, "own") for row in rows if row[0] != 6}


def test_min_and_max_hashes_each_estimate_jaccard_similarity():
    config = SimilarityConfig(bands=1000)
    tokens = words(1, 404)
    shingle_sets = config.sets(
        pa.array([" ".join(tokens[:304]), " ".join(tokens[100:])])
    )
    first, second = config.signatures(*shingle_sets)
    assert (first == second).reshape(2, -1).mean(axis=1) == pytest.approx(
        [0.5, 0.5], abs=0.04
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((999, n) for n in range(100, 300)), (7, 7)]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(150)]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_small_df(spark, edges * 2, "a long, b long")
    ).collect()
    assert sorted(actual) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )
