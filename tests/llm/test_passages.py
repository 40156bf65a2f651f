"""Tests for exact and fuzzy passage deduplication, which keeps the earliest copy."""

import random
from collections import defaultdict
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from barflow.llm import passages as passages_module
from barflow.llm.chaining import Match, find_chains, edit_distance
from barflow.llm.passages import remove_passages, repeated_passages
from barflow.llm.seed_join import Seeds, match_earlier_documents, salt_hot_seeds
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_docs,
    replace_words,
    words,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

PASSAGE = words(1, 50)
FUZZY = words(2, 120)
MOSAIC = words(3, 60)
EDITED_PASSAGE = replace_words(FUZZY, [10, 45, 46, 110])
EDITED_PASSAGE[80:82], EDITED_PASSAGE[20:20] = [], ["inserted"]


def wrap_in_unique_text(doc_id, *parts):
    """Return a text with each part surrounded by filler words unique to this document."""
    filler = [f"own{doc_id}x{n}" for n in range(200)]
    return " ".join(
        filler[:9]
        + [w for n, part in enumerate(parts) for w in part + filler[30 + n :]]
    )


TEXTS = {
    **{n: wrap_in_unique_text(n, PASSAGE) for n in range(100, 400)},
    1: wrap_in_unique_text(1, FUZZY),
    2: wrap_in_unique_text(2, EDITED_PASSAGE),
    3: wrap_in_unique_text(3, MOSAIC[:45]),
    4: wrap_in_unique_text(4, MOSAIC[15:]),
    5: wrap_in_unique_text(5, MOSAIC),
    6: wrap_in_unique_text(6, MOSAIC),
    7: wrap_in_unique_text(7, PASSAGE[:49]),
    8: wrap_in_unique_text(8, words(4, 70), words(5, 70)),
    9: wrap_in_unique_text(9, words(5, 70), words(4, 70), words(5, 70)),
    10: wrap_in_unique_text(10, ["la"] * 3000),
    11: wrap_in_unique_text(11, ["la"] * 5000),
    12: " ".join(words(6, 40_000)),
    13: "Début\n" + " ".join(words(6, 40_000)[-60:]).replace("ka", "KA") + "\tfin",
    **dict(enumerate(EDGE_CASE_TEXTS, 20)),
}
# Sampling texts from a small pool of lines produces many overlapping matches.
for number in range(40, 70):
    lines = random.Random(number).choices(range(4), k=14)
    TEXTS[number] = " ".join(
        word for line in lines for word in words(50 + line, 9 + 3 * line)
    )


@pytest.fixture(scope="module")
def docs(spark):
    rows = [*TEXTS.items(), (2, TEXTS[2]), (None, TEXTS[1])]
    return make_docs(spark, rows).withColumns(
        {"start": lit("own"), "removed_words": lit("x")}
    )


@pytest.fixture(scope="module")
def passages(docs):
    return repeated_passages(docs)


def test_detects_all_exact_duplicate_passages(passages):
    covered, seen = defaultdict(set), set()
    for row in passages.collect():
        covered[row.doc_id].update(range(row.start, row.end))
    for doc_id in sorted(TEXTS):
        tokens = (TEXTS[doc_id] or "").lower().split()
        ngrams = [tuple(tokens[n : n + 50]) for n in range(len(tokens) - 49)]
        for start in (n for n, ngram in enumerate(ngrams) if ngram in seen):
            assert covered[doc_id] >= set(range(start, start + 50)), doc_id
        seen.update(ngrams)


def test_passages_are_within_reported_edit_distance(passages):
    for row in passages.collect():
        target = TEXTS[row.doc_id].lower().split()[row.start : row.end]
        source = TEXTS[row.source_id].lower().split()[row.source_start : row.source_end]
        assert row.source_id < row.doc_id and len(target) == row.end - row.start >= 50
        assert target == source or edit_distance(target, source) <= row.edits
        assert row.edits <= 0.2 * max(len(target), len(source))


def test_edited_passage_yields_single_alignment(passages):
    assert passages.where("doc_id = 2").collect() == [(2, 1, 9, 128, 9, 129, 7)]


def test_removes_passages_only_from_later_copies(docs, passages):
    rows = index_by_id(remove_passages(docs, passages))
    assert (rows[13].text, rows[13].removed_words, rows[13].start) == (
        "Début\n\tfin",
        60,
        "own",
    )
    assert {rows[n].removed_words for n in range(101, 400)} == {50}
    for doc_id in (
        1,
        3,
        4,
        5,
        7,
        8,
        10,
        12,
        100,
        *range(20, 20 + len(EDGE_CASE_TEXTS)),
    ):
        assert (rows[doc_id].text, rows[doc_id].removed_words) == (TEXTS[doc_id], 0)
    assert rows[None].text == TEXTS[1]


@pytest.mark.parametrize("seed", range(20))
def test_tree_based_chaining_matches_quadratic_search(seed):
    rng = random.Random(seed)
    matches = [
        Match(start, rng.randrange(200), rng.randint(1, 5))
        for start in range(0, 200, 5)
    ]

    def gap_score(a, b):
        return -0.2 * (
            b.start + b.source_start - a.start - a.source_start - 2 * a.count
        )

    best_scores = {}
    for b in matches:
        gains = [
            best_scores[a] + gap_score(a, b)
            for a in best_scores
            if a.source_start + a.count <= b.source_start
        ]
        best_scores[b] = b.count + 3 + max([0, *gains])
    best_chain, *other_chains = find_chains(matches, 4, 0.2)
    score = sum(m.count + 3 for m in best_chain) + sum(
        map(gap_score, best_chain, best_chain[1:])
    )
    assert score == pytest.approx(max(best_scores.values()))
    assert sorted(sum(other_chains, best_chain)) == matches


def test_detects_evenly_edited_passages_down_to_min_identity(spark):
    texts, expected = {}, []
    cases = [
        (size, step) for size in (50, 60, 75, 100) for step in (5, 6, 7, 8, 9, 10, 12)
    ]
    for n, (size, step) in enumerate(cases):
        original = words(700 + n, size)
        positions = range(4, size - 4, step)
        texts[n], texts[100 + n] = wrap_in_unique_text(
            n, original
        ), wrap_in_unique_text(100 + n, replace_words(original, positions))
        expected.append((100 + n, n, 9, 9 + size, 9, 9 + size, len(positions)))
    assert sorted(repeated_passages(make_docs(spark, texts)).collect()) == expected


def test_detects_edited_passage_when_all_seeds_occur_in_earlier_documents(spark):
    parts = [MOSAIC[:45], MOSAIC[15:], replace_words(MOSAIC, range(22, 38))] * 4
    texts = {n: wrap_in_unique_text(n, part) for n, part in enumerate(parts)}
    texts |= {
        50: wrap_in_unique_text(50, MOSAIC),
        51: wrap_in_unique_text(51, replace_words(MOSAIC, [30], "other")),
    }
    passages_df = repeated_passages(make_docs(spark, texts)).where("doc_id >= 50")
    assert passages_df.collect() == [(51, 50, 9, 69, 9, 69, 1)]


def test_detects_edited_passage_with_partial_copies_before_and_after_source(spark):
    fragments = [MOSAIC[:45], MOSAIC[15:]]
    texts = {n: wrap_in_unique_text(n, fragments[n % 2]) for n in range(40)}
    texts |= {
        20: wrap_in_unique_text(20, MOSAIC),
        41: wrap_in_unique_text(41, [*MOSAIC[:30], "put", "in", *MOSAIC[30:]]),
    }
    assert repeated_passages(make_docs(spark, texts)).collect() == [
        (41, 20, 9, 71, 9, 69, 2)
    ]


def has_matching_passage(copy, original):
    """Return whether a 50+ word span with matching end words aligns with at most 20% edits."""
    for start, source_start in product(
        range(len(copy) - 49), range(len(original) - 39)
    ):
        if copy[start] != original[source_start]:
            continue
        target = copy[start:]
        source = original[source_start:]
        row = list(range(len(source) + 1))
        for i, word in enumerate(target, 1):
            prev_row, row = row, [i]
            for j, source_word in enumerate(source, 1):
                row.append(
                    min(
                        prev_row[j] + 1,
                        row[-1] + 1,
                        prev_row[j - 1] + (word != source_word),
                    )
                )
                if word == source_word and i >= 50 and 5 * row[j] <= max(i, j):
                    return True
    return False


def test_recall_against_exhaustive_alignment_with_random_edits(spark):
    cases = [(50, 1), (50, 5), (55, 9), (60, 12)]
    rng = random.Random(0)
    texts = {}
    expected = set()
    for n in range(400):
        size, edits = cases[n % 4]
        original = words(3000 + n, size)
        copy = words(3000 + n, size)
        for pos in sorted(rng.sample(range(size), edits), reverse=True):
            copy[pos : pos + 1] = rng.choice(
                [[f"new{n}"], [f"new{n}"], [], [copy[pos], f"new{n}"]]
            )
        texts[n], texts[1000 + n] = wrap_in_unique_text(
            n, original
        ), wrap_in_unique_text(1000 + n, copy)
        if has_matching_passage(copy, original):
            expected.add((1000 + n, n))
    actual = {row[:2] for row in repeated_passages(make_docs(spark, texts)).collect()}
    assert actual <= expected
    for case in range(4):
        case_pairs = {pair for pair in expected if pair[1] % 4 == case}
        assert len(case_pairs) > 40 and len(case_pairs & actual) >= 0.95 * len(
            case_pairs
        )


def test_comparisons_scale_linearly_with_templated_pages(spark, monkeypatch):
    def count_comparisons(num_pages):
        candidate_counts.clear()
        texts = (
            words(1, 20) + words(100 + n, 15) + words(2, 20) for n in range(num_pages)
        )
        repeated_passages(make_docs(spark, enumerate(map(" ".join, texts))))
        return sum(candidate_counts)

    def spy_aligned(candidates_df, *args, original_fn=passages_module._aligned):
        candidate_counts.append(candidates_df.count())
        return original_fn(candidates_df, *args)

    candidate_counts = []
    monkeypatch.setattr(passages_module, "_aligned", spy_aligned)
    assert count_comparisons(400) <= 2.1 * count_comparisons(200) <= 2.1 * 4 * 200


def test_salting_spreads_hot_seed_and_replicates_earliest_document():
    hot_seeds = pd.Series([16], np.array([7], np.uint64))
    doc_ids = np.arange(-5, 3995)
    batches = [
        salt_hot_seeds(
            Seeds(ids, np.zeros(1000, int), np.full(1000, 7, np.uint64)), hot_seeds
        )
        for ids in np.split(doc_ids, 4)
    ]
    seeds = Seeds(*map(np.concatenate, zip(*batches)))
    assert np.unique(seeds.hashes, return_counts=True)[1].max() < 350
    hits = match_earlier_documents(seeds)
    assert hits.doc_ids[hits.source_ids == -5].tolist() == doc_ids[1:].tolist()
    assert (hits.source_ids < hits.doc_ids).all() and len(hits.doc_ids) < 2 * len(
        doc_ids
    )
