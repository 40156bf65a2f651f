"""Tests for toxicity scoring. The abusive texts and words here are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from barflow.llm.boosting import _RIDGE, fit_isotonic, fit_trees
from barflow.llm.toxicity import fit_toxicity_model, score_toxicity
from barflow.llm.toxicity_features import FEATURES, Lexicon, compute_dense_features
from barflow.sources.workspace import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_id, make_docs, words

LABELS_SCHEMA = "doc_id long, toxic int"
SLURS = ["grumphel", "grumphak", "snarvil", "blorzig", "idiot"]


def text_of(doc_id):
    """Generate a deterministic text for ``doc_id``. Every fifth text is toxic."""
    rng = random.Random(doc_id)
    sentence = words(doc_id, 20 + doc_id % 90)
    for _ in range(3 * (doc_id % 5 == 0)):
        sentence.insert(rng.randrange(len(sentence)), rng.choice(SLURS))
    return " ".join(sentence)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, text_of(n)) for n in range(400)] + [
        (400, None),
        (None, "x"),
        (5, text_of(5)),
    ]
    # Without deduplication, these copies would make their benign words look toxic.
    rows += [(n, text_of(80)) for n in range(1000, 1300)]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (n, 1) for n in range(1000, 1300)
    ]
    labels += [(400, 0), (None, 1), (1, None), (2, 7), (5, 0), (999, 1)]
    docs = make_docs(spark, rows).withColumn("toxic", lit("clashes"))
    return fit_toxicity_model(docs, create_small_df(spark, labels, LABELS_SCHEMA))


def test_dense_features_match_hand_computed_values():
    texts = pa.array(["you", "YOU are sooo 1d10t!! b a d", "idiot", None])
    features = compute_dense_features(texts, Lexicon.of(["sooo"]))
    assert {
        name: value for name, value in zip(FEATURES, features[1] * 7) if value
    } == pytest.approx(
        {
            **{f"{kind}_density": 1 for kind in ("insult", "word")},
            **{
                f"{kind}_{stat}": 7
                for kind in ("insult", "word")
                for stat in ("total", "strongest")
            },
            "second_person_rate": 1,
            "second_person_proximity": 7 * (1 / 2 + 1 / 3),
            "capital_rate": 3,
            "punctuation_rate": 2,
            "shouting_rate": 2,
            "disguised_letter_rate": 2,
            "stretched_letter_rate": 1,
            "spelled_out_rate": 1,
        }
    )
    assert features[2, FEATURES.index("second_person_proximity")] == 0
    assert not features[3].any()


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3000, 3))
    labels = ((features[:, 0] > 0.3) != (features[:, 1] > 0.6)).astype(float)
    margins = fit_trees(features[:2000], labels[:2000]).margins(features[2000:])
    assert ((margins > 0) == labels[2000:]).mean() > 0.97


def test_isotonic_calibration_matches_min_max_formula():
    rng = np.random.default_rng(0)
    margins = rng.integers(0, 12, 150)
    labels = (rng.random(150) < margins / 14).astype(float)

    def mean_label(low, high):
        return labels[(margins >= low) & (margins <= high)].mean()

    expected = [
        max(min(mean_label(a, b) for b in range(n, 12)) for a in range(n + 1))
        for n in range(12)
    ]
    assert fit_isotonic(margins, labels).apply(np.arange(12)) == pytest.approx(expected)


def test_classifies_held_out_texts_accurately(spark, model):
    scored_df = score_toxicity(
        make_docs(spark, {n: text_of(n) for n in range(2000, 2500)}), model
    )
    assert (
        sum(row.predicted == (row.doc_id % 5 == 0) for row in scored_df.collect())
        >= 495
    )


def test_scores_edge_case_texts(spark, model):
    texts = [*EDGE_CASE_TEXTS, text_of(2001) + " 5n4rv1l bl0rz1g 1d10t"]
    docs = make_docs(spark, enumerate(texts)).withColumn("score", lit("clashes"))
    rows = sorted(score_toxicity(docs, model).collect())
    assert all(0 <= row.score <= 1 for row in rows)
    assert [row.predicted for row in rows] == [0] * len(EDGE_CASE_TEXTS) + [1]


def test_single_class_labels_give_constant_score(spark):
    docs = make_docs(spark, {1: "a b", 2: None})
    constant_model = fit_toxicity_model(
        docs, create_small_df(spark, [(1, 1)], LABELS_SCHEMA)
    )
    assert {
        row.score for row in index_by_id(score_toxicity(docs, constant_model)).values()
    } == {1}


def test_empty_labels_give_zero_scores(spark):
    docs = make_docs(spark, {n: text_of(n) for n in range(10)})
    untrained_model = fit_toxicity_model(
        docs, create_small_df(spark, [], LABELS_SCHEMA)
    )
    assert {row[2:] for row in score_toxicity(docs, untrained_model).collect()} == {
        (0, 0)
    }


@pytest.mark.parametrize("seed", range(5))
def test_tree_splits_match_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    features = rng.integers(0, 12, (400, 4)).astype(float)
    labels = (features @ rng.random(4) + rng.normal(0, 3, 400) > 11).astype(float)
    model = fit_trees(features, labels, trees=1, depth=2, rate=1.0)
    prior_prob = 1 / (1 + np.exp(-model.prior))

    def leaf_value(mask):
        return (labels[mask] - prior_prob).sum() / (
            mask.sum() * prior_prob * (1 - prior_prob) + _RIDGE
        )

    def grow_tree(mask, depth):
        if not depth:
            return mask * leaf_value(mask)
        splits = [
            (mask & (x <= threshold), mask & (x > threshold))
            for x in features.T
            for threshold in range(12)
        ]
        best_split = max(
            splits,
            key=lambda split: sum(
                leaf_value(s) * (labels[s] - prior_prob).sum() for s in split
            ),
        )
        return sum(grow_tree(child_mask, depth - 1) for child_mask in best_split)

    assert model.margins(features) - model.prior == pytest.approx(
        grow_tree(labels >= 0, 2)
    )
