"""Test stripe-based collocation counts, scores and ranks against a brute-force reference."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import explode, lit

from barflow.llm import collocations, frames
from barflow.llm.collocations import (
    PhraseRule,
    mine_collocations,
    phrase_stripes,
    top_collocations,
)
from barflow.llm.stripes import TokenizedBatch, PrefixFilter
from barflow.sources.workspace import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS

pytestmark = pytest.mark.usefixtures("side_by_side")


def make_random_text(seed):
    rng = random.Random(seed)
    words = rng.choices(
        ["a", "A", "b", "é", "É", "c d", "New York City", "of course"], k=150
    )
    return "".join(
        word + rng.choice([*"       \t.,;:!?\n\v\f\r", "  ", " . "]) for word in words
    )


ROWS = [(make_random_text(i), [None, "und", "en", "de"][i % 4]) for i in range(24)]
ROWS += [(text, "en") for text in EDGE_CASE_TEXTS] + [("la " * 30_000, "")] + ROWS[:2]
ROWS += [("one two three four five six", "fr")] * 7 + [
    ("only", "es"),
    ("only", "es"),
] * 9


def make_docs_with_lang(spark, rows=ROWS):
    docs = create_small_df(spark, rows, "text string, lang string").repartition(3)
    return docs.withColumns(
        {name: lit("own") for name in ("phrase", "a", "lang_hash", "rank")}
    )


def reference_collocations(rows, rule):
    counts = Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            counts[lang, ()] += len(words)
            for size in range(1, rule.max_words + 1):
                counts.update(
                    (lang, ngram) for ngram in zip(*(words[i:] for i in range(size)))
                )
    frequent = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= rule.min_count
    }
    for (lang, words), phrase_count in frequent.items():
        phrase, total_words = " ".join(words), counts[lang, ()]
        superphrase_counts = (
            count
            for (other_lang, other_words), count in frequent.items()
            if other_lang == lang
            and other_words != words
            and f" {phrase} " in f" {' '.join(other_words)} "
        )
        if all(
            100 * count < rule.subsumed_percent * phrase_count
            for count in superphrase_counts
        ):
            splits = ((words[:k], words[k:]) for k in range(1, len(words)))
            split_counts = [
                (counts[lang, prefix], counts[lang, suffix])
                for prefix, suffix in splits
            ]
            scores = [
                1000 * phrase_count * total_words // (left * right)
                for left, right in split_counts
            ]
            yield lang, phrase, phrase_count, *split_counts[
                scores.index(min(scores))
            ], total_words, min(scores)


@pytest.mark.parametrize(
    "rule",
    [
        PhraseRule(3),
        PhraseRule(3, max_filter_bytes=8),
        PhraseRule(1, 3, subsumed_percent=60),
    ],
    ids=["usual", "saturated filter", "loose"],
)
def test_collocations_match_reference(spark, rule):
    expected = sorted(reference_collocations(ROWS, rule))
    assert len(expected) > 150
    assert (
        sorted(mine_collocations(make_docs_with_lang(spark), rule).collect())
        == expected
    )


def test_stripe_contains_prefix_extensions_and_total(spark):
    docs = make_docs_with_lang(spark, [("New York, new york; new idea. new", "en")])
    entries_df = phrase_stripes(docs, PhraseRule(2)).select("prefix", explode("stripe"))
    assert sorted(entries_df.groupBy("prefix", "key").sum().collect()) == [
        ("", "", 1),
        ("", "new", 4),
        ("", "york", 2),
        ("new", "", 2),
        ("new", "york", 2),
        ("new york", "", 2),
        ("york", "", 2),
    ]


def test_wide_stripe_is_sharded_evenly_and_consistently_across_tasks():
    def get_shard_by_word(words):
        batch = pa.record_batch(
            {"text": [" ".join(words)], "lang": ["en"], "lang_hash": [1]}
        )
        *_, shard_ids, stripes = TokenizedBatch(batch).stripes(
            PrefixFilter(least_shards=10)
        )
        return {
            word: shard_id
            for shard_id, stripe in zip(shard_ids, stripes.to_pylist())
            for word, _ in stripe
        }

    vocabulary = [f"w{i}" for i in range(5000)]
    assert max(Counter(get_shard_by_word(vocabulary).values()).values()) < 600
    assert (
        get_shard_by_word(vocabulary[::-7]).items()
        <= get_shard_by_word(vocabulary).items()
    )


def test_scores_are_exact_when_products_overflow_64_bits(spark, monkeypatch):
    left = 10**13 + 7
    right = 3 * 10**12 + 1
    phrase_count = 10**12 + 39
    total_words = 9 * 10**15 + 11
    root_stripe = {"x": left, "y": right, "": total_words - left - right}
    rows = [
        ("", root_stripe),
        ("x", {"y": phrase_count, "": left - phrase_count}),
        ("y", {"": right}),
    ]
    schema = "lang string, prefix string, stripe map<string,long>"
    stripes_df = create_small_df(
        spark, [("en", prefix, stripe) for prefix, stripe in rows], schema
    )
    monkeypatch.setattr(collocations, "phrase_stripes", lambda *_: stripes_df)
    score = 1000 * phrase_count * total_words // (left * right)
    assert mine_collocations(stripes_df).collect() == [
        ("en", "x y", phrase_count, left, right, total_words, score)
    ]


def test_ranking_breaks_ties_by_count_then_bytes_across_buckets(spark, monkeypatch):
    monkeypatch.setattr(frames, "_HEATS_PER_TASK", 2)
    phrases = [f"{letter} {i}" for letter in "z😀ｚé" for i in range(20)]
    rows = [
        (lang, phrase, i % 2, i % 3)
        for lang in ("de", "en")
        for i, phrase in enumerate(phrases)
    ]
    scores_df = create_small_df(
        spark, rows, "lang string, phrase string, a long, score long"
    )
    top_rows = sorted(rows[:80], key=lambda row: (-row[3], -row[2], row[1].encode()))[
        :30
    ]
    expected = [
        (lang, rank, *row[1:])
        for lang in ("de", "en")
        for rank, row in enumerate(top_rows, 1)
    ]
    assert sorted(top_collocations(scores_df, 30).collect()) == expected


@pytest.mark.parametrize("rows", [[], [(None, None), ("", "en"), (" .", "en")]])
def test_input_without_words_returns_empty_result(spark, rows):
    result = top_collocations(mine_collocations(make_docs_with_lang(spark, rows)))
    assert result.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert result.count() == 0
