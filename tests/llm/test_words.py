"""Vectorized word tokenization matches a pure Python reference."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from barflow.llm.arrays import slices_by_weight, to_space_delimited_bytes
from barflow.llm.frames import annotate
from barflow.llm.words import hash_ngrams, tokenize_alphanumeric, tokenize_whitespace

TEXTS = st.lists(st.none() | st.text("aAbé\0語 \n\x1c", max_size=40), max_size=6)


def assert_hashes_match_values(hashes, values):
    assert len(hashes) == len(values)
    assert len(set(hashes)) == len(set(values)) == len(set(zip(hashes, values)))


@given(TEXTS)
@settings(deadline=None)
def test_word_hashes_match_iff_words_are_equal(texts):
    array = pa.array(["skipped", *texts], pa.string())[1:]
    tokens, (data, _) = tokenize_whitespace(array), to_space_delimited_bytes(array)
    expected = [re.findall(rb"[^ \t-\r]+", (text or "").encode()) for text in texts]
    assert tokens.counts.tolist() == list(map(len, expected))
    assert [data[start:end] for start, end in zip(tokens.starts, tokens.ends)] == sum(
        expected, []
    )
    assert_hashes_match_values(
        tokens.hashes, [word.lower() for word in sum(expected, [])]
    )


@given(st.lists(st.sampled_from("ab"), max_size=60), st.integers(1, 13))
@settings(deadline=None)
def test_ngram_hashes_match_iff_ngrams_are_equal(letters, size):
    hashes = hash_ngrams(
        tokenize_whitespace(pa.array([" ".join(letters)])).hashes, size
    )
    assert_hashes_match_values(hashes, list(zip(*(letters[n:] for n in range(size)))))


def test_tokenize_alphanumeric_ignores_case_and_punctuation():
    tokens = tokenize_alphanumeric(
        pa.array(["«ÉTÉ», it’s—fine\u00a0(42)。語", "été it s fine 42 語"])
    )
    assert tokens.hashes[:6].tolist() == tokens.hashes[6:].tolist()


def test_slices_are_balanced_by_weight():
    slices = slices_by_weight(np.array([4, 4, 4, 50, 1, 1]), 10)
    assert [(part.start, part.stop) for part in slices] == [
        (0, 2),
        (2, 3),
        (3, 4),
        (4, 6),
    ]


def test_invalid_utf8_does_not_fail_job(spark):
    docs = spark.range(1).select(unhex(lit("61FF2062")).cast("string").alias("text"))
    counts_df = annotate(
        docs, lambda texts: [tokenize_alphanumeric(texts).counts], "words long"
    )
    assert counts_df.select("words").first() == (2,)
