"""Test detection of copied, excerpted and paraphrased benchmark items. All items are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import explode, lit

from barflow.llm.decontamination import (
    LeakRule,
    common_subsequence_length,
    drop_contaminated,
    find_leaks,
    get_ignored_items,
)
from barflow.llm.latent import Vocabulary, leading_eigenvectors
from barflow.llm.words import tokenize_alphanumeric
from barflow.sources.workspace import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_docs,
    replace_words,
    make_text,
    words,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

BENCHMARK_ITEMS = {i: words(9000 + i, 8 + i % 40 * 3) for i in range(400)}


def embed_in_text(seed, inserted_words, length=300):
    filler = words(seed, length)
    position = random.Random(seed).randrange(length + 1)
    return " ".join(filler[:position] + inserted_words + filler[position:])


@given(st.text("abc", max_size=70), st.text("abcd", max_size=70))
@settings(deadline=None)
def test_lcs_length_matches_dynamic_programming_reference(a, b):
    row = [0] * (len(b) + 1)
    for char_a in a:
        prev_row, row = row, [0]
        for j, char_b in enumerate(b):
            row.append(
                prev_row[j] + 1 if char_a == char_b else max(prev_row[j + 1], row[j])
            )
    assert common_subsequence_length(a, b) == row[-1]


def test_randomized_basis_approximates_exact_svd():
    tokens = tokenize_alphanumeric(
        pa.array([make_text(i % 7, 32 + i) for i in range(40)])
    )
    vocabulary = Vocabulary(np.unique(tokens.hashes))
    counts = vocabulary.passages(tokens)[0]
    vocab_size = len(vocabulary.hashes)
    dense = np.zeros((counts.n_rows, vocab_size))
    np.add.at(dense, counts[:2], 1)
    counts_by_term = counts.transposed(vocab_size)
    basis = leading_eigenvectors(
        lambda block: counts_by_term.times(counts.times(block)), vocab_size, 9, 2
    )
    singular_values = np.linalg.svd(dense, compute_uv=False)[:9]
    assert np.linalg.norm(dense @ basis, axis=0) == pytest.approx(
        singular_values, rel=0.03
    )


def test_finds_all_injected_items_without_false_positives(spark):
    verbatim = {i: embed_in_text(i, item) for i, item in BENCHMARK_ITEMS.items()}
    paraphrased = {
        i: replace_words(BENCHMARK_ITEMS[i], range(0, 200, 5))
        for i in range(10, 400, 20)
    }
    uppercased = {
        i: [f"{word.upper()}," for word in item] for i, item in paraphrased.items()
    }
    texts = verbatim | {
        1000 + i: embed_in_text(i, item) for i, item in uppercased.items()
    }
    texts[2007] = make_text(1, 60_000) + " " + " ".join(BENCHMARK_ITEMS[7])
    clean = [
        *EDGE_CASE_TEXTS,
        embed_in_text(2, sorted(BENCHMARK_ITEMS[30])),
        *(make_text(i, 300) for i in range(500, 800)),
    ]
    rows = [(i, " ".join(item)) for i, item in BENCHMARK_ITEMS.items()]
    rows += [rows[0], (500, None), (501, ""), (502, "ka ki")]
    benchmark = create_small_df(spark, rows, "item_id long, text string")

    docs = make_docs(spark, texts | dict(enumerate(clean, 5000))).withColumn(
        "leaks", lit(1)
    )
    actual = dict(
        find_leaks(docs, benchmark).select("doc_id", "leaks.item_id").collect()
    )
    assert actual == {i: [i % 1000] for i in texts} | {
        5000 + i: [] for i in range(len(clean))
    }


def test_loose_paraphrase_is_dropped_only_if_answer_is_present(spark):
    paraphrases = {
        i: replace_words(BENCHMARK_ITEMS[i], range(0, 200, 2))[:-8]
        + BENCHMARK_ITEMS[i][-8:]
        for i in (8, 9)
    }
    text_with_answer = " ".join(BENCHMARK_ITEMS[9]) + " Answer: blue"
    rows = [
        (8, " ".join(BENCHMARK_ITEMS[8]), "forty two"),
        (None, text_with_answer, None),
    ]
    benchmark = create_small_df(spark, rows, "item_id long, text string, answer string")
    answers = [
        (8, ["forty", "two"]),
        (8, ["two", "forty"]),
        (9, ["blue"]),
        (9, ["red"]),
    ]
    texts = [
        embed_in_text(i, paraphrases[item_id] + answer)
        for i, (item_id, answer) in enumerate(answers)
    ]
    docs = make_docs(spark, enumerate([*texts, None])).withColumn("leaks", lit("own"))
    clean_rows = sorted(drop_contaminated(docs, benchmark).collect())
    assert clean_rows == [(1, texts[1], "own"), (3, texts[3], "own"), (4, None, "own")]


def test_detects_long_item_verbatim_paraphrased_or_excerpted(spark):
    item = words(77, 8000)
    rows = [(i, " ".join(BENCHMARK_ITEMS[i])) for i in range(50)] + [
        (77, " ".join(item))
    ]
    benchmark = create_small_df(spark, rows, "item_id long, text string")
    leaked = [item, replace_words(item, range(0, 8000, 5)), item[-50:]]
    leaked += [item[start : start + 50] for start in range(0, 7950, 131)]
    leaked += [
        item[300:340],
        *(item[start : start + 13] for start in range(5, 7980, 997)),
    ]
    clean = [item[300:310], item[300:360][::-1], *[[]] * 100]
    docs = make_docs(
        spark,
        (
            (i, embed_in_text(500 + i, snippet))
            for i, snippet in enumerate(leaked + clean)
        ),
    )
    rows_by_id = index_by_id(find_leaks(docs, benchmark))
    assert [
        [leak.item_id for leak in rows_by_id[i].leaks] for i in sorted(rows_by_id)
    ] == ([[77]] * len(leaked) + [[]] * len(clean))
    assert [rows_by_id[i].leaks[0].overlap for i in (0, 1)] == pytest.approx(
        [1, 0.8], abs=0.01
    )


def test_low_rank_finds_all_items_and_breaks_overlap_ties_by_id(spark):
    items = {i: " ".join(BENCHMARK_ITEMS[i]) for i in range(14, 4, -1)}
    benchmark = create_small_df(spark, items.items(), "item_id long, text string")
    docs = make_docs(
        spark, [(1, " ".join(items.values()))] * 2 + [(2, make_text(2, 2000))]
    )
    first, duplicate, clean = sorted(
        find_leaks(docs, benchmark, LeakRule(rank=8)).collect()
    )
    assert [leak.item_id for leak in first.leaks] == sorted(items)
    assert duplicate == first and clean.leaks == []


def test_reports_ignored_items_and_rejects_oversized_benchmark(spark, caplog):
    rows = [(1, "Why not?"), (2, None), (3, " ".join(BENCHMARK_ITEMS[3]))]
    benchmark = create_small_df(spark, rows, "item_id long, text string")
    docs = make_docs(spark, rows)
    assert get_ignored_items(benchmark).collect() == rows[:2]
    assert find_leaks(docs, benchmark.limit(2)).filter("size(leaks) > 0").count() == 0
    assert "2 benchmark items are too short" in caplog.text
    with pytest.raises(ValueError, match="only 99"):
        find_leaks(docs, benchmark, max_benchmark_bytes=99)


def test_paraphrase_detection_matches_brute_force_on_large_benchmark(spark):
    items = {i: words(40_000 + i, 20 + i % 40) for i in range(1500)}
    rows = [(i, " ".join(item)) for i, item in items.items()]
    texts = {
        i: embed_in_text(i, replace_words(items[i], range(i % 3, 60, 4 + i % 3)), 40)
        for i in range(120)
    }

    def max_window_lcs(item, tokens):
        windows = (
            tokens[start : start + len(item) * 3 // 2] for start in range(len(tokens))
        )
        return max(common_subsequence_length(item, window) for window in windows)

    expected = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for vocabulary in [set(text.split())]
        for item_id, item in items.items()
        if sum(word in vocabulary for word in item) >= 0.7 * len(item)
        and max_window_lcs(item, text.split()) >= 0.7 * len(item)
    }
    leaks_df = find_leaks(
        make_docs(spark, texts),
        create_small_df(spark, rows, "item_id long, text string"),
    )
    actual = set(leaks_df.select("doc_id", explode("leaks.item_id")).collect())
    assert len(expected) > 110 and len(actual & expected) >= 0.98 * len(expected)
    assert all(doc_id == item_id for doc_id, item_id in actual)


def test_finds_exact_copies_despite_large_benchmark_skew_and_noise(spark):
    items = {i: words(20_000 + i, 6 + i % 15) for i in range(1500)}
    rows = [(i, " ".join(item)) for i, item in items.items()]
    benchmark = create_small_df(spark, rows, "item_id long, text string")
    injected_ids = [*range(100), *[9] * 200]
    # Synthetic noise: a rare word from another item, repeated many times.
    noise = [[max(items[i + 1000], key=len)] * 40 for i in range(len(injected_ids))]
    texts = [
        embed_in_text(i, noise[i] + items[item_id] + noise[i], 20)
        for i, item_id in enumerate(injected_ids)
    ]
    rows_by_id = index_by_id(find_leaks(make_docs(spark, enumerate(texts)), benchmark))
    full_matches = {
        i: [leak.item_id for leak in rows_by_id[i].leaks if leak.overlap == 1]
        for i in rows_by_id
    }
    assert [
        i for i, item_id in enumerate(injected_ids) if item_id not in full_matches[i]
    ] == []


def test_detects_excerpts_short_items_and_cjk_items(spark):
    long_item = words(88, 59)
    short_item = "Who discovered radioactive polonium?"
    chinese = "河边有三座桥，哪一座最古老？"
    japanese = "川にかかる橋はいくつありますか。"
    items = [" ".join(long_item), short_item, chinese, japanese, "Why not?"]
    benchmark = create_small_df(spark, enumerate(items), "item_id long, text string")
    cases = [
        (long_item[:30], [0]),
        (long_item[25:38], [0]),
        ([short_item], [1]),
        ([f"老师问{chinese.replace('，', ', ')}没人知道"], [2]),
        ([f"では{japanese}"], [3]),
        (["who first discovered how radioactive polonium is"], []),
        (["河边有很多树。", "Why not?"], []),
    ]
    docs = make_docs(
        spark, ((i, embed_in_text(i, snippet)) for i, (snippet, _) in enumerate(cases))
    )
    actual = dict(
        find_leaks(docs, benchmark).select("doc_id", "leaks.item_id").collect()
    )
    assert actual == {i: expected for i, (_, expected) in enumerate(cases)}
