"""Tests for the quality cascade: short-circuiting, cost-based ordering and stable verdicts."""

import re
import time
from collections import Counter
from itertools import permutations
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from barflow.llm import quality
from barflow.llm.quality import DEFAULT_RULES, QualityRule, RuleProfile
from barflow.llm.queries import BASE_COUNTS
from barflow.llm.text_measures import TextBatch
from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_id, make_docs, make_text, words

# Synthetic low-quality texts, one per rule.
LOW_QUALITY_TEXTS = {
    "too_short": make_text(1, 49),
    "repeated_phrases": f"{make_text(2, 30)} {make_text(2, 30)}",
    "symbols": "## ".join(words(3, 80)),
    "long_words": " ".join(word * 4 for word in words(4, 80)),
    "short_words": " ".join(chr(0x4E00 + n) for n in range(80)),
    "repeated_lines": "\nShare\n".join(make_text(n, 20) for n in range(10, 18)),
    "shouting": make_text(5, 80, "east").upper(),
    "few_letters": " ".join(f"{word} {n}" for n, word in enumerate(words(6, 40))),
    "bullet_list": "".join(f"• {make_text(n, 9)}\n" for n in range(20, 30)),
    "teasers": "".join(f"{make_text(n, 9)}...\n" for n in range(30, 40)),
    "control_characters": make_text(7, 80) + "\0\1" * 5,
    "broken_encoding": make_text(8, 80) + "�" * 10,
}
CLEAN_TEXTS = [
    make_text(9, size, language)
    for size in (50, 90_000)
    for language in ("north", "east")
]


def counted_by_hand(text):
    tokens = re.findall("[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search("[^ \t-\r]", line)]
    trigrams = [tuple(tokens[n : n + 3]) for n in range(len(tokens) - 2)]
    counts = Counter(trigrams)
    repeated = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.text("aA  \n\n\t\r\v\x1c\x85\xa0#é😀", max_size=60), max_size=6
    )
)
def test_text_metrics_match_reference_implementation(texts):
    batch = TextBatch(pa.array(["cut off", *texts], pa.string())[1:])
    assert list(zip(*(batch[name] for name in BASE_COUNTS))) == [
        *map(counted_by_hand, texts)
    ]


def test_each_rule_rejects_its_example_regardless_of_order():
    texts = pa.array([*LOW_QUALITY_TEXTS.values(), *CLEAN_TEXTS])
    for cascade in (DEFAULT_RULES, DEFAULT_RULES[::-1]):
        names = [rule.name for rule in cascade] + ["kept"]
        verdicts = [
            names[rule_index]
            for rule_index in quality.run_cascade(TextBatch(texts), cascade)
        ]
        assert verdicts == [*LOW_QUALITY_TEXTS] + ["kept"] * len(CLEAN_TEXTS)


def test_cascade_short_circuits_on_first_rejection():
    batch_sizes = []

    def make_max_words_rule(limit):
        return QualityRule(
            "", lambda texts: batch_sizes.append(len(texts)) or texts["n_words"] > limit
        )

    texts = TextBatch(pa.array(["a " * n for n in range(1, 11)]))
    rule_indices = quality.run_cascade(
        texts,
        [
            make_max_words_rule(7),
            make_max_words_rule(2),
            make_max_words_rule(0),
            make_max_words_rule(0),
        ],
    )
    assert (batch_sizes, rule_indices.tolist()) == (
        [10, 7, 2],
        [2] * 2 + [1] * 5 + [0] * 3,
    )


@pytest.mark.parametrize("seed", range(5))
def test_ordering_minimizes_expected_cost_for_independent_rules(seed):
    costs, reject_rates = np.random.default_rng(seed).random((2, 5))
    verdicts = {
        v: 1e6 * np.where(v, reject_rates, 1 - reject_rates).prod()
        for v in np.ndindex(*[2] * 5)
    }
    profile = RuleProfile([QualityRule(n, len) for n in range(5)], verdicts, costs, {})

    def expected_cost(order):
        return sum(
            costs[n] * (1 - reject_rates[list(order[:pos])]).prod()
            for pos, n in enumerate(order)
        )

    actual_order = tuple(step.rule.name for step in quality.order_rules(profile))
    assert actual_order == min(permutations(range(5)), key=expected_cost)


def test_ordering_does_not_double_count_rejections_or_metric_costs():
    rules = [
        QualityRule(name, itemgetter("lines" if name == "c" else "words"))
        for name in "abcd"
    ]
    verdicts = {(1, 1, 0, 0): 50, (0, 0, 1, 0): 30, (0, 0, 0, 1): 10, (0, 0, 0, 0): 10}
    profile = RuleProfile(rules, verdicts, [1, 2, 1, 1], {"words": 9, "lines": 9})
    steps = [(step.rule.name, *step[1:]) for step in quality.order_rules(profile)]
    assert steps == [("a", 0.5, 10), ("d", 0.1, 1), ("c", 0.3, 10), ("b", 0, 2)]
    assert next(quality.order_rules(profile, ["n_lines"])).rule.name == "c"


def test_profiling_orders_fast_rule_before_slow_rule(spark):
    def slow_predicate(texts):
        deadline = time.thread_time() + 0.05
        while time.thread_time() < deadline:
            continue
        return texts["n_words"] % 2 == 0

    noop_rule = QualityRule("idle", lambda texts: texts["n_words"] < 0)
    rules = [
        noop_rule,
        QualityRule("slow", slow_predicate),
        QualityRule("quick", lambda texts: texts["n_words"] % 5 == 0),
    ]
    docs = make_docs(spark, {n: "a " * (n % 100) for n in range(2000)})
    assert 100 < sum(quality.profile_rules(docs, rules, 200).verdicts.values()) < 300
    cascade = quality.plan_cascade(docs, rules, sample_rows=200)
    assert [rule.name for rule in cascade] == ["quick", "slow", "idle"]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, CLEAN_TEXTS[0]),
        (50, CLEAN_TEXTS[0]),
        (None, CLEAN_TEXTS[-1]),
    ]
    docs = make_docs(spark, rows).withColumns({"kept": lit("own"), "verdicts": lit(1)})
    screened = index_by_id(
        quality.screen_documents(docs, quality.plan_cascade(docs), BASE_COUNTS)
    )
    for doc_id, text in rows:
        row = screened[doc_id]
        assert tuple(row[name] for name in BASE_COUNTS) == counted_by_hand(text)
        assert row.kept == (row.rejected_by is None) == (text in CLEAN_TEXTS)
    filtered_rows = quality.drop_low_quality(docs).collect()
    assert Counter(filtered_rows) == Counter((*row, "own", 1) for row in rows[-3:])


def test_empty_input_keeps_default_rules_and_returns_no_rows(spark):
    docs = make_docs(spark, [])
    assert quality.plan_cascade(docs) == list(DEFAULT_RULES)
    assert quality.drop_low_quality(docs).count() == 0
