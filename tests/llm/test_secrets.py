"""Tests for secret detection and redaction. All credentials in this file are fake."""

import math
import random
import re
import tracemalloc
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import inline, lit

from barflow.llm import guessing
from barflow.llm.frames import BATCH_BYTES
from barflow.llm.guessing import StrengthEstimator
from barflow.llm.queries import read_table
from barflow.llm.secrets import (
    FORMAT_KINDS,
    SecretScanner,
    build_corpus_scanner,
    find_secrets,
    redact_secrets,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_id, make_docs, make_text

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def reference_scan(text):
    matches = [
        ("assign", m)
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 8
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(((kind, *m.span()) for kind, m in matches), key=lambda span: span[1])


@pytest.mark.parametrize(
    ("value", "patterns"),
    [
        ("Dr4gon1987", ["word", "date"]),
        ("summer24.12.2003", ["word", "date"]),
        ("qwertyuiop", ["keyboard"]),
        ("xk7xk7xk7xk7", ["repeat"]),
        ("monkeyQ#8zasdfgh", ["word", "brute", "keyboard"]),
        ("", []),
    ],
)
def test_segments_values_by_pattern(value, patterns):
    assert [
        segment.pattern for segment in StrengthEstimator().cheapest(value)[1]
    ] == patterns


@given(
    st.lists(
        st.sampled_from(["love", "P@ss", "1999", "asdf", "zz", "Q", "7", "é"]),
        max_size=6,
    )
)
@settings(deadline=None)
def test_segmentation_minimizes_entropy(parts):
    value = "".join(parts)
    estimator = StrengthEstimator()
    matchers = (
        estimator._words,
        estimator._repeats,
        guessing._match_dates,
        guessing._match_keyboard_walks,
    )
    matches = [match for matcher in matchers for match in matcher(value)]

    @cache
    def min_bits_from(start):
        ends = range(start + 1, len(value) + 1)
        options = [
            (end, sum(map(guessing.brute_force_bits, value[start:end]))) for end in ends
        ]
        options += [
            (match.end, match.bits) for match in matches if match.start == start
        ]
        return min((bits + 1 + min_bits_from(end) for end, bits in options), default=-1)

    bits, segments = estimator.cheapest(value)
    assert bits == pytest.approx(max(min_bits_from(0), 0))
    assert "".join(value[segment.start : segment.end] for segment in segments) == value


def test_scores_large_value_in_bounded_memory_without_truncation():
    value = "a" * 5_000_000
    estimator = StrengthEstimator()
    tracemalloc.start()
    bits, _ = estimator.price(value)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < len(value) and bits < 64
    assert estimator.price(value + "kT9#vq2$Lm8x")[0] > bits + 40


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("pwd=Dr4gon1987;", [("weak", "Dr4gon1987")]),
        ("My password is kT9#vq2$Lm8x.", [("strong", "kT9#vq2$Lm8x")]),
        ("Use password=kT9vq2Lm8x.", [("assign", "password=kT9vq2Lm8x.")]),
        ("db://app:summer2019@host/x", [("weak", "summer2019")]),
        ('passphrase = "tiger on a zinc roof"', [("strong", "tiger on a zinc roof")]),
        ("run --password hunter77 now", [("weak", "hunter77")]),
        ("The password is incorrect. The passphrase: patience. A bearer of news.", []),
        ("password: qwerty", [("weak", "qwerty")]),
        ("pwd: qwertyuiop", [("weak", "qwertyuiop")]),
        (
            "passphrase: correcthorsebatterystaple",
            [("weak", "correcthorsebatterystaple")],
        ),
        ("The password is Qwertyk.", [("weak", "Qwertyk")]),
        ("pwd: zokzokzok", [("weak", "zokzokzok")]),
        ("pwd: dragonzincmonkey", [("weak", "dragonzincmonkey")]),
        ("The token is missing. The secret is property. The password is required.", []),
        ("pwd=admin pwd=letmein", [("weak", "admin"), ("weak", "letmein")]),
        (
            "password=welcome db://root:password@h/x",
            [("weak", "welcome"), ("weak", "password")],
        ),
        ("The secret is answered. pwd=your_password pwd=xxxxxx pwd=put-it-here", []),
        ("The token is qzjxkvbwpmfhgtdlrncysu", [("strong", "qzjxkvbwpmfhgtdlrncysu")]),
        ("pwd=none pwd=**** pwd=${DB_PASS} pwd=<yours> pwd=changeme", []),
    ],
)
def test_distinguishes_credentials_from_placeholders(text, expected):
    assert [
        (s.kind, text[s.start : s.end]) for s in SecretScanner().scan(text)
    ] == expected


def test_known_formats_match_reference_scan(spark):
    parts = [
        "PassWord",
        "to\u212aen",
        "api_key",
        "token",
        "AKIA",
        "Z9Z9Z9Z9",
        "0123456789abcdef",
    ]
    parts += [*"==: \"'é😀\n", "pwd=a!b2C3", "x://u:p4ss!w@"]
    texts = ["".join(random.Random(n).choices(parts, k=25)) for n in range(600)]
    texts += [*EDGE_CASE_TEXTS, make_text(1, 40_000) + " token=" + "ab12" * 5000]
    rows_by_id = index_by_id(
        find_secrets(make_docs(spark, enumerate(texts)).withColumn("secrets", lit(1)))
    )
    for doc_id, text in enumerate(texts):
        secrets = rows_by_id[doc_id].secrets
        assert [s[:3] for s in secrets if s.kind in FORMAT_KINDS] == reference_scan(
            text or ""
        )
        assert secrets == SecretScanner().scan(text or "")
    assert {s.kind for row in rows_by_id.values() for s in row.secrets} >= set(
        FORMAT_KINDS
    )


def test_scans_all_batches_of_large_partition_consistently(spark, data_dir):
    rows = find_secrets(read_table(spark, data_dir, "documents")).collect()
    expected = [reference_scan(row.text) for row in rows]
    assert sum(len(row.text) for row in rows) > 3 * BATCH_BYTES and any(expected[-200:])
    assert [[secret[:3] for secret in row.secrets] for row in rows] == expected


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = dict(
        enumerate([f'é token = "{"3f" * 20}" and pwd=Zq7#kk2', *EDGE_CASE_TEXTS])
    )
    redacted = dict(redact_secrets(make_docs(spark, texts)).collect())
    assert redacted == texts | {0: 'é token = "[REDACTED]" and pwd=[REDACTED]'}
    assert SecretScanner().scan(redacted[0]) == []


def test_scores_only_the_assigned_value():
    (secret,) = SecretScanner().scan('é Secret: "Dr4gon1987"')
    assert (secret.start, secret.value_start, secret.end) == (2, 11, 21)
    assert (secret.bits, secret.patterns) == (
        StrengthEstimator().cheapest("Dr4gon1987")[0],
        "word+date",
    )


def test_scores_complete_patterns_at_any_offset_in_long_value():
    estimator = StrengthEstimator()
    assert (
        estimator.price("xk7Q#9z!mp2" * 2000)[0]
        < estimator.price("xk7Q#9z!mp2")[0] + 11
    )
    for prefix_length in range(5033, 5042):
        expected = math.log2(26 * prefix_length) + 1 + estimator.price("dragon1987")[0]
        bits, patterns = estimator.price("z" * prefix_length + "dragon1987")
        assert (bits, patterns) == (pytest.approx(expected), "repeat+word+date")


def test_corpus_vocabulary_marks_password_weak_in_all_duplicate_rows(spark):
    rows = [(1, "pwd=zoltanquimby")] * 2 + [
        (2, "Zoltan Quimby, Zoltan."),
        *enumerate(EDGE_CASE_TEXTS, 3),
    ]
    docs = make_docs(spark, rows)
    assert [secret.kind for secret in SecretScanner().scan(rows[0][1])] == ["strong"]
    secrets = (
        find_secrets(docs, build_corpus_scanner(docs, 3))
        .select(inline("secrets"))
        .collect()
    )
    assert [(secret.kind, secret.start, secret.end) for secret in secrets] == [
        ("weak", 4, 16)
    ] * 2
