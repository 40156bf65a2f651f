"""Chunked token counts match each tokenizer library's count for the full text."""

import os
import random

import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import WordLevel

from barflow.llm.tokens import count_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, make_docs, make_text

pytestmark = pytest.mark.usefixtures("side_by_side")

FUZZ_ALPHABET = [*" " * 6, *"\n\n\t\r'.é語😀ß\u00a0\u2003\u3000\x85\x1c\u0301▁"]
FUZZ_ALPHABET += ["the", "s", "ll", "12", "ing", "<|endoftext|>", "<s>"]
FUZZ_TEXTS = [
    "".join(random.Random(seed).choices(FUZZ_ALPHABET, k=seed % 40))
    for seed in range(1500)
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *FUZZ_TEXTS,
    FUZZ_TEXTS[-1],
    make_text(1, 30_000),
    make_text(2, 500, "east"),
]


def reference_token_counts(path):
    texts = [text or "" for text in TEXTS]
    if path.endswith(".model"):
        return list(map(len, SentencePieceProcessor(model_file=path).encode(texts)))
    tokenizer = Tokenizer.from_file(path)
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_counts_match_full_text_tokenization(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    docs = make_docs(spark, enumerate(TEXTS)).withColumn("n_tokens", lit("clashes"))
    rows = sorted(count_tokens(docs, path).drop("text").collect())
    assert [row.n_tokens for row in rows] == reference_token_counts(path)
    assert [row.n_bytes for row in rows] == [
        len((text or "").encode()) for text in TEXTS
    ]


def test_text_is_not_chunked_when_tokenizer_merges_across_spaces(spark, tmp_path):
    tokenizer = Tokenizer(WordLevel({"?": 0}, unk_token="?"))
    tokenizer.enable_padding(length=9)
    tokenizer.save(path := str(tmp_path / "one_token.json"))
    assert (
        count_tokens(make_docs(spark, {1: make_text(1, 50)}), path).first().n_tokens
        == 1
    )


def test_unsupported_tokenizer_file_type_raises(spark):
    with pytest.raises(ValueError, match="ranks.txt"):
        count_tokens(make_docs(spark, {}), "ranks.txt")
