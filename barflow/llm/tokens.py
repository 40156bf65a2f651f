"""Count tokens in Arrow batches with a pretrained tokenizer, returning only the counts."""

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from barflow.llm.arrays import (
    slices_by_weight,
    lengths_to_offsets,
    byte_lengths,
    reduce_rows,
)
from barflow.llm.frames import annotate

_BATCH_BYTES = 16 << 20
_MAX_BYTES_PER_CALL = 1 << 16
_PROBE_TEXT = (
    "It's one of the 12 tests, in the end.\nA  b\n\nc (d) é 語。\n語 of a\tkind to be "
)

# Maps a UTF-8 lead byte to the character's byte length if it cannot be whitespace, otherwise to 0.
_VISIBLE_LENGTH = np.zeros(256, np.uint8)
_VISIBLE_LENGTH[0x21:0x7F] = 1
_VISIBLE_LENGTH[0xC3:0xE0] = 2
_VISIBLE_LENGTH[[0xE0, *range(0xE4, 0xEE)]] = 3


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each full text; both are 0 if it is missing.

    ``tokenizer_file`` is a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model``.
    It is read on the driver and sent to the executors. No BOS or EOS tokens are added, padding and
    truncation are disabled, and special tokens within a text get the library's default handling.

    Texts are split into chunks at safe boundaries: before a single space or newline between two
    visible characters. A long text therefore needs no more memory than many short ones, and
    duplicate chunks in a batch are encoded once. A span with no such boundary is not split.
    Splitting is disabled entirely if it changes the token count of a probe text.
    """
    path = Path(tokenizer_file)
    if path.suffix not in (".json", ".model"):
        raise ValueError(f"expected a .json or .model tokenizer, not {path.name}")
    counter = _TokenCounter(path.read_bytes(), is_sentencepiece=path.suffix == ".model")
    counter = replace(counter, cut_before=counter.safe_cuts())
    return annotate(
        docs, counter.measure, "n_bytes long, n_tokens long", limit=_BATCH_BYTES
    )


@dataclass(frozen=True)
class _TokenCounter:
    definition: bytes
    is_sentencepiece: bool
    cut_before: bytes = b""

    def measure(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return byte_lengths(texts), self._count(texts, self.cut_before)

    def safe_cuts(self) -> bytes:
        probe = pa.array([_PROBE_TEXT])
        unsplit_count = self._count(probe, b"")
        return next(
            delimiters
            for delimiters in (b" \n", b" ", b"")
            if self._count(probe, delimiters) == unsplit_count
        )

    def _count(self, texts: pa.Array, delimiters: bytes) -> np.ndarray:
        # SentencePiece prepends a space to each input, so strip each chunk's leading delimiter.
        prefix = " " if self.is_sentencepiece else ""
        texts = pc.binary_join_element_wise(prefix, texts.fill_null(""), "")
        chunks, offsets = _split_texts(texts, delimiters)
        dict_encoded = chunks.dictionary_encode()
        distinct_chunks = pc.utf8_slice_codeunits(dict_encoded.dictionary, len(prefix))
        batch_slices = slices_by_weight(
            byte_lengths(distinct_chunks), _MAX_BYTES_PER_CALL
        )
        token_counts = chain.from_iterable(
            self._lengths(distinct_chunks[s].to_pylist()) for s in batch_slices
        )
        tokens_per_chunk = np.fromiter(token_counts, np.int64)[
            np.asarray(dict_encoded.indices)
        ]
        return reduce_rows(np.add, tokens_per_chunk, offsets)

    @cached_property
    def _lengths(self) -> Callable[[list[str]], Iterator[int]]:
        if self.is_sentencepiece:
            tokenizer = SentencePieceProcessor(model_proto=self.definition)
            return lambda chunks: map(len, tokenizer.encode(chunks, num_threads=1))
        # Disable tokenizer parallelism because Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda chunks: map(
            len, tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
        )


def _split_texts(texts: pa.Array, delimiters: bytes) -> tuple[pa.Array, np.ndarray]:
    """Split a freshly built (unsliced) array into zero-copy chunks, with per-text chunk offsets."""
    offsets = lengths_to_offsets(byte_lengths(texts))
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8, offsets[-1])
    is_delimiter = np.zeros(len(data), bool)
    for delimiter in delimiters:
        is_delimiter[3:-1] |= data[3:-1] == delimiter
    candidates = np.flatnonzero(is_delimiter)
    after_visible = np.any(
        [_VISIBLE_LENGTH[data[candidates - n]] == n for n in (1, 2, 3)], axis=0
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[
        candidates[after_visible & (_VISIBLE_LENGTH[data[candidates + 1]] > 0)]
    ] = is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    chunks = pa.LargeStringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), buffer
    )
    return chunks, np.searchsorted(starts, offsets)
