"""Detect verbatim and paraphrased benchmark items in documents.

Candidates are generated by cosine similarity between document windows and benchmark passages in a
latent semantic space. A window that shares a word n-gram with an item is a candidate regardless of
similarity, so detecting verbatim copies does not depend on the embedding. Each candidate is then
verified on its tokens, using its longest common subsequence (LCS) with the item and whether it
contains the item's answer.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    make_valid_utf8,
    octet_length,
    regexp_extract,
    struct,
)

from barflow.llm.arrays import (
    slices_by_weight,
    lengths_to_offsets,
    offsets_to_row_ids,
    concat_ranges,
    reduce_rows,
)
from barflow.llm.frames import annotate, temp_column_name, valid_text
from barflow.llm.latent import PASSAGE_WORDS, LatentSpace, SparseRows, fit_latent_space
from barflow.llm.words import TokenizedTexts, hash_ngrams, words_or_characters

_LEAKS_TYPE = (
    "array<struct<overlap double, item_id long, cosine double, answered boolean>>"
)
_ANSWER_PATTERN = r"(?is)\banswer\s*:\s*(.+)$"
_FALLBACK_ANSWER_WORDS = 3
_PASSAGES_AT_BASE_RANK = 512
_SCORES_PER_BATCH = 1 << 20
_NGRAM_WORDS = 8

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for detecting a benchmark item in a document.

    A window is a candidate if its cosine similarity with a passage of the item is at least
    ``min_cosine``, its projection onto that passage is at least ``min_weight`` times the passage's
    norm, and it contains enough of the passage's words in order to be part of a leak. A window that
    shares an 8-gram with the item, or contains all of a shorter item, is also a candidate. The
    latent space has ``rank`` dimensions, plus a third of that for every doubling of the benchmark
    beyond 512 passages, which keeps false-positive candidates rare.

    A candidate is a leak if at least the fraction ``min_overlap`` of the item's words occur in
    order in the surrounding text. The threshold is ``min_overlap_with_answer`` if the answer is
    also present. An excerpt of ``min_excerpt_words`` consecutive words is a leak regardless of item
    length. Items shorter than ``min_item_words`` require a full, word-for-word match. Those that
    also have fewer than ``min_item_bytes`` UTF-8 bytes of letters and digits are skipped because
    they could match by chance; see :func:`get_ignored_items`.
    """

    rank: int = 96
    min_cosine: float = 0.3
    min_weight: float = 0.25
    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.45
    min_excerpt_words: int = 13
    min_item_words: int = 6
    min_item_bytes: int = 15


class Leak(NamedTuple):
    """A benchmark item detected in a document."""

    overlap: float
    item_id: int | None
    cosine: float
    answered: bool


class _BenchmarkItem(NamedTuple):
    item_id: int | None
    words: np.ndarray
    answer: np.ndarray


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    max_benchmark_bytes: int = 64 << 20,
) -> DataFrame:
    """Add a ``leaks`` column with one :class:`Leak` per benchmark item found in the text.

    Leaks are sorted by overlap descending, then by item id. The array is empty if the text is null
    or empty, or if the benchmark is empty.

    ``benchmark`` has the columns ``item_id``, ``text`` and optionally ``answer``. A missing answer
    falls back to the text after "Answer:", then to the item's last three words. Text is tokenized
    into lowercase alphanumeric words, or into characters for scripts without spaces. Items are
    deduplicated, and the number skipped (see :func:`get_ignored_items`) is logged.

    The documents are scanned three times regardless of benchmark size, and every task holds the
    full benchmark in memory. A benchmark larger than ``max_benchmark_bytes`` raises ``ValueError``;
    in that case, search each of its suites separately.
    """
    items, texts = _collect_items(benchmark, rule, max_benchmark_bytes)
    if not items:
        return docs.withColumn("leaks", array().cast(_LEAKS_TYPE))
    n_passages = sum(math.ceil(len(item.words) / PASSAGE_WORDS) for item in items)
    doublings = max(math.log2(n_passages / _PASSAGES_AT_BASE_RANK), 0)
    rank = round(rule.rank * (1 + doublings / 3))
    space = fit_latent_space(docs, words_or_characters(texts), rank)
    return annotate(
        docs, _LeakSearcher(items, space, rule).search, f"leaks {_LEAKS_TYPE}"
    )


def get_ignored_items(benchmark: DataFrame, rule: LeakRule = LeakRule()) -> DataFrame:
    """Return the benchmark rows that are skipped because their text is missing or too short."""
    searchable_col = temp_column_name()
    flagged_df = annotate(
        benchmark,
        lambda texts: [_is_long_enough(texts, rule)],
        f"{searchable_col} boolean",
    )
    return flagged_df.where(~col(searchable_col)).drop(searchable_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop rows in which :func:`find_leaks` detects a leak, leaving the other rows unchanged."""
    row_col = temp_column_name()
    leaks_df = find_leaks(
        docs.select(struct("*").alias(row_col), "text"), benchmark, rule
    )
    return leaks_df.where(F.size("leaks") == 0).select(f"{row_col}.*")


def common_subsequence_length(a: Sequence, b: Sequence) -> int:
    """Return the LCS length, using the bit-parallel algorithm of Crochemore et al. (2001)."""
    position_masks: dict = {}
    for position, word in enumerate(a):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(a)) - 1
    for mask in filter(None, map(position_masks.get, b)):
        matched = unmatched & mask
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(a) - unmatched.bit_count()


def _is_long_enough(texts: pa.Array, rule: LeakRule) -> np.ndarray:
    tokens = words_or_characters(texts)
    token_bytes = reduce_rows(np.add, tokens.ends - tokens.starts, tokens.bounds)
    return (tokens.counts >= rule.min_item_words) | (token_bytes >= rule.min_item_bytes)


def _collect_items(
    benchmark: DataFrame, rule: LeakRule, max_bytes: int
) -> tuple[list[_BenchmarkItem], pa.Array]:
    answer = regexp_extract(valid_text(), _ANSWER_PATTERN, 1)
    if "answer" in benchmark.columns:
        answer = coalesce(make_valid_utf8(col("answer").cast("string")), answer)
    items_df = benchmark.select(
        col("item_id").cast("long"), valid_text(), answer.alias("answer")
    )
    items_df = items_df.distinct()
    total_bytes = (
        items_df.agg(F.sum(octet_length(concat_ws("", "text", "answer")) + 16)).first()[
            0
        ]
        or 0
    )
    if total_bytes > max_bytes:
        raise ValueError(
            f"the benchmark has {total_bytes} bytes, and tasks may hold only {max_bytes}"
        )
    all_items = items_df.toArrow().sort_by(
        [(name, "ascending") for name in items_df.columns]
    )
    searchable = all_items.filter(
        _is_long_enough(all_items["text"].combine_chunks(), rule)
    )
    if len(searchable) < len(all_items):
        log.warning(
            "%d benchmark items are too short to search for",
            len(all_items) - len(searchable),
        )
    ids, texts, answers = (column.combine_chunks() for column in searchable.columns)
    tokenized = map(words_or_characters, (texts, answers))
    hashes_by_row = (
        [t.hashes[start:end] for start, end in pairwise(t.bounds)] for t in tokenized
    )
    items = [
        _BenchmarkItem(
            item_id, words, answer if len(answer) else words[-_FALLBACK_ANSWER_WORDS:]
        )
        for item_id, words, answer in zip(ids.to_pylist(), *hashes_by_row, strict=True)
    ]
    return items, texts


class _NgramIndex:
    """Inverted index from each n-gram of ``size`` words to its first offset in each item."""

    def __init__(self, items: dict[int, np.ndarray], size: int):
        ngrams = [
            np.unique(hash_ngrams(words, size), return_index=True)
            for words in items.values()
        ]
        hashes, offsets = map(np.concatenate, zip(*ngrams, strict=True))
        order = np.argsort(hashes, kind="stable")
        unique_hashes, counts = np.unique(hashes, return_counts=True)
        self.size = size
        self.hashes = pd.Index(unique_hashes)
        self.bounds = lengths_to_offsets(counts)
        self.items = np.repeat(
            list(items), [len(item_hashes) for item_hashes, _ in ngrams]
        )[order]
        self.offsets = offsets[order]

    def find(self, tokens: TokenizedTexts) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text, position, item, offset) for one shared n-gram per text-item alignment."""
        slots = self.hashes.get_indexer(hash_ngrams(tokens.hashes, self.size))
        positions = np.flatnonzero(slots >= 0)
        positions = positions[
            tokens.text_of(positions) == tokens.text_of(positions + self.size - 1)
        ]
        starts = self.bounds[slots[positions]]
        counts = self.bounds[slots[positions] + 1] - starts
        for chunk in slices_by_weight(counts, _SCORES_PER_BATCH):
            postings = concat_ranges(starts[chunk], counts[chunk])
            position = np.repeat(positions[chunk], counts[chunk])
            text_idx = tokens.text_of(position)
            item_idx = self.items[postings]
            offset = self.offsets[postings]
            _, unique_indices = np.unique(
                [text_idx, item_idx, position - offset], axis=1, return_index=True
            )
            columns = text_idx, position - tokens.bounds[text_idx], item_idx, offset
            yield from zip(
                *(column[unique_indices].tolist() for column in columns), strict=True
            )


class _LeakSearcher:
    """Searches texts for benchmark items, which it splits into passages and embeds."""

    def __init__(self, items: list[_BenchmarkItem], space: LatentSpace, rule: LeakRule):
        self.items = items
        self.space = space
        self.rule = rule
        item_lengths = np.array([len(item.words) for item in items])
        passage_counts = -(-item_lengths // PASSAGE_WORDS)
        self.first_passages = lengths_to_offsets(passage_counts)
        self.item_of = offsets_to_row_ids(self.first_passages)
        # Align each item's last passage with the end of the item to avoid a short trailing passage.
        lengths = np.minimum(item_lengths, PASSAGE_WORDS)[self.item_of]
        self.offsets = np.minimum(
            concat_ranges(0, passage_counts) * PASSAGE_WORDS,
            item_lengths[self.item_of] - lengths,
        )
        term_ids = np.searchsorted(
            space.vocabulary.hashes, np.concatenate([i.words for i in items])
        )
        term_ids = term_ids[
            concat_ranges(
                lengths_to_offsets(item_lengths)[self.item_of] + self.offsets, lengths
            )
        ]
        term_matrix = SparseRows(
            offsets_to_row_ids(lengths_to_offsets(lengths)), term_ids, len(lengths)
        ).binary()
        vectors = term_matrix.times(space.term_vectors)
        norms = np.maximum(np.linalg.norm(vectors, axis=1), np.float32(1e-9))
        self.directions = vectors / norms[:, None]
        self.least = norms * np.float32(rule.min_weight)
        ngram_sizes = np.minimum(
            item_lengths, min(_NGRAM_WORDS, rule.min_excerpt_words)
        )
        self.runs = [
            _NgramIndex(
                {i: items[i].words for i in np.flatnonzero(ngram_sizes == size)}, size
            )
            for size in np.unique(ngram_sizes).tolist()
        ]

    def search(self, texts: pa.Array) -> list[list[list[Leak]]]:
        tokens = words_or_characters(texts)
        passage_vectors, bounds = self.space.embed(tokens)
        # A window spans two consecutive passages, so it can fully contain any passage of an item.
        next_vectors = np.roll(passage_vectors, -1, axis=0)
        next_vectors[bounds[1:][np.diff(bounds) > 0] - 1] = 0
        window_to_text = offsets_to_row_ids(bounds)
        best_leaks = [{} for _ in range(len(texts))]
        checked = set()
        window_vectors = passage_vectors + next_vectors
        for window_idx, passage_idx, cosine in self._candidates(window_vectors):
            text_idx = window_to_text[window_idx]
            item_idx = self.item_of[passage_idx]
            text_hashes = tokens.hashes[
                tokens.bounds[text_idx] : tokens.bounds[text_idx + 1]
            ]
            start = (window_idx - bounds[text_idx]) * PASSAGE_WORDS
            item_length = len(self.items[item_idx].words)
            # An item's passages all point to the same occurrence, so verify it only once.
            occurrence_key = (
                text_idx,
                item_idx,
                8 * (start - self.offsets[passage_idx]) // item_length,
            )
            if occurrence_key in checked or not self._holds_passage(
                text_hashes, start, passage_idx
            ):
                continue
            checked.add(occurrence_key)
            if leak := self._check(text_hashes, start, passage_idx, cosine):
                best_leaks[text_idx][item_idx] = max(
                    leak, best_leaks[text_idx].get(item_idx, leak)
                )
        for text_idx, window_idx, passage_idx in self._sharing_a_run(tokens):
            item_idx = self.item_of[passage_idx]
            vector = window_vectors[bounds[text_idx] + window_idx]
            cosine = float(
                vector
                @ self.directions[passage_idx]
                / max(np.linalg.norm(vector), 1e-9)
            )
            text_hashes = tokens.hashes[
                tokens.bounds[text_idx] : tokens.bounds[text_idx + 1]
            ]
            if leak := self._check(
                text_hashes, window_idx * PASSAGE_WORDS, passage_idx, min(cosine, 1.0)
            ):
                best_leaks[text_idx][item_idx] = max(
                    leak, best_leaks[text_idx].get(item_idx, leak)
                )
        # Items are sorted by id, so breaking ties by index breaks them by id.
        ranked = (
            sorted((-leak.overlap, i, leak) for i, leak in by_item.items())
            for by_item in best_leaks
        )
        return [[[leak for *_, leak in leaks] for leaks in ranked]]

    def _sharing_a_run(self, tokens: TokenizedTexts) -> set[tuple[int, int, int]]:
        """Return the (text, window within the text, passage) candidates found by n-gram matching."""
        candidates = set()
        for index in self.runs:
            for text_idx, position, item_idx, offset in index.find(tokens):
                passage_idx = (
                    int(self.first_passages[item_idx]) + offset // PASSAGE_WORDS
                )
                start = max(position - offset + int(self.offsets[passage_idx]), 0)
                candidates.add((text_idx, start // PASSAGE_WORDS, passage_idx))
        return candidates

    def _candidates(
        self, window_vectors: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        batch_size = max(1, _SCORES_PER_BATCH // len(self.directions))
        for start in range(0, len(window_vectors), batch_size):
            projections = window_vectors[start : start + batch_size] @ self.directions.T
            rows, passages = np.divmod(
                np.flatnonzero(projections >= self.least), len(self.least)
            )
            cosines = projections[rows, passages] / np.linalg.norm(
                window_vectors[start + rows], axis=1
            )
            is_similar = cosines >= self.rule.min_cosine
            columns = (
                start + rows[is_similar],
                passages[is_similar],
                np.minimum(cosines[is_similar], 1),
            )
            yield from zip(*(column.tolist() for column in columns), strict=True)

    def _holds_passage(
        self, text_hashes: np.ndarray, start: int, passage_idx: int
    ) -> bool:
        words = self.items[self.item_of[passage_idx]].words[
            self.offsets[passage_idx] :
        ][:PASSAGE_WORDS]
        region = text_hashes[
            max(start - PASSAGE_WORDS // 2, 0) : start + PASSAGE_WORDS * 5 // 2
        ]
        lcs_length = common_subsequence_length(words.tolist(), region.tolist())
        return lcs_length / len(words) >= min(
            self.rule.min_overlap, self.rule.min_overlap_with_answer
        )

    def _check(
        self, text_hashes: np.ndarray, start: int, passage_idx: int, cosine: float
    ) -> Leak | None:
        item = self.items[self.item_of[passage_idx]]
        words_before = int(self.offsets[passage_idx])
        words_after = max(len(item.words) - words_before - PASSAGE_WORDS, 0) + len(
            item.answer
        )
        # Extend the region to cover the rest of the item, allowing for a paraphrase 50% longer.
        region_start = start - words_before * 3 // 2
        region_end = start + 2 * PASSAGE_WORDS + words_after * 3 // 2
        region = text_hashes[max(region_start, 0) : region_end]
        lcs_length = common_subsequence_length(
            *sorted((item.words.tolist(), region.tolist()), key=len)
        )
        overlap = lcs_length / len(item.words)
        has_answer = item.answer.tobytes() in region.tobytes()
        min_overlap = (
            self.rule.min_overlap_with_answer if has_answer else self.rule.min_overlap
        )
        ngram_size = self.rule.min_excerpt_words
        if len(item.words) < self.rule.min_item_words:
            min_overlap = math.inf
            ngram_size = len(item.words)
        if overlap >= min_overlap or (
            lcs_length >= ngram_size
            and _has_common_ngram(item.words, region, ngram_size)
        ):
            return Leak(overlap, item.item_id, cosine, has_answer)
        return None


def _has_common_ngram(a: np.ndarray, b: np.ndarray, ngram_size: int) -> bool:
    return np.isin(hash_ngrams(a, ngram_size), hash_ngrams(b, ngram_size)).any()
