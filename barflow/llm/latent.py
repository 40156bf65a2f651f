"""Latent semantic analysis (LSA) for finding benchmark passages in a corpus.

The TF-IDF matrix has one row per corpus or benchmark passage. Its columns are limited to the
benchmark vocabulary, since no other word can contribute to a match. Benchmark rows are upweighted
so that a large corpus does not dominate them. The leading right singular vectors come from a
randomized SVD (Halko, Martinsson and Tropp, 2011) in which Spark computes every product with the
matrix. Only vocabulary-sized aggregates leave the executors.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.arrays import lengths_to_offsets, to_list_array, to_matrix
from barflow.llm.frames import map_batches, elementwise_sum, text_slices, valid_text
from barflow.llm.words import TokenizedTexts, words_or_characters

PASSAGE_WORDS = 32
# SVD truncation preserves common terms and shrinks rare ones, so upweight rare terms to compensate.
_IDF_POWER = 2
_OVERSAMPLING = 8
_BENCHMARK_TO_CORPUS = 4.0
_PRODUCT_BYTES = 1 << 20


class SparseRows(NamedTuple):
    """A sparse count matrix in coordinate format, with one entry per occurrence, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    n_rows: int

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, batching rows that have the same number of entries."""
        lengths = np.bincount(self.rows, minlength=self.n_rows)
        offsets = lengths_to_offsets(lengths)
        product = np.zeros((self.n_rows, dense.shape[1]), dense.dtype)
        for length in np.unique(lengths[lengths > 0]).tolist():
            rows = np.flatnonzero(lengths == length)
            columns = self.columns[offsets[rows] + np.arange(length)[:, None]]
            product[rows] = dense.take(columns, axis=0).sum(axis=0)
        return product

    def transposed(self, n_columns: int) -> "SparseRows":
        """Return the transposed matrix."""
        packed = np.sort((self.columns << 32) | self.rows)
        return SparseRows(packed >> 32, packed & 0xFFFFFFFF, n_columns)

    def binary(self) -> "SparseRows":
        """Clip counts to one so that a repeated word cannot dominate its passage."""
        packed = np.sort((self.rows << 32) | self.columns)
        packed = packed[np.diff(packed, prepend=-1) != 0]
        return SparseRows(packed >> 32, packed & 0xFFFFFFFF, self.n_rows)


@dataclass(frozen=True)
class Vocabulary:
    """Distinct word hashes; the index of a hash is its term ID."""

    hashes: np.ndarray

    def passages(self, words: TokenizedTexts) -> tuple[SparseRows, np.ndarray]:
        """Split texts into consecutive passages and return term counts and per-text offsets."""
        offsets = lengths_to_offsets(-(-words.counts // PASSAGE_WORDS))
        term_ids = self._index.get_indexer(words.hashes)
        in_vocab = np.flatnonzero(term_ids >= 0)
        shifts = offsets[:-1] * PASSAGE_WORDS - words.bounds[:-1]
        positions = in_vocab + np.repeat(
            shifts, np.diff(np.searchsorted(in_vocab, words.bounds))
        )
        return (
            SparseRows(
                positions // PASSAGE_WORDS, term_ids[in_vocab], int(offsets[-1])
            ),
            offsets,
        )

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.hashes)


class LatentSpace(NamedTuple):
    """IDF-weighted term vectors. A passage embedding is the sum over its distinct terms."""

    vocabulary: Vocabulary
    term_vectors: np.ndarray

    def embed(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the passage embeddings and their per-text offsets."""
        counts, offsets = self.vocabulary.passages(words)
        return counts.binary().times(self.term_vectors), offsets


def fit_latent_space(
    docs: DataFrame, benchmark: TokenizedTexts, rank: int, power_iterations: int = 0
) -> LatentSpace:
    """Fit the latent space, scanning ``docs`` once for the IDF and once per matrix product."""
    texts = docs.select(valid_text())
    vocabulary = Vocabulary(np.unique(benchmark.hashes))
    n_terms = len(vocabulary.hashes)
    benchmark_counts, _ = vocabulary.passages(benchmark)
    passage_freqs, n_passages = _passage_frequencies(texts, vocabulary)
    idf = np.log(
        (n_passages + benchmark_counts.n_rows + 1)
        / (passage_freqs + _count_passages_per_term(benchmark_counts, n_terms))
    )
    idf **= _IDF_POWER
    # Normalize so that every benchmark passage has the same total weight, regardless of length.
    masses = benchmark_counts.times(idf[:, None] ** 2)
    row_weights = max(masses.sum(), _BENCHMARK_TO_CORPUS * passage_freqs @ idf**2) / (
        masses * len(masses)
    )

    def multiply_by_gram(block: np.ndarray) -> np.ndarray:
        weighted = (idf[:, None] * block).astype(np.float32)
        benchmark_product = benchmark_counts.transposed(n_terms).times(
            row_weights * benchmark_counts.times(weighted)
        )
        return idf[:, None] * (
            benchmark_product + _corpus_gram_product(texts, vocabulary, weighted)
        )

    basis = leading_eigenvectors(multiply_by_gram, n_terms, rank, power_iterations)
    return LatentSpace(vocabulary, (idf[:, None] * basis).astype(np.float32))


def leading_eigenvectors(
    multiply_by_gram: Callable[[np.ndarray], np.ndarray],
    size: int,
    rank: int,
    power_iterations: int,
) -> np.ndarray:
    """Return the leading right singular vectors of A, given a function that applies ``A.T @ A``.

    The Nystrom approximation reuses the last product, saving one pass over the standard method.
    """
    sketch = np.random.default_rng(0).standard_normal(
        (size, min(rank + _OVERSAMPLING, size))
    )
    for _ in range(power_iterations + 1):
        basis = np.linalg.qr(sketch).Q
        sketch = multiply_by_gram(basis)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    is_significant = eigenvalues > 1e-6 * eigenvalues.max()
    factor = sketch @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    return np.linalg.svd(factor, full_matrices=False).U[:, :rank]


def _iter_term_counts(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[SparseRows]:
    for texts in (batch["text"] for batch in batches):
        for row_slice in text_slices(texts, _PRODUCT_BYTES):
            yield vocabulary.passages(words_or_characters(texts[row_slice]))[0]


def _count_passages_per_term(counts: SparseRows, n_terms: int) -> np.ndarray:
    """Count the passages that contain each term."""
    term_ids, passage_ids, _ = counts.transposed(n_terms)
    is_new_pair = (
        np.diff(term_ids, prepend=-1) | np.diff(passage_ids, prepend=-1)
    ) != 0
    return np.bincount(term_ids[is_new_pair], minlength=n_terms)


def _passage_frequencies(
    texts: DataFrame, vocabulary: Vocabulary
) -> tuple[np.ndarray, int]:
    n_terms = len(vocabulary.hashes)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        # The extra last element stores the total passage count.
        totals = np.zeros(n_terms + 1, np.int64)
        for counts in _iter_term_counts(batches, vocabulary):
            totals += np.append(
                _count_passages_per_term(counts, n_terms), counts.n_rows
            )
        yield np.flatnonzero(totals), totals[totals > 0]

    sums = (
        map_batches(texts, count_partition, "term long, n long")
        .groupBy("term")
        .agg(F.sum("n"))
        .toArrow()
    )
    totals = np.zeros(n_terms + 1, np.int64)
    totals[np.asarray(sums[0])] = sums[1]
    return totals[:-1], int(totals[-1])


def _corpus_gram_product(
    texts: DataFrame, vocabulary: Vocabulary, block: np.ndarray
) -> np.ndarray:
    """Compute ``C.T @ C @ block``, where C is the passage-term count matrix of the corpus."""

    def multiply_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        total = np.zeros(block.shape)
        for counts in _iter_term_counts(batches, vocabulary):
            total += counts.transposed(len(block)).times(counts.times(block))
        term_ids = np.flatnonzero(total.any(axis=1))
        yield term_ids, to_list_array(total[term_ids].astype(np.float32))

    partial_sums = map_batches(
        texts, multiply_partition, "term long, values array<float>"
    )
    sums = (
        partial_sums.groupBy("term")
        .agg(elementwise_sum("values", block.shape[1]))
        .toArrow()
    )
    product = np.zeros(block.shape)
    product[np.asarray(sums["term"])] = to_matrix(sums["values"], block.shape[1])
    return product
