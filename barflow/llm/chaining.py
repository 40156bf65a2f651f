"""Find passages shared by two word sequences using collinear chaining of k-mer matches."""

from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np

from barflow.llm.arrays import equal_run_slices
from barflow.llm.words import hash_ngrams

# How many words may be skipped in each sequence to reach the next match, ordered by edit cost.
_SKIPS = sorted(
    product(range(5), repeat=2), key=lambda skips: (max(skips), -min(skips))
)


class Match(NamedTuple):
    """A run of ``count`` consecutive matching k-mers at ``start`` and ``source_start``."""

    start: int
    source_start: int
    count: int


class Passage(NamedTuple):
    """The word span ``[start, end)``, aligned to a source span with ``edits`` edit operations."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int
    exact: list[tuple[int, int]]  # spans that match exactly

    @property
    def identity(self) -> float:
        """The sequence identity: one minus the edit count divided by the longer span's length."""
        return 1 - self.edits / max(
            self.end - self.start, self.source_end - self.source_start
        )


class KmerTable:
    """A k-mer index of a source sequence, sorted lazily on first use."""

    def __init__(self, words: np.ndarray, size: int):
        self.words, self.size = words, size

    def matches(self, words: np.ndarray) -> tuple[list[Match], bool]:
        """Return the matches for ``words`` in order, and whether any k-mer match was ambiguous.

        The n-th occurrence of a k-mer is paired with its n-th occurrence in the source, wrapping
        around if the source has fewer. Repetitive text thus yields at most one match per word.
        """
        order, source_kmers = self._sorted
        kmers = hash_ngrams(words, self.size)
        first_slots = np.searchsorted(source_kmers, kmers)
        hit_counts = np.searchsorted(source_kmers, kmers, "right") - first_slots
        starts = np.flatnonzero(hit_counts)
        slots = first_slots[starts]
        ambiguous = hit_counts.max(initial=0) > 1
        if ambiguous:
            by_kmer = np.argsort(slots, kind="stable")
            occurrence = np.arange(len(slots)) - np.searchsorted(
                slots[by_kmer], slots[by_kmer]
            )
            slots[by_kmer] += occurrence % hit_counts[starts[by_kmer]]
        source_starts = order[slots]
        ranks = np.arange(len(starts))
        diagonals = equal_run_slices(((starts - ranks) << 32) + source_starts - ranks)
        runs = [
            (int(starts[d.start]), int(source_starts[d.start]), d.stop - d.start)
            for d in diagonals
        ]
        return [Match(*run) for run in runs], ambiguous

    @cached_property
    def _sorted(self) -> tuple[np.ndarray, np.ndarray]:
        kmers = hash_ngrams(self.words, self.size)
        order = np.argsort(kmers, kind="stable")
        return order, kmers[order]


class MaxFenwickTree:
    """A Fenwick tree for prefix maximum queries."""

    def __init__(self, size: int, min_value: tuple):
        self._size = size
        self._lowest = min_value
        self._nodes = {}

    def store(self, position: int, value: tuple) -> None:
        """Record ``value`` at a 1-based ``position`` no greater than the tree size."""
        while position <= self._size:
            self._nodes[position] = max(self._nodes.get(position, value), value)
            position += position & -position

    def largest_up_to(self, position: int) -> tuple:
        """Return the maximum value stored at or before ``position``."""
        best = self._lowest
        while position:
            best = max(best, self._nodes.get(position, best))
            position &= position - 1
        return best


def find_chains(
    matches: Sequence[Match], size: int, gap_cost: float
) -> Iterator[list[Match]]:
    """Yield disjoint chains of collinear matches, highest score first.

    A chain's score is its number of matched words minus ``gap_cost`` for every position skipped in
    either sequence. The gap penalty separates into one term per match, so finding the best
    predecessor is a prefix maximum query and chaining takes O(n log n).
    """
    if len(matches) < 2:
        yield from ([match] for match in matches)
        return
    tree = MaxFenwickTree(max(m.source_start + m.count for m in matches), (-np.inf, -1))
    scores, predecessors = [], []
    for index, (start, source_start, count) in enumerate(matches):
        prefix_max, predecessor = tree.largest_up_to(source_start)
        gain = prefix_max - gap_cost * (start + source_start)
        scores.append(count + size - 1 + max(gain, 0))
        predecessors.append(predecessor if gain > 0 else None)
        end_sum = start + source_start + 2 * count
        tree.store(source_start + count, (scores[index] + gap_cost * end_sum, index))

    visited = {None}
    for index in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def align_chain(
    chain: Sequence[Match],
    words: np.ndarray,
    source: KmerTable,
    max_gap: int,
    min_identity: float,
) -> Iterator[Passage]:
    """Align a chain's gaps, splitting at the costliest until each part meets ``min_identity``."""
    tail, edits, splits = source.size - 1, [], [0]
    for index, (left, right) in enumerate(pairwise(chain), 1):
        start = left.start + left.count
        source_start = left.source_start + left.count
        n_matched = min(tail, right.start - start, right.source_start - source_start)
        gap = words[start + n_matched : right.start]
        source_gap = source.words[source_start + n_matched : right.source_start]
        if max(len(gap), len(source_gap)) > max_gap:
            splits.append(index)
            edits.append(0)
        else:
            edits.append(edit_distance(gap.tolist(), source_gap.tolist()))

    parts = list(pairwise([*splits, len(chain)]))
    while parts:
        low, high = parts.pop()
        exact = [
            (match.start, match.start + match.count + tail) for match in chain[low:high]
        ]
        source_span = chain[low].source_start, sum(chain[high - 1][1:]) + tail
        span = exact[0][0], exact[-1][1]
        passage = Passage(*span, *source_span, sum(edits[low : high - 1]), exact)
        if passage.identity >= min_identity:
            yield passage
        else:
            # Break ties toward the middle gap to keep the number of iterations small.
            split = max(
                range(low + 1, high),
                key=lambda i: (edits[i - 1], min(i - low, high - i)),
            )
            parts += (low, split), (split, high)


def extend_passage(
    passage: Passage,
    words: np.ndarray,
    source: np.ndarray,
    max_words: int,
    min_identity: float,
) -> Passage:
    """Extend each end by up to ``max_words`` words, covering text where edits break every k-mer."""
    start, end, source_start, source_end, edits, exact = passage
    before = _find_extensions(
        words[:start][::-1][:max_words], source[:source_start][::-1][:max_words]
    )
    after = _find_extensions(
        words[end : end + max_words], source[source_end : source_end + max_words]
    )
    candidates = (
        Passage(
            start - a, end + x, source_start - b, source_end + y, edits + c + z, exact
        )
        for (a, b, c), (x, y, z) in product(before, after)
    )
    valid = (
        candidate for candidate in candidates if candidate.identity >= min_identity
    )
    return max(
        valid, key=lambda candidate: (candidate.end - candidate.start, -candidate.edits)
    )


def _find_extensions(
    words: np.ndarray, source: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Yield candidate extensions as ``(length, source_length, edits)``.

    Each step greedily advances to the nearest matching word. An extension needs at least one match
    for every two edits, which rarely happens by chance.
    """
    words, source = words.tolist(), source.tolist()
    length = source_length = edits = n_matched = 0
    while True:
        if 2 * n_matched >= edits:
            yield length, source_length, edits
        for skip, source_skip in _SKIPS:
            pos = length + skip
            source_pos = source_length + source_skip
            if (
                pos < len(words)
                and source_pos < len(source)
                and words[pos] == source[source_pos]
            ):
                break
        else:
            return
        length, source_length = pos + 1, source_pos + 1
        edits = edits + max(skip, source_skip)
        n_matched = n_matched + 1


def edit_distance(a: Sequence, b: Sequence) -> int:
    """Return the Levenshtein distance between two sequences."""
    row = list(range(len(b) + 1))
    for i, left in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, right in enumerate(b, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (left != right)
            )
    return row[-1]
