"""Count n-grams with the stripes pattern: one map of next-word counts per fixed-length prefix."""

import string
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barflow.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    factorize,
    offsets_to_row_ids,
    concat_ranges,
    mix64,
    to_space_delimited_bytes,
)
from barflow.llm.words import tokenize_whitespace

# Catch-all key for occurrences of a prefix that cannot extend to a frequent phrase.
OTHER_WORDS_KEY = ""
# ``words`` is space-delimited. Each word has a prefix index in ``places`` and a count in ``counts``.
BUNDLE_COLUMNS = (
    "partition int, lang string, prefixes array<string>, places array<tinyint>, words string, "
    "counts array<int>"
)

_STRIPES_PER_BUNDLE = 128
_DELIMITERS = b".,;:!?\n\v\f\r"
_NORMALIZATION_TABLE = bytes.maketrans(
    b"\t" + _DELIMITERS + string.ascii_uppercase.encode(),
    b" " + b"\n" * len(_DELIMITERS) + string.ascii_lowercase.encode(),
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class PrefixFilter:
    """Selects which prefixes of ``size`` words get a stripe and how their stripes are sharded.

    ``bits`` is a blocked Bloom filter that sets three bits in one 64-bit word per phrase. It has no
    false negatives, so its size only affects the amount of wasted counting. ``shards`` maps each
    hot prefix's hash to its shard count, and all other prefixes use ``least_shards``.
    """

    size: int = 0
    bits: np.ndarray = field(default_factory=lambda: ~np.zeros(1, np.uint64))
    shards: Mapping[int, int] = field(default_factory=dict)
    least_shards: int = 1

    def admits(self, hashes: np.ndarray) -> np.ndarray:
        """Return whether each phrase may be frequent according to the Bloom filter."""
        block_idx, masks = bloom_positions(hashes, len(self.bits))
        return self.bits.take(block_idx) & masks == masks

    def shards_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the shard count for each prefix's stripe."""
        hot_idx = pc.index_in(
            hashes.view(np.int64), pa.array(list(self.shards), pa.int64())
        )
        return np.array([*self.shards.values(), self.least_shards])[
            np.asarray(hot_idx.fill_null(-1))
        ]


def bloom_positions(hashes: np.ndarray, n_blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's block index and bit mask. ``n_blocks`` must be a power of two."""
    one = np.uint64(1)
    masks = (
        one << (hashes & 63) | one << (hashes >> 6 & 63) | one << (hashes >> 12 & 63)
    )
    return (hashes >> 18 & n_blocks - 1).view(np.int64), masks


class Stripes(NamedTuple):
    """A batch of stripes, each mapping next word to count for one ``lang`` and ``prefix``.

    ``route`` is the partition key: the prefix hash, plus the shard index for sharded stripes.
    """

    lang: pa.Array
    prefix: pa.Array
    route: np.ndarray
    counters: pa.MapArray

    def bundles(self, n_partitions: int) -> tuple:
        """Pack stripes into ``BUNDLE_COLUMNS`` rows, grouped by language and partition.

        Most stripes have only one or two words, so per-row overhead would otherwise dominate.
        """
        partition = (self.route % n_partitions).view(np.int64)
        group_keys = partition << 32 | factorize(self.lang)[0]
        order = np.argsort(group_keys, kind="stable")
        prefix_idx = (
            concat_ranges(0, np.unique(group_keys, return_counts=True)[1])
            % _STRIPES_PER_BUNDLE
        )
        bundle_offsets = np.append(np.flatnonzero(prefix_idx == 0), len(order))
        offsets = np.asarray(self.counters.offsets)
        sizes = np.diff(offsets)[order]
        entries = concat_ranges(offsets[order], sizes)
        entry_offsets = lengths_to_offsets(sizes)[bundle_offsets]
        words = pa.ListArray.from_arrays(
            entry_offsets, self.counters.keys.take(entries)
        )
        return (
            partition[order[bundle_offsets[:-1]]],
            self.lang.take(order[bundle_offsets[:-1]]),
            pa.ListArray.from_arrays(bundle_offsets, self.prefix.take(order)),
            to_list_array(np.repeat(prefix_idx, sizes).astype(np.int8), entry_offsets),
            pc.binary_join(words, " "),
            pa.ListArray.from_arrays(entry_offsets, self.counters.items.take(entries)),
        )


class TokenizedBatch:
    """The flattened word sequence of a batch with ``text``, ``lang`` and ``lang_hash`` columns.

    Words are dictionary-encoded, so hash collisions cannot affect counts. Ids are assigned in hash
    order, which makes each hash range of a stripe a contiguous slice of its sorted entries.
    """

    def __init__(self, batch: pa.RecordBatch) -> None:
        data, byte_offsets = to_space_delimited_bytes(batch["text"])
        data = data.translate(_NORMALIZATION_TABLE)
        byte_values = np.frombuffer(data, np.uint8)
        is_delimiter = byte_values == ord("\n")
        edges = np.flatnonzero(
            np.diff(is_delimiter | (byte_values == ord(" ")), prepend=True)
        )
        starts = edges[0::2].copy()
        lengths = edges[1::2] - edges[0::2]
        buffers = pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(
            data.translate(None, b" \n")
        )
        ids, vocabulary = factorize(
            pa.LargeStringArray.from_buffers(len(starts), *buffers)
        )

        hashes = tokenize_whitespace(vocabulary).hashes
        order = np.argsort(hashes)
        self.ids = (np.argsort(order).astype(np.int32) + 1).take(ids)
        self.spellings = pa.concat_arrays(
            [pa.array([OTHER_WORDS_KEY]), vocabulary.take(order).cast("string")]
        )
        self.word_hashes = np.append(np.uint64(0), hashes[order])

        self.batch = batch
        self.bounds = np.searchsorted(starts, byte_offsets)
        self.text_of = offsets_to_row_ids(self.bounds)
        self._joined = np.ones(len(ids) + 1, bool)
        self._joined[np.searchsorted(starts, np.flatnonzero(is_delimiter))] = False
        self._joined[self.bounds] = False

    def phrase_hashes(self, size: int) -> np.ndarray:
        """Hash the language and the n-gram of ``size`` words starting at each position."""
        hashes = np.asarray(self.batch["lang_hash"]).view(np.uint64).take(self.text_of)
        word_hashes = self.word_hashes.take(self.ids)
        for offset in range(min(size, len(word_hashes))):
            hashes *= _HASH_MULTIPLIER
            hashes[: len(word_hashes) - offset] += word_hashes[offset:]
        return mix64(hashes)

    def fits(self, size: int) -> np.ndarray:
        """Return whether the ``size`` words from each position stay in one delimited segment."""
        in_segment = np.ones(len(self.ids), bool)
        for offset in range(1, min(size, len(in_segment) + 1)):
            in_segment[: len(in_segment) - offset + 1] &= self._joined[offset:]
        return in_segment

    def stripes(self, prefix_filter: PrefixFilter) -> Stripes | None:
        """Build a stripe for each prefix that passes the filter, or return None if none pass.

        A stripe counts every occurrence of its prefix. A next word gets its own entry only if the
        extended phrase minus its first word also passes, since a phrase is never more frequent
        than its suffix (Apriori pruning).
        """
        size = prefix_filter.size
        vocab_size = len(self.spellings)
        hashes = self.phrase_hashes(size)
        is_candidate = prefix_filter.admits(hashes) & self.fits(size)
        positions = np.flatnonzero(is_candidate)
        if not len(positions):
            return None
        can_extend = (self.fits(size + 1) & np.roll(is_candidate, -1)).take(positions)
        next_ids = self.ids.take(positions + size, mode="clip") * can_extend

        prefix_ids = factorize(self.batch["lang"])[0].take(self.text_of.take(positions))
        for offset in range(size):
            prefix_ids, _ = factorize(
                prefix_ids * vocab_size + self.ids.take(positions + offset)
            )
        prefix_positions = np.zeros(prefix_ids.max() + 1, np.int64)
        prefix_positions[prefix_ids] = positions

        entries, counts = np.unique(
            prefix_ids * vocab_size + next_ids, return_counts=True
        )
        prefix_ids, word_ids = np.divmod(entries, vocab_size)
        high_bits = (self.word_hashes.take(word_ids) >> 32).view(np.int64)
        shard_ids = (
            high_bits * prefix_filter.shards_of(hashes[prefix_positions])[prefix_ids]
            >> 32
        )
        stripe_starts = np.flatnonzero(
            np.diff(prefix_ids << 32 | shard_ids, prepend=-1)
        )
        offsets = pa.array(np.append(stripe_starts, len(entries)), pa.int32())
        counters = pa.MapArray.from_arrays(
            offsets, self.spellings.take(word_ids), counts
        )
        prefix_positions = prefix_positions[prefix_ids[stripe_starts]]
        partition_keys = hashes[prefix_positions] + shard_ids[stripe_starts].view(
            np.uint64
        )
        return Stripes(*self._spelled(prefix_positions, size), partition_keys, counters)

    def _spelled(self, positions: np.ndarray, size: int) -> tuple[pa.Array, pa.Array]:
        words = [
            self.spellings.take(self.ids[positions + offset]) for offset in range(size)
        ]
        phrases = (
            pc.binary_join_element_wise(*words, " ")
            if words
            else pa.repeat("", len(positions))
        )
        return self.batch["lang"].take(self.text_of[positions]), phrases
