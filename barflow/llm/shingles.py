"""Shingling, min-max hash signatures and exact Jaccard comparison for batches of texts."""

from collections import defaultdict
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

from barflow.llm.arrays import lengths_to_offsets, to_list_array, concat_ranges, mix64
from barflow.llm.frames import text_slices
from barflow.llm.words import hash_ngrams, tokenize_whitespace


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate threshold and LSH parameters for candidate generation.

    Two texts match if the Jaccard similarity of their ``shingle_words``-word shingle sets is at
    least ``percent``. A shorter text forms a single shingle. With the default bands, the false
    negative rate is about 5 in a million at exactly 75% similarity and negligible at 85%.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    band_rows: int = 4

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bands, self.band_rows) < 1 or self.bands % 2:
            raise ValueError("sizes must be positive, and the number of bands even")
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be above 0 and at most 100")

    def reached(self, overlap, size, other_size):
        """Return whether the Jaccard similarity meets the threshold. Accepts arrays or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes, and the per-text offsets."""
        words = tokenize_whitespace(texts)
        # Short texts are padded to one shingle.
        lengths = np.maximum(words.counts, self.shingle_words) * (words.counts > 0)
        starts = lengths_to_offsets(lengths)
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], words.counts)] = words.hashes
        counts = np.maximum(lengths - self.shingle_words + 1, 0)
        shingles = hash_ngrams(padded, self.shingle_words)[
            concat_ranges(starts[:-1], counts)
        ]

        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[offsets] = True
        distinct_idx = np.flatnonzero(is_first[:-1])
        return shingles[distinct_idx], np.searchsorted(distinct_idx, offsets)

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute min-max hash signatures: all minima, followed by all maxima (Ji et al., 2013).

        The minimum and the maximum each collide with probability equal to the Jaccard similarity,
        which halves the permutations needed. This order keeps them in separate bands.
        """
        n_permutations = self.bands * self.band_rows // 2
        seeds = mix64(np.arange(1, 2 * n_permutations + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        non_empty = np.diff(offsets) > 0
        values = shingles.astype(np.uint32)
        starts = offsets[:-1][non_empty]
        min_max = np.zeros((2, n_permutations, len(non_empty)), np.uint32)
        for index, (multiplier, increment) in enumerate(seeds.reshape(-1, 2)):
            permuted = values * (multiplier | 1)
            permuted += increment
            min_max[0, index, non_empty] = np.minimum.reduceat(permuted, starts)
            min_max[1, index, non_empty] = np.maximum.reduceat(permuted, starts)
        return min_max.reshape(2 * n_permutations, -1).T

    def sketch(self, texts: pa.Array) -> tuple[np.ndarray, list[bytes], pa.Array]:
        """Return each shingle set's size, 128-bit fingerprint and LSH bucket per band."""
        shingles, offsets = self.sets(texts)
        bands = self.signatures(shingles, offsets).reshape(
            len(texts), self.bands, self.band_rows
        )
        buckets = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.band_rows):
            buckets = mix64(buckets + bands[:, :, row])
        digests = [
            xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets.tolist())
        ]
        return np.diff(offsets), digests, to_list_array(buckets.view(np.int64))

    def spanning_links(self, block: pa.Table) -> pa.Table:
        """Compare each probe row with the build rows in its buckets by exact Jaccard similarity.

        ``block`` has ``text``, ``component``, ``buckets`` and ``visiting`` (true for probe rows).
        Pairs that are already connected are skipped. Returns one edge for each component that was
        merged into another.
        """
        texts = block["text"].combine_chunks()
        shingle_sets = [self.sets(texts[rows]) for rows in text_slices(texts)]
        sizes = np.concatenate([np.diff(offsets) for _, offsets in shingle_sets])
        codes, uniques = pd.factorize(
            np.concatenate([shingles for shingles, _ in shingle_sets])
        )
        offsets = lengths_to_offsets(sizes)
        in_probe = np.zeros(len(uniques), np.int32)
        components, component_idx = np.unique(
            np.asarray(block["component"]), return_inverse=True
        )
        roots = np.arange(len(components))

        buckets = block["buckets"].to_pylist()
        is_probe = np.asarray(block["visiting"])
        bucket_rows = defaultdict(list)
        for build_row in np.flatnonzero(~is_probe).tolist():
            for bucket in buckets[build_row]:
                bucket_rows[bucket].append(build_row)
        for probe in np.flatnonzero(is_probe).tolist():
            candidates = np.fromiter(
                set().union(*(bucket_rows[b] for b in buckets[probe])), np.int64
            )
            probe_root = roots[component_idx[probe]]
            size = sizes[probe]
            can_match = self.reached(
                np.minimum(size, sizes[candidates]), size, sizes[candidates]
            )
            candidates = candidates[
                can_match & (roots[component_idx[candidates]] != probe_root)
            ]
            if len(candidates):
                probe_codes = codes[offsets[probe] : offsets[probe + 1]]
                in_probe[probe_codes] = 1
                is_shared = in_probe[
                    codes[concat_ranges(offsets[candidates], sizes[candidates])]
                ]
                in_probe[probe_codes] = 0
                overlap = np.add.reduceat(
                    is_shared,
                    lengths_to_offsets(sizes[candidates])[:-1],
                    dtype=np.int64,
                )
                matches = candidates[self.reached(overlap, size, sizes[candidates])]
                to_merge = np.zeros(len(roots), bool)
                to_merge[roots[component_idx[matches]]] = to_merge[probe_root] = True
                roots[to_merge[roots]] = to_merge.argmax()
        merged_idx = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.table(
            {"a": components[merged_idx], "b": components[roots[merged_idx]]}
        )
