"""Approximate nearest neighbors with an inverted multi-index (Babenko and Lempitsky, 2012).

The two halves of a vector are quantized separately, and each pair of centroids defines a cell. A
query probes cells in order of summed distance until it has enough candidates, which are then
reranked by exact distance. The required search depth depends on the data, so it is calibrated
against brute force for every search.

Entries are range-partitioned by cell into equal-sized shards. A skewed cell spans several shards,
and a task holds one shard in memory at a time while streaming its queries. Each query carries only
the last cell it probes, from which each shard derives the preceding cells.
"""

import heapq
import logging
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    desc,
    exists,
    isnotnull,
    isnull,
    row_number,
    xxhash64,
)

from barflow.llm.arrays import (
    lengths_to_offsets,
    equal_run_slices,
    to_matrix,
    concat_ranges,
    reduce_rows,
    mix64,
)
from barflow.llm.frames import map_batches, get_shuffle_partitions, materialize
from barflow.sources.workspace import create_small_df

log = logging.getLogger(__name__)

_MAX_CENTROIDS = 1024
_SHARD_BYTES = 32 << 20
_ROWS_PER_BATCH = 4096
_MATCH_SCHEMA = "query_id long, vec_id long, score double, cell int"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


@dataclass(frozen=True)
class Cells:
    """The codebook for each vector half and the number of entries in each cell."""

    codebooks: tuple[np.ndarray, np.ndarray]
    sizes: np.ndarray | None = None

    @property
    def dimension(self) -> int:
        """The dimension of the indexed vectors."""
        return sum(codebook.shape[1] for codebook in self.codebooks)

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Return the nearest cell for each vector."""
        left, right = (
            distances.argmin(axis=1) for distances in self._half_distances(vectors)
        )
        return left * len(self.codebooks[1]) + right

    def nearest_first(self, vector: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield each non-empty cell by ascending distance, with the count of preceding entries."""
        left, right = (distances[0] for distances in self._half_distances(vector[None]))
        rows = (_stable_argsort(left) * len(right)).tolist()
        columns = _stable_argsort(right).tolist()
        left = np.sort(left).tolist()
        right = np.sort(right).tolist()
        heap = [(left[0] + right[0], 0, 0)]
        sizes = self._size_list
        n_visited = 0
        while heap:
            _, i, j = heapq.heappop(heap)
            if size := sizes[cell := rows[i] + columns[j]]:
                yield cell, n_visited
                n_visited += size
            if j == 0 and i + 1 < len(left):
                heapq.heappush(heap, (left[i + 1] + right[0], i + 1, 0))
            if j + 1 < len(right):
                heapq.heappush(heap, (left[i] + right[j + 1], i, j + 1))

    def reached(
        self, vector: np.ndarray, cells: np.ndarray, last_cell: int
    ) -> np.ndarray:
        """Return a mask of ``cells`` at or before ``last_cell`` in :meth:`nearest_first` order."""
        left, right = (distances[0] for distances in self._half_distances(vector[None]))
        rows, columns = np.divmod(np.append(cells, last_cell), len(right))
        sums = left[rows] + right[columns]
        # The heap breaks ties by the ranks of the two centroids.
        ranks = (
            _stable_argsort(_stable_argsort(left))[rows] * len(right)
            + _stable_argsort(_stable_argsort(right))[columns]
        )
        return np.where(sums == sums[-1], ranks <= ranks[-1], sums < sums[-1])[:-1]

    def _half_distances(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        return map(_centroid_distances, _split_halves(vectors), self.codebooks)

    @cached_property
    def _size_list(self) -> list[int]:
        return self.sizes.tolist()


@dataclass(frozen=True)
class MultiIndex:
    """All valid vectors with their assigned cells. ``cells`` is None if the index is empty."""

    entries: DataFrame
    cells: Cells | None


def get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``vector`` (doubles) for rows with an id and finite, non-zero vector."""
    vector = col("embedding").cast("array<double>")
    # NaN sorts above infinity, and array_min and array_max both ignore null elements.
    min_value = array_min(vector)
    max_value = array_max(vector)
    is_finite = (
        (min_value > -math.inf) & (max_value < math.inf) & ~exists("embedding", isnull)
    )
    is_valid = isnotnull("vec_id") & is_finite & ((min_value != 0) | (max_value != 0))
    return embeddings.filter(is_valid).select(
        col("vec_id").cast("long"), vector.alias("vector")
    )


def build_index(
    embeddings: DataFrame, *, cell_rows: int = 32, max_training_rows: int = 32_768
) -> MultiIndex:
    """Index all valid rows of ``embeddings`` (``vec_id``, ``embedding``).

    Centroids are trained on at most ``max_training_rows`` rows, sampled by a hash of the id. The
    centroid count targets about ``cell_rows`` entries per cell, capped at a million cells. Vectors
    that do not have the most common dimension are dropped, and rows are deduplicated.
    """
    vectors = get_valid_vectors(embeddings)
    length_counts = vectors.groupBy(F.size("vector").alias("length")).count()
    most_common = length_counts.orderBy(desc("count"), "length").first()
    if most_common is None:
        return MultiIndex(vectors, None)
    dimension, n_rows = most_common
    vectors = vectors.filter(F.size("vector") == dimension)
    _, sample = _collect_sample(vectors, max_training_rows, dimension)
    n_centroids = min(math.ceil(math.sqrt(n_rows / cell_rows)), _MAX_CENTROIDS)
    quantizer = Cells(
        tuple(_k_means(half, n_centroids) for half in _split_halves(sample))
    )

    def assign_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield *batch.columns, quantizer.assign(
                to_matrix(batch["vector"], dimension)
            )

    schema = "vec_id long, vector array<double>, cell int"
    entries = materialize(map_batches(vectors.distinct(), assign_cells, schema))
    counts = entries.groupBy("cell").count().toArrow()
    sizes = np.zeros(math.prod(map(len, quantizer.codebooks)), np.int64)
    sizes[np.asarray(counts["cell"])] = counts["count"]
    return MultiIndex(entries, Cells(quantizer.codebooks, sizes))


def nearest_neighbors(
    index: MultiIndex,
    queries: DataFrame,
    k: int = 10,
    *,
    recall: float = 0.97,
    max_calibration_queries: int = 256,
    shard_rows: int | None = None,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbors of each valid query, excluding its own id.

    The columns are ``query_id``, ``rank`` (1-based; ties go to the smaller id), ``vec_id`` and
    ``score``, the exact Euclidean distance. All queries use the same search depth, calibrated to
    reach the target ``recall`` on a sample of the queries.

    A query is replicated to every shard it probes, so the default shard size is one task's full
    share of the entries, capped at 32 MB. ``shard_rows`` never changes the result.
    """
    cells = index.cells
    if cells is None:
        return create_small_df(queries.sparkSession, [], _RESULT_SCHEMA)
    queries = get_valid_vectors(queries).filter(F.size("vector") == cells.dimension)
    queries = materialize(queries.distinct())
    sample = _collect_sample(queries, max_calibration_queries, cells.dimension)
    depth = _calibrate_search_depth(recall, index, *sample, k)
    offsets = lengths_to_offsets(cells.sizes)
    n_partitions = get_shuffle_partitions(queries)
    rows_per_task = max(math.ceil(offsets[-1] / n_partitions), _ROWS_PER_BATCH)
    shard_rows = shard_rows or min(
        rows_per_task, math.ceil(_SHARD_BYTES / (8 * cells.dimension))
    )

    def assign_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            cell = np.asarray(batch["cell"])
            id_hash = (mix64(np.asarray(batch["vec_id"]).view(np.uint64)) >> 1).view(
                np.int64
            )
            shards = (offsets[cell] + id_hash % cells.sizes[cell]) // shard_rows
            yield shards, [False] * len(batch), *batch.columns

    def route_queries(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row, vector in enumerate(to_matrix(batch["vector"], cells.dimension)):
                shards, last_cell = _route_query(
                    cells, vector, depth, offsets, shard_rows
                )
                replicas = batch.take(np.full(len(shards), row))
                yield shards, [True] * len(shards), *replicas.columns, [
                    last_cell
                ] * len(shards)

    schema = "shard long, is_query boolean, vec_id long, vector array<double>, cell int"
    colocated = (
        map_batches(index.entries, assign_shards, schema)
        .unionAll(map_batches(queries.repartition(n_partitions), route_queries, schema))
        .repartitionById(n_partitions, (col("shard") % n_partitions).cast("int"))
        .sortWithinPartitions("shard", "is_query", "cell")
    )
    matches = map_batches(
        colocated, lambda batches: _rerank(batches, cells, k), _MATCH_SCHEMA
    )
    return _merge_top_k(matches, k).select("query_id", "rank", "vec_id", "score")


def _split_halves(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=1)


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    return np.argsort(values, kind="stable")


def _centroid_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _k_means(points: np.ndarray, n_clusters: int, n_iterations: int = 8) -> np.ndarray:
    """Run Lloyd's algorithm seeded with the first points (in hash order); drop empty clusters."""
    centroids = points[:n_clusters]
    for _ in range(n_iterations):
        chunks = np.array_split(points, math.ceil(len(points) / 2048))
        labels = np.concatenate(
            [_centroid_distances(c, centroids).argmin(axis=1) for c in chunks]
        )
        sizes = np.unique(labels, return_counts=True)[1]
        centroids = reduce_rows(
            np.add, points[np.argsort(labels)], lengths_to_offsets(sizes)
        )
        centroids /= sizes[:, None]
    return centroids


def _collect_sample(
    vectors: DataFrame, max_rows: int, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    table = vectors.orderBy(xxhash64("vec_id"), "vec_id").limit(max_rows).toArrow()
    return np.asarray(table["vec_id"]), to_matrix(table["vector"], dimension)


def _calibrate_search_depth(
    recall: float, index: MultiIndex, query_ids: np.ndarray, vectors: np.ndarray, k: int
) -> int:
    """Return how many entries to scan to reach ``recall`` against brute-force ground truth."""
    cells = index.cells

    def search_exact(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            ids = np.asarray(batch["vec_id"])
            cell_ids = np.asarray(batch["cell"])
            entries = ids, to_matrix(batch["vector"], cells.dimension), cell_ids
            queries = zip(query_ids, vectors, strict=True)
            yield _joined([_search_top_k(*query, entries, k) for query in queries])

    ground_truth = _merge_top_k(
        map_batches(index.entries, search_exact, _MATCH_SCHEMA), k
    ).toArrow()
    depths = []
    for query_id, vector in zip(query_ids, vectors, strict=True):
        remaining = np.asarray(ground_truth["cell"])[
            np.asarray(ground_truth["query_id"]) == query_id
        ].tolist()
        for cell, n_visited in cells.nearest_first(vector):
            while cell in remaining:
                remaining.remove(cell)
                depths.append(n_visited + 1)
            if not remaining:
                break
    depth = max(k + 1, int(np.quantile(depths or [0], recall, method="higher")))
    log.info(
        "visiting %d of %d entries finds %d of the %d true neighbors of %d queries",
        *(
            depth,
            cells.sizes.sum(),
            sum(d <= depth for d in depths),
            len(depths),
            len(query_ids),
        ),
    )
    return depth


def _route_query(
    cells: Cells, vector: np.ndarray, depth: int, offsets: np.ndarray, shard_rows: int
) -> tuple[np.ndarray, int]:
    """Return the shards to send a query to and the last cell it probes."""
    probes = takewhile(lambda probe: probe[1] < depth, cells.nearest_first(vector))
    probed = np.array([cell for cell, _ in probes])
    first_shard = offsets[probed] // shard_rows
    last_shard = (offsets[probed + 1] - 1) // shard_rows
    return np.unique(concat_ranges(first_shard, last_shard - first_shard + 1)), int(
        probed[-1]
    )


def _rerank(batches: Iterable[pa.RecordBatch], cells: Cells, k: int) -> Iterator[list]:
    """Rerank candidates per shard. Expects its entries sorted by cell, followed by its queries."""
    shard_id, entry_chunks, shard = None, [], None
    for batch in batches:
        for run in equal_run_slices(
            2 * np.asarray(batch["shard"]) + np.asarray(batch["is_query"])
        ):
            rows = batch[run]
            if rows["shard"][0] != shard_id:
                shard_id, entry_chunks, shard = rows["shard"][0], [], None
            vectors = to_matrix(rows["vector"], cells.dimension)
            columns = np.asarray(rows["vec_id"]), vectors, np.asarray(rows["cell"])
            if not rows["is_query"][0].as_py():
                entry_chunks.append(columns)
                continue
            if entry_chunks:
                entry_chunks, shard = [], _Shard(cells, _joined(entry_chunks))
            if shard:
                queries = zip(*columns, strict=True)
                yield _joined(
                    [top_k for query in queries for top_k in shard.search(*query, k)]
                )


class _Shard:
    """The ids, vectors and cells of one shard's entries, sorted by cell."""

    def __init__(self, cells: Cells, entries: Sequence[np.ndarray]):
        self.cells, self.entries = cells, entries
        self.filled, self.sizes = np.unique(entries[2], return_counts=True)
        self.starts = lengths_to_offsets(self.sizes)[:-1]

    def search(
        self, query_id: int, query: np.ndarray, last_cell: int, k: int
    ) -> Iterator[tuple]:
        """Yield the top ``k`` for each batch of entries in the cells probed up to ``last_cell``."""
        is_probed = self.cells.reached(query, self.filled, last_cell)
        rows = concat_ranges(self.starts[is_probed], self.sizes[is_probed])
        for start in range(0, len(rows), _ROWS_PER_BATCH):
            chunk = rows[start : start + _ROWS_PER_BATCH]
            yield _search_top_k(
                query_id, query, [column[chunk] for column in self.entries], k
            )


def _search_top_k(
    query_id: int, query: np.ndarray, entries: Sequence[np.ndarray], k: int
) -> tuple[np.ndarray, ...]:
    ids, vectors, cells = entries
    differences = vectors - query
    scores = np.sqrt(np.einsum("ij,ij->i", differences, differences))
    rows = np.flatnonzero(ids != query_id)
    if len(rows) > k:
        rows = rows[scores[rows] <= np.partition(scores[rows], k - 1)[k - 1]]
    rows = rows[np.lexsort((ids[rows], scores[rows]))[:k]]
    return np.full(len(rows), query_id), ids[rows], scores[rows], cells[rows]


def _joined(chunks: list) -> list[np.ndarray]:
    return [np.concatenate(column) for column in zip(*chunks, strict=True)]


def _merge_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return matches.withColumn("rank", rank).filter(col("rank") <= k)
