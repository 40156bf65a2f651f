"""Mine hard negatives: rows with a different label that score almost as high as a true positive.

Scores are exact inner products of quantized vectors, and every anchor is searched against every
row. The work is split into tiles, each pairing a block of rows with a group of anchors. Both are
bounded in size and hash-partitioned by ID, so frequent labels and duplicate vectors cause no skew.
Each tile is searched column by column with :mod:`barflow.llm.bond` and returns only its top-k
matches per score window. The first pass finds the positives, and the second finds the negatives
within the score windows those positives define.

Each row is shuffled once per group, and each anchor once per block. A group may therefore be as
large as a block, counting the matches that its anchors can return.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from barflow.llm.arrays import lengths_to_offsets, offsets_to_row_ids, concat_ranges
from barflow.llm.bond import ColumnBlock, ScoreWindow
from barflow.llm.frames import get_shuffle_partitions, materialize

MAX_BLOCK_CELLS = MAX_GROUP_CELLS = 1 << 22
# In smaller blocks, bound-based pruning starts too late to justify the task overhead.
MIN_BLOCK_ROWS = 2048

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_MATCH = ("anchor_id", "window", "vec_id", "score")
_ANCHORS_AT_ONCE = 1024


@dataclass(frozen=True)
class MiningRule:
    """The number of examples to mine per anchor and the score range for hard negatives.

    Each vector component ``x`` is quantized to ``floor(scale * x)``. A negative must score between
    ``min_percent`` and ``max_percent`` of its positive's score; higher-scoring rows are likely to
    be mislabeled.
    """

    positives: int = 5
    negatives: int = 5
    min_percent: int = 80
    max_percent: int = 100
    scale: int = 256

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives, self.scale) < 1:
            raise ValueError("counts and scale must be positive")

    def window(self, positive_score: int) -> ScoreWindow:
        """Return the score range allowed for a hard negative, given its positive's score."""
        min_score = -(-self.min_percent * positive_score // 100)
        return max(min_score, _LOWEST), min(
            self.max_percent * positive_score // 100, _HIGHEST
        )


def mine_hard_negatives(
    embeddings: DataFrame, anchors: DataFrame, rule: MiningRule = MiningRule()
) -> DataFrame:
    """Return the top negatives for each anchor and each of its top positives, as ranked triplets.

    Both inputs need ``vec_id``, ``embedding`` and ``label``; other columns are ignored. Positives
    are the other rows with the anchor's label. Matches are ranked by descending score, with ties
    broken by the smaller ID. The output columns are ``anchor_id``, ``positive_id``, ``rank``
    (one-based), ``negative_id``, ``positive_score`` and ``negative_score``. Positives with no
    negative are omitted.

    Rows with a null ID, label or vector, or a null or non-finite component, are dropped. Duplicate
    rows count once, and anchors that share an ID are deduplicated to the greatest
    ``(label, embedding)``. Short vectors are zero-padded. Pairs whose score overflows 64 bits are
    skipped. Empty inputs produce an empty result.
    """
    rows = _filter_valid_embeddings(embeddings, rule)
    anchors = (
        _filter_valid_embeddings(anchors, rule)
        .groupBy("vec_id")
        .agg(F.max(struct("label", "embedding")))
    )
    anchors = materialize(anchors.toDF("vec_id", "anchor").select("vec_id", "anchor.*"))
    tiles = _Tiles.covering(rows, anchors, rule)

    def build_positive_query(
        labels: np.ndarray, ids: np.ndarray, anchor: dict
    ) -> tuple:
        return (labels == anchor["label"]) & (ids != anchor["vec_id"]), [
            (_LOWEST, _HIGHEST)
        ]

    def build_negative_query(labels: np.ndarray, _: np.ndarray, anchor: dict) -> tuple:
        return labels != anchor["label"], [
            rule.window(p["score"]) for p in anchor["positives"]
        ]

    top_positives = tiles.search(anchors, build_positive_query, rule.positives)
    positives_array = sort_array(collect_list(struct("rank", "vec_id", "score"))).alias(
        "positives"
    )
    positives = materialize(top_positives.groupBy("anchor_id").agg(positives_array))
    anchors_with_positives = anchors.join(
        positives.withColumnRenamed("anchor_id", "vec_id"), "vec_id"
    )
    negatives = tiles.search(
        anchors_with_positives, build_negative_query, rule.negatives
    )
    return negatives.join(positives, "anchor_id").selectExpr(
        "anchor_id",
        "positives[int(window)].vec_id AS positive_id",
        "rank",
        "vec_id AS negative_id",
        "positives[int(window)].score AS positive_score",
        "score AS negative_score",
    )


@dataclass(frozen=True)
class _Tiles:
    """A tiled cross join of ``blocks`` row partitions with ``groups`` anchor partitions."""

    rows: DataFrame
    blocks: int
    groups: int
    width: int
    scale: int

    @classmethod
    def covering(
        cls, rows: DataFrame, anchors: DataFrame, rule: MiningRule
    ) -> "_Tiles":
        shape_aggs = count("*"), coalesce(F.max(size("embedding")), lit(0))
        (row_count, row_width), (anchor_count, anchor_width) = (
            df.agg(*shape_aggs).first() for df in (rows, anchors)
        )
        width = max(min(row_width, anchor_width), 1)
        cells_per_anchor = width + len(_MATCH) * rule.positives * rule.negatives
        n_groups = max(
            min(
                math.ceil(anchor_count * cells_per_anchor / MAX_GROUP_CELLS),
                anchor_count,
            ),
            1,
        )
        blocks_for_parallelism = min(
            math.ceil(get_shuffle_partitions(rows) / n_groups),
            row_count // MIN_BLOCK_ROWS,
        )
        n_blocks = max(
            math.ceil(row_count * width / MAX_BLOCK_CELLS), blocks_for_parallelism, 1
        )
        return cls(rows, n_blocks, n_groups, width, rule.scale)

    @property
    def tasks(self) -> int:
        return min(
            self.blocks * self.groups,
            max(get_shuffle_partitions(self.rows), self.blocks),
        )

    def search(
        self, anchors: DataFrame, build_query: Callable[..., tuple], k: int
    ) -> DataFrame:
        """Return the top ``k`` rows for each anchor and score window, with their ``rank``.

        ``build_query(labels, ids, anchor)`` returns a block's candidate mask and the score windows.
        """
        width, scale = self.width, self.scale

        def iter_matches(rows: pa.Table, tile_anchors: pa.Table) -> Iterator[tuple]:
            ids, labels, block = _build_column_block(rows, width, scale)
            for batch in tile_anchors.to_batches(_ANCHORS_AT_ONCE):
                anchor_records = batch.drop_columns("embedding").to_pylist()
                for anchor, vector in zip(
                    anchor_records, _quantize(batch, width, scale), strict=True
                ):
                    matches_by_window = block.best_within(
                        vector, *build_query(labels, ids, anchor), k
                    )
                    for window, top_matches in enumerate(matches_by_window):
                        yield from (
                            (anchor["vec_id"], window, ids[i], score)
                            for i, score in top_matches
                        )

        def search_tile(rows: pa.Table, tile_anchors: pa.Table) -> pa.Table:
            matches = (
                iter_matches(rows, tile_anchors)
                if len(rows) and len(tile_anchors)
                else ()
            )
            return pa.table(
                list(np.fromiter(matches, (np.int64, len(_MATCH))).T), _MATCH
            )

        def hash_partition(n_partitions: int) -> Column:
            return pmod(xxhash64("vec_id"), n_partitions).cast("int")

        def replicate(n_partitions: int) -> Column:
            return explode(sequence(lit(0), lit(n_partitions - 1)))

        def group_by_tile(df: DataFrame, block: Column, group: Column) -> GroupedData:
            df = df.withColumn("embedding", F.slice("embedding", 1, width))
            df = df.select("*", block.alias("block"), group.alias("group"))
            # Tiles are compute-heavy for their size, so assign them to tasks round-robin. Hash
            # partitioning would give some tasks several tiles and leave others idle.
            task_id = (
                col("block").cast("long") * self.groups + col("group")
            ) % self.tasks
            df = df.withColumn("task", task_id.cast("int")).repartitionById(
                self.tasks, "task"
            )
            return df.groupBy("task", "block", "group")

        grouped_rows = group_by_tile(
            self.rows, hash_partition(self.blocks), replicate(self.groups)
        )
        tiles = grouped_rows.cogroup(
            group_by_tile(anchors, replicate(self.blocks), hash_partition(self.groups))
        )
        tile_matches = tiles.applyInArrow(
            search_tile, ", ".join(f"{name} long" for name in _MATCH)
        )
        rank_window = Window.partitionBy("anchor_id", "window").orderBy(
            desc("score"), "vec_id"
        )
        return tile_matches.withColumn("rank", row_number().over(rank_window)).filter(
            col("rank") <= k
        )


def _filter_valid_embeddings(rows: DataFrame, rule: MiningRule) -> DataFrame:
    is_finite = forall(
        "embedding", lambda x: F.abs(x.cast("double") * rule.scale) < math.inf
    )
    return (
        rows.select(col("vec_id").cast("long"), "label", "embedding")
        .dropna()
        .filter(is_finite)
    )


def _quantize(rows: pa.Table | pa.RecordBatch, width: int, scale: int) -> np.ndarray:
    lengths = pc.list_value_length(rows["embedding"]).to_numpy()
    vectors = np.zeros((len(rows), width))
    vectors[
        offsets_to_row_ids(lengths_to_offsets(lengths)), concat_ranges(0, lengths)
    ] = pc.list_flatten(rows["embedding"])
    return np.floor(vectors * scale)


def _build_column_block(rows: pa.Table, width: int, scale: int) -> tuple:
    """Return the IDs, labels and ``ColumnBlock`` of the deduplicated rows, sorted by ID."""
    rows = rows.sort_by("vec_id")
    ids = rows["vec_id"].to_numpy()
    labels = rows["label"].to_numpy()
    vectors = _quantize(rows, width, scale)
    unique_indexes = slice(None)
    if (ids[1:] == ids[:-1]).any():
        codes = (np.unique(values, return_inverse=True)[1] for values in (ids, labels))
        _, unique_indexes = np.unique(
            np.column_stack((*codes, vectors)), axis=0, return_index=True
        )
    return (
        ids[unique_indexes],
        labels[unique_indexes],
        ColumnBlock(vectors[unique_indexes]),
    )
