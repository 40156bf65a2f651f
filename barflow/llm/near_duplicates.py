"""Cluster near-duplicate documents with banded min-max hashing.

The result matches an all-pairs comparison within each bucket, without materializing the pairs:

1. Documents with identical shingle sets are represented by the one with the smallest ID.
2. Each document is compared with a pivot: the document that most often has the smallest ID in its
   buckets. This connects a cluster of near duplicates of any size in linear time.
3. In large buckets that still contain several components, shared-shingle counts prune members that
   cannot link two components, such as pages that only have boilerplate in common.
4. Remaining members outside their bucket's largest component are compared with all other members.

All comparisons use the full shingle sets, in blocks of bounded size. Nothing is capped or sampled.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    isnotnull,
    lit,
    max_by,
    min_by,
    mode,
    nullif,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from barflow.llm.components import connected_components
from barflow.llm.frames import (
    annotate,
    map_texts,
    temp_column_name,
    materialize,
    valid_text,
)
from barflow.llm.shingles import SimilarityConfig
from barflow.operators.joins import lookup_join, salted_join
from barflow.sources.workspace import broadcast_if_small

BLOCK_SHINGLES = 500_000
# Fixed per-row overhead in a block, measured in shingles.
_ROW_SHINGLES = 64
_COMPONENTS_PER_BLOCK = 16
_LARGE_BUCKET_SIZE = 16
# Each block assignment row lists at most one bucket per band.
_MAX_BROADCAST_MEMBERS = 100_000


def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Text is split on ASCII whitespace, with A-Z lowercased. ``component_id`` is the smallest ID in
    the connected component, and that document is marked ``kept``. Rows with no words or a null ID
    are never linked and always kept. Rows that share an ID are treated as copies of one document.
    ``block_shingles`` bounds memory use and does not affect the result.
    """
    docs = docs.select(col("doc_id").cast("long"), "text")
    schema = "n_shingles long, fingerprint binary, buckets array<long>"
    sketches = _with_exact_duplicate_component(
        materialize(annotate(docs, similarity.sketch, schema).drop("text"))
    )
    members = materialize(
        _get_shared_bucket_members(sketches.filter(col("doc_id") == col("component")))
    )
    candidates = materialize(_with_pivots(members))
    texts = docs.join(broadcast_if_small(candidates.select("doc_id")), "doc_id")
    texts = materialize(texts.withColumn("text", valid_text()))

    def compute_merges(build_df: DataFrame, probe_df: DataFrame) -> DataFrame:
        return connected_components(
            _find_component_links(build_df, probe_df, texts, similarity, block_shingles)
        )

    pivot_merges = compute_merges(
        candidates.withColumn("bucket", explode("pivots")),
        candidates.withColumn("bucket", col("doc_id")),
    )
    members, sketches = (
        _apply_component_merges(df, pivot_merges) for df in (members, sketches)
    )
    unresolved = _get_unresolved_members(members, texts, similarity)
    if not unresolved.isEmpty():
        sketches = _apply_component_merges(
            sketches,
            compute_merges(unresolved, unresolved.filter("component != family")),
        )

    component = coalesce("component", "doc_id")
    return sketches.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`near_duplicate_classes` keeps, unchanged, one per non-null ID."""
    by_id = (
        near_duplicate_classes(docs, similarity)
        .filter("doc_id is not null")
        .groupBy("doc_id")
    )
    id_stats = by_id.agg(bool_or("kept").alias("kept"), count("*").alias("rows"))
    flagged_ids = materialize(
        id_stats.filter("not kept or rows > 1")
        .drop("rows")
        .toDF(temp_column_name(), "kept")
    )
    id_col = flagged_ids.columns[0]

    def filter_by_ids(ids_df: DataFrame, how: str) -> DataFrame:
        return docs.join(
            broadcast_if_small(ids_df.select(id_col)), col("doc_id") == col(id_col), how
        )

    unique_docs = filter_by_ids(flagged_ids, "left_anti")
    repeated_ids = flagged_ids.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.unionAll(
        filter_by_ids(repeated_ids, "left_semi").dropDuplicates(["doc_id"])
    )


def _with_exact_duplicate_component(sketches: DataFrame) -> DataFrame:
    """Add ``component``: the smallest ID with the same shingle set, or null for unlinkable rows."""
    is_linkable = isnotnull("doc_id") & (col("n_shingles") > 0)
    duplicates = materialize(
        sketches.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first_copy"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    sizes = duplicates.select("fingerprint", "copies")
    joined = lookup_join(
        sketches, duplicates, "fingerprint", "left", spread_by=["doc_id"], sizes=sizes
    )
    return joined.withColumn(
        "component", when(is_linkable, coalesce("first_copy", "doc_id"))
    )


def _get_shared_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return members of non-singleton buckets, with each bucket's first and shortest document."""
    entries = sketches.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    buckets = materialize(
        entries.groupBy("bucket")
        .agg(
            count("*").alias("members"),
            F.min("doc_id").alias("first"),
            min_by("doc_id", "n_shingles").alias("shortest"),
        )
        .filter("members > 1")
    )
    return _join_buckets(entries, buckets).withColumn("component", col("doc_id"))


def _join_buckets(entries: DataFrame, buckets: DataFrame) -> DataFrame:
    sizes = buckets.select("bucket", "members")
    return lookup_join(entries, buckets, "bucket", spread_by=["doc_id"], sizes=sizes)


def _with_pivots(members: DataFrame) -> DataFrame:
    """Return one row per document, with the ``pivots`` to compare it against first.

    In a large bucket, the shortest member is also a pivot. If the bucket is large because of shared
    boilerplate, that is the member most similar to all the others.
    """
    primary_pivot = mode(nullif("first", "doc_id"), deterministic=True)
    shortest_pivot = when(
        F.max("members") > _LARGE_BUCKET_SIZE, max_by("shortest", "members")
    )
    return members.groupBy("doc_id", "component").agg(
        F.max("n_shingles").alias("n_shingles"),
        F.max("members").alias("members"),
        primary_pivot.alias("family"),
        array_compact(array(primary_pivot, shortest_pivot)).alias("pivots"),
    )


def _apply_component_merges(df: DataFrame, merges: DataFrame) -> DataFrame:
    roots = merges.withColumnRenamed("node", "component")
    joined = lookup_join(df, roots, "component", "left", spread_by=["doc_id"])
    return joined.withColumn("component", coalesce("root", "component")).drop("root")


def _filter_mixed_buckets(members: DataFrame) -> DataFrame:
    """Keep members of multi-component buckets, adding the largest component as ``family``."""
    members = members.select("bucket", "doc_id", "n_shingles", "component")
    component_stats = members.groupBy("bucket", "component").agg(
        count("*").alias("members"), F.min("n_shingles").alias("least")
    )
    buckets = component_stats.groupBy("bucket").agg(
        max_by("component", "members").alias("family"),
        F.sum("members").alias("members"),
        F.min("least").alias("least"),
        (count("*") > 1).alias("mixed"),
    )
    return _join_buckets(members, materialize(buckets.filter("mixed")))


def _get_unresolved_members(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the bucket members that could still link two components after the pivot comparisons.

    A cross-component link can only use shingles that occur in multiple components. Members with too
    few of those to match even the smallest set in their bucket are pruned. Small buckets are not
    pruned, because comparing their members is cheaper than counting shingles.
    """
    mixed_members = materialize(_filter_mixed_buckets(members))
    is_large_bucket = col("members") > _LARGE_BUCKET_SIZE
    if mixed_members.filter(is_large_bucket).isEmpty():
        return mixed_members

    def explode_shingles(batch: pa.RecordBatch) -> tuple:
        shingles, offsets = similarity.sets(batch["text"])
        repeated_columns = (
            np.repeat(batch[name], np.diff(offsets)) for name in ("doc_id", "component")
        )
        return shingles.view(np.int64), *repeated_columns

    large_bucket_texts = texts.join(
        mixed_members.filter(is_large_bucket).select("doc_id", "component").distinct(),
        "doc_id",
    )
    shingles = map_texts(
        large_bucket_texts,
        explode_shingles,
        "shingle long, doc_id long, component long",
    )
    shared_shingles = materialize(
        shingles.groupBy("shingle")
        .agg(
            (F.min("component") != F.max("component")).alias("crosses"),
            count("*").alias("n"),
        )
        .filter("crosses")
        .drop("crosses")
    )
    occurrences = salted_join(
        shingles,
        shared_shingles,
        "shingle",
        spread_by=["doc_id"],
        sizes=shared_shingles,
    )
    shared_counts = materialize(occurrences.groupBy("doc_id").count())
    max_overlap = col("count")
    can_match = similarity.reached(
        max_overlap, col("n_shingles"), greatest(max_overlap, "least")
    )
    candidates = mixed_members.join(
        broadcast_if_small(shared_counts), "doc_id", "left"
    ).filter(~is_large_bucket | can_match)
    return materialize(_filter_mixed_buckets(candidates))


def _find_component_links(
    build_df: DataFrame,
    probe_df: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Find links between components by comparing each probe row with the build rows in its buckets.

    Each build document is assigned to one block, so its text is not shuffled once per band. Those
    in the same ``family`` share a block, unless ``members`` is large enough that the family is
    salted across several. Each probe document is replicated to every block that contains one of its
    buckets. If that overfills the blocks, the probe side is split into batches (``shift``).
    """
    row_weight = col("n_shingles") + _ROW_SHINGLES

    def count_required_blocks(df: DataFrame) -> int:
        return math.ceil((df.agg(F.sum(row_weight)).first()[0] or 1) / block_shingles)

    def hash_partition(n_partitions: Column | int, *salt: Column) -> Column:
        return pmod(xxhash64("doc_id", *salt), lit(n_partitions))

    parallelism = build_df.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        count_required_blocks(build_df.select("doc_id", "n_shingles").distinct()),
        4 * parallelism,
    )
    largest_bucket = F.max(struct("members", "family")).over(
        Window.partitionBy("doc_id")
    )
    n_salts = ceil(
        largest_bucket["members"] * row_weight * _COMPONENTS_PER_BLOCK / block_shingles
    )
    block_id = pmod(
        xxhash64(largest_bucket["family"], hash_partition(n_salts)), lit(n_blocks)
    )
    build_df = build_df.withColumns({"block": block_id, "visiting": lit(False)})
    replicated_probes = (
        build_df.select("bucket", "block").distinct().join(probe_df, "bucket")
    )
    assignments = materialize(
        build_df.unionByName(replicated_probes.withColumn("visiting", lit(True)))
        .groupBy("block", "visiting", "doc_id", "component", "n_shingles")
        .agg(collect_set("bucket").alias("buckets"))
    )
    n_batches = math.ceil(
        count_required_blocks(assignments.filter("visiting")) / n_blocks
    )
    batch_ids = when(
        col("visiting"), array(hash_partition(n_batches, lit(1)))
    ).otherwise(sequence(lit(0), lit(n_batches - 1)))

    def compare_block(block: pa.Table) -> pa.Table:
        return similarity.spanning_links(block)

    assigned_texts = texts.join(
        broadcast_if_small(assignments, _MAX_BROADCAST_MEMBERS), "doc_id"
    )
    tiles = assigned_texts.withColumn("shift", explode(batch_ids))
    return tiles.groupBy("block", "shift").applyInArrow(compare_block, "a long, b long")
