"""Join each seed to earlier documents that contain it, shuffling only a few bytes per seed.

There is one seed per word, so storing seeds as Spark rows would take ten times the size of the
text. Instead, each task hash-partitions its seeds into buckets and emits one packed binary value
per bucket. The bucket count scales with the corpus to keep the seeds per task roughly constant.

Each occurrence is paired with the first and the previous document that contain its seed. This
connects the documents in a star and a chain and avoids an all-pairs join.

Hot seeds are salted by document to mitigate skew. Each task replicates its first document for the
seed to every salt, so the globally first document is known for each salted key.
"""

import math
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, isnotnull, least, lit, pmod, when, xxhash64

from barflow.llm.arrays import equal_run_slices, concat_ranges, mix64
from barflow.llm.frames import (
    map_batches,
    map_texts,
    get_shuffle_partitions,
    materialize,
    text_slices,
    valid_text,
)

SEEDS_PER_BUCKET = 3_000_000
SEEDS_PER_SALT = 16_384
MAX_HOT_SEEDS, MAX_SALTS = 1_000_000, 1024
# Sampling only determines the bucket and salt counts. The join covers all seeds of all documents.
DOCUMENT_SAMPLE_MODULUS = 64

_SEEDS_PER_BATCH = 1_000_000
_PACKED_SCHEMA = "bucket int, parcel binary"
# Payload header: (row count, uncompressed size). Column header: (minimum, bytes per value).
_HEAD, _COLUMN_HEAD = "<QQ", "<QB"


class Seeds(NamedTuple):
    """Seed occurrences as parallel arrays of document id, word position and uint64 hash."""

    doc_ids: np.ndarray
    positions: np.ndarray
    hashes: np.ndarray


class Hits(NamedTuple):
    """Seed occurrences, each matched to a document with a lower id that contains the same seed."""

    doc_ids: np.ndarray
    positions: np.ndarray
    source_ids: np.ndarray


def join_seeds(
    texts: DataFrame,
    extract_seeds: Callable[[pa.RecordBatch], Seeds],
    summarize: Callable[[Hits], Sequence],
    schema: str,
    hash_bits: int = 64,
) -> DataFrame:
    """Join seeds to earlier documents and return the columns ``summarize`` builds from the hits.

    All hits for a document are passed to ``summarize`` in one call. Within a bucket, the join key
    is the top ``hash_bits`` of the hash. Fewer bits shrink the shuffle but add some false hits.
    """
    total_seeds, salt_counts = _estimate_size_and_skew(texts, extract_seeds)
    n_buckets = max(
        get_shuffle_partitions(texts), math.ceil(total_seeds / SEEDS_PER_BUCKET)
    )

    def partition_seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        chunks = (
            batch[rows] for batch in batches for rows in text_slices(batch["text"])
        )
        for seed_batch in _batch_seeds(map(extract_seeds, chunks)):
            doc_ids, positions, hashes = salt_hot_seeds(seed_batch, salt_counts)
            yield _pack_by_bucket(
                hashes % n_buckets, doc_ids, positions, hashes >> 64 - hash_bits
            )

    def partition_hits(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        hits = match_earlier_documents(Seeds(*_unpack_columns(batches)))
        yield _pack_by_bucket(mix64(hits.doc_ids.view(np.uint64)) % n_buckets, *hits)

    def summarize_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Sequence]:
        yield summarize(Hits(*_unpack_columns(batches)))

    df = texts.withColumn("text", valid_text())
    for stage in (partition_seeds, partition_hits):
        df = map_batches(df, stage, _PACKED_SCHEMA).repartitionById(n_buckets, "bucket")
    return map_batches(df, summarize_partition, schema)


def salt_hot_seeds(seeds: Seeds, salt_counts: pd.Series) -> Seeds:
    """Salt the hashes in ``salt_counts`` and replicate each one's first document to all its salts.

    Replicated rows have position -1.
    """
    hot_idx = salt_counts.index.get_indexer(seeds.hashes)
    rows = np.flatnonzero(hot_idx >= 0)
    n_salts = salt_counts.to_numpy()
    hashes = seeds.hashes.copy()
    salts = mix64(seeds.doc_ids[rows].view(np.uint64)) % n_salts[hot_idx[rows]].view(
        np.uint64
    )
    hashes[rows] = mix64(hashes[rows] + salts)

    first_ids = pd.Series(seeds.doc_ids[rows]).groupby(hot_idx[rows]).min()
    n_copies = n_salts[first_ids.index]
    salted = salt_counts.index.to_numpy()[first_ids.index].repeat(
        n_copies
    ) + concat_ranges(0, n_copies).view(np.uint64)
    replicas = (
        np.repeat(first_ids.to_numpy(), n_copies),
        np.full(len(salted), -1),
        mix64(salted),
    )
    return Seeds(*map(np.append, seeds._replace(hashes=hashes), replicas))


def match_earlier_documents(seeds: Seeds) -> Hits:
    """Pair each occurrence with the first and the previous document that contain its seed."""
    rows = np.flatnonzero(pd.Index(seeds.hashes).duplicated(keep=False))
    rows = rows[np.lexsort((seeds.doc_ids[rows], seeds.hashes[rows]))]
    first_ids = seeds.doc_ids[rows[_run_starts(seeds.hashes[rows])]]
    is_real = seeds.positions[rows] >= 0
    first_ids, (doc_ids, positions, hashes) = first_ids[is_real], (
        c[rows[is_real]] for c in seeds
    )

    prev_idx = np.maximum(_run_starts(hashes), _run_starts(doc_ids)) - 1
    has_first = first_ids < doc_ids
    has_prev = (prev_idx >= _run_starts(hashes)) & (doc_ids[prev_idx] > first_ids)
    pairs = (doc_ids, doc_ids), (positions, positions), (first_ids, doc_ids[prev_idx])
    hits = Hits(*(np.append(first[has_first], prev[has_prev]) for first, prev in pairs))
    order = np.argsort(hits.doc_ids)
    return Hits(*(column[order] for column in hits))


def _run_starts(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the start index of its run of equal values."""
    return np.maximum.accumulate(
        np.arange(len(values)) * (values != np.roll(values, 1))
    )


def _estimate_size_and_skew(
    texts: DataFrame, extract_seeds: Callable
) -> tuple[int, pd.Series]:
    """Estimate the total seed count and the number of salts for each hot hash from a sample."""

    def count_seeds(batch: pa.RecordBatch) -> tuple:
        hashes, counts = np.unique(extract_seeds(batch).hashes, return_counts=True)
        return hashes.view(np.int64), counts * DOCUMENT_SAMPLE_MODULUS

    sample = texts.where(pmod(xxhash64("doc_id"), DOCUMENT_SAMPLE_MODULUS) == 0)
    sum_n = F.sum("n").alias("n")
    counts = (
        map_texts(sample, count_seeds, "seed long, n long").groupBy("seed").agg(sum_n)
    )
    frequent_seed = when(col("n") > SEEDS_PER_SALT, col("seed")).alias("seed")
    counts = materialize(counts.groupBy(frequent_seed).agg(sum_n))
    total = counts.agg(F.sum("n")).first()[0] or 0
    seeds_per_salt = max(SEEDS_PER_SALT, total / MAX_HOT_SEEDS)
    hot = counts.where(isnotnull("seed") & (col("n") > seeds_per_salt))
    seeds, n_salts = hot.select(
        "seed", least(ceil(hot.n / seeds_per_salt), lit(MAX_SALTS))
    ).toArrow()
    return total, pd.Series(n_salts.to_numpy(), seeds.to_numpy().view(np.uint64))


def _batch_seeds(chunks: Iterable[Seeds]) -> Iterator[Seeds]:
    buffer: list[Seeds] = []
    for seeds in chunks:
        buffer.append(seeds)
        if sum(len(chunk.hashes) for chunk in buffer) >= _SEEDS_PER_BATCH:
            yield Seeds(*map(np.concatenate, zip(*buffer, strict=True)))
            buffer = []
    if buffer:
        yield Seeds(*map(np.concatenate, zip(*buffer, strict=True)))


def _pack_by_bucket(
    buckets: np.ndarray, *columns: np.ndarray
) -> tuple[list[int], list[bytes]]:
    """Serialize three 64-bit columns into one binary payload per bucket."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    bucket_rows = [order[run] for run in equal_run_slices(buckets[order])]
    payloads = [
        _pack_columns([column.take(rows) for column in columns]) for rows in bucket_rows
    ]
    return [int(buckets[rows[0]]) for rows in bucket_rows], payloads


def _pack_columns(columns: Sequence[np.ndarray]) -> bytes:
    """Encode each column as offsets from its minimum, split into byte planes, then compress."""
    parts = []
    for column in columns:
        min_value = column.min(keepdims=True).view(np.uint64)
        offsets = (column.view(np.uint64) - min_value).astype("<u8", copy=False)
        width = (int(offsets.max()).bit_length() + 7) // 8
        planes = offsets.view(np.uint8).reshape(-1, 8)[:, :width].T
        parts += (
            struct.pack(_COLUMN_HEAD, min_value[0], width),
            np.ascontiguousarray(planes).tobytes(),
        )
    raw = b"".join(parts)
    header = struct.pack(_HEAD, len(columns[0]), len(raw))
    return header + pa.compress(raw, "zstd", asbytes=True)


def _unpack_columns(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    """Deserialize and concatenate all payloads of a bucket into three columns."""
    payloads = [payload for batch in batches for payload in batch["parcel"].to_pylist()]
    headers = [struct.unpack_from(_HEAD, payload) for payload in payloads]
    columns = np.zeros((3, sum(n_rows for n_rows, _ in headers)), "<u8")
    row_offset = 0
    for payload, (n_rows, size) in zip(payloads, headers, strict=True):
        raw = pa.decompress(
            payload[struct.calcsize(_HEAD) :], size, "zstd", asbytes=True
        )
        pos = 0
        for values in columns[:, row_offset : row_offset + n_rows]:
            min_value, width = struct.unpack_from(_COLUMN_HEAD, raw, pos)
            pos += struct.calcsize(_COLUMN_HEAD)
            planes = np.frombuffer(raw, np.uint8, n_rows * width, pos)
            for byte_idx, plane in enumerate(planes.reshape(width, n_rows)):
                values.view(np.uint8)[byte_idx::8] = plane
            values += np.uint64(min_value)
            pos += len(planes)
        row_offset += n_rows
    return columns.view(np.int64)
