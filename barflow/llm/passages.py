"""Find and remove passages that are exact or near duplicates of text in earlier documents.

Every k-mer is used as a seed, because evenly spaced edits leave few k-mers of a passage intact.
Each seed is joined only to the first and the previous document containing it
(:mod:`barflow.llm.seed_join`), so a passage in a million documents needs two million comparisons
rather than a quadratic number. Where several nearby seeds match the same source, an excerpt is
chained and aligned against that source.

If a passage is composed of shorter, older fragments, its seeds match the documents containing those
fragments instead of its actual source. In that case older text covers nearly all of the passage, in
both the source and the copy. A second pass self-joins these spans on long-range seeds that cover a
whole passage and so cannot match a fragment: a hash of all its words, which catches every exact
duplicate, and the pair of k-mers at its ends, which tolerates edits in between.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from barflow.llm.arrays import concat_ranges, mix64, to_space_delimited_bytes
from barflow.llm.chaining import (
    KmerTable,
    Passage,
    align_chain,
    find_chains,
    extend_passage,
)
from barflow.llm.frames import (
    annotate,
    to_column_batches,
    map_batches,
    map_texts,
    rows_of,
    temp_column_name,
    materialize,
    text_slices,
    valid_text,
)
from barflow.llm.seed_join import Hits, Seeds, join_seeds
from barflow.llm.words import TokenizedTexts, hash_ngrams, tokenize_whitespace
from barflow.operators.joins import lookup_join
from barflow.sources.workspace import broadcast_if_small

_EXCERPTS_PER_GROUP = 128
# Pairwise differences cover 1 to 6, so the end k-mers of a passage still match despite insertions.
_END_SHIFTS = (0, 1, 4, 6)
# A hash collision is harmless unless other hits from the same source occur nearby.
_KMER_HASH_BITS = 32
_STRETCHES = "doc_id long, source_id long, first int, last int"
_PASSAGES = (
    "doc_id long, source_id long, start int, end int, source_start int, source_end int, edits int,"
    " exact array<struct<start int, end int>>"
)


@dataclass(frozen=True)
class PassageRule:
    """Thresholds for duplicate passages. Words are split on whitespace and ASCII case is ignored.

    A passage has at least ``min_words`` words, matches its source in at least the fraction
    ``min_identity`` of them, and never differs for more than ``max_gap`` consecutive words. It is
    chained from shared k-mers of ``anchor_words`` words, and starts and ends with a matching word.
    """

    min_words: int = 50
    min_identity: float = 0.8
    max_gap: int = 20
    gap_cost: float = 0.1
    anchor_words: int = 4

    def __post_init__(self) -> None:
        if not 0 < self.anchor_words <= self.min_words:
            raise ValueError(
                "sizes must be positive, and anchors no longer than passages"
            )

    @property
    def margin(self) -> int:
        """The number of context words compared on each side of a seed."""
        return self.min_words + self.max_gap

    @property
    def lead_words(self) -> int:
        """The minimum number of words that one source's seeds must cover to form a candidate."""
        return min(3 * self.anchor_words, self.min_words)

    @property
    def min_seeds(self) -> int:
        """The number of k-mers left intact in a passage under worst-case edit placement."""
        max_lost_kmers = self.anchor_words * self.min_words * (1 - self.min_identity)
        return self.min_words - self.anchor_words + 1 - round(max_lost_kmers)


def repeated_passages(docs: DataFrame, rule: PassageRule = PassageRule()) -> DataFrame:
    """Return one row per passage that a document shares with a document of a smaller id.

    The columns are ``doc_id``, ``source_id``, the word ranges ``[start, end)`` and
    ``[source_start, source_end)``, and the ``edits`` between them. Passages may overlap. Rows
    with a null id or text are ignored. Rows with the same id are treated as duplicates of one
    document, and repetition within a document is not reported.
    """
    texts = docs.select(col("doc_id").cast("long"), "text").dropna()
    shared_spans = materialize(_find_shared_spans(texts, rule))
    aligned = materialize(
        _aligned(shared_spans.filter("source_id IS NOT NULL"), texts, rule)
    )
    first_pass = aligned.drop("exact")

    unresolved = _get_unresolved_texts(
        shared_spans.filter("source_id IS NULL"), aligned, texts, rule
    )
    spans = first_pass.selectExpr("doc_id AS owner", "start AS low", "end AS high")
    is_aligned = expr(
        f"doc_id = owner AND low <= first AND last + {rule.anchor_words} <= high"
    )
    candidates = materialize(
        _find_long_range_candidates(unresolved, rule).join(
            spans, is_aligned, "left_anti"
        )
    )
    second_pass = _aligned(candidates, unresolved.select("doc_id", "text"), rule).drop(
        "exact"
    )
    return materialize(_drop_nested_passages(first_pass.union(second_pass)))


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the :func:`repeated_passages` from ``text`` and add a ``removed_words`` count.

    Source documents keep their copy. All other characters and null texts are left unchanged.
    """
    key_col = temp_column_name()
    spans_col = temp_column_name()
    cleaned_col = temp_column_name()
    merged_spans = materialize(_merge_overlapping_ranges(passages))
    spans_by_doc = merged_spans.groupBy(col("doc_id").alias(key_col))
    spans_by_doc = spans_by_doc.agg(
        collect_list(struct("start", "end")).alias(spans_col)
    )
    spans_by_doc = broadcast_if_small(spans_by_doc, measured_by=merged_spans)

    def remove_spans(texts: pa.Array, span_lists: pa.Array) -> tuple[list, np.ndarray]:
        rows = np.flatnonzero(
            np.asarray(pc.and_(span_lists.is_valid(), texts.is_valid()))
        )
        words, (data, offsets) = tokenize_whitespace(
            texts.take(rows)
        ), to_space_delimited_bytes(texts.take(rows))
        _, start, end = _word_ranges(words, span_lists.take(rows))
        start, end = start[start < end], end[start < end]
        drop_mask = np.zeros(len(data), bool)
        for low, high in zip(words.starts[start], words.ends[end - 1], strict=True):
            drop_mask[low:high] = True
        results = [None] * len(texts)
        n_removed = np.zeros(len(texts), np.int64)
        for row, low, high in zip(rows, offsets[:-1], offsets[1:] - 1, strict=True):
            results[row] = np.frombuffer(data[low:high], np.uint8)[
                ~drop_mask[low:high]
            ].tobytes()
        n_removed[rows] = np.diff(
            np.searchsorted(np.flatnonzero(drop_mask[words.starts]), words.bounds)
        )
        return results, n_removed

    joined = docs.join(spans_by_doc, col("doc_id") == col(key_col), "left")
    annotated = annotate(
        joined, remove_spans, f"{cleaned_col} string, removed_words long", spans_col
    )
    return annotated.withColumn("text", coalesce(cleaned_col, "text")).drop(
        key_col, spans_col, cleaned_col
    )


def _merge_overlapping_ranges(passages: DataFrame) -> DataFrame:
    """Merge each document's overlapping passages into disjoint word ranges."""
    window = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    island_start = when(col("start") >= zeroifnull(prev_max_end), col("start"))
    islands = passages.withColumn("opening", island_start).withColumn(
        "start", F.max("opening").over(window)
    )
    return islands.groupBy("doc_id", "start").agg(F.max("end").alias("end"))


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Drop passages contained in another. For identical ranges, keep the oldest source."""
    window = Window.partitionBy("doc_id").orderBy(
        "start", desc("end"), *passages.columns
    )
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        passages.withColumn("reach", zeroifnull(prev_max_end))
        .filter("end > reach")
        .drop("reach")
    )


def _build_seeds(
    batch: pa.RecordBatch,
    words: TokenizedTexts,
    positions: np.ndarray,
    hashes: np.ndarray,
) -> Seeds:
    text_idx = words.text_of(positions)
    return Seeds(
        np.asarray(batch["doc_id"])[text_idx],
        positions - words.bounds[text_idx],
        hashes,
    )


def _word_ranges(
    words: TokenizedTexts, span_lists: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's text index and its start and end in ``words``, clipped to its text."""
    text_idx = np.repeat(
        np.arange(len(span_lists)), pc.list_value_length(span_lists).fill_null(0)
    )
    start, end = (
        words.bounds[text_idx]
        + np.clip(
            np.asarray(span_lists.flatten().field(name)), 0, words.counts[text_idx]
        )
        for name in ("start", "end")
    )
    return text_idx, start, end


def _find_shared_spans(texts: DataFrame, rule: PassageRule) -> DataFrame:
    """Return candidate spans per source, plus spans nearly covered by older text (null source).

    The first text containing an exact duplicate always falls into one of these cases: either it
    introduces enough seeds to be a candidate source, or older texts contain all remaining seeds.
    """
    kmer_size = rule.anchor_words
    min_coverage = rule.min_words - rule.lead_words + 1

    def build_kmer_seeds(batch: pa.RecordBatch) -> Seeds:
        words = tokenize_whitespace(batch["text"])
        positions = words.gram_starts(kmer_size)
        return _build_seeds(
            batch, words, positions, hash_ngrams(words.hashes, kmer_size)[positions]
        )

    def aggregate_hits(hits: Hits) -> list[pa.Array]:
        candidates = _find_dense_spans(hits, rule.lead_words, rule)
        covered = _find_dense_spans(
            hits._replace(source_ids=hits.doc_ids), min_coverage, rule
        )
        doc_ids, source_ids, first, last = map(np.append, candidates, covered)
        return [doc_ids, pa.array(source_ids, mask=source_ids == doc_ids), first, last]

    return join_seeds(
        texts, build_kmer_seeds, aggregate_hits, _STRETCHES, _KMER_HASH_BITS
    )


def _find_dense_spans(
    hits: Hits, min_coverage: int, rule: PassageRule
) -> tuple[np.ndarray, ...]:
    """Find spans where a source's hits cover ``min_coverage`` words of a passage-sized window."""
    order = np.lexsort((hits.positions, hits.source_ids, hits.doc_ids))
    doc_ids, positions, source_ids = (column[order] for column in hits)
    is_new_pair = (doc_ids != np.roll(doc_ids, 1)) | (
        source_ids != np.roll(source_ids, 1)
    )
    sort_keys = (np.cumsum(is_new_pair) << 32) + positions
    kmer_size = rule.anchor_words
    covered = np.cumsum(np.minimum(np.diff(sort_keys, prepend=0), kmer_size))
    last_idx = (
        np.searchsorted(sort_keys, sort_keys + rule.min_words - kmer_size, "right") - 1
    )
    first_idx = np.flatnonzero(covered[last_idx] - covered + kmer_size >= min_coverage)
    last_idx = last_idx[first_idx]
    is_span_start = np.ones(len(first_idx), bool)
    is_span_start[1:] = (
        sort_keys[first_idx[1:]] - sort_keys[last_idx[:-1]] > 2 * rule.margin
    )
    first_idx = first_idx[is_span_start]
    last_idx = last_idx[np.roll(is_span_start, -1)]
    return (
        doc_ids[first_idx],
        source_ids[first_idx],
        positions[first_idx],
        positions[last_idx],
    )


def _get_unresolved_texts(
    covered: DataFrame, aligned: DataFrame, texts: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return the texts that have ``covered`` spans, with those and the already aligned spans."""
    padding = rule.lead_words - 1
    start = col("first") - padding
    end = col("last") + rule.anchor_words + padding
    spans_by_kind = {
        "covered": covered.select("doc_id", start.alias("start"), end.alias("end")),
        "found": aligned.select("doc_id", "start", "end"),
        "exact": aligned.select("doc_id", inline("exact")),
    }
    spans = reduce(
        DataFrame.union,
        (spans_by_kind[k].withColumn("kind", lit(k)) for k in spans_by_kind),
    )
    spans_by_doc = spans.groupBy("doc_id").agg(
        *(
            collect_list(when(spans.kind == k, struct("start", "end"))).alias(k)
            for k in spans_by_kind
        )
    )
    spans_by_doc = broadcast_if_small(
        spans_by_doc.filter(size("covered") > 0), measured_by=spans
    )
    return materialize(texts.join(spans_by_doc, "doc_id"))


def _find_long_range_candidates(doubtful: DataFrame, rule: PassageRule) -> DataFrame:
    kmer_size = rule.anchor_words
    end_offset = rule.min_words - rule.anchor_words

    def build_long_range_seeds(batch: pa.RecordBatch) -> Seeds:
        words = tokenize_whitespace(batch["text"])
        seed_mask = np.zeros(len(words.hashes), bool)

        def update_mask(kind: str, value: bool) -> np.ndarray:
            _, start, end = _word_ranges(words, batch[kind])
            seed_mask[
                concat_ranges(start, np.maximum(end - start - rule.min_words + 1, 0))
            ] = value
            return np.flatnonzero(seed_mask)

        update_mask("covered", True)
        run_starts = update_mask("exact", False)
        unaligned_starts = update_mask("found", False)
        starts = np.repeat(unaligned_starts, len(_END_SHIFTS))
        ends = starts + end_offset + np.tile(_END_SHIFTS, len(unaligned_starts))
        in_bounds = ends + kmer_size <= words.bounds[words.text_of(starts) + 1]
        kmers = hash_ngrams(words.hashes, kmer_size)
        pair_hashes = mix64(kmers[starts[in_bounds]]) + kmers[ends[in_bounds]]
        hashes = np.append(
            hash_ngrams(words.hashes, rule.min_words)[run_starts], pair_hashes
        )
        return _build_seeds(
            batch, words, np.append(run_starts, starts[in_bounds]), hashes
        )

    candidates = join_seeds(
        doubtful,
        build_long_range_seeds,
        lambda hits: _find_dense_spans(hits, 1, rule),
        _STRETCHES,
    )
    return candidates.withColumn("last", col("last") + end_offset)


def _aligned(leads: DataFrame, texts: DataFrame, rule: PassageRule) -> DataFrame:
    """Align candidate spans to their sources. Skewed sources are replicated to salted groups."""
    salt_counts = leads.groupBy("source_id").agg(
        ceil(count("*") / _EXCERPTS_PER_GROUP).alias("n")
    )
    salt_counts = materialize(salt_counts)
    request = struct(
        greatest(col("first") - rule.margin, lit(0)).alias("start"),
        (col("last") + rule.margin).alias("end"),
        "source_id",
        pmod(xxhash64("doc_id"), "n").alias("salt"),
    )
    requests = lookup_join(
        leads, salt_counts, "source_id", spread_by=["doc_id"]
    ).groupBy("doc_id")
    requests = requests.agg(collect_list(request).alias("requests"))
    requests = broadcast_if_small(requests, measured_by=leads)
    schema = "source_id long, salt long, doc_id long, offset int, text string"
    excerpts = map_texts(texts.join(requests, "doc_id"), _extract_excerpts, schema)
    sources = texts.select(col("doc_id").alias("source_id"), valid_text())
    sources = sources.join(broadcast_if_small(salt_counts), "source_id")
    salts = explode(F.sequence(lit(0), col("n") - 1)).alias("salt")
    # Source rows have a null doc_id, so each sorts before its excerpts.
    colocated = (
        excerpts.unionByName(
            sources.select("source_id", salts, "text"), allowMissingColumns=True
        )
        .repartition("source_id", "salt")
        .sortWithinPartitions("source_id", "salt", "doc_id")
        .drop("salt")
    )
    return map_batches(
        colocated,
        lambda batches: to_column_batches(_align_candidates(batches, rule)),
        _PASSAGES,
    )


def _extract_excerpts(batch: pa.RecordBatch) -> tuple:
    words, (data, _) = tokenize_whitespace(batch["text"]), to_space_delimited_bytes(
        batch["text"]
    )
    text_idx, start, end = _word_ranges(words, batch["requests"])
    non_empty = start < end
    byte_ranges = zip(
        words.starts[start[non_empty]], words.ends[end[non_empty] - 1], strict=True
    )
    offset, _, source_id, salt = batch["requests"].flatten().filter(non_empty).flatten()
    excerpts = [data[low:high] for low, high in byte_ranges]
    return source_id, salt, batch["doc_id"].take(text_idx[non_empty]), offset, excerpts


def _align_candidates(
    batches: Iterable[pa.RecordBatch], rule: PassageRule
) -> Iterator[tuple]:
    anchor_table = run_table = None
    for batch in (
        full_batch[rows]
        for full_batch in batches
        for rows in text_slices(full_batch["text"])
    ):
        words = tokenize_whitespace(batch["text"])
        sequences = np.split(words.hashes, words.bounds[1:-1])
        keys = rows_of([batch.drop_columns("text")])
        for (source_id, doc_id, offset), sequence in zip(keys, sequences, strict=True):
            if doc_id is None:
                anchor_table = KmerTable(sequence, rule.anchor_words)
                run_table = KmerTable(sequence, rule.min_words)
                continue
            for start, end, *rest, exact in _find_passages(
                sequence, anchor_table, run_table, rule
            ):
                exact = [
                    (offset + a, offset + b)
                    for a, b in exact
                    if b - a >= rule.min_words
                ]
                yield doc_id, source_id, offset + start, offset + end, *rest, exact


def _find_passages(
    words: np.ndarray, anchor_table: KmerTable, run_table: KmerTable, rule: PassageRule
) -> list[Passage]:
    matches, is_ambiguous = anchor_table.matches(words)
    if sum(match.count for match in matches) < rule.min_seeds:
        return []
    extended = (
        extend_passage(
            passage, words, anchor_table.words, rule.max_gap, rule.min_identity
        )
        for chain in find_chains(matches, anchor_table.size, rule.gap_cost)
        for passage in align_chain(
            chain, words, anchor_table, rule.max_gap, rule.min_identity
        )
        if passage.end - passage.start + 2 * rule.max_gap >= rule.min_words
    )
    passages = [
        passage for passage in extended if passage.end - passage.start >= rule.min_words
    ]
    # In repetitive text, short k-mers can match at the wrong position and hide a long exact run.
    if (
        is_ambiguous
        and sum(match.count for match in matches) > rule.min_words - anchor_table.size
    ):
        for match in run_table.matches(words)[0]:
            (run,) = align_chain(
                [match], words, run_table, rule.max_gap, rule.min_identity
            )
            if not any(p.start <= run.start and run.end <= p.end for p in passages):
                passages.append(run)
    return passages


def _find_uncovered_repeats(
    hits: DataFrame, aligned: DataFrame, texts: DataFrame, rule: PassageRule
) -> DataFrame:
    """Find exact duplicates in dense seed spans that no aligned passage covers exactly."""
    # A document that introduces only one seed of a run is not a candidate source, and has no hit
    # for that seed itself.
    padding, run_length = 1, rule.min_words
    dense_spans = _find_dense_spans(hits, [], 1 + padding).select(
        "doc_id",
        (col("first") - padding).alias("start"),
        (col("last") + rule.anchor_words + padding).alias("end"),
        lit(True).alias("dense"),
    )
    exact_spans = aligned.select("doc_id", inline("exact"), lit(False))
    spans = (
        dense_spans.filter(col("end") - col("start") >= run_length)
        .unionAll(exact_spans)
        .groupBy("doc_id")
    )
    spans = spans.agg(
        collect_list(when(col("dense"), struct("start", "end"))).alias("dense"),
        collect_list(when(~col("dense"), struct("start", "end"))).alias("known"),
    )

    def build_run_seeds(batch: pa.RecordBatch) -> tuple:
        words = tokenize_whitespace(batch["text"])
        seed_mask = np.zeros(len(words.hashes), bool)
        for column, value in (("dense", True), ("known", False)):
            _, start, end = _word_ranges(words, batch[column])
            seed_mask[
                concat_ranges(start, np.maximum(end - start - run_length + 1, 0))
            ] = value
        return _seed_rows(
            batch,
            words,
            hash_ngrams(words.hashes, run_length),
            np.flatnonzero(seed_mask),
        )

    seeds = materialize(map_texts(texts.join(spans, "doc_id"), build_run_seeds, _SEEDS))
    shift = col("source_position") - col("position")
    shared_seeds = _first_holders(seeds, with_position=True).filter(
        "doc_id > source_id"
    )
    return _find_dense_spans(
        shared_seeds.withColumn("shift", shift), ["source_id", "shift"], 1
    ).selectExpr(
        "doc_id",
        "source_id",
        "first AS start",
        f"last + {run_length} AS end",
        "first + shift AS source_start",
        f"last + {run_length} + shift AS source_end",
        "0 AS edits",
    )
