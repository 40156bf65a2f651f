"""Mine collocations: phrases whose words co-occur far more often than expected by chance.

Counting uses the stripes pattern. For each prefix, a task emits one map from next word to count,
and the maps are summed element-wise by prefix. In a merged stripe, the entries are the phrases
that extend the prefix by one word, their sum is the prefix count, and their maximum shows whether
the prefix is subsumed by a single longer phrase.

There is one pass per prefix length, and each counts only the prefixes found frequent in the
previous pass. These are broadcast as a size-bounded Bloom filter, whose false positives add work
but do not affect the counts. The stripe of a hot prefix can be as wide as the vocabulary, so it is
sharded by the hash of the next word, keeping each shard a small fraction of a task's input.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_min,
    arrays_zip,
    asc,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    map_filter,
    map_from_entries,
    map_values,
    nullif,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from barflow.llm.frames import (
    top_n_per_key,
    map_batches,
    map_texts,
    get_shuffle_partitions,
    materialize,
    rebatch_by_text_size,
    valid_text,
)
from barflow.llm.stripes import (
    BUNDLE_COLUMNS,
    OTHER_WORDS_KEY,
    TokenizedBatch,
    PrefixFilter,
    bloom_positions,
)
from barflow.operators.joins import salted_join

UNKNOWN_LANGUAGE = "und"

# Bytes of text that a task pre-aggregates before emitting stripes.
_PORTION_BYTES = 7 << 20
_SHARDS_PER_PARTITION = 8
_FILTER_BYTES_PER_PHRASE = 8


@dataclass(frozen=True)
class PhraseRule:
    """Criteria for a phrase to qualify as a collocation.

    ASCII letters are lowercased. Text is split into segments at ``.,;:!?`` and line breaks, and
    segments into words at spaces and tabs. A phrase has two to ``max_words`` words from one segment
    and occurs at least ``min_count`` times in its language, including overlapping occurrences. It
    is dropped as subsumed if a longer phrase containing it has at least ``subsumed_percent``
    percent of its count.

    ``max_filter_bytes`` limits the size of the broadcast Bloom filter and does not affect results.
    """

    min_count: int = 100
    max_words: int = 5
    subsumed_percent: int = 100
    max_filter_bytes: int = 32 << 20

    def __post_init__(self) -> None:
        if self.min_count < 1 or self.max_words < 2 or self.max_filter_bytes < 8:
            raise ValueError(
                "phrases need two words and one occurrence, and the filter 8 bytes"
            )


def mine_collocations(docs: DataFrame, rule: PhraseRule = PhraseRule()) -> DataFrame:
    """Return all collocations per language, with their count ``a`` and ``score``.

    Each two-way split of a phrase scores ``floor(1000 * a * n / (l * r))`` in exact arithmetic,
    where ``l`` and ``r`` are the counts of the two parts and ``n`` is the language's word count. A
    score of 1000 indicates independence. The lowest-scoring split is used, the first one on ties.

    A null ``lang`` is treated as ``und``. Null and empty texts have no words, duplicate rows are
    each counted, and other columns are ignored. The result is empty if no phrase is frequent.
    """
    stripes = phrase_stripes(docs, rule)
    total = aggregate(map_values("stripe"), lit(0).cast("long"), lambda acc, x: acc + x)
    totals = stripes.groupBy(struct("lang", "prefix").alias("key")).agg(
        F.sum(total).alias("f")
    )

    words = split("phrase", " ")
    splits = sequence(lit(1), F.size(words) - 1)
    left_parts = transform(splits, lambda k: array_join(F.slice(words, 1, k), " "))
    right_parts = transform(
        splits, lambda k: array_join(F.slice(words, k + 1, rule.max_words), " ")
    )
    # The empty prefix precedes every word, so its total is n.
    parts = posexplode(concat(array(lit("")), left_parts, right_parts)).alias(
        "place", "prefix"
    )
    lookups = materialize(_drop_subsumed_phrases(stripes, rule)).select("*", parts)
    lookups = lookups.select(
        "lang", "phrase", "a", "place", struct("lang", "prefix").alias("key")
    )
    joined = salted_join(lookups, totals, "key", spread_by=["phrase"])
    ordered_counts = sort_array(collect_list(struct("place", "f")))["f"]
    with_counts = joined.groupBy("lang", "phrase", "a").agg(ordered_counts.alias("f"))

    def score_split(k: Column) -> Column:
        a, n, left, right = col("a"), *(col("f")[i] for i in (0, k, k + F.size(splits)))
        score = call_function("div", _product(lit(1000), a, n), _product(left, right))
        return struct(
            score.alias("score"), k.alias("k"), left.alias("l"), right.alias("r")
        )

    scored = with_counts.withColumn("cut", array_min(transform(splits, score_split)))
    return scored.selectExpr(
        "lang", "phrase", "a", "cut.l", "cut.r", "f[0] AS n", "cut.score"
    )


def top_collocations(collocations: DataFrame, per_language: int = 2000) -> DataFrame:
    """Return each language's top collocations with their ``rank``.

    Ties in score are broken by higher count, then by the byte order of the phrase.
    """
    order = desc("score"), desc("a"), asc("phrase")
    ranked = top_n_per_key(
        collocations, ["lang"], order, per_language, spread_by="phrase"
    )
    other_columns = (name for name in collocations.columns if name != "lang")
    return ranked.select("lang", col("rank").cast("long"), *other_columns)


def phrase_stripes(docs: DataFrame, rule: PhraseRule = PhraseRule()) -> DataFrame:
    """Return the merged ``stripe`` of the empty ``prefix`` and each frequent prefix, by ``lang``.

    A stripe may be sharded across several rows, each with a subset of its words. Only next words
    that form a frequent phrase get their own entry; the rest are counted under the empty string.
    """
    lang = make_valid_utf8(coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE)))
    texts = docs.select(
        valid_text(), lang.alias("lang"), xxhash64(lang).alias("lang_hash")
    )
    n_shards = _SHARDS_PER_PARTITION * get_shuffle_partitions(docs)
    levels = []
    prefix_filter = PrefixFilter(least_shards=n_shards)
    while prefix_filter:
        levels.append(_build_merged_stripes(texts, prefix_filter, rule))
        if len(levels) == rule.max_words:
            break
        prefix_filter = _build_prefix_filter(
            _extract_frequent_phrases(levels[-1]), len(levels), n_shards, rule
        )
    return reduce(DataFrame.union, levels)


def _build_merged_stripes(
    texts: DataFrame, prefix_filter: PrefixFilter, rule: PhraseRule
) -> DataFrame:
    broadcast_bits = texts.sparkSession.sparkContext.broadcast(prefix_filter.bits)
    filter_template = replace(prefix_filter, bits=None)
    n_partitions = get_shuffle_partitions(texts)

    def emit_stripes(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        task_filter = replace(filter_template, bits=broadcast_bits.value)
        for batch in rebatch_by_text_size(batches, _PORTION_BYTES):
            if stripes := TokenizedBatch(batch).stripes(task_filter):
                yield stripes.bundles(n_partitions)

    # Shuffle whole stripes once; the aggregations below reuse that partitioning.
    key = ["partition", "lang", "prefix"]
    shuffled = map_batches(texts, emit_stripes, BUNDLE_COLUMNS).repartitionById(
        n_partitions, "partition"
    )
    exploded = inline(arrays_zip("places", split("words", " "), "counts"))
    entries = shuffled.select(
        "partition", "lang", "prefixes", exploded.alias("at", "word", "count")
    )
    entries = entries.withColumn("prefix", col("prefixes")[col("at")])
    word_counts = entries.groupBy(*key, "word").agg(F.sum("count").alias("count"))
    word_or_other = when(col("count") >= rule.min_count, col("word")).otherwise(
        OTHER_WORDS_KEY
    )
    collapsed = word_counts.groupBy(*key, word_or_other.alias("word")).agg(
        F.sum("count").alias("count")
    )
    stripe = map_from_entries(collect_list(struct("word", "count")))
    merged = materialize(
        collapsed.groupBy(*key).agg(stripe.alias("stripe")).drop("partition")
    )
    broadcast_bits.unpersist()
    return merged


def _extract_frequent_phrases(stripes: DataFrame) -> DataFrame:
    """Explode stripes into frequent phrases with their count ``a``."""
    entries = stripes.select("lang", "prefix", explode("stripe").alias("word", "a"))
    phrase = concat_ws(" ", nullif("prefix", lit("")), "word")
    return entries.filter(col("word") != OTHER_WORDS_KEY).select(
        "lang", phrase.alias("phrase"), "a"
    )


def _build_prefix_filter(
    phrases: DataFrame, size: int, n_shards: int, rule: PhraseRule
) -> PrefixFilter | None:
    """Build a Bloom filter of the frequent ``size``-word phrases, or return None if there are none.

    Shards are allocated in proportion to phrase counts, so fewer than ``n_shards`` are split.
    """
    n_phrases, occurrences = phrases.agg(count("*"), F.sum("a")).first()
    if not n_phrases:
        return None
    n_slots = min(2 * n_phrases * _FILTER_BYTES_PER_PHRASE, rule.max_filter_bytes) // 8
    n_slots = 1 << n_slots.bit_length() - 1

    def hash_phrases(batch: pa.RecordBatch) -> tuple:
        tokenized = TokenizedBatch(batch)
        hashes = tokenized.phrase_hashes(size)[tokenized.bounds[:-1]]
        slots, masks = bloom_positions(hashes, n_slots)
        return slots, masks.view(np.int64), hashes.view(np.int64), batch["shards"]

    rows = phrases.selectExpr(
        "phrase AS text", "lang", "xxhash64(lang) AS lang_hash", "a"
    )
    rows = rows.withColumn("shards", ceil(col("a") / occurrences * n_shards))
    by_slot = map_texts(
        rows, hash_phrases, "slot long, mask long, hash long, shards long"
    ).groupBy("slot")
    hot_prefixes_agg = collect_list(when(col("shards") > 1, struct("hash", "shards")))
    slots, masks, hot_prefixes = (
        by_slot.agg(bit_or("mask"), hot_prefixes_agg).toArrow().columns
    )
    bits = np.zeros(n_slots, np.uint64)
    bits[slots.to_numpy()] = masks.to_numpy().view(np.uint64)
    hot_prefixes = hot_prefixes.combine_chunks().flatten().to_pylist()
    return PrefixFilter(
        size, bits, {entry["hash"]: entry["shards"] for entry in hot_prefixes}
    )


def _drop_subsumed_phrases(stripes: DataFrame, rule: PhraseRule) -> DataFrame:
    """Return the phrases that are not subsumed by a longer phrase.

    Counts never increase as a phrase grows, so it is enough to check one-word extensions to the
    right (the maximum of the phrase's own stripe) and to the left.
    """
    phrases = _extract_frequent_phrases(stripes.filter("prefix != ''"))
    max_count = array_max(
        map_values(map_filter("stripe", lambda word, _: word != OTHER_WORDS_KEY))
    )
    right_extensions = stripes.select("lang", "prefix", lit(None), max_count)
    left_extensions = phrases.selectExpr(
        "lang", "substr(phrase, instr(phrase, ' ') + 1)", "NULL", "a"
    )
    combined = (
        phrases.withColumn("longer", lit(None))
        .union(right_extensions)
        .union(left_extensions)
    )
    counts = combined.groupBy("lang", "phrase").agg(
        *(F.max(c).alias(c) for c in ("a", "longer"))
    )
    not_subsumed = isnull("longer") | (
        100 * col("longer") < rule.subsumed_percent * col("a")
    )
    return counts.filter(isnotnull("a") & not_subsumed).drop("longer")


def _product(*factors: Column) -> Column:
    return reduce(
        lambda acc, x: acc * x, (factor.cast("decimal(19,0)") for factor in factors)
    )
