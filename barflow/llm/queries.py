"""Queries that run each operator on a full table, as functions of ``(spark, data_dir)``.

The data directory contains these tables as ``<name>.parquet``:

- ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
- ``labels``: ``doc_id``, ``toxic``
- ``benchmark``: ``item_id``, ``text``
- ``pages``: ``page_id``, ``url``, ``html``
- ``embeddings``: ``vec_id``, ``embedding``
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    crc32,
    explode,
    get,
    length,
    lit,
    sha2,
    size,
)

from barflow.llm.collocations import mine_collocations, top_collocations
from barflow.llm.decontamination import find_leaks
from barflow.llm.frames import materialize
from barflow.llm.language import fit_language_model, identify_language
from barflow.llm.mixing import mix_sources, compute_source_rates
from barflow.llm.near_duplicates import near_duplicate_classes
from barflow.llm.neighbors import build_index, nearest_neighbors
from barflow.llm.passages import remove_passages, repeated_passages
from barflow.llm.quality import (
    MAX_REPEAT_PERCENT,
    MIN_WORDS,
    plan_cascade,
    screen_documents,
)
from barflow.llm.secrets import (
    FORMAT_KINDS,
    build_corpus_scanner,
    find_secrets,
    format_spans,
)
from barflow.llm.tokens import count_tokens
from barflow.llm.toxicity import fit_toxicity_model, score_toxicity
from barflow.llm.warc import read_archive, write_archive
from barflow.sources.workspace import broadcast_if_small, resolve_output_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, compute_source_rates(docs))


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that duplicate text from an earlier document.

    ``shares_passage`` is also true for documents that retain the first occurrence of a passage.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    passages = repeated_passages(docs)
    dup_ids = passages.select(
        explode(array("doc_id", "source_id")).alias("doc_id")
    ).distinct()
    dup_ids = broadcast_if_small(materialize(dup_ids)).withColumn(
        "shares_passage", lit(True)
    )
    flagged = docs.join(dup_ids, "doc_id", "left").fillna({"shares_passage": False})
    return remove_passages(flagged, passages)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and report metrics for the best match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    best_match = get("leaks", 0)
    return find_leaks(docs, benchmark).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").alias("n_items"),
        *(
            best_match[name].alias(name)
            for name in ("item_id", "overlap", "cosine", "answered")
        ),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path)
    over_limit = col("n_tokens") > TOKEN_LIMIT
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of known-format secrets."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    docs = read_table(spark, data_dir, "documents")
    return find_secrets(docs, build_corpus_scanner(docs)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in FORMAT_KINDS
        ),
        sha2(format_spans(filter_by_kind(*FORMAT_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        array_min("secrets.bits").alias("weakest_bits"),
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, then read each URL's records back through the index."""
    pages = read_table(spark, data_dir, "pages")
    folder = resolve_output_folder(spark, output_dir)
    write_archive(pages, folder)
    return read_archive(pages.select("url"), folder).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbors, excluding self, of vectors with an id divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbors(
        build_index(embeddings), embeddings.filter(col("vec_id") % 100 == 0)
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    predictions = identify_language(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations of two to five words for each language."""
    return top_collocations(mine_collocations(read_table(spark, data_dir, "documents")))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts and its results on the two base rules and on all rules."""
    docs = read_table(spark, data_dir, "documents")
    screened = screen_documents(
        docs, plan_cascade(docs, measures=BASE_COUNTS), BASE_COUNTS
    )
    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeated > MAX_REPEAT_PERCENT * n_words
    )
    return screened.select(
        "doc_id", *BASE_COUNTS, base_failed.alias("base_failed"), "kept"
    )


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % of == fold
