"""Score toxicity with gradient-boosted trees over dense features, isotonically calibrated.

Term counts and features are computed in Spark; only the small feature vectors are collected to
the driver for boosting. Training features use an out-of-fold lexicon to prevent target leakage,
which would make the trees rely on the lexicon more than is justified on unseen text.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    broadcast,
    coalesce,
    col,
    isnotnull,
    lit,
    pmod,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from barflow.llm.arrays import to_list_array, to_matrix, offsets_to_row_ids, reduce_rows
from barflow.llm.boosting import BoostedTrees, Calibration, fit_calibrated
from barflow.llm.frames import annotate, map_texts, materialize, elementwise_sum
from barflow.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    compute_dense_features,
    extract_term_hashes,
    tokenize_deobfuscated,
)
from barflow.llm.words import hash_ngrams, tokenize_whitespace

_NUM_FOLDS = 4
_MIN_TERM_WEIGHT = 0.3
# Repeated terms add evidence, but are capped so that no single text can add a term to the lexicon.
_MAX_TERM_COUNT_PER_TEXT = 3
_SHINGLE_SIZE = 12
_TERM_COUNT_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """The fitted lexicon, trees and calibration used for scoring."""

    lexicon: Lexicon
    trees: BoostedTrees
    calibration: Calibration

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return self.calibration.apply(
            self.trees.margins(compute_dense_features(texts, self.lexicon))
        )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, *, max_labels: int = 40_000
) -> ToxicityModel:
    """Fit a model on the documents labeled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    At most ``max_labels`` labels are sampled, by a hash of the id. The lexicon keeps every term
    that is predictive of toxicity in the sample. Null ids and other labels are ignored, and an id
    with conflicting labels is treated as toxic. Duplicates and near-duplicates count roughly once.
    If only one class is present, every score equals that class; with no examples, every score is 0.
    """
    examples = materialize(_build_training_examples(docs, labels, max_labels))
    *fold_lexicons, lexicon = _fit_lexicons(examples)

    def compute_out_of_fold_features(
        texts: pa.Array, folds: pa.Array
    ) -> list[pa.Array]:
        features = np.zeros((len(texts), len(FEATURES)))
        for fold in np.unique(folds):
            indices = np.flatnonzero(np.asarray(folds) == fold)
            features[indices] = compute_dense_features(
                texts.take(indices), fold_lexicons[fold]
            )
        return [to_list_array(features)]

    table = (
        annotate(examples, compute_out_of_fold_features, "inputs array<double>", "fold")
        .drop("text")
        .toArrow()
    )
    if not table.num_rows:
        return ToxicityModel(
            lexicon, BoostedTrees(0.0, []), Calibration(np.zeros(1), np.zeros(1))
        )
    table = table.sort_by([("family", "ascending"), ("toxic", "ascending")])
    features = to_matrix(table["inputs"], len(FEATURES))
    targets = np.asarray(table["toxic"], float)
    return ToxicityModel(
        lexicon, *fit_calibrated(features, targets, np.asarray(table["fold"]))
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, else 0).

    Only the text column is used. Null or empty texts are scored on an all-zero feature vector.
    """
    scored_df = annotate(
        docs, lambda texts: [model.probabilities(texts)], "score double"
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_labels: int
) -> DataFrame:
    """Keep one ``text`` per label and near-duplicate cluster (``family``), and assign folds."""
    sampled_labels = (
        labels.where(isnotnull("doc_id") & col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_labels)
    )
    labeled_df = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return (
        annotate(labeled_df, _compute_minhashes, "family long")
        .groupBy("family", "toxic")
        .agg(F.min("text").alias("text"))
        .withColumn("fold", pmod(xxhash64("family"), lit(_NUM_FOLDS)))
    )


def _compute_minhashes(texts: pa.Array) -> list[np.ndarray]:
    """Return the MinHash of each text's word shingles, which near-duplicates tend to share."""
    words = tokenize_whitespace(texts)
    starts = words.gram_starts(_SHINGLE_SIZE)
    shingle_hashes = hash_ngrams(words.hashes, _SHINGLE_SIZE)[starts]
    minhashes = reduce_rows(
        np.minimum, shingle_hashes, np.searchsorted(starts, words.bounds)
    )
    text_hashes = reduce_rows(np.add, words.hashes, words.bounds)
    return [
        np.where(words.counts < _SHINGLE_SIZE, text_hashes, minhashes).view(np.int64)
    ]


def _fit_lexicons(examples: DataFrame) -> list[Lexicon]:
    """Return one lexicon per held-out fold, followed by a lexicon fitted on all folds."""
    base_rate = examples.agg(avg("toxic")).first()[0] or 0.0
    batch_counts = map_texts(
        examples, _count_terms, "term long, uses array<int>", _TERM_COUNT_BATCH_BYTES
    )
    term_counts = batch_counts.groupBy("term").agg(
        elementwise_sum("uses", 2 * _NUM_FOLDS)
    )

    def compute_term_weight(held_out_fold: int) -> Column:
        folds = [fold for fold in range(_NUM_FOLDS) if fold != held_out_fold]
        clean_count, toxic_count = (
            sum(col("uses")[2 * fold + y] for fold in folds) for y in (0, 1)
        )
        # Lower bound of the Wilson score interval (z = 2) for the term's precision.
        margin = 2 * sqrt(
            try_divide(toxic_count * clean_count, toxic_count + clean_count) + 1
        )
        precision = (toxic_count + 2 - margin) / (toxic_count + clean_count + 4)
        lift = try_divide(precision - base_rate, lit(1 - base_rate))
        return coalesce(when(toxic_count > _MAX_TERM_COUNT_PER_TEXT, lift), lit(0.0))

    weights = array(*map(compute_term_weight, range(_NUM_FOLDS + 1)))
    table = (
        term_counts.select("term", weights.alias("weights"))
        .where(array_max("weights") >= _MIN_TERM_WEIGHT)
        .toArrow()
        .sort_by("term")
    )
    terms = np.asarray(table["term"]).view(np.uint64)
    return [
        Lexicon(
            terms[fold_weights >= _MIN_TERM_WEIGHT],
            fold_weights[fold_weights >= _MIN_TERM_WEIGHT],
        )
        for fold_weights in to_matrix(table["weights"], _NUM_FOLDS + 1).T
    ]


def _count_terms(batch: pa.RecordBatch) -> tuple:
    """Count the occurrences of each term in a batch by fold and label, capped per text."""
    words = tokenize_deobfuscated(batch["text"])
    hash_arrays = extract_term_hashes(words)
    codes, terms = pd.factorize(np.concatenate(hash_arrays))
    term_row_keys = codes * len(batch) + np.tile(
        offsets_to_row_ids(words.bounds), len(hash_arrays)
    )
    term_row_keys, occurrences = np.unique(term_row_keys, return_counts=True)
    term_ids, row_ids = np.divmod(term_row_keys, len(batch))
    fold_label_ids = (2 * np.asarray(batch["fold"]) + np.asarray(batch["toxic"]))[
        row_ids
    ]
    capped_counts = np.minimum(occurrences, _MAX_TERM_COUNT_PER_TEXT)
    counts = np.bincount(
        term_ids * 2 * _NUM_FOLDS + fold_label_ids,
        capped_counts,
        len(terms) * 2 * _NUM_FOLDS,
    )
    return terms.view(np.int64), to_list_array(
        counts.astype(np.int32).reshape(-1, 2 * _NUM_FOLDS)
    )
