"""Identify languages with a byte-level convolutional network."""

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, shiftrightunsigned, xxhash64

from barflow.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_ids,
    concat_ranges,
    reduce_rows,
    to_space_delimited_bytes,
)
from barflow.llm.convnet import BATCH_SIZE, ByteConvNet, train_convnet
from barflow.llm.frames import (
    annotate,
    map_texts,
    temp_column_name,
    materialize,
    valid_text,
)
from barflow.sources.workspace import broadcast_if_small

UNDETERMINED = "und"
WINDOW_BYTES = 64
_LETTER = r"\pL"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier, consisting of the sorted language labels and the trained network."""

    languages: tuple[str, ...]
    network: ByteConvNet | None

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and its probability, averaged over all bytes."""
        if self.network is None:
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        windows, lengths, bounds = _split_into_windows(texts)
        weighted_probs = reduce_rows(
            np.add, self.network.probabilities(windows) * lengths[:, None], bounds
        )
        has_windows = np.diff(bounds) > 0
        predictions = np.array(self.languages, object)[weighted_probs.argmax(axis=1)]
        scores = weighted_probs.max(axis=1) / np.where(
            has_windows, weighted_probs.sum(axis=1), 1
        )
        return np.where(has_windows, predictions, UNDETERMINED), scores


def fit_language_model(
    docs: DataFrame,
    *,
    max_documents: int = 20_000,
    filters_per_width: int = 12,
    steps: int = 800,
) -> LanguageModel:
    """Train a classifier that predicts ``lang`` from ``text``.

    Training uses a hash-based sample of at most ``max_documents``, stratified equally by language.
    Each step draws texts from the sample with one random window per draw, so any part of a text can
    be used and long texts do not dominate. Rows with a null language or no letters are ignored, and
    duplicate texts count once. If no rows remain, the model predicts "und" for every text.
    """
    labeled_df = docs.select("lang", "text").dropna()
    lang_counts_df = materialize(docs.select("lang").dropna().groupBy("lang").count())
    quota = max_documents / max(lang_counts_df.count(), 1)
    # Estimate each text's rank within its language under a random ordering.
    expected_rank = (
        shiftrightunsigned(xxhash64("text"), 11) / float(1 << 53) * col("count")
    )
    sample_df = labeled_df.join(broadcast_if_small(lang_counts_df), "lang").withColumn(
        "place", expected_rank
    )
    sample_df = sample_df.filter(col("place") < quota).withColumn(
        "key", xxhash64("text")
    )
    examples = (
        sample_df.filter(valid_text().rlike(_LETTER))
        .select("place", "lang", "key")
        .distinct()
        .orderBy("place", "lang", "key")
        .limit(max_documents)
        .toArrow()
    )
    if not examples.num_rows:
        return LanguageModel((), None)
    languages, labels = np.unique(np.asarray(examples["lang"]), return_inverse=True)
    example_indices = np.arange(max(steps * BATCH_SIZE, len(labels))) % len(labels)
    draw_indices, windows = _sample_windows(
        sample_df, np.asarray(examples["key"])[example_indices]
    )
    network = train_convnet(
        _randomly_truncate(windows),
        labels[example_indices[draw_indices]],
        filters_per_width=filters_per_width,
        steps=steps,
    )
    return LanguageModel(tuple(languages), network)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its confidence ``score`` (0 to 1), using all windows of the text.

    Texts that are null or contain no letters get "und" with a score of 0. Ties are broken by
    language sort order.
    """
    return annotate(docs, model.predict, "lang_pred string, score double")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: tuple[str, ...] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows classified as one of ``languages`` (default: any) with at least ``min_score``.

    Rows are returned unchanged. An untrained model keeps every text that contains a letter, and
    raises ``ValueError`` if ``languages`` is specified.
    """
    if model.network is None:
        if languages is not None:
            raise ValueError(
                "the model has learned no language; label some texts in lang"
            )
        log.warning(
            "no language was learned, so only texts without a letter are dropped"
        )
        return docs.filter(valid_text().rlike(_LETTER))
    language_col = temp_column_name()
    score_col = temp_column_name()
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    scored_df = annotate(
        docs, model.predict, f"{language_col} string, {score_col} double"
    )
    is_accepted = col(language_col).isin(sorted(allowed_languages)) & (
        col(score_col) >= min_score
    )
    return scored_df.filter(is_accepted).drop(language_col, score_col)


def _split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into zero-padded byte windows, skipping texts with no letters.

    Returns the windows, their unpadded lengths and each text's offsets into the windows.
    """
    data, byte_bounds = to_space_delimited_bytes(pc.utf8_lower(texts))
    has_letter = np.asarray(pc.match_substring_regex(texts, _LETTER).fill_null(False))
    window_counts = -(-np.diff(byte_bounds) // WINDOW_BYTES) * has_letter
    starts = (
        np.repeat(byte_bounds[:-1], window_counts)
        + concat_ranges(0, window_counts) * WINDOW_BYTES
    )
    lengths = np.minimum(
        np.repeat(byte_bounds[1:], window_counts) - starts, WINDOW_BYTES
    )
    byte_values = np.frombuffer(data + bytes(WINDOW_BYTES), np.uint8)
    windows = _truncate_windows(
        sliding_window_view(byte_values, WINDOW_BYTES)[starts], lengths
    )
    return windows, lengths, lengths_to_offsets(window_counts)


def _sample_windows(
    sample_df: DataFrame, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices into ``keys`` and a random window of the corresponding text for each.

    Only the windows are collected to the driver, not the full texts.
    """
    order = np.argsort(keys, kind="stable")
    sorted_keys = keys[order]
    relative_positions = np.random.default_rng(0).random(len(keys))

    def extract_windows(batch: pa.RecordBatch) -> tuple:
        windows, _, bounds = _split_into_windows(batch["text"])
        low, high = (
            np.searchsorted(sorted_keys, batch["key"], side)
            for side in ("left", "right")
        )
        draw_counts = (high - low) * (np.diff(bounds) > 0)
        draw_indices = order[concat_ranges(low, draw_counts)]
        text_indices = offsets_to_row_ids(lengths_to_offsets(draw_counts))
        window_indices = bounds[text_indices] + (
            relative_positions[draw_indices] * np.diff(bounds)[text_indices]
        ).astype(np.int64)
        return draw_indices, [window.tobytes() for window in windows[window_indices]]

    windows_df = map_texts(
        sample_df, extract_windows, "draw long, window binary"
    ).distinct()
    draw_indices, windows = windows_df.toArrow().sort_by("draw").columns
    byte_values = np.frombuffer(b"".join(windows.to_pylist()), np.uint8)
    return np.asarray(draw_indices), byte_values.reshape(-1, WINDOW_BYTES)


def _randomly_truncate(windows: np.ndarray) -> np.ndarray:
    """Truncate about a third of the windows so the network learns low confidence on short texts."""
    return _truncate_windows(
        windows, np.random.default_rng(0).integers(2, 3 * WINDOW_BYTES, len(windows))
    )


def _truncate_windows(windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return windows * (np.arange(WINDOW_BYTES) < lengths[:, None])
