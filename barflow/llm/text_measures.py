"""Per-text statistics, computed lazily one batch at a time.

Words are split on ASCII whitespace and compared exactly. Lines are split on line feeds, and blank
lines are ignored. Null texts are treated as empty strings.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barflow.llm.arrays import (
    lengths_to_offsets,
    factorize,
    offsets_to_row_ids,
    concat_ranges,
    to_space_delimited_bytes,
)

_WHITE_SPACE = b" \t\n\v\f\r"
_NGRAM_SIZE = 3


class TextBatch:
    """A batch of texts. ``texts[name]`` computes one of the ``MEASURES`` lazily and caches it."""

    def __init__(self, texts: pa.Array, cached_measures: Mapping | None = None) -> None:
        self.texts = texts.cast(pa.string()).fill_null("")
        self.known = dict(cached_measures or {})

    def __len__(self) -> int:
        return len(self.texts)

    def __getitem__(self, name: str) -> np.ndarray | pa.Array:
        self.measure(name)
        return self.known[name]

    def measure(self, name: str) -> None:
        """Compute and cache a measure, unless it is already cached."""
        if name not in self.known:
            self.known[name] = MEASURES[name](self)

    def take(self, indices: np.ndarray) -> TextBatch:
        """Return a batch of the texts at ``indices``, along with their cached measures."""
        return TextBatch(
            self.texts.take(indices),
            {n: v.take(indices) for n, v in self.known.items()},
        )


def _list_offsets(lists: pa.Array) -> np.ndarray:
    return lengths_to_offsets(np.asarray(pc.list_value_length(lists)))


def _count_per_row(mask: np.ndarray | pa.Array, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(np.asarray(mask)), offsets))


def _filter_list_elements(
    lists: pa.Array, predicate: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    mask = predicate(lists.flatten())
    if mask.true_count == len(mask):
        return lists
    offsets = lengths_to_offsets(_count_per_row(mask, _list_offsets(lists)))
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), lists.flatten().filter(mask)
    )


def _is_non_empty(strings: pa.Array) -> pa.Array:
    return pc.greater(pc.binary_length(strings), 0)


def _words(texts: TextBatch) -> pa.Array:
    return _filter_list_elements(
        pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts.texts)), _is_non_empty
    )


def _non_blank_lines(texts: TextBatch) -> pa.Array:
    lines = pc.split_pattern(texts.texts, "\n")
    return _filter_list_elements(
        lines,
        lambda strings: pc.and_not(_is_non_empty(strings), pc.ascii_is_space(strings)),
    )


def _dictionary_encode_words(texts: TextBatch) -> pa.Array:
    """Dictionary-encode the batch's words so that predicates run once per distinct word."""
    offsets = pa.array(_list_offsets(texts["words"]), pa.int32())
    return pa.ListArray.from_arrays(
        offsets, texts["words"].flatten().dictionary_encode()
    )


def _make_byte_counter(target_bytes: bytes) -> Callable[[TextBatch], np.ndarray]:
    table = bytes(byte in target_bytes for byte in range(256))

    def count(texts: TextBatch) -> np.ndarray:
        data, offsets = to_space_delimited_bytes(texts.texts)
        return (
            _count_per_row(np.frombuffer(data.translate(table), bool), offsets)
            - table[ord(" ")]
        )

    return count


def _make_word_counter(
    predicate: Callable[[pa.Array], pa.Array],
) -> Callable[[TextBatch], np.ndarray]:
    def count(texts: TextBatch) -> np.ndarray:
        words = texts["coded_words"].flatten()
        mask = np.asarray(predicate(words.dictionary)).take(np.asarray(words.indices))
        return _count_per_row(mask, _list_offsets(texts["coded_words"]))

    return count


def _make_line_counter(pattern: str) -> Callable[[TextBatch], np.ndarray]:
    def count(texts: TextBatch) -> np.ndarray:
        mask = pc.match_substring_regex(texts["lines"].flatten(), pattern)
        return _count_per_row(mask, _list_offsets(texts["lines"]))

    return count


def _count_duplicate_lines(texts: TextBatch) -> np.ndarray:
    line_ids, distinct_lines = factorize(texts["lines"].flatten())
    row_line_keys = np.unique(
        offsets_to_row_ids(_list_offsets(texts["lines"])) * len(distinct_lines)
        + line_ids
    )
    return texts["n_lines"] - np.bincount(
        row_line_keys // max(len(distinct_lines), 1), minlength=len(texts)
    )


def _count_repeated_words(texts: TextBatch) -> np.ndarray:
    offsets = _list_offsets(texts["coded_words"])
    word_ids = np.asarray(texts["coded_words"].flatten().indices)
    starts = concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - _NGRAM_SIZE + 1, 0)
    )
    ngram_keys = offsets_to_row_ids(offsets).take(starts)
    radix = int(word_ids.max(initial=0)) + 1
    for shift in range(_NGRAM_SIZE):
        if (int(ngram_keys.max(initial=0)) + 1) * radix >= 2**63:
            ngram_keys, _ = factorize(ngram_keys)
        ngram_keys = ngram_keys * radix + word_ids.take(starts + shift)
    ngram_keys, _ = factorize(ngram_keys)
    repeated_starts = starts[np.bincount(ngram_keys).take(ngram_keys) > 1]
    in_repeated_ngram = np.zeros(len(word_ids), bool)
    in_repeated_ngram[repeated_starts[:, None] + np.arange(_NGRAM_SIZE)] = True
    return _count_per_row(in_repeated_ngram, offsets)


MEASURES: dict[str, Callable[[TextBatch], np.ndarray | pa.Array]] = {
    "words": _words,
    "coded_words": _dictionary_encode_words,
    "lines": _non_blank_lines,
    "n_words": lambda texts: np.diff(_list_offsets(texts["words"])),
    "n_lines": lambda texts: np.diff(_list_offsets(texts["lines"])),
    "n_spaces": _make_byte_counter(_WHITE_SPACE),
    # Number of code points, excluding ASCII whitespace.
    "word_chars": lambda texts: np.asarray(pc.utf8_length(texts.texts))
    - texts["n_spaces"],
    "n_symbols": _make_byte_counter(b"#*$%&|<>"),
    "n_control_chars": _make_byte_counter(
        bytes(range(32)).translate(None, _WHITE_SPACE) + b"\x7f"
    ),
    "n_lost_chars": lambda texts: np.asarray(
        pc.count_substring_regex(texts.texts, "�")
    ),
    # Lines that duplicate an earlier line in the same text.
    "n_dup_lines": _count_duplicate_lines,
    # Words covered by a trigram that repeats within the text, including its first occurrence.
    "n_repeat_words": _count_repeated_words,
    "n_upper_words": _make_word_counter(pc.utf8_is_upper),
    "n_letter_words": _make_word_counter(
        lambda words: pc.match_substring_regex(words, r"\pL")
    ),
    "n_bullet_lines": _make_line_counter(r"^\s*([-*]\s|[•‣◦▪])"),
    "n_cut_off_lines": _make_line_counter(r"(\.\.\.|…)\s*$"),
}
