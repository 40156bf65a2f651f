"""Tokenize batches of texts into word hashes without creating a Python object per word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barflow.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    mix64,
    to_space_delimited_bytes,
)

_SPACE = ord(" ")
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Byte translation tables that map word delimiters to spaces.
_WHITESPACE_SPLIT_TABLE = bytes.maketrans(
    b"\t\n\v\f\r" + string.ascii_uppercase.encode(),
    b" " * 5 + string.ascii_lowercase.encode(),
)
_PUNCTUATION_SPLIT_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else _SPACE for b in range(256)
)
# Thai and Lao, Myanmar, Khmer, kana and ideographs.
_UNSPACED_SCRIPT_PATTERN = (
    "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff"
    "\uff66-\uff9f\U00020000-\U0003ffff]"
)
_FULLWIDTH_PUNCTUATION_PATTERN = (
    "[\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]"
)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, stored in flat arrays."""

    hashes: np.ndarray
    bounds: np.ndarray
    heads: np.ndarray  # the first eight bytes of each word
    starts: np.ndarray  # byte offsets into ``to_space_delimited_bytes(texts)``
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def gram_starts(self, size: int) -> np.ndarray:
        """Return the start positions of all ``size``-word n-grams that fit within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))

    def stems(self, size: int) -> np.ndarray:
        """Hash the first ``size`` bytes of each word. ``size`` must be at most 7."""
        return mix64((self.heads & _LOW_BYTE_MASKS[size]) | np.uint64(size << 56))


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace, lowercasing A-Z and keeping punctuation."""
    data, offsets = to_space_delimited_bytes(texts)
    return _split_words(
        np.frombuffer(data.translate(_WHITESPACE_SPLIT_TABLE), np.uint8), offsets
    )


def tokenize_alphanumeric(
    texts: pa.Array, byte_translation: bytes | None = None
) -> TokenizedTexts:
    """Tokenize into lowercase runs of letters and digits, after applying ``byte_translation``."""
    data, offsets = to_space_delimited_bytes(pc.utf8_lower(texts))
    table = (
        byte_translation.translate(_PUNCTUATION_SPLIT_TABLE)
        if byte_translation
        else _PUNCTUATION_SPLIT_TABLE
    )
    codes = np.frombuffer(bytearray(data.translate(table)), np.uint8)
    # In UTF-8, Latin-1 symbols start with C2; general and CJK punctuation with E2 80 and E3 80.
    symbol_starts = np.flatnonzero(codes == 0xC2)
    punct_starts = np.flatnonzero((codes | 1) == 0xE3)
    punct_starts = punct_starts[codes[punct_starts + 1] == 0x80]
    codes[
        np.concatenate(
            (
                symbol_starts,
                symbol_starts + 1,
                punct_starts,
                punct_starts + 1,
                punct_starts + 2,
            )
        )
    ] = _SPACE
    return _split_words(codes, offsets)


def words_or_characters(texts: pa.Array) -> TokenizedTexts:
    """Tokenize like :func:`tokenize_alphanumeric`, but per character for scripts without spaces."""
    return tokenize_alphanumeric(
        pc.replace_substring_regex(
            texts,
            f"({_UNSPACED_SCRIPT_PATTERN})|{_FULLWIDTH_PUNCTUATION_PATTERN}",
            r" \1 ",
        )
    )


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every n-gram of ``size`` words by repeatedly doubling the window width."""
    if len(hashes) < size:
        return hashes[:0]
    ngram_hashes, width = hashes, 1
    while width < size:
        step = min(width, size - width)
        ngram_hashes = (
            ngram_hashes[:-step] * np.uint64(pow(_HASH_MULTIPLIER, width, 1 << 64))
            + ngram_hashes[step:]
        )
        width += step
    return mix64(ngram_hashes)


def _split_words(codes: np.ndarray, text_offsets: np.ndarray) -> TokenizedTexts:
    word_boundaries = np.flatnonzero(np.diff(codes != _SPACE, prepend=False))
    starts = word_boundaries[0::2].copy()
    ends = word_boundaries[1::2]
    lengths = ends - starts
    # Use a sliding eight-byte view so that a single gather reads most words in full.
    padded = np.concatenate((codes, np.zeros(8, np.uint8)))
    uint64_view = np.ndarray(len(codes), "<u8", padded, strides=(1,))
    heads = uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    hash_state = lengths.view(np.uint64) * np.uint64(_HASH_MULTIPLIER) + heads

    long_word_indices = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_word_indices] - 1) >> 3
    block_offsets = concat_ranges(1, n_tail_blocks) << 3
    tail_blocks = uint64_view[
        np.repeat(starts[long_word_indices], n_tail_blocks) + block_offsets
    ]
    tail_blocks &= _LOW_BYTE_MASKS.take(
        np.repeat(lengths[long_word_indices], n_tail_blocks) - block_offsets,
        mode="clip",
    )
    tail_blocks = mix64(
        tail_blocks + block_offsets.view(np.uint64) * np.uint64(_HASH_MULTIPLIER)
    )
    hash_state[long_word_indices] += np.add.reduceat(
        tail_blocks, lengths_to_offsets(n_tail_blocks)[:-1]
    )
    return TokenizedTexts(
        mix64(hash_state), np.searchsorted(starts, text_offsets), heads, starts, ends
    )
