"""Dense feature extraction for the toxicity classifier."""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from barflow.llm.arrays import reduce_rows, to_space_delimited_bytes
from barflow.llm.words import TokenizedTexts, tokenize_alphanumeric

# Insults and swear words in English, German, French and Spanish.
INSULTS = """
    idiot idiots moron morons stupid dumb loser losers pathetic worthless disgusting scum trash
    clown jerk imbecile bastard bitch asshole fuck fucking shit
    dummkopf trottel arschloch abschaum scheiße vollidiot
    abruti connard crétin imbécile merde ordure salaud
    idiota imbécil estúpido gilipollas mierda basura cabrón
""".split()
# Words that address the reader, in the same languages.
SECOND_PERSON_PRONOUNS = """
    you your yours yourself u ur du dich dir dein deine euch tu toi vous votre tú usted eres
""".split()
# Leetspeak digits and symbols, and the letters they replace.
_STAND_INS, _STOOD_FOR = "013457@$", "oieastas"

_PROXIMITY_WINDOW_WORDS = 5
_STEM_BYTES = (4, 6)
_LETTER = 1
_CAPITAL = 2
_PUNCTUATION = 4
_SHOUT = 8
_DISGUISE = 16
_CHAR_CLASS_MEMBERS = {
    _LETTER: string.ascii_letters,
    _CAPITAL: string.ascii_uppercase,
    _PUNCTUATION: string.punctuation,
    _SHOUT: "!?",
    _DISGUISE: _STAND_INS + "*#!",
}
_CHAR_CLASS_TABLE = bytes(
    sum(bit for bit in _CHAR_CLASS_MEMBERS if chr(b) in _CHAR_CLASS_MEMBERS[bit])
    for b in range(256)
)

FEATURES = (
    *(
        f"{lexicon}_{measure}"
        for lexicon in ("insult", "word", "short_stem", "long_stem")
        for measure in ("density", "total", "strongest")
    ),
    "second_person_rate",
    "second_person_proximity",
    "capital_rate",
    "punctuation_rate",
    "shouting_rate",
    "disguised_letter_rate",
    "stretched_letter_rate",
    "spelled_out_rate",
)


@dataclass(frozen=True)
class Lexicon:
    """Distinct term hashes, each with a weight from 0 to 1."""

    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, words: list[str]) -> "Lexicon":
        """Build a lexicon from ``words``, giving each a weight of 1."""
        terms = np.unique(tokenize_deobfuscated(pa.array(words)).hashes)
        return cls(terms, np.ones(len(terms)))

    def hits(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and weights of the ``terms`` that are in the lexicon."""
        lexicon_indices = self._index.get_indexer(terms)
        positions = np.flatnonzero(lexicon_indices >= 0)
        return positions, self.weights[lexicon_indices[positions]]

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.terms)


def tokenize_deobfuscated(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into alphanumeric words, normalizing leetspeak such as "1d10t" to "idiot"."""
    return tokenize_alphanumeric(
        texts, bytes.maketrans(_STAND_INS.encode(), _STOOD_FOR.encode())
    )


def extract_term_hashes(words: TokenizedTexts) -> list[np.ndarray]:
    """Return hashes of full words and of their stems, which also match forms unseen in training."""
    return [words.hashes, *(words.stems(size) for size in _STEM_BYTES)]


def compute_dense_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return a row of :data:`FEATURES` per text, all 0 for a missing text. Rates are per word."""
    words = tokenize_deobfuscated(texts)
    n_words = np.maximum(words.counts, 1)

    def reduce_by_text(
        ufunc: np.ufunc, positions: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        return reduce_rows(ufunc, values, np.searchsorted(positions, words.bounds))

    columns = []
    hits_by_lexicon = [
        Lexicon.of(INSULTS).hits(words.hashes),
        *map(lexicon.hits, extract_term_hashes(words)),
    ]
    for hits in hits_by_lexicon:
        total = reduce_by_text(np.add, *hits)
        columns += total / n_words, total, reduce_by_text(np.maximum, *hits)

    pronoun_positions, pronoun_weights = Lexicon.of(SECOND_PERSON_PRONOUNS).hits(
        words.hashes
    )
    abusive_positions = np.union1d(hits_by_lexicon[0][0], hits_by_lexicon[1][0])
    columns.append(reduce_by_text(np.add, pronoun_positions, pronoun_weights) / n_words)
    columns.append(
        reduce_by_text(
            np.add,
            abusive_positions,
            _pronoun_proximity(words, abusive_positions, pronoun_positions),
        )
    )
    columns += [count / n_words for count in _count_character_classes(texts)]

    is_single_char = words.ends - words.starts == 1
    trigram_starts = words.gram_starts(3)
    spelled_out_starts = trigram_starts[
        (is_single_char[:-2] & is_single_char[1:-1] & is_single_char[2:])[
            trigram_starts
        ]
    ]
    columns.append(
        reduce_by_text(np.add, spelled_out_starts, np.ones(len(spelled_out_starts)))
        / n_words
    )
    return np.stack(columns, axis=1)


def _pronoun_proximity(
    words: TokenizedTexts, positions: np.ndarray, pronoun_positions: np.ndarray
) -> np.ndarray:
    """Return the inverse distance to the nearest pronoun in the same text, or 0 if out of range."""
    proximity = np.zeros(len(positions))
    for side in (-1, 0) if len(pronoun_positions) else ():
        nearest = pronoun_positions.take(
            np.searchsorted(pronoun_positions, positions) + side, mode="clip"
        )
        distance = np.maximum(np.abs(nearest - positions), 1)
        in_window = (distance <= _PROXIMITY_WINDOW_WORDS) & (
            words.text_of(nearest) == words.text_of(positions)
        )
        proximity = np.maximum(proximity, in_window / distance)
    return proximity


def _count_character_classes(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = to_space_delimited_bytes(texts)
    codes, class_flags = (
        np.frombuffer(buffer, np.uint8)
        for buffer in (data, data.translate(_CHAR_CLASS_TABLE))
    )
    is_letter = (class_flags & _LETTER) > 0
    masks = [(class_flags & flag) > 0 for flag in (_CAPITAL, _PUNCTUATION, _SHOUT)]
    masks.append(((class_flags[:-1] & _DISGUISE) > 0) & is_letter[1:])
    masks.append(is_letter[2:] & (codes[2:] == codes[1:-1]) & (codes[2:] == codes[:-2]))
    return [np.diff(np.searchsorted(np.flatnonzero(mask), offsets)) for mask in masks]
