"""Estimate password strength from the minimum-cost segmentation into commonly guessed patterns.

Based on Wheeler, "zxcvbn: Low-Budget Password Strength Estimation" (2016). Costs are measured in
bits (log2 of the number of guesses), so segment costs are additive.
"""

import heapq
import math
import re
import string
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise, product
from operator import attrgetter, countOf, itemgetter
from typing import NamedTuple

# Words and names commonly used in passwords, most likely first.
COMMON_WORDS = """
    password admin welcome letmein login master secret pass token key hello test guest root user
    default access love iloveyou dragon monkey shadow sunshine princess football baseball soccer
    superman batman hunter freedom whatever trust correct horse battery staple summer winter spring
    autumn flower cookie cheese coffee orange purple silver golden tiger eagle angel lucky happy
    magic super house money world computer internet server database office company private secure
    change open new old michael jordan jennifer jessica daniel thomas robert charlie andrew ashley
    michelle nicole joshua matthew george david james john maria anna hockey killer pepper ginger
    ranger buster harley mustang starwars pokemon
""".split()

# US keyboard rows as (unshifted keys, shifted keys, indent in key widths).
_KEYBOARD_ROWS = (
    ("`1234567890-=", "~!@#$%^&*()_+", 0.0),
    ("qwertyuiop[]\\", "QWERTYUIOP{}|", 1.5),
    ("asdfghjkl;'", 'ASDFGHJKL:"', 1.75),
    ("zxcvbnm,./", "ZXCVBNM<>?", 2.25),
)
_KEY_POSITIONS = {
    key: (row, indent + column)
    for row, (unshifted, shifted, indent) in enumerate(_KEYBOARD_ROWS)
    for keys in (unshifted, shifted)
    for column, key in enumerate(keys)
}
# Maps each pair of adjacent keys to the direction from the first to the second.
_ADJACENT_KEY_DIRECTIONS = {
    (first, second): (down, right > 0)
    for (first, (row, column)), (second, (to_row, to_column)) in product(
        _KEY_POSITIONS.items(), repeat=2
    )
    if 0 < max(abs(down := to_row - row), abs(right := to_column - column)) <= 1
}
_UNLEET_TABLE = str.maketrans(
    string.ascii_uppercase + "013457@$!", string.ascii_lowercase + "oieastasi"
)

_DAY = r"(?:0[1-9]|[12]\d|3[01])"
_MONTH = r"(?:0[1-9]|1[0-2])"
_YEAR = r"(?:19|20)\d\d"
_DAY_AND_MONTH = rf"(?:{_DAY}[-./_]?{_MONTH}|{_MONTH}[-./_]?{_DAY})"
# Date formats, each paired with the number of dates it can represent.
_DATE_PATTERNS = [
    (re.compile(f"(?=({pattern}))", re.ASCII), count)
    for pattern, count in (
        (_YEAR, 200),
        (rf"{_DAY_AND_MONTH}[-./_]?\d\d", 366 * 100),
        (rf"{_DAY_AND_MONTH}[-./_]?{_YEAR}", 366 * 200),
        (rf"{_YEAR}[-./_]?{_MONTH}[-./_]?{_DAY}", 366 * 200),
    )
]
_REPEAT_PATTERNS = (re.compile(r"(.{1,16}?)\1++"), re.compile(r"(.{2,16})\1++"))
_MIN_WALK_LENGTH = 4
_LOOKUP_CHARACTERS = (
    5040  # Divisible by most repeat periods, so long repeats reuse one lookup
)
_SEGMENT_PENALTY_BITS = (
    1.0  # Accounts for the attacker not knowing which pattern comes next
)


class Segment(NamedTuple):
    """The span ``[start, end)`` of a value, matched by a single pattern."""

    pattern: str
    start: int
    end: int
    bits: float


class _Prefix(NamedTuple):
    """A partial segmentation of a value whose ``last`` segment ends at ``end``."""

    end: int
    bits: float
    number: int
    last: Segment | None
    before: "_Prefix | None"


class StrengthEstimator:
    """Models an attacker who tries ``words``, then ``vocabulary``, each ordered by likelihood."""

    def __init__(
        self, words: Sequence[str] = COMMON_WORDS, vocabulary: Sequence[str] = ()
    ):
        ranked = list(enumerate([*words, *vocabulary], 1))
        self._ranks = {
            word.translate(_UNLEET_TABLE): rank
            for rank, word in reversed(ranked)
            if word
        }
        self._prefixes = {
            word[:n] for word in self._ranks for n in range(1, len(word) + 1)
        }
        self._longest = max(map(len, self._ranks), default=0)

    def price(self, value: str) -> tuple[float, str]:
        """Return the cost of ``value`` in bits and its pattern names joined by "+"."""
        bits, segments = self.cheapest(value)
        return bits, "+".join(segment.pattern for segment in segments)

    def cheapest(self, value: str) -> tuple[float, list[Segment]]:
        """Return the minimum cost of ``value`` and its segmentation, exact for any input length.

        Uses dynamic programming over matches in start order, keeping only the states that a later
        match can extend: the best prefix ending at the current position, and the best prefix
        followed by a brute-force segment.
        """
        matchers = (
            self._words(value),
            self._repeats(value),
            _match_dates(value),
            _match_keyboard_walks(value),
        )
        sentinel = [Segment("end", len(value), len(value), -_SEGMENT_PENALTY_BITS)]
        heap = [_Prefix(0, -_SEGMENT_PENALTY_BITS, 0, None, None)]
        position = 0
        best_brute_force = best_at_position = math.inf, None
        for match_number, match in enumerate(_merge_by_start(*matchers, sentinel), 1):
            while position < match.start or (heap and heap[0].end == position):
                stop = min(match.start, heap[0].end) if heap else match.start
                if stop > position:
                    best_brute_force = (
                        best_brute_force[0]
                        + _brute_force_segment(value, position, stop).bits,
                        best_brute_force[1],
                    )
                    best_at_position = best_brute_force
                    position = stop
                    continue
                prefix = heapq.heappop(heap)
                best_at_position = min(
                    best_at_position, (prefix.bits, prefix), key=itemgetter(0)
                )
                best_brute_force = min(
                    best_brute_force,
                    (prefix.bits + _SEGMENT_PENALTY_BITS, prefix),
                    key=itemgetter(0),
                )
            bits = best_at_position[0] + _SEGMENT_PENALTY_BITS + match.bits
            extended = _Prefix(
                match.end, bits, match_number, match, best_at_position[1]
            )
            heapq.heappush(heap, extended)

        segments, prefix = [], extended
        while prefix.before:
            segments += prefix.last, _brute_force_segment(
                value, prefix.before.end, prefix.last.start
            )
            prefix = prefix.before
        return max(extended.bits, 0.0), [
            s for s in reversed(segments) if s.start < s.end
        ]

    def _words(self, value: str) -> Iterator[Segment]:
        cached_chunk, matches = None, []
        for offset in range(0, len(value), _LOOKUP_CHARACTERS):
            chunk = value[offset : offset + _LOOKUP_CHARACTERS + self._longest]
            if chunk != cached_chunk:
                cached_chunk, matches = chunk, list(self._words_starting_in(chunk))
            yield from (
                Segment("word", offset + start, offset + end, bits)
                for start, end, bits in matches
            )

    def _words_starting_in(self, chunk: str) -> Iterator[tuple[int, int, float]]:
        normalized = chunk.translate(_UNLEET_TABLE)
        for start in range(min(len(chunk), _LOOKUP_CHARACTERS)):
            end = start + 1
            while (
                end <= len(chunk) and (word := normalized[start:end]) in self._prefixes
            ):
                if word in self._ranks:
                    substitution_cost = _substitution_bits(chunk[start:end], word)
                    yield start, end, math.log2(self._ranks[word]) + substitution_cost
                end += 1

    def _repeats(self, value: str) -> Iterator[Segment]:
        for match in heapq.merge(
            *(pattern.finditer(value) for pattern in _REPEAT_PATTERNS),
            key=re.Match.start,
        ):
            n_repeats = (match.end() - match.start()) // len(match[1])
            yield Segment(
                "repeat",
                *match.span(),
                self.cheapest(match[1])[0] + math.log2(n_repeats),
            )


def brute_force_bits(character: str) -> float:
    """Return the brute-force cost of a character's class: digit, letter, symbol or non-ASCII."""
    if not character.isascii():
        return math.log2(100)
    return math.log2(10 if character.isdigit() else 26 if character.isalpha() else 33)


def _substitution_bits(original: str, word: str) -> int:
    if original in (word.upper(), word.capitalize()):
        return 1
    return sum(a != b for a, b in zip(original, word, strict=True))


def _merge_by_start(*matches: Iterable[Segment]) -> Iterator[Segment]:
    return heapq.merge(*matches, key=attrgetter("start"))


def _brute_force_segment(value: str, start: int, end: int) -> Segment:
    chunks = (
        value[offset : min(offset + 65_536, end)]
        for offset in range(start, end, 65_536)
    )
    bits = sum(
        chunk.count(c) * brute_force_bits(c)
        for chunk in chunks
        for c in sorted(set(chunk))
    )
    return Segment("brute", start, end, bits)


def _match_dates(value: str) -> Iterator[Segment]:
    def match_format(pattern: re.Pattern, count: int) -> Iterator[Segment]:
        for match in pattern.finditer(value):
            yield Segment(
                "date", *match.span(1), math.log2(count) + 2 * (not match[1].isdigit())
            )

    return _merge_by_start(
        *(match_format(*date_format) for date_format in _DATE_PATTERNS)
    )


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield runs of adjacent keys, scored by starting key, length and the direction of each turn."""
    start = 0
    for is_walk, directions in groupby(
        map(_ADJACENT_KEY_DIRECTIONS.get, pairwise(value)), key=bool
    ):
        turns = length = 0
        for direction, group in groupby(directions):
            turns = turns + 1
            length = length + countOf(group, direction)
        if is_walk and length + 1 >= _MIN_WALK_LENGTH:
            bits = math.log2(len(_KEY_POSITIONS) * (length + 1)) + turns * math.log2(6)
            yield Segment("keyboard", start, start + length + 1, bits)
        start += length
