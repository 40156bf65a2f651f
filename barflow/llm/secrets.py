"""Detect and redact secrets by format or credential context, and estimate their strength."""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, asc, coalesce, concat_ws, desc, transform

from barflow.llm.frames import (
    annotate,
    top_n_per_key,
    map_batches,
    temp_column_name,
    rebatch_by_text_size,
    valid_text,
)
from barflow.llm.guessing import StrengthEstimator

# Secrets identifiable by format alone, as (kind, regex, minimum value length).
_SECRET_FORMATS = (
    (
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 16),
    ("hex", r"([0-9a-f]{32,})", 32),
)
FORMAT_KINDS = tuple(kind for kind, _, _ in _SECRET_FORMATS)

_PASSWORD_PATTERN = r"(?:pass(?:word|wd|phrase|code|wort)|pwd|mot de passe|contraseña)"
_KEY_PATTERN = (
    r"(?:secret|token|credentials?|(?:api|access|private|auth|secret)[_ -]?key)"
)
_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']*[^\s"'.,;)}]))"""
# Credential contexts. In an explicit assignment any value is a credential, but the prose patterns
# can also match ordinary words ("the password is incorrect").
_ASSIGNMENT_PATTERNS = (
    rf"""(?i)(?:{_PASSWORD_PATTERN}|{_KEY_PATTERN})["']?[ \t]*(?:=>|:=|=|:)[ \t]*{_VALUE_PATTERN}""",
    rf"(?i)--(?:{_PASSWORD_PATTERN}|{_KEY_PATTERN}) +(?!-){_VALUE_PATTERN}",
    r"://[^\s/:@]*:([^\s/@]+)@",
)
_PROSE_PATTERNS = (
    rf"(?i)\b(?:{_PASSWORD_PATTERN}|{_KEY_PATTERN}) (?:is|was|ist|est|es):? +{_VALUE_PATTERN}",
    r"(?i)\b(?:bearer|authorization: *basic) +([\w+/.~=-]*[\w=])",
)
# Any text that matches a pattern above also matches this one, so RE2 can filter out the rest.
_PREFILTER_PATTERN = rf"(?i:{_PASSWORD_PATTERN}|{_KEY_PATTERN}|bearer|authorization)|AKIA|[0-9a-f]{{32}}|://[^ /]*@"
_TEMPLATE_PATTERN = re.compile(
    r"\$[{(].*|\$[A-Z_]+|\{.*|<.*>|\[.*\]|%.*[%s]|[\w.]+[(\[]"
)
# Placeholder values used in documentation and sample configs.
_PLACEHOLDER_PATTERN = re.compile(
    r"(?i)none|null|nil|true|false|empty|unset|todo|redacted|hidden|required|optional|str(ing)?"
    r"|example|sample|placeholder|change[_-]?me|value|your[a-z_-]*|[a-z_-]*[_-]here|[x*#._•-]+"
)
# Max letters of an ordinary word a pattern may match by chance: propERTY, coMMiTTEE, inCORRECT.
_CHANCE_MATCH_LENGTHS = {"keyboard": 5, "repeat": 6, "word": 8}
# Keyboard walks above this many bits per key have too many turns to be intentional: anSWERED.
_WALK_BITS_PER_KEY = 2.7
# Entropy of twenty random letters. Stronger values are never treated as ordinary words.
_WORD_BITS = 94.0
_DEFAULT_ESTIMATOR = StrengthEstimator()

_WORD_COUNT_BATCH_BYTES = 32 << 20
_SECRETS_TYPE = (
    "array<struct<kind string, start long, end long, value_start long, bits double,"
    " patterns string>>"
)


class Secret(NamedTuple):
    """A secret at code points ``[start, end)``, with its strength in bits and matched patterns.

    The value spans ``[value_start, end)``. Only assignments have a prefix before the value.
    """

    kind: str
    start: int
    end: int
    value_start: int
    bits: float
    patterns: str


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets in text and classifies credential values by strength.

    Any credential value other than a placeholder is a secret, however weak. Values that ``guesser``
    scores below ``strong_bits`` have kind "weak", and the rest "strong". In contexts that could be
    prose, a plain word is reported only if its minimum-cost segmentation looks like a password.
    """

    guesser: StrengthEstimator = field(default_factory=StrengthEstimator)
    strong_bits: float = 40.0

    def scan(self, text: str) -> list[Secret]:
        """Return the secrets in ``text``, ordered by start offset and then by kind order."""
        secrets = [
            self._priced(kind, text, match.span(1))._replace(start=match.start())
            for kind, pattern, min_length in _SECRET_FORMATS
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[1]) >= min_length
        ]
        end_by_start = dict(
            sorted((secret.value_start, secret.end) for secret in secrets)
        )
        spans = _find_credential_spans(text)
        new_spans = {span for span in spans if span[1] > end_by_start.get(span[0], 0)}
        for span in sorted(new_spans):
            secret = self._priced("weak", text, span)
            is_strong = secret.bits >= self.strong_bits
            secrets.append(secret._replace(kind="strong") if is_strong else secret)
        return sorted(secrets, key=lambda secret: secret.start)

    def _priced(self, kind: str, text: str, span: tuple[int, int]) -> Secret:
        return Secret(kind, *span, span[0], *self.guesser.price(text[slice(*span)]))


def build_corpus_scanner(
    docs: DataFrame, vocabulary_size: int = 20_000
) -> SecretScanner:
    """Build a scanner whose strength estimator also uses the most frequent words in ``docs``.

    This lowers the estimated strength of passwords made of names or words but does not affect
    spans. Words are lowercased runs of 3 to 30 letters, ranked by frequency and then by spelling.
    """

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in rebatch_by_text_size(batches, _WORD_COUNT_BATCH_BYTES):
            tokens = pc.ascii_split_whitespace(batch["text"]).flatten().value_counts()
            parts = pc.split_pattern_regex(
                pc.utf8_lower(tokens.field("values")), r"\PL+"
            )
            part_counts = tokens.field("counts").take(pc.list_parent_indices(parts))
            words = pa.table({"word": parts.flatten(), "n": part_counts})
            words = words.filter(
                pc.is_in(pc.utf8_length(words["word"]), pa.array(range(3, 31)))
            )
            word_counts = words.group_by("word", use_threads=False).aggregate(
                [("n", "sum")]
            )
            yield word_counts["word"].combine_chunks(), word_counts[
                "n_sum"
            ].combine_chunks()

    counts = map_batches(docs.select(valid_text()), count_words, "word string, n long")
    totals = counts.groupBy("word").agg(F.sum("n").alias("n"))
    order = [desc("n"), asc("word")]
    ranked = top_n_per_key(
        totals, [], order, vocabulary_size, spread_by="word"
    ).toArrow()
    return SecretScanner(
        StrengthEstimator(vocabulary=ranked.sort_by("rank")["word"].to_pylist())
    )


def find_secrets(docs: DataFrame, scanner: SecretScanner | None = None) -> DataFrame:
    """Add a ``secrets`` column listing each :class:`Secret` in the text (empty for null text).

    The kinds "assign", "access" and "hex" are detected by format alone. Matches are leftmost and
    non-overlapping within a kind, but may overlap across kinds. An assignment's span starts at its
    key name. The kinds "weak" and "strong" are other credential values detected by ``scanner``.
    """
    scanner = scanner or SecretScanner()

    def scan_batch(texts: pa.Array) -> list[list]:
        return [
            [scanner.scan(text) if text else [] for text in _prefilter_texts(texts)]
        ]

    return annotate(docs, scan_batch, f"secrets {_SECRETS_TYPE}")


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner | None = None, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each contiguous run of secret values with ``mask``; keep other text and nulls."""
    scanner, redacted_col = scanner or SecretScanner(), temp_column_name()

    def redact_batch(texts: pa.Array) -> list[list]:
        return [
            [
                text and _mask_secrets(text, scanner.scan(text), mask)
                for text in _prefilter_texts(texts)
            ]
        ]

    annotated = annotate(docs, redact_batch, f"{redacted_col} string")
    return annotated.withColumn("text", coalesce(redacted_col, "text")).drop(
        redacted_col
    )


def format_spans(secrets: Column) -> Column:
    """Format an array of secrets as comma-separated ``kind:start:end`` entries."""
    labels = transform(
        secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(labels, ",")


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    """Return the texts, replacing those that cannot contain a secret with None."""
    matches = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return [
        texts[row].as_py() if is_match else None for row, is_match in enumerate(matches)
    ]


def _find_credential_spans(text: str) -> Iterator[tuple[int, int]]:
    for pattern in _ASSIGNMENT_PATTERNS + _PROSE_PATTERNS:
        for match in re.finditer(pattern, text, re.ASCII):
            start, end = match.span(match.lastindex)
            value = text[start:end]
            is_placeholder = _TEMPLATE_PATTERN.fullmatch(
                value
            ) or _PLACEHOLDER_PATTERN.fullmatch(value)
            may_be_prose = pattern in _PROSE_PATTERNS or text.endswith(": ", 0, start)
            if not is_placeholder and not (may_be_prose and _is_word(value)):
                yield start, end


def _is_word(value: str) -> bool:
    """Return whether a value looks like an ordinary word, with only chance password patterns."""
    if not (value.isalpha() and (value.islower() or value.istitle())):
        return False
    (total_bits, segments), coverage = _DEFAULT_ESTIMATOR.cheapest(value), Counter()
    for pattern, start, end, bits in segments:
        is_chance_walk = pattern == "keyboard" and bits > _WALK_BITS_PER_KEY * (
            end - start
        )
        coverage["brute" if is_chance_walk and len(segments) > 1 else pattern] += (
            end - start
        )
    within_limits = all(
        coverage[name] <= limit for name, limit in _CHANCE_MATCH_LENGTHS.items()
    )
    return total_bits <= _WORD_BITS and coverage["brute"] > 0 and within_limits


def _mask_secrets(text: str, secrets: list[Secret], mask: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted((secret.value_start, secret.end) for secret in secrets):
        if start > cursor or not parts:
            parts += text[cursor:start], mask
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
