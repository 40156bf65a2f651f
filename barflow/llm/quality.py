"""Filter documents by quality rules, run as a short-circuit cascade in cost-based order.

Once a rule rejects a document, later rules skip it, so rule order affects the cost but never which
documents are kept. The order is planned by profiling all rules on a sample, then greedily picking
the rule with the most rejections per second. Rules overlap and share measures, so both figures are
marginal: they count only documents not yet rejected and measures not yet computed by an earlier
rule.
"""

import logging
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.arrays import to_list_array
from barflow.llm.frames import annotate, map_texts, temp_column_name, elementwise_sum
from barflow.llm.text_measures import TextBatch

MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50

_SAMPLE_ROWS_PER_TASK = 1000
_MIN_SECONDS = 1e-9

log = logging.getLogger(__name__)


class QualityRule(NamedTuple):
    """A named predicate that returns a mask of the texts to reject in a batch."""

    name: str
    rejects: Callable[[TextBatch], np.ndarray]


def ratio_above(
    numerator: str, percent: int, denominator: str, excused: int = 0
) -> Callable:
    """Build a predicate for ``numerator - excused`` exceeding ``percent`` % of ``denominator``."""
    return (
        lambda texts: 100 * (texts[numerator].astype(np.int64) - excused)
        > percent * texts[denominator]
    )


BASE_RULES = (
    QualityRule("too_short", lambda texts: texts["n_words"] < MIN_WORDS),
    QualityRule(
        "repeated_phrases", ratio_above("n_repeat_words", MAX_REPEAT_PERCENT, "n_words")
    ),
)
# Based on the web-text heuristics of Rae et al. (2021), excluding the English-specific ones.
DEFAULT_RULES = (
    *BASE_RULES,
    QualityRule("symbols", ratio_above("n_symbols", 25, "n_words")),
    QualityRule("long_words", ratio_above("word_chars", 1200, "n_words")),
    QualityRule("short_words", ratio_above("n_words", 50, "word_chars")),
    QualityRule("repeated_lines", ratio_above("n_dup_lines", 30, "n_lines", excused=1)),
    QualityRule("shouting", ratio_above("n_upper_words", 60, "n_words")),
    QualityRule(
        "few_letters",
        lambda texts: 100 * texts["n_letter_words"] < 70 * texts["n_words"],
    ),
    QualityRule("bullet_list", ratio_above("n_bullet_lines", 90, "n_lines")),
    QualityRule("teasers", ratio_above("n_cut_off_lines", 30, "n_lines", excused=1)),
    QualityRule("control_characters", ratio_above("n_control_chars", 1, "word_chars")),
    QualityRule("broken_encoding", ratio_above("n_lost_chars", 1, "word_chars")),
)


@dataclass(frozen=True)
class RuleProfile:
    """Rejection counts and timings for a set of rules, measured on a sample.

    Attributes:
        verdicts: Document count for each combination of per-rule rejection flags.
        rule_seconds: Runtime of each rule, excluding the time to compute its measures.
        measure_seconds: Runtime of each measure, excluding its dependencies.
    """

    rules: Sequence[QualityRule]
    verdicts: Mapping[tuple[bool, ...], int]
    rule_seconds: Sequence[float]
    measure_seconds: Mapping[str, float]


class CascadeStep(NamedTuple):
    """A rule in a cascade, with its marginal rejection rate and runtime on the sample."""

    rule: QualityRule
    rejected_share: float
    seconds: float


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    measures: Sequence[str] = (),
    sample_rows: int = 4000,
) -> list[QualityRule]:
    """Order ``rules`` by efficiency on ``docs``, assuming ``measures`` are computed regardless."""
    steps = list(order_rules(profile_rules(docs, rules, sample_rows), measures))
    for rule, rejection_rate, seconds in steps:
        log.info(
            "%s rejects %.2f%% more for %.4f s",
            rule.name,
            100 * rejection_rate,
            seconds,
        )
    return [step.rule for step in steps]


def screen_documents(
    docs: DataFrame, cascade: Sequence[QualityRule], measures: Sequence[str] = ()
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` (the first failing rule) and a count column per measure.

    Each text is evaluated in full and independently, so duplicate rows get the same result. A null
    text is treated as empty: its counts are 0, and the default rules reject it as too short. A
    value exactly at a rule's threshold passes. Added columns overwrite existing columns of the same
    name, and empty input produces empty output.
    """
    rule_names = pa.array([rule.name for rule in cascade] + [None], pa.string())

    def evaluate_batch(batch: pa.Array) -> tuple:
        texts = TextBatch(batch)
        counts = [texts[name] for name in measures]
        n_passed = run_cascade(texts, cascade)
        return *counts, n_passed == len(cascade), rule_names.take(n_passed)

    columns = [f"{name} long" for name in measures] + [
        "kept boolean",
        "rejected_by string",
    ]
    return annotate(docs, evaluate_batch, ", ".join(columns))


def drop_low_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = DEFAULT_RULES
) -> DataFrame:
    """Return the documents that pass all ``rules``, with their columns unchanged."""
    cascade = plan_cascade(docs, rules)
    passed_col = temp_column_name()

    def passes_all_rules(batch: pa.Array) -> list[np.ndarray]:
        return [run_cascade(TextBatch(batch), cascade) == len(cascade)]

    return (
        annotate(docs, passes_all_rules, f"{passed_col} boolean")
        .filter(passed_col)
        .drop(passed_col)
    )


def run_cascade(texts: TextBatch, cascade: Sequence[QualityRule]) -> np.ndarray:
    """Return the number of rules each text passes before its first rejection."""
    n_passed = np.full(len(texts), len(cascade))
    rows = np.arange(len(texts))
    for rule_idx, rule in enumerate(cascade):
        if len(rows) and (rejected := np.asarray(rule.rejects(texts), bool)).any():
            n_passed[rows[rejected]] = rule_idx
            rows = rows[~rejected]
            texts = texts.take(np.flatnonzero(~rejected))
    return n_passed


def profile_rules(
    docs: DataFrame, rules: Sequence[QualityRule], sample_rows: int
) -> RuleProfile:
    """Run and time all rules on about ``sample_rows`` full texts sampled from the whole table."""
    measures = list(
        dict.fromkeys(chain(*(_get_required_measures(rule.rejects) for rule in rules)))
    )

    def profile_batch(batch: pa.RecordBatch) -> tuple:
        texts = TextBatch(batch["text"])
        verdicts = []
        timestamps = [time.thread_time()]
        for name in measures:
            texts.measure(name)
            timestamps.append(time.thread_time())
        for rule in rules:
            verdicts.append(rule.rejects(texts))
            timestamps.append(time.thread_time())
        verdicts = np.array(verdicts, bool).reshape(len(rules), len(texts)).T
        seconds_per_row = np.tile(np.diff(timestamps) / len(texts), (len(texts), 1))
        return to_list_array(verdicts), to_list_array(seconds_per_row)

    sample = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    # Profile with typical batch sizes so that per-batch overhead is amortized as in the full run.
    sample = sample.repartition(1 + sample_rows // _SAMPLE_ROWS_PER_TASK)
    profiled = map_texts(
        sample, profile_batch, "verdicts array<boolean>, seconds array<double>"
    )
    n_timings = len(measures) + len(rules)
    groups = (
        profiled.groupBy("verdicts")
        .agg(F.count("*"), elementwise_sum("seconds", n_timings))
        .collect()
    )
    seconds = sum((group.seconds for group in groups), np.zeros(n_timings)).tolist()
    verdict_counts = {tuple(verdicts): count for verdicts, count, _ in groups}
    return RuleProfile(
        rules, verdict_counts, seconds[len(measures) :], dict(zip(measures, seconds))
    )


def order_rules(
    profile: RuleProfile, measures: Sequence[str] = ()
) -> Iterator[CascadeStep]:
    """Yield all rules, greedily by marginal rejections per second. Ties go to the cheaper rule."""
    rule_deps = {
        idx: _get_required_measures(rule.rejects)
        for idx, rule in enumerate(profile.rules)
    }
    computed = set(
        _get_required_measures(lambda texts: [texts[name] for name in measures])
    )
    remaining, sample_size = dict(profile.verdicts), max(
        sum(profile.verdicts.values()), 1
    )

    def estimate_step(idx: int) -> CascadeStep:
        n_rejected = sum(
            count for verdicts, count in remaining.items() if verdicts[idx]
        )
        measure_cost = sum(
            profile.measure_seconds[name]
            for name in rule_deps[idx]
            if name not in computed
        )
        seconds = max(profile.rule_seconds[idx] + measure_cost, _MIN_SECONDS)
        return CascadeStep(profile.rules[idx], n_rejected / sample_size, seconds)

    while rule_deps:
        steps = {idx: estimate_step(idx) for idx in rule_deps}
        *_, best = min(
            (-s.rejected_share / s.seconds, s.seconds, idx) for idx, s in steps.items()
        )
        yield steps[best]
        computed.update(rule_deps.pop(best))
        remaining = {
            verdicts: count
            for verdicts, count in remaining.items()
            if not verdicts[best]
        }


def _get_required_measures(func: Callable[[TextBatch], object]) -> list[str]:
    """Return the measures that ``func`` uses, in dependency order."""
    probe = TextBatch(pa.array(["a"]))
    func(probe)
    return list(probe.known)
