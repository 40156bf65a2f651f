"""Helpers for building small test corpora. All texts, languages and names are synthetic."""

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from barflow.sources.workspace import create_small_df

SYLLABLES = {
    "north": "ka ki ko ta ti to ska sko rn lk vä yö".split(),
    "south": "ba be bo ma me mo lla llo ña ría zu gu".split(),
    "east": "жа же ша ши да до ну ны ру ст ль щё".split(),
}
EDGE_CASE_TEXTS = [None, "", " \t\n", "12 345 ...", "\0", "語😀", "x" * 200_000]


def words(seed: int, count: int, language: str = "north") -> list[str]:
    """Generate random words, with short words recurring frequently as in natural text."""
    rng = random.Random(seed)
    lengths = rng.choices([1, 2, 3, 4], [3, 2, 3, 3], k=count)
    return ["".join(rng.choices(SYLLABLES[language], k=length)) for length in lengths]


def make_text(seed: int, count: int, language: str = "north") -> str:
    """Generate a text of ``count`` random words separated by spaces."""
    return " ".join(words(seed, count, language))


def replace_words(
    original: list[str], positions: Iterable[int], tag: object = ""
) -> list[str]:
    """Return a copy of ``original`` with a new word at each of the given positions."""
    positions = set(positions)
    return [
        f"new{tag}x{i}" if i in positions else word for i, word in enumerate(original)
    ]


def make_docs(spark: SparkSession, texts: Mapping | Iterable[tuple]) -> DataFrame:
    """Build a multi-partition documents DataFrame from an id-to-text mapping or (id, text) rows."""
    rows = texts.items() if isinstance(texts, Mapping) else texts
    return create_small_df(spark, rows, "doc_id long, text string").repartition(3)


def index_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect the rows into a dict indexed by the ``key`` column."""
    return {row[key]: row for row in df.collect()}
