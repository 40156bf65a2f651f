"""Test that operators return the same rows when their lookup tables are too large to broadcast."""

from concurrent.futures import ThreadPoolExecutor

from barflow.llm.near_duplicates import near_duplicate_classes
from barflow.llm.passages import repeated_passages
from barflow.llm.warc import read_archive, write_archive
from barflow.sources.workspace import resolve_output_folder
from tests.llm.corpus import EDGE_CASE_TEXTS, make_docs, replace_words, make_text, words


def make_skewed_corpus():
    """Build a corpus of exact and near duplicates, shared boilerplate and many null texts."""
    word_lists = [replace_words(words(1, 120), [i], i) for i in range(30)]
    word_lists += [words(2, 100) + words(100 + i, 8 + i) for i in range(40)]
    return [
        *map(" ".join, word_lists),
        *[make_text(3, 60)] * 50,
        *[None] * 20,
        *EDGE_CASE_TEXTS,
    ]


def archived(docs):
    pages = docs.selectExpr(
        "doc_id AS page_id", "'http://a.test/' AS url", "text AS html"
    )
    archive_dir = resolve_output_folder(docs.sparkSession)
    write_archive(pages, archive_dir, min_revisit_bytes=1)
    return read_archive(pages, archive_dir)


def test_salted_joins_match_broadcast_joins(spark, monkeypatch, salt_every_join):
    docs = make_docs(spark, enumerate(make_skewed_corpus()))

    def run_operators():
        operators = near_duplicate_classes, repeated_passages, archived
        with ThreadPoolExecutor() as pool:
            return list(
                pool.map(lambda operator: sorted(operator(docs).collect()), operators)
            )

    broadcast_results = run_operators()
    assert all(len(rows) > 100 for rows in broadcast_results)
    salt_every_join(monkeypatch)
    assert run_operators() == broadcast_results
