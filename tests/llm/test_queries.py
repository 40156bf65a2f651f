"""Tests for the built-in corpus queries and the pipeline on sample and empty tables."""

import hashlib
import shutil
import zlib
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from barflow.llm import queries, queries_sql
from tests.compare import assert_same_rows, run_sql

QUERIES = [
    corpus_pipeline.run,
    queries.near_duplicates,
    queries.passage_dedup,
    queries.collocations,
    queries.quality_verdicts,
    queries.archive_round_trip,
    queries.benchmark_leaks,
    queries.language_predictions,
    queries.nearest_vectors,
    queries.secret_scan,
    queries.source_mix,
    queries.token_counts,
    queries.toxicity_scores,
]


@pytest.fixture(scope="module")
def no_rows(data_dir, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("no_rows")
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        schema = pq.read_schema(f"{data_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), empty_dir / f"{name}.parquet")
    return str(empty_dir)


@pytest.fixture(scope="module")
def result(spark, data_dir, no_rows):
    """Yield a result lookup. Queries run concurrently because planning dominates on small data."""
    with ThreadPoolExecutor(5) as pool:
        cases = [(q, data_dir) for q in QUERIES] + [(q, no_rows) for q in QUERIES]
        futures = {
            case: pool.submit(lambda q, path: q(spark, path).toArrow(), *case)
            for case in cases
        }
        yield lambda query, input_dir=data_dir: futures[query, input_dir].result()


def join_with_table(left: pa.Table, data_dir, table_name):
    right = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return left.to_pandas().merge(right.to_pandas(), on="doc_id")


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(result, no_rows, query):
    assert result(query, no_rows).num_rows == 0
    assert result(query, no_rows).column_names == result(query).column_names


@pytest.mark.parametrize(
    "query", [q for q in QUERIES if hasattr(queries_sql, q.__name__.upper())]
)
def test_query_matches_reference_sql(result, data_dir, query):
    assert_same_rows(
        result(query), run_sql(getattr(queries_sql, query.__name__.upper()), data_dir)
    )


def test_language_accuracy_on_held_out_documents(result, data_dir):
    rows = join_with_table(result(queries.language_predictions), data_dir, "documents")
    assert list(rows.held_out) == [zlib.crc32(b"%d" % n) % 3 == 1 for n in rows.doc_id]
    assert (rows.lang == rows.lang_pred)[rows.held_out].mean() > 0.98


def test_toxicity_f1_on_held_out_documents(result, data_dir):
    rows = join_with_table(result(queries.toxicity_scores), data_dir, "labels")
    assert list(rows.held_out) == [zlib.crc32(b"%d" % n) % 4 == 2 for n in rows.doc_id]
    rows = rows[rows.held_out]
    assert (
        2 * (rows.toxic & rows.predicted).sum() / (rows.toxic + rows.predicted).sum()
        > 0.8
    )


@pytest.mark.parametrize(
    ("query", "table", "column", "false_value"),
    [
        (queries.language_predictions, "documents", "lang", "xx"),
        (queries.toxicity_scores, "labels", "toxic", 1),
    ],
    ids=["language", "toxicity"],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, result, data_dir, tmp_path, query, table, column, false_value
):
    expected = result(query)
    held_out_ids = expected["doc_id"].filter(expected["held_out"]).to_pylist()
    shutil.copyfile(f"{data_dir}/documents.parquet", tmp_path / "documents.parquet")
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pandas()
    rows.loc[rows.doc_id.isin(held_out_ids), column] = false_value
    rows.to_parquet(tmp_path / f"{table}.parquet")
    assert_same_rows(query(spark, str(tmp_path)), expected)


def test_quality_verdicts_match_labels(result, data_dir):
    rows = join_with_table(result(queries.quality_verdicts), data_dir, "labels")
    assert rows.kept[(rows.quality == 1) & ~rows.base_failed].mean() > 0.99
    assert rows.kept[rows.quality == 0].mean() < 0.01


def test_pipeline_output_excludes_rejected_documents(result):
    mix = result(corpus_pipeline.run).to_pandas()
    leaks = result(queries.benchmark_leaks).to_pandas()
    clusters = result(queries.near_duplicates).to_pandas()
    clean_ids = set(clusters.doc_id[clusters.kept]) - set(
        leaks.doc_id[leaks.contaminated]
    )
    assert set(mix.doc_id) <= clean_ids and len(mix) == pytest.approx(
        len(clean_ids), rel=0.1
    )
    assert list(mix.columns) == result(queries.source_mix).column_names
    assert not mix.text.str.contains("AKIA[A-Z0-9]{12}").any()


def test_flags_documents_containing_benchmark_items(result, data_dir):
    normalize_expr = (
        r"trim(regexp_replace(lower(text), '[^\pL\pN]+', ' ', 'g')) AS plain"
    )
    expected_sql = f"""
    SELECT DISTINCT doc_id FROM (SELECT doc_id, {normalize_expr} FROM documents) d
    JOIN (SELECT {normalize_expr} FROM benchmark) b ON contains(d.plain, b.plain)
    """
    rows = result(queries.benchmark_leaks)
    assert_same_rows(
        rows.filter(rows["contaminated"]).select([0]), run_sql(expected_sql, data_dir)
    )


def test_passage_dedup_empties_later_copies_of_long_documents(result, data_dir):
    rows = join_with_table(
        result(queries.passage_dedup), data_dir, "documents"
    ).sort_values("doc_id")
    duplicates = rows[
        rows.text_y.duplicated() & (rows.text_y.str.split().str.len() >= 50)
    ]
    assert len(duplicates) > 20 and not duplicates.text_x.str.strip().any()
    assert (rows.text_x == rows.text_y)[~rows.shares_passage].all()


def test_secret_digest_matches_reported_spans(result):
    rows = result(queries.secret_scan).to_pylist()
    assert sum(row["n_assign"] for row in rows) > 0
    for row in rows:
        spans = [
            s
            for s in row["spans"].split(",")
            if s.startswith(("assign", "access", "hex"))
        ]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(spans)


def test_vector_search_recall(result, data_dir):
    table = pq.read_table(f"{data_dir}/embeddings.parquet")
    ids = np.asarray(table["vec_id"])
    vectors = np.array(table["embedding"].to_pylist())
    expected = {
        (query_id, vec_id)
        for query_id, query in zip(ids[ids % 100 == 0], vectors[ids % 100 == 0])
        for vec_id in ids[np.linalg.norm(vectors - query, axis=1).argsort()[1:11]]
    }
    rows = result(queries.nearest_vectors).to_pylist()
    actual = {(row["query_id"], row["vec_id"]) for row in rows}
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )
