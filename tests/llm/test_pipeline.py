"""Tests that each corpus pipeline stage affects only the documents it targets."""

import corpus_pipeline
from barflow.llm.frames import materialize
from barflow.sources.workspace import create_small_df
from tests.llm.corpus import SYLLABLES, index_by_id, make_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score int, kept int"


def test_stages_filter_only_targeted_documents(spark, tmp_path):
    languages = list(SYLLABLES)
    benchmark_text = make_text(999, 30)
    clean_texts = {n: make_text(n, 60, languages[n % 3]) for n in range(90)} | {
        90: make_text(90, 50_000)
    }
    # The credential below is fake test data.
    dirty_texts = {
        102: None,
        105: "",
        108: "12 34",
        111: clean_texts[0],
        114: clean_texts[3] + " kata",
        117: f"{make_text(117, 80)} {benchmark_text}",
        120: make_text(120, 60) + " password=k3Jx9Qp2LmZ7",
    }
    texts = clean_texts | dirty_texts
    rows = [
        (
            n,
            text,
            languages[n % 3] if n % 10 else None,
            "hot" if n % 9 else None,
            None,
            7,
            7,
        )
        for n, text in texts.items()
    ]
    benchmark_df = create_small_df(
        spark, [(1, benchmark_text)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))

    docs = create_small_df(spark, [*rows, rows[5]], SCHEMA)
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == create_small_df(spark, [], SCHEMA).dtypes
        stage_outputs[name] = docs = materialize(stage(spark, docs, str(tmp_path)))

    def get_doc_ids(stage_name):
        return sorted(row.doc_id for row in stage_outputs[stage_name].collect())

    assert get_doc_ids("language_id") == sorted([*clean_texts, 5, 111, 114, 117, 120])
    assert get_doc_ids("near_dedup") == [*clean_texts, 117, 120]
    assert (
        get_doc_ids("decontamination")
        == get_doc_ids("secret_scan")
        == [*clean_texts, 120]
    )
    scanned = index_by_id(stage_outputs["secret_scan"])
    redacted_text = make_text(120, 60) + " password=[REDACTED]"
    assert [scanned[n] for n in clean_texts] == rows[: len(clean_texts)]
    assert (scanned[120].text, scanned[120].n_chars) == (
        redacted_text,
        len(redacted_text),
    )
    mixed_rows = stage_outputs["source_mix"].collect()
    assert max(row.copy_index for row in mixed_rows) > 0
    assert all(row[:7] == scanned[row.doc_id] for row in mixed_rows)


def test_language_filter_keeps_all_documents_in_unlabeled_corpus(spark, tmp_path):
    rows = [(n, make_text(n, 20), None, "web", None, 7, 7) for n in range(10)]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, create_small_df(spark, rows, SCHEMA), tmp_path
    )
    assert sorted(filtered_df.collect()) == rows
