"""Test the language classifier's gradients and its predictions on unseen texts."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from barflow.llm import language as language_module
from barflow.llm.convnet import WIDTHS, train_convnet
from barflow.llm.language import (
    WINDOW_BYTES,
    LanguageModel,
    fit_language_model,
    identify_language,
    filter_by_language,
)
from barflow.sources.workspace import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    index_by_id,
    make_docs,
    make_text,
)

LANGUAGES = list(SYLLABLES)


@pytest.fixture(scope="module")
def labeled(spark):
    rows = [
        (make_text(i, 30, language), language)
        for i in range(60)
        for language in LANGUAGES
    ]
    rows += [(make_text(i, 30), "north") for i in range(1000, 1500)]
    rows += [(None, "ghost"), ("123", "digits"), (make_text(0, 30), None), rows[0]]
    return create_small_df(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(labeled):
    return fit_language_model(labeled, max_documents=300, steps=150)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    windows = rng.integers(1, 9, (6, 12), np.uint8)
    labels = np.arange(6) % 3
    network = train_convnet(windows, labels, filters_per_width=2, steps=0)

    def compute_loss():
        return -np.log(network.probabilities(windows)[range(6), labels]).mean()

    for weights, gradient in zip(network, network.gradients(windows, labels)):
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        base_loss = compute_loss()
        weights[index] += 1e-3
        assert (compute_loss() - base_loss) / 1e-3 == pytest.approx(
            gradient[index], rel=0.05
        )
        weights[index] -= 1e-3


def test_identifies_language_of_unseen_texts(spark, model):
    texts = {i: make_text(5000 + i, 12, LANGUAGES[i % 3]).title() for i in range(300)}
    rows = identify_language(make_docs(spark, texts), model).collect()
    assert model.languages == ("east", "north", "south")
    assert sum(row.lang_pred == LANGUAGES[row.doc_id % 3] for row in rows) >= 297


def test_scores_full_text_and_marks_texts_without_letters_undetermined(spark, model):
    mixed_text = make_text(1, 5000, "south") + " " + make_text(2, 15_000, "north")
    docs = make_docs(spark, enumerate([*EDGE_CASE_TEXTS, mixed_text])).withColumn(
        "score", lit("clashes")
    )
    *edge_case_rows, mixed_row = sorted(identify_language(docs, model).collect())
    assert [(row.lang_pred, row.score) for row in edge_case_rows[:5]] == [
        ("und", 0)
    ] * 5
    assert all(
        row.lang_pred in LANGUAGES and 0 < row.score <= 1 for row in edge_case_rows[5:]
    )
    assert (mixed_row.lang_pred, mixed_row.score) == (
        "north",
        pytest.approx(0.75, abs=0.05),
    )


def test_filter_returns_matching_rows_unchanged(spark, model):
    texts = {i: make_text(i, 200, language) for i, language in enumerate(LANGUAGES)}
    mixed_text = " ".join(
        text.encode()[:900].decode(errors="ignore") for text in texts.values()
    )
    docs = make_docs(spark, texts | {3: None, 4: mixed_text}).withColumn(
        "score", lit("own")
    )
    assert set(index_by_id(filter_by_language(docs, model))) == {0, 1, 2}
    assert filter_by_language(docs, model, ("south",)).collect() == [
        (1, texts[1], "own")
    ]


def test_model_is_independent_of_partitioning(labeled, model):
    refitted = fit_language_model(labeled.repartition(5), max_documents=300, steps=150)
    assert np.array_equal(refitted.network.output, model.network.output)


def test_model_without_labels_predicts_undetermined(spark, labeled):
    untrained = fit_language_model(labeled.filter("lang IS NULL"))
    assert identify_language(make_docs(spark, {1: "abc"}), untrained).first()[2:] == (
        "und",
        0,
    )
    docs = make_docs(spark, {1: "abc", 2: "123", 3: None})
    assert filter_by_language(docs, untrained).collect() == [(1, "abc")]
    with pytest.raises(ValueError, match="no language"):
        filter_by_language(docs, untrained, ("north",))


def test_forward_pass_matches_naive_reference():
    rng = np.random.default_rng(2)
    windows = rng.integers(1, 256, (5, 12), np.uint8)
    network = train_convnet(windows, np.arange(5) % 3, filters_per_width=2, steps=3)
    for window, probabilities in zip(windows, network.probabilities(windows)):
        embedded, pooled = network.embedding[[*window, 0, 0, 0, 0]], []
        for width, weights, bias in zip(
            np.repeat(WIDTHS, 2), network.filters, network.filter_bias
        ):
            patches = (
                embedded[start : start + width].ravel() for start in range(len(window))
            )
            pooled.append(
                max(0, bias + max(patch @ weights[: len(patch)] for patch in patches))
            )
        exp_logits = np.exp(pooled @ network.output + network.output_bias)
        assert probabilities == pytest.approx(exp_logits / exp_logits.sum(), rel=1e-4)


def test_breaks_ties_between_languages_alphabetically(model):
    uniform_network = model.network._replace(
        output=0 * model.network.output, output_bias=np.zeros(3)
    )
    predictions, scores = LanguageModel(model.languages, uniform_network).predict(
        pa.array([make_text(1, 9)])
    )
    assert (predictions[0], scores[0]) == ("east", pytest.approx(1 / 3))


def test_training_data_covers_every_window_of_long_text(spark, monkeypatch):
    training_windows = []
    monkeypatch.setattr(
        language_module,
        "train_convnet",
        lambda windows, *_, **__: training_windows.extend(windows),
    )
    markers = [a + b for a in "abcdefghij" for b in "abcdefghij"]
    text = "".join(marker.ljust(WINDOW_BYTES) for marker in markers)
    fit_language_model(
        create_small_df(spark, [(text, "north")], "text string, lang string"), steps=50
    )
    assert {window[:2].tobytes().decode() for window in training_windows} >= set(
        markers
    )
