"""Test language identification and quality scoring on held-out texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from airside.llm.languages import fit_language_model, identify_languages
from airside.llm.network import fit_temperature, fit_mlp
from airside.llm.quality import fit_quality_model, fit_word_vectors, score_quality
from airside.sources.tables import create_local_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    keeps_clashing_columns,
    generate_text,
    make_texts_df,
    with_clashing_columns,
)

LANGUAGES = ["de", "en", "fr"]


def make_labelled_df(spark, rows):
    return with_clashing_columns(
        create_local_table(spark, rows, "text string, lang string"), "language", "rate"
    )


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(14)
    rows = [
        (generate_text(rng, 60, lang), lang)
        for lang in ["en"] * 300 + ["de", "fr"] * 10
    ]
    rows += (
        [(text, "en") for text in EDGE_CASE_TEXTS]
        + [(None, "xx"), (generate_text(rng, 60), None)]
        + [rows[0]] * 300
    )
    return fit_language_model(make_labelled_df(spark, rows), docs_per_language=50)


def test_probabilities_sum_to_one_per_language(language_model):
    assert language_model.languages == LANGUAGES
    assert np.exp(language_model.log_probabilities).sum(axis=1) == pytest.approx(
        [1, 1, 1], abs=1e-4
    )


def test_identifies_language_of_unseen_texts(spark, language_model):
    rng = random.Random(15)
    texts = [generate_text(rng, 8, lang) for lang in LANGUAGES * 30]
    texts += [
        generate_text(rng, 30, "de").upper().replace(" ", "!! 12 "),
        generate_text(rng, 2000, "en").replace(" ", ""),
    ]
    texts += [f"{generate_text(rng, 20_000, 'en')} {generate_text(rng, 90_000, 'fr')}"]
    result = collect_sorted_by_id(
        identify_languages(make_texts_df(spark, texts), language_model)
    )
    assert [row.lang_pred for row in result] == LANGUAGES * 31 and all(
        0.9 < row.score <= 1 for row in result
    )


def test_texts_without_letters_are_undetermined(spark, language_model):
    predictions_df = identify_languages(
        with_clashing_columns(make_texts_df(spark, EDGE_CASE_TEXTS), "score"),
        language_model,
    )
    for row in predictions_df.filter("score >= 0").collect():
        has_letter = any(char.isalpha() for char in row.text or "")
        assert (
            row.lang_pred in LANGUAGES
            if has_letter
            else (row.lang_pred, row.score) == ("und", 0)
        )
    assert keeps_clashing_columns(predictions_df)
    assert identify_languages(make_texts_df(spark, []), language_model).collect() == []


def test_language_ties_are_broken_alphabetically(spark):
    model = fit_language_model(
        make_labelled_df(spark, [("same", "b"), ("same", "a")]), iterations=1
    )
    assert identify_languages(make_texts_df(spark, ["same"]), model).first()[-2:] == (
        "a",
        0.5,
    )


def test_language_is_undetermined_without_training_labels(spark):
    model = fit_language_model(make_labelled_df(spark, [("text", None)]))
    assert identify_languages(make_texts_df(spark, ["text"]), model).first()[-2:] == (
        "und",
        0,
    )


def test_mlp_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(16).standard_normal((3000, 2))
    labels = (features.prod(axis=1) > 0).astype(float)
    model = fit_mlp(features[:2000], labels[:2000])
    assert np.mean((model.probabilities(features[2000:]) > 0.5) == labels[2000:]) > 0.95


def test_temperature_scaling_calibrates_overconfident_logits():
    rng = np.random.default_rng(17)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(-logits))).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_word_vectors_are_independent_of_partitioning(spark):
    docs_df = make_texts_df(
        spark,
        [generate_text(random.Random(seed), 50) for seed in range(30)]
        + EDGE_CASE_TEXTS,
    )
    assert np.array_equal(
        fit_word_vectors(docs_df), fit_word_vectors(docs_df.repartition(1))
    )


def test_words_with_identical_contexts_have_identical_vectors(spark):
    def count_distinct_vectors(texts):
        return len(np.unique(fit_word_vectors(make_texts_df(spark, texts)), axis=0))

    assert count_distinct_vectors(
        ["the cat sleeps", "the dog sleeps"]
    ) == count_distinct_vectors(["the cat sleeps"])


def test_corrupted_texts_get_low_quality_scores(spark):
    # Synthetic low-quality text: all caps, symbols after every word, and a single repeated word.
    corruptions = [
        lambda text: text.upper(),
        lambda text: text.replace(" ", "### "),
        lambda text: f"{text[:6]} " * 80,
    ]
    rng = random.Random(18)
    texts = [
        generate_text(rng, rng.randint(30, 200), rng.choice(LANGUAGES))
        for _ in range(800)
    ]
    texts = [
        text if doc_id % 4 else rng.choice(corruptions)(text)
        for doc_id, text in enumerate(texts)
    ]
    docs_df = with_clashing_columns(
        make_texts_df(spark, [*texts, *EDGE_CASE_TEXTS, generate_text(rng, 100_000)]),
        "score",
        "features",
    )
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(600)] + [
        (None, 1),
        (700, None),
        (701, 5),
        (1, 1),
    ]
    model = fit_quality_model(
        docs_df,
        create_local_table(spark, labels, "doc_id bigint, quality int"),
        max_examples=500,
    )

    scored_df = score_quality(docs_df, model)
    scores = [row.score for row in collect_sorted_by_id(scored_df)]
    assert (
        np.mean(
            [(scores[doc_id] > 0.5) == (doc_id % 4 > 0) for doc_id in range(600, 800)]
        )
        >= 0.98
    )
    assert (
        all(0 <= score <= 1 for score in scores)
        and scores[800] == scores[801] == scores[802]
    )
    assert keeps_clashing_columns(scored_df)


def test_quality_score_is_one_half_without_training_data(spark):
    empty_df = make_texts_df(spark, [])
    model = fit_quality_model(
        empty_df, create_local_table(spark, [], "doc_id bigint, quality int")
    )
    assert score_quality(make_texts_df(spark, ["text"]), model).first().score == 0.5
    assert score_quality(empty_df, model).collect() == []
