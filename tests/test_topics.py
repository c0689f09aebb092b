"""Tests for topic model quality, reproducibility and the jobs that use the models."""

from __future__ import annotations

import datetime as dt
import logging
import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from airside.functions.dirichlet import exp_digamma
from airside.operators.topics import TopicModel, TopicModels
from airside.plans import language, reviews, topics, voice
from airside.sources.tables import create_local_table
from airside.statements import load_statement
from tests import brute_force, odd_rows
from tests.compare import assert_same_rows, records, run_sql
from tests.tables import list_data_files, landed, read_csv_folder, read_rows

THEMES = [
    ["bag", "lost", "belt", "tag"],
    ["seat", "legroom", "aisl", "window"],
    ["fare", "refund", "fee", "card"],
]


@pytest.fixture(scope="module")
def planted(spark):
    rng = random.Random(11)
    rows = [
        (code, "posts", n % 3, " ".join(rng.choices(THEMES[n % 3], k=12)))
        for code in "AB"
        for n in range(150)
    ]
    return create_local_table(
        spark, rows, "code string, kind string, theme int, content string"
    )


@pytest.fixture(scope="module")
def trained(spark, data_dir, tmp_path_factory):
    training_dir = str(tmp_path_factory.mktemp("training"))
    return (
        training_dir,
        topics.topic_models_train(spark, data_dir, training_dir).toPandas(),
    )


@pytest.fixture(scope="module")
def scored(spark, data_dir, trained):
    return topics.voice_aspect_sentiment(
        spark, data_dir, models=f"{trained[0]}/models"
    ).toPandas()


def forbid_fitting(monkeypatch) -> None:
    monkeypatch.setattr(
        TopicModels, "_refitted", lambda *_: pytest.fail("a model was fitted")
    )


def test_digamma_matches_numerical_derivative_of_log_gamma():
    points = np.array([0.2, 1.0, 7.5, 1e4])
    derivatives = [
        (math.lgamma(x * 1.00001) - math.lgamma(x * 0.99999)) / (x * 0.00002)
        for x in points
    ]
    assert np.log(exp_digamma(points)) == pytest.approx(derivatives, rel=1e-7)


def test_recovers_synthetic_topics_for_every_carrier(planted):
    assignments = (
        TopicModels.fit(planted, n_topics=3)
        .score(planted)
        .select("code", "theme", "topic_no")
        .distinct()
        .collect()
    )
    assert (
        len(assignments) == len({(row.code, row.topic_no) for row in assignments}) == 6
    )


def test_fitted_models_are_independent_of_partitioning(planted, settings):
    single_partition_fit = TopicModels.fit(planted.coalesce(1), passes=3)
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        repartitioned_fit = TopicModels.fit(planted.repartition(5), passes=3)
    assert all(
        (a.pseudo_counts == b.pseudo_counts).all()
        for a, b in zip(
            single_partition_fit.models, repartitioned_fit.models, strict=True
        )
    )


def test_save_load_round_trip_preserves_scores(spark, planted, output):
    fitted_models = TopicModels.fit(planted, passes=2)
    fitted_models.save(output)
    assert_same_rows(
        TopicModels.load(spark, output).score(planted), fitted_models.score(planted)
    )


def test_processing_models_in_batches_preserves_scores(
    spark, planted, output, monkeypatch
):
    documents_df = planted.unionByName(
        planted.where("code = 'A'").replace("A", "C", "code")
    )
    expected = records(
        TopicModels.fit(planted, passes=2).score(documents_df, keep_unmodelled=True)
    )
    monkeypatch.setattr("airside.operators.topics.TERMS_PER_GROUP", 60)
    TopicModels.fit(planted, passes=2).save(output)
    assert_same_rows(
        TopicModels.load(spark, output).score(documents_df, keep_unmodelled=True),
        expected,
    )


def test_load_raises_on_missing_model_path(spark, output):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        TopicModels.load(spark, output)


def test_scoring_is_uniform_without_known_terms_and_drops_unmodelled_documents(
    spark, planted
):
    rows = [
        ("A", "reviews", ""),
        ("A", "posts", "unheard"),
        ("A", "comments", "bag"),
        ("C", "posts", "bag"),
    ]
    documents_df = create_local_table(
        spark, rows, "code string, kind string, content string"
    )
    actual = TopicModels.fit(planted, passes=1).score(documents_df).collect()
    assert [(row.mixture, row.topic_no) for row in actual] == [([0.2] * 5, 0)] * 2


@pytest.mark.parametrize(
    "terms", [["__"], ["a_b"], ["x² y", "x"], ["bag", "bag tag", "seat"]]
)
def test_titles_are_unique_and_alphabetic_for_identical_topics(terms):
    titles = (
        TopicModel("A", "posts", terms, [1.0] * len(terms), np.ones((len(terms), 5)))
        .titled()
        .titles
    )
    assert len(set(titles)) == 5
    assert all(title.replace(" ", "").isalpha() for title in titles)


def test_trained_topics_outperform_single_topic_baseline(data_dir, trained):
    weights_pdf = run_sql(data_dir, load_statement("tfidf_weights")).to_pandas()
    vocabulary_pdf = run_sql(data_dir, load_statement("term_vocabulary")).to_pandas()
    assert len(trained[1]) == 5 * len(vocabulary_pdf)
    for (code, kind), model_pdf in trained[1].groupby(["code", "kind"]):
        term_probs = model_pdf.pivot(index="term", columns="topic", values="weight")
        group_weights_pdf = weights_pdf[
            (weights_pdf.code == code) & (weights_pdf.kind == kind)
        ]
        doc_term_matrix = group_weights_pdf.pivot(
            index="arrival_no", columns="term", values="weight"
        ).fillna(0)
        term_totals = doc_term_matrix.sum()
        assert np.allclose(term_probs.sum(), 1) and model_pdf.title.nunique() == 5
        assert (doc_term_matrix @ -np.log(term_probs)).min(axis=1).sum() < 0.95 * -(
            term_totals * np.log(term_totals / term_totals.sum())
        ).sum()


def test_training_output_matches_saved_model_scores(trained, scored):
    written_topics = {
        (row["id"], row["content"]): row["topic"]
        for row in read_csv_folder(f"{trained[0]}/scored")
    }
    assert written_topics == {
        (row.id, row.content): row.topic
        for row in scored[scored.kind != "reviews"].itertuples()
    }


def test_scored_documents_include_sentiment_and_topic_keywords(
    data_dir, trained, scored
):
    for name in ("voice_documents", "document_sentiment"):
        expected_pdf = (
            run_sql(data_dir, load_statement(name))
            .to_pandas()
            .drop(columns="n_scored", errors="ignore")
        )
        assert_same_rows(
            scored[expected_pdf.columns].to_dict("records"),
            expected_pdf.to_dict("records"),
        )
    keywords = (
        trained[1]
        .sort_values(["weight", "term"])
        .groupby(["code", "kind", "title"])
        .term.agg(", ".join)
    )
    assert all(
        row.keywords
        == keywords[row.code, row.kind.replace("reviews", "posts"), row.topic]
        for row in scored.itertuples()
    )


def test_summary_with_retrained_models_matches_scored_documents(
    spark, data_dir, scored
):
    aggregations = {
        "n_documents": "size",
        "mean_sentiment": "mean",
        "median_sentiment": "median",
    }
    expected_pdf = (
        scored.groupby(["code", "kind", "topic"])
        .sentiment.agg(**aggregations)
        .reset_index()
    )
    assert_same_rows(
        topics.topic_sentiment_summary(spark, data_dir), expected_pdf.to_dict("records")
    )


def test_scoring_logs_missing_models_and_overwrites_only_its_run_date_partition(
    spark, odd_dir, tmp_path, output, caplog, monkeypatch
):
    topics.topic_models_train(spark, odd_dir, str(tmp_path / "training"))
    forbid_fitting(monkeypatch)

    def run_scoring(day: int):
        return topics.voice_aspect_sentiment(
            spark, odd_dir, output, f"{tmp_path}/training/models", dt.date(2024, 1, day)
        )

    with caplog.at_level(logging.WARNING, "airside"):
        result = records(run_scoring(7))
    assert "Carrier NA has no model for its reviews" in caplog.text
    assert {row["code"] for row in result} == {"AA", "07", "B/B"}
    first_run_files = list_data_files(output)
    run_scoring(14)
    run_scoring(14)
    assert first_run_files < list_data_files(output)
    assert len(read_csv_folder(f"{output}/run_date=2024-01-14")) == len(result)


def test_generated_titles_use_unstemmed_words_and_are_saved(
    spark, data_dir, trained, output
):
    TopicModels.load(spark, f"{trained[0]}/models").save(output)
    titles_pdf = topics.topic_titles_generated(spark, data_dir, output).toPandas()
    assert (titles_pdf.groupby(["code", "kind"]).title.nunique() == 5).all() and len(
        titles_pdf
    ) == 50
    corpus_words = {
        word
        for row in records(voice.carrier_corpus(spark, data_dir))
        for word in brute_force.words(row["content"])
    }
    assert set(" ".join(titles_pdf.title).lower().split()) <= corpus_words - {
        "dont",
        "never",
        "really",
    }
    assert [
        title
        for model in TopicModels.load(spark, output).models
        for title in model.titles
    ] == list(titles_pdf.title)


def test_corpus_topics_cluster_similar_english_texts_and_reuse_saved_models(
    spark, data_dir, output, monkeypatch
):
    result_df = topics.corpus_aspect_sentiment(spark, data_dir, output)
    langs_by_word = {
        row["word"]: set(row["langs"]) for row in read_rows(data_dir, "lexicon")
    }

    def is_english(text: str) -> bool:
        lang_counts = Counter(
            lang
            for word in brute_force.words(text)
            for lang in langs_by_word.get(word, ())
        )
        return lang_counts.pop("en", 0) > max(lang_counts.values(), default=0)

    english_rows = [
        row
        for row in records(voice.carrier_corpus(spark, data_dir).drop("n_copies"))
        if is_english(row["content"])
    ]
    assert_same_rows(result_df.select("code", "content"), english_rows)
    texts_pdf = result_df.toPandas()
    for model in TopicModels.load(spark, f"{output}/models").models:
        carrier_pdf = texts_pdf[texts_pdf.code == model.code]
        term_counts = pd.DataFrame(
            [Counter(brute_force.terms(text)) for text in carrier_pdf.normalised],
            columns=model.terms,
        )
        vectors = term_counts.fillna(0).to_numpy(float) * model.idf
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
        similarities = vectors @ vectors.T
        same_topic = np.equal.outer(
            carrier_pdf.topic.to_numpy(), carrier_pdf.topic.to_numpy()
        )
        assert (
            carrier_pdf.topic.nunique() >= 3
            and similarities[same_topic].mean() > 2 * similarities[~same_topic].mean()
        )
        assert all(
            np.argmax(row.mixture) == row.topic and math.isclose(sum(row.mixture), 1)
            for row in carrier_pdf.itertuples()
        )
    forbid_fitting(monkeypatch)
    assert_same_rows(
        topics.corpus_aspect_sentiment(spark, data_dir, models=f"{output}/models"),
        result_df,
    )


def test_post_topics_rank_top_terms_by_weight(spark, data_dir, output):
    top_terms_pdf = topics.post_topic_terms(
        spark, data_dir, output, n_terms=50
    ).toPandas()
    (model,) = TopicModels.load(spark, output).models
    assert len(model.terms) == 1000 and set(top_terms_pdf.term) <= set(model.terms)
    assert top_terms_pdf[top_terms_pdf.position <= 10].term.nunique() >= 25
    for _, topic_pdf in top_terms_pdf.groupby("topic"):
        assert list(
            topic_pdf.sort_values(["weight", "term"], ascending=[False, True]).position
        ) == list(range(1, 51))


def test_text_table_scoring_assigns_topics_with_top_terms(
    spark, data_dir, output, monkeypatch
):
    result_df = topics.text_table_aspect_sentiment(spark, data_dir, output)
    english_df = language.text_language(spark, data_dir).where(
        "kind = 'reviews' AND is_english"
    )
    assert_same_rows(
        result_df.where("dataset = 'reviews'").select("id"),
        english_df.selectExpr("arrival_no AS id"),
    )
    rows = records(result_df)
    saved_models = {
        model.code: model
        for model in TopicModels.load(spark, f"{output}/models").models
    }
    assert all(
        row["leading_terms"]
        == saved_models[row["dataset"]].leading_terms(row["topic"])[:10]
        for row in rows
    )
    for dataset in ("documents", "reviews"):
        topic_counts = Counter(
            row["topic"] for row in rows if row["dataset"] == dataset
        )
        report = read_csv_folder(f"{output}/topics/dataset={dataset}")
        assert (
            Counter({int(line["topic"]): int(line["n_texts"]) for line in report})
            == topic_counts
            and len(topic_counts) >= 3
        )
    forbid_fitting(monkeypatch)
    assert_same_rows(
        topics.text_table_aspect_sentiment(spark, data_dir, models=f"{output}/models"),
        rows,
    )


def test_scores_custom_datasets_even_with_empty_vocabulary(
    spark, odd_dir, tmp_path, output
):
    (tmp_path / "notes.csv").write_text(
        "note\nthe good seats\nthe good seats\nel vuelo\n"
    )
    notes_df = topics.dataset_aspect_sentiment(
        spark, odd_dir, f"{tmp_path}/notes.csv", "notes", output, "note", n_terms=2
    )
    assert [
        (row.normalised, len(row.leading_terms), row.sentiment)
        for row in notes_df.collect()
    ] == [("good seat", 2, 0.4404)] * 2
    (tmp_path / "bare.json").write_text('{"key": 7, "content": "The"}')
    no_terms_df = topics.dataset_aspect_sentiment(
        spark, odd_dir, f"{tmp_path}/bare.json", "bare", output, id_column="key"
    )
    assert tuple(no_terms_df.first()) == ("bare", "7", "", [0.2] * 5, 0, [], 0.0)
    assert spark.read.parquet(f"{output}/scored").count() == 3


def test_review_page_scores_match_review_table_scores(
    spark, data_dir, tables, trained, output, monkeypatch
):
    pages = landed(data_dir, "review_page")
    models_dir = f"{trained[0]}/models"
    extracted_reviews = [
        {name: value for name, value in review.items() if name != "position"}
        | {
            "arrival_no": page["file_id"] * 100 + review["position"],
            "pulled_at": odd_rows.PULLED_AT,
        }
        for page in pages
        for review in brute_force.reviews(page)
    ]
    duplicates_dir = tables(
        airline_reviews=extracted_reviews,
        landed_files=pages
        + [page | {"file_id": page["file_id"] + 10**6} for page in pages],
        **{name: read_rows(data_dir, name) for name in ("carriers", "lexicon")},
    )
    result_df = reviews.review_pages_to_sentiment(spark, data_dir)
    forbid_fitting(monkeypatch)
    assert_same_rows(
        reviews.review_pages_to_sentiment(spark, duplicates_dir, output, models_dir),
        result_df,
    )
    expected_df = topics.voice_aspect_sentiment(
        spark, duplicates_dir, models=models_dir
    ).drop("kind", "id")
    assert_same_rows(
        result_df.selectExpr(
            "file_id * 100 + position AS arrival_no", *expected_df.columns[1:]
        ),
        expected_df,
    )
    assert len(read_csv_folder(f"{output}/scored")) == result_df.count() > 0


@pytest.mark.parametrize(
    "name", [name for name in topics.__all__ if name != "dataset_aspect_sentiment"]
)
def test_topic_jobs_return_no_rows_for_empty_input(spark, empty_dir, name):
    assert getattr(topics, name)(spark, empty_dir).collect() == []
