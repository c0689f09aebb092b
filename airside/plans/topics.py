"""Aspect-based sentiment analysis: topic modelling and sentiment scoring of each carrier's customer texts."""

from __future__ import annotations

import datetime as dt
import json
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    to_json,
)

from airside.functions.text import stems, words
from airside.operators.rows import first_per_key, union_by_name
from airside.operators.tfidf import MODEL_KIND_OVERRIDES, MODEL_KEY
from airside.operators.topics import TopicModels
from airside.operators.voice import POSTS
from airside.plans.voice import (
    FORUM_KINDS,
    TEXT_TABLES,
    CustomerTexts,
    carrier_corpus,
    sentiment_aggregates,
)
from airside.schemas import CUSTOMER_VOICE
from airside.session import changed_settings, run_concurrently
from airside.sources import catalog
from airside.sources.scratch import materialize, scratch_path
from airside.sources.sinks import replace_partitions, write, write_parquet
from airside.sources.tables import (
    create_local_table,
    read_from_location,
    read_output,
    read_table,
    repartition_if_small,
)

__all__ = [
    "topic_models_train",
    "voice_aspect_sentiment",
    "topic_sentiment_summary",
    "topic_titles_generated",
    "corpus_aspect_sentiment",
    "text_table_aspect_sentiment",
    "dataset_aspect_sentiment",
    "post_topic_terms",
]

log = logging.getLogger(__name__)

LANDING_NAMESPACE = "airside_landing"

_CORPUS = "corpus"
_DATASET = "dataset"
_ALL_CARRIERS = "all"
# A Python worker needs several times its Arrow batch size in memory, and text length is unbounded.
_ARROW_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * 1024 * 1024)
}


def topic_models_train(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a five-topic model for each carrier's posts and for its comments, and return the term weights.

    Vocabularies, topics and titles are saved under ``models``, and the scored training documents as CSV
    under ``scored``, both by code and kind.
    """
    output = output or scratch_path(spark, "topic-training")
    texts = CustomerTexts(spark, data_dir)
    documents = materialize(texts.documents(FORUM_KINDS), "documents")
    topic_models = TopicModels.fit(documents)
    scored_df = topic_models.score(texts.with_sentiment(documents)).select(
        "kind", "arrival_no", *CUSTOMER_VOICE
    )
    run_concurrently(
        spark,
        lambda: topic_models.save(f"{output}/models"),
        lambda: _write_by_carrier(scored_df, f"{output}/scored"),
    )
    return topic_models.term_weights().drop("position")


def score_customer_voice(texts: CustomerTexts, models: str | None) -> DataFrame:
    """Return every document that has a model, with its topic, keywords and sentiment.

    ``models`` is a folder of saved models. If it is None, models are first trained on the posts and comments.
    """
    documents, code_kind_pairs = materialize_with_kinds(texts.documents())
    if models is None:
        models = scratch_path(documents.sparkSession, "topic-models")
        TopicModels.fit(documents.filter(col("kind").isin(*FORUM_KINDS))).save(models)
    return score_with_saved_models(texts, documents, code_kind_pairs, models).select(
        "kind", "arrival_no", *CUSTOMER_VOICE
    )


def materialize_with_kinds(
    documents: DataFrame,
) -> tuple[DataFrame, set[tuple[str, str]]]:
    """Materialize documents and collect their distinct (code, kind) pairs in the same pass."""
    observation = Observation()
    pairs_json = to_json(collect_set(array(*MODEL_KEY))).alias("pairs")
    materialized_df = materialize(
        documents.observe(observation, pairs_json), "documents"
    )
    return materialized_df, set(map(tuple, json.loads(observation.get["pairs"])))


def score_with_saved_models(
    texts: CustomerTexts,
    documents: DataFrame,
    code_kind_pairs: set[tuple[str, str]],
    models: str,
) -> DataFrame:
    """Add sentiment and topics from the saved ``models``, and log a warning for each (code, kind) without a model."""
    saved_models = TopicModels.load(documents.sparkSession, models)
    model_keys = {(model.code, model.kind) for model in saved_models.models}
    for code, kind in sorted(code_kind_pairs):
        if (code, MODEL_KIND_OVERRIDES.get(kind, kind)) not in model_keys:
            log.warning(
                "Carrier %s has no model for its %s, which are left out", code, kind
            )
    return saved_models.score(texts.with_sentiment(documents))


def publish_run_partition(
    scored_df: DataFrame, path: str, run_date: dt.date | None
) -> DataFrame:
    """Overwrite the CSV partition for ``run_date`` (default: today in UTC), then read it back and return it."""
    partition_path = (
        f"{path}/run_date={run_date or dt.datetime.now(dt.timezone.utc).date()}"
    )
    _write_by_carrier(scored_df, partition_path)
    return read_output(
        scored_df.sparkSession, partition_path, dict(scored_df.dtypes), "csv"
    ).fillna("")


def voice_aspect_sentiment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    models: str | None = None,
    run_date: dt.date | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Add topic, keywords and sentiment to every post, comment and review, and publish CSV partitioned by run date.

    The texts are read from the catalog tables in ``namespace``; if omitted, the data folder's tables are
    registered first. ``models`` is the folder saved by ``topic_models_train``; if omitted, models are trained
    first. A rerun overwrites only the partition for its ``run_date``, which defaults to today in UTC.
    """
    if namespace is None:
        namespace = LANDING_NAMESPACE
        catalog.register_inputs(spark, data_dir, namespace, TEXT_TABLES.values())
    scored_df = score_customer_voice(CustomerTexts(spark, data_dir, namespace), models)
    return publish_run_partition(
        scored_df, output or scratch_path(spark, "customer-voice"), run_date
    )


def topic_sentiment_summary(
    spark: SparkSession, data_dir: str, models: str | None = None
) -> DataFrame:
    """Compute the document count and the mean and median sentiment by carrier, kind and topic."""
    scored_df = score_customer_voice(CustomerTexts(spark, data_dir), models)
    return scored_df.groupBy("code", "kind", "topic").agg(
        count("*").alias("n_documents"), *sentiment_aggregates()
    )


def topic_titles_generated(
    spark: SparkSession, data_dir: str, models: str | None = None, n_terms: int = 10
) -> DataFrame:
    """Generate a short, readable and distinct title for every topic from its top terms.

    Model vocabularies contain only stems, such as ``delai``. Each is mapped to the word with that stem that the
    carrier's customers use most often. Negators, boosters and function words are excluded from titles. Saved
    ``models`` are updated with the new titles; if omitted, models are trained first.
    """
    texts = CustomerTexts(spark, data_dir)

    def load_or_fit() -> TopicModels:
        if models:
            return TopicModels.load(spark, models)
        return TopicModels.fit(materialize(texts.documents(FORUM_KINDS), "documents"))

    topic_models, most_frequent_words = run_concurrently(
        spark,
        load_or_fit,
        lambda: materialize(_most_frequent_word_per_stem(texts), "spellings"),
    )
    model_stems = {
        (model.code, stem)
        for model in topic_models.models
        for term in model.terms
        for stem in term.split(" ")
    }
    model_stems_df = create_local_table(spark, model_stems, "code string, stem string")
    surface_forms: dict[str, dict[str, str]] = {
        model.code: {} for model in topic_models.models
    }
    for code, stem, word in most_frequent_words.join(
        model_stems_df, ["code", "stem"], "left_semi"
    ).collect():
        surface_forms[code][stem] = word
    excluded_stems = texts.lexicon.grammar_stems
    retitled_models = TopicModels(
        spark,
        [
            model.titled(surface_forms[model.code], excluded_stems)
            for model in topic_models.models
        ],
    )
    if models:
        retitled_models.save(models)

    def format_terms(code: str, terms: list[str]) -> str:
        return ", ".join(
            " ".join(surface_forms[code].get(stem, stem) for stem in term.split(" "))
            for term in terms
        )

    title_rows = [
        (
            model.code,
            model.kind,
            topic,
            title,
            format_terms(model.code, model.leading_terms(topic)[:n_terms]),
        )
        for model in retitled_models.models
        for topic, title in enumerate(model.titles)
    ]
    return create_local_table(
        spark,
        title_rows,
        "code string, kind string, topic int, title string, leading_terms string",
    )


def _most_frequent_word_per_stem(texts: CustomerTexts) -> DataFrame:
    """Return the most frequent ``word`` for each carrier ``code`` and ``stem``."""
    tokens = texts.stacked(FORUM_KINDS).select(
        "code", explode(words(col("content"))).alias("word")
    )
    word_counts = (
        tokens.groupBy("code", "word")
        .count()
        .join(texts.lexicon.stop_words, "word", "left_anti")
    )
    stemmed_df = word_counts.withColumn("stem", stems(array("word"))[0])
    most_frequent_words = first_per_key(
        stemmed_df, ["code", "stem"], desc("count"), "word"
    )
    return most_frequent_words.select("code", "stem", "word")


def corpus_aspect_sentiment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Compute the topic mixture and sentiment of each carrier's distinct English texts.

    Each carrier's model is loaded from the saved ``models``, or trained if missing. All models used
    are saved under ``models`` in the output, and the texts under ``scored``.
    """
    output = output or scratch_path(spark, "corpus-aspects")
    corpus = carrier_corpus(spark, data_dir).selectExpr("code", "content AS text")
    scored_df, _ = _score_english_aspects(
        CustomerTexts(spark, data_dir),
        corpus,
        _CORPUS,
        "text",
        models,
        f"{output}/models",
    )
    columns = [
        "code",
        "text AS content",
        "content AS normalised",
        "mixture",
        "topic_no AS topic",
        "sentiment",
    ]
    with changed_settings(spark, _ARROW_BATCH_SETTINGS):
        return write_parquet(scored_df.selectExpr(*columns), f"{output}/scored")


def text_table_aspect_sentiment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    models: str | None = None,
    n_terms: int = 10,
) -> DataFrame:
    """Run ``dataset_aspect_sentiment`` for the datasets ``documents`` and ``reviews``, in the same passes."""
    datasets = {
        "documents": repartition_if_small(
            read_table(spark, data_dir, "documents"), data_dir, ["documents"], "doc_id"
        ),
        "reviews": read_table(spark, data_dir, "airline_reviews").select(
            "arrival_no", "review"
        ),
    }
    output = output or scratch_path(spark, "dataset-aspects")
    return _score_dataset_aspects(
        CustomerTexts(spark, data_dir), datasets, output, models, n_terms
    )


def dataset_aspect_sentiment(
    spark: SparkSession,
    data_dir: str,
    table: str,
    dataset: str,
    output: str,
    text_column: str = "content",
    id_column: str | None = None,
    models: str | None = None,
    n_terms: int = 10,
) -> DataFrame:
    """Assign a topic, its top ``n_terms`` terms and a sentiment score to every English text in a table.

    ``table`` is a path ending in ``.parquet`` or ``.csv``; other paths are read as JSON. ``data_dir`` holds the lexicon.
    The model named ``dataset`` is loaded from the saved ``models`` or else trained, and saved under ``models`` in the
    output. The texts go to ``scored``, and each topic's title, terms and text count to ``topics``, both partitioned
    by dataset.
    """
    if table.endswith(".parquet"):
        source_df = spark.read.parquet(table)
    else:
        source_df = read_from_location(
            spark,
            table,
            dict.fromkeys(filter(None, [id_column, text_column]), "string"),
        )
    text_df = source_df.select(id_column or lit(None).cast("string"), text_column)
    return _score_dataset_aspects(
        CustomerTexts(spark, data_dir), {dataset: text_df}, output, models, n_terms
    )


def _score_dataset_aspects(
    texts: CustomerTexts,
    datasets: Mapping[str, DataFrame],
    output: str,
    models: str | None,
    n_terms: int,
) -> DataFrame:
    combined_df = union_by_name(
        df.toDF("id", "text").withColumn("code", lit(name))
        for name, df in datasets.items()
    )
    scored_df, topic_models = _score_english_aspects(
        texts, combined_df, _DATASET, "id", models, f"{output}/models"
    )
    topic_rows = [
        (model.code, topic, title, model.leading_terms(topic)[:n_terms])
        for model in topic_models.models
        if model.kind == _DATASET and model.code in datasets
        for topic, title in enumerate(model.titles)
    ]
    topics = create_local_table(
        topic_models.spark,
        topic_rows,
        "dataset string, topic int, title string, leading_terms array<string>",
    )
    columns = [
        "code AS dataset",
        "id",
        "content AS normalised",
        "mixture",
        "topic_no AS topic",
    ]
    labelled_df = scored_df.selectExpr(*columns, "sentiment").join(
        topics, ["dataset", "topic"], "left"
    )
    top_terms = coalesce("leading_terms", array()).alias("leading_terms")
    output_df = labelled_df.select(
        "dataset", "id", "normalised", "mixture", "topic", top_terms, "sentiment"
    )
    with changed_settings(topic_models.spark, _ARROW_BATCH_SETTINGS):
        result = materialize(output_df, "scored-texts")

    text_counts = result.groupBy("dataset", "topic").agg(count("*").alias("n_texts"))
    topics_with_counts = topics.join(text_counts, ["dataset", "topic"], "left").fillna(
        0, ["n_texts"]
    )
    report = topics_with_counts.withColumn(
        "leading_terms", array_join("leading_terms", ", ")
    ).repartition("dataset")
    run_concurrently(
        topic_models.spark,
        lambda: replace_partitions(result, f"{output}/scored", "parquet", ["dataset"]),
        lambda: replace_partitions(report, f"{output}/topics", "csv", ["dataset"]),
    )
    return result


def _score_english_aspects(
    texts: CustomerTexts,
    df: DataFrame,
    kind: str,
    passthrough_column: str,
    models: str | None,
    save_path: str,
) -> tuple[DataFrame, TopicModels]:
    """Score the English ``text`` of each ``code`` with its saved model or a new one; save all models to ``save_path``."""
    english_df = texts.lexicon.english_only(df, "text").withColumn("kind", lit(kind))
    normalised_df = texts.lexicon.normalise(english_df, "text", "content").select(
        *MODEL_KEY, passthrough_column, "content"
    )
    spark = df.sparkSession
    with changed_settings(spark, _ARROW_BATCH_SETTINGS):
        documents = materialize(normalised_df, "documents")
        saved_models = (
            TopicModels.load(spark, models) if models else TopicModels(spark, [])
        )
        all_models = TopicModels(
            spark,
            [
                *saved_models.models,
                *TopicModels.fit(saved_models.unmodelled(documents)).models,
            ],
        )
    all_models.save(save_path)
    return (
        all_models.score(texts.with_sentiment(documents), keep_unmodelled=True),
        all_models,
    )


def post_topic_terms(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    vocabulary_size: int = 1000,
    n_terms: int = 10,
) -> DataFrame:
    """Fit and save a five-topic model on all carriers' English posts, and list each topic's top terms."""
    texts = CustomerTexts(spark, data_dir)
    english_df = texts.lexicon.english_only(
        texts.clean(POSTS).select("body", "content"), "body"
    )
    pooled_df = english_df.select(
        lit(_ALL_CARRIERS).alias("code"), lit(POSTS).alias("kind"), "content"
    )
    documents = materialize(
        texts.lexicon.normalise(pooled_df, "content", "content"), "documents"
    )
    topic_models = TopicModels.fit(documents, vocabulary_size)
    topic_models.save(output or scratch_path(spark, "post-topics"))
    top_terms = topic_models.term_weights().filter(col("position") <= n_terms)
    return top_terms.select("topic", "position", "term", "weight")


def _write_by_carrier(scored_df: DataFrame, path: str) -> None:
    """Write CSV partitioned by carrier and kind. The ``code`` column is kept so that each file is self-contained."""
    write(
        scored_df.withColumn("carrier", col("code")), path, "csv", ["carrier", "kind"]
    )
