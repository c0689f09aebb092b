"""Customer text pipelines: cleaning, normalisation, TF-IDF weighting and sentiment scoring."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    median,
    substring,
)

from airside.functions.text import split_on_spaces, terms, words
from airside.operators import voice
from airside.operators.frequent import find_frequent_items
from airside.operators.lexicon import Lexicon
from airside.operators.rows import union_by_name
from airside.operators.tfidf import TfidfVectoriser, fit_vocabulary
from airside.operators.voice import COMMENTS, POSTS, REVIEWS
from airside.schemas import CLEAN_TEXTS
from airside.sources.scratch import materialize, scratch_path
from airside.sources.sinks import write_parquet
from airside.sources.tables import read_table, repartition_if_small

__all__ = [
    "posts_clean",
    "comments_clean",
    "reviews_clean",
    "voice_documents",
    "carrier_corpus",
    "term_vocabulary",
    "tfidf_weights",
    "frequent_terms_approx",
    "document_sentiment",
    "carrier_monthly_sentiment",
    "review_sentiment_by_rating",
]

FORUM_KINDS = (POSTS, COMMENTS)
ALL_KINDS = (POSTS, COMMENTS, REVIEWS)
TEXT_TABLES = {
    POSTS: "forum_posts",
    COMMENTS: "forum_comments",
    REVIEWS: "airline_reviews",
}


class CustomerTexts:
    """Loads posts, comments and reviews from a data directory, or from a catalog ``namespace`` if given."""

    def __init__(
        self, spark: SparkSession, data_dir: str, namespace: str | None = None
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._namespace = namespace

    @cached_property
    def lexicon(self) -> Lexicon:
        return Lexicon(read_table(self._spark, self._data_dir, "lexicon"))

    def delivered(self, kind: str) -> DataFrame:
        """Return the raw records for ``kind``, including duplicates."""
        if self._namespace:
            return self._spark.table(f"{self._namespace}.{TEXT_TABLES[kind]}")
        return read_table(self._spark, self._data_dir, TEXT_TABLES[kind])

    def clean(self, kind: str) -> DataFrame:
        """Return the deduplicated records for ``kind``, with the carrier ``code`` and the full text in ``content``."""
        carriers = read_table(self._spark, self._data_dir, "carriers")
        if kind == POSTS:
            return voice.clean_posts(self.delivered(POSTS), carriers)
        if kind == COMMENTS:
            return voice.clean_comments(
                self.delivered(COMMENTS), self.delivered(POSTS), carriers
            )
        return voice.clean_reviews(
            voice.deduplicate_reviews(self.delivered(REVIEWS)), carriers
        )

    def stacked(self, kinds: Sequence[str] = ALL_KINDS) -> DataFrame:
        """Union the cleaned texts for ``kinds`` into one DataFrame."""
        return union_by_name(
            self.clean(kind).select(lit(kind).alias("kind"), *CLEAN_TEXTS)
            for kind in kinds
        )

    def documents(self, kinds: Sequence[str] = ALL_KINDS) -> DataFrame:
        """Union the cleaned texts for ``kinds`` and normalise their ``content``."""
        texts = repartition_if_small(
            self.stacked(kinds), self._data_dir, TEXT_TABLES.values(), "arrival_no"
        )
        return self.lexicon.normalise(texts, "content", "content")

    def with_sentiment(self, documents: DataFrame) -> DataFrame:
        return self.lexicon.with_sentiment(documents, split_on_spaces(col("content")))


def sentiment_aggregates() -> list[Column]:
    """Return aggregate expressions for the mean and exact median sentiment.

    The median stores a count per distinct value, and sentiment has at most 20,001 distinct values.
    """
    return [
        avg("sentiment").alias("mean_sentiment"),
        median("sentiment").alias("median_sentiment"),
    ]


def posts_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate forum posts, drop incomplete or deleted ones, and add the carrier code."""
    return CustomerTexts(spark, data_dir).clean(POSTS).select(*CLEAN_TEXTS)


def comments_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate comments, drop incomplete ones, and add the parent post's carrier code."""
    return CustomerTexts(spark, data_dir).clean(COMMENTS).select(*CLEAN_TEXTS)


def reviews_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reviews, drop incomplete or undated ones, and add the carrier code."""
    return CustomerTexts(spark, data_dir).clean(REVIEWS).select(*CLEAN_TEXTS)


def voice_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise cleaned posts, comments and reviews into one table of stemmed text without stop words."""
    return CustomerTexts(spark, data_dir).documents().drop("id")


def carrier_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each carrier's corpus of distinct post and comment texts; a post's body precedes its title."""
    texts = CustomerTexts(spark, data_dir)
    posts = texts.clean(POSTS).select(
        "code", concat_ws(" ", "body", "title").alias("content")
    )
    forum_texts = union_by_name(
        [posts, texts.clean(COMMENTS).select("code", "content")]
    )
    return forum_texts.groupBy("code", "content").agg(count("*").alias("n_copies"))


def term_vocabulary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a vocabulary of the top 50 unigrams and bigrams per carrier, separately for posts and comments."""
    documents = materialize(
        CustomerTexts(spark, data_dir).documents(FORUM_KINDS), "documents"
    )
    return write_parquet(
        fit_vocabulary(documents), output or scratch_path(spark, "vocabulary")
    )


def tfidf_weights(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Compute TF-IDF weights for every post, comment and review using its carrier's vocabulary.

    ``vocabulary`` is the path to a ``term_vocabulary`` output. If omitted, a vocabulary is fitted and saved first.
    """
    documents = (
        CustomerTexts(spark, data_dir)
        .documents()
        .select("kind", "arrival_no", "code", "content")
    )
    if vocabulary:
        vocabulary_df = spark.read.parquet(vocabulary)
    else:
        documents = materialize(documents, "documents")
        vocabulary_df = materialize(
            fit_vocabulary(documents.filter(col("kind").isin(*FORUM_KINDS))),
            "vocabulary",
        )
    return TfidfVectoriser(vocabulary_df).weights(documents)


def frequent_terms_approx(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Estimate which unigrams and bigrams account for at least ``min_share`` of each carrier's terms."""
    documents = CustomerTexts(spark, data_dir).documents()
    term_arrays = documents.select(
        col("code").alias("group"), terms(col("content")).alias("items")
    )
    frequent_terms = find_frequent_items(
        term_arrays, min_share, counters=round(8 / min_share)
    )
    return frequent_terms.select("group", "item", "count", "total").toDF(
        "code", "term", "n_occurrences", "total_terms"
    )


def document_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a lexicon-based sentiment score for every normalised post, comment and review."""
    texts = CustomerTexts(spark, data_dir)
    return texts.with_sentiment(texts.documents()).select(
        "kind", "arrival_no", "code", "n_scored", "sentiment"
    )


def carrier_monthly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer sentiment by carrier, source and month."""
    texts = CustomerTexts(spark, data_dir)
    scored = texts.with_sentiment(texts.documents())
    return scored.groupBy("code", "kind", substring("date", 1, 7).alias("month")).agg(
        count("*").alias("n_documents"),
        count_if(col("sentiment") > 0).alias("n_positive"),
        count_if(col("sentiment") < 0).alias("n_negative"),
        *sentiment_aggregates(),
    )


def review_sentiment_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sentiment of stemmed and unstemmed review text by carrier and passenger rating."""
    texts = CustomerTexts(spark, data_dir)
    raw_scored = texts.lexicon.with_sentiment(
        texts.clean(REVIEWS), words(col("content")), "raw_sentiment"
    )
    scored = texts.with_sentiment(
        texts.lexicon.normalise(raw_scored, "content", "content")
    )
    return scored.groupBy("code", "rating").agg(
        count("*").alias("n_reviews"),
        count_if(col("recommend") == "yes").alias("n_recommended"),
        avg("sentiment").alias("mean_sentiment"),
        avg("raw_sentiment").alias("mean_raw_sentiment"),
    )
