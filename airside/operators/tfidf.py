"""Vocabulary fitting and TF-IDF weighting per carrier and kind of text.

Input documents have ``code``, ``kind`` and normalised ``content`` columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    inline,
    lit,
    ln,
    posexplode,
    row_number,
    size,
    sqrt,
    struct,
    transform,
    when,
)

from airside.functions.arrays import bind_once, value_counts
from airside.functions.text import terms
from airside.operators.dictionary import MAX_INLINE_ENTRIES, LookupTable
from airside.operators.voice import POSTS, REVIEWS

MODEL_KEY = ("code", "kind")
VOCABULARY_SIZE = 50
MODEL_KIND_OVERRIDES = {REVIEWS: POSTS}


def model_kind() -> Column:
    """Return the kind of model that scores a document. Reviews have no model of their own and use the posts model."""
    return coalesce(
        *[
            when(col("kind") == kind, override)
            for kind, override in MODEL_KIND_OVERRIDES.items()
        ],
        "kind",
    )


def fit_vocabulary(
    documents_df: DataFrame, vocabulary_size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return the ``vocabulary_size`` most frequent terms per code and kind, with ``term_count``, ``doc_count`` and ``idf``.

    Each document's distinct terms are prepended to its full term list. Both counts then come from one
    partial aggregation by term, and no document ID has to be shuffled.
    """
    terms_df = documents_df.select(*MODEL_KEY, terms(col("content")).alias("terms"))
    distinct_terms_df = terms_df.withColumn("distinct_terms", array_distinct("terms"))
    exploded_df = distinct_terms_df.withColumn(
        "n_distinct", size("distinct_terms")
    ).select(
        *MODEL_KEY,
        "n_distinct",
        posexplode(concat("distinct_terms", "terms")).alias("place", "term"),
    )
    is_occurrence = col("place") >= col("n_distinct")
    counts_df = exploded_df.groupBy(*MODEL_KEY, "term").agg(
        count_if(is_occurrence).alias("term_count"),
        count_if(~is_occurrence).alias("doc_count"),
    )
    rank = row_number().over(
        Window.partitionBy(*MODEL_KEY).orderBy(desc("term_count"), "term")
    )
    top_terms_df = counts_df.withColumn("rank", rank).filter(
        col("rank") <= vocabulary_size
    )
    corpus_sizes_df = documents_df.groupBy(*MODEL_KEY).agg(
        count("*").alias("n_documents")
    )
    idf = ln((1 + col("n_documents")) / (1 + col("doc_count"))) + 1
    return top_terms_df.join(corpus_sizes_df, list(MODEL_KEY)).select(
        *counts_df.columns, idf.alias("idf")
    )


class TfidfVectoriser:
    """Computes TF-IDF vectors from a vocabulary of ``code``, ``kind``, ``term``, ``idf`` and a label column."""

    def __init__(
        self,
        vocabulary_df: DataFrame,
        label_col: str = "term",
        max_inline: int = MAX_INLINE_ENTRIES,
    ):
        entries_df = vocabulary_df.select(
            concat_ws("\t", "code", "kind", "term").alias("key"), label_col, "idf"
        )
        self._label = label_col
        self._dictionary = LookupTable(entries_df, "key", max_inline)

    def with_vector(self, documents_df: DataFrame) -> DataFrame:
        """Add ``vector``: the label, ``tf`` and L2-normalised ``weight`` of each vocabulary term in the document."""
        return self._with_hits(documents_df).select(
            *documents_df.columns, self._vector().alias("vector")
        )

    def weights(self, documents_df: DataFrame) -> DataFrame:
        """Return the vectors in long format: one row per document and term, with the term replacing ``content``."""
        return self._with_hits(documents_df).select(
            *documents_df.drop("content").columns, inline(self._vector())
        )

    def _with_hits(self, documents_df: DataFrame) -> DataFrame:
        def build_keys(model_prefix: Column) -> Column:
            return transform(
                terms(col("content")), lambda term: concat(model_prefix, term)
            )

        lookup_keys = bind_once(
            concat_ws("\t", "code", model_kind(), lit("")), build_keys
        )
        return self._dictionary.look_up(
            documents_df, lookup_keys, lambda _, entry: entry, "hits"
        )

    def _vector(self) -> Column:
        return bind_once(value_counts(array_compact("hits")), self._weigh)

    def _weigh(self, term_counts: Column) -> Column:
        def compute_tfidf(entry: Column) -> Column:
            return entry["count"] * entry["item"]["idf"]

        def build_element(entry: Column, norm: Column) -> Column:
            label = entry["item"][self._label]
            tf = entry["count"].cast("bigint")
            return struct(
                label.alias(self._label),
                tf.alias("tf"),
                (compute_tfidf(entry) / norm).alias("weight"),
            )

        sum_squares = aggregate(
            term_counts,
            lit(0.0),
            lambda acc, entry: acc + compute_tfidf(entry) * compute_tfidf(entry),
        )
        return bind_once(
            sqrt(sum_squares),
            lambda norm: transform(
                term_counts, lambda entry: build_element(entry, norm)
            ),
        )
