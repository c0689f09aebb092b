"""Language processing for raw customer texts: language detection, stemming, chunking and translation."""

from __future__ import annotations

import pkgutil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from airside.functions.text import chunk_text, stems, words
from airside.operators.rows import union_by_name
from airside.operators.translation import (
    GLOSSARY_SCHEMA,
    MAX_CHUNK_LENGTH,
    translate_with_glossary,
    translate,
    travel_glossary,
)
from airside.operators.voice import COMMENTS, POSTS, REVIEWS
from airside.plans.voice import CustomerTexts
from airside.sources.tables import read_from_location

__all__ = ["text_language", "stem_vocabulary", "text_chunks", "text_translation"]

_TEXT_COLUMNS = {POSTS: "content", COMMENTS: "content", REVIEWS: "review"}


def text_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the language of each raw post, comment and review from its function words."""
    texts = CustomerTexts(spark, data_dir)
    return texts.lexicon.with_language(_union_texts(texts), "text").drop("text")


def stem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stem and frequency of each distinct word in raw titles and bodies, excluding stop words."""
    texts = CustomerTexts(spark, data_dir)
    titles = [
        texts.delivered(kind).select(col("title").alias("text"))
        for kind in (POSTS, REVIEWS)
    ]
    tokens = union_by_name([_union_texts(texts), *titles]).select(
        explode(words(col("text"))).alias("word")
    )
    word_counts = tokens.groupBy("word").agg(count("*").alias("n_occurrences"))
    vocabulary = word_counts.join(texts.lexicon.stop_words, "word", "left_anti")
    return vocabulary.select(
        "word", stems(array("word"))[0].alias("stem"), "n_occurrences"
    )


def text_chunks(
    spark: SparkSession, data_dir: str, limit: int = MAX_CHUNK_LENGTH
) -> DataFrame:
    """Split each raw text into chunks of at most ``limit`` characters, at spaces where possible."""
    exploded_chunks = posexplode(chunk_text(col("text"), limit)).alias(
        "offset", "chunk"
    )
    chunks = _union_texts(CustomerTexts(spark, data_dir)).select(
        "kind", "arrival_no", exploded_chunks
    )
    return chunks.select(
        "kind", "arrival_no", (col("offset") + 1).alias("chunk_no"), "chunk"
    )


def text_translation(
    spark: SparkSession,
    data_dir: str,
    glossary: str | None = None,
    translator: str | None = None,
) -> DataFrame:
    """Translate raw non-English titles and bodies, falling back to the original text on failure.

    ``glossary`` is the location of a table with ``lang``, ``word`` and ``english`` columns; the default covers only
    about a hundred travel words. Alternatively, ``translator`` is a ``module:function`` reference to a callable that
    takes a text chunk and its language, typically a translation service client. The ``field`` column distinguishes
    titles from bodies. A title too short for language detection inherits the language of its body.
    """
    texts = CustomerTexts(spark, data_dir)
    records = union_by_name(
        texts.delivered(kind).withColumns({"kind": lit(kind), "body": col(body_column)})
        for kind, body_column in _TEXT_COLUMNS.items()
    ).select("kind", "arrival_no", "title", "body")
    for field in ("title", "body"):
        detected = texts.lexicon.with_language(records, field)
        records = detected.select(*records.columns, col("lang").alias(f"{field}_lang"))

    def build_field_struct(field: str) -> Column:
        lang = coalesce(f"{field}_lang", "body_lang")
        return struct(
            lit(field).alias("field"), col(field).alias("text"), lang.alias("lang")
        )

    title_and_body = array(build_field_struct("title"), build_field_struct("body"))
    body_only = array(build_field_struct("body"))
    fields = inline(when(col("kind") == COMMENTS, body_only).otherwise(title_and_body))
    flagged = records.select("kind", "arrival_no", fields).withColumn(
        "is_english", col("lang").eqNullSafe("en")
    )
    if translator:
        translated = translate(flagged, pkgutil.resolve_name(translator))
    else:
        translated = translate_with_glossary(
            flagged,
            (
                read_from_location(spark, glossary, GLOSSARY_SCHEMA)
                if glossary
                else travel_glossary(spark)
            ),
        )
    return translated.drop("is_english").withColumnRenamed("text", "original")


def _union_texts(texts: CustomerTexts) -> DataFrame:
    return union_by_name(
        texts.delivered(kind).select(
            lit(kind).alias("kind"), "arrival_no", col(body_column).alias("text")
        )
        for kind, body_column in _TEXT_COLUMNS.items()
    )
