"""Queries that run the operators with production settings on a data directory's ``documents`` and ``embeddings``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, regexp_replace, sha2, trim

from airside.llm import (
    bpe,
    hamming,
    languages,
    mixing,
    near_duplicates,
    neighbours,
    quality,
    sharding,
    substrings,
    token_counts,
)
from airside.llm.vectors import select_valid_vectors
from airside.sources.tables import repartition_if_small, table_path

SOURCE_WEIGHTS = (1, 2, 3)
QUALITY_THRESHOLD = 0.3


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        _read_table(spark, data_dir, "documents"), data_dir, ["documents"], "doc_id"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate 10 nearest embeddings by Euclidean distance for every 100th id."""
    vectors = select_valid_vectors(_read_table(spark, data_dir, "embeddings"))
    nearest = neighbours.find_nearest_neighbours(
        neighbours.build_index(vectors), vectors.filter("id % 100 = 0")
    )
    return nearest.withColumnsRenamed({"id": "vec_id", "distance": "score"})


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """BPE-encode and decode each document, and return SHA-256 digests of the token ids and the decoded bytes."""
    encoded = bpe.encode_and_decode(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    digests = [
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]
    return encoded.select("doc_id", "n_tokens", *digests)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix whose source weights cycle through 1, 2, 3."""
    doc_sizes = read_documents(spark, data_dir).select(
        "doc_id", "source", mixing.word_count().alias("size")
    )
    mixed = mixing.mix_sources(doc_sizes, SOURCE_WEIGHTS, col("size"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def hamming_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact 10 nearest embeddings by Hamming distance between sign codes for every 50th id."""
    vectors = select_valid_vectors(_read_table(spark, data_dir, "embeddings"))
    codes = vectors.select("id", hamming.sign_code(col("vector")).alias("code"))
    return hamming.find_nearest_codes(
        codes, codes.filter("id % 50 = 0")
    ).withColumnRenamed("id", "vec_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained without the labels of the 20% holdout set."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    is_held_out = _in_fold(0, 5)
    model = quality.fit_quality_model(
        docs, _read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return quality.score_quality(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every repeated 35-word span and return a SHA-256 digest of each document's remaining words."""
    cleaned = substrings.remove_repeated_spans(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    normalised_text = trim(
        regexp_replace(
            coalesce("text", lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained without the 25% holdout set."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _in_fold(2, 4))
    model = languages.fit_language_model(docs.filter("NOT held_out"))
    return languages.identify_languages(
        docs.select("doc_id", "held_out", "text"), model
    ).drop("text")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to its near-duplicate cluster."""
    return near_duplicates.near_duplicate_classes(read_documents(spark, data_dir))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every document's unigram tokens."""
    return token_counts.count_tokens(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).drop("text")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to one of 256 shards."""
    return sharding.assign_shards(_read_table(spark, data_dir, "documents"))


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _in_fold(fold: int, n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold
