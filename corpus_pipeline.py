"""From raw documents to a tokenized training mix.

Each stage takes a session, the previous stage's output and the data directory. Its result is materialized as
Parquet, so losing an executor only requires recomputing part of one stage. All stages accept texts of any
length, pass through extra columns regardless of name, and return an empty DataFrame for empty input.

    python corpus_pipeline.py DATA_DIR OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from airside.llm import bpe, languages, mixing, near_duplicates, substrings
from airside.llm.frames import column
from airside.llm.queries import SOURCE_WEIGHTS, read_documents
from airside.session import build_session
from airside.sources.scratch import scratch_path
from airside.sources.sinks import write_parquet

MIN_LANGUAGE_SCORE = 0.8

_OPERATOR_INPUT_COLUMNS = ("doc_id", "text", "source")


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents, and drop documents with no letters or a low score.

    Null and empty texts are dropped, as are ties between languages. ``lang`` may be null, but if no document is
    labelled there is no training data and the result is empty. Duplicate rows are kept or dropped together.
    """
    identified = languages.identify_languages(
        _pack_passthrough_columns(docs), languages.fit_language_model(docs)
    )
    return identified.filter(col("score") >= MIN_LANGUAGE_SCORE).select(
        _unpack_passthrough_columns(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near duplicates.

    Null IDs sort last. Duplicate rows are kept once, and null and empty texts form a single cluster.
    """
    return near_duplicates.drop_near_duplicates(docs)


def remove_repeated_spans(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated spans, update ``n_chars``, and drop documents that become empty as a result.

    Null, empty and short texts are unchanged. For duplicate rows of 35 words or more, every copy is dropped.
    """
    cleaned = substrings.remove_repeated_spans(_pack_passthrough_columns(docs))
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(
        col("others.n_chars")
    )
    updated = cleaned.withColumn("others", col("others").withField("n_chars", n_chars))
    return updated.filter("n_removed = 0 OR n_removed < n_words").select(
        _unpack_passthrough_columns(docs)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample whole documents to match source weights that cycle through 1, 2 and 3.

    A null source sorts last. Null and empty texts are dropped, and duplicate rows are counted separately.
    """
    return mixing.materialise_mix(
        mixing.mix_sources(_pack_passthrough_columns(docs), SOURCE_WEIGHTS)
    ).select(_unpack_passthrough_columns(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the ``token_ids`` and ``n_tokens`` columns. Null and empty texts have no tokens."""
    return bpe.encode(docs)


STAGES = [
    ("language_id", keep_identified),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_spans),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to ``<output>/<stage name>``."""
    docs = read_documents(spark, sf_dir)
    output = output or scratch_path(spark, "corpus")
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, sf_dir), f"{output}/{name}")
    return docs


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Pack the columns that no operator reads into a struct, so that operators cannot overwrite them."""
    passthrough_columns = [
        name for name in docs.columns if name not in _OPERATOR_INPUT_COLUMNS
    ]
    return docs.select(
        *_OPERATOR_INPUT_COLUMNS,
        struct(*map(column, passthrough_columns)).alias("others"),
    )


def _unpack_passthrough_columns(docs: DataFrame) -> list[Column]:
    return [
        (
            col(name)
            if name in _OPERATOR_INPUT_COLUMNS
            else col("others")[name].alias(name)
        )
        for name in docs.columns
    ]


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder for the results of the stages")
    options = parser.parse_args()
    run(build_session(), options.data_dir, options.output)
