"""Tests that Python UDFs process long texts in small batches without truncation. All texts are synthetic."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import arrow_udf, col

from airside.functions import text
from airside.operators import lexicon
from airside.plans import topics
from airside.sources.tables import create_local_table


def test_long_texts_are_stemmed_in_small_batches(
    spark, odd_dir, tmp_path, output, monkeypatch
):
    def check_batch_size(batch: pa.Array) -> pa.Array:
        if batch.nbytes > 3_000_000:
            raise MemoryError(batch.nbytes)
        return batch

    monkeypatch.setattr(
        lexicon,
        "stems",
        lambda words: text.stems(arrow_udf(check_batch_size, "array<string>")(words)),
    )
    table_path = f"{tmp_path}/notes.parquet"
    word = "x" * 100
    pq.write_table(pa.table({"content": ["the" + f" {word}s" * 200] * 300}), table_path)
    scored_df = topics.dataset_aspect_sentiment(
        spark, odd_dir, table_path, "notes", output
    )
    assert [row.normalised for row in scored_df.collect()] == [
        " ".join([word] * 200)
    ] * 300


def test_stems_are_independent_of_batch_slice_boundaries(spark, monkeypatch):
    monkeypatch.setattr(text, "_WORDS_PER_SLICE", 3)
    word_lists = [
        None,
        ["delays"] * 7,
        [],
        ["seats", "cats"],
        None,
        ["ponies"],
        ["sized"] * 3,
        None,
    ]
    df = create_local_table(
        spark, [(words,) for words in word_lists], "words array<string>"
    ).coalesce(1)
    stemmed = [row[0] for row in df.select(text.stems(col("words"))).collect()]
    assert stemmed == [
        None,
        ["delai"] * 7,
        [],
        ["seat", "cat"],
        None,
        ["poni"],
        ["size"] * 3,
        None,
    ]
