"""Test the LLM queries and the corpus pipeline on the sample tables."""

from __future__ import annotations

import hashlib
import random
import struct
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count

import corpus_pipeline
from airside.llm import queries, statements
from airside.sources.tables import create_local_table
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    DOCUMENT_COLUMNS,
    EDGE_CASE_TEXTS,
    edited,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.llm.test_bpe import make_reference_encoder


def run_reference_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def schema_ddl(df) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


def read_stage_output(directory: str, name: str) -> dict[int, dict]:
    return {
        row["doc_id"]: row for row in pq.read_table(f"{directory}/{name}").to_pylist()
    }


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.hamming_neighbours, statements.HAMMING_NEIGHBOURS_SQL),
        (queries.repeated_span_removal, statements.REPEATED_SPAN_REMOVAL_SQL),
        (queries.document_classes, statements.DOCUMENT_CLASSES_SQL),
    ],
    ids=["hamming_neighbours", "repeated_span_removal", "document_classes"],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    result = query(spark, data_dir).toArrow()
    expected = run_reference_sql(data_dir, statement)
    assert (result.schema.names, result.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(result, expected)


def test_neighbours_have_high_recall(spark, data_dir):
    result_df = queries.embedding_neighbours(spark, data_dir)
    assert (
        schema_ddl(result_df)
        == "query_id bigint, rank int, vec_id bigint, score double"
    )
    actual = {(row.query_id, row.vec_id): row.score for row in result_df.collect()}
    expected = run_reference_sql(
        data_dir, statements.EUCLIDEAN_NEIGHBOURS_SQL
    ).to_pylist()
    hits = [
        actual.get((row["query_id"], row["vec_id"]))
        == pytest.approx(row["score"], 1e-12)
        for row in expected
    ]
    assert len(actual) == len(expected) and sum(hits) >= 0.95 * len(expected)


def test_bpe_digests_match_tiktoken(spark, data_dir):
    def compute_digests(doc: dict) -> dict:
        token_ids = reference_encode(doc["text"])
        return {
            "doc_id": doc["doc_id"],
            "n_tokens": len(token_ids),
            "ids_sha256": hashlib.sha256(
                struct.pack(f"<{len(token_ids)}I", *token_ids)
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256(doc["text"].encode()).hexdigest(),
        }

    reference_encode = make_reference_encoder()
    assert_same_rows(
        queries.bpe_digests(spark, data_dir),
        map(compute_digests, read_stage_output(data_dir, "documents.parquet").values()),
    )


def test_source_mix_meets_targets(spark, data_dir):
    result_df = queries.source_mix(spark, data_dir)
    docs = read_stage_output(data_dir, "documents.parquet")
    assert schema_ddl(result_df).startswith(
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint"
    )
    rows = result_df.collect()
    words_by_source = Counter()
    for row in rows:
        assert (
            row.size == len(split_words(docs[row.doc_id]["text"]))
            and 0 <= row.taken <= 3 * row.size
        )
        words_by_source[row.source] += row.taken
    assert len(rows) == len(docs) and all(
        words_by_source[row.source] == pytest.approx(row.target, 0.002) for row in rows
    )


def test_quality_accuracy_on_held_out_set(spark, data_dir):
    result_df = queries.quality_scores(spark, data_dir)
    labels = read_stage_output(data_dir, "labels.parquet")
    assert (
        schema_ddl(result_df)
        == "doc_id bigint, held_out boolean, score double, predicted int"
    )
    rows = result_df.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    correct = [
        row.predicted == labels[row.doc_id]["quality"]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(correct) >= 0.95 * len(correct)


def test_language_accuracy_on_held_out_set(spark, data_dir):
    result_df = queries.language_predictions(spark, data_dir)
    docs = read_stage_output(data_dir, "documents.parquet")
    assert (
        schema_ddl(result_df)
        == "doc_id bigint, held_out boolean, lang_pred string, score double"
    )
    rows = result_df.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    correct = [
        row.lang_pred == docs[row.doc_id]["lang"] for row in rows if row.held_out
    ]
    assert len(rows) == len(docs) and sum(correct) >= 0.98 * len(correct)


@pytest.mark.parametrize(
    "query", [queries.document_token_counts, queries.document_shards]
)
def test_returns_one_row_per_document(spark, data_dir, query):
    doc_ids = sorted(row.doc_id for row in query(spark, data_dir).collect())
    assert doc_ids == sorted(read_stage_output(data_dir, "documents.parquet"))


def test_pipeline_applies_every_stage(spark, tmp_path, output):
    rng = random.Random(19)
    languages = ["en", "de", "fr"] * 30
    unique_texts = [generate_text(rng, 150, lang) + "\n" for lang in languages]
    repeated_span = generate_text(rng, 60)
    texts_with_span = [
        f"{generate_text(rng, 99)} before{n} {repeated_span} after{n} {generate_text(rng, 99)}"
        for n in range(3)
    ]
    texts = [
        *unique_texts,
        unique_texts[0],
        edited(rng, unique_texts[1], 1),
        *texts_with_span,
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (
            doc_id,
            text,
            languages[doc_id] if doc_id < 80 else None,
            ["a", "b", None][doc_id % 3],
            text and len(text) or None,
        )
        for doc_id, text in enumerate(texts)
    ]
    docs_df = create_local_table(spark, [*rows, rows[5]], DOCUMENT_COLUMNS)
    docs_df = with_clashing_columns(
        docs_df, "score", "n_words", "size", "taken", "copy_no"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")

    encoded = corpus_pipeline.run(spark, str(tmp_path), output).collect()
    stages = [name for name, _ in corpus_pipeline.STAGES]
    assert all(
        spark.read.parquet(f"{output}/{name}").dtypes == docs_df.dtypes
        for name in stages[:-1]
    )
    lang_filtered, deduplicated, cleaned, _, _ = (
        read_stage_output(output, name) for name in stages
    )
    assert lang_filtered.keys() >= set(range(95)) and not lang_filtered.keys() & {
        95,
        96,
        97,
        99,
    }
    assert lang_filtered.keys() - deduplicated.keys() == {90, 91}
    assert all(
        cleaned[doc_id]["text"] == text for doc_id, text in enumerate(unique_texts)
    )
    for doc_id in (92, 93, 94):
        expected = texts[doc_id].replace(f"{repeated_span} ", "")
        assert (cleaned[doc_id]["text"], cleaned[doc_id]["n_chars"]) == (
            expected,
            len(expected),
        )

    reference_encode = make_reference_encoder()
    words_by_source = Counter()
    for row in encoded:
        assert row.token_ids == reference_encode(cleaned[row.doc_id]["text"]) and (
            row.score,
            row.size,
        ) == ("score", "size")
        words_by_source[row.source] += len(split_words(row.text))
    assert [
        6 * words_by_source[source] / words_by_source.total()
        for source in ("a", "b", None)
    ] == pytest.approx([1, 2, 3], abs=0.1)


@pytest.mark.parametrize(
    "name, n_rows",
    [
        ("language_id", 14),
        ("near_dedup", 9),
        ("substring_dedup", 20),
        ("source_mix", 16),
        ("bpe_encoding", 22),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, name, n_rows):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(20), 100_000)]
    rows = [
        (doc_id if doc_id % 3 else None, text, "en" if doc_id % 2 else None, None, None)
        for doc_id, text in enumerate(texts)
    ]
    docs_df = with_clashing_columns(
        create_local_table(spark, rows * 2, DOCUMENT_COLUMNS)
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "not read")
    assert result_df.dtypes[: len(docs_df.columns)] == docs_df.dtypes
    assert [row.others for row in result_df.collect()] == ["others"] * n_rows


def test_pipeline_handles_empty_input(spark, tmp_path):
    create_local_table(spark, [], DOCUMENT_COLUMNS).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert (
        corpus_pipeline.run(spark, str(tmp_path)).select(count("token_ids")).first()[0]
        == 0
    )
