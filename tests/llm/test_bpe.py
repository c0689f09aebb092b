"""Test BPE encoding against tiktoken and verify that decoding round-trips exactly."""

from __future__ import annotations

import base64
import random
import struct

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql.functions import lit, unhex

from airside.llm import bpe
from airside.llm.vocabularies import read_ranks
from airside.sources.tables import create_local_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    keeps_clashing_columns,
    generate_text,
    make_texts_df,
    with_clashing_columns,
)


def make_reference_encoder(path: str | None = None):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=read_ranks(path),
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


def write_ranks(directory, merged_tokens: list[bytes]) -> str:
    tokens = [bytes([byte]) for byte in range(256)] + merged_tokens
    path = directory / "ranks.tiktoken"
    path.write_bytes(
        b"".join(
            b"%s %d\n" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )
    return str(path)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(2)
    alphabet = "aab ts'  \n\t\r  　 \u0085\x1cé1٣.…あ東🙂"
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(600)
    ]
    window = bpe.WINDOW_BYTES
    long_words = [
        "a" * window,
        "a" * (window + 1),
        " " * 999,
        "=" * 50_001,
        generate_text(rng, 9000).replace(" ", ""),
    ]
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *random_texts,
        *long_words,
        generate_text(rng, 150_000, "de"),
    ]


def test_encode_matches_tiktoken_and_round_trips(spark, texts):
    reference_encode = make_reference_encoder()
    for row, text in zip(
        collect_sorted_by_id(bpe.decode(bpe.encode(make_texts_df(spark, texts)))),
        texts,
        strict=True,
    ):
        assert (row.token_ids, row.n_tokens) == (
            reference_encode(text),
            len(row.token_ids),
        )
        assert row.decoded == (text or "").encode()


def test_encode_and_decode_packs_ids_and_round_trips(spark, texts):
    reference_encode = make_reference_encoder()
    for row, text in zip(
        collect_sorted_by_id(bpe.encode_and_decode(make_texts_df(spark, texts))),
        texts,
        strict=True,
    ):
        assert row.packed_ids == struct.pack(
            f"<{row.n_tokens}I", *reference_encode(text)
        )
        assert row.decoded == (text or "").encode()


def test_merges_leftmost_lowest_rank_pair_first(spark, tmp_path):
    # Synthetic vocabulary where long tokens have higher merge priority than their parts and one is unreachable by merging.
    path = write_ranks(tmp_path, [b"aba", b"aaa", b"bab", b"ab", b"aa", b"ba", b"bbbb"])
    rng = random.Random(3)
    texts = [
        "bbbb",
        *[
            "".join(rng.choices("ab", k=length))
            for length in [*range(1, 60), 250, 300, 2000]
        ],
    ]
    result = collect_sorted_by_id(bpe.encode(make_texts_df(spark, texts), path))
    assert [row.token_ids for row in result] == list(
        map(make_reference_encoder(path), texts)
    )


@pytest.mark.parametrize(("window", "overlap"), [(4, 1), (9, 4), (16, 3)])
def test_token_ids_are_independent_of_window_size(
    tmp_path, monkeypatch, window, overlap
):
    monkeypatch.setattr(bpe, "WINDOW_BYTES", window)
    monkeypatch.setattr(bpe, "OVERLAP_BYTES", overlap)
    rng = random.Random(window)
    # Synthetic vocabulary with randomly ordered ranks and tokens longer than the overlap.
    merged_tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 7))) for _ in range(80)
    )
    path = write_ranks(tmp_path, list(merged_tokens))
    texts = [
        "".join(rng.choice("ab") * rng.choice([1, 1, 2, 11]) for _ in range(n))
        for n in range(1, 30)
    ]
    encoded = bpe._BpeCodec(bpe._BpeTables.read(path)).encode(
        pa.record_batch({"text": texts})
    )
    assert encoded["token_ids"].to_pylist() == list(
        map(make_reference_encoder(path), texts)
    )


def test_word_cache_eviction_does_not_change_token_ids(spark, settings, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_BYTES", 0)
    texts = [generate_text(random.Random(seed % 5), 50) for seed in range(20)]
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        result = collect_sorted_by_id(bpe.encode(make_texts_df(spark, texts)))
    assert [row.token_ids for row in result] == list(
        map(make_reference_encoder(), texts)
    )


def test_unknown_ids_decode_to_null(spark):
    hello_ids = make_reference_encoder()("hello")
    id_lists = [hello_ids, None, [], [*hello_ids, 10**6], [None], [-1]]
    result = collect_sorted_by_id(
        bpe.decode(
            create_local_table(
                spark, enumerate(id_lists), "doc_id bigint, token_ids array<int>"
            )
        )
    )
    assert [row.decoded for row in result] == [b"hello", b"", b"", None, None, None]


def test_handles_empty_input_invalid_utf8_and_clashing_columns(spark):
    assert bpe.decode(bpe.encode(make_texts_df(spark, []))).collect() == []
    # Synthetic byte sequence that is not valid UTF-8.
    invalid_df = spark.range(1).select(
        lit(None).alias("doc_id"), unhex(lit("61FF62")).cast("string").alias("text")
    )
    result_df = bpe.encode_and_decode(
        with_clashing_columns(invalid_df, "n_tokens")
    ).drop("text")
    assert result_df.first().decoded.decode() == "a\N{REPLACEMENT CHARACTER}b"
    assert (
        keeps_clashing_columns(result_df) and result_df.columns.count("n_tokens") == 1
    )
