"""Byte-level BPE encoding and decoding, using an in-memory DuckDB database per partition.

Each partition encodes a distinct word once. Words are expanded to one (token, position) row per byte, and a recursive
query merges each word's leftmost lowest-ranked pair until no pair is in the merge table. Decoding joins ids to the
vocabulary and concatenates their bytes in order. No shuffle is needed.

The query rewrites all of a word's rows for each merge, so long words are split into overlapping, bounded windows.
The result is exact: a token sequence is the encoding of its bytes if and only if every adjacent pair is the encoding
of its own bytes, so two windows can be spliced at any token they share at the same byte offset.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from airside.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    list_lengths,
    row_indices,
    concat_ranges,
    to_ragged_bytes,
    slice_by_budget,
)
from airside.llm.frames import column, sanitise_text, with_computed_columns
from airside.llm.vocabularies import read_ranks
from airside.llm.words import split_before_spaces

# The pre-tokenisation regex that the public byte-level vocabularies use to split text into words.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each row stores the next token. Each iteration drops the left row of the selected pair and updates the right one.
CONTRACT_PAIRS_SQL = """
WITH RECURSIVE state (word, place, token, follower, is_final) AS (
    SELECT word, place, token, lead(token) OVER (PARTITION BY word ORDER BY place), false FROM byte_rows
    UNION ALL (
        WITH best AS (
            SELECT word, min((merged::BIGINT << 32) + place) AS choice
            FROM state JOIN merges USING (token, follower)
            GROUP BY word
        ), chosen AS (
            SELECT word, (choice >> 32)::INTEGER AS merged, (choice & 4294967295)::INTEGER AS pair FROM best
        )
        SELECT word,
            CASE WHEN place > pair THEN place - 1 ELSE place END,
            CASE WHEN place = pair + 1 THEN merged ELSE token END,
            CASE WHEN place = pair - 1 THEN merged ELSE follower END,
            pair IS NULL
        FROM state LEFT JOIN chosen USING (word)
        WHERE NOT is_final AND place IS DISTINCT FROM pair
    )
)
SELECT word, token FROM state WHERE is_final ORDER BY word, place
"""

CONCATENATE_TOKENS_SQL = """
SELECT text, CASE WHEN count(digits) = count(*) THEN unhex(string_agg(digits, '' ORDER BY place)) END AS decoded
FROM token_rows LEFT JOIN vocabulary USING (token)
GROUP BY text
"""

# These sizes are for performance tuning and do not affect results.
WINDOW_BYTES, OVERLAP_BYTES = 256, 64
_ROWS_PER_CONTRACTION = 1_500_000
_ROWS_PER_DECODE_BATCH = 100_000
_REMEMBERED_BYTES = 12 * 1024 * 1024


def encode(
    df: DataFrame, ranks_path: str | None = None, text_column: str = "text"
) -> DataFrame:
    """Encode each text in full and add ``token_ids`` and ``n_tokens``, replacing existing columns with those names.

    No special tokens are used. Null or empty text produces no tokens, and invalid UTF-8 is treated as replacement
    characters. Rows are encoded independently, so duplicate rows get identical ids and empty input gives empty output.
    """
    tables = _BpeTables.read(ranks_path)
    schema = "token_ids array<int>, n_tokens bigint"
    return with_computed_columns(
        df, lambda: _BpeCodec(tables).encode, schema, text=sanitise_text(text_column)
    )


def decode(
    df: DataFrame, ranks_path: str | None = None, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary ``decoded`` column, replacing any existing column with that name.

    A null or empty list decodes to empty bytes. A list containing a null or unknown id decodes to null.
    """
    tables = _BpeTables.read(ranks_path)
    ids = column(ids_column).cast("array<bigint>")
    return with_computed_columns(
        df, lambda: _BpeCodec(tables).decode, "decoded binary", token_ids=ids
    )


def encode_and_decode(
    df: DataFrame, ranks_path: str | None = None, text_column: str = "text"
) -> DataFrame:
    """Run ``encode`` and ``decode`` in one pass, to audit what a training job will read.

    Adds ``n_tokens``, ``decoded`` and ``packed_ids`` (the ids as little-endian unsigned 32-bit integers).
    """
    tables = _BpeTables.read(ranks_path)
    schema = "packed_ids binary, n_tokens bigint, decoded binary"
    return with_computed_columns(
        df,
        lambda: _BpeCodec(tables).encode_and_decode,
        schema,
        text=sanitise_text(text_column),
    )


class _BpeTables(NamedTuple):
    vocabulary: pa.Table
    merges: pa.Table

    @staticmethod
    def read(path: str | None) -> _BpeTables:
        ranks = read_ranks(path)
        merges = [
            (ranks[piece[:split_index]], ranks[piece[split_index:]], rank)
            for piece, rank in ranks.items()
            for split_index in range(1, len(piece))
            if piece[:split_index] in ranks and piece[split_index:] in ranks
        ]
        return _BpeTables(
            pa.table(
                {"token": pa.array(ranks.values(), pa.int32()), "piece": list(ranks)}
            ),
            pa.table(
                list(np.array(merges, np.int32).reshape(-1, 3).T),
                ["token", "follower", "merged"],
            ),
        )


class _BpeCodec:
    """Per-partition BPE codec with its own DuckDB connection and a cache of encoded words."""

    def __init__(self, tables: _BpeTables):
        self._pieces = tables.vocabulary["piece"]
        self._tokens = tables.vocabulary["token"].combine_chunks()
        self._lengths = dict(
            zip(self._tokens.to_pylist(), pc.binary_length(self._pieces).to_pylist())
        )
        single_bytes = pa.array([bytes([byte]) for byte in range(256)])
        self._byte_tokens = self._tokens.take(
            pc.index_in(single_bytes, self._pieces.combine_chunks())
        ).to_numpy()
        self._find_words = regex.compile(SPLIT_PATTERN).findall
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.from_arrow(tables.merges).create("merges")
        self._database.from_arrow(tables.vocabulary).select(
            "token, hex(piece) AS digits"
        ).create("vocabulary")
        self._forget()

    def encode(self, batch: pa.RecordBatch) -> dict:
        chunks = split_before_spaces(batch["text"])
        distinct_chunks, chunk_indices = chunks.distinct()
        chunk_texts = distinct_chunks.view(pa.string()).to_numpy(zero_copy_only=False)
        words = pa.array(
            map(self._find_words, chunk_texts),
            pa.list_(pa.binary()),
            size=len(chunk_texts),
        )
        chunk_token_ids = _concat_lists(
            self._ids_of(words.flatten()), words.offsets.to_numpy()
        )
        ids = _concat_lists(chunk_token_ids.take(chunk_indices), chunks.bounds)
        return {"token_ids": ids, "n_tokens": list_lengths(ids)}

    def decode(self, batch: pa.RecordBatch) -> dict:
        ids = batch["token_ids"]
        parts = [
            self._bytes_of(ids[part])
            for part in slice_by_budget(list_lengths(ids), _ROWS_PER_DECODE_BATCH)
        ]
        return {"decoded": pa.concat_arrays(parts)}

    def encode_and_decode(self, batch: pa.RecordBatch) -> dict:
        encoded = self.encode(batch)
        ids = encoded["token_ids"]
        packed = to_binary_array(
            ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy().astype(np.int64)
        )
        return {"packed_ids": packed, "n_tokens": encoded["n_tokens"]} | self.decode(
            pa.record_batch(encoded)
        )

    def _forget(self) -> None:
        """Reset the cache to the vocabulary. A word in the vocabulary maps directly to its token, bypassing merges."""
        self._known_words = self._pieces.combine_chunks()
        self._known_ids = to_list_array(self._tokens, np.arange(len(self._tokens) + 1))

    def _ids_of(self, words: pa.BinaryArray) -> pa.ListArray:
        if self._known_words.nbytes + self._known_ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        cache_indices = pc.index_in(words, self._known_words)
        uncached = words.filter(cache_indices.is_null()).unique()
        uncached = uncached.take(pc.sort_indices(pc.binary_length(uncached)))
        n_short = np.searchsorted(
            pc.binary_length(uncached).to_numpy(), WINDOW_BYTES, "right"
        )
        long_words = uncached[n_short:].to_pylist()
        windows = list(
            {
                word[start : start + WINDOW_BYTES]
                for word in long_words
                for start in _window_starts(word)
            }
        )
        ids = self._contract(
            pa.concat_arrays([uncached[:n_short], pa.array(windows, pa.binary())])
        )
        ids_by_window = dict(zip(windows, ids[n_short:].to_pylist()))
        spliced = pa.array(
            [self._splice(word, ids_by_window) for word in long_words], ids.type
        )

        cache_indices = pc.coalesce(
            cache_indices, pc.add(pc.index_in(words, uncached), len(self._known_words))
        )
        self._known_words = pa.concat_arrays([self._known_words, uncached])
        self._known_ids = pa.concat_arrays([self._known_ids, ids[:n_short], spliced])
        return self._known_ids.take(cache_indices)

    def _splice(self, word: bytes, ids_by_window: dict[bytes, list[int]]) -> list[int]:
        """Splice a word's encoded windows together at shared tokens.

        A window that starts inside a run such as ``=====`` may be misaligned with the preceding tokens and share none.
        It is then re-encoded from an earlier token boundary, doubling the lookback on each retry.
        """
        tokens, offsets = [], []
        for start in _window_starts(word):
            stop, lookback = start + WINDOW_BYTES, 2
            while True:
                window = word[start:stop]
                if window not in ids_by_window:
                    ids_by_window[window] = self._contract(pa.array([window]))[
                        0
                    ].as_py()
                ids = ids_by_window[window]
                new_offsets = list(
                    accumulate(map(self._lengths.get, ids[:-1]), initial=start)
                )
                overlap = {
                    (offsets[i], tokens[i]): i
                    for i in range(bisect_left(offsets, start), len(offsets))
                }
                matches = [
                    (overlap[key], i)
                    for i, key in enumerate(zip(new_offsets, ids))
                    if key in overlap
                ]
                if matches or start == 0:
                    break
                start, lookback = offsets[-min(lookback, len(offsets))], 2 * lookback
            n_kept, n_skipped = matches[0] if matches else (0, 0)
            tokens[n_kept:], offsets[n_kept:] = ids[n_skipped:], new_offsets[n_skipped:]
        return tokens

    def _contract(self, windows: pa.BinaryArray) -> pa.ListArray:
        parts = slice_by_budget(
            pc.binary_length(windows).to_numpy().astype(np.int64) ** 2,
            _ROWS_PER_CONTRACTION,
        )
        return pa.chunked_array(
            [self._query(windows[part]) for part in parts], self._known_ids.type
        ).combine_chunks()

    def _query(self, windows: pa.BinaryArray) -> pa.ListArray:
        data, offsets = to_ragged_bytes(windows)
        lengths = np.diff(offsets)
        word_indices = row_indices(lengths).astype(np.int32)
        positions = concat_ranges(0, lengths).astype(np.int32)
        self._database.register(
            "byte_rows",
            pa.table(
                {
                    "word": word_indices,
                    "place": positions,
                    "token": self._byte_tokens[data],
                }
            ),
        )
        result = self._database.sql(CONTRACT_PAIRS_SQL).fetchnumpy()
        return to_list_array(
            result["token"], lengths_to_offsets(np.bincount(result["word"]))
        )

    def _bytes_of(self, ids: pa.ListArray) -> pa.BinaryArray:
        text_indices = row_indices(list_lengths(ids)).astype(np.int32)
        positions = np.arange(len(text_indices), dtype=np.int32)
        self._database.register(
            "token_rows",
            pa.table(
                {"text": text_indices, "place": positions, "token": ids.flatten()}
            ),
        )
        decoded = dict(self._database.sql(CONCATENATE_TOKENS_SQL).fetchall())
        return pa.array([decoded.get(i, b"") for i in range(len(ids))], pa.binary())


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return to_list_array(lists.values, lists.offsets.to_numpy()[offsets])


def _window_starts(word: bytes) -> range:
    return range(0, max(len(word) - OVERLAP_BYTES, 1), WINDOW_BYTES - OVERLAP_BYTES)
