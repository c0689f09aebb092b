"""Exact top-k search over binary codes using multi-index hashing (Norouzi, Punjani and Fleet, 2014).

Each code is split into ``m`` 16-bit segments, with one hash table per segment. A search probes each table at radius 0,
then at radius 1, and so on. Any code still unvisited after step ``s`` differs from the query in more than ``s`` bits,
so the search can stop as soon as its ``k``-th smallest verified distance is at most ``s``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    get,
    lit,
    lpad,
    sequence,
    transform,
    unhex,
    when,
)

from airside.llm.arrays import lengths_to_offsets, concat_ranges, to_ragged_bytes
from airside.llm.vectors import search_in_blocks, smallest
from airside.operators.rows import all_not_null, first_per_key
from airside.sources.scratch import materialize

_SEGMENT_BITS = 16


def sign_code(vector: Column) -> Column:
    """Encode a vector as one bit per component, set if positive, packed most significant bit first."""

    def encode_byte(offset: Column) -> Column:
        bits = [
            when(get(vector, offset + bit_idx) > 0, 0x80 >> bit_idx).otherwise(0)
            for bit_idx in range(8)
        ]
        return lpad(F.hex(sum(bits)), 2, "0")

    offsets = F.filter(
        sequence(lit(0), array_size(vector), lit(8)), lambda i: i < array_size(vector)
    )
    return unhex(array_join(transform(offsets, encode_byte), ""))


def find_nearest_codes(
    codes: DataFrame,
    queries: DataFrame,
    k: int = 10,
    index_rows: int = 2**19,
    query_rows: int = 2**14,
) -> DataFrame:
    """Return the exact ``k`` nearest codes per query as ``query_id``, ``rank``, ``id`` and Hamming ``distance``.

    Both inputs need an integer ``id`` and a binary ``code``; other columns are ignored. Rows with a null id or code
    are dropped, and the rest are deduplicated by id, keeping the smallest code. Shorter codes are right-padded with
    zeros. A query never matches its own id, and ties are broken by ascending id. A query with fewer than ``k``
    candidates returns all of them, if any. Each task holds about ``index_rows`` codes and ``query_rows`` queries.
    """
    codes, queries = (
        materialize(
            first_per_key(
                df.select("id", "code").filter(all_not_null("id", "code")),
                ["id"],
                "code",
            ),
            "codes",
        )
        for df in (codes, queries)
    )
    neighbours_df = search_in_blocks(
        codes, queries, partial(_search_block, k=k), k, index_rows, query_rows
    )
    return neighbours_df.withColumn("distance", col("distance").cast("int"))


class _MultiIndexTables:
    """Index over one block of codes, with a table per segment that maps segment values to row indices."""

    def __init__(self, ids: np.ndarray, segments: np.ndarray):
        self._ids, self._segments = ids, segments
        self._rows = [np.argsort(values, kind="stable") for values in segments.T]
        self._bounds = [
            lengths_to_offsets(np.bincount(values, minlength=2**_SEGMENT_BITS))
            for values in segments.T
        ]
        masks = np.arange(2**_SEGMENT_BITS)
        self._masks = [
            masks[np.bitwise_count(masks) == radius]
            for radius in range(_SEGMENT_BITS + 1)
        ]
        self._is_met = np.zeros(len(ids), bool)

    def nearest(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        ids = np.empty(0, np.int64)
        distances = np.empty(0, np.int64)
        visited_rows = []
        for step in range(len(query) * _SEGMENT_BITS + 1):
            radius, table_idx = divmod(step, len(query))
            offsets = self._bounds[table_idx]
            buckets = self._masks[radius] ^ int(query[table_idx])
            rows = self._rows[table_idx][
                concat_ranges(offsets[buckets], offsets[buckets + 1] - offsets[buckets])
            ]
            rows = rows[~self._is_met[rows] & (self._ids[rows] != query_id)]
            self._is_met[rows] = True
            visited_rows.append(rows)

            new_distances = np.bitwise_count(self._segments[rows] ^ query).sum(
                axis=1, dtype=np.int64
            )
            is_near = new_distances <= (distances[-1] if len(ids) == k else np.inf)
            ids, distances = smallest(
                np.r_[ids, self._ids[rows[is_near]]],
                np.r_[distances, new_distances[is_near]],
                k,
            )
            if len(ids) == k and distances[-1] <= step:
                break
        self._is_met[np.concatenate(visited_rows)] = False
        return ids, distances


def _search_block(
    block: pa.Table, queries: pa.Table, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    n_bytes = max(
        1,
        *(
            pc.max(pc.binary_length(table["code"])).as_py()
            for table in (block, queries)
        ),
    )
    index = _MultiIndexTables(
        *_limit_duplicate_codes(
            block["id"].to_numpy(), _segments(block, n_bytes), k + 1
        )
    )
    for query_id, query in zip(queries["id"].to_numpy(), _segments(queries, n_bytes)):
        yield index.nearest(query_id, query, k)


def _segments(table: pa.Table, n_bytes: int) -> np.ndarray:
    data, offsets = to_ragged_bytes(table["code"].combine_chunks())
    padded = np.zeros((len(table), n_bytes + n_bytes % 2), np.uint8)
    padded[np.arange(padded.shape[1]) < np.diff(offsets)[:, None]] = data
    return padded.view(np.uint16)


def _limit_duplicate_codes(
    ids: np.ndarray, segments: np.ndarray, max_copies: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the ``max_copies`` smallest ids per code. Ties are broken by id, so the rest can never be returned."""
    order = np.lexsort((ids, *segments.T))
    keep_mask = np.ones(len(ids), bool)
    keep_mask[max_copies:] = (
        segments[order[max_copies:]] != segments[order[:-max_copies]]
    ).any(axis=1)
    return ids[order[keep_mask]], segments[order[keep_mask]]
