"""Approximate nearest neighbour search with randomly rotated one-bit codes (RaBitQ; Gao and Long, SIGMOD 2024).

Each vector's offset from the centroid is randomly rotated and quantized to its sign bits. Two scalars are stored with
the code: ``length``, the offset's norm, and ``alignment``, the cosine between the offset and its sign vector. Popcounts
then estimate the inner product with a query, and the alignment bounds the estimation error. Exact distances are only
computed for vectors that this bound cannot prune.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size, xxhash64

from airside.llm.arrays import to_binary_array, list_lengths, to_ragged_bytes
from airside.llm.frames import with_computed_columns
from airside.llm.vectors import to_matrix, search_in_blocks, smallest
from airside.sources.scratch import materialize

_QUERY_BITS = 4
_VALUES_PER_BLOCK = 2**21


class Quantizer(NamedTuple):
    """One-bit quantizer. ``rotation`` has orthonormal rows and one column per code bit (a multiple of 64)."""

    centroid: np.ndarray
    rotation: np.ndarray

    def offsets(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.centroid) @ self.rotation

    def encode(self, batch: pa.RecordBatch) -> dict:
        offsets = self.offsets(to_matrix(batch["vector"], len(self.centroid)))
        norms = np.linalg.norm(offsets, axis=1)
        n_bits = offsets.shape[1]
        sign_projections = np.abs(offsets).sum(axis=1) / math.sqrt(n_bits)
        return {
            "code": to_binary_array(
                np.packbits(offsets > 0), np.arange(len(offsets) + 1) * n_bits // 8
            ),
            "length": norms,
            "alignment": np.divide(
                sign_projections, norms, out=np.ones_like(norms), where=norms > 0
            ).clip(max=1),
        }


class OneBitIndex(NamedTuple):
    """Quantized vector index. ``rows`` has columns ``id``, ``vector``, ``code``, ``length`` and ``alignment``."""

    quantizer: Quantizer
    rows: DataFrame


def build_index(
    vectors: DataFrame, sample_rows: int = 4096, seed: int = 0
) -> OneBitIndex:
    """Build an index over the output of ``select_valid_vectors``.

    The centroid is estimated from ``sample_rows`` vectors, sampled by id hash. The index uses the most common
    dimension in the sample; vectors of any other dimension are excluded.
    """
    vectors = materialize(vectors, "vectors")
    sample = (
        vectors.orderBy(xxhash64("id"), "id")
        .limit(sample_rows)
        .toArrow()["vector"]
        .combine_chunks()
    )
    dim = int(np.bincount(list_lengths(sample), minlength=1).argmax())
    sample = to_matrix(sample.filter(list_lengths(sample) == dim), dim)
    gaussian = np.random.default_rng(seed).standard_normal(
        (64 * math.ceil(dim / 64), dim)
    )
    quantizer = Quantizer(
        sample.sum(axis=0) / max(len(sample), 1), np.linalg.qr(gaussian)[0].T
    )
    encoded = with_computed_columns(
        vectors.filter(size("vector") == dim),
        lambda: quantizer.encode,
        "code binary, length double, alignment double",
        vector=col("vector"),
    )
    return OneBitIndex(quantizer, materialize(encoded, "one-bit-index"))


def find_nearest_neighbours(
    index: OneBitIndex,
    queries: DataFrame,
    k: int = 10,
    confidence: float = 2.5,
    block_rows: int | None = None,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours as ``query_id``, ``rank``, ``id`` and ``distance``.

    ``queries`` is the output of ``select_valid_vectors``. Distances are Euclidean and exact in double precision. A
    vector is pruned if its estimate exceeds the current ``k``-th distance by more than ``confidence`` standard errors.
    A query never matches the row with its own id, and ties go to the smaller id. If there are fewer than ``k``
    candidates, all are returned. A query with no candidates, or a different dimension from the index, returns no rows.
    """
    dim = len(index.quantizer.centroid)
    block_rows = block_rows or _VALUES_PER_BLOCK // max(dim, 1)
    search = partial(
        _search_block, quantizer=index.quantizer, k=k, confidence=confidence
    )
    return search_in_blocks(
        index.rows,
        queries.filter(size("vector") == dim),
        search,
        k,
        block_rows,
        block_rows,
    )


def _search_block(
    block: pa.Table, queries: pa.Table, quantizer: Quantizer, k: int, confidence: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    dim, n_bits = quantizer.rotation.shape
    ids, norms, alignment = (
        block[name].to_numpy() for name in ("id", "length", "alignment")
    )
    vectors = to_matrix(block["vector"], dim)
    codes = (
        to_ragged_bytes(block["code"].combine_chunks())[0]
        .view(np.uint64)
        .reshape(len(ids), -1)
    )
    popcounts = np.bitwise_count(codes).sum(axis=1, dtype=np.int64)
    scale = norms / alignment
    code_variance = (1 - alignment**2) / (n_bits - 1)

    for query_id, query in zip(
        queries["id"].to_numpy(), to_matrix(queries["vector"], dim)
    ):
        offset = quantizer.offsets(query)
        inner_products, query_variance = _estimate_inner_products(
            codes, popcounts, offset
        )
        estimates = norms**2 + offset @ offset - 2 * scale * inner_products
        std_errors = (
            2 * scale * np.sqrt(offset @ offset * code_variance + query_variance)
        )
        estimates[ids == query_id] = np.inf

        shortlist = np.argpartition(estimates, min(4 * k, len(ids) - 1))[: 4 * k]
        sq_distances = np.sort(
            _squared_distances(vectors[shortlist[ids[shortlist] != query_id]], query)
        )
        cutoff = sq_distances[k - 1] * (1 + 1e-9) if len(sq_distances) >= k else np.inf
        is_candidate = estimates - confidence * std_errors <= cutoff
        is_candidate[shortlist] = True
        rerank_indices = np.flatnonzero(is_candidate & (ids != query_id))
        yield smallest(
            ids[rerank_indices],
            np.sqrt(_squared_distances(vectors[rerank_indices], query)),
            k,
        )


def _estimate_inner_products(
    codes: np.ndarray, popcounts: np.ndarray, offset: np.ndarray
) -> tuple[np.ndarray, float]:
    """Quantize ``offset`` and return its inner products with the unit-norm codes, plus the quantization variance."""
    min_value, n_bits = offset.min(), len(offset)
    step = (offset.max() - min_value) / (2**_QUERY_BITS - 1) or 1.0
    levels = np.round((offset - min_value) / step).astype(np.int64)
    masked_level_sums = np.zeros(len(codes), np.int64)
    for bit in range(_QUERY_BITS):
        bit_plane = np.packbits(levels >> bit & 1).view(np.uint64)
        masked_level_sums += (
            np.bitwise_count(codes & bit_plane).sum(axis=1, dtype=np.int64) << bit
        )
    inner_products = step * (2 * masked_level_sums - levels.sum()) + min_value * (
        2 * popcounts - n_bits
    )
    return inner_products / math.sqrt(n_bits), float(
        np.mean((min_value + step * levels - offset) ** 2)
    )


def _squared_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.square(vectors - query).sum(axis=1)
