"""Test Euclidean and Hamming nearest-neighbour search against a brute-force reference."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from airside.llm import neighbours
from airside.llm.hamming import find_nearest_codes, sign_code
from airside.llm.neighbours import build_index, find_nearest_neighbours
from airside.llm.vectors import select_valid_vectors
from airside.sources.tables import create_local_table
from tests.llm.corpora import with_clashing_columns


def make_vectors_df(spark, rows):
    df = create_local_table(
        spark, rows, "vec_id bigint, embedding array<float>"
    ).repartition(3)
    return select_valid_vectors(with_clashing_columns(df, "vector", "code"))


def brute_force_top_k(points: dict, query_ids, distance_fn, k: int = 10) -> list[tuple]:
    result = []
    for query_id in query_ids:
        candidates = sorted(
            (distance_fn(points[query_id], point), id_)
            for id_, point in points.items()
            if id_ != query_id
        )
        result += [
            (query_id, rank, id_, distance)
            for rank, (distance, id_) in enumerate(candidates[:k], 1)
        ]
    return result


def differing_bits(one: bytes, other: bytes) -> int:
    return (int.from_bytes(one, "little") ^ int.from_bytes(other, "little")).bit_count()


@pytest.mark.parametrize("width, block_rows", [(64, None), (100, 400), (3, None)])
def test_recall_and_exact_distances(spark, width, block_rows):
    rng = np.random.default_rng(width)
    matrix = rng.standard_normal((3000, width)) * rng.uniform(0.5, 2, (3000, 1)) + 5
    matrix[1000:1500] = matrix[1000] + rng.standard_normal((500, width)) * 0.01
    matrix[2000:] = matrix[2000]
    points = dict(enumerate(matrix.astype(np.float32).tolist()))
    vectors_df = make_vectors_df(spark, points.items())
    actual = find_nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("id % 50 = 0"), block_rows=block_rows
    ).collect()

    expected = brute_force_top_k(points, range(0, 3000, 50), math.dist)
    hits = {(row.query_id, row.id) for row in actual} & {
        (query_id, id_) for query_id, _, id_, _ in expected
    }
    assert len(actual) == len(expected) and len(hits) >= 0.98 * len(expected)
    assert all(
        row.distance
        == pytest.approx(math.dist(points[row.query_id], points[row.id]), 1e-12)
        for row in actual
    )
    assert sorted(actual) == sorted(
        actual, key=lambda row: (row.query_id, row.distance, row.id)
    )


def test_error_bounds_prune_most_exact_distance_computations(spark, monkeypatch):
    matrix = np.random.default_rng(1).standard_normal((5000, 256))
    index = build_index(make_vectors_df(spark, enumerate(matrix.tolist())))
    candidate_counts = []
    original_distances = neighbours._squared_distances

    def spy_distances(candidates, query):
        candidate_counts.append(len(candidates))
        return original_distances(candidates, query)

    monkeypatch.setattr(neighbours, "_squared_distances", spy_distances)
    block = index.rows.toArrow()
    list(neighbours._search_block(block, block[:20], index.quantizer, 10, 2.5))
    assert sum(candidate_counts) < 0.3 * 20 * 5000


def test_invalid_vectors_are_excluded(spark):
    valid = {0: [1.0, 0.0], 1: [0.0, 1.0], 2: [0.0, -1.0], 3: [1.0, 0.0]}
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *valid.items(),
        *valid.items(),
        (1, [5.0, 5.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid, 10),
    ]
    vectors_df = make_vectors_df(spark, rows)
    actual = find_nearest_neighbours(build_index(vectors_df), vectors_df).collect()
    assert sorted(map(tuple, actual)) == brute_force_top_k(valid, valid, math.dist)


@pytest.mark.parametrize("rows", [[], [(0, None)], [(0, [1.0, 2.0])]])
def test_returns_no_neighbours_for_fewer_than_two_vectors(spark, rows):
    vectors_df = make_vectors_df(spark, rows)
    codes_df = vectors_df.select("id", sign_code(col("vector")).alias("code"))
    assert (
        find_nearest_neighbours(build_index(vectors_df), vectors_df).collect()
        == find_nearest_codes(codes_df, codes_df).collect()
        == []
    )


@pytest.mark.parametrize(
    "n_bytes, index_rows, query_rows",
    [(8, 2000, 40), (5, 500, 20), (1, 900, 50), (32, 2000, 30)],
)
def test_hamming_search_is_exact(spark, n_bytes, index_rows, query_rows):
    rng = random.Random(n_bytes)
    duplicate_code = rng.randbytes(n_bytes)
    points = {
        id_: duplicate_code if id_ % 3 == 0 else rng.randbytes(n_bytes)
        for id_ in range(2000)
    }
    codes_df = create_local_table(spark, points.items(), "id bigint, code binary")
    actual = find_nearest_codes(
        codes_df, codes_df.filter("id % 50 = 0"), 10, index_rows, query_rows
    ).collect()
    assert sorted(map(tuple, actual)) == brute_force_top_k(
        points, range(0, 2000, 50), differing_bits
    )


def test_hamming_search_handles_edge_case_codes(spark):
    points = {0: b"\x00\x00", 1: b"\xff\xff", 2: b"", 3: b"\x01\x00\x03"}
    rows = [*points.items(), *points.items(), (0, b"\x07"), (None, b"\x00"), (4, None)]
    codes_df = create_local_table(spark, rows, "id bigint, code binary").withColumn(
        "distance", lit("other")
    )
    assert sorted(
        map(tuple, find_nearest_codes(codes_df, codes_df).collect())
    ) == brute_force_top_k(points, points, differing_bits)


def test_sign_codes_are_packed_bits(spark):
    vectors = [
        np.random.default_rng(width).standard_normal(width).tolist()
        for width in (0, 1, 8, 13, 64)
    ]
    df = create_local_table(
        spark, [(vector,) for vector in [*vectors, None]], "vector array<double>"
    )
    codes = [row[0] for row in df.select(sign_code(col("vector"))).collect()]
    assert codes == [
        *[np.packbits(np.array(vector) > 0).tobytes() for vector in vectors],
        None,
    ]
