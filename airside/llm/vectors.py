"""Shared vector search helpers: vector validation and blockwise nearest-neighbour search."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
)

from airside.llm.frames import column
from airside.operators.rows import first_per_key

# Takes an index block and a query block, and yields the nearest ids and their distances for each query in order.
BlockSearch = Callable[[pa.Table, pa.Table], Iterator[tuple[np.ndarray, np.ndarray]]]


def select_valid_vectors(
    df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Return the rows that are valid for search, as ``id`` and ``vector``.

    Drops null ids, and vectors that are null, empty, all zeros or contain a null or non-finite component. Rows are
    deduplicated by integer id, keeping the lexicographically smallest vector.
    """
    vector = col("vector")
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    vectors = df.select(
        column(id_column).cast("bigint").alias("id"),
        column(vector_column).alias("vector"),
    )
    valid_vectors = vectors.filter(
        col("id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    return first_per_key(valid_vectors, ["id"], "vector")


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return (
        list_array.flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(list_array), dimension)
    )


def smallest(
    ids: np.ndarray, distances: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and distances of the ``k`` nearest candidates, breaking ties by smallest id."""
    order = np.lexsort((ids, distances))[:k]
    return ids[order], distances[order]


def search_in_blocks(
    index: DataFrame,
    queries: DataFrame,
    search: BlockSearch,
    k: int,
    index_block_size: int,
    query_block_size: int,
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours in the index, as ``query_id``, ``rank``, ``id`` and ``distance``.

    Both sides are hash-partitioned by id into blocks of roughly the given row counts, so duplicate vectors do not
    cause skew and neither side is broadcast. Each pair of blocks emits at most ``k`` rows per query.
    """
    n_blocks = {
        "index_block": max(math.ceil(index.count() / index_block_size), 1),
        "query_block": max(math.ceil(queries.count() / query_block_size), 1),
    }
    # Block pairs are small but CPU-heavy. An explicit partition count stops adaptive execution from coalescing them.
    n_partitions = min(
        4 * math.prod(n_blocks.values()),
        int(index.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    def group_by_block_pair(df: DataFrame, block_key: str, other_key: str):
        other_block_ids = explode(sequence(lit(0), lit(n_blocks[other_key] - 1)))
        replicated = df.withColumn(
            block_key, pmod(F.hash("id"), lit(n_blocks[block_key]))
        ).withColumn(other_key, other_block_ids)
        return replicated.repartition(n_partitions, *n_blocks).groupBy(*n_blocks)

    def search_block_pair(index_block: pa.Table, query_block: pa.Table) -> pa.Table:
        results = (
            list(search(index_block, query_block))
            if len(index_block) and len(query_block)
            else []
        )
        query_ids = np.repeat(
            query_block["id"].to_numpy()[: len(results)],
            [len(ids) for ids, _ in results],
        )
        ids, distances = (
            np.concatenate(parts)
            for parts in zip((np.empty(0, np.int64), np.empty(0)), *results)
        )
        return pa.table({"query_id": query_ids, "id": ids, "distance": distances})

    # The queries may be derived from the index. Fresh column ids avoid ambiguous references in the cogroup.
    queries = queries.toDF(*queries.columns)
    block_pairs = group_by_block_pair(index, "index_block", "query_block").cogroup(
        group_by_block_pair(queries, "query_block", "index_block")
    )
    candidates = block_pairs.applyInArrow(
        search_block_pair, "query_id bigint, id bigint, distance double"
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return candidates.select("query_id", rank.alias("rank"), "id", "distance").filter(
        col("rank") <= k
    )
