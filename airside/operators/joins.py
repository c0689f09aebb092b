"""Join helpers that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from airside.sources.scratch import materialize

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Evaluate a join side that is expected to be small, and broadcast it only if it is within the size limits.

    Spark estimates the size of an aggregate from its input, and would shuffle the other side unnecessarily. A side
    that exceeds the limits is materialized instead, for a shuffle join.
    """
    head = df.limit(max_rows + 1).toArrow()
    if head.num_rows <= max_rows and head.nbytes <= MAX_BROADCAST_BYTES:
        return broadcast(df.sparkSession.createDataFrame(head, df.schema))
    return materialize(df, "join-side")


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    together: Sequence[str] = (),
) -> DataFrame:
    """Join ``df`` to a lookup table of any size that has one row per key.

    Adaptive execution splits a skewed partition only if both sides come directly from a shuffle. A lookup
    that was just aggregated to one row per key would keep that partitioning and prevent the split. Adding a
    hash of the keys to the join condition forces a separate shuffle and gives both sorts a cheap leading key.
    If ``together`` is set, only those keys are hashed, so rows that share them are adjacent within a partition.
    """
    lookup_keys = [f"lookup_{key}" for key in keys]
    hash_keys = together or keys
    same_hash = xxhash64(*hash_keys) == xxhash64(
        *[f"lookup_{key}" for key in hash_keys]
    )
    join_conditions = [
        same_hash,
        *[col(a) == col(b) for a, b in zip(keys, lookup_keys)],
    ]
    return df.join(
        lookup.withColumnsRenamed(dict(zip(keys, lookup_keys))), join_conditions, how
    ).drop(*lookup_keys)
