"""Resolve the root and depth of each comment in a reply chain."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    regexp_replace,
    struct,
    when,
)

from airside.operators.joins import MAX_BROADCAST_ROWS
from airside.operators.rows import union_by_name
from airside.sources.scratch import materialize


def resolve_threads(comments_df: DataFrame) -> DataFrame:
    """Resolve the root, depth and status of comments with a unique ``id``, a ``post_id`` and a ``parent_id``.

    Uses pointer jumping: each unresolved comment tracks its farthest known ancestor and that ancestor's parent,
    ``next``. Each iteration merges in the state of ``next``, doubling the distance covered, so the iteration count
    is logarithmic in the longest chain. Only unresolved comments are rewritten. An acyclic chain resolves at
    least one comment per iteration; if an iteration resolves none, the remaining comments lead into cycles.
    """
    parent_id = col("parent_id")
    is_top_level = (
        parent_id.isNull() | parent_id.isin("", "na") | parent_id.startswith("t3_")
    )
    initial_df = comments_df.select(
        "id",
        "post_id",
        col("id").alias("root_id"),
        lit(0).cast("bigint").alias("depth"),
        when(is_top_level, "complete").alias("status"),
        regexp_replace(parent_id, r"\At1_", "").alias("next"),
    )
    resolved_df, unresolved_df, n_unresolved = _checkpoint_and_split(initial_df)
    while n_unresolved:
        prev_n_unresolved = n_unresolved
        newly_resolved_df, unresolved_df, n_unresolved = _checkpoint_and_split(
            _jump_to_ancestors(
                unresolved_df, union_by_name([resolved_df, unresolved_df]), n_unresolved
            )
        )
        resolved_df = union_by_name([resolved_df, newly_resolved_df])
        if n_unresolved == prev_n_unresolved:
            break
    cyclic_df = unresolved_df.select("id", "post_id", lit("cycle").alias("status"))
    return union_by_name([resolved_df, cyclic_df]).select(
        "id", "post_id", "root_id", col("depth").cast("int"), "status"
    )


def _checkpoint_and_split(comments_df: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Truncate the lineage and return the resolved comments, the unresolved comments and the unresolved count."""
    is_unresolved = col("status").isNull()
    observation = Observation()
    checkpoint_df = materialize(
        comments_df.observe(observation, count_if(is_unresolved).alias("open")),
        "threads",
    )
    return (
        checkpoint_df.filter(~is_unresolved),
        checkpoint_df.filter(is_unresolved),
        observation.get["open"],
    )


def _jump_to_ancestors(
    unresolved_df: DataFrame, all_comments_df: DataFrame, n_unresolved: int
) -> DataFrame:
    ancestors_df = all_comments_df.select(
        col("id").alias("next"),
        struct("root_id", "depth", "status", "next").alias("above"),
    )
    if n_unresolved <= MAX_BROADCAST_ROWS:
        # Few chains are long. In their last iterations, a broadcast semi-join scans the other comments without shuffling them.
        ancestors_df = ancestors_df.join(
            broadcast(unresolved_df.select("next")), "next", "left_semi"
        )
    return unresolved_df.join(ancestors_df, "next", "left").select(
        "id",
        "post_id",
        coalesce("above.root_id", "root_id").alias("root_id"),
        coalesce(col("depth") + 1 + col("above.depth"), "depth").alias("depth"),
        when(col("above").isNull(), "orphaned")
        .otherwise(col("above.status"))
        .alias("status"),
        col("above.next").alias("next"),
    )
