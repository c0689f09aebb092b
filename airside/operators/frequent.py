"""Approximate frequent items (heavy hitters) per group, using Spark's mergeable ``approx_top_k`` sketch."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function, col, count, explode, inline, lit

# The sketch overestimates by at most 3.5 * total / slots, and has four slots for every three items it tracks.
_TRACKED_PER_COUNTER = 3


def find_frequent_items(df: DataFrame, min_support: float, counters: int) -> DataFrame:
    """Find frequent elements of ``items`` per group, returning ``group``, ``item``, ``count`` and the exact ``total``.

    Each task keeps a fixed-size sketch per group, so the long tail of rare items is never shuffled. Counts are
    overestimated by at most ``total / counters``. If ``1 / counters`` is at most half of ``min_support``, every item
    with a relative frequency of at least ``min_support`` is found.
    """
    top_k = math.ceil(1 / (min_support - 1 / counters))
    top_items = call_function(
        "approx_top_k", col("item"), lit(top_k), lit(_TRACKED_PER_COUNTER * counters)
    )
    items = df.select("group", explode("items").alias("item"))
    per_group = items.groupBy("group").agg(
        top_items.alias("leading"), count("*").alias("total")
    )
    return per_group.select("group", inline("leading"), "total").filter(
        col("count") >= min_support * col("total")
    )
