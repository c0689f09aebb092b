"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from airside.operators.joins import join_lookup
from airside.sources.scratch import Store


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given edges between the integer ids ``node`` and ``partner``.

    A root is a node of its component and has no output row. Edges that already point to roots need no iterations;
    chains need a number logarithmic in their length. Every iteration is materialised, and each node's neighbours are
    aggregated to their minimum before the shuffle.
    """
    edges = store(edges.filter("node != partner").select("node", "partner"))
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("partner", "root")


def with_component_roots(
    df: DataFrame,
    components: DataFrame,
    node_column: str = "node",
    root_column: str = "root",
) -> DataFrame:
    """Add each node's component root as ``root_column``, defaulting to the node itself if it has no match."""
    joined = join_lookup(df, components.toDF(node_column, root_column), [node_column])
    return joined.withColumn(root_column, coalesce(root_column, node_column))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with an outgoing edge has degree 1."""
    endpoints = edges.select(posexplode(array("node", "partner")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("degree")
    )
    return degrees.filter("side = 0 AND degree > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    oriented_edges = edges.select(
        greatest("node", "partner").alias("node"),
        least("node", "partner").alias("partner"),
    )
    min_neighbours = oriented_edges.groupBy("node").agg(F.min("partner"))
    return with_component_roots(
        oriented_edges, min_neighbours, "partner", "smallest"
    ).select("node", col("smallest").alias("partner"))


def _small_star(oriented_edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined = join_lookup(
        oriented_edges,
        oriented_edges.groupBy("node").agg(F.min("partner").alias("smallest")),
        ["node"],
        "inner",
    )
    new_edges = joined.select(
        explode(array("node", "partner")).alias("node"),
        col("smallest").alias("partner"),
    )
    return new_edges.filter("node != partner").distinct()
