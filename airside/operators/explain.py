"""Decision tree explainability: split rules, feature importance and partial dependence."""

from __future__ import annotations

import functools
import operator
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, count_if, lit, sort_array

from airside.operators.rows import with_running_total
from airside.sources.scratch import materialize
from airside.sources.tables import create_local_table

GRID_POINTS = 100
GRID_PERCENTILES = (5, 95)


class TreeNode(NamedTuple):
    """A decision tree node. Node k routes rows with ``feature <= threshold`` to node 2k, and the rest to 2k + 1."""

    feature: str | None
    threshold: float | None
    n_rows: int
    probability: float


Tree = Mapping[int, TreeNode]


def read_tree_nodes(
    spark: SparkSession, model_path: str, features: Sequence[str]
) -> Tree:
    """Read the nodes of a saved single-tree pipeline, keyed by node id with the root at 1."""
    saved_nodes = {
        row.id: row
        for row in spark.read.parquet(f"{model_path}/stages/*/data").collect()
    }
    tree, stack = {}, [(1, saved_nodes[0])]
    while stack:
        node_id, row = stack.pop()
        feature = threshold = None
        if row.leftChild >= 0:
            feature = features[row.split.featureIndex]
            threshold = row.split.leftCategoriesOrThreshold[0]
            stack += [
                (2 * node_id, saved_nodes[row.leftChild]),
                (2 * node_id + 1, saved_nodes[row.rightChild]),
            ]
        tree[node_id] = TreeNode(feature, threshold, row.rawCount, row.prediction)
    return dict(sorted(tree.items()))


def tree_to_dataframe(spark: SparkSession, tree: Tree) -> DataFrame:
    """Convert a tree to a DataFrame with one row per node."""
    nodes = [
        (node_id, node_id.bit_length() - 1, *node, int(node.probability > 0.5))
        for node_id, node in tree.items()
    ]
    schema = "node int, depth int, feature string, threshold double, n_rows bigint, probability double, predicted int"
    return create_local_table(spark, nodes, schema)


def importances(
    spark: SparkSession, model: PipelineModel | None, features: Sequence[str]
) -> DataFrame:
    """Return each feature's importance (its share of the impurity decrease), with its rank as ``position``."""
    scores = model.stages[-1].featureImportances.toArray().tolist() if model else []
    ranked = sorted(zip(features, scores), key=lambda pair: (-pair[1], pair[0]))
    rows = [(*pair, position) for position, pair in enumerate(ranked, start=1)]
    return create_local_table(
        spark, rows, "feature string, importance double, position int"
    )


def build_value_grids(df: DataFrame, features: Sequence[str]) -> dict[str, list[float]]:
    """Build a grid per feature: distinct values if low-cardinality, else equal steps between two exact percentiles."""
    values = df.select(*[col(name).cast("double") for name in features]).unpivot(
        [], None, "feature", "value"
    )
    counts = materialize(values.groupBy("feature", "value").count(), "value-counts")
    totals = counts.groupBy("feature").agg(
        count("*").alias("n_values"), F.sum("count").alias("n_rows")
    )
    cumulative_counts = with_running_total(
        counts, ["feature"], "value", "count", "at_or_below"
    ).join(totals, "feature")

    def is_at_percentile(percentile: int) -> Column:
        rank = percentile * col("n_rows")
        return ((col("at_or_below") - col("count")) * 100 < rank) & (
            rank <= col("at_or_below") * 100
        )

    is_low_cardinality = col("n_values") < GRID_POINTS
    selected_values = cumulative_counts.filter(
        is_low_cardinality
        | is_at_percentile(GRID_PERCENTILES[0])
        | is_at_percentile(GRID_PERCENTILES[1])
    )
    grid_specs = (
        selected_values.groupBy("feature", is_low_cardinality)
        .agg(sort_array(collect_list("value")))
        .collect()
    )
    return {
        feature: (
            points
            if low_cardinality or len(points) == 1
            else np.linspace(*points, GRID_POINTS).tolist()
        )
        for feature, low_cardinality, points in grid_specs
    }


def partial_dependence(
    tree: Tree, train_df: DataFrame, grids: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Compute the mean predicted probability over ``train_df`` with one feature fixed at each of its grid values.

    Scoring every row for every grid value would multiply the row count by hundreds. Instead, a single pass
    counts, per leaf and feature, the rows that satisfy the leaf's conditions on all other features. The grid
    value then determines which leaves those rows can reach.
    """
    leaf_conditions = {
        node_id: _path_conditions(tree, node_id)
        for node_id, node in tree.items()
        if node.feature is None
    }
    feature_leaf_pairs = [
        (feature, leaf) for feature in grids for leaf in leaf_conditions
    ]

    def matches_other_conditions(feature: str, leaf: int) -> Column:
        predicates = [
            (col(name) <= threshold) == is_left
            for name, threshold, is_left in leaf_conditions[leaf]
            if name != feature
        ]
        return functools.reduce(operator.and_, predicates, lit(True))

    n_rows, *counts = train_df.agg(
        count("*"),
        *[count_if(matches_other_conditions(*pair)) for pair in feature_leaf_pairs],
    ).first()
    match_counts = dict(zip(feature_leaf_pairs, counts))

    def mean_probability(feature: str, value: float) -> float:
        reachable = [
            leaf
            for leaf, conditions in leaf_conditions.items()
            if all(
                (value <= threshold) == is_left
                for name, threshold, is_left in conditions
                if name == feature
            )
        ]
        return (
            sum(
                tree[leaf].probability * match_counts[feature, leaf]
                for leaf in reachable
            )
            / n_rows
        )

    points = [
        (feature, grid_no, value, mean_probability(feature, value))
        for feature, grid in grids.items()
        for grid_no, value in enumerate(grid, start=1)
    ]
    schema = "feature string, grid_no int, grid_value double, mean_probability double"
    return create_local_table(train_df.sparkSession, points, schema)


def _path_conditions(tree: Tree, node_id: int) -> list[tuple[str, float, bool]]:
    """Return ``(feature, threshold, is_left)`` for each split above a node; left means ``value <= threshold``."""
    path_to_root = [node_id >> steps for steps in range(node_id.bit_length() - 1)]
    return [
        (tree[child // 2].feature, tree[child // 2].threshold, child % 2 == 0)
        for child in path_to_root
    ]
