"""Train and apply decision trees and random forests for the binary (0/1) label column ``actual``.

Models are fitted with Spark ML's regressors. On 0/1 labels, variance is half the Gini impurity, so regressors
choose the same splits and predict each leaf's positive rate. The classifiers would merge leaves that predict the
same class (nearly all of them when one class is rare) and lose the per-leaf probabilities.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit

from airside.functions.numbers import flag
from airside.operators.sampling import draw, is_sampled

# Class weights are multiples of this unit, so floating-point sums are exact in any order.
_WEIGHT_UNIT = 2.0**-16
_SQRT_ROWS_PER_TASK = 40
# A forest with at most this many leaves takes only a few megabytes.
_LEAVES_OF_A_SMALL_FOREST = 2**14


@dataclass(frozen=True)
class TreeTrainer:
    """Trainer for a Gini decision tree or, if ``trees`` is greater than 1, a random forest with balanced class weights.

    Training runs in ``partitions`` tasks. The default scales with the square root of the row count: 8 for
    100,000 rows, 80 for 10 million and 800 for a billion. ``max_rows`` downsamples to about that many rows.
    """

    features: Sequence[str]
    max_depth: int
    min_leaf_rows: int = 1
    trees: int = 1
    max_bins: int = 64
    partitions: int | None = None
    max_rows: int | None = None

    @property
    def _caches_node_ids(self) -> bool:
        """Whether to cache each row's node IDs instead of sending the trees to the executors on every iteration.

        The cache stores one ID per row and tree on each iteration, which can quickly exhaust memory, so it is disabled
        for small forests. The setting does not affect the fitted model.
        """
        return (
            self.trees == 1
            or self.trees * 2**self.max_depth > _LEAVES_OF_A_SMALL_FOREST
        )

    def fit(self, train: DataFrame, seed: int) -> PipelineModel | None:
        """Fit a model on rows with a unique ``draw``. Return None for empty input, or for a forest with only one class.

        Spark ML's sampling depends on partitioning and row order. Rows are therefore repartitioned and sorted by
        ``draw``, which makes the model reproducible on any cluster given the same ``partitions``.
        """
        class_counts = dict(train.groupBy("actual").count().collect())
        if len(class_counts) < min(self.trees, 2):
            return None
        n_rows = sum(class_counts.values())
        sample_size = min(n_rows, self.max_rows or n_rows)
        sampled = train.filter(is_sampled(draw(seed, ["draw"]), sample_size / n_rows))
        num_partitions = self.partitions or math.ceil(
            math.sqrt(sample_size) / _SQRT_ROWS_PER_TASK
        )
        partitioned = sampled.select(*self.features, "actual", "draw").repartition(
            num_partitions, "draw"
        )
        params = {
            "labelCol": "actual",
            "maxDepth": self.max_depth,
            "minInstancesPerNode": self.min_leaf_rows,
            "maxBins": self.max_bins,
            "seed": seed,
            "cacheNodeIds": self._caches_node_ids,
        }
        if self.trees == 1:
            estimator = DecisionTreeRegressor(**params)
        else:
            class_weights = [
                round(n_rows / (2 * class_counts[label]) / _WEIGHT_UNIT) * _WEIGHT_UNIT
                for label in (0, 1)
            ]
            partitioned = partitioned.withColumn(
                "weight", get(lit(class_weights), col("actual"))
            )
            estimator = RandomForestRegressor(
                **params,
                numTrees=self.trees,
                featureSubsetStrategy="sqrt",
                weightCol="weight",
            )
        assembler = VectorAssembler(inputCols=list(self.features), outputCol="features")
        return Pipeline(stages=[assembler, estimator]).fit(
            partitioned.sortWithinPartitions("draw")
        )


def score(df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the ``probability`` of class 1 and the ``predicted`` class. Return an empty DataFrame if ``model`` is None."""
    if model is None:
        scored = df.filter(lit(False))
        probability = lit(None).cast("double")
    else:
        scored = model.transform(df)
        probability = col("prediction")
    with_probability = scored.select(*df.columns, probability.alias("probability"))
    return with_probability.withColumn("predicted", flag(col("probability") > 0.5))
