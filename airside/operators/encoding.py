"""One-hot encoding of a categorical column, dropping the first level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array_repeat, coalesce, col, concat, lit, row_number

from airside.operators.joins import broadcast_if_small


def indicator_levels(df: DataFrame, category_column: str) -> DataFrame:
    """Return all categories except the first in code point order, each with a 1-based ``level``.

    The unpartitioned window is safe because there are only as many levels as indicators in one encoded row.
    """
    categories = df.select(category_column).dropna().distinct()
    levels = categories.withColumn(
        "level", row_number().over(Window.orderBy(category_column)) - 1
    )
    return broadcast_if_small(levels.filter(col("level") > 0))


def with_indicators(
    df: DataFrame, category_column: str, levels: DataFrame
) -> DataFrame:
    """Add ``level`` and the one-hot array ``indicators``, which is all zeros for a value without a level."""
    n_levels, level = levels.count(), col("level")
    one_hot = concat(
        array_repeat(lit(0), level - 1),
        lit([1]),
        array_repeat(lit(0), n_levels - level),
    )
    all_zeros = array_repeat(lit(0), n_levels)
    return df.join(levels, category_column, "left").withColumn(
        "indicators", coalesce(one_hot, all_zeros)
    )
