"""Column profiling statistics in long format."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    when,
)

from airside.sources.tables import create_local_table


def null_counts(df: DataFrame) -> DataFrame:
    """Return one row per column with ``column_name``, ``n_rows`` and ``n_nulls``."""
    non_null_counts = array(*[count(name) for name in df.columns])
    totals_df = df.agg(
        count("*").alias("n_rows"),
        map_from_arrays(lit(df.columns), non_null_counts).alias("filled"),
    )
    per_column_df = totals_df.select(
        "n_rows", explode("filled").alias("column_name", "n_filled")
    )
    return per_column_df.select(
        "column_name", "n_rows", (col("n_rows") - col("n_filled")).alias("n_nulls")
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type, and exact row, null and distinct counts.

    All columns are profiled in one scan. Each cell is unpivoted into a narrow row with one value column per
    data type, and partial aggregation combines duplicate values before the shuffle.
    """
    columns = [
        (name, position, data_type)
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    value_types = sorted({data_type for _, data_type in df.dtypes})
    stack_rows = [
        f"{position}, "
        + ", ".join(
            f"`{name}`" if value_type == data_type else "NULL"
            for value_type in value_types
        )
        for name, position, data_type in columns
    ]
    value_cols = [f"value_{i}" for i in range(len(value_types))]
    unpivoted_df = df.selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)})"
    ).toDF("position", *value_cols)
    is_not_null = array_contains(
        array(*[col(value_col).isNotNull() for value_col in value_cols]), True
    )
    agg_exprs = {
        "n_rows": F.sum("count"),
        "n_nulls": F.sum(when(~is_not_null, col("count"))),
        "n_distinct": count_if(is_not_null),
    }
    frequencies_df = unpivoted_df.groupBy("position", *value_cols).count()
    stats_df = frequencies_df.groupBy("position").agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )
    schema_df = create_local_table(
        df.sparkSession, columns, "column_name string, position int, data_type string"
    )
    return (
        schema_df.join(stats_df, "position", "left")
        .fillna(0, list(agg_exprs))
        .select(*schema_df.columns, *agg_exprs)
    )
