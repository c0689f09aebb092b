"""Generic DataFrame operations: union, schema conformance, deduplication, ranking and batching."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    expr,
    floor,
    lit,
    ln,
    percentile_approx,
    signum,
    xxhash64,
)

from airside.schemas import Schema

_LOG_OF_SMALLEST_DOUBLE = -745
# Maximum relative difference between values in the same band.
_BAND_WIDTH = 0.001


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select exactly the columns of ``schema``, in order, cast to their declared types."""
    dtypes = dict(df.dtypes)
    return df.selectExpr(
        *[
            (
                f"`{name}`"
                if dtypes[name] == data_type
                else f"CAST(`{name}` AS {data_type})"
            )
            for name, data_type in schema.items()
        ]
    )


def all_not_null(*names: str) -> Column:
    """Require all columns to be non-null. Unlike ``dropna``, this is pushed down and turns outer joins into inner joins."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in names))


def drop_incomplete_rows(df: DataFrame, *optional_cols: str) -> DataFrame:
    """Drop rows with a null or an empty string in any column other than ``optional_cols``."""
    required_dtypes = df.drop(*optional_cols).dtypes
    predicates = [
        f"`{name}` != ''" if data_type == "string" else f"`{name}` IS NOT NULL"
        for name, data_type in required_dtypes
    ]
    return df.filter(" AND ".join(predicates))


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    *order_by: str | Column,
    together: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``. Null keys compare as equal.

    Spark plans this as a window group limit, which each task also applies before the shuffle, so a skewed key
    contributes only one row per task. The hash is a cheap, selective leading sort key.
    If ``together`` is set, only those keys are hashed, so rows that share them are adjacent in a task's output.
    """
    row_number = F.row_number().over(
        Window.partitionBy(xxhash64(*(together or keys)), *keys).orderBy(*order_by)
    )
    return df.withColumn("copy_no", row_number).filter("copy_no = 1").drop("copy_no")


def with_rank(df: DataFrame, metric_col: str, name_col: str) -> DataFrame:
    """Add a 1-based ``position`` to an aggregated table, by ``metric_col`` descending, then ``name_col``, nulls last."""
    window = Window.orderBy(desc(metric_col), asc_nulls_last(name_col))
    return df.withColumn("position", F.row_number().over(window))


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` per key, ordered by the numeric column ``order_col``.

    A single window per key would sort all of a key's rows in one task. Instead, ``order_col`` is bucketed into
    narrow log-scale bands; each band is summed separately and offset by the total of the preceding bands.
    ``keys`` and ``order_col`` must not contain nulls. ``df`` is read twice.
    """
    magnitude = coalesce(ln(F.abs(order_col)) - _LOG_OF_SMALLEST_DOUBLE, lit(0.0))
    banded_df = df.withColumn(
        "band", floor(signum(order_col) * magnitude / _BAND_WIDTH)
    )
    band_totals_df = banded_df.groupBy(*keys, "band").agg(
        F.sum(value_col).alias("in_band")
    )
    band_offset = F.sum("in_band").over(
        Window.partitionBy(*keys).orderBy("band")
    ) - col("in_band")
    joined_df = banded_df.join(
        band_totals_df.select(*keys, "band", band_offset.alias("below_band")),
        [*keys, "band"],
    )
    band_running_total = F.sum(value_col).over(
        Window.partitionBy(*keys, "band").orderBy(order_col)
    )
    return joined_df.select(
        *df.columns, (col("below_band") + band_running_total).alias(output_col)
    )


def split_into_batches(
    df: DataFrame, sequence_col: str, max_batches: int
) -> list[tuple[int, DataFrame]]:
    """Split ``df`` into up to ``max_batches`` consecutive ranges of ``sequence_col``, as (upper bound, DataFrame) pairs."""
    fractions = [i / max_batches for i in range(1, max_batches + 1)]
    quantiles, max_value = df.agg(
        percentile_approx(sequence_col, fractions), F.max(sequence_col)
    ).first()
    if max_value is None:
        return []
    bounds = sorted({end for end in quantiles[:-1] if end < max_value} | {max_value})
    predicates = [col(sequence_col) <= bounds[0]]
    predicates += [
        (col(sequence_col) > start) & (col(sequence_col) <= end)
        for start, end in zip(bounds, bounds[1:])
    ]
    return [(end, df.filter(in_range)) for end, in_range in zip(bounds, predicates)]
