"""Deterministic sampling and stratified splits with exact class sizes.

The only source of randomness is ``draw``, a seeded hash of a row's identifying columns. The same rows are
therefore selected across task retries, partition counts and reruns.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from airside.operators.joins import broadcast_if_small
from airside.sources.scratch import materialize

# Maps a class's size and the minority class size to the number of that class's rows in each split.
QuotaFunction = Callable[[Column, Column], Mapping[str, Column]]

UNUSED_ROLE = "unused"

_BAND_BITS = 14
_COPIES_PER_TASK = 100_000


def draw(seed: int, key_cols: Sequence[Column | str]) -> Column:
    """Return a seeded hash of ``key_cols``, uniformly distributed over the bigint range."""
    return xxhash64(lit(seed), *key_cols)


def with_sampling_hash(
    df: DataFrame, seed: int, copies_per_task: int = _COPIES_PER_TASK
) -> DataFrame:
    """Add the sampling hash ``draw`` to rows without a key, giving each duplicate row its own hash.

    Duplicates are counted before the shuffle, materialized once, and exploded again with a copy number. Heavily
    duplicated rows are exploded in chunks across many tasks to avoid skew. The result is cheap to read repeatedly.
    """
    # xxhash64 skips nulls, so each column's null indicator has to be hashed too.
    content_hash = expr(
        f"xxhash64({', '.join(f'`{name}`, `{name}` IS NULL' for name in df.columns)})"
    )
    distinct_df = (
        df.groupBy(*df.columns)
        .agg(count("*").alias("copies"))
        .withColumn("content_hash", content_hash)
    )
    chunks_df = materialize(distinct_df, "distinct-rows").withColumn("start", lit(1))
    is_skewed = col("copies") > copies_per_task
    if not (skewed_df := chunks_df.filter(is_skewed)).isEmpty():
        split_df = skewed_df.withColumn(
            "start", explode(sequence("start", "copies", lit(copies_per_task)))
        )
        repartitioned_df = split_df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, "content_hash", "start"
        )
        chunks_df = chunks_df.filter(~is_skewed).unionByName(repartitioned_df)
    end = least(col("copies"), col("start") + (copies_per_task - 1))
    exploded_df = chunks_df.withColumn("copy", explode(sequence("start", end)))
    return exploded_df.withColumn("draw", draw(seed, ["content_hash", "copy"])).select(
        *df.columns, "draw"
    )


def is_sampled(sampling_hash: Column, fraction: float) -> Column:
    """Return a predicate that selects each row with probability ``fraction``."""
    return shiftrightunsigned(sampling_hash, 11) < int(fraction * 2**53)


def assign_stratified_splits(
    df: DataFrame,
    label_col: str,
    quota_fn: QuotaFunction,
    expected_classes: int = 1,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each row's split as ``role``, filling each class's quotas in ``draw`` order and marking the rest unused.

    To avoid sorting whole classes, a histogram of the hashes locates the narrow band in which each quota ends.
    Only those bands are ranked, giving the hash thresholds that rows are compared with. Labels must not be null.
    With fewer than ``expected_classes`` classes, the missing class counts as the minority class, with size 0.
    Each group of the ``by`` columns is split independently.
    """
    strata_cols = [*by, label_col]
    banded_df = df.select(
        *strata_cols, "draw", shiftright("draw", 64 - _BAND_BITS).alias("band")
    )
    histogram_df = banded_df.groupBy(*strata_cols, "band").count()
    band_offset = F.sum("count").over(
        Window.partitionBy(*strata_cols).orderBy("band")
    ) - col("count")
    quotas = quota_fn(col("size"), col("smallest"))
    cutoff_ranks = []
    cumulative_quota = lit(0).cast("bigint")
    for role, quota in quotas.items():
        cumulative_quota = cumulative_quota + quota
        cutoff_ranks += [lit(role), cumulative_quota - col("below")]

    group_window = Window.partitionBy(*by)
    smallest = when(
        count("*").over(group_window) >= expected_classes,
        F.min("size").over(group_window),
    ).otherwise(0)
    class_sizes_df = (
        histogram_df.groupBy(*strata_cols)
        .agg(F.sum("count").alias("size"))
        .withColumn("smallest", smallest)
    )
    boundaries_df = (
        histogram_df.withColumn("below", band_offset)
        .join(class_sizes_df, strata_cols, "left")
        .select(
            *strata_cols,
            "band",
            "count",
            explode(create_map(*cutoff_ranks)).alias("role", "rank_in_band"),
        )
        .filter(col("rank_in_band").between(1, col("count")))
    )
    thresholds_df = (
        banded_df.join(broadcast_if_small(boundaries_df), [*strata_cols, "band"])
        .withColumn(
            "rank",
            row_number().over(Window.partitionBy(*strata_cols, "role").orderBy("draw")),
        )
        .filter(col("rank") == col("rank_in_band"))
        .groupBy(*strata_cols)
        .agg(
            *[
                F.max(when(col("role") == role, col("draw"))).alias(f"last_{role}")
                for role in quotas
            ]
        )
    )
    role_exprs = [when(col("draw") <= col(f"last_{role}"), role) for role in quotas]
    joined_df = df.join(broadcast_if_small(thresholds_df), strata_cols, "left")
    return joined_df.select(
        *df.columns, coalesce(*role_exprs, lit(UNUSED_ROLE)).alias("role")
    )


def balanced(size: Column, smallest: Column) -> Mapping[str, Column]:
    """Downsample every class to the size of the minority class."""
    return {"kept": smallest}


def hold_out(test_percent: int) -> QuotaFunction:
    """Hold out the same percentage of every class for testing, and train on the rest."""
    return lambda size, smallest: {
        "test": _percent_of(size, test_percent),
        "train": size - _percent_of(size, test_percent),
    }


def balance_then_hold_out(test_percent: int) -> QuotaFunction:
    """Downsample to the minority class size before splitting, so both train and test sets are balanced."""
    return lambda size, smallest: hold_out(test_percent)(smallest, smallest)


def hold_out_then_balance(test_percent: int) -> QuotaFunction:
    """Split first and downsample only the training set, so the test set keeps the original class distribution."""
    return lambda size, smallest: {
        "test": _percent_of(size, test_percent),
        "train": smallest - _percent_of(smallest, test_percent),
    }


def _percent_of(size: Column, percent: int) -> Column:
    return call_function("div", size * percent + 50, lit(100))


def class_weights(df: DataFrame, label_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_rows`` per class and the ``weight`` that gives every class the same total weight."""
    class_counts_df = df.groupBy(*by, label_col).agg(count("*").alias("n_rows"))
    group_window = Window.partitionBy(*by)
    weight = F.sum("n_rows").over(group_window) / (
        count("*").over(group_window) * col("n_rows")
    )
    return class_counts_df.withColumn("weight", weight)
