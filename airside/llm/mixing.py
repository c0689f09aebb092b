"""Mix data sources to target weights using Sainte-Laguë apportionment.

The token budget is split into equal-sized blocks. These are allocated to sources by highest quotient, then to each
source's shards in the same way, giving every shard an integer quota. Each shard orders its documents by a seeded hash
and selects its quota of consecutive blocks from a seeded offset, wrapping around at the end. More than one full pass
repeats documents, and at most two documents per shard are partially selected.

The shard count scales with a source's document count, so a large source is never processed in a single task. Only one
row per source is collected to the driver.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from airside.llm.frames import column
from airside.llm.words import WORD_PATTERN
from airside.operators.joins import broadcast_if_small
from airside.sources.scratch import materialize
from airside.sources.tables import create_local_table

# A source's shard quotas are computed in one task, so cap the shard count. Past the cap, shards get larger instead.
_MAX_SHARDS_PER_SOURCE = 65_536
_MIN_BLOCKS_PER_SOURCE = 500


def word_count(text_column: str = "text") -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null text."""
    return coalesce(regexp_count(column(text_column), lit(WORD_PATTERN)), lit(0))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    size: Column | None = None,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    block_size: int = 1024,
    docs_per_shard: int = 128,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Compute how many tokens to sample from each document. ``size`` is its token count, ``word_count()`` by default.

    ``weights`` is either a mapping by source (missing sources get 0) or a sequence cycled over the sources in code
    point order, nulls last. The budget is ``budget_share`` of the total size, allocated by weight. Each target is
    capped at ``max_repeats`` times its source's size, and the excess is redistributed by weight. Blocks hold
    ``block_size`` tokens, or fewer if the smallest target would not fill 500 blocks.

    Adds or replaces ``size``, ``source_size``, the source's ``target`` and ``taken``, the document's selected token
    count including repeats. Null is treated as a separate source. Null or empty texts have size 0 and are never
    selected. Duplicate rows and rows with duplicate or null ids are counted individually. The result is independent
    of partitioning. An empty input gives an empty output.
    """
    df = docs.select(
        struct("*").alias("row"),
        column(source_column).cast("string").alias("source"),
        column(id_column).alias("id"),
        coalesce((word_count() if size is None else size).cast("bigint"), lit(0)).alias(
            "size"
        ),
    ).withColumn("draw", xxhash64(lit(seed), "id", "size"))
    n_shards = least(ceil(count("*") / docs_per_shard), lit(_MAX_SHARDS_PER_SOURCE))
    df = _join_lookup_null_safe(
        df, df.groupBy("source").agg(n_shards.alias("n_shards")), "source"
    )
    df = df.withColumn("shard", pmod("draw", "n_shards"))
    shards_df = materialize(
        df.groupBy("source", "shard").agg(F.sum("size").alias("shard_size")),
        "mix-shards",
    )

    source_totals = shards_df.groupBy("source").agg(F.sum("shard_size")).collect()
    source_totals.sort(key=lambda row: (row[0] is None, row[0]))
    names = [row[0] for row in source_totals]
    sizes = np.array([row[1] for row in source_totals], np.int64)
    targets = allocate_capped_shares(
        budget_share * sizes.sum(),
        _resolve_weights(names, weights),
        max_repeats * sizes,
    )
    block_tokens = max(
        int((targets[targets > 0] // _MIN_BLOCKS_PER_SOURCE).min(initial=block_size)), 1
    )
    n_blocks = allocate_sainte_lague(
        round(targets.sum() / block_tokens),
        targets,
        _capacity_in_blocks(sizes, max_repeats, block_tokens),
    )
    sources_df = create_local_table(
        docs.sparkSession,
        zip(names, sizes.tolist(), targets.tolist(), n_blocks.tolist()),
        "source string, source_size bigint, target double, n_blocks bigint",
    )

    def assign_quotas(shards: pa.Table) -> pa.Table:
        shards = shards.sort_by("shard")
        shard_sizes = shards["shard_size"].to_numpy()
        quotas = allocate_sainte_lague(
            shards["n_blocks"][0].as_py(),
            shard_sizes,
            _capacity_in_blocks(shard_sizes, max_repeats, block_tokens),
        )
        return shards.drop_columns("n_blocks").append_column("quota", pa.array(quotas))

    quota_ddl = "source string, shard bigint, shard_size bigint, source_size bigint, target double, quota bigint"
    quotas_df = (
        _join_lookup_null_safe(shards_df, sources_df, "source")
        .groupBy("source")
        .applyInArrow(assign_quotas, quota_ddl)
    )
    new_columns = ["size", "source_size", "target", "taken"]
    mixed_df = _join_lookup_null_safe(df, quotas_df, "source", "shard").withColumn(
        "taken", _count_selected_tokens(block_tokens, max_repeats, seed)
    )
    return mixed_df.select(
        *[
            col("row")[name].alias(name)
            for name in docs.columns
            if name.lower() not in new_columns
        ],
        *new_columns,
    )


def materialise_mix(mixed_df: DataFrame) -> DataFrame:
    """Expand the output of ``mix_sources`` into whole documents, repeating each row ``round(taken / size)`` times.

    ``copy_no`` is the zero-based index of each copy.
    """
    n_copies = coalesce(F.round(try_divide("taken", "size")).cast("int"), lit(0))
    return mixed_df.withColumn(
        "copy_no", explode(when(n_copies > 0, sequence(lit(0), n_copies - 1)))
    )


def allocate_capped_shares(
    total: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess over ``caps``. What does not fit stays unallocated."""
    shares = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        shares[is_active] = (
            (total - shares[~is_active].sum())
            * weights[is_active]
            / weights[is_active].sum()
        )
        exceeds_cap = shares > caps
        if not exceeds_cap.any():
            break
        shares[exceeds_cap], is_active = caps[exceeds_cap], is_active & ~exceeds_cap
    return shares


def allocate_sainte_lague(
    n_units: int, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate units by highest quotient ``weights / (2 * allocated + 1)``, up to ``caps``; the lowest index wins ties.

    There may be billions of units, so the cutoff quotient is found by bisection instead of allocating one at a time.
    """

    def count_units_above(quotient: float) -> np.ndarray:
        return np.minimum(np.ceil((weights / quotient - 1) / 2), caps).astype(np.int64)

    is_eligible = weights > 0
    if n_units >= caps[is_eligible].sum():
        return np.where(is_eligible, caps, 0)
    low = (weights / (2 * caps + 2))[is_eligible].min()
    high = float(weights.max())
    while low < (middle := (low + high) / 2) < high:
        low, high = (
            (middle, high)
            if count_units_above(middle).sum() > n_units
            else (low, middle)
        )
    base_units = count_units_above(high)
    tied_units = count_units_above(low) - base_units
    return base_units + np.diff(
        np.minimum(np.cumsum(tied_units), n_units - base_units.sum()), prepend=0
    )


def _resolve_weights(
    names: list[str | None], weights: Mapping[str | None, float] | Sequence[float]
) -> np.ndarray:
    if isinstance(weights, Mapping):
        return np.array([weights.get(name, 0) for name in names], float)
    return np.fromiter(itertools.cycle(weights), float, len(names))


def _capacity_in_blocks(
    sizes: np.ndarray, max_repeats: int, block_size: int
) -> np.ndarray:
    """Return the number of blocks in ``max_repeats`` times each size, rounded up."""
    return -(-max_repeats * sizes // block_size)


def _count_selected_tokens(block_size: int, max_repeats: int, seed: int) -> Column:
    """Count each document's tokens that fall within its shard's selected blocks, including repeats."""
    size = col("size")
    cycle_size = greatest("shard_size", lit(1))
    running_window = (
        Window.partitionBy("source", "shard")
        .orderBy("draw", "id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = F.sum(size).over(running_window) - size
    start = (
        pmod(xxhash64(lit(seed), "source", "shard"), ceil(cycle_size / block_size))
        * block_size
    )
    stop = start + least(col("quota") * block_size, col("shard_size") * max_repeats)

    def count_tokens_before(position: Column) -> Column:
        return floor(position / cycle_size) * size + least(
            greatest(position % cycle_size - offset, lit(0)), size
        )

    return count_tokens_before(stop) - count_tokens_before(start)


def _join_lookup_null_safe(
    df: DataFrame, lookup_df: DataFrame, *join_keys: str
) -> DataFrame:
    """Inner join ``lookup_df`` using null-safe equality. It must have a row for every join key, including nulls."""
    key_aliases = {key: f"lookup_{key}" for key in join_keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(
        broadcast_if_small(lookup_df.withColumnsRenamed(key_aliases)), conditions
    ).drop(*key_aliases.values())
