"""Shard assignment using Maglev consistent hashing (Eisenbud et al., NSDI 2016).

The lookup table has a prime number of slots. Each shard has its own permutation of the slots, and the table is filled
round-robin, with each shard taking the next free slot in its permutation. Slot counts per shard therefore differ by at
most one, and adding or removing a shard moves few rows between the other shards. A row's key is hashed to a slot, so
assignment takes one lookup and no shuffle.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, posexplode, split, xxhash64

from airside.llm.frames import column
from airside.sources.sinks import rebalance_for_write, write

# Size limit for the broadcast lookup table. The table size is configured and never depends on the data.
MAX_SLOTS = 2**21


def build_lookup_table(
    shards: int | Iterable[int], n_slots: int = 65_537, seed: int = 0
) -> list[int]:
    """Build the slot-to-shard lookup table.

    ``shards`` is a shard count or an iterable of shard ids. Using 100 slots per shard keeps the imbalance within 1%.
    """
    shard_ids = sorted(set(range(shards) if isinstance(shards, int) else shards))
    if not 1 <= len(shard_ids) <= n_slots <= MAX_SLOTS or not _is_prime(n_slots):
        raise ValueError(
            f"The slots must be a prime number from that of the shards, one at least, up to {MAX_SLOTS}"
        )
    round_robin = itertools.cycle(
        [(shard, _slot_permutation(shard, n_slots, seed)) for shard in shard_ids]
    )
    table: list[int | None] = [None] * n_slots
    for shard, permutation in itertools.islice(round_robin, n_slots):
        table[next(slot for slot in permutation if table[slot] is None)] = shard
    return table


def assign_shards(
    df: DataFrame,
    shards: int | Iterable[int] = 256,
    key: str = "doc_id",
    n_slots: int = 65_537,
    seed: int = 0,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns, replacing any existing columns with those names.

    Only the key is read, so texts may be null or of any length. Rows with equal keys share a shard, as do all rows
    with a null key. Empty input returns an empty result. Keep ``n_slots`` and ``seed`` fixed when resharding.
    """
    table_csv = ",".join(map(str, build_lookup_table(shards, n_slots, seed)))
    slot_entries = posexplode(split(lit(table_csv), ",").cast("array<int>")).alias(
        "slot", "shard"
    )
    lookup = df.sparkSession.range(1, numPartitions=1).select(slot_entries)
    passthrough_columns = [
        column(name) for name in df.columns if name.lower() not in lookup.columns
    ]
    slot = pmod(xxhash64(lit(seed), column(key)), lit(n_slots)).cast("int")
    return (
        df.select(*passthrough_columns, slot.alias("slot"))
        .join(broadcast(lookup), "slot")
        .select(*passthrough_columns, "slot", "shard")
    )


def write_shards(df: DataFrame, location: str) -> None:
    """Write the output of ``assign_shards`` as Parquet partitioned by shard. Large shards are split across tasks."""
    write(rebalance_for_write(df, ["shard"]), location, "parquet", ["shard"])


def _slot_permutation(shard: int, n_slots: int, seed: int) -> Iterator[int]:
    """Generate the shard's slot permutation. Because ``n_slots`` is prime, any stride visits each slot exactly once."""
    digest = hashlib.sha256(f"{seed}/{shard}".encode()).digest()
    offset = int.from_bytes(digest[:8]) % n_slots
    stride = int.from_bytes(digest[8:16]) % (n_slots - 1) + 1
    return ((offset + step * stride) % n_slots for step in range(n_slots))


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, math.isqrt(number) + 1)
    )
