"""Element-wise lookup of an array column in a keyed table."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    first,
    from_json,
    get,
    lit,
    pmod,
    posexplode,
    sequence,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StringType

from airside.operators.joins import join_lookup

MAX_INLINE_ENTRIES = 50_000

_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "y-M-d H:m:s.SSSSSSXXX",
    "timestampNTZFormat": "y-M-d H:m:s.SSSSSS",
}

EntrySelector = Callable[[Column, Column], Column]


class LookupTable:
    """A lookup table with a unique string column ``key``; the remaining columns form each key's entry.

    A table of up to ``max_inline`` entries is inlined in the query plan as a hash table, so lookups run
    map-side without a shuffle. Inlining amounts to a broadcast, so a larger table is joined to the
    exploded arrays instead. Both strategies read the input once and give the same result.
    """

    def __init__(
        self, table: DataFrame, key: str, max_inline: int = MAX_INLINE_ENTRIES
    ):
        entry = struct(*[name for name in table.columns if name != key])
        self._entries = table.select(col(key).alias("key"), entry.alias("entry"))
        head = (
            self._entries.withColumn("hash", F.hash("key"))
            .limit(max_inline + 1)
            .collect()
        )
        self._entry_of = self._inline(head) if len(head) <= max_inline else None

    def look_up(
        self, df: DataFrame, keys: Column, selector: EntrySelector, output_column: str
    ) -> DataFrame:
        """Add an array column of ``selector(key, entry)`` for each of ``keys``. Unknown keys have null entries."""
        if self._entry_of is None:
            return self._look_up_by_join(df, keys, selector, output_column)
        return df.withColumn(
            output_column,
            transform(keys, lambda key: selector(key, self._entry_of(key))),
        )

    def _inline(self, entries: list[Row]) -> Callable[[Column], Column]:
        """Build a lookup over small hash-bucketed maps, because Spark looks up map keys by linear scan."""
        buckets: list[dict] = [{} for _ in range(len(entries) // 2 + 1)]
        for key, entry, key_hash in entries:
            buckets[key_hash % len(buckets)][key] = entry.asDict()
        entry_type = self._entries.schema["entry"].dataType
        bucket_maps = from_json(
            lit(json.dumps(buckets)), ArrayType(MapType(StringType(), entry_type))
        )
        return lambda key: try_element_at(
            get(bucket_maps, pmod(F.hash(key), len(buckets))), key
        )

    def _look_up_by_join(
        self, df: DataFrame, keys: Column, selector: EntrySelector, output_column: str
    ) -> DataFrame:
        """Explode, join and regroup in one pass over ``df``, carrying each source row at position 0 before its keys.

        Rows are regrouped by a content hash, which unlike a generated row id is stable across task retries.
        """
        packed = df.select(struct("*").alias("row"), keys.alias("keys"))
        hashed = packed.withColumn(
            "digest", sha2(to_json("row", _MICROSECOND_TIMESTAMP_OPTIONS), 256)
        )
        prefixed_keys = concat(array("digest"), coalesce("keys", array()))
        is_head = col("place") == 0
        head = when(is_head, struct("row", col("keys").isNotNull().alias("has_keys")))
        exploded = hashed.select("*", posexplode(prefixed_keys).alias("place", "key"))
        elements = exploded.select("digest", "place", "key", head.alias("head"))
        indexed_value = when(
            ~is_head, struct("place", selector(col("key"), col("entry")).alias("value"))
        )
        regrouped = (
            join_lookup(elements, self._entries, ["key"])
            .groupBy("digest")
            .agg(
                first("head", ignorenulls=True).alias("head"),
                count_if(is_head).alias("copies"),
                sort_array(collect_set(indexed_value))["value"].alias("found"),
            )
        )
        with_duplicates = regrouped.withColumn(
            "copy", explode(sequence(lit(1), "copies"))
        )
        return with_duplicates.select(
            "head.row.*", when(col("head.has_keys"), col("found")).alias(output_column)
        )
