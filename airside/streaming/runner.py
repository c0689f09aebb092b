"""Shared streaming helpers for reading landing directories, running micro-batches and deduplicating records."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit, min_by, struct

from airside.schemas import TABLES, to_ddl
from airside.session import changed_settings
from airside.sources.deliveries import (
    DELIVERY,
    assign_sequence_numbers,
    parse_deliveries,
)
from airside.sources.files import modified_at
from airside.sources.scratch import Store, workspace

# Use RocksDB to keep unbounded state on executor disks, and changelog checkpointing to upload only a batch's changes.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_IS_NEW = "is_new_key"
# The batch ID occupies the upper bits of each generated arrival_no.
_BATCH_SHIFT = 40


def read_landing_stream(
    spark: SparkSession,
    path: str,
    table: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a directory of Parquet or JSON files using the schema of the input table ``table``.

    JSON records also get a ``DELIVERY`` column, which ``run_batches`` uses to assign sequence numbers.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_format != "json":
        return reader.load(path, file_format, to_ddl(TABLES[table]))
    files = reader.text(path, wholetext=True, pathGlobFilter="*.json").select(
        col("_metadata.file_path").alias("path"),
        modified_at().alias("fetched_at"),
        col("value").alias("body"),
    )
    return parse_deliveries(files, TABLES[table])


def run_batches(
    stream: DataFrame,
    output: str,
    handler: Callable[[DataFrame, int, Store], None],
    output_mode: str = "append",
) -> None:
    """Process all available data in micro-batches with ``handler``, then stop.

    ``handler`` also receives the batch ID and a function that materializes a DataFrame for the duration of the batch.
    New checkpoints use ``ROCKSDB_STATE_SETTINGS`` unless the session configuration overrides them.
    """
    spark = stream.sparkSession

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        with workspace(spark, "batch") as materialize:
            if {DELIVERY, "arrival_no"} <= set(batch.columns):
                batch = assign_sequence_numbers(
                    materialize(batch), batch_id << _BATCH_SHIFT
                )
            handler(batch.drop(DELIVERY), batch_id, materialize)

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{output}/checkpoint"
    )
    with changed_settings(
        spark,
        {
            name: spark.conf.get(name, value)
            for name, value in ROCKSDB_STATE_SETTINGS.items()
        },
    ):
        query = writer.foreachBatch(run_batch).trigger(availableNow=True).start()
    query.awaitTermination()


def with_new_key_markers(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a marker row for each key to the batch in which it first appears. See ``deduplicate_batch``.

    Calling ``dropDuplicates`` on the full rows would keep an arbitrary duplicate within a batch. The state
    holds only keys and has no watermark, because duplicates may arrive arbitrarily late.
    """
    markers = stream.select(*keys).dropDuplicates().withColumn(_IS_NEW, lit(True))
    return stream.unionByName(markers, allowMissingColumns=True)


def deduplicate_batch(marked_batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row with the lowest ``arrival_no`` for each key first seen in this batch."""
    value_columns = marked_batch.drop(_IS_NEW, *keys).columns
    per_key = marked_batch.groupBy(*keys).agg(
        min_by(struct(*value_columns), "arrival_no").alias("first"),
        bool_or(_IS_NEW).alias(_IS_NEW),
    )
    return per_key.filter(_IS_NEW).select(*keys, "first.*")
