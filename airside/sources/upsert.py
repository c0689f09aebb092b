"""Upserts into a plain partitioned Parquet table."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws

from airside.sources import folders
from airside.sources.sinks import rebalance_for_write, replace_partitions, write_parquet
from airside.sources.tables import read_output

_PUBLISHED = "_PUBLISHED"


def upsert(
    spark: SparkSession,
    batch: DataFrame,
    table: str,
    partition_by: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert ``batch`` into ``table``, reading and rewriting only the affected partitions.

    ``combine`` reduces existing and new rows to one row per key, and duplicate rows must not affect its result.
    The partition columns must be non-null numeric date parts derived from the key.

    Merged partitions are first written to a staging directory that readers ignore. If the job fails while
    publishing them, the next call completes the overwrite from the staged copy, so no data is lost.
    Concurrent writers are not supported.
    """
    _recover_interrupted_upserts(spark, table, partition_by)
    staging = folders.ManagedFolder(spark, f"{table}/_staged/{uuid.uuid4().hex}")
    batch = write_parquet(batch, f"{staging.location}/batch", spark)
    partition_key = concat_ws("/", *partition_by)
    affected_partitions = [
        row[0]
        for row in batch.select(*partition_by)
        .distinct()
        .select(partition_key)
        .collect()
    ]
    if affected_partitions:
        existing = read_output(spark, table, dict(batch.dtypes)).filter(
            partition_key.isin(affected_partitions)
        )
        merged = write_parquet(
            combine(existing.unionByName(batch)), f"{staging.location}/merged"
        )
        folders.mark_finished(spark, staging.location)
        _overwrite_partitions(merged, table, partition_by)
        folders.touch(spark, f"{staging.location}/{_PUBLISHED}")
    staging.remove()


def _overwrite_partitions(
    merged: DataFrame, table: str, partition_by: Sequence[str]
) -> None:
    replace_partitions(
        rebalance_for_write(merged, partition_by), table, "parquet", partition_by
    )


def _recover_interrupted_upserts(
    spark: SparkSession, table: str, partition_by: Sequence[str]
) -> None:
    for name in folders.children(spark, f"{table}/_staged"):
        staging_dir = f"{table}/_staged/{name}"
        if folders.is_finished(spark, staging_dir) and not folders.exists(
            spark, f"{staging_dir}/{_PUBLISHED}"
        ):
            _overwrite_partitions(
                spark.read.parquet(f"{staging_dir}/merged"), table, partition_by
            )
            folders.touch(spark, f"{staging_dir}/{_PUBLISHED}")
