"""A versioned table that a stream replaces atomically on each micro-batch.

Versions alternate between two directories. A version is committed once its marker file exists, so an interrupted
write leaves the previous version current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airside.schemas import Schema
from airside.sources import folders
from airside.sources.sinks import write
from airside.sources.tables import read_output

_MARKER_FOLDER = "_versions"


def write_version(df: DataFrame, table: str, version: int) -> None:
    """Write and commit ``version`` unless it is already committed. Versions must be consecutive, starting at 0."""
    spark = df.sparkSession
    marker = f"{table}/{_MARKER_FOLDER}/{version}"
    if folders.exists(spark, marker):
        # Consume the batch anyway: a streaming query only commits its state when the batch is evaluated.
        df.write.format("noop").mode("overwrite").save()
    else:
        write(df, _version_path(table, version), "parquet")
        folders.touch(spark, marker)


def read_version(
    spark: SparkSession, table: str, schema: Schema, version: int | None = None
) -> DataFrame:
    """Read one of the last two committed versions, by default the latest. The table is empty before version 0."""
    if version is None:
        version = max(
            map(int, folders.children(spark, f"{table}/{_MARKER_FOLDER}")), default=-1
        )
    return read_output(spark, _version_path(table, version), schema)


def _version_path(table: str, version: int) -> str:
    return f"{table}/{'odd' if version % 2 else 'even'}"
