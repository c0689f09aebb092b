"""Readers for the input tables and for stored outputs. Schemas are declared, never inferred."""

from __future__ import annotations

import math
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airside.schemas import (
    FLIGHTS_EARLY,
    FLIGHTS_MIDDLE,
    FLIGHTS_RECENT,
    TABLES,
    Schema,
    to_ddl,
)
from airside.sources import folders
from airside.sources.deliveries import (
    assign_sequence_numbers,
    parse_deliveries,
    read_csv_table,
    read_flight_csv_table,
)
from airside.sources.files import compute_fingerprint, read_files
from airside.sources.sinks import FORMAT_OPTIONS

# Spark's minimum split size is 4 MB, so a table below this threshold leaves more than half of the cores idle.
_BYTES_PER_CORE = 2 * 1024 * 1024
_FLIGHT_SCHEMAS = (FLIGHTS_EARLY, FLIGHTS_MIDDLE, FLIGHTS_RECENT)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def resolve_table_location(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return an input table's path, trying ``<name>.parquet``, ``<name>.csv``, then the JSON directory ``<name>/``."""
    candidates = [
        table_path(data_dir, name),
        f"{data_dir}/{name}.csv",
        f"{data_dir}/{name}",
    ]
    return next(
        (location for location in candidates if folders.exists(spark, location)),
        candidates[0],
    )


def is_parquet(spark: SparkSession, data_dir: str, name: str) -> bool:
    return resolve_table_location(spark, data_dir, name) == table_path(data_dir, name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``data_dir`` in any supported format."""
    return read_from_location(
        spark, resolve_table_location(spark, data_dir, name), TABLES[name]
    )


def read_from_location(spark: SparkSession, location: str, schema: Schema) -> DataFrame:
    """Read ``location`` with ``schema``, as Parquet or CSV based on its extension and as JSON otherwise."""
    if location.endswith(".parquet"):
        return spark.read.schema(to_ddl(schema)).parquet(location)
    if location.endswith(".csv"):
        return (read_flight_csv_table if schema in _FLIGHT_SCHEMAS else read_csv_table)(
            spark, location, schema
        )
    return assign_sequence_numbers(
        parse_deliveries(read_files(spark, location, "*.json"), schema)
    )


def input_fingerprint(spark: SparkSession, data_dir: str, names: Iterable[str]) -> str:
    """Return a fingerprint that changes whenever any file in the given input tables changes."""
    return compute_fingerprint(
        spark, [resolve_table_location(spark, data_dir, name) for name in names]
    )


def read_landed_files(
    spark: SparkSession, data_dir: str, kind: str, spread: bool = True
) -> DataFrame:
    """Read ``file_id``, ``path`` and ``body`` for landed files of one kind. See ``repartition_if_small``."""
    files = (
        read_table(spark, data_dir, "landed_files")
        .where(col("kind") == kind)
        .select("file_id", "path", "body")
    )
    return (
        repartition_if_small(files, data_dir, ["landed_files"], "file_id")
        if spread
        else files
    )


def repartition_if_small(
    df: DataFrame, data_dir: str, tables: Iterable[str], *keys: str
) -> DataFrame:
    """Repartition ``df`` across all cores if its source Parquet tables are too small for a fully parallel scan.

    Intended for rows that are expensive to process, such as a whole file, a document or a month of readings.
    """
    spark = df.sparkSession
    paths = [table_path(data_dir, name) for name in tables]
    cores = spark.sparkContext.defaultParallelism
    size = sum(
        folders.size_in_bytes(spark, path) if folders.exists(spark, path) else math.inf
        for path in paths
    )
    return (
        df.repartition(cores, *keys)
        if size < cores * _BYTES_PER_CORE * len(paths)
        else df
    )


def read_parquet_recursive(spark: SparkSession, root: str, schema: Schema) -> DataFrame:
    """Read all Parquet files under ``root`` as one table, without partition discovery."""
    return (
        spark.read.schema(to_ddl(schema))
        .option("recursiveFileLookup", "true")
        .parquet(root)
    )


def read_output(
    spark: SparkSession, location: str, schema: Schema, file_format: str = "parquet"
) -> DataFrame:
    """Read an output table with its partition columns, or return an empty DataFrame if it does not exist."""
    if not folders.exists(spark, location):
        return create_local_table(spark, [], to_ddl(schema))
    reader = (
        spark.read.format(file_format)
        .options(**FORMAT_OPTIONS[file_format])
        .schema(to_ddl(schema))
    )
    return reader.load(location).select(*schema)


def create_local_table(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a local relation from settings or model parameters, so that the optimizer knows its size."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def row_position_columns(name: str) -> list[Column]:
    """Return the file path and row index of a Parquet input table, to distinguish duplicate rows without a shuffle.

    The path is relative to the table, so row identifiers stay stable if the table is moved.
    """
    return [
        substring_index("_metadata.file_path", table_path("", name), -1),
        col("_metadata.row_index"),
    ]
