"""Register data directories as external catalog tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airside.sources import folders
from airside.sources.scratch import scratch_path
from airside.sources.sinks import FORMAT_OPTIONS, write
from airside.sources.tables import read_table, table_path


def create_namespace(spark: SparkSession, namespace: str) -> None:
    """Create the namespace if missing. Table files live outside its directory, so dropping it does not delete them."""
    spark.sql("CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name)", {"name": namespace})


def register_inputs(
    spark: SparkSession, data_dir: str, namespace: str, table_names: Iterable[str]
) -> None:
    """Register input tables from ``data_dir`` in the catalog. CSV and JSON inputs are converted to Parquet first."""
    create_namespace(spark, namespace)
    for name in table_names:
        df = read_table(spark, data_dir, name)
        location = table_path(data_dir, name)
        if not folders.exists(spark, location):
            location = scratch_path(spark, name)
            write(df, location, "parquet")
        register_table(spark, f"{namespace}.{name}", df.schema, location, "parquet")


def register_table(
    spark: SparkSession, name: str, schema: StructType, location: str, file_format: str
) -> DataFrame:
    """Register ``location`` as the external table ``name`` and return it as a DataFrame.

    An existing external table with that name is replaced. A managed table raises ``ValueError``, because
    dropping it would delete its files.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})
    # Qualify the path, since the catalog would resolve a relative one against the namespace directory.
    location = folders.qualify_path(spark, location)
    spark.catalog.createTable(
        name, location, file_format, schema, **FORMAT_OPTIONS[file_format]
    )
    return spark.table(name)
