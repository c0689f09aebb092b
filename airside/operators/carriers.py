"""Lookups against the carrier reference table. Spark broadcasts it if its stored size is within the threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from airside.operators.joins import join_lookup


def with_carrier_description(df: DataFrame, carriers: DataFrame) -> DataFrame:
    """Add the legal name of ``uniquecarrier`` as ``description``, or null for an unknown carrier."""
    return df.join(
        carriers.select(col("code").alias("uniquecarrier"), "description"),
        "uniquecarrier",
        "left",
    )


def with_carrier_code(
    df: DataFrame, carriers: DataFrame, alias_column: str, how: str = "inner"
) -> DataFrame:
    """Add the carrier ``code`` for the alias in ``alias_column``, using the smallest code if several match."""
    codes = (
        carriers.select(explode("aliases").alias(alias_column), "code")
        .groupBy(alias_column)
        .agg(F.min("code").alias("code"))
    )
    return join_lookup(df, codes, [alias_column], how)
