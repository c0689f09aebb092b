"""Shared input datasets for flight jobs. All are lazily evaluated, so each job reads only the columns it uses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col

from airside.operators import airports, sampling, weather
from airside.operators.flights import filter_from_year, unify_schema
from airside.operators.rows import union_by_name
from airside.schemas import FLIGHTS_WEATHER
from airside.sources.tables import (
    is_parquet,
    read_table,
    read_parquet_recursive,
    row_position_columns,
)

OLD_VINTAGES = ("flights_early",)
NEW_VINTAGES = ("flights_middle", "flights_recent")
VINTAGES = OLD_VINTAGES + NEW_VINTAGES


def flights(
    spark: SparkSession,
    data_dir: str,
    vintages: Sequence[str] = VINTAGES,
    first_year: int | None = None,
) -> DataFrame:
    """Read the given flight vintages into the unified schema, skipping flights before ``first_year``."""
    tables = [read_table(spark, data_dir, vintage) for vintage in vintages]
    return union_by_name(
        unify_schema(filter_from_year(table, first_year) if first_year else table)
        for table in tables
    )


def read_with_random_draws(
    spark: SparkSession, data_dir: str, name: str, seed: int
) -> DataFrame:
    """Read a table with a reproducible random ``draw`` per row. Only Parquet has row positions to derive it from."""
    df = read_table(spark, data_dir, name)
    if is_parquet(spark, data_dir, name):
        return df.withColumn("draw", sampling.draw(seed, row_position_columns(name)))
    return sampling.with_sampling_hash(df, seed)


def read_known_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return airports.deduplicate_coordinates(
        read_table(spark, data_dir, "origin_coordinates")
    )


def readings_in_force(
    spark: SparkSession,
    data_dir: str,
    first_year: int | None = None,
    flown: DataFrame | None = None,
) -> DataFrame:
    """Return the latest hourly weather readings, limited to the flight hours in ``flown`` if given.

    Responses that end before ``first_year`` are filtered out before flattening.
    """
    responses = read_table(spark, data_dir, "weather_responses")
    if first_year:
        responses = responses.filter(array_max("hourly.time") >= f"{first_year:04d}")
    return weather.extract_latest_readings(responses, flown)


def read_flights_with_coordinates(
    spark: SparkSession, data_dir: str, first_year: int | None = None
) -> DataFrame:
    """Read flights with the exact and rounded coordinates of their origin."""
    coordinates = weather.with_location_key(read_known_coordinates(spark, data_dir))
    return airports.with_coordinates(
        flights(spark, data_dir, first_year=first_year), coordinates
    )


def flights_and_weather(
    spark: SparkSession,
    data_dir: str,
    joined: str | None = None,
    first_year: int | None = None,
) -> DataFrame:
    """Return flights joined to their departure weather, from ``first_year`` onward if given.

    ``joined`` is the path to a materialized weather join. Passing it avoids recomputing the join in each job.
    """
    if joined:
        df = read_parquet_recursive(spark, joined, FLIGHTS_WEATHER)
    else:
        located_flights = read_flights_with_coordinates(spark, data_dir, first_year)
        df = weather.with_weather(
            located_flights,
            readings_in_force(
                spark,
                data_dir,
                first_year,
                weather.build_flight_hour_bitmaps(located_flights),
            ),
        )
    return df.filter(col("year") >= first_year) if first_year else df
