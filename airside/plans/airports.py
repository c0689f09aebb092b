"""Airport dimensions and the coordinate lookup table used to join flights to weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, when

from airside.operators import airports
from airside.plans import inputs
from airside.session import run_concurrently
from airside.sources import files
from airside.sources.scratch import materialize, scratch_path
from airside.sources.sinks import write
from airside.sources.tables import create_local_table, read_landed_files, read_table

__all__ = [
    "airport_dimension",
    "airport_directory_load",
    "airport_directory_folder_load",
    "coordinates_complete",
    "origin_coordinate_check",
]

# Latitude and longitude of origins missing from every airport directory.
SUPPLEMENTAL_COORDINATES = (
    ("QZA", 41.3172, -98.2046),
    ("QZB", 34.6618, -113.0725),
    ("QZC", 47.4093, -102.8851),
    ("QZD", 32.5437, -95.7164),
)


def read_airports_with_elevation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the airports that have a non-null elevation."""
    return read_table(spark, data_dir, "airports").filter(
        col("elevation_ft").isNotNull()
    )


def build_origin_coordinates(
    spark: SparkSession, data_dir: str, flights: DataFrame
) -> DataFrame:
    """Extend the known coordinates to cover the origins in ``flights``."""
    supplemental = create_local_table(
        spark,
        SUPPLEMENTAL_COORDINATES,
        "origin string, latitude_deg double, longitude_deg double",
    )
    known = inputs.read_known_coordinates(spark, data_dir)
    directory = airport_directory_load(spark, data_dir)
    return airports.fill_missing_coordinates(flights, known, directory, supplemental)


def airport_dimension(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the airport dimension as CSV, excluding airports with no elevation."""
    dimension = read_airports_with_elevation(spark, data_dir)
    write(dimension, output or scratch_path(spark, "airports"), "csv")
    return dimension


def airport_directory_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed headerless airport directory files into named, typed columns."""
    return airports.parse_directory(
        files.explode_lines(
            read_landed_files(spark, data_dir, "airport_directory", spread=False)
        )
    )


def airport_directory_folder_load(
    spark: SparkSession, folder: str, pattern: str = "*.dat"
) -> DataFrame:
    """Parse the headerless airport directory files in a folder, ignoring invalid UTF-8 bytes."""
    return airports.parse_directory(
        files.explode_lines(files.read_files(spark, folder, pattern))
    )


def coordinates_complete(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add coordinates for missing flight origins from the airport directory, falling back to the supplemental list.

    Writes three CSV folders: ``coordinates`` (the combined list), ``new_origins`` (origins missing from the
    known list) and ``without_coordinates`` (origins that are still unresolved).
    """
    output = output or scratch_path(spark, "coordinates")
    combined = materialize(
        build_origin_coordinates(spark, data_dir, inputs.flights(spark, data_dir)),
        "coordinates",
    )
    unresolved = combined.filter(
        col("latitude_deg").isNull() | col("longitude_deg").isNull()
    )
    run_concurrently(
        spark,
        lambda: write(combined, f"{output}/coordinates", "csv"),
        lambda: write(
            combined.filter(col("source") != "known"), f"{output}/new_origins", "csv"
        ),
        lambda: write(
            unresolved.select("origin", "source"),
            f"{output}/without_coordinates",
            "csv",
        ),
    )
    return combined


def origin_coordinate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flight origins with missing, incomplete or conflicting coordinates."""
    flight_counts = (
        inputs.flights(spark, data_dir)
        .groupBy("origin")
        .agg(count("*").alias("n_flights"))
        .dropna()
    )
    coordinates = struct(*airports.COORDINATE_COLUMNS)
    is_incomplete = col("latitude_deg").isNull() | col("longitude_deg").isNull()
    coordinate_checks = (
        read_table(spark, data_dir, "origin_coordinates")
        .groupBy("origin")
        .agg(
            min_by(is_incomplete, "line_no").alias("first_has_gap"),
            (F.min(coordinates) != F.max(coordinates)).alias("differs"),
        )
    )
    problem = (
        when(col("first_has_gap").isNull(), "absent")
        .when(col("first_has_gap"), "incomplete")
        .when(col("differs"), "conflicting")
    )
    return (
        flight_counts.join(coordinate_checks, "origin", "left")
        .select("origin", problem.alias("problem"), "n_flights")
        .dropna()
    )
