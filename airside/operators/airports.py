"""Airport directory parsing and coordinate enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    desc,
    get,
    lit,
    min_by,
    nullif,
    size,
    struct,
    zeroifnull,
)

from airside.functions import delimited
from airside.functions.arrays import select_and_filter
from airside.functions.numbers import parse_strict
from airside.operators.joins import join_lookup
from airside.operators.rows import first_per_key, union_by_name
from airside.schemas import AIRPORT_DIRECTORY, COORDINATES

COORDINATE_COLUMNS = ("longitude_deg", "latitude_deg")


def parse_directory(lines: DataFrame) -> DataFrame:
    """Parse headerless airport directory lines into typed records, dropping lines with the wrong field count."""
    valid_fields = select_and_filter(
        delimited.fields(col("line")),
        lambda fields: size(fields) == len(AIRPORT_DIRECTORY),
    )
    columns = [
        parse_strict(nullif(get("fields", index), lit("\\N")), data_type).alias(name)
        for index, (name, data_type) in enumerate(AIRPORT_DIRECTORY.items())
    ]
    return lines.withColumn("fields", valid_fields).select(
        "file_id", "line_no", *columns
    )


def get_latest_directory_records(directory: DataFrame, *columns: str) -> DataFrame:
    """For each IATA code (as ``origin``), return ``columns`` from the last record in which they are all non-null."""
    complete_records = directory.select(
        col("iata").alias("origin"), "file_id", "line_no", *columns
    ).dropna()
    return first_per_key(
        complete_records, ["origin"], desc("file_id"), desc("line_no")
    ).select("origin", *columns)


def deduplicate_coordinates(coordinates: DataFrame) -> DataFrame:
    """Keep the first listed coordinates for each origin, even if they are null."""
    with_origin = coordinates.filter(col("origin").isNotNull())
    return first_per_key(with_origin, ["origin"], "line_no").select(
        "origin", *COORDINATE_COLUMNS
    )


def fill_missing_coordinates(
    flights: DataFrame, known: DataFrame, directory: DataFrame, patch: DataFrame
) -> DataFrame:
    """Return every origin in ``known`` or ``flights`` with its coordinates and their ``source``.

    The order of precedence is ``known``, ``directory``, then ``patch``. The latter two never add an origin.
    """
    flight_origins = flights.select("origin").dropna().distinct()
    directory_coordinates = get_latest_directory_records(
        directory, "longitude", "latitude"
    ).toDF("origin", *COORDINATE_COLUMNS)
    sources_by_priority = {
        "known": known,
        "directory": directory_coordinates,
        "patch": patch,
        "missing": flight_origins,
    }
    candidates = union_by_name(
        source_df.withColumns({"source": lit(source), "preference": lit(priority)})
        for priority, (source, source_df) in enumerate(sources_by_priority.items())
    )
    resolved = candidates.groupBy("origin").agg(
        min_by(struct(*COORDINATE_COLUMNS, "source"), "preference").alias("best"),
        bool_or(col("source").isin("known", "missing")).alias("wanted"),
    )
    return resolved.filter("wanted").select("origin", "best.*").select(*COORDINATES)


def with_coordinates(flights: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Left-join flights to ``coordinates`` (one row per origin) and fill null scheduled arrival times with 0."""
    enriched = join_lookup(flights, coordinates.drop("source"), ["origin"])
    return enriched.withColumn("crsarrtime", zeroifnull("crsarrtime"))
