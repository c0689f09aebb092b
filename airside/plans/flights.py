"""Flight pipeline: ingest raw files, unify vintages, then join coordinates and departure weather."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from airside import schemas
from airside.operators import airports, weather
from airside.operators.flights import (
    decode_csv_line,
    describe_csv_header,
    parse_csv_lines,
)
from airside.operators.rows import union_by_name
from airside.plans import inputs
from airside.plans.airports import airport_directory_load, build_origin_coordinates
from airside.plans.weather import HOURLY_WRITE_SETTINGS, partition_hourly_by_month
from airside.session import changed_settings, run_concurrently
from airside.sources import files, folders
from airside.sources.scratch import materialize, scratch_path
from airside.sources.sinks import rebalance_for_write, write, write_parquet
from airside.sources.tables import (
    input_fingerprint,
    read_landed_files,
    read_output,
    read_table,
    read_parquet_recursive,
    repartition_if_small,
)

__all__ = [
    "flight_csv_load",
    "flight_csv_folder_load",
    "flights_unified",
    "flights_with_coordinates",
    "flights_with_weather",
    "flights_with_utc_weather",
    "flights_weather_refresh",
]

log = logging.getLogger(__name__)

# Rebalance output files by origin to match the weather join's ordering. Round-robin would sort and scatter the rows.
_BY_ORIGIN = ["origin"]


def flight_csv_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load landed flight CSV files of all layouts into one typed schema, quarantining malformed lines.

    Valid rows are written to ``accepted``. Lines with the wrong field count are written to ``quarantine`` with
    their file, line number and raw text. Return the union of both with a ``rejected`` flag.
    """
    lines = files.explode_lines_with_header(
        read_landed_files(spark, data_dir, "flight_csv", spread=False),
        describe_csv_header,
    )
    repartitioned = repartition_if_small(
        lines, data_dir, ["landed_files"], "file_id", "line_no"
    )
    return _load_flight_lines(
        repartitioned, output or scratch_path(spark, "flight-files")
    )


def flight_csv_folder_load(
    spark: SparkSession, folder: str, output: str, pattern: str = "*.csv"
) -> DataFrame:
    """Load a folder of flight CSV files of any size, using the same rules as ``flight_csv_load``."""
    raw_lines = files.read_lines_with_header(
        spark, folder, pattern, describe_csv_header
    )
    return _load_flight_lines(
        raw_lines.withColumn("line", decode_csv_line(col("line"), col("header"))),
        output,
    )


def _load_flight_lines(lines: DataFrame, output: str) -> DataFrame:
    flights, rejects = parse_csv_lines(lines)
    accepted, quarantined = run_concurrently(
        lines.sparkSession,
        lambda: write_parquet(flights, f"{output}/accepted"),
        lambda: write_parquet(rejects, f"{output}/quarantine"),
    )
    combined = union_by_name(
        [
            accepted.withColumn("rejected", lit(False)),
            quarantined.withColumn("rejected", lit(True)),
        ]
    )
    return combined.select("file_id", "line_no", "rejected", *schemas.FLIGHTS)


def flights_unified(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Unify the three vintages into the Parquet folders ``old`` and ``new``, and read them back as one table."""
    output = output or scratch_path(spark, "flights")
    run_concurrently(
        spark,
        lambda: write(
            inputs.flights(spark, data_dir, inputs.OLD_VINTAGES),
            f"{output}/old",
            "parquet",
        ),
        lambda: write(
            inputs.flights(spark, data_dir, inputs.NEW_VINTAGES),
            f"{output}/new",
            "parquet",
        ),
    )
    return read_parquet_recursive(spark, output, schemas.FLIGHTS)


def flights_with_coordinates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    flights_folder: str | None = None,
) -> DataFrame:
    """Join each flight to the known coordinates of its origin and write one Parquet folder.

    ``flights_folder`` is an output of ``flights_unified``. If omitted, the vintages are unified on read.
    """
    flights = (
        read_parquet_recursive(spark, flights_folder, schemas.FLIGHTS)
        if flights_folder
        else inputs.flights(spark, data_dir)
    )
    located_flights = airports.with_coordinates(
        flights, inputs.read_known_coordinates(spark, data_dir)
    )
    return write_parquet(
        located_flights, output or scratch_path(spark, "located-flights")
    )


def flights_with_weather(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    flights_folder: str | None = None,
    weather_folder: str | None = None,
) -> DataFrame:
    """Join each flight to the weather at its origin for the hour nearest its scheduled departure.

    ``flights_folder`` is an output of ``flights_with_coordinates``, and ``weather_folder`` is any directory tree
    of hourly weather Parquet files. Either dataset is derived from the input tables if its folder is omitted.
    """
    if flights_folder:
        located_flights = read_parquet_recursive(
            spark, flights_folder, schemas.LOCATED_FLIGHTS
        )
    else:
        located_flights = inputs.read_flights_with_coordinates(spark, data_dir)
    hour_bitmaps = weather.build_flight_hour_bitmaps(located_flights)
    if weather_folder:
        readings = _read_stored_readings(spark, weather_folder, hour_bitmaps)
    else:
        readings = inputs.readings_in_force(spark, data_dir, flown=hour_bitmaps)
    joined = weather.with_weather(located_flights, readings)
    # Add derived columns after rebalancing to keep them out of the shuffle.
    derived_columns = weather.departure_parts()
    rebalanced = (
        rebalance_for_write(joined.drop(*derived_columns), _BY_ORIGIN)
        .withColumns(derived_columns)
        .select(*joined.columns)
    )
    return write_parquet(rebalanced, output or scratch_path(spark, "flights-weather"))


def _read_stored_readings(
    spark: SparkSession, folder: str, flown: DataFrame
) -> DataFrame:
    """Read the latest stored hourly readings. Rows converted from JSON use ``file_id`` as their ``response_id``."""
    hourly = read_parquet_recursive(
        spark, folder, schemas.WEATHER_HOURLY | {"file_id": "bigint"}
    )
    hourly_with_ids = hourly.withColumn(
        "response_id", coalesce("response_id", "file_id")
    )
    return weather.get_latest_readings(hourly_with_ids, flown=flown)


def flights_with_utc_weather(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join flights to weather like ``flights_with_weather``, but on the UTC departure hour.

    Schedules use local time and weather uses UTC, so the unadjusted join is off by hours. This job applies the airport
    directory's UTC offset and daylight saving rule, and rounds departures at or after 23:30 up to the next day.
    The hour used as the join key is returned as ``utc_hour``. It and the weather columns are null if the offset is
    unknown or the time is invalid.
    """
    directory = airport_directory_load(spark, data_dir).fillna("", ["dst"])
    timezones = airports.get_latest_directory_records(directory, "timezone", "dst")
    locations = weather.with_location_key(
        inputs.read_known_coordinates(spark, data_dir)
    ).join(timezones, "origin", "full")
    located_flights = airports.with_coordinates(
        inputs.flights(spark, data_dir), materialize(locations, "places")
    )
    utc_flights = located_flights.withColumn(
        "utc_hour", weather.utc_hour(col("timezone"), col("dst"))
    )
    readings = inputs.readings_in_force(
        spark,
        data_dir,
        flown=weather.build_flight_hour_bitmaps(utc_flights, "utc_hour"),
    )
    joined = weather.with_weather(utc_flights, readings, "utc_hour")
    return write_parquet(
        rebalance_for_write(joined, _BY_ORIGIN),
        output or scratch_path(spark, "flights-utc-weather"),
    )


def flights_weather_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full pipeline with missing coordinates filled in, writing each stage under ``output``.

    A rerun with the same ``output`` reuses completed stages and overwrites partially written ones.
    If any input file has changed, all stages are rebuilt.
    """
    output = output or scratch_path(spark, "flight-chain")
    tables = (
        *inputs.VINTAGES,
        "origin_coordinates",
        "landed_files",
        "weather_responses",
    )
    fingerprint = input_fingerprint(spark, data_dir, tables)

    def run_stage(
        name: str,
        schema: schemas.Schema,
        build: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        folder = f"{output}/{name}"
        if folders.is_finished(spark, folder, fingerprint):
            log.info("Reusing the finished stage %s", folder)
        else:
            write(build(), folder, "parquet", partition_by)
            folders.mark_finished(spark, folder, fingerprint)
        return read_output(spark, folder, schema)

    def run_flight_stages() -> DataFrame:
        flights = run_stage(
            "flights", schemas.FLIGHTS, lambda: inputs.flights(spark, data_dir)
        )
        coordinates = run_stage(
            "coordinates",
            schemas.COORDINATES,
            lambda: build_origin_coordinates(spark, data_dir, flights),
        )
        return run_stage(
            "located_flights",
            schemas.LOCATED_FLIGHTS,
            lambda: airports.with_coordinates(flights, coordinates),
        )

    def run_weather_stage() -> DataFrame:
        def build() -> DataFrame:
            return partition_hourly_by_month(
                read_table(spark, data_dir, "weather_responses")
            )

        return run_stage(
            "hourly_weather",
            schemas.WEATHER_HOURLY,
            build,
            partition_by=list(schemas.YEAR_MONTH),
        )

    with changed_settings(spark, HOURLY_WRITE_SETTINGS):
        located_flights, hourly = run_concurrently(
            spark, run_flight_stages, run_weather_stage
        )
    joined = weather.with_weather(
        located_flights,
        weather.get_latest_readings(
            hourly, flown=weather.build_flight_hour_bitmaps(located_flights)
        ),
    )
    return run_stage(
        "flights_weather",
        schemas.FLIGHTS_WEATHER,
        lambda: rebalance_for_write(joined, _BY_ORIGIN),
    )
