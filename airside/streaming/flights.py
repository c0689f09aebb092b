"""Streaming jobs for flight records and weather responses, which may arrive out of order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_min, col, substring, xxhash64

from airside.functions.dates import parse_minute_timestamp
from airside.operators import airports, weather
from airside.operators.flights import disruption_counts, unify_schema
from airside.operators.joins import broadcast_if_small
from airside.plans import inputs
from airside.schemas import FLIGHTS_WEATHER, READINGS, YEAR_MONTH
from airside.sources import folders
from airside.sources.scratch import Store
from airside.sources.sinks import rebalance_for_write, replace_partitions, write
from airside.sources.tables import input_fingerprint, read_output, read_table
from airside.sources.upsert import upsert
from airside.sources.versions import read_version, write_version
from airside.streaming.runner import read_landing_stream, run_batches

__all__ = [
    "stream_weather_upsert",
    "stream_flight_weather",
    "stream_carrier_disruptions",
]

_LOCATION_TIME_SCHEMA = {"latitude": "double", "longitude": "double", "time": "string"}
_CURRENT_WEATHER_SCHEMA = (
    _LOCATION_TIME_SCHEMA
    | {"response_id": "bigint"}
    | dict.fromkeys(READINGS, "double")
)
_MONTH_LOCATION_KEY = (*YEAR_MONTH, "latitude", "longitude")
_HOURS_PER_TASK = 1_000_000
_PREPARED = "_prepared"


def stream_weather_upsert(
    spark: SparkSession,
    landing: str,
    output: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert new and revised responses into an hourly weather table, keeping the latest per location and hour.

    The table is partitioned by year and month, and a batch rewrites only the affected partitions. Rows for the same
    location and month stay co-located and sorted by time, which compresses well in shuffles and files. The number of
    tasks scales with the row count, so that each task can sort its partition in memory.
    """

    def get_latest_readings(readings: DataFrame) -> DataFrame:
        num_partitions = max(
            spark.sparkContext.defaultParallelism, readings.count() // _HOURS_PER_TASK
        )
        partitioned = readings.withColumn(
            "piece", xxhash64(*_MONTH_LOCATION_KEY)
        ).repartition(num_partitions, "piece")
        return weather.get_latest_revisions(
            partitioned, ["piece", *_LOCATION_TIME_SCHEMA], together=["piece"]
        ).drop("piece")

    def upsert_batch(responses: DataFrame, *_) -> None:
        keyed = weather.with_location_key(responses).dropna(
            subset=list(weather.LOCATION_KEY)
        )
        readings = weather.flatten(keyed).withColumnsRenamed(
            dict(zip(weather.LOCATION_KEY, ("latitude", "longitude")))
        )
        valid_readings = readings.filter(
            parse_minute_timestamp(col("time")).isNotNull()
        ).withColumns(
            {
                "year": substring("time", 1, 4).try_cast("int"),
                "month": substring("time", 6, 2).try_cast("int"),
            }
        )
        batch = valid_readings.select(*_CURRENT_WEATHER_SCHEMA, "hour_no", *YEAR_MONTH)
        upsert(spark, batch, f"{output}/table", list(YEAR_MONTH), get_latest_readings)

    run_batches(
        read_landing_stream(
            spark, landing, "weather_responses", file_format, files_per_batch
        ),
        output,
        upsert_batch,
    )
    return read_output(spark, f"{output}/table", _CURRENT_WEATHER_SCHEMA)


def stream_flight_weather(
    spark: SparkSession,
    data_dir: str,
    landing: str,
    output: str,
    vintage: str = "flights_recent",
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Enrich incoming flights with coordinates and nearest-hour weather from the tables in ``data_dir``.

    Each month's readings are computed on first use and cached under ``readings`` for later batches and runs, until
    the weather table changes. A batch reads only the months it needs, whereas a plain stream-static join would
    shuffle the full weather history on every batch.
    """
    coordinates = broadcast_if_small(
        weather.with_location_key(inputs.read_known_coordinates(spark, data_dir))
    )
    responses = read_table(spark, data_dir, "weather_responses")
    cache_dir = (
        f"{output}/readings/{input_fingerprint(spark, data_dir, ['weather_responses'])}"
    )

    def enrich_batch(batch: DataFrame, batch_id: int, materialize: Store) -> None:
        flights = materialize(batch)
        months = [
            row[0]
            for row in flights.select(_month_of("date")).dropna().distinct().collect()
        ]
        readings = _load_monthly_readings(responses, months, cache_dir)
        enriched = weather.with_weather(
            airports.with_coordinates(flights, coordinates), readings
        )
        write(enriched, f"{output}/table/batch={batch_id}", "parquet")

    run_batches(
        unify_schema(
            read_landing_stream(spark, landing, vintage, file_format, files_per_batch)
        ),
        output,
        enrich_batch,
    )
    return read_output(spark, f"{output}/table", FLIGHTS_WEATHER)


def stream_carrier_disruptions(
    spark: SparkSession,
    landing: str,
    output: str,
    vintage: str = "flights_middle",
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain running monthly counts of each carrier's delayed, cancelled and diverted flights.

    There is no watermark, so late records are always counted; the state is one row per carrier and month.
    ``table`` is versioned, so ``read_version`` returns a consistent snapshot even after an interrupted write.
    """

    def publish_totals(totals: DataFrame, batch_id: int, _: Store) -> None:
        write_version(totals, f"{output}/table", batch_id)

    flights = unify_schema(
        read_landing_stream(spark, landing, vintage, file_format, files_per_batch)
    )
    counts = flights.groupBy(
        col("uniquecarrier").alias("op_carrier"), _month_of("date")
    ).agg(*disruption_counts())
    run_batches(counts, output, publish_totals, "complete")
    return read_version(spark, f"{output}/table", dict(counts.dtypes))


def _month_of(column_name: str) -> Column:
    return substring(col(column_name).cast("string"), 1, 7).alias("month")


def _load_monthly_readings(
    responses: DataFrame, months: list[str], cache_dir: str
) -> DataFrame:
    """Load the latest readings for ``months`` from a month-partitioned cache, populating any missing months."""
    spark = responses.sparkSession
    if missing := sorted(
        set(months) - set(folders.children(spark, f"{cache_dir}/{_PREPARED}"))
    ):
        first, last = (
            substring(bound_fn("hourly.time"), 1, 7)
            for bound_fn in (array_min, array_max)
        )
        readings = weather.extract_latest_readings(
            responses.filter((first <= missing[-1]) & (last >= missing[0]))
        )
        uncached = readings.select("*", _month_of("hour")).filter(
            col("month").isin(missing)
        )
        replace_partitions(
            rebalance_for_write(uncached, ["month"]), cache_dir, "parquet", ["month"]
        )
        for month in missing:
            folders.touch(spark, f"{cache_dir}/{_PREPARED}/{month}")
    partitions = set(folders.children(spark, cache_dir)) & {
        f"month={month}" for month in months
    }
    schema = weather.extract_latest_readings(responses).schema
    return spark.read.schema(schema).parquet(
        *[f"{cache_dir}/{name}" for name in sorted(partitions)]
    )
