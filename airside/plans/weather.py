"""Hourly weather pipelines: backfills, incremental loads and coverage audits."""

from __future__ import annotations

import datetime as dt
import logging
import math
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    last_day,
    lit,
    make_date,
    pmod,
    trunc,
    when,
    xxhash64,
    year,
)

from airside.functions.dates import parse_day
from airside.functions.documents import ALLOW_DUPLICATE_KEYS_CONF
from airside.operators import weather
from airside.plans import inputs
from airside.schemas import WEATHER_HOURLY, WEATHER_RECORD, YEAR_MONTH
from airside.session import changed_settings, run_concurrently
from airside.sources import files, folders
from airside.sources.scratch import scratch_path, workspace
from airside.sources.sinks import rebalance_for_write, replace_partitions, write
from airside.sources.tables import (
    create_local_table,
    read_landed_files,
    read_output,
    read_table,
)

__all__ = [
    "weather_hourly",
    "weather_json_to_parquet",
    "weather_json_folder_to_parquet",
    "weather_yearly_backfill",
    "weather_monthly_append",
    "weather_request_plan",
    "weather_match_audit",
]

log = logging.getLogger(__name__)

FIRST_YEAR = 1987
LAST_YEAR = 2023

# Responses expand up to 30x when read, and a wide shuffle buffers the entire input of its scan task.
HOURLY_WRITE_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}
# Each write task sorts its hourly rows, which take about 200 bytes each.
HOURS_PER_TASK = 500_000

_BY_MONTH = list(YEAR_MONTH)
_STORE_SCHEMA = WEATHER_HOURLY | YEAR_MONTH
_COMPLETION_MARKER = "_completed_through"


def partition_hourly_by_month(responses: DataFrame) -> DataFrame:
    """Flatten responses into hourly rows, repartitioned for writing by the ``year`` and ``month`` of ``start_date``.

    Responses are shuffled as compact arrays and flattened afterwards. Write the result with
    ``HOURLY_WRITE_SETTINGS`` to keep the scan tasks small.
    """
    start_date = parse_day(col("start_date"))
    with_year_month = responses.withColumns(
        {"year": year(start_date), "month": F.month(start_date)}
    )
    return weather.flatten(_repartition_by_hour_count(with_year_month)).select(
        *_STORE_SCHEMA
    )


def _repartition_by_hour_count(responses: DataFrame) -> DataFrame:
    """Repartition non-empty responses to about ``HOURS_PER_TASK`` hourly rows per task, and up to twice that.

    Adaptive query execution (AQE) sizes partitions by compressed bytes and cannot split a single scan task's output
    for a month, so hourly rows are counted first. Large months are hashed into equal buckets, and each task is
    assigned a contiguous range of buckets.
    """
    spark = responses.sparkSession
    month_no = coalesce(col("year") * 12 + col("month"), lit(0))
    non_empty = responses.filter(weather.has_hourly_data()).withColumn(
        "month_no", month_no
    )
    hour_counts = dict(
        sorted(
            non_empty.groupBy("month_no")
            .agg(F.sum(array_size("hourly.time")))
            .collect()
        )
    )
    *offsets, total_hours = accumulate(hour_counts.values(), initial=0)
    month_stats = create_local_table(
        spark,
        zip(hour_counts, hour_counts.values(), offsets),
        "month_no int, n_hours bigint, n_before bigint",
    )
    n_tasks = max(
        math.ceil(total_hours / HOURS_PER_TASK),
        min(len(hour_counts), spark.sparkContext.defaultParallelism),
        1,
    )

    n_buckets = ceil(col("n_hours") / HOURS_PER_TASK)
    bucket = pmod(xxhash64("response_id", "latitude_deg", "longitude_deg"), n_buckets)
    bucket_midpoint = col("n_before") + (bucket + 0.5) * col("n_hours") / n_buckets
    partition_id = (bucket_midpoint * n_tasks / max(total_hours, 1)).cast("int")
    return non_empty.join(broadcast(month_stats), "month_no").repartitionById(
        n_tasks, partition_id
    )


def load_months(responses: DataFrame, store: str) -> None:
    """Overwrite the month partitions of ``store`` for which full-month ``responses`` contain hourly data."""
    with changed_settings(responses.sparkSession, HOURLY_WRITE_SETTINGS):
        replace_partitions(
            partition_hourly_by_month(weather.filter_full_month_responses(responses)),
            store,
            "parquet",
            _BY_MONTH,
        )


def weather_hourly(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    compression: str = "gzip",
) -> DataFrame:
    """Flatten weather responses to one row per location and hour, and write JSON partitioned by year and month.

    Every line repeats the field names and location, so files are compressed unless ``compression`` is ``none``.
    """
    output = output or scratch_path(spark, "hourly-weather")
    responses = read_table(spark, data_dir, "weather_responses")
    with changed_settings(spark, HOURLY_WRITE_SETTINGS):
        write(
            partition_hourly_by_month(responses),
            output,
            "json",
            _BY_MONTH,
            compression=compression,
        )
    return weather.flatten(responses).select(*WEATHER_HOURLY)


def weather_json_to_parquet(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert landed hourly weather JSON files to Parquet, partitioned by the year and month in their paths.

    Hourly rows are written to ``hourly``. Malformed JSON files are listed as CSV under ``unreadable``.
    """
    landed_files = read_landed_files(spark, data_dir, "weather_json")
    return _convert_json(landed_files, output or scratch_path(spark, "weather-files"))


def weather_json_folder_to_parquet(
    spark: SparkSession, folder: str, output: str
) -> DataFrame:
    """Convert a directory tree of hourly weather JSON files to Parquet, as in ``weather_json_to_parquet``."""
    return _convert_json(files.read_files(spark, folder, "*.json"), output)


def _convert_json(json_files: DataFrame, output: str) -> DataFrame:
    spark = json_files.sparkSession
    with workspace(spark, "weather-files") as checkpoint:
        with changed_settings(spark, ALLOW_DUPLICATE_KEYS_CONF):
            parsed = checkpoint(weather.parse_json_files(json_files))
        hourly = parsed.filter("unreadable_path IS NULL").drop("unreadable_path")
        unreadable = parsed.selectExpr("file_id", "unreadable_path AS path").filter(
            "path IS NOT NULL"
        )
        run_concurrently(
            spark,
            lambda: write(
                rebalance_for_write(hourly, _BY_MONTH),
                f"{output}/hourly",
                "parquet",
                _BY_MONTH,
            ),
            lambda: write(unreadable, f"{output}/unreadable", "csv"),
        )
    return read_output(spark, f"{output}/hourly", dict(hourly.dtypes)).select(
        "file_id", *WEATHER_RECORD, *_BY_MONTH
    )


def next_year_to_load(spark: SparkSession, store: str) -> int:
    """Return the year after the latest completion marker in ``store``, or ``FIRST_YEAR`` if there is none."""
    return (
        max(
            map(int, folders.children(spark, f"{store}/{_COMPLETION_MARKER}")),
            default=FIRST_YEAR - 1,
        )
        + 1
    )


def weather_yearly_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: int | None = None,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Backfill the next ``years`` years (default: all remaining) and return a monthly summary of the hourly store.

    With ``years=1``, each run loads one year. Years loaded in the same run share scans of the responses. The
    completion marker is written after the data and partition overwrites are idempotent, so an interrupted
    run can safely be restarted.
    """
    store = output or scratch_path(spark, "weather-store")
    start_year = next_year_to_load(spark, store)
    end_year = last_year if years is None else min(start_year + years - 1, last_year)
    if start_year <= end_year:
        in_year_range = col("start_date").between(
            f"{start_year:04d}-01-01", f"{end_year:04d}-12-01"
        )
        load_months(
            read_table(spark, data_dir, "weather_responses").filter(in_year_range),
            store,
        )
        folders.touch(spark, f"{store}/{_COMPLETION_MARKER}/{end_year}")
        log.info("Loaded the weather of %d to %d", start_year, end_year)
    per_response = (
        read_output(spark, store, _STORE_SCHEMA)
        .groupBy(*_BY_MONTH, "response_id")
        .count()
    )
    per_month = per_response.groupBy(*_BY_MONTH).agg(
        F.sum("count").alias("n_rows"), count("*").alias("n_responses")
    )
    month_start = make_date("year", "month", lit(1))
    date_bounds = [
        month_start.alias("start_date"),
        last_day(month_start).alias("end_date"),
    ]
    return per_month.select(*_BY_MONTH, *date_bounds, "n_rows", "n_responses")


def weather_monthly_append(
    spark: SparkSession, data_dir: str, output: str, run_date: dt.date
) -> DataFrame:
    """Load the month before ``run_date`` into the hourly store and return that month's partition."""
    month = (run_date.replace(day=1) - dt.timedelta(days=1)).replace(day=1)
    responses = read_table(spark, data_dir, "weather_responses")
    load_months(responses.filter(col("start_date") == month.isoformat()), output)
    partition_df = read_output(
        spark, f"{output}/year={month.year}/month={month.month}", WEATHER_HOURLY
    )
    return partition_df.withColumns(
        {"year": lit(month.year), "month": lit(month.month)}
    )


def weather_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the weather requests, by location and month, still needed to cover all flights."""
    flights = inputs.flights(spark, data_dir)
    flight_counts = flights.groupBy(
        "origin", trunc("date", "month").alias("start_date")
    ).agg(count("*").alias("n_flights"))
    locations = weather.with_location_key(
        inputs.read_known_coordinates(spark, data_dir)
    ).dropna()
    join_keys = ["start_date", *weather.LOCATION_KEY]
    request_counts = (
        weather.with_location_key(read_table(spark, data_dir, "weather_responses"))
        .withColumn("start_date", parse_day(col("start_date")))
        .groupBy(*join_keys)
        .agg(
            count("*").alias("n_asked"),
            count_if(weather.has_hourly_data()).alias("n_answered"),
        )
    )
    coverage = (
        flight_counts.dropna()
        .join(locations, "origin")
        .join(request_counts, join_keys, "left")
        .fillna(0, ["n_asked", "n_answered"])
    )
    return coverage.filter(col("n_answered") == 0).select(
        "origin",
        "start_date",
        last_day("start_date").alias("end_date"),
        "latitude_deg",
        "longitude_deg",
        "n_flights",
        col("n_asked").alias("n_failed"),
    )


def weather_match_audit(
    spark: SparkSession, data_dir: str, joined: str | None = None
) -> DataFrame:
    """Count flights per year by weather join outcome, with unmatched flights broken down by reason."""
    hour = col("crsdephour")
    outcome = (
        when(col("wlatitude_deg").isNotNull(), "matched")
        .when(col("date").isNull(), "no_date")
        .when(col("latitude").isNull() | col("longitude").isNull(), "no_coordinates")
        .when(hour == 24, "hour_24")
        .when(hour.between(0, 23), "no_reading")
        .otherwise("bad_time")
    )
    joined = inputs.flights_and_weather(spark, data_dir, joined)
    counts = joined.groupBy("year", outcome.alias("outcome")).agg(
        count("*").alias("n_flights")
    )
    return counts.withColumn(
        "share", col("n_flights") / F.sum("n_flights").over(Window.partitionBy("year"))
    )
