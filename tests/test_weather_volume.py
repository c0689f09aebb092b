"""Tests for the volume of weather data that jobs sort, shuffle and write. All readings and flights are synthetic."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, split, struct, transform, xxhash64

from airside.operators import weather as weather_operators
from airside.plans import flights, weather
from airside.schemas import READINGS
from airside.statements import load_statement
from airside.streaming.flights import stream_weather_upsert
from tests import odd_rows
from tests.compare import assert_same_rows, run_sql
from tests.tables import read_json_folder, write_rows

JANUARY_HOURS = [
    f"2019-01-{day:02d}T{hour:02d}:00" for day in range(1, 32) for hour in range(24)
]
DEPARTURE_HOURS = [*JANUARY_HOURS[::7], JANUARY_HOURS[-1], "2019-02-01T01:00"]
# Coalesce partitions to their target size, as AQE does when tasks far outnumber cores.
COALESCE_BY_SIZE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"
}


def make_flight_weather_tables() -> dict[str, list[dict]]:
    """Build a month of weather, a revision extending into the next month, and a departure every seven hours."""
    departures = [
        odd_rows.make_later_flight(
            fl_date=time[:10], crs_dep_time=100 * int(time[11:13])
        )
        for time in DEPARTURE_HOURS
    ]
    revised_hours = [
        "2019-02-01T01:00",
        "2019-02-01T00:00",
        None,
        "2019-01-xxTyy:00",
        *JANUARY_HOURS[700:],
    ]
    responses = [
        odd_rows.make_response(JANUARY_HOURS),
        odd_rows.make_response(revised_hours, 5000.0),
    ]
    return {
        "flights_recent": [*departures, odd_rows.make_later_flight(fl_date=None)],
        "weather_responses": odd_rows.add_sequence_numbers("response_id", responses),
        "origin_coordinates": odd_rows.TABLES["origin_coordinates"],
    }


@pytest.fixture
def joined_hours(monkeypatch) -> list[str]:
    """Capture the hours of the readings passed to the flight-weather join."""
    hours = []
    original_with_weather = weather_operators.with_weather

    def spy_with_weather(flights_df, readings_df, *args):
        hours.extend(sorted(f"{row.hour}:00" for row in readings_df.collect()))
        return original_with_weather(flights_df, readings_df, *args)

    monkeypatch.setattr(weather_operators, "with_weather", spy_with_weather)
    return hours


def test_refresh_stores_all_hours_but_joins_only_departure_hours(
    spark, tables, output, joined_hours
):
    data_dir = tables(**make_flight_weather_tables())
    result_df = flights.flights_weather_refresh(spark, data_dir, output)
    assert joined_hours == DEPARTURE_HOURS
    assert_same_rows(
        result_df, run_sql(data_dir, load_statement("flights_weather_refresh"))
    )
    assert spark.read.parquet(f"{output}/hourly_weather").count() == 744 + 48


def test_hourly_json_compression_preserves_rows_and_reduces_size_fivefold(
    spark, tables, tmp_path
):
    data_dir = tables(**make_flight_weather_tables())
    compressed_dir = str(tmp_path / "packed")
    uncompressed_dir = str(tmp_path / "plain")
    weather.weather_hourly(spark, data_dir, compressed_dir)
    hourly_df = weather.weather_hourly(
        spark, data_dir, uncompressed_dir, compression="none"
    )
    compressed_bytes, uncompressed_bytes = (
        sum(path.stat().st_size for path in Path(folder).rglob("part-*"))
        for folder in (compressed_dir, uncompressed_dir)
    )
    assert 5 * compressed_bytes < uncompressed_bytes
    assert_same_rows(read_json_folder(compressed_dir), hourly_df)
    assert_same_rows(read_json_folder(uncompressed_dir), hourly_df)


def test_upsert_clusters_month_partition_by_location_and_sorts_by_time(
    spark, tmp_path, output
):
    responses = [
        odd_rows.make_response(JANUARY_HOURS, latitude_deg=float(latitude))
        for latitude in (1, 2, 3, 2)
    ]
    for response_id, response in enumerate(responses):
        write_rows(
            tmp_path / "landing" / f"{response_id}.parquet",
            "weather_responses",
            [response | {"response_id": response_id}],
        )
    stream_weather_upsert(spark, f"{tmp_path}/landing", output, files_per_batch=2)
    stored = pq.read_table(f"{output}/table/year=2019/month=1").to_pydict()
    assert stored["time"] == JANUARY_HOURS * 3
    ids_per_location = [
        stored["response_id"][start : start + 744] for start in range(0, 3 * 744, 744)
    ]
    assert sorted(ids_per_location) == [
        [response_id] * 744 for response_id in (0, 2, 3)
    ]


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory) -> str:
    """Write one month of random readings for 1,000 locations (about 40 MB) and return the directory."""
    data_dir = str(tmp_path_factory.mktemp("crowded"))
    timestamps = split(lit(" ".join(JANUARY_HOURS)), " ")

    def make_readings(name: str):
        return transform(
            timestamps, lambda time: xxhash64("id", time, lit(name)).cast("double")
        ).alias(name)

    responses_df = spark.range(1000, numPartitions=8).select(
        col("id").alias("response_id"),
        lit("2019-01-01").alias("start_date"),
        lit("2019-01-31").alias("end_date"),
        struct(timestamps.alias("time"), *map(make_readings, READINGS)).alias("hourly"),
    )
    responses_df.write.parquet(f"{data_dir}/weather_responses.parquet")
    return data_dir


def hours_per_file(table_dir: str) -> list[int]:
    return [pq.read_metadata(path).num_rows for path in Path(table_dir).rglob("part-*")]


def test_monthly_append_splits_large_month_across_tasks(
    spark, settings, crowded_dir, output
):
    with settings(COALESCE_BY_SIZE_SETTINGS):
        weather.weather_monthly_append(spark, crowded_dir, output, dt.date(2019, 2, 1))
    assert (
        sum(hours_per_file(output)) == 744_000 and max(hours_per_file(output)) < 400_000
    )


def test_backfill_splits_large_month_across_tasks(spark, settings, crowded_dir, output):
    with settings(COALESCE_BY_SIZE_SETTINGS):
        (summary,) = weather.weather_yearly_backfill(
            spark, crowded_dir, output
        ).collect()
    assert (summary.n_rows, summary.n_responses) == (744_000, 1000) and max(
        hours_per_file(output)
    ) < 400_000


def test_backfill_splits_month_from_single_input_partition(spark, tmp_path, output):
    # Responses without readings compress so well that byte size is a poor estimate of the hourly row count.
    responses_df = spark.range(3000, numPartitions=1).select(
        col("id").alias("response_id"),
        lit("2019-01-01").alias("start_date"),
        lit("2019-01-31").alias("end_date"),
        struct(split(lit(" ".join(JANUARY_HOURS)), " ").alias("time")).alias("hourly"),
    )
    responses_df.write.parquet(f"{tmp_path}/weather_responses.parquet")
    (summary,) = weather.weather_yearly_backfill(spark, str(tmp_path), output).collect()
    assert (summary.n_rows, summary.n_responses) == (2_232_000, 3000) and max(
        hours_per_file(output)
    ) < 600_000


def test_splitting_months_preserves_rows_and_keeps_small_months_in_one_file(
    spark, tables, output, monkeypatch
):
    monkeypatch.setattr(weather, "HOURS_PER_TASK", 100)
    start_dates = ["2019-01-01"] * 40 + ["no date"] * 40 + ["2019-02-01"] * 4
    responses = [
        odd_rows.make_response(JANUARY_HOURS[:24]) | {"start_date": start_date}
        for start_date in start_dates
    ]
    data_dir = tables(
        weather_responses=odd_rows.add_sequence_numbers(
            "response_id", [*responses, odd_rows.make_response([])]
        )
    )
    hourly_df = weather.weather_hourly(spark, data_dir, output)
    assert_same_rows(read_json_folder(output), hourly_df)
    file_counts = Counter(path.parent.name for path in Path(output).rglob("part-*"))
    assert (
        file_counts.pop("month=2") == 1
        and len(file_counts) == 2
        and min(file_counts.values()) > 4
    )


def test_utc_join_receives_only_utc_departure_hours(spark, tables, joined_hours):
    airport_line = '1,"Hub","Hub","Land","HUB","KHUB",33.9,-118.4,100,1,"N","Etc/GMT-1","airport","test"'
    airport_files = odd_rows.add_sequence_numbers(
        "file_id", [odd_rows.file("airport_directory", "airports.dat", airport_line)]
    )
    result_df = flights.flights_with_utc_weather(
        spark, tables(**make_flight_weather_tables(), landed_files=airport_files)
    )
    expected_rain = {
        JANUARY_HOURS[n]: 1.0 + n if n < 700 else 5004.0 + n - 700
        for n in [*range(6, 742, 7), 742]
    }
    expected_rain["2019-02-01T00:00"] = 5001.0
    assert joined_hours == list(expected_rain)
    assert {
        f"{row.utc_hour}:00": row.rain
        for row in result_df.filter("rain IS NOT NULL").collect()
    } == expected_rain
    assert result_df.count() == len(DEPARTURE_HOURS) + 1
