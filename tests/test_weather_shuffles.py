"""Tests for the shuffle behaviour of the weather join. All readings, timestamps and flights are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame

from airside.operators import weather
from airside.plans import disruptions, flights, inputs
from airside.schemas import FLIGHTS_WEATHER, READINGS, WEATHER_HOURLY
from airside.sources.sinks import write_parquet
from airside.sources.tables import read_table
from airside.statements import load_statement
from tests import odd_rows

JANUARY_HOURS = [
    f"2019-01-{day:02d}T{hour:02d}:00" for day in range(1, 32) for hour in range(24)
]


class ShuffleMetrics(NamedTuple):
    keys: str
    columns: set[str]
    n_bytes: int


def collect_shuffle_metrics(df: DataFrame) -> list[ShuffleMetrics]:
    """Execute ``df`` and return metrics for each shuffle, last shuffle first. Sizes are uncompressed bytes."""

    def walk_plan(node) -> Iterator[ShuffleMetrics]:
        if node.nodeName() == "Exchange":
            n_bytes = node.metrics().apply("dataSize").value()
            yield ShuffleMetrics(
                node.outputPartitioning().toString(),
                set(node.schema().fieldNames()),
                n_bytes,
            )
        if node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index))

    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan().executedPlan()))


def hourly_timestamps(*days: str) -> list[str]:
    return [f"{day}T{hour:02d}:00" for day in days for hour in range(24)]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build tables with regular and slightly irregular timestamp arrays, and two identical departures per hour."""
    responses = [
        odd_rows.make_response(
            hourly_timestamps("2020-02-28", "2020-02-29", "2020-03-01")
        ),
        odd_rows.make_response(
            hourly_timestamps("2020-02-29")[:5],
            100.0,
            {"precipitation": [0.0, None, 2.0], "snowfall": None},
        ),
        odd_rows.make_response(hourly_timestamps("9999-12-31")),
        odd_rows.make_response(hourly_timestamps("2019-01-01")[3:]),
        odd_rows.make_response(
            hourly_timestamps("2019-01-02")[::2], lists={"snowfall": [0.0] * 30}
        ),
        odd_rows.make_response(hourly_timestamps("2019-01-03")[::-1]),
        odd_rows.make_response(hourly_timestamps("2019-01-04", "2019-01-04")),
        odd_rows.make_response(
            [
                "2019-01-05T00:00",
                None,
                "2019-01-05T02:30",
                "2019-01-05 03:00",
                "2019-01-05T04:00",
            ]
        ),
        odd_rows.make_response([None, *hourly_timestamps("2019-01-06")[1:]]),
        odd_rows.make_response(hourly_timestamps("2019-02-29", "2019-03-01")),
        odd_rows.make_response(hourly_timestamps("2019-01-01"), latitude_deg=None),
        odd_rows.make_response([]),
        odd_rows.make_response(None),
        odd_rows.make_response(None, hourly=None),
    ]
    days = sorted(
        {
            time[:10]
            for response in responses[:-2]
            for time in response["hourly"]["time"]
            if time
        }
    )
    departures = [
        odd_rows.make_later_flight(fl_date=day, crs_dep_time=100 * hour)
        for day in days
        for hour in range(25)
    ]
    return {
        "flights_recent": [
            *departures,
            *departures,
            odd_rows.make_later_flight(fl_date=None),
            {},
        ],
        "weather_responses": odd_rows.add_sequence_numbers("response_id", responses),
        "origin_coordinates": odd_rows.TABLES["origin_coordinates"],
    }


@pytest.mark.parametrize("job", [inputs.flights_and_weather, inputs.readings_in_force])
def test_consecutive_hourly_timestamps_are_not_shuffled(spark, tables, job):
    responses = odd_rows.add_sequence_numbers(
        "response_id",
        [odd_rows.make_response(JANUARY_HOURS, lists=dict.fromkeys(READINGS))],
    )
    data_dir = tables(**make_edge_case_tables() | {"weather_responses": responses})
    (response_shuffle,) = [
        shuffle
        for shuffle in collect_shuffle_metrics(job(spark, data_dir))
        if "response_id" in shuffle.columns
    ]
    assert 0 < response_shuffle.n_bytes < len(JANUARY_HOURS)


def test_small_response_partitions_are_not_coalesced(spark, small_dir):
    flight_hours_df = weather.build_flight_hour_bitmaps(
        inputs.read_flights_with_coordinates(spark, small_dir)
    )
    readings_df = inputs.readings_in_force(spark, small_dir, flown=flight_hours_df)
    assert readings_df.rdd.getNumPartitions() == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_output_is_rebalanced_before_departure_date_parts_are_added(
    spark, odd_dir, monkeypatch
):
    written_dfs = []
    monkeypatch.setattr(
        flights,
        "write_parquet",
        lambda df, path: written_dfs.append(df) or write_parquet(df, path),
    )
    assert flights.flights_with_weather(spark, odd_dir).dtypes == list(
        FLIGHTS_WEATHER.items()
    )
    rebalance_shuffle = collect_shuffle_metrics(*written_dfs)[0]
    assert rebalance_shuffle.keys.startswith("hashpartitioning(origin")
    assert rebalance_shuffle.columns == FLIGHTS_WEATHER.keys() - {
        "year",
        "month",
        "dayofmonth",
        "crsdephour",
    }


def test_disruption_rates_read_and_shuffle_only_precipitation_and_snowfall(
    spark, odd_dir, settings, capsys
):
    rates_df = disruptions.weather_disruption_rates(spark, odd_dir)
    with settings({"spark.sql.maxMetadataStringLength": "1000"}):
        shuffled_columns = set().union(
            *[shuffle.columns for shuffle in collect_shuffle_metrics(rates_df)]
        )
        rates_df.explain()
    executed_plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert shuffled_columns & {"hourly", *READINGS} == {"precipitation", "snowfall"}
    assert set(re.findall(r"(\w+):array<double>", executed_plan)) == {
        "precipitation",
        "snowfall",
    }
    # Keeping these operators in one whole-stage codegen stage avoids copying the arrays for every hour.
    assert re.search(
        r"(\*\(\d+\)) Project.*\n.*\1 Filter.*\n.*\1 Generate", executed_plan
    )
