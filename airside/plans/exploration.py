"""Exploratory analysis of flight data: samples, profiles, extracts and data quality checks."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
)

from airside.operators import profile, sampling
from airside.operators.flights import is_cancelled, is_delayed, is_diverted
from airside.operators.rows import union_by_name
from airside.plans import inputs
from airside.plans.features import read_modelling_flights
from airside.session import run_concurrently
from airside.sources.scratch import scratch_path
from airside.sources.sinks import write
from airside.sources.tables import is_parquet, read_table, table_path

__all__ = [
    "flights_sample",
    "flights_column_profile",
    "flight_disruption_extracts",
    "cancelled_flight_delay_check",
    "cancelled_flight_null_profile",
]

_CHECKED_CAUSES = ("carrier_delay", "weather_delay", "nas_delay", "late_aircraft_delay")


def flights_sample(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fraction: float = 0.08,
    seed: int = 213,
) -> DataFrame:
    """Take a reproducible sample of the oldest flight vintage and write it as CSV."""
    flights = inputs.read_with_random_draws(spark, data_dir, "flights_early", seed)
    sample = flights.filter(sampling.is_sampled(col("draw"), fraction)).drop("draw")
    write(sample, output or scratch_path(spark, "sample"), "csv")
    return sample


def flights_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column of the three vintages: data type and row, null and distinct counts."""

    def profile_table(name: str) -> DataFrame:
        has_schema = is_parquet(spark, data_dir, name)
        raw_df = (
            spark.read.parquet(table_path(data_dir, name))
            if has_schema
            else read_table(spark, data_dir, name)
        )
        return profile.column_profile(raw_df).select(lit(name).alias("table_name"), "*")

    return union_by_name(map(profile_table, inputs.VINTAGES))


def flight_disruption_extracts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the oldest vintage's ``cancelled``, ``diverted`` and ``delayed`` flights as three CSV folders."""
    output = output or scratch_path(spark, "extracts")
    flights = read_table(spark, data_dir, "flights_early")
    conditions = {
        "cancelled": is_cancelled(),
        "diverted": is_diverted(),
        "delayed": is_delayed(),
    }
    extracts = {
        name: flights.filter(condition) for name, condition in conditions.items()
    }
    run_concurrently(
        spark,
        *[
            partial(write, df, f"{output}/{name}", "csv")
            for name, df in extracts.items()
        ],
    )
    return union_by_name(
        df.select(lit(name).alias("disruption"), "*") for name, df in extracts.items()
    )


def cancelled_flight_delay_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delay minutes by cause for cancelled flights, which are expected to have none."""
    new_vintages = [read_table(spark, data_dir, name) for name in inputs.NEW_VINTAGES]
    cancelled = union_by_name(
        vintage.filter(is_cancelled()).select(*_CHECKED_CAUSES)
        for vintage in new_vintages
    )
    totals = [
        struct(
            lit(cause).alias("cause"),
            coalesce(F.sum(cause), lit(0.0)).alias("total_minutes"),
            count_if(col(cause) > 0).alias("n_positive"),
        )
        for cause in _CHECKED_CAUSES
    ]
    has_delays = array_max("totals.n_positive") > 0
    return cancelled.agg(array(*totals).alias("totals")).select(
        inline("totals"), has_delays.alias("has_delays")
    )


def cancelled_flight_null_profile(
    spark: SparkSession, data_dir: str, joined: str | None = None
) -> DataFrame:
    """Count nulls per column for cancelled flights with weather data to identify usable features."""
    cancelled = read_modelling_flights(spark, data_dir, joined).filter(is_cancelled())
    return profile.null_counts(cancelled)
