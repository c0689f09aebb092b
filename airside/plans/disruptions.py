"""Delays, cancellations and diversions by carrier, airport and weather.

Every job aggregates flights before joining dimension tables, so that only aggregates are shuffled.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
    year,
)

from airside.operators.carriers import with_carrier_description
from airside.operators.flights import (
    is_cancelled,
    is_delayed,
    is_diverted,
    is_weather_cancelled,
    is_weather_delayed,
)
from airside.operators.rows import first_per_key, with_rank
from airside.plans import inputs
from airside.plans.airports import read_airports_with_elevation
from airside.schemas import DELAY_CAUSES
from airside.sources.scratch import scratch_path
from airside.sources.sinks import write, write_parquet
from airside.sources.tables import read_table

__all__ = [
    "carrier_delay_ranking",
    "cancellations_by_carrier",
    "diversions_by_carrier",
    "delays_by_carrier_year",
    "delay_cause_minutes",
    "airport_disruption_summary",
    "weather_disruption_rates",
    "carrier_network_approx",
    "origin_delay_quantiles_approx",
]

log = logging.getLogger(__name__)

# A theta sketch with 2**14 entries is exact up to that many distinct values, with a 0.8% standard error above that.
_SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000


def aggregate_by_carrier_year(flights: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate by ``uniquecarrier`` and ``year``, excluding flights where either is null."""
    with_year = flights.filter(col("uniquecarrier").isNotNull()).withColumn(
        "year", year("date")
    )
    # A filter on the year itself would be pushed down to the scan and parse every date a second time.
    totals = with_year.groupBy("uniquecarrier", "year").agg(
        *aggregates, count("year").alias("n_dated")
    )
    return totals.filter(col("n_dated") > 0).drop("n_dated")


def carrier_delay_ranking(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank carriers by their number of delayed flights, and write the ranking as one Parquet file."""
    flights = inputs.flights(spark, data_dir)
    totals = flights.groupBy("uniquecarrier").agg(
        count_if(is_delayed()).alias("total_delay")
    )
    ranking = (
        with_rank(totals, "total_delay", "uniquecarrier")
        .coalesce(1)
        .sortWithinPartitions("position")
    )
    observation = Observation()
    observed_ranking = ranking.observe(observation, count("*").alias("carriers"))
    saved_ranking = write_parquet(
        observed_ranking, output or scratch_path(spark, "delay-ranking")
    )
    log.info("Ranked %d distinct carriers", observation.get["carriers"])
    return saved_ranking


def cancellations_by_carrier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank carriers in ``flights_early`` by cancellations with a cancellation code, and count those without one.

    Writes ``ranking`` as Parquet, and the matching rows of the carriers table to ``registered_carriers`` as CSV.
    """
    output = output or scratch_path(spark, "cancellations")
    carriers = read_table(spark, data_dir, "carriers")
    has_code = coalesce("cancellationcode", lit("")) != ""
    totals = (
        read_table(spark, data_dir, "flights_early")
        .groupBy("uniquecarrier")
        .agg(
            count_if(has_code).alias("n_coded"),
            coalesce(F.sum(when(has_code, col("cancelled"))), lit(0)).alias(
                "cancelled"
            ),
            count_if(is_cancelled() & ~has_code).alias("n_uncoded"),
        )
    )
    enriched = with_carrier_description(
        totals.filter(col("uniquecarrier").isNotNull() & (col("n_coded") > 0)), carriers
    )
    summary = enriched.select(
        "uniquecarrier", "description", "n_coded", "cancelled", "n_uncoded"
    )
    ranking = write_parquet(
        with_rank(summary, "cancelled", "uniquecarrier"), f"{output}/ranking"
    )
    matched_carriers = carriers.join(
        ranking, carriers["code"] == ranking["uniquecarrier"], "left_semi"
    )
    write(
        matched_carriers.select("code", "description"),
        f"{output}/registered_carriers",
        "csv",
    )
    return ranking


def diversions_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carriers in ``flights_early`` by their number of diverted flights."""
    diverted = read_table(spark, data_dir, "flights_early").filter(
        is_diverted() & col("uniquecarrier").isNotNull()
    )
    totals = diverted.groupBy("uniquecarrier").agg(count("*").alias("diverted"))
    enriched = with_carrier_description(totals, read_table(spark, data_dir, "carriers"))
    return with_rank(
        enriched.select("uniquecarrier", "description", "diverted"),
        "diverted",
        "uniquecarrier",
    )


def delays_by_carrier_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each carrier's delayed flights per year."""
    totals = aggregate_by_carrier_year(
        inputs.flights(spark, data_dir).filter(is_delayed()),
        count("*").alias("n_delayed"),
    )
    enriched = with_carrier_description(totals, read_table(spark, data_dir, "carriers"))
    return enriched.select("uniquecarrier", "year", "description", "n_delayed")


def delay_cause_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each carrier's yearly delay minutes by cause."""

    def aggregate_cause(cause: str) -> Column:
        minutes = when(col(cause) > 0, col(cause))
        aggregates = [
            count(minutes).alias("n_flights"),
            F.sum(minutes).alias("minutes"),
        ]
        return struct(lit(cause).alias("cause"), *aggregates)

    totals = aggregate_by_carrier_year(
        inputs.flights(spark, data_dir),
        array(*map(aggregate_cause, DELAY_CAUSES)).alias("causes"),
    )
    causes = totals.select("uniquecarrier", "year", inline("causes")).filter(
        col("n_flights") > 0
    )
    total_minutes = F.sum("minutes").over(Window.partitionBy("uniquecarrier", "year"))
    return causes.withColumn("share", col("minutes") / total_minutes)


def airport_disruption_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic and disrupted departures per airport, with its name, region and coordinates for maps."""
    endpoints = inputs.flights(spark, data_dir).select(
        is_cancelled().alias("is_cancelled"),
        is_delayed().alias("is_delayed"),
        posexplode(array("origin", "dest")).alias("end", "code"),
    )
    is_departure = col("end") == 0
    conditions = {
        "n_departures": is_departure,
        "n_arrivals": ~is_departure,
        "n_cancelled": is_departure & col("is_cancelled"),
        "n_delayed": is_departure & col("is_delayed"),
    }
    traffic = (
        endpoints.dropna(subset="code")
        .groupBy("code")
        .agg(*[count_if(c).alias(name) for name, c in conditions.items()])
    )
    airports = read_airports_with_elevation(spark, data_dir).withColumnRenamed(
        "iata_code", "code"
    )
    deduplicated_airports = first_per_key(
        airports, ["code"], desc_nulls_last("scheduled_service"), "id"
    )
    airport_columns = ["name", "iso_region", "latitude_deg", "longitude_deg"]
    return traffic.join(deduplicated_airports, "code", "left").select(
        "code", *airport_columns, *conditions
    )


def weather_disruption_rates(
    spark: SparkSession, data_dir: str, joined: str | None = None
) -> DataFrame:
    """Compare each origin's cancellations and delays in snow, rain and dry weather."""
    condition = (
        when(col("snowfall") > 0, "snow")
        .when(col("precipitation") > 0, "rain")
        .otherwise("dry")
    )
    flights_with_weather = inputs.flights_and_weather(spark, data_dir, joined).filter(
        col("precipitation").isNotNull()
    )
    return flights_with_weather.groupBy("origin", condition.alias("condition")).agg(
        count("*").alias("n_flights"),
        count_if(is_cancelled()).alias("n_cancelled"),
        count_if(is_weather_cancelled()).alias("n_weather_cancelled"),
        count_if(is_weather_delayed()).alias("n_weather_delayed"),
        (count_if(is_cancelled()) / count("*")).alias("cancel_rate"),
        avg("depdelay").alias("mean_depdelay"),
    )


def carrier_network_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct origins, routes and scheduled services for each carrier.

    Theta sketches retain the smallest hashes, so an estimate depends only on the set of values, not on row
    order or duplicates.
    """

    def estimate_distinct_count(*columns: str) -> Column:
        has_null = array_contains(
            array(*[col(name).isNull() for name in columns]), True
        )
        return theta_sketch_estimate(
            theta_sketch_agg(when(~has_null, xxhash64(*columns)), _SKETCH_BITS)
        )

    flights = inputs.flights(spark, data_dir).filter(col("uniquecarrier").isNotNull())
    return flights.groupBy("uniquecarrier").agg(
        count("*").alias("n_flights"),
        estimate_distinct_count("origin").alias("n_origins"),
        estimate_distinct_count("origin", "dest").alias("n_routes"),
        estimate_distinct_count("flightnum", "origin", "dest", "crsdeptime").alias(
            "n_services"
        ),
    )


def origin_delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of departure delay for each origin."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    departures = inputs.flights(spark, data_dir).filter(
        col("origin").isNotNull() & col("depdelay").isNotNull()
    )
    delay_stats = departures.groupBy("origin").agg(
        count("*").alias("n_flights"),
        percentile_approx(
            "depdelay", list(percentiles.values()), _QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    return delay_stats.select(
        "origin",
        "n_flights",
        *[get("quantiles", i).alias(name) for i, name in enumerate(percentiles)],
    )
