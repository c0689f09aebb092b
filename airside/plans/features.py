"""Training data, features, splits and class weights for the cancellation and delay models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when

from airside.functions.numbers import flag
from airside.operators import sampling
from airside.operators.encoding import indicator_levels, with_indicators
from airside.operators.flights import (
    is_cancelled,
    is_weather_cancelled,
    is_weather_delayed,
)
from airside.operators.rows import all_not_null
from airside.plans import inputs
from airside.schemas import FLIGHT_READINGS
from airside.sources.tables import read_table

__all__ = [
    "model_frame",
    "carrier_one_hot",
    "class_undersample",
    "stratified_split",
    "balanced_class_weights",
]

SEED = 42
FIRST_MODELLED_YEAR = 2009
CARRIER_PREFIX = "Carrier_"

FLIGHT_KEY = ("date", "uniquecarrier", "flightnum", "origin")
# Flights matched in the weather join always have a date and scheduled times, so only these features are nullable.
_OPTIONAL_FEATURES = ("crselapsedtime", "distance", *FLIGHT_READINGS)
FEATURES = (
    "year",
    "month",
    "dayofmonth",
    "crsdeptime",
    "crsarrtime",
    *_OPTIONAL_FEATURES,
)

_SCHEDULE_COLUMNS = (
    "fl_date",
    "op_carrier",
    "op_carrier_fl_num",
    "origin",
    "dest",
    "crs_dep_time",
)


def read_modelling_flights(
    spark: SparkSession, data_dir: str, joined: str | None = None
) -> DataFrame:
    """Read flights for modelling: those from ``FIRST_MODELLED_YEAR`` onward with matching weather data."""
    match_columns = ("wlatitude_deg", "wlongitude_deg")
    matched = inputs.flights_and_weather(
        spark, data_dir, joined, FIRST_MODELLED_YEAR
    ).filter(all_not_null(*match_columns))
    return matched.drop(*match_columns).fillna(0.0, ["securitydelay"])


def model_frame(
    spark: SparkSession, data_dir: str, joined: str | None = None
) -> DataFrame:
    """Build the training dataset of flights with twelve non-null features and three binary labels."""
    labels = {"is_cancelled": flag(is_cancelled()), **_weather_labels()}
    complete = read_modelling_flights(spark, data_dir, joined).filter(
        all_not_null(*_OPTIONAL_FEATURES)
    )
    return complete.withColumns(labels).select(*FLIGHT_KEY, *FEATURES, *labels)


def carrier_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the carrier for flights in the middle vintage, dropping the first category."""
    flights = read_table(spark, data_dir, "flights_middle").select(*_SCHEDULE_COLUMNS)
    encoded = with_indicators(
        flights, "op_carrier", indicator_levels(flights, "op_carrier")
    )
    hot_column = when(
        col("level").isNotNull(), concat(lit(CARRIER_PREFIX), "op_carrier")
    )
    return encoded.select(
        *_SCHEDULE_COLUMNS, "indicators", hot_column.alias("hot_column")
    )


def class_undersample(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Balance cancelled and non-cancelled flights by undersampling to the exact size of the minority class."""
    labelled = inputs.read_with_random_draws(
        spark, data_dir, "flights_middle", seed
    ).filter(col("cancelled").isNotNull())
    splits = sampling.assign_stratified_splits(labelled, "cancelled", sampling.balanced)
    return splits.filter(col("role") != sampling.UNUSED_ROLE).select(
        *_SCHEDULE_COLUMNS, "cancelled"
    )


def stratified_split(
    spark: SparkSession, data_dir: str, test_percent: int = 20, seed: int = SEED
) -> DataFrame:
    """Split flights into training and test sets, stratified by the weather delay label."""
    flights = inputs.read_with_random_draws(spark, data_dir, "flights_middle", seed)
    renamed = flights.withColumnRenamed("weather_delay", "weatherdelay")
    labelled = renamed.withColumn("label", flag(is_weather_delayed()))
    return sampling.assign_stratified_splits(
        labelled, "label", sampling.hold_out(test_percent)
    ).select(*_SCHEDULE_COLUMNS, "label", "role")


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights so that rare and common weather outcomes have equal total weight."""
    labels = _weather_labels()
    labelled = inputs.flights(spark, data_dir, inputs.NEW_VINTAGES).withColumns(labels)
    return sampling.class_weights(
        labelled.unpivot([], list(labels), "target", "label"), "label", by=["target"]
    )


def _weather_labels() -> dict[str, Column]:
    return {
        "weather_cancelled": flag(is_weather_cancelled()),
        "weather_delayed": flag(is_weather_delayed()),
    }
