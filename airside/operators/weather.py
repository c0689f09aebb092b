"""Prepare hourly weather readings and join them to flights by location and hour."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_size,
    bit_get,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    date_add,
    desc,
    get,
    last_day,
    lit,
    lpad,
    map_filter,
    map_from_entries,
    nullif,
    pmod,
    posexplode_outer,
    regexp_extract,
    replace,
    sequence,
    shiftright,
    struct,
    substring,
    timestamp_add,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from airside.functions import documents
from airside.functions.arrays import bind_once
from airside.functions.dates import nearest_hour, parse_day, to_utc
from airside.operators.joins import join_lookup
from airside.operators.rows import conform_to_schema, first_per_key
from airside.schemas import FLIGHT_READINGS, FLIGHTS_WEATHER, READINGS, WEATHER_RECORD

LOCATION_KEY = ("place_latitude", "place_longitude")
LOCATION_DECIMALS = 4

_HOUR_LOCATION_KEY = ("hour", *LOCATION_KEY)
_LOCATION_PERIOD_KEY = ["place_hash", "period"]
# Number of 64-bit words needed to store one bit per hour of a month.
_BITMAP_WORDS_PER_MONTH = 12
_CAUSES_DEFAULTING_TO_ZERO = [
    "carrierdelay",
    "weatherdelay",
    "nasdelay",
    "lateaircraftdelay",
]
_MONTH_FILE_PATTERN = r"/(\d{4})/(\d{1,2})\.json\z"


def with_location_key(df: DataFrame) -> DataFrame:
    """Add the rounded coordinates used as the join key between flights and weather, unless already present.

    Decimal rounding is slow, so call this on the coordinate list and on whole responses,
    before they fan out into per-flight and per-hour rows.
    """
    if set(LOCATION_KEY) <= set(df.columns):
        return df
    coordinate_columns = ("latitude_deg", "longitude_deg")
    return df.withColumns(
        {
            key: F.round(name, LOCATION_DECIMALS)
            for key, name in zip(LOCATION_KEY, coordinate_columns)
        }
    )


def flatten(responses: DataFrame, readings: Sequence[str] = READINGS) -> DataFrame:
    """Explode ``hourly.time`` into one row per element, with ``hour_no``, the readings and the response's columns.

    Each reading is selected from its own array, so Spark neither reads nor shuffles the arrays a job does not use.
    """
    passthrough_columns = [name for name in responses.columns if name != "hourly"]
    unnested = responses.select(*passthrough_columns, "hourly.*")
    # A non-outer explode would add a filter on the array, which would recompute derived timestamps.
    exploded = unnested.select(
        *passthrough_columns,
        *readings,
        posexplode_outer("time").alias("offset", "time"),
    )
    offset = col("offset")
    values = [get(name, offset).alias(name) for name in readings]
    return exploded.filter(offset.isNotNull()).select(
        *passthrough_columns, (offset + 1).alias("hour_no"), "time", *values
    )


def filter_full_month_responses(responses: DataFrame) -> DataFrame:
    """Keep responses whose requested date range is exactly one calendar month, and add ``year`` and ``month``."""
    start = parse_day(col("start_date"))
    end = parse_day(col("end_date"))
    full_months = responses.filter((F.day(start) == 1) & (last_day(start) == end))
    return full_months.withColumns({"year": F.year(start), "month": F.month(start)})


def has_hourly_data() -> Column:
    return array_size("hourly.time") > 0


def get_latest_revisions(
    hourly: DataFrame, keys: Sequence[str], together: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate readings by ``keys``, keeping the last reading of the latest response. See ``first_per_key``."""
    return first_per_key(
        hourly, keys, desc("response_id"), desc("hour_no"), together=together
    )


def parse_json_files(files: DataFrame) -> DataFrame:
    """Parse JSON files into one row per object, with ``hour_no`` and the ``year`` and ``month`` from the path.

    A file with invalid JSON produces a single row with ``unreadable_path`` set. Each body is parsed only once.
    """
    year, month = (
        nullif(regexp_extract("path", _MONTH_FILE_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    with_year_month = files.withColumns({"year": year, "month": lpad(month, 2, "0")})
    parsed = with_year_month.withColumn(
        "elements", documents.json_elements(col("body"))
    )
    flagged = parsed.withColumn(
        "unreadable_path", when(col("elements").isNull(), col("path"))
    )
    exploded = flagged.select(
        "*", posexplode_outer("elements").alias("offset", "record")
    )
    record = col("record")
    values = [
        documents.json_value(record, f"$.{name}", data_type).alias(name)
        for name, data_type in WEATHER_RECORD.items()
    ]
    filtered = exploded.filter(
        documents.is_object(record) | col("unreadable_path").isNotNull()
    )
    return filtered.select(
        "file_id",
        (col("offset") + 1).alias("hour_no"),
        *values,
        "year",
        "month",
        "unreadable_path",
    )


def build_flight_hour_bitmaps(
    located_flights: DataFrame, hour_column: str | None = None
) -> DataFrame:
    """Build one bitmap (``bits``) per location and month, marking the hours that ``with_weather`` will look up."""
    hours = _with_period(_with_hour(located_flights, hour_column)).withColumn(
        "bit_no", _hour_bit_index()
    )
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), col("bit_no") % 64)
    words = [
        bit_or(when(shiftright("bit_no", 6) == index, bit_mask))
        for index in range(_BITMAP_WORDS_PER_MONTH)
    ]
    return hours.groupBy(*_LOCATION_PERIOD_KEY).agg(array(*words).alias("bits"))


def get_latest_readings(
    hourly: DataFrame,
    partitioned_by: Sequence[str] = (),
    flown: DataFrame | None = None,
) -> DataFrame:
    """Return the latest readings for each location and ``hour``, as input for ``with_weather``.

    The hour remains a ``yyyy-MM-ddTHH`` string. Flights only look up valid hours, so a malformed one never matches
    and the large weather dataset needs no date parsing. Input already partitioned by ``partitioned_by`` is not
    shuffled again; those columns must be derived from the location and hour.

    If ``flown`` (the output of ``build_flight_hour_bitmaps``) is given, rows are shuffled by location and month,
    which compresses well, and hours without a departure are dropped before sorting.
    """
    valid_readings = with_location_key(hourly).filter(
        col("time").rlike(r"\A.{13}:[0-5]\d\z")
    )
    hours = valid_readings.withColumn("hour", substring("time", 1, 13))
    if flown is not None:
        with_bitmaps = _with_period(hours).join(
            flown.hint("shuffle_hash"), _LOCATION_PERIOD_KEY
        )
        hours = with_bitmaps.filter(_has_flight_in_hour(col("bits")))
        partitioned_by = _LOCATION_PERIOD_KEY
    latest = get_latest_revisions(hours, [*partitioned_by, *_HOUR_LOCATION_KEY])
    coordinate_exprs = [
        "latitude_deg AS wlatitude_deg",
        "longitude_deg AS wlongitude_deg",
    ]
    return latest.selectExpr(*_HOUR_LOCATION_KEY, *FLIGHT_READINGS, *coordinate_exprs)


def extract_latest_readings(
    responses: DataFrame, flown: DataFrame | None = None
) -> DataFrame:
    """Apply ``get_latest_readings`` to nested responses, repartitioning by location before exploding their arrays.

    ``flown`` is also joined before the explode, so hours without a departure are never sorted or shuffled as rows.
    """
    unnested = responses.select("*", "hourly.*").drop("hourly")
    first_period, last_period = (
        substring(bound_fn("time"), 1, 7) for bound_fn in (array_min, array_max)
    )
    keys = {
        "place_hash": xxhash64(*LOCATION_KEY),
        "first_period": first_period,
        "last_period": last_period,
    }
    # Set the count explicitly: AQE would coalesce these compact partitions, leaving each task too many hours to sort.
    num_partitions = int(
        responses.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned = _drop_regular_timestamps(
        with_location_key(unnested).withColumns(keys)
    ).repartition(num_partitions, "place_hash")
    if flown is None:
        return get_latest_readings(
            flatten(_restore_hourly_times(partitioned), FLIGHT_READINGS), ["place_hash"]
        )
    bitmaps_by_period = map_from_entries(collect_list(struct("period", "bits"))).alias(
        "periods"
    )
    with_bitmaps = partitioned.join(
        flown.groupBy("place_hash").agg(bitmaps_by_period).hint("shuffle_hash"),
        "place_hash",
    )
    bitmaps_in_range = map_filter(
        "periods",
        lambda period, _: period.between(col("first_period"), col("last_period")),
    )
    hours = flatten(
        _restore_hourly_times(with_bitmaps.withColumn("periods", bitmaps_in_range)),
        FLIGHT_READINGS,
    )
    bitmap = try_element_at("periods", substring("time", 1, 7))
    return get_latest_readings(
        hours.filter(_has_flight_in_hour(bitmap, "time")), ["place_hash"]
    )


def scheduled_hour() -> Column:
    """Return the flight's date and nearest scheduled hour, without time zone conversion. Hour 24 yields null."""
    hour = col("crsdephour")
    hour_key = concat(
        col("date").cast("string"), lit("T"), lpad(hour.cast("string"), 2, "0")
    )
    return when(hour.between(0, 23), hour_key)


def utc_hour(offset_hours: Column, dst_rule: Column) -> Column:
    """Return the UTC hour nearest the scheduled departure, handling date rollover. See ``to_utc`` for the arguments."""
    hhmm = col("crsdeptime")
    local_time = timestamp_add(
        "MINUTE",
        (hhmm / 100).cast("int") * 60 + hhmm % 100,
        col("date").cast("timestamp_ntz"),
    )
    shifted_utc = timestamp_add(
        "MINUTE", lit(30), to_utc(local_time, offset_hours, dst_rule)
    )
    hour_key = replace(substring(shifted_utc.cast("string"), 1, 13), lit(" "), lit("T"))
    return when(
        hhmm.between(0, 2400) & (hhmm % 100 < 60) & offset_hours.between(-24, 24),
        hour_key,
    )


def departure_parts() -> dict[str, Column]:
    """Return the ``with_weather`` columns derived from a flight's ``date`` and ``crsdeptime``."""
    return {
        "year": F.year("date"),
        "month": F.month("date"),
        "dayofmonth": F.day("date"),
        "crsdephour": nearest_hour(col("crsdeptime")),
    }


def with_weather(
    located_flights: DataFrame, readings: DataFrame, hour_column: str | None = None
) -> DataFrame:
    """Join each flight to the latest weather readings for its origin and ``scheduled_hour()``.

    If ``hour_column`` is given, it supplies the hour and is kept in the output. No flights are dropped or duplicated.
    Including the hour in the join key reduces skew from hub airports. Each output partition is sorted by location
    and hour, which compresses well.
    """
    keyed_flights = _with_hour(located_flights, hour_column)
    # Force a sort-merge join: Spark estimates size from the compact source files and would broadcast millions of rows.
    joined = join_lookup(
        keyed_flights, readings.hint("merge"), _HOUR_LOCATION_KEY, together=LOCATION_KEY
    )
    # Add derived columns after the shuffle.
    derived_columns = departure_parts() | {
        "longitude": col("longitude_deg"),
        "latitude": col("latitude_deg"),
    }
    enriched = joined.withColumns(
        derived_columns | ({hour_column: col("hour")} if hour_column else {})
    )
    schema = FLIGHTS_WEATHER | ({hour_column: "string"} if hour_column else {})
    return conform_to_schema(enriched.fillna(0.0, _CAUSES_DEFAULTING_TO_ZERO), schema)


def _drop_regular_timestamps(responses: DataFrame) -> DataFrame:
    """Reduce the shuffle size of responses whose ``hourly`` arrays are top-level columns.

    Timestamps make up half of a shuffled response, so ``time`` is set to null where it equals
    ``_hourly_time_sequence()``. Any other array is kept in full. ``_restore_hourly_times`` rebuilds ``hourly``.
    """
    with_time_metadata = responses.withColumns(
        {"first_time": get("time", 0), "n_times": array_size("time")}
    )
    return with_time_metadata.withColumn(
        "time", nullif("time", _hourly_time_sequence())
    )


def _restore_hourly_times(responses: DataFrame) -> DataFrame:
    hourly = struct(
        coalesce("time", _hourly_time_sequence()).alias("time"), *FLIGHT_READINGS
    )
    return responses.withColumn("hourly", hourly).drop(
        "first_time", "n_times", "time", *READINGS
    )


def _hourly_time_sequence() -> Column:
    """Generate ``n_times`` consecutive hourly timestamps, starting at 00:00 on the date of ``first_time``."""
    first_day = parse_day(substring("first_time", 1, 10))
    n_days = (col("n_times") / 24).cast("int")
    days = bind_once(first_day, lambda day: sequence(day, date_add(day, n_days))).cast(
        "array<string>"
    )
    hour_suffixes = lit([f"T{hour:02d}:00" for hour in range(24)])
    times_by_day = transform(
        days, lambda day: transform(hour_suffixes, lambda suffix: concat(day, suffix))
    )
    return F.slice(F.flatten(times_by_day), 1, col("n_times"))


def _with_hour(located_flights: DataFrame, hour_column: str | None) -> DataFrame:
    departure = col("crsdeptime").try_cast("int")
    with_departure = with_location_key(located_flights).withColumns(
        {"crsdeptime": departure, "crsdephour": nearest_hour(departure)}
    )
    return with_departure.withColumn(
        "hour", col(hour_column) if hour_column else scheduled_hour()
    )


def _with_period(df: DataFrame) -> DataFrame:
    period = coalesce(substring("hour", 1, 7), lit(""))
    return df.withColumns({"place_hash": xxhash64(*LOCATION_KEY), "period": period})


def _hour_bit_index(name: str = "hour") -> Column:
    """Return an hour's index in its monthly bitmap.

    A malformed hour may collide with a valid one. This is harmless: the extra reading never matches a flight.
    """
    day, hour = (substring(name, start, 2).try_cast("int") for start in (9, 12))
    return pmod(coalesce(day * 24 + hour, lit(0)), 64 * _BITMAP_WORDS_PER_MONTH)


def _has_flight_in_hour(bitmap: Column, name: str = "hour") -> Column:
    return (
        bit_get(
            get(bitmap, shiftright(_hour_bit_index(name), 6)),
            _hour_bit_index(name) % 64,
        )
        == 1
    )
