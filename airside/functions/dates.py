"""Strict date and time parsing for the years 1 to 9999. Results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    convert_timezone,
    date_add,
    last_day,
    lit,
    lower,
    make_date,
    regexp_extract,
    timestamp_add,
    timestamp_diff,
    when,
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_LONG_DATE_PATTERN = r"\A(\d{1,2})(?:st|nd|rd|th)? ([A-Za-z]+) (\d{4})\z"
_MONTH_NAMES = "january february march april may june july august september october november december".split()

# The airport directory's daylight saving time (DST) codes for North America, Europe, South America, Australia and
# New Zealand, each mapped to a reference time zone and that zone's standard UTC offset in hours.
DST_RULES = {
    "A": ("America/New_York", -5),
    "E": ("Europe/Paris", 1),
    "S": ("America/Sao_Paulo", -3),
    "O": ("Australia/Sydney", 10),
    "Z": ("Pacific/Auckland", 12),
}
_UTC_BASED_DST_RULE = "E"


def parse_day(text: Column) -> Column:
    """Parse a date in the exact format ``yyyy-MM-dd``, or return null."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_minute_timestamp(text: Column) -> Column:
    """Parse a ``timestamp_ntz`` in the exact format ``yyyy-MM-ddTHH:mm``, or return null."""
    return when(
        text.rlike(rf"\A{_DATE_PATTERN}T{_HOUR_MINUTE_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_second_timestamp(text: Column) -> Column:
    """Parse a ``timestamp_ntz`` in the exact format ``yyyy-MM-dd HH:mm:ss``, or return null."""
    return when(
        text.rlike(rf"\A{_DATE_PATTERN} {_HOUR_MINUTE_PATTERN}:[0-5]\d\z"),
        text.try_cast("timestamp_ntz"),
    )


def try_make_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date from integer parts. Return null if any part is null or the date is invalid."""

    def in_range_or_null(part: Column, max_value: Column | int) -> Column:
        return when(part.between(1, max_value), part.try_cast("int"))

    month_start = make_date(
        in_range_or_null(year, 9999), in_range_or_null(month, 12), lit(1)
    )
    return date_add(
        month_start, in_range_or_null(day, F.day(last_day(month_start))) - 1
    )


def parse_long_date(text: Column) -> Column:
    """Parse a date such as ``3rd March 2021`` or ``3 march 2021``, or return null."""
    day, month_name, year = (
        regexp_extract(text, _LONG_DATE_PATTERN, group) for group in (1, 2, 3)
    )
    month = array_position(lit(_MONTH_NAMES), lower(month_name))
    return try_make_date(year.try_cast("int"), month, day.try_cast("int"))


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz``, interpreted as UTC, to Unix epoch seconds."""
    return timestamp_diff("SECOND", lit("1970-01-01").cast("timestamp_ntz"), timestamp)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a ``timestamp_ntz`` in UTC."""
    return timestamp_add("SECOND", seconds, lit("1970-01-01").cast("timestamp_ntz"))


def to_utc(local_ts: Column, offset_hours: Column, dst_rule: Column) -> Column:
    """Convert a local timestamp to UTC, given its standard UTC offset and a ``DST_RULES`` code.

    Any other code means standard time all year. European DST transitions happen at a fixed UTC time, the others at a
    fixed local time. Ambiguous times resolve to the first occurrence; nonexistent times are treated as standard time.
    """

    def add_hours(timestamp: Column, hours: Column | int) -> Column:
        return timestamp_add(
            "MINUTE", F.round(lit(hours) * 60).try_cast("int"), timestamp
        )

    def is_dst_for_rule(rule: str) -> Column:
        zone, zone_offset = DST_RULES[rule]
        zone_ts = (
            add_hours(local_ts, zone_offset - offset_hours)
            if rule == _UTC_BASED_DST_RULE
            else local_ts
        )
        return (
            convert_timezone(
                lit("UTC"), lit(zone), add_hours(zone_ts, -zone_offset - 1)
            )
            == zone_ts
        )

    is_dst = coalesce(
        *[when(dst_rule == rule, is_dst_for_rule(rule)) for rule in DST_RULES],
        lit(False),
    )
    return add_hours(local_ts, -offset_hours - is_dst.cast("int"))


def nearest_hour(hhmm: Column) -> Column:
    """Round an integer hhmm time to the nearest hour. Does not wrap at midnight: 2330 returns 24."""
    return (hhmm / 100).cast("int") + (hhmm % 100 >= 30).cast("int")
