"""Tests for converting departure times to UTC hours, using hand-calculated cases."""

from __future__ import annotations

from airside.plans.flights import flights_with_utc_weather
from tests import odd_rows

# Standard UTC offset, DST rule, flight date, scheduled local time and expected nearest UTC hour.
CASES = {
    "winter": (-6, "A", "2019-01-15", 1200, "2019-01-15T18"),
    "summer": (-6, "A", "2019-07-15", 1200, "2019-07-15T17"),
    "before the spring change": (-8, "A", "2019-03-10", 100, "2019-03-10T09"),
    "in the skipped hour": (-8, "A", "2019-03-10", 215, "2019-03-10T10"),
    "after the spring change": (-8, "A", "2019-03-10", 300, "2019-03-10T10"),
    "in the doubled hour": (-8, "A", "2019-11-03", 115, "2019-11-03T08"),
    "after the autumn change": (-8, "A", "2019-11-03", 200, "2019-11-03T10"),
    "a March before 2007": (-5, "A", "2006-03-20", 1200, "2006-03-20T17"),
    "no daylight saving": (-7, "N", "2019-07-15", 1200, "2019-07-15T19"),
    "an unknown rule": (5.5, "U", "2019-07-15", 1159, "2019-07-15T06"),
    "eastern Europe before its change": (2, "E", "2019-03-31", 229, "2019-03-31T00"),
    "western Europe after its change": (0, "E", "2019-03-31", 200, "2019-03-31T01"),
    "southern summer": (9.5, "O", "2019-01-15", 930, "2019-01-14T23"),
    "a quarter to midnight": (0, "N", "2019-12-31", 2345, "2020-01-01T00"),
    "an unknown offset": ("\\N", "A", "2019-01-15", 1800, None),
    "an impossible time": (-6, "A", "2019-01-15", 1170, None),
}


def test_flights_join_weather_on_utc_hour(spark, tables):
    utc_hours = sorted({case[-1] for case in CASES.values()} - {None})
    airport_lines = [
        f"1,N,C,L,{name},I,1,2,3,{offset},{dst_rule},Z,T,S"
        for name, (offset, dst_rule, *_) in CASES.items()
    ]
    data_dir = tables(
        flights_recent=[
            odd_rows.make_later_flight(origin=name, fl_date=day, crs_dep_time=time)
            for name, (*_, day, time, _) in CASES.items()
        ],
        origin_coordinates=[
            odd_rows.TABLES["origin_coordinates"][0] | {"origin": name}
            for name in CASES
        ],
        landed_files=[
            odd_rows.file("airport_directory", "airports.dat", "\n".join(airport_lines))
            | {"file_id": 1}
        ],
        weather_responses=[
            odd_rows.make_response(
                [f"{hour}:00" for hour in utc_hours], 0.0, response_id=1
            )
        ],
    )
    actual = {
        row.origin: (row.utc_hour, row.rain)
        for row in flights_with_utc_weather(spark, data_dir).collect()
    }
    assert actual == {
        name: (hour, hour and utc_hours.index(hour))
        for name, (*_, hour) in CASES.items()
    }
