"""Column names and types of the input tables and of the published datasets."""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Write a schema the way readers and CREATE TABLE take it."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def _parse_schema(text: str) -> dict[str, str]:
    return dict(column.split() for column in text.split(","))


DELAY_CAUSES = (
    "carrierdelay",
    "weatherdelay",
    "nasdelay",
    "securitydelay",
    "lateaircraftdelay",
)
FLIGHT_READINGS = (
    "temperature_2m",
    "wind_speed_10m",
    "precipitation",
    "rain",
    "snowfall",
)
READINGS = (*FLIGHT_READINGS, "visibility")

FLIGHTS_EARLY = _parse_schema("""
    year bigint, month bigint, dayofmonth bigint, dayofweek bigint, deptime double, crsdeptime bigint,
    arrtime double, crsarrtime bigint, uniquecarrier string, flightnum bigint, tailnum string,
    actualelapsedtime double, crselapsedtime double, airtime double, arrdelay double, depdelay double,
    origin string, dest string, distance double, taxiin double, taxiout double, cancelled bigint,
    cancellationcode string, diverted bigint, carrierdelay double, weatherdelay double, nasdelay double,
    securitydelay double, lateaircraftdelay double
""")

FLIGHTS_MIDDLE = _parse_schema("""
    fl_date string, op_carrier string, op_carrier_fl_num int, origin string, dest string,
    crs_dep_time bigint, dep_time double, dep_delay double, taxi_out double, wheels_off double,
    wheels_on double, taxi_in double, crs_arr_time double, arr_time double, arr_delay double,
    cancelled double, cancellation_code string, diverted double, crs_elapsed_time double,
    actual_elapsed_time double, air_time double, distance double, carrier_delay double,
    weather_delay double, nas_delay double, security_delay double, late_aircraft_delay double,
    unnamed_27 string
""")

FLIGHTS_RECENT = _parse_schema("""
    fl_date string, airline_code string, fl_number int, origin string, dest string,
    crs_dep_time bigint, dep_time double, dep_delay double, taxi_out double, wheels_off double,
    wheels_on double, taxi_in double, crs_arr_time string, arr_time double, arr_delay double,
    cancelled double, cancellation_code string, diverted double, crs_elapsed_time double,
    actual_elapsed_time double, air_time double, distance double, carrier_delay double,
    weather_delay double, nas_delay double, security_delay double, late_aircraft_delay double
""")

WEATHER_RESPONSES = (
    _parse_schema("""
    response_id bigint, fetched_at timestamp_ntz, latitude_deg double, longitude_deg double,
    start_date string, end_date string
""")
    | {
        "hourly": f"struct<{to_ddl({'time': 'array<string>'} | dict.fromkeys(READINGS, 'array<double>'))}>"
    }
)

FORUM_POSTS = _parse_schema("""
    arrival_no bigint, pulled_at timestamp_ntz, id string, date string, title string, content string,
    username string, comment_count int, score int, subreddit string
""")

FORUM_COMMENTS = _parse_schema("""
    arrival_no bigint, pulled_at timestamp_ntz, id string, date string, content string, username string,
    score int, post_id string, parent_id string
""")

AIRLINE_REVIEWS = _parse_schema("""
    arrival_no bigint, pulled_at timestamp_ntz, airline string, username string, rating int, title string,
    published_date string, verified boolean, review string, recommend string
""")

AIRPORTS = _parse_schema("""
    id bigint, ident string, type string, name string, latitude_deg double, longitude_deg double,
    elevation_ft double, continent string, country_name string, iso_country string, region_name string,
    iso_region string, local_region string, municipality string, scheduled_service bigint, gps_code string,
    iata_code string, local_code string, home_link string, wikipedia_link string, keywords string,
    score bigint, last_updated string
""")

TABLES = {
    "flights_early": FLIGHTS_EARLY,
    "flights_middle": FLIGHTS_MIDDLE,
    "flights_recent": FLIGHTS_RECENT,
    "weather_responses": WEATHER_RESPONSES,
    "forum_posts": FORUM_POSTS,
    "forum_comments": FORUM_COMMENTS,
    "airline_reviews": AIRLINE_REVIEWS,
    "airports": AIRPORTS,
    "landed_files": _parse_schema(
        "file_id bigint, fetched_at timestamp_ntz, kind string, path string, body string"
    ),
    "review_fetches": _parse_schema(
        "fetch_id bigint, fetched_at timestamp_ntz, path string, body string"
    ),
    "documents": _parse_schema("doc_id bigint, text string"),
    "carriers": _parse_schema("code string, description string, aliases array<string>"),
    "origin_coordinates": _parse_schema(
        "line_no bigint, origin string, longitude_deg double, latitude_deg double"
    ),
    "lexicon": _parse_schema(
        "word string, is_stop boolean, langs array<string>, valence double, boost double, is_negator boolean"
    ),
}

FLIGHTS = _parse_schema("""
    actualelapsedtime double, airtime double, arrdelay double, arrtime double, crsarrtime bigint,
    crsdeptime bigint, crselapsedtime double, cancellationcode string, cancelled double,
    carrierdelay double, date date, depdelay double, deptime double, dest string, distance double,
    diverted double, flightnum int, lateaircraftdelay double, nasdelay double, origin string,
    securitydelay double, taxiin double, taxiout double, uniquecarrier string, weatherdelay double
""")

LOCATED_FLIGHTS = FLIGHTS | _parse_schema("longitude_deg double, latitude_deg double")

FLIGHTS_WEATHER = _parse_schema("""
    date date, year int, month int, dayofmonth int, uniquecarrier string, flightnum int, origin string,
    dest string, crsdeptime int, deptime double, depdelay double, arrtime double, arrdelay double,
    cancelled double, diverted double, airtime double, distance double, carrierdelay double,
    weatherdelay double, nasdelay double, lateaircraftdelay double, crsarrtime bigint,
    actualelapsedtime double, crselapsedtime double, taxiin double, taxiout double,
    cancellationcode string, securitydelay double, temperature_2m double, wind_speed_10m double,
    precipitation double, rain double, snowfall double, longitude double, latitude double,
    crsdephour int, wlatitude_deg double, wlongitude_deg double
""")

COORDINATES = _parse_schema(
    "origin string, longitude_deg double, latitude_deg double, source string"
)

WEATHER_RECORD = _parse_schema("""
    time string, temperature_2m double, wind_speed_10m double, precipitation double, rain double,
    snowfall double, visibility double, latitude_deg double, longitude_deg double, start_date string,
    end_date string
""")

WEATHER_HOURLY = _parse_schema("response_id bigint, hour_no int") | WEATHER_RECORD

YEAR_MONTH = _parse_schema("year int, month int")

AIRPORT_DIRECTORY = _parse_schema("""
    id bigint, name string, city string, country string, iata string, icao string, latitude double,
    longitude double, altitude int, timezone double, dst string, tz string, type string, source string
""")

EXPORTED_COMMENTS = _parse_schema("""
    id string, date string, content string, username string, score int, post_id string, parent_id string
""")

ARCHIVED_POSTS = _parse_schema("""
    arrival_no bigint, id string, date string, created_utc bigint, title string, selftext string,
    score int, num_comments int
""")

CLEAN_TEXTS = _parse_schema(
    "id string, arrival_no bigint, date string, code string, content string"
)

CUSTOMER_VOICE = _parse_schema("""
    id string, date string, content string, code string, topic string, keywords string, sentiment double
""")
