"""Tests for reports, using tables small enough to verify by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from airside.plans import dashboards, voice, weather
from tests import odd_rows
from tests.odd_rows import (
    make_later_flight,
    add_sequence_numbers,
    make_response,
    review,
)

LOOKUP_TABLES = {
    name: odd_rows.TABLES[name]
    for name in ("carriers", "lexicon", "origin_coordinates")
}
GOOD, NOT_GOOD, BAD = 0.4404, -0.3412, -0.5423


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


@pytest.fixture
def flown_dir(tables) -> str:
    flights = [
        *[make_later_flight()] * 3,
        make_later_flight(crs_dep_time=2345),
        make_later_flight(crs_dep_time=2500),
        make_later_flight(origin="NEW"),
        *[make_later_flight(fl_date="2019-02-10")] * 2,
        make_later_flight(fl_date="2020-02-10"),
        make_later_flight(fl_date="2019-02-30"),
    ]
    responses = [
        make_response(["2019-01-01T01:00"]),
        make_response(None, start_date="2019-02-01", end_date="2019-02-28"),
    ]
    return tables(
        flights_recent=flights,
        weather_responses=add_sequence_numbers("response_id", responses),
        **LOOKUP_TABLES,
    )


def test_weather_plan_requests_only_missing_months_for_known_locations(
    spark, flown_dir
):
    assert collect_sorted_rows(
        weather.weather_request_plan(spark, flown_dir),
        "origin",
        "end_date",
        "n_flights",
        "n_failed",
    ) == [
        ("HUB", dt.date(2019, 2, 28), 2, 1),
        ("HUB", dt.date(2020, 2, 29), 1, 0),
    ]


def test_weather_audit_assigns_one_reason_per_unmatched_flight(spark, flown_dir):
    assert collect_sorted_rows(
        weather.weather_match_audit(spark, flown_dir),
        "year",
        "outcome",
        "n_flights",
        "share",
    ) == [
        (2019, "bad_time", 1, 1 / 8),
        (2019, "hour_24", 1, 1 / 8),
        (2019, "matched", 3, 3 / 8),
        (2019, "no_coordinates", 1, 1 / 8),
        (2019, "no_reading", 2, 2 / 8),
        (2020, "no_reading", 1, 1.0),
        (None, "no_date", 1, 1.0),
    ]


@pytest.fixture
def reviewed_dir(tables) -> str:
    reviews = [
        review("ann", title="Trip", review="good", rating=9),
        review("bob", title="Trip", review="not good", rating=2, recommend="no"),
        review("cy", title="Trip", review="bad", rating=2, recommend="no"),
    ]
    outcomes = [
        {"cancelled": 1.0},
        {"nas_delay": 5.0},
        {},
        {"fl_date": "2020-01-01", "diverted": 1.0},
    ]
    ranking = odd_rows.file(
        "ranking_json", "2019.json", '[[2019, 4, "Alpha Air"], [2019, 9, "AlphaAir"]]'
    )
    return tables(
        airline_reviews=add_sequence_numbers("arrival_no", reviews),
        flights_recent=[
            make_later_flight(airline_code="AA", **outcome) for outcome in outcomes
        ],
        landed_files=add_sequence_numbers("file_id", [ranking]),
        **LOOKUP_TABLES,
    )


def test_stop_word_removal_drops_negation(spark, reviewed_dir):
    report_df = voice.review_sentiment_by_rating(spark, reviewed_dir)
    assert collect_sorted_rows(
        report_df,
        "rating",
        "n_reviews",
        "n_recommended",
        "mean_sentiment",
        "mean_raw_sentiment",
    ) == [
        (2, 2, 0, (GOOD + BAD) / 2, (NOT_GOOD + BAD) / 2),
        (9, 1, 1, GOOD, GOOD),
    ]


def test_scorecard_joins_flight_counts_with_rank_and_sentiment(spark, reviewed_dir):
    metric_columns = [
        "n_flights",
        "n_delayed",
        "n_cancelled",
        "n_diverted",
        "best_rank",
        "n_documents",
    ]
    assert collect_sorted_rows(
        dashboards.carrier_year_scorecard(spark, reviewed_dir),
        "year",
        *metric_columns,
        "mean_sentiment",
    ) == [
        (2019, 3, 1, 1, 0, 4, 3, pytest.approx((2 * GOOD + BAD) / 3)),
        (2020, 1, 0, 0, 1, None, 0, None),
    ]
