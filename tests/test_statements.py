"""Tests that each batch job with an equivalent SQL statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from airside import statements
from airside.cli import jobs
from tests.compare import assert_same_rows, run_sql

JOBS_WITH_SQL = {
    name: job
    for name, job in jobs().items()
    if name in statements.names() and ".plans." in job.__module__
}


@pytest.mark.parametrize(
    "name",
    [
        "flights_with_utc_weather",
        "forum_history_backfill",
        "forum_weekly_pull",
        "reviews_clean",
        "text_language",
    ],
)
def test_result_does_not_depend_on_time_zone_or_ansi_mode(
    spark, settings, odd_dir, name
):
    with settings(
        {
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.ansi.enabled": "false",
        }
    ):
        assert_same_rows(
            JOBS_WITH_SQL[name](spark, odd_dir),
            run_sql(odd_dir, statements.load_statement(name)),
        )
