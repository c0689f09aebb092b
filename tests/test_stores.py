"""Tests for persisted job output, including that reruns and crashes neither lose nor duplicate data."""

from __future__ import annotations

import datetime as dt
import logging
import os
import shutil
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from airside.plans import (
    airports,
    dashboards,
    disruptions,
    exploration,
    features,
    flights,
    forums,
    rankings,
    reviews,
    voice,
    weather,
)
from airside.sources import catalog, folders, scratch, upsert
from airside.sources.tables import read_table
from airside.statements import inline_dependencies, load_statement
from tests import odd_rows
from tests.compare import assert_same_rows, records, run_sql
from tests.stops import SimulatedCrash, stop_at_call
from tests.tables import list_data_files, read_csv_folder, read_json_folder, write_rows


def test_join_with_converted_weather_uses_the_latest_file(spark, tables, tmp_path):
    reading_template = '{"time": "2019-01-01T01:00", "rain": %d, "latitude_deg": 33.9401, "longitude_deg": -118.4081}'
    data_dir = tables(
        flights_recent=[odd_rows.make_later_flight()],
        origin_coordinates=odd_rows.TABLES["origin_coordinates"],
        landed_files=odd_rows.add_sequence_numbers(
            "file_id",
            [
                odd_rows.file("weather_json", "w/2019/1.json", reading_template % n)
                for n in (7, 3)
            ],
        ),
    )
    weather.weather_json_to_parquet(spark, data_dir, str(tmp_path))
    joined_df = flights.flights_with_weather(
        spark, data_dir, weather_folder=f"{tmp_path}/hourly"
    )
    assert [row.rain for row in joined_df.collect()] == [3.0]


def test_refresh_reuses_completed_stages_and_rewrites_an_incomplete_stage(
    spark, odd_dir, output
):
    flights.flights_weather_refresh(spark, odd_dir, output)
    completed_files = list_data_files(f"{output}/flights") | list_data_files(
        f"{output}/hourly_weather"
    )
    # Simulate a crash by leaving a deliberately corrupt file in a stage with no completion marker.
    shutil.rmtree(f"{output}/flights_weather")
    next(Path(output, "located_flights").glob("_FINISHED*")).unlink()
    Path(output, "located_flights", "part-broken.parquet").write_text("cut")
    resumed_df = flights.flights_weather_refresh(spark, odd_dir, output)
    assert_same_rows(
        resumed_df, run_sql(odd_dir, load_statement("flights_weather_refresh"))
    )
    assert completed_files == list_data_files(f"{output}/flights") | list_data_files(
        f"{output}/hourly_weather"
    )


def test_refresh_recomputes_when_input_changes(spark, tables, output):
    data_dir = tables(flights_recent=[odd_rows.make_later_flight()])
    assert flights.flights_weather_refresh(spark, data_dir, output).count() == 1
    write_rows(
        Path(data_dir, "flights_early.parquet"),
        "flights_early",
        [odd_rows.make_early_flight()],
    )
    assert flights.flights_weather_refresh(spark, data_dir, output).count() == 2


def test_delay_ranking_writes_a_single_sorted_file(spark, data_dir, output, caplog):
    with caplog.at_level(logging.INFO, "airside"):
        ranking = records(disruptions.carrier_delay_ranking(spark, data_dir, output))
    (name,) = list_data_files(output)
    assert pq.read_table(f"{output}/{name}")["position"].to_pylist() == list(
        range(1, len(ranking) + 1)
    )
    assert f"Ranked {len(ranking)} distinct carriers" in caplog.text


def test_reports_write_side_outputs(spark, odd_dir, tmp_path):
    def read_sorted_column(folder: str, name: str) -> list[str]:
        return sorted(row[name] for row in read_csv_folder(f"{tmp_path}/{folder}"))

    airports.coordinates_complete(spark, odd_dir, str(tmp_path))
    assert read_sorted_column("new_origins", "origin") == [
        "",
        "HUB ",
        "NEW",
        "QZA",
        "QZB",
        "hub",
    ]
    assert read_sorted_column("without_coordinates", "origin") == [
        "",
        "GAP",
        "HUB ",
        "hub",
    ]
    airports.airport_dimension(spark, odd_dir, f"{tmp_path}/airports")
    assert ' Hub, "Main" ' in read_sorted_column("airports", "name")
    disruptions.cancellations_by_carrier(spark, odd_dir, str(tmp_path))
    assert read_sorted_column("registered_carriers", "description") == [
        'Alpha "Air",\r\nInc.'
    ]
    exploration.flight_disruption_extracts(spark, odd_dir, str(tmp_path))
    assert [
        len(read_sorted_column(name, "origin"))
        for name in ("cancelled", "diverted", "delayed")
    ] == [4, 3, 3]


def test_hourly_weather_is_partitioned_by_month(spark, odd_dir, output):
    hourly_df = weather.weather_hourly(spark, odd_dir, output)
    assert_same_rows(read_json_folder(output), hourly_df)
    assert {
        row["start_date"] for row in read_json_folder(f"{output}/year=2008/month=2")
    } == {"2008-02-01"}


def test_backfill_loads_by_year_and_resumes_after_a_crash(
    spark, odd_dir, output, monkeypatch
):
    for expected_year in (1988, 1989):
        assert (
            weather.weather_yearly_backfill(spark, odd_dir, output, years=1).count()
            == 0
        )
        assert weather.next_year_to_load(spark, output) == expected_year
    with stop_at_call(monkeypatch, folders, "touch"), pytest.raises(SimulatedCrash):
        weather.weather_yearly_backfill(spark, odd_dir, output, years=20)
    assert list_data_files(output) and weather.next_year_to_load(spark, output) == 1989
    assert [
        row.year
        for row in weather.weather_yearly_backfill(
            spark, odd_dir, output, years=20
        ).collect()
    ] == [2008]
    completed_files = list_data_files(output)
    assert_same_rows(
        weather.weather_yearly_backfill(spark, odd_dir, output),
        run_sql(odd_dir, load_statement("weather_yearly_backfill")),
    )
    assert completed_files < list_data_files(output)


def test_monthly_load_overwrites_only_the_target_partition(spark, odd_dir, output):
    weather.weather_monthly_append(spark, odd_dir, output, dt.date(2008, 3, 31))
    february_files = list_data_files(output)
    weather.weather_monthly_append(spark, odd_dir, output, dt.date(2019, 2, 1))
    january_df = weather.weather_monthly_append(
        spark, odd_dir, output, dt.date(2019, 2, 1)
    )
    assert_same_rows(
        january_df,
        run_sql(
            odd_dir,
            inline_dependencies("SELECT * FROM whole_month_hours WHERE year = 2019"),
        ),
    )
    assert february_files and february_files < list_data_files(output)
    assert (
        weather.weather_monthly_append(
            spark, odd_dir, output, dt.date(2020, 1, 1)
        ).count()
        == 0
    )


def test_weekly_pull_supports_a_single_run_or_a_date_range(
    spark, odd_dir, empty_dir, output
):
    def query_expected(condition: str):
        return run_sql(
            odd_dir,
            inline_dependencies(f"SELECT * FROM forum_weekly_pull WHERE {condition}"),
        )

    first_run = dt.datetime(2023, 8, 6)
    second_run = dt.datetime(2023, 8, 13)
    assert_same_rows(
        forums.forum_weekly_pull(spark, odd_dir, output, first_run, second_run),
        query_expected("true"),
    )
    first_week_files = list_data_files(f"{output}/comments/run_date=2023-08-06")
    assert_same_rows(
        forums.forum_weekly_pull(spark, odd_dir, output, second_run),
        query_expected("run_date = '2023-08-13'"),
    )
    posts = read_json_folder(f"{output}/posts/run_date=2023-08-13")
    assert sorted(post["id"] for post in posts) == ["p1", "p10"]
    assert posts[0].keys() == odd_rows.TABLES["forum_posts"][0].keys()
    forums.forum_weekly_pull(spark, empty_dir, output, second_run)
    assert read_json_folder(f"{output}/posts/run_date=2023-08-13") == []
    assert first_week_files and first_week_files == list_data_files(
        f"{output}/comments/run_date=2023-08-06"
    )


def test_archive_resumes_from_checkpoint_with_a_different_batch_size(
    spark, data_dir, output, monkeypatch, caplog
):
    # Crash on the third marker (the second checkpoint), after the start marker and the first checkpoint.
    with stop_at_call(monkeypatch, folders, "touch", 3), pytest.raises(SimulatedCrash):
        forums.forum_history_backfill(spark, data_dir, output, batches=4)
    first_batch_files = list_data_files(f"{output}/batch=0")
    forums.forum_history_backfill(spark, data_dir, output, batches=2)
    caplog.clear()
    with caplog.at_level(logging.INFO, "airside"):
        archive_df = forums.forum_history_backfill(spark, data_dir, output)
    assert_same_rows(
        archive_df, run_sql(data_dir, load_statement("forum_history_backfill"))
    )
    assert (
        first_batch_files == list_data_files(f"{output}/batch=0")
        and caplog.text.count("oldest archived") == 5
    )


def test_existing_archive_rejects_a_different_start_date(spark, odd_dir, output):
    forums.forum_history_backfill(spark, odd_dir, output)
    with pytest.raises(ValueError, match="2023-08-01"):
        forums.forum_history_backfill(spark, odd_dir, output, dt.datetime(2022, 1, 1))


def test_late_arriving_review_rewrites_only_its_month_partition(spark, tables, output):
    days = ["1st March 2019", "2nd April 2019", "3rd March 2020", "4th April 2019"]
    rows = odd_rows.add_sequence_numbers(
        "arrival_no", [odd_rows.review("ann", published_date=day) for day in days]
    )
    source_df = read_table(spark, tables(airline_reviews=rows), "airline_reviews")
    reviews.merge_reviews(source_df.filter("arrival_no < 4"), output)
    files_before = list_data_files(output)
    reviews.merge_reviews(source_df.filter("arrival_no = 4"), output)
    assert {
        os.path.dirname(name) for name in files_before ^ list_data_files(output)
    } == {"year=2019/month=4"}


def test_review_upsert_is_order_independent_and_recovers_from_a_failed_swap(
    spark, odd_dir, output, monkeypatch
):
    source_df = read_table(spark, odd_dir, "airline_reviews")
    revisions_df = source_df.filter("arrival_no % 2 = 0")
    originals_df = source_df.filter("arrival_no % 2 = 1")
    reviews.merge_reviews(revisions_df, output)
    rows_before = records(reviews.read_merged_reviews(spark, output))
    with stop_at_call(monkeypatch, upsert, "replace_partitions"), pytest.raises(
        SimulatedCrash
    ):
        reviews.merge_reviews(originals_df, output)
    assert_same_rows(reviews.read_merged_reviews(spark, output), rows_before)
    # Simulate the worst-case crash: a partition has been deleted, but its replacement is not yet in place.
    shutil.rmtree(f"{output}/year=2019/month=3")
    for _ in range(2):
        reviews.merge_reviews(originals_df, output)
    assert_same_rows(
        reviews.read_merged_reviews(spark, output),
        run_sql(odd_dir, load_statement("reviews_incremental_merge")),
    )


def test_ranking_refresh_preserves_years_missing_from_the_input(
    spark, odd_dir, tables, output
):
    rankings.ranking_yearly_refresh(spark, odd_dir, output)
    files_before = list_data_files(f"{output}/year=2020")
    correction_dir = tables(
        landed_files=[
            odd_rows.file("ranking_json", "new.json", '[[2019, 7, "New"]]')
            | {"file_id": 99}
        ]
    )
    rankings_df = rankings.ranking_yearly_refresh(spark, correction_dir, output)
    assert sorted((row.year, row["rank"]) for row in rankings_df.collect()) == [
        (2019, 7),
        (2020, 9),
        (2020, 9),
        (2021, None),
    ]
    assert files_before == list_data_files(f"{output}/year=2020")


def test_saved_vocabulary_reproduces_tfidf_weights(spark, odd_dir, output):
    voice.term_vocabulary(spark, odd_dir, output)
    assert_same_rows(
        voice.tfidf_weights(spark, odd_dir, output),
        run_sql(odd_dir, load_statement("tfidf_weights")),
    )


def test_published_tables_are_complete_and_files_survive_a_namespace_drop(
    spark, odd_dir, output
):
    summary = records(dashboards.catalog_publish(spark, odd_dir, output, "published"))
    assert summary == records(
        dashboards.catalog_publish(spark, odd_dir, output, "published")
    )
    sources = {
        "flights": "flights_unified",
        "airport": "airport_dimension",
        "airline_rank": "airline_ranking_load",
    }
    row_counts = {
        table: run_sql(odd_dir, load_statement(name)).num_rows
        for table, name in sources.items()
    }
    row_counts |= {
        "flights_weather": row_counts["flights"],
        "carriers": 5,
        "customer_voice": len(read_csv_folder(f"{output}/customer_voice")),
    }
    assert {
        row["table_name"]: row["n_rows"] for row in summary
    } == row_counts and row_counts["customer_voice"] > 20
    assert [row["n_columns"] for row in summary] == [25, 38, 23, 2, 4, 7]
    assert_same_rows(
        spark.table("published.airport"),
        run_sql(odd_dir, load_statement("airport_dimension")),
    )
    files = list_data_files(output)
    spark.sql("DROP NAMESPACE published CASCADE")
    assert files == list_data_files(output)


def test_managed_table_is_never_replaced(spark, output):
    spark.range(3).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="not an external table"):
        catalog.register_table(
            spark, "precious", spark.range(1).schema, output, "parquet"
        )
    assert spark.table("precious").count() == 3


def test_scratch_tables_are_written_to_the_checkpoint_dir(spark):
    assert (
        spark.conf.get("spark.checkpoint.dir")
        in scratch.materialize(spark.range(1), "numbers").inputFiles()[0]
    )


def test_workspace_deletes_its_tables_on_exit(spark):
    with scratch.workspace(spark, "test") as materialize:
        (file_path,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
        assert folders.exists(spark, file_path)
    assert not folders.exists(spark, file_path)


def test_scratch_root_requires_a_checkpoint_dir_on_a_cluster(spark):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(
            SimpleNamespace(
                conf={}, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
            )
        )
