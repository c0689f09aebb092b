"""Tests for loading raw CSV, JSON and HTML from the landed files table and from folders."""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from pathlib import Path

import pytest

from airside.operators.airports import deduplicate_coordinates
from airside.plans import (
    airports,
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
from airside.sources.tables import read_table
from tests import brute_force, odd_rows
from tests.compare import assert_same_rows, records
from tests.tables import list_data_files, landed, read_csv_folder, read_rows, write_rows

PARSERS = {
    "flight_csv": (flights.flight_csv_load, brute_force.flight_lines),
    "weather_json": (weather.weather_json_to_parquet, brute_force.weather_records),
    "comment_csv": (forums.comment_csv_combine, brute_force.exported_comments),
    "review_page": (reviews.review_pages_extract, brute_force.reviews),
    "ranking_page": (rankings.ranking_pages_extract, brute_force.award_entries),
}

FOLDER_JOBS = {
    "flight_csv": (flights.flight_csv_folder_load, ""),
    "weather_json": (weather.weather_json_folder_to_parquet, ""),
    "comment_csv": (forums.comment_csv_folder_combine, ""),
    "review_page": (reviews.review_pages_folder_extract, ".html"),
    "ranking_page": (rankings.ranking_pages_folder_extract, ".html"),
}


def save(path: Path, content: bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


@pytest.mark.parametrize("kind", PARSERS)
@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_landed_file_parsing_matches_reference_parser(spark, request, folder, kind):
    data_dir, (job, parse) = request.getfixturevalue(folder), PARSERS[kind]
    expected = [
        row | {"file_id": file["file_id"]}
        for file in landed(data_dir, kind)
        for row in parse(file)
    ]
    assert expected
    assert_same_rows(job(spark, data_dir), expected)


@pytest.mark.parametrize("kind", FOLDER_JOBS)
def test_folder_load_matches_landed_files(spark, odd_dir, tmp_path, output, kind):
    job, extension = FOLDER_JOBS[kind]
    files = [file for file in landed(odd_dir, kind) if file["body"] is not None]
    for file in files:
        name = file["path"].removeprefix("https://").rstrip("/") + extension
        save(
            tmp_path / "raw files" / str(file["file_id"]) / name, file["body"].encode()
        )
    expected = [row for file in files for row in PARSERS[kind][1](file)]
    assert_same_rows(
        job(spark, str(tmp_path / "raw files"), output).drop("file_id"), expected
    )


def test_large_flight_file_preserves_line_numbers_across_splits(
    spark, settings, tmp_path, output
):
    # Every hundredth line is deliberately truncated.
    lines = [
        f"2001,1,{n % 28 + 1},{n},Zürich" if n % 100 else "2001,Zürich"
        for n in range(2, 3001)
    ]
    body = "\r\n".join(["Year,Month,DayofMonth,FlightNum,Origin", *lines])
    save(tmp_path / "raw" / "old.csv", body.encode("iso-8859-1"))
    save(
        tmp_path / "raw" / "new.csv",
        "FL_DATE,FL_NUMBER,ORIGIN\n2019-01-01,2,Zürich\n".encode(),
    )
    with settings({"spark.sql.files.maxPartitionBytes": "4096"}):
        loaded = records(
            flights.flight_csv_folder_load(spark, str(tmp_path / "raw"), output)
        )
    accepted = [row for row in loaded if not row["rejected"]]
    assert len(loaded) == 3000
    assert all(
        row["line_no"] == row["flightnum"] and row["origin"] == "Zürich"
        for row in accepted
    )
    quarantined = records(spark.read.parquet(f"{output}/quarantine"))
    assert sorted(row["line_no"] for row in quarantined) == list(range(100, 3001, 100))
    assert {(Path(row["path"]).name, row["line"]) for row in quarantined} == {
        ("old.csv", "2001,Zürich")
    }


def test_undecodable_bytes_in_the_airport_directory_are_ignored(spark, tmp_path):
    # The name is deliberately corrupted with two bytes that are not valid UTF-8.
    save(
        tmp_path / "airports.dat",
        b'1,"Ca\xff\xfe' + 'ñón",T,L,ABC,YABC,1.5,2.5,3,-5,U,Z,airport,List\n'.encode(),
    )
    (airport,) = records(airports.airport_directory_folder_load(spark, str(tmp_path)))
    assert (airport["name"], airport["altitude"]) == ("Cañón", 3)


def test_weather_load_partitions_by_month_and_reports_unreadable_files(
    spark, odd_dir, output
):
    weather.weather_json_to_parquet(spark, odd_dir, output)
    assert {"year=2024/month=09", "year=2025/month=12"} < {
        os.path.dirname(name) for name in list_data_files(f"{output}/hourly")
    }
    assert [row["path"] for row in read_csv_folder(f"{output}/unreadable")] == [
        "drop/2024/01.json"
    ] * 5


def test_weather_json_allows_duplicate_keys_and_reads_overflow_as_null(spark, tables):
    body = '[{"rain": 1}, {"rain": 9, "rain": 2, "x": 1, "x": 1}, {"rain": 1e999}]'
    data_dir = tables(
        landed_files=[
            odd_rows.file("weather_json", "2024/01.json", body) | {"file_id": 1}
        ]
    )
    readings = weather.weather_json_to_parquet(spark, data_dir).collect()
    assert Counter(row.rain for row in readings) == Counter([1, 2, None])


def test_extracted_reviews_are_written_and_counted(spark, data_dir, output):
    extracted = records(reviews.review_pages_extract(spark, data_dir, output))
    assert Counter(
        row["review"] for row in read_csv_folder(f"{output}/reviews")
    ) == Counter(r["review"] for r in extracted)
    counts = {
        row["airline"]: int(row["n_reviews"])
        for row in read_csv_folder(f"{output}/per_airline")
    }
    assert counts == Counter(row["airline"] for row in extracted)


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_refetch_plan_lists_only_pages_without_a_successful_fetch(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    pages = landed(data_dir, "review_page")
    successful_paths = {
        page["path"]
        for page in pages
        if brute_force.Page(page["body"])
        .root.first("article", "comp_reviews-airline")
        .tag
    }
    planned = {
        row["path"]: row["n_fetches"]
        for row in records(reviews.review_refetch_plan(spark, data_dir))
    }
    assert planned and planned == Counter(
        page["path"] for page in pages if page["path"] not in successful_paths
    )


def test_crawl_plan_lists_every_page_without_a_successful_fetch(spark, large_dir):
    last_pages = {}
    fetch_counts = Counter()
    successful_pages = set()
    for fetch in sorted(
        read_rows(large_dir, "review_fetches"), key=lambda fetch: fetch["fetch_id"]
    ):
        if url_match := re.search(
            r"/airline-reviews/([^/]+)(?:/page/(\d+))?/?$", fetch["path"]
        ):
            airline, page, root = (
                url_match[1],
                int(url_match[2] or 1),
                brute_force.Page(fetch["body"]).root,
            )
            fetch_counts[airline, page] += 1
            last_pages.setdefault(airline, None)
            if root.first("article", "comp_reviews-airline").tag:
                successful_pages.add((airline, page))
                last_pages[airline] = 1
            if links := list(
                root.first("article", "comp_reviews-pagination").select("li")
            ):
                last_pages[airline] = max(
                    int(link.text()) for link in links if link.text().isdigit()
                )
    expected = [
        {
            "airline": airline,
            "page": page,
            "last_page": last_page,
            "n_fetches": fetch_counts[airline, page],
        }
        for airline, last_page in last_pages.items()
        for page in range(1, (last_page or 1) + 1)
        if (airline, page) not in successful_pages
    ]
    assert {row["n_fetches"] > 0 for row in expected} == {True, False}
    assert_same_rows(
        reviews.review_crawl_plan(spark, large_dir).drop("last_fetch_id"), expected
    )


def test_extracted_rankings_load_as_ranking_files(spark, odd_dir, tmp_path, output):
    extracted_df = rankings.ranking_pages_extract(
        spark, odd_dir, str(tmp_path / "files")
    ).drop("file_id")
    documents = sorted(
        json.loads(path.read_text()) for path in (tmp_path / "files").glob("*.json")
    )
    assert documents[0] == [[2016, 1, "Small & Co"], [2016, 2, None]]
    loaded_df = rankings.airline_ranking_load(
        spark, odd_dir, output, folder=str(tmp_path / "files")
    )
    assert_same_rows(loaded_df.select(*extracted_df.columns), extracted_df)
    assert list(read_csv_folder(output)[0]) == [
        "year",
        "rank",
        "airline",
        "unique_carrier",
    ]


def test_posts_and_comments_load_from_json_files(spark, odd_dir, tmp_path):
    write_rows(tmp_path / "carriers.parquet", "carriers", odd_rows.TABLES["carriers"])
    for table in ("forum_posts", "forum_comments"):
        first_row, *other_rows = read_rows(odd_dir, table)
        save(
            tmp_path / table / "single.json",
            json.dumps(first_row, default=str).encode(),
        )
        save(
            tmp_path / table / "2024" / "week.json",
            json.dumps(other_rows, default=str, indent=1).encode(),
        )
    assert_same_rows(
        voice.posts_clean(spark, str(tmp_path)), voice.posts_clean(spark, odd_dir)
    )
    assert_same_rows(
        voice.comments_clean(spark, str(tmp_path)), voice.comments_clean(spark, odd_dir)
    )


def test_json_without_ingestion_metadata_is_sequenced_by_mtime_and_accepts_camel_case(
    spark, tmp_path
):
    write_rows(tmp_path / "carriers.parquet", "carriers", odd_rows.TABLES["carriers"])
    raw_post = odd_rows.post("p1", commentCount=0)
    del raw_post["pulled_at"], raw_post["comment_count"]
    for name, mtime, titles in (
        ("a.json", 2000, ["Third"]),
        ("b.json", 1000, ["First", "Second"]),
    ):
        save(
            tmp_path / "forum_posts" / name,
            json.dumps([raw_post | {"title": title} for title in titles]).encode(),
        )
        os.utime(tmp_path / "forum_posts" / name, (mtime, mtime))
    assert [
        row.content.split()[0]
        for row in voice.posts_clean(spark, str(tmp_path)).collect()
    ] == ["First"]


def test_sequence_numbers_support_files_with_millions_of_records(spark, tmp_path):
    n_records = 2**21 + 1
    save(tmp_path / "origin_coordinates" / "a.json", b"{}\n" * n_records)
    save(tmp_path / "origin_coordinates" / "b.json", b'{"origin": "HUB"}')
    coordinates_df = read_table(spark, str(tmp_path), "origin_coordinates")
    assert [
        row.line_no for row in coordinates_df.filter("origin = 'HUB'").collect()
    ] == [n_records + 1]


def test_truncated_json_file_fails_the_job(spark, tmp_path):
    # The file is deliberately truncated in its second record.
    save(tmp_path / "forum_posts" / "week.json", b'[{"id": "p1"}, {"id": ')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_table(spark, str(tmp_path), "forum_posts").collect()


def test_weekly_pull_output_is_readable_as_a_source_table(spark, odd_dir, output):
    pulled_df = (
        forums.forum_weekly_pull(spark, odd_dir, output)
        .filter("kind = 'comments'")
        .drop("run_date", "kind")
    )
    Path(output, "forum_comments").symlink_to(f"{output}/comments")
    assert_same_rows(
        read_table(spark, output, "forum_comments").select(*pulled_df.columns),
        pulled_df,
    )


@pytest.mark.parametrize(
    "kind, start, record, end",
    [
        (
            "review_page",
            '<article class="comp_reviews-airline">',
            "<article><h3></h3></article>",
            "",
        ),
        ("weather_json", "[", '{"rain": 1, "remark": "%s"},' % ("x" * 700), "null]"),
        ("comment_csv", "id,content\n", 'a,"b\n""c"""\n', ""),
        ("flight_csv", "FL_DATE,ORIGIN\n", "2019-01-01,HUB\n", ""),
    ],
    ids=lambda value: value if value in PARSERS else "",
)
def test_reads_all_records_from_a_very_large_file(
    spark, tables, kind, start, record, end
):
    file = odd_rows.file(kind, "large", start + record * 30_000 + end) | {"file_id": 1}
    assert PARSERS[kind][0](spark, tables(landed_files=[file])).count() == 30_000


def test_native_forum_fields_map_to_the_post_schema(spark, tmp_path):
    # A synthetic post.
    exported = {
        "id": "p1",
        "created_utc": 1690848000.0,
        "selftext": "Late again",
        "author": "ann",
        "num_comments": 2,
    }
    save(tmp_path / "forum_posts" / "export.json", json.dumps(exported).encode())
    posts_df = read_table(spark, str(tmp_path), "forum_posts").select(
        "date", "content", "username", "comment_count"
    )
    assert tuple(posts_df.first()) == ("2023-08-01 00:00:00", "Late again", "ann", 2)


def test_lookup_tables_load_from_csv_files(spark, data_dir, tmp_path):
    def load_table(name: str):
        return read_table(spark, str(tmp_path), name)

    save(
        tmp_path / "carriers.csv",
        b'Code,Description,aliases\r\nNA,"North, ""Air""","[""north""]"\r\n',
    )
    assert records(load_table("carriers")) == [
        {"code": "NA", "description": 'North, "Air"', "aliases": ["north"]}
    ]
    save(
        tmp_path / "origin_coordinates.csv",
        b"latitude_deg,Origin,longitude_deg\n9.5,HUB,junk\n1,HUB,2\n",
    )
    assert tuple(deduplicate_coordinates(load_table("origin_coordinates")).first()) == (
        "HUB",
        None,
        9.5,
    )
    published_df = airports.airport_dimension(
        spark, data_dir, f"{tmp_path}/airports.csv"
    )
    assert_same_rows(load_table("airports"), published_df)


def test_flight_tables_load_from_csv_files_in_multiple_splits(
    spark, small_dir, settings, tmp_path
):
    for name, encoding in (
        ("flights_early", "iso-8859-1"),
        ("flights_middle", "utf-8"),
        ("flights_recent", "utf-8"),
    ):
        rows = read_rows(small_dir, name)
        null_tokens = dict.fromkeys(rows[0], "NA") | dict.fromkeys(
            ("uniquecarrier", "op_carrier", "airline_code"), ""
        )
        lines = [
            [
                null_tokens[key] if value is None else str(value)
                for key, value in row.items()
            ]
            for row in rows
        ]
        save(
            tmp_path / f"{name}.csv",
            "\n".join(map(",".join, [map(str.upper, rows[0]), *lines])).encode(
                encoding
            ),
        )
    write_rows(
        tmp_path / "carriers.parquet", "carriers", read_rows(small_dir, "carriers")
    )
    csv_dir = str(tmp_path)

    with settings({"spark.sql.files.maxPartitionBytes": "8192"}):
        early_df = read_table(spark, csv_dir, "flights_early")
        assert early_df.selectExpr("spark_partition_id()").distinct().count() > 4
        assert_same_rows(
            early_df, read_table(spark, small_dir, "flights_early").replace("", None)
        )
    assert_same_rows(
        *(
            disruptions.cancellations_by_carrier(spark, folder)
            for folder in (csv_dir, small_dir)
        )
    )
    for job in (
        features.class_undersample,
        features.stratified_split,
        exploration.flights_column_profile,
    ):
        assert job(spark, csv_dir).count() == job(spark, small_dir).count()
    assert_same_rows(
        exploration.flights_sample(spark, csv_dir),
        exploration.flights_sample(spark, csv_dir),
    )
