"""Fuzz tests comparing the column functions with the standard library on random strings of edge-case characters."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.functions import array_size, regexp_replace, split, transform

from airside.functions import dates, delimited, documents, markup
from airside.operators.weather import with_location_key
from airside.sources.sinks import write
from airside.sources.tables import create_local_table, read_output
from tests.brute_force import Page
from tests.columns import evaluate, random_texts


def test_csv_round_trip_is_lossless_except_for_empty_strings(spark, output):
    texts = random_texts('a,""\\ \t\r\n#\x00\ufeff😤', 6)
    rows = [
        (first, number, last)
        for number, (first, last) in enumerate(zip(texts, reversed(texts)))
    ]
    df = create_local_table(spark, rows, "first string, number int, last string")
    write(df, output, "csv")
    output_rows = (
        read_output(spark, output, dict(df.dtypes), "csv").orderBy("number").collect()
    )
    assert list(map(tuple, output_rows)) == [
        (first or None, number, last or None) for first, number, last in rows
    ]


def test_csv_records_and_fields(spark):
    rng = random.Random(1)
    cells = random_texts('a,""\\ \r\n', 5)
    tables = [
        [rng.choices(cells, k=rng.randint(1, 4)) for _ in range(rng.randrange(4))]
        for _ in range(500)
    ]

    def to_csv(table: list[list[str]]) -> str:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerows(table)
        return buffer.getvalue().removesuffix(rng.choice(["", "\r\n"]))

    parsed = evaluate(
        spark,
        map(to_csv, tables),
        lambda text: transform(delimited.records(text), delimited.fields),
    )
    assert parsed == [
        [[cell or None for cell in record] for record in table] for table in tables
    ]


def test_json_is_accepted_only_if_entire_document_is_valid(spark):
    texts = random_texts(
        ["[", "[", "]", "]", ",", "1", " ", "{}", '{"a":', "}", "null", "'a'"], 7
    )

    def count_elements(text: str) -> int | None:
        try:
            document = json.loads(text)
        except ValueError:
            return None
        return len(document) if isinstance(document, list) else 1

    actual = evaluate(
        spark, texts, lambda text: array_size(documents.json_elements(text))
    )
    assert dict(zip(texts, actual)) == {text: count_elements(text) for text in texts}


def test_finds_elements_in_badly_nested_markup(spark):
    pages = random_texts(
        [
            "<div>",
            '<div class="b hit">',
            "<DIV class=hit>",
            "</div>",
            "</div >",
            "x",
            "y",
        ],
        14,
    )
    selector = markup.Selector("div", "hit")
    expected = [
        [element.raw_text() for element in Page(page).root.select("div", "hit")]
        for page in pages
    ]

    def strip_tags(inner_html):
        return regexp_replace(inner_html, "<.*?>", "")

    assert (
        evaluate(
            spark,
            pages,
            lambda page: transform(markup.find_all(page, selector), strip_tags),
        )
        == expected
    )
    expected_first = [texts[0] if texts else None for texts in expected]
    assert (
        evaluate(spark, pages, lambda page: strip_tags(markup.find(page, selector)))
        == expected_first
    )


def test_only_valid_calendar_dates_are_parsed(spark):
    date_tuples = [
        (y, m, d)
        for y in (0, 1, 1582, 1900, 2000, 2023, 9999)
        for m in range(14)
        for d in (0, 1, 10, *range(28, 33))
    ]
    texts = ["%04d-%02d-%02d" % ymd for ymd in date_tuples]

    def to_date_or_none(ymd: tuple) -> dt.date | None:
        try:
            return dt.date(*ymd)
        except ValueError:
            return None

    def make_date_from_parts(text):
        return dates.try_make_date(
            *[split(text, "-")[i].cast("bigint") for i in range(3)]
        )

    assert (
        evaluate(spark, texts, dates.parse_day)
        == evaluate(spark, texts, make_date_from_parts)
        == list(map(to_date_or_none, date_tuples))
    )


def test_coordinates_use_decimal_half_up_rounding(spark):
    rng = random.Random(2)
    midpoints = [float(f"{rng.uniform(-180, 180):.4f}5") for _ in range(3000)]
    keyed_df = with_location_key(
        create_local_table(
            spark,
            zip(midpoints, midpoints),
            "latitude_deg double, longitude_deg double",
        )
    )
    expected = [
        float(Decimal(repr(value)).quantize(Decimal("0.0001"), ROUND_HALF_UP))
        for value in midpoints
    ]
    assert [row.place_latitude for row in keyed_df.collect()] == expected
