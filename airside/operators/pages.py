"""Parsers for landed review pages, award pages, ranking files and comment exports.

Every parser takes a DataFrame of ``file_id``, ``path`` and ``body``, and parses each file without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    get,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    try_element_at,
    when,
)

from airside.functions import delimited, documents
from airside.functions.arrays import bind_once
from airside.functions.markup import (
    Selector,
    find,
    find_all,
    strip_non_rendered,
    extract_text,
)
from airside.functions.numbers import parse_strict
from airside.functions.text import strip
from airside.schemas import EXPORTED_COMMENTS

# Review page selectors, and the text prefix that identifies a verified review.
_REVIEW_LIST = Selector("article", "comp_reviews-airline")
_PAGINATION = Selector("article", "comp_reviews-pagination")
_RATING = Selector("div", "rating-10")
_TITLE = Selector("h2", "text_header")
_AUTHOR = Selector("span", "name", attribute="itemprop", exact=True)
_REVIEW_TEXT = Selector("div", "text_content")
_RATINGS_TABLE = Selector("table", "review-ratings")
_RATINGS_VALUE = Selector("td", "review-value")
_VERIFIED_MARK = "✅ Trip Verified "
_REVIEW_URL_PATTERN = r"/airline-reviews/([^/]+)(?:/page/(\d+))?/?\z"

# Selectors for award entries and their headings. One year's page uses a larger layout for its first entries.
_AWARD_ENTRY = Selector("div", "row mb-2 awards-list", exact=True)
_AWARD_ENTRY_HEADING = Selector("h4", "mb-0 text-responsive-h4", exact=True)
_LARGE_AWARD_ENTRY = Selector("div", "row mb-g awards-list", exact=True)
_LARGE_AWARD_ENTRY_HEADING = Selector(
    "h2", "d-none d-lg-block text-responsive-h3", exact=True
)
_LARGE_AWARD_ENTRY_YEAR = 2017


def extract_airline_slug() -> Column:
    """Extract the airline slug from a review page URL."""
    return nullif(regexp_extract("path", "airline-reviews/([^/?#]+)", 1), lit(""))


def extract_review_list() -> Column:
    """Extract the HTML of a page's review list, or null for a failed fetch or an error page."""
    return find(strip_non_rendered(col("body")), _REVIEW_LIST)


def with_fetch_metadata(fetches_df: DataFrame) -> DataFrame:
    """Return ``airline``, ``page``, ``has_list`` and the reported ``last_page`` for each review page fetch."""
    airline, page_str = (
        nullif(regexp_extract("path", _REVIEW_URL_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    page = coalesce(page_str, lit("1")).try_cast("int")
    pages_df = fetches_df.withColumns({"airline": airline, "page": page}).dropna(
        subset=["airline", "page"]
    )

    def extract_metadata(html: Column) -> Column:
        page_numbers = regexp_extract_all(
            find(html, _PAGINATION), lit(r">\s*(\d+)\s*<"), 1
        ).try_cast("array<int>")
        return struct(
            find(html, _REVIEW_LIST).isNotNull().alias("has_list"),
            array_max(page_numbers).alias("named"),
        )

    metadata_df = pages_df.withColumn(
        "shown", bind_once(strip_non_rendered(col("body")), extract_metadata)
    )
    last_page = coalesce("shown.named", when(col("shown.has_list"), 1))
    return metadata_df.select(
        "fetch_id", "airline", "page", "shown.has_list", last_page.alias("last_page")
    )


def parse_review_pages(pages_df: DataFrame) -> DataFrame:
    """Parse each page's review list into one row per review. Matching elements outside the list are ignored."""

    def extract_fields(entry: Column) -> Column:
        byline = find(entry, Selector("h3"))
        last_row = try_element_at(
            find_all(find(entry, _RATINGS_TABLE), Selector("tr")), lit(-1)
        )
        return struct(
            find(byline, _AUTHOR).alias("username"),
            find(entry, _RATING).alias("rating"),
            find(entry, _TITLE).alias("title"),
            find(byline, Selector("time")).alias("published_date"),
            find(entry, _REVIEW_TEXT).alias("text"),
            find(last_row, _RATINGS_VALUE).alias("recommend"),
        )

    entries = posexplode(
        transform(find_all(extract_review_list(), Selector("article")), extract_fields)
    ).alias("offset", "parts")
    html_df = pages_df.select(
        "file_id", extract_airline_slug().alias("airline"), entries
    )
    text_cols = {
        name: extract_text(col("parts")[name])
        for name in html_df.schema["parts"].dataType.names
    }
    text_df = html_df.withColumns(text_cols).withColumn("pieces", split("text", r"\|"))
    prefix = get("pieces", 0)
    after_prefix = get("pieces", 1)
    rating = parse_strict(strip(substring_index("rating", "/", 1)), "int")
    return text_df.select(
        "file_id",
        (col("offset") + 1).alias("position"),
        "airline",
        "username",
        coalesce(rating, lit(0)).alias("rating"),
        translate("title", '"“”', "").alias("title"),
        "published_date",
        (after_prefix.isNotNull() & (prefix == _VERIFIED_MARK)).alias("verified"),
        translate(strip(coalesce(after_prefix, prefix)), "’“”", '\'""').alias("review"),
        "recommend",
    )


def parse_award_pages(pages_df: DataFrame) -> DataFrame:
    """Parse award pages into one row per airline, ranked in page order. The year comes from the end of the URL."""
    year = regexp_extract("path", r"(\d{4})/?\z", 1).try_cast("int")
    with_year_df = pages_df.withColumns(
        {"year": year, "page": strip_non_rendered(col("body"))}
    ).filter(col("year").isNotNull())

    def extract_headings(
        entry_selector: Selector, heading_selector: Selector
    ) -> Column:
        return transform(
            find_all(col("page"), entry_selector),
            lambda html: find(html, heading_selector),
        )

    large_headings = when(
        col("year") == _LARGE_AWARD_ENTRY_YEAR,
        extract_headings(_LARGE_AWARD_ENTRY, _LARGE_AWARD_ENTRY_HEADING),
    )
    all_headings = concat(
        large_headings.otherwise(array()),
        extract_headings(_AWARD_ENTRY, _AWARD_ENTRY_HEADING),
    )
    entries_df = with_year_df.select(
        "file_id", "year", posexplode(all_headings).alias("offset", "heading")
    )
    rank = (col("offset") + 1).alias("rank")
    return entries_df.select(
        "file_id", "year", rank, extract_text(col("heading")).alias("airline")
    )


def parse_ranking_files(files_df: DataFrame) -> DataFrame:
    """Parse each valid JSON file into one row per ``[year, rank, airline]`` array."""
    entry = col("entry")
    entries_df = files_df.select(
        "file_id", explode(documents.json_elements(col("body"))).alias("entry")
    )
    return entries_df.filter(documents.is_array(entry)).select(
        "file_id",
        documents.json_value(entry, "$[0]", "int").alias("year"),
        documents.json_value(entry, "$[1]", "int").alias("rank"),
        documents.json_value(entry, "$[2]", "string").alias("airline"),
    )


def parse_comment_exports(files_df: DataFrame) -> DataFrame:
    """Parse CSV files into one row per well-formed record, resolving columns from each file's own header."""
    split_df = files_df.select(
        "file_id", delimited.records(col("body")).alias("records")
    )
    with_header_df = split_df.withColumn("header", delimited.fields(get("records", 0)))
    data_rows = transform(
        F.slice("records", 2, array_size("records")), delimited.fields
    )
    records_df = with_header_df.select(
        "file_id", "header", posexplode(data_rows).alias("offset", "fields")
    )
    columns = [
        parse_strict(
            get("fields", array_position("header", name).cast("int") - 1), data_type
        ).alias(name)
        for name, data_type in EXPORTED_COMMENTS.items()
    ]
    valid_df = records_df.filter(size("fields") == size("header"))
    return valid_df.select("file_id", (col("offset") + 1).alias("record_no"), *columns)
