"""Deduplicate and clean raw posts, comments and reviews into one text per record, with its carrier code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, lit, md5

from airside.functions.arrays import select_and_filter
from airside.functions.dates import parse_long_date
from airside.operators.carriers import with_carrier_code
from airside.operators.joins import join_lookup
from airside.operators.rows import drop_incomplete_rows, first_per_key
from airside.schemas import AIRLINE_REVIEWS

POSTS = "posts"
COMMENTS = "comments"
REVIEWS = "reviews"
REVIEW_KEY = ("airline", "username", "title", "published_date")

_DELETED = "[deleted]"


def standing(df: DataFrame) -> DataFrame:
    """Deduplicate posts or comments by ``id``, keeping the first complete record to arrive."""
    return first_per_key(drop_incomplete_rows(df), ["id"], "arrival_no")


def has_text(column_name: str) -> Column:
    """Check that a text column is not null, empty or marked as deleted."""
    return ~col(column_name).isin("", _DELETED)


def clean_posts(posts: DataFrame, carriers: DataFrame) -> DataFrame:
    """Return deduplicated, non-deleted posts from carrier subreddits. ``content`` concatenates ``title`` and ``body``."""
    valid_posts = (
        standing(posts)
        .filter(has_text("title") & has_text("content"))
        .withColumnRenamed("content", "body")
    )
    return with_carrier_code(valid_posts, carriers, "subreddit").withColumn(
        "content", concat_ws(" ", "title", "body")
    )


def get_post_carrier_codes(
    deduplicated_posts: DataFrame, carriers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Map each ``post_id`` to a carrier ``code``. Deleted posts are included so that their comments still get a code."""
    post_subreddits = deduplicated_posts.select(col("id").alias("post_id"), "subreddit")
    return with_carrier_code(post_subreddits, carriers, "subreddit", how).select(
        "post_id", "code"
    )


def clean_comments(
    comments: DataFrame, posts: DataFrame, carriers: DataFrame
) -> DataFrame:
    """Return deduplicated, non-deleted comments, each with the carrier code of its parent post."""
    valid_comments = standing(comments).filter(has_text("content"))
    return join_lookup(
        valid_comments,
        get_post_carrier_codes(standing(posts), carriers),
        ["post_id"],
        "inner",
    )


def deduplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Keep the first record to arrive for each review, even if it is incomplete."""
    return first_per_key(reviews, REVIEW_KEY, "arrival_no")


def clean_reviews(deduplicated_reviews: DataFrame, carriers: DataFrame) -> DataFrame:
    """Return complete, non-deleted reviews that have a valid date and a known carrier.

    ``content`` concatenates the title and review. The source has no ``id``, so a deterministic one is generated by
    hashing ``REVIEW_KEY``.
    """
    required_columns = [
        name for name in AIRLINE_REVIEWS if name in deduplicated_reviews.columns
    ]
    complete = deduplicated_reviews.dropna(subset=required_columns).filter(
        has_text("title") & has_text("review")
    )
    with_day = complete.withColumn(
        "day",
        select_and_filter(
            parse_long_date(col("published_date")), lambda day: day.isNotNull()
        ),
    )
    enriched = with_day.withColumns(
        {
            "id": md5(concat(*map(md5, REVIEW_KEY))),
            "date": concat(col("day").cast("string"), lit(" 00:00:00")),
            "content": concat_ws(" ", "title", "review"),
        }
    )
    return with_carrier_code(enriched, carriers, "airline")
