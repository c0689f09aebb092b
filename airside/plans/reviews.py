"""Airline reviews: crawl planning, extraction, scoring and incremental merging."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    min_by,
    month,
    sequence,
    struct,
    when,
    year,
    zeroifnull,
)

from airside.functions.dates import parse_long_date
from airside.operators import pages
from airside.operators.rows import first_per_key, split_into_batches
from airside.operators.topics import TopicModels
from airside.operators.voice import POSTS, REVIEW_KEY, REVIEWS, clean_reviews
from airside.plans.topics import (
    publish_run_partition,
    score_with_saved_models,
    materialize_with_kinds,
)
from airside.plans.voice import CustomerTexts
from airside.schemas import AIRLINE_REVIEWS, YEAR_MONTH
from airside.session import run_concurrently
from airside.sources import files
from airside.sources.scratch import materialize, scratch_path
from airside.sources.sinks import write
from airside.sources.tables import (
    read_landed_files,
    read_output,
    read_table,
    repartition_if_small,
)
from airside.sources.upsert import upsert

__all__ = [
    "review_pages_extract",
    "review_pages_folder_extract",
    "review_pages_to_sentiment",
    "review_refetch_plan",
    "review_crawl_plan",
    "reviews_incremental_merge",
]

_FIRST_RECORD_COLUMNS = ("arrival_no", "rating", "verified", "review", "recommend")
_MERGED_SCHEMA = {
    name: AIRLINE_REVIEWS[name]
    for name in ("arrival_no", *REVIEW_KEY, *_FIRST_RECORD_COLUMNS)
} | {"last_arrival_no": "bigint"}


def review_pages_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract the reviews from the landed HTML pages; write ``reviews`` and ``per_airline`` counts as CSV."""
    review_pages = read_landed_files(spark, data_dir, "review_page")
    return _extract_reviews(review_pages, output or scratch_path(spark, "review-pages"))


def review_pages_folder_extract(
    spark: SparkSession, folder: str, output: str
) -> DataFrame:
    """Extract the reviews from HTML pages saved under ``<folder>/airline-reviews/<airline>/``."""
    return _extract_reviews(files.read_files(spark, folder, "*.html"), output)


def _extract_reviews(review_pages: DataFrame, output: str) -> DataFrame:
    reviews = materialize(pages.parse_review_pages(review_pages), "reviews")
    airline_counts = reviews.groupBy("airline").agg(count("*").alias("n_reviews"))
    run_concurrently(
        reviews.sparkSession,
        lambda: write(reviews, f"{output}/reviews", "csv"),
        lambda: write(airline_counts, f"{output}/per_airline", "csv"),
    )
    return reviews


def review_pages_to_sentiment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    models: str | None = None,
    pages_folder: str | None = None,
    run_date: dt.date | None = None,
) -> DataFrame:
    """Extract reviews from HTML pages, add topic, keywords and sentiment, and publish CSV partitioned by run date.

    Reads the landed pages, or those under ``pages_folder``. Reviews are deduplicated, keeping the first occurrence.
    ``models`` is the folder saved by ``topic_models_train``; if omitted, models are trained on the posts and saved first.
    The extracted reviews go to ``extracted``, and a rerun overwrites only its ``run_date`` partition under ``scored``.
    """
    output, texts = output or scratch_path(spark, "review-sentiment"), CustomerTexts(
        spark, data_dir
    )

    def train_models() -> str:
        models_path = scratch_path(spark, "topic-models")
        TopicModels.fit(materialize(texts.documents([POSTS]), "documents")).save(
            models_path
        )
        return models_path

    def extract_documents() -> tuple[DataFrame, set[tuple[str, str]]]:
        if pages_folder:
            review_pages = files.read_files(spark, pages_folder, "*.html")
        else:
            review_pages = read_landed_files(spark, data_dir, "review_page")
        extracted_df = _extract_reviews(review_pages, f"{output}/extracted")
        deduplicated_df = first_per_key(extracted_df, REVIEW_KEY, "file_id", "position")
        cleaned_df = clean_reviews(
            deduplicated_df, read_table(spark, data_dir, "carriers")
        )
        reviews = cleaned_df.select(
            "file_id", "position", "date", "code", "content", lit(REVIEWS).alias("kind")
        )
        return materialize_with_kinds(
            texts.lexicon.normalise(reviews, "content", "content")
        )

    saved_models_path, (documents, code_kind_pairs) = run_concurrently(
        spark, lambda: models or train_models(), extract_documents
    )
    scored_df = score_with_saved_models(
        texts, documents, code_kind_pairs, saved_models_path
    )
    output_df = scored_df.select(*documents.columns, "topic", "keywords", "sentiment")
    return publish_run_partition(output_df, f"{output}/scored", run_date).drop("kind")


def review_crawl_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages missing from each airline's review crawl, including those never fetched.

    An airline's page count comes from the latest fetch that contains pagination or a review list; a list without
    pagination means one page. If there is no such fetch, ``last_page`` is null and only page 1 is planned. A page is
    missing until a fetch of it returns a review list, even an empty one.
    """
    fetches = repartition_if_small(
        read_table(spark, data_dir, "review_fetches"),
        data_dir,
        ["review_fetches"],
        "fetch_id",
    )
    pagination = when(col("last_page").isNotNull(), struct("fetch_id", "last_page"))
    page_stats = (
        pages.with_fetch_metadata(fetches)
        .groupBy("airline", "page")
        .agg(
            count("*").alias("n_fetches"),
            F.max("fetch_id").alias("last_fetch_id"),
            bool_or("has_list").alias("has_list"),
            F.max(pagination).alias("told"),
        )
    )
    fetched_pages = materialize(page_stats, "fetched-pages")
    page_counts = fetched_pages.groupBy("airline").agg(
        F.max("told")["last_page"].alias("last_page")
    )
    expected_pages = page_counts.withColumn(
        "page", explode(sequence(lit(1), greatest("last_page", lit(1))))
    )
    missing_pages = expected_pages.join(
        fetched_pages, ["airline", "page"], "left"
    ).filter("has_list IS NOT TRUE")
    return missing_pages.select(
        "airline",
        "page",
        "last_page",
        zeroifnull("n_fetches").alias("n_fetches"),
        "last_fetch_id",
    )


def review_refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the review pages for which no fetch returned a review list, so that they can be retried."""
    fetch_stats = (
        read_landed_files(spark, data_dir, "review_page")
        .groupBy("path")
        .agg(
            count("*").alias("n_fetches"),
            count_if(col("body").isNull()).alias("n_without_body"),
            F.max("file_id").alias("last_file_id"),
            bool_or(pages.extract_review_list().isNotNull()).alias("succeeded"),
        )
    )
    return (
        fetch_stats.filter(~col("succeeded"))
        .drop("succeeded")
        .select(pages.extract_airline_slug().alias("airline"), "*")
    )


def merge_reviews(batch_df: DataFrame, table_path: str) -> None:
    """Upsert a batch, keeping each review's earliest record. Batches may arrive out of order or be replayed.

    The table is partitioned by the year and month of ``published_date`` (both 0 if it is not a valid date), so a
    late-arriving review rewrites only one partition.
    """
    published_date = parse_long_date(col("published_date"))
    partition_cols = [
        zeroifnull(year(published_date)).alias("year"),
        zeroifnull(month(published_date)).alias("month"),
    ]
    updates = batch_df.withColumn("last_arrival_no", col("arrival_no")).select(
        *_MERGED_SCHEMA, *partition_cols
    )

    def merge_duplicates(df: DataFrame) -> DataFrame:
        merged_df = df.groupBy(*YEAR_MONTH, *REVIEW_KEY).agg(
            min_by(struct(*_FIRST_RECORD_COLUMNS), "arrival_no").alias("first"),
            F.max("last_arrival_no").alias("last_arrival_no"),
        )
        return merged_df.select("*", "first.*").select(*df.columns)

    upsert(
        batch_df.sparkSession, updates, table_path, list(YEAR_MONTH), merge_duplicates
    )


def read_merged_reviews(spark: SparkSession, table_path: str) -> DataFrame:
    return read_output(spark, table_path, _MERGED_SCHEMA)


def reviews_incremental_merge(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the incoming reviews, in ``batches``, into a stored table that keeps each review's earliest record."""
    table_path = output or scratch_path(spark, "review-table")
    for _, batch_df in split_into_batches(
        read_table(spark, data_dir, "airline_reviews"), "arrival_no", batches
    ):
        merge_reviews(batch_df, table_path)
    return read_merged_reviews(spark, table_path)
