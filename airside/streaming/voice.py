"""Streaming jobs for posts, comments and reviews. Input files are expected to arrive in ``arrival_no`` order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, input_file_name, lit, struct

from airside.operators import voice
from airside.operators.joins import join_lookup
from airside.operators.rows import drop_incomplete_rows, first_per_key, union_by_name
from airside.operators.topics import TopicModels
from airside.operators.voice import REVIEW_KEY, REVIEWS
from airside.plans.voice import CustomerTexts
from airside.schemas import CLEAN_TEXTS, CUSTOMER_VOICE, FORUM_COMMENTS, FORUM_POSTS
from airside.session import run_concurrently
from airside.sources.deliveries import DELIVERY
from airside.sources.scratch import Store
from airside.sources.sinks import replace_partitions, write
from airside.sources.tables import read_output, read_table
from airside.sources.versions import read_version, write_version
from airside.streaming.runner import (
    deduplicate_batch,
    read_landing_stream,
    run_batches,
    with_new_key_markers,
)

__all__ = ["stream_posts_dedupe", "stream_comments_carrier", "stream_voice_scoring"]

PENDING_COMMENTS_SCHEMA = {
    name: FORUM_COMMENTS[name]
    for name in ("id", "arrival_no", "date", "content", "post_id")
}

_SCORED_REVIEWS_SCHEMA = {"arrival_no": "bigint"} | {
    name: CUSTOMER_VOICE[name]
    for name in ("date", "code", "content", "topic", "keywords", "sentiment")
}


def stream_posts_dedupe(
    spark: SparkSession,
    landing: str,
    output: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate forum posts across overlapping input files, keeping the first occurrence of each."""

    def append_batch(batch: DataFrame, batch_id: int, _: Store) -> None:
        write(
            deduplicate_batch(batch, ["id"]),
            f"{output}/table/batch={batch_id}",
            "parquet",
        )

    posts = read_landing_stream(
        spark, landing, "forum_posts", file_format, files_per_batch
    )
    run_batches(with_new_key_markers(posts, ["id"]), output, append_batch)
    return read_output(spark, f"{output}/table", {"id": "string"} | FORUM_POSTS)


def stream_comments_carrier(
    spark: SparkSession,
    data_dir: str,
    posts_landing: str,
    comments_landing: str,
    output: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Enrich incoming comments with the carrier code of their parent post, however late that post arrives.

    A direct stream-stream join would keep every comment in state indefinitely and be skewed by popular posts.
    Instead, only distinct (post ID, comment file) pairs are joined to the posts' forums in keyed state. Unmatched
    comments stay in the ``waiting`` table until their post arrives and matches the buffered lookup key. Each batch
    therefore reads only its own rows and the pending comments, not the full history.
    """
    carriers = read_table(spark, data_dir, "carriers")

    def read_stream(path: str, table: str) -> DataFrame:
        return drop_incomplete_rows(
            read_landing_stream(spark, path, table, file_format, files_per_batch),
            "arrival_no",
        )

    def enrich_batch(batch: DataFrame, batch_id: int, materialize: Store) -> None:
        batch = materialize(batch)
        new_comments = deduplicate_batch(
            batch.filter("forum IS NULL").drop("forum"), ["id"]
        ).filter(voice.has_text("content"))
        pending_comments = read_version(
            spark, f"{output}/waiting", PENDING_COMMENTS_SCHEMA, batch_id - 1
        )
        forums = first_per_key(
            batch.filter("forum IS NOT NULL").select("post_id", "forum"),
            ["post_id"],
            "forum",
        )
        codes = voice.get_post_carrier_codes(
            forums.selectExpr("post_id AS id", "forum.subreddit"), carriers, "left"
        )
        candidates = union_by_name(
            [pending_comments, new_comments.select(*PENDING_COMMENTS_SCHEMA)]
        )
        joined = materialize(
            join_lookup(candidates, codes.withColumn("landed", lit(True)), ["post_id"])
        )
        matched = joined.filter("code IS NOT NULL").select(*CLEAN_TEXTS)
        unmatched = joined.filter("landed IS NULL").select(*PENDING_COMMENTS_SCHEMA)
        run_concurrently(
            spark,
            lambda: write(matched, f"{output}/table/batch={batch_id}", "parquet"),
            lambda: write_version(unmatched, f"{output}/waiting", batch_id),
        )

    posts = read_stream(posts_landing, "forum_posts")
    comments = read_stream(comments_landing, "forum_comments")
    delivery_columns = [DELIVERY] if DELIVERY in posts.columns else []
    forum = struct("arrival_no", *delivery_columns, "subreddit").alias("forum")
    lookup_keys = comments.select(
        "post_id", input_file_name().alias("file")
    ).dropDuplicates()
    post_forums = lookup_keys.join(
        posts.select(col("id").alias("post_id"), forum), "post_id"
    ).drop("file")
    marked_comments = with_new_key_markers(
        comments.select(*PENDING_COMMENTS_SCHEMA, *delivery_columns), ["id"]
    )
    run_batches(union_by_name([marked_comments, post_forums]), output, enrich_batch)
    return read_output(spark, f"{output}/table", CLEAN_TEXTS)


def stream_voice_scoring(
    spark: SparkSession,
    data_dir: str,
    landing: str,
    models_dir: str,
    output: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate incoming reviews and score them with the saved topic models, partitioning output by carrier code."""
    topic_models = TopicModels.load(spark, models_dir)
    texts = CustomerTexts(spark, data_dir)
    carriers = read_table(spark, data_dir, "carriers")

    def score_batch(batch: DataFrame, batch_id: int, materialize: Store) -> None:
        reviews = voice.clean_reviews(
            materialize(deduplicate_batch(batch, REVIEW_KEY)), carriers
        )
        documents = texts.lexicon.normalise(
            reviews.withColumn("kind", lit(REVIEWS)), "content", "content"
        )
        scored = topic_models.score(texts.with_sentiment(documents)).select(
            *_SCORED_REVIEWS_SCHEMA, lit(batch_id).alias("batch")
        )
        replace_partitions(scored, f"{output}/table", "parquet", ["code", "batch"])

    raw_reviews = read_landing_stream(
        spark, landing, "airline_reviews", file_format, files_per_batch
    )
    run_batches(with_new_key_markers(raw_reviews, REVIEW_KEY), output, score_batch)
    return read_output(spark, f"{output}/table", _SCORED_REVIEWS_SCHEMA)
