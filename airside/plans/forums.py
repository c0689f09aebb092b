"""Forum post and comment jobs: weekly ingestion, backfill, exports, keyword search and thread resolution."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    ceil,
    col,
    collect_set,
    concat_ws,
    count,
    date_add,
    desc,
    explode,
    floor,
    lit,
    lower,
    size,
    timestamp_diff,
    transform,
    when,
)

from airside.functions.arrays import bind_once
from airside.functions.dates import epoch_seconds, parse_second_timestamp
from airside.operators import pages
from airside.operators.carriers import with_carrier_code
from airside.operators.joins import broadcast_if_small, join_lookup
from airside.operators.rows import first_per_key, split_into_batches, union_by_name
from airside.operators.threads import resolve_threads
from airside.operators.voice import COMMENTS, POSTS
from airside.schemas import ARCHIVED_POSTS
from airside.session import run_concurrently
from airside.sources import files, folders
from airside.sources.scratch import materialize, scratch_path
from airside.sources.sinks import replace_partitions, write
from airside.sources.tables import read_landed_files, read_output, read_table

__all__ = [
    "forum_weekly_pull",
    "forum_history_backfill",
    "comment_csv_combine",
    "comment_csv_folder_combine",
    "posts_keyword_filter",
    "comment_thread_depth",
]

log = logging.getLogger(__name__)

ARCHIVE_START = dt.datetime(2023, 8, 1)
KEYWORDS = ("usa", "us", "america")

_BOT_USERNAME = "AutoModerator"
_REFERENCE_SUNDAY = dt.datetime(1970, 1, 4)
_WEEK_SECONDS = 7 * 24 * 60 * 60
_BREAKPOINTS = "_breakpoints"
_START = "_start"


def forum_weekly_pull(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: dt.datetime | None = None,
    until: dt.datetime | None = None,
) -> DataFrame:
    """Ingest weekly posts from carrier forums with their comments, excluding comments with a bot or null author.

    Each run covers the seven days up to ``run_time`` (UTC), both bounds inclusive. With ``until``, runs repeat
    weekly up to that time. Without ``run_time``, every Sunday midnight run is replayed. All runs share a single
    pass, and each overwrites its own JSON partitions ``posts/run_date=...`` and ``comments/run_date=...``.
    """
    if until and not run_time:
        raise ValueError("until needs a run_time to start from")
    output = output or scratch_path(spark, "weekly-pull")
    first_run = _to_utc(run_time or _REFERENCE_SUNDAY)
    n_runs = (
        (_to_utc(until or run_time) - first_run).days // 7 + 1 if run_time else None
    )
    requested = {
        str(first_run.date() + dt.timedelta(weeks=week)) for week in range(n_runs or 0)
    }

    def get_latest_records(records: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return the latest record per id. If ``run_time`` is set, only ids in ``candidates`` are shuffled."""
        if run_time:
            records = records.join(
                broadcast_if_small(candidates.select("id").distinct()),
                "id",
                "left_semi",
            )
        return first_per_key(records, ["id"], desc("arrival_no"))

    all_posts, all_comments = (
        read_table(spark, data_dir, table)
        for table in ("forum_posts", "forum_comments")
    )
    run_dates = _run_dates(first_run, n_runs)
    posts = get_latest_records(all_posts, all_posts.filter(size(run_dates) > 0))
    posts = with_carrier_code(
        posts, read_table(spark, data_dir, "carriers"), "subreddit", "left_semi"
    )
    commented_posts = posts.filter(col("comment_count") > 0).select(
        col("id").alias("post_id"), run_dates.alias("runs")
    )
    latest_comments = get_latest_records(
        all_comments, all_comments.join(commented_posts, "post_id", "left_semi")
    )
    non_bot_comments = latest_comments.filter(col("username") != _BOT_USERNAME)
    comments = join_lookup(
        non_bot_comments, commented_posts.filter(size("runs") > 0), ["post_id"], "inner"
    )
    records_by_kind = {
        POSTS: posts.withColumn("run_date", explode(run_dates)),
        COMMENTS: comments.withColumn("run_date", explode("runs")).drop("runs"),
    }
    posts, comments = run_concurrently(
        spark,
        *[
            partial(_write_run_partitions, df, kind, output, requested)
            for kind, df in records_by_kind.items()
        ],
    )
    combined = union_by_name([posts.withColumn("post_id", col("id")), comments])
    return combined.select(
        "run_date", "kind", "id", "post_id", "date", "content", "username", "score"
    )


def _write_run_partitions(
    records: DataFrame, kind: str, output: str, requested: set[str]
) -> DataFrame:
    """Overwrite the ``run_date`` partitions in ``records`` and clear existing ones for other ``requested`` dates."""
    spark = records.sparkSession
    observation = Observation()
    dates = concat_ws(" ", collect_set(col("run_date").cast("string")))
    materialized = materialize(
        records.observe(observation, count("*").alias("total"), dates.alias("dates")),
        kind,
    )
    # Range partitioning keeps the file count per week low while splitting a skewed week across tasks.
    repartitioned = materialized.repartitionByRange(
        spark.sparkContext.defaultParallelism, "run_date", "id"
    )
    replace_partitions(repartitioned, f"{output}/{kind}", "json", ["run_date"])
    for empty_run_date in requested - set(observation.get["dates"].split()):
        if folders.exists(
            spark, folder := f"{output}/{kind}/run_date={empty_run_date}"
        ):
            write(materialized.drop("run_date").filter(lit(False)), folder, "json")
    log.info("Pulled %d %s", observation.get["total"], kind)
    return materialized.withColumn("kind", lit(kind))


def _run_dates(first_run: dt.datetime, n_runs: int | None) -> Column:
    """Return the dates of the weekly runs that cover a post. A post exactly on a window boundary falls in both."""
    weeks = (
        timestamp_diff(
            "SECOND",
            _utc_timestamp_literal(first_run),
            parse_second_timestamp(col("date")),
        )
        / _WEEK_SECONDS
    )
    run_indices = array_compact(array_distinct(array(ceil(weeks), floor(weeks) + 1)))
    if n_runs is not None:
        run_indices = F.filter(run_indices, lambda index: index.between(0, n_runs - 1))
    return transform(
        run_indices,
        lambda index: date_add(lit(first_run.date()), (7 * index).cast("int")),
    )


def _to_utc(timestamp: dt.datetime) -> dt.datetime:
    """Convert to a naive UTC datetime. Naive inputs are assumed to be UTC already."""
    return (
        timestamp.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _utc_timestamp_literal(timestamp: dt.datetime) -> Column:
    return lit(_to_utc(timestamp).isoformat()).cast("timestamp_ntz")


def forum_history_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: dt.datetime = ARCHIVE_START,
    batches: int = 3,
) -> DataFrame:
    """Append the posts dated ``start`` or later to a CSV archive in ``batches``, and return the archive.

    After each batch, its last arrival number is saved as a checkpoint. A rerun resumes after the latest
    checkpoint and overwrites any uncommitted batch. Checkpoints are only valid for the archive's original
    ``start``, so a different value raises ``ValueError``.
    """
    archive_path = output or scratch_path(spark, "post-archive")
    start_marker = f"{_to_utc(start):%Y-%m-%dT%H%M%S}"
    if conflicting_starts := set(
        folders.children(spark, f"{archive_path}/{_START}")
    ) - {start_marker}:
        raise ValueError(
            f"{archive_path} holds the posts from {conflicting_starts.pop()} on; another start needs a new output"
        )
    checkpoints = [
        int(name) for name in folders.children(spark, f"{archive_path}/{_BREAKPOINTS}")
    ]
    posted_at = parse_second_timestamp(col("date"))
    pending_posts = read_table(spark, data_dir, "forum_posts").filter(
        posted_at >= _utc_timestamp_literal(start)
    )
    if checkpoints:
        pending_posts = pending_posts.filter(col("arrival_no") > max(checkpoints))
    renamed = pending_posts.withColumnsRenamed(
        {"content": "selftext", "comment_count": "num_comments"}
    )
    records = renamed.withColumn("created_utc", epoch_seconds(posted_at)).select(
        *ARCHIVED_POSTS
    )
    for last_arrival_no, batch in split_into_batches(records, "arrival_no", batches):
        write(batch, f"{archive_path}/batch={len(checkpoints)}", "csv")
        if not checkpoints:
            folders.touch(spark, f"{archive_path}/{_START}/{start_marker}")
        folders.touch(spark, f"{archive_path}/{_BREAKPOINTS}/{last_arrival_no}")
        checkpoints.append(last_arrival_no)

    stored = read_output(spark, archive_path, ARCHIVED_POSTS | {"batch": "int"}, "csv")
    committed = stored.filter(col("batch") < len(checkpoints)).drop("batch")
    for post in (
        committed.orderBy("created_utc", "arrival_no")
        .select("date", "id", "title")
        .take(5)
    ):
        log.info("Among the oldest archived posts: %s %s %r", *post)
    return committed


def comment_csv_combine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Union the landed comment exports, which may have different schemas, and write them as one CSV folder."""
    exports = read_landed_files(spark, data_dir, "comment_csv")
    return _combine_exports(exports, output or scratch_path(spark, "comments"))


def comment_csv_folder_combine(
    spark: SparkSession, folder: str, output: str, pattern: str = "*.csv"
) -> DataFrame:
    """Union the comment exports under ``folder`` that match ``pattern``, and write them as one CSV folder."""
    return _combine_exports(files.read_files(spark, folder, pattern), output)


def _combine_exports(exports: DataFrame, output: str) -> DataFrame:
    comments = pages.parse_comment_exports(exports)
    write(comments, output, "csv")
    return read_output(exports.sparkSession, output, dict(comments.dtypes), "csv")


def posts_keyword_filter(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Return raw posts whose text contains any keyword, using case-insensitive substring matching."""

    def match_keywords(content: Column) -> Column:
        return concat_ws(
            ",",
            *[
                when(content.contains(word.lower()), word)
                for word in dict.fromkeys(keywords)
            ],
        )

    matched = read_table(spark, data_dir, "forum_posts").withColumn(
        "matched", bind_once(lower("content"), match_keywords)
    )
    return matched.filter(col("matched") != "").select(
        "arrival_no", "id", "subreddit", "matched"
    )


def comment_thread_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve reply chains of any length and return each comment's thread root, depth and status."""
    edges = read_table(spark, data_dir, "forum_comments").select(
        "id", "arrival_no", "post_id", "parent_id"
    )
    return resolve_threads(first_per_key(edges, ["id"], "arrival_no"))
