"""Dashboard datasets: the published catalog tables and a scorecard of carrier performance and customer sentiment."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, regexp_extract

from airside.operators.carriers import with_carrier_description
from airside.operators.flights import disruption_counts
from airside.plans import inputs
from airside.plans.airports import read_airports_with_elevation
from airside.plans.disruptions import aggregate_by_carrier_year
from airside.plans.rankings import RANKING_COLUMNS, read_rankings
from airside.plans.topics import score_customer_voice
from airside.plans.voice import CustomerTexts
from airside.schemas import CUSTOMER_VOICE
from airside.session import run_concurrently
from airside.sources import catalog
from airside.sources.scratch import scratch_path
from airside.sources.sinks import write
from airside.sources.tables import create_local_table, read_table

__all__ = ["catalog_publish", "carrier_year_scorecard"]


def catalog_publish(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    namespace: str = "airside",
    models: str | None = None,
) -> DataFrame:
    """Publish the six datasets as external tables in ``namespace``, and report their formats, column and row counts.

    Each dataset is written to its own folder under ``output``; dropping a table does not delete its data. ``models``
    is the folder saved by ``topic_models_train``; if omitted, topic models are trained first.
    """
    output = output or scratch_path(spark, "published")
    datasets: dict[str, tuple[str, Callable[[], DataFrame]]] = {
        "flights": ("parquet", lambda: inputs.flights(spark, data_dir)),
        "flights_weather": (
            "parquet",
            lambda: inputs.flights_and_weather(spark, data_dir),
        ),
        "airport": ("csv", lambda: read_airports_with_elevation(spark, data_dir)),
        "carriers": (
            "csv",
            lambda: read_table(spark, data_dir, "carriers").select(
                "code", "description"
            ),
        ),
        "airline_rank": (
            "csv",
            lambda: read_rankings(spark, data_dir).select(*RANKING_COLUMNS),
        ),
        "customer_voice": (
            "csv",
            lambda: score_customer_voice(CustomerTexts(spark, data_dir), models).select(
                *CUSTOMER_VOICE
            ),
        ),
    }

    def publish_dataset(name: str) -> tuple[str, str, int, int]:
        file_format, build = datasets[name]
        df, path = build(), f"{output}/{name}"
        write(df, path, file_format)
        table = catalog.register_table(
            spark, f"{namespace}.{name}", df.schema, path, file_format
        )
        return name, file_format, len(table.columns), table.count()

    catalog.create_namespace(spark, namespace)
    table_stats = run_concurrently(
        spark, *[partial(publish_dataset, name) for name in datasets]
    )
    return create_local_table(
        spark,
        table_stats,
        "table_name string, file_format string, n_columns int, n_rows bigint",
    )


def carrier_year_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each carrier's yearly disruption counts with its world ranking and customer sentiment."""
    join_keys = ["uniquecarrier", "year"]
    disruptions = aggregate_by_carrier_year(
        inputs.flights(spark, data_dir), *disruption_counts()
    )
    ranks = (
        read_rankings(spark, data_dir)
        .groupBy(col("unique_carrier").alias("uniquecarrier"), "year")
        .agg(F.min("rank").alias("best_rank"))
    )
    texts = CustomerTexts(spark, data_dir)
    year = regexp_extract("date", r"\A\d{4}", 0).try_cast("int").alias("year")
    sentiment = (
        texts.with_sentiment(texts.documents())
        .groupBy(col("code").alias("uniquecarrier"), year)
        .agg(count("*").alias("n_documents"), avg("sentiment").alias("mean_sentiment"))
    )
    enriched = with_carrier_description(
        disruptions, read_table(spark, data_dir, "carriers")
    )
    scorecard = (
        enriched.join(ranks, join_keys, "left")
        .join(sentiment, join_keys, "left")
        .fillna(0, ["n_documents"])
    )
    count_columns = disruptions.drop(*join_keys).columns
    return scorecard.select(
        *join_keys,
        "description",
        *count_columns,
        "best_rank",
        "n_documents",
        "mean_sentiment",
    )
