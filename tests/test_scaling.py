"""Tests for the query plan properties that jobs need to scale on a large cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, split

from airside.operators import threads
from airside.operators.joins import broadcast_if_small, join_lookup
from airside.operators.lexicon import Lexicon
from airside.operators.rows import first_per_key
from airside.operators.weather import with_weather
from airside.plans import disruptions, features, inputs, language, voice
from airside.sources.scratch import materialize
from airside.sources.tables import create_local_table, read_table
from tests import odd_rows

# Thresholds at which a few thousand rows behave like a large table.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def plan(capsys):
    """Return a function that executes a DataFrame and returns its final physical plan."""

    def get_executed_plan(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_executed_plan


def test_skew_join_applies_after_lookup_deduplication(spark, settings, plan):
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha1(string(id)) AS load"
    )
    lookup_df = first_per_key(
        spark.range(30_000).selectExpr("id AS key", "id AS version"), ["key"], "version"
    )
    with settings(LARGE_DATA_SETTINGS):
        assert "SortMergeJoin(skew=true)" in plan(
            join_lookup(skewed_df, lookup_df, ["key"])
        )


def test_weather_join_splits_a_skewed_location_and_hour_key(
    spark, settings, plan, tables
):
    def make_flight(n: int) -> dict:
        day, hour = (1, 1) if n % 3 == 0 else (n % 31 + 1, n % 23)
        return odd_rows.make_later_flight(
            fl_date=f"2019-01-{day:02d}", crs_dep_time=100 * hour, distance=n**0.5
        )

    lookup_tables = {
        name: odd_rows.TABLES[name]
        for name in ("origin_coordinates", "weather_responses")
    }
    data_dir = tables(
        flights_recent=[make_flight(n) for n in range(15_000)], **lookup_tables
    )
    multi_file_df = materialize(
        inputs.read_flights_with_coordinates(spark, data_dir).repartition(8), "flights"
    )
    with settings(LARGE_DATA_SETTINGS):
        executed_plan = plan(
            with_weather(multi_file_df, inputs.readings_in_force(spark, data_dir))
        )
    assert re.search(r"SortMergeJoin\(skew=true\).*hour", executed_plan)


def test_partial_deduplication_runs_before_the_shuffle(spark, small_dir, plan):
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial",
        plan(voice.posts_clean(spark, small_dir)),
    )


def test_broadcast_if_small_respects_the_row_limit(spark, settings, plan):
    lookup_df = spark.range(100).withColumn("value", col("id"))
    with settings(LARGE_DATA_SETTINGS):
        at_limit_df, over_limit_df = (
            spark.range(1000).join(broadcast_if_small(lookup_df, limit), "id")
            for limit in (100, 99)
        )
        assert "BroadcastHashJoin" in plan(at_limit_df) and "Broadcast" not in plan(
            over_limit_df
        )
        assert at_limit_df.count() == over_limit_df.count() == 100


def test_weather_is_never_broadcast_and_the_join_stays_in_the_jvm(
    spark, small_dir, plan
):
    executed_plan = plan(inputs.flights_and_weather(spark, small_dir))
    assert "Python" not in executed_plan and not re.search(
        r"BroadcastHashJoin.*hour", executed_plan
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir, plan):
    executed_plan = plan(disruptions.origin_delay_quantiles_approx(spark, small_dir))
    assert set(re.findall("ReadSchema: struct<(.*)>", executed_plan)) == {
        "depdelay:double,origin:string",
        "origin:string,dep_delay:double",
    }
    assert "EqualTo(diverted,1)" in plan(
        disruptions.diversions_by_carrier(spark, small_dir)
    )


def test_text_scoring_does_not_shuffle(spark, small_dir, plan):
    texts = voice.CustomerTexts(spark, small_dir)
    scored_df = texts.with_sentiment(
        texts.lexicon.normalise(
            materialize(texts.stacked(), "texts"), "content", "content"
        )
    )
    executed_plan = plan(scored_df)
    assert (
        "Exchange" not in executed_plan and executed_plan.count("ArrowEvalPython") == 1
    )
    assert "Exchange" not in plan(language.text_language(spark, small_dir))


def test_texts_are_scanned_and_stemmed_once_with_a_large_lexicon(spark, tables, plan):
    synthetic_words = [
        odd_rows.word(f"word{n}", is_stop=True, valence=1.0) for n in range(60_000)
    ]
    data_dir = tables(
        lexicon=synthetic_words + odd_rows.TABLES["lexicon"],
        forum_posts=odd_rows.TABLES["forum_posts"],
    )
    lexicon = Lexicon(read_table(spark, data_dir, "lexicon"))
    posts_df = read_table(spark, data_dir, "forum_posts")
    executed_plan = plan(
        lexicon.with_sentiment(
            lexicon.normalise(posts_df, "content", "content"), split("content", " ")
        )
    )
    assert (
        len(re.findall(r"FileScan parquet \[arrival_no", executed_plan))
        == executed_plan.count("ArrowEvalPython")
        == 1
    )


def test_model_frame_shuffles_hourly_weather_once_and_pushes_down_year_filters(
    spark, small_dir, settings, plan
):
    with settings({"spark.sql.maxMetadataStringLength": "1000"}):
        executed_plan = plan(features.model_frame(spark, small_dir))
    assert (
        len(re.findall(r"Exchange hashpartitioning\(.*lookup_hour", executed_plan)) == 1
    )
    assert len(re.findall(r"Exchange hashpartitioning\(.*hour", executed_plan)) == 2
    assert (
        "GreaterThanOrEqual(year,2009)" in executed_plan
        and "GreaterThanOrEqual(fl_date,2009)" in executed_plan
    )


def test_stratified_split_does_not_shuffle_flights(spark, small_dir, plan):
    assert "Exchange hashpartitioning" not in plan(
        features.stratified_split(spark, small_dir)
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100_000])
def test_long_reply_chain_resolves_in_logarithmic_steps(
    spark, monkeypatch, broadcast_rows
):
    steps = []
    monkeypatch.setattr(threads, "MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(
        threads,
        "materialize",
        lambda df, label: steps.append(label) or materialize(df, label),
    )
    chain = [(str(n), "post", str(n - 1) if n else "na") for n in range(500)]
    cycle = [(f"x{n}", "post", f"x{(n + 1) % 7}") for n in range(20)]
    resolved_df = threads.resolve_threads(
        create_local_table(
            spark, chain + cycle, "id string, post_id string, parent_id string"
        )
    )
    expected = {(str(n), "0", n, "complete") for n in range(500)} | {
        (f"x{n}", None, None, "cycle") for n in range(20)
    }
    assert (
        set(map(tuple, resolved_df.drop("post_id").collect())) == expected
        and len(steps) <= 11
    )
