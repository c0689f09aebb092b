"""Tests for sampling, train/test splits, approximate aggregations and exact ranking metrics."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import expr

from airside.operators import metrics, sampling
from airside.operators.rows import split_into_batches, with_running_total
from airside.plans import disruptions, exploration, features
from airside.sources.tables import create_local_table, read_table
from airside.statements import load_statement
from tests import brute_force, odd_rows
from tests.compare import assert_same_rows, records, run_sql
from tests.tables import read_csv_folder


def bag(df) -> Counter:
    return Counter(map(tuple, df.collect()))


@pytest.fixture
def copied_dir(tables) -> str:
    """Return a data directory in which a third of the flights in each table are identical."""
    early = [
        odd_rows.make_early_flight(flightnum=n, origin="OWN") for n in range(4000)
    ] + [odd_rows.make_early_flight()] * 2000
    middle = [
        odd_rows.make_later_flight(
            crs_dep_time=n, origin="OWN", cancelled=float(n % 4 == 0)
        )
        for n in range(4000)
    ]
    return tables(
        flights_early=early,
        flights_middle=middle + [odd_rows.make_later_flight()] * 2000,
    )


@pytest.mark.parametrize("folder", ["data_dir", "copied_dir"])
def test_flight_sample_is_a_representative_and_deterministic_subset(
    spark, request, output, folder
):
    data_dir = request.getfixturevalue(folder)
    flights_df = read_table(spark, data_dir, "flights_early")
    sample_df = exploration.flights_sample(spark, data_dir, output)
    assert bag(sample_df) <= bag(flights_df) and bag(sample_df) == bag(
        exploration.flights_sample(spark, data_dir)
    )
    assert abs(len(read_csv_folder(output)) - 0.08 * 6000) <= 1.2 * math.sqrt(6000) + 1
    sample_counts = bag(sample_df.select("origin"))
    assert all(
        abs(sample_counts[origin] - 0.08 * n) <= 2 * math.sqrt(n)
        for origin, n in bag(flights_df.select("origin")).items()
    )


@pytest.mark.parametrize("folder", ["data_dir", "copied_dir", "odd_dir"])
def test_undersampling_reduces_every_class_to_the_minority_size(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sample_df = features.class_undersample(spark, data_dir)
    flights_df = (
        read_table(spark, data_dir, "flights_middle")
        .select(*sample_df.columns)
        .dropna(subset="cancelled")
    )
    class_sizes = bag(flights_df.select("cancelled"))
    minority_size = min(class_sizes.values())
    assert bag(sample_df.select("cancelled")) == dict.fromkeys(
        class_sizes, minority_size
    ) and bag(sample_df) <= bag(flights_df)
    sample_counts = bag(sample_df.select("cancelled", "origin"))
    for (label, origin), n in bag(flights_df.select("cancelled", "origin")).items():
        expected = n / class_sizes[label,] * minority_size
        assert (
            abs(sample_counts[label, origin] - expected) <= 5 * math.sqrt(expected) + 5
        )


@pytest.mark.parametrize("folder", ["data_dir", "copied_dir", "odd_dir", "empty_dir"])
def test_stratified_split_holds_out_exactly_a_fifth_of_each_label(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    split_df = features.stratified_split(spark, data_dir)
    labelled_df = read_table(spark, data_dir, "flights_middle").withColumn(
        "label", expr("if(weather_delay > 15, 1, 0)")
    )
    assert bag(split_df.drop("role")) == bag(
        labelled_df.select(*split_df.drop("role").columns)
    )
    test_df = split_df.where("role = 'test'")
    assert bag(test_df.select("label")) == Counter(
        {label: round(n / 5) for label, n in bag(split_df.select("label")).items()}
    )
    test_counts = bag(test_df.select("origin"))
    assert all(
        abs(test_counts[origin] - n / 5) <= 2 * math.sqrt(n) + 3
        for origin, n in bag(split_df.select("origin")).items()
    )


def test_split_assignment_is_independent_of_row_order_and_duplicates_per_task(spark):
    rows = (
        [(n % 3, str(n % 50), None) for n in range(600)]
        + [(0, None, "7")] * 300
        + [(0, "7", None)] * 9
    )

    def assign_splits(input_rows: list, duplicates_per_task: int):
        df = create_local_table(spark, input_rows, "label int, a string, b string")
        hashed_df = sampling.with_sampling_hash(df, 1, duplicates_per_task)
        return sampling.assign_stratified_splits(
            hashed_df, "label", sampling.hold_out_then_balance(30)
        )

    split_df = assign_splits(rows, 1000)
    assert bag(split_df) == bag(assign_splits(rows[::-1], 7)) and bag(
        split_df.drop("draw", "role")
    ) == Counter(rows)
    assert bag(split_df.select("label", "role")) == {
        (0, "test"): 153,
        (0, "train"): 140,
        (0, "unused"): 216,
        (1, "test"): 60,
        (1, "train"): 140,
        (2, "test"): 60,
        (2, "train"): 140,
    }


def test_running_total_handles_sort_keys_of_extreme_magnitude(spark):
    rng = random.Random(2)
    values = sorted(
        {0.0}
        | {
            rng.uniform(-1, 1) * 10.0 ** rng.choice([-300, -5, 0, 1, 300])
            for _ in range(2000)
        }
    )
    df = create_local_table(
        spark,
        [("k", value, n) for n, value in enumerate(values)],
        "key string, value double, n int",
    )
    totals_df = with_running_total(df, ["key"], "value", "n", "total").orderBy("value")
    assert [row.total for row in totals_df.collect()] == list(
        itertools.accumulate(range(len(values)))
    )


def test_roc_auc_equals_the_fraction_of_concordant_pairs(spark):
    rng = random.Random(4)
    rows = [
        ("g", n % 2, round(rng.gauss(n % 2, 1), 1) + rng.choice([0, 1e-13]))
        for n in range(600)
    ]
    scored_df = create_local_table(
        spark, rows, "group string, actual int, probability double"
    )
    auc = metrics.roc_auc(scored_df, "probability", ["group"]).first().auc
    assert auc == pytest.approx(brute_force.roc_auc(records(scored_df)), abs=1e-15)


@pytest.mark.parametrize(
    "n_rows, batches", [(0, 3), (1, 3), (2, 5), (100, 1), (100, 4)]
)
def test_batches_cover_all_rows_once_and_in_order(spark, n_rows, batches):
    actual_batches = split_into_batches(spark.range(n_rows), "id", batches)
    assert [
        row.id for _, batch_df in actual_batches for row in batch_df.collect()
    ] == list(range(n_rows))
    assert len(actual_batches) == min(n_rows, batches)


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_approx_distinct_counts_are_exact_for_small_networks(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    columns_by_metric = {
        "n_origins": ["origin"],
        "n_routes": ["origin", "dest"],
        "n_services": ["flightnum", "origin", "dest", "crsdeptime"],
    }
    expected = [
        {"uniquecarrier": carrier, "n_flights": len(group)}
        | {
            metric: len(group[columns].dropna().drop_duplicates())
            for metric, columns in columns_by_metric.items()
        }
        for carrier, group in run_sql(data_dir, load_statement("flights_unified"))
        .to_pandas()
        .groupby("uniquecarrier")
    ]
    assert_same_rows(disruptions.carrier_network_approx(spark, data_dir), expected)


def test_large_network_estimate_is_within_tolerance_and_ignores_duplicates(
    spark, tables
):
    services = [
        {"origin": "HUB", "dest": "FAR", "crs_dep_time": n} for n in range(60_000)
    ]
    middle = [
        service | {"op_carrier": "AA", "op_carrier_fl_num": 1} for service in services
    ]
    duplicates = [
        service | {"airline_code": "AA", "fl_number": 1}
        for service in services[:20_000:-1]
    ]
    estimate = (
        disruptions.carrier_network_approx(spark, tables(flights_middle=middle))
        .first()
        .n_services
    )
    estimate_with_duplicates = (
        disruptions.carrier_network_approx(
            spark, tables(flights_middle=middle, flights_recent=duplicates)
        )
        .first()
        .n_services
    )
    assert estimate == estimate_with_duplicates == pytest.approx(60_000, rel=0.05)


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_approx_delay_quantiles_are_within_rank_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    flights_pdf = (
        run_sql(data_dir, load_statement("flights_unified"))
        .to_pandas()[["origin", "depdelay"]]
        .dropna()
    )
    estimates = {
        row.origin: row
        for row in disruptions.origin_delay_quantiles_approx(spark, data_dir).collect()
    }
    assert {origin: row.n_flights for origin, row in estimates.items()} == Counter(
        flights_pdf.origin
    )
    for origin, delays in flights_pdf.groupby("origin").depdelay:
        tolerance = 0.002 * len(delays) + 1
        for quantile, value in zip((0.5, 0.9, 0.99), estimates[origin][2:]):
            assert (delays == value).any()
            assert (
                (delays < value).sum() + 1 - tolerance
                <= quantile * len(delays)
                <= (delays <= value).sum() + tolerance
            )
