"""Test Sainte-Lague apportionment against a sequential reference, and source mixes against their targets."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airside.llm.mixing import (
    allocate_capped_shares,
    mix_sources,
    materialise_mix,
    allocate_sainte_lague,
)
from airside.sources.tables import create_local_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    keeps_clashing_columns,
    with_clashing_columns,
    split_words,
)


@settings(database=None, deadline=None, derandomize=True)
@given(
    st.integers(0, 80),
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 25)), min_size=1, max_size=8),
)
def test_sainte_lague_allocates_by_highest_quotient(n_seats, parties):
    votes, caps = zip(*parties)
    seats = [0] * len(parties)
    for _ in range(n_seats):
        eligible = [
            party
            for party in range(len(parties))
            if votes[party] and seats[party] < caps[party]
        ]
        if eligible:
            seats[
                max(
                    eligible,
                    key=lambda party: Fraction(votes[party], 2 * seats[party] + 1),
                )
            ] += 1
    assert (
        allocate_sainte_lague(n_seats, np.array(votes), np.array(caps)).tolist()
        == seats
    )


def test_sainte_lague_scales_to_large_totals():
    assert allocate_sainte_lague(
        10**12, np.array([1, 2, 7]), np.full(3, 10**13)
    ).tolist() == [10**11, 2 * 10**11, 7 * 10**11]


def test_capped_shares_redistribute_excess():
    shares = allocate_capped_shares(
        120, np.array([1.0, 2, 3, 0]), np.array([500, 60, 15, 500])
    )
    assert shares.tolist() == [45, 60, 15, 0]


@pytest.fixture(scope="module")
def sized(spark):
    rng = random.Random(10)
    sources = (
        ["big"] * 2000
        + ["Z"] * 300
        + ["a"] * 400
        + ["é"] * 900
        + ["tiny"]
        + [None] * 500
    )
    rows = [
        (doc_id, source, rng.choice([0, 7, 90, 400, 3000]))
        for doc_id, source in enumerate(sources)
    ]
    return create_local_table(spark, rows, "doc_id bigint, source string, n bigint")


def test_source_totals_match_targets_within_tolerance(sized):
    mixed_df = mix_sources(sized, (1, 2, 3), col("n"), block_size=64)
    totals = (
        mixed_df.groupBy("source", "source_size", "target")
        .agg(F.sum("taken").alias("taken"))
        .collect()
    )
    by_source = {row.source: row for row in totals}
    assert all(abs(row.taken - row.target) <= 0.002 * row.target + 64 for row in totals)
    assert sum(row.target for row in totals) == pytest.approx(
        sum(row.source_size for row in totals)
    )
    base_target = by_source["Z"].target
    assert [
        by_source[name].target / base_target for name in ("a", "big", "é", None)
    ] == pytest.approx([2, 3, 2, 3])
    assert (
        by_source["tiny"].taken
        == by_source["tiny"].target
        == 3 * by_source["tiny"].source_size
    )
    assert mixed_df.filter("taken < 0 OR taken > 3 * size").isEmpty()
    assert mixed_df.filter("size > 0 AND taken % size != 0").count() <= 2 * 40

    materialised_sizes = dict(
        materialise_mix(mixed_df).groupBy("source").sum("size").collect()
    )
    assert all(
        materialised_sizes.get(row.source, 0) == pytest.approx(row.target, rel=0.02)
        for row in totals
    )


def test_sampling_depends_on_seed_not_partitioning(sized):
    def collect_sample(df, seed):
        mixed_df = mix_sources(
            df, {"big": 1, None: 1}, col("n"), budget_share=0.2, seed=seed
        )
        return {
            (row.doc_id, row.source, row.taken)
            for row in mixed_df.filter("taken > 0").collect()
        }

    baseline = collect_sample(sized, 0)
    assert (
        baseline == collect_sample(sized.repartition(7), 0) != collect_sample(sized, 1)
    )
    assert {source for _, source, _ in baseline} == {"big", None}


def test_handles_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "long " * 200_000]
    rows = [
        (None if i % 2 else 1, text, None if i % 3 else "")
        for i, text in enumerate(texts)
    ]
    docs_df = with_clashing_columns(
        create_local_table(spark, rows, "doc_id bigint, text string, source string"),
        "size",
        "shard",
    )
    mixed_df = mix_sources(docs_df, (1, 2, 3))
    result = mixed_df.collect()
    assert Counter((row.text, row.size) for row in result) == Counter(
        (text, len(split_words(text))) for text in texts
    )
    assert all(
        0 <= row.taken <= 3 * row.size and row.shard == "shard" for row in result
    )
    assert keeps_clashing_columns(mixed_df)


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "", "a")]])
def test_mix_is_empty_when_input_has_no_words(spark, rows):
    mixed_df = mix_sources(
        create_local_table(spark, rows, "doc_id bigint, text string, source string"),
        (1, 2, 3),
    )
    assert [(row.size, row.target, row.taken) for row in mixed_df.collect()] == [
        (0, 0, 0)
    ] * len(rows)
    assert materialise_mix(mixed_df).isEmpty()
