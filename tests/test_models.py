"""Tests for decision trees and random forests: training protocols, held-out metrics and explainability."""

from __future__ import annotations

import random

import numpy as np
import pytest

from airside.operators import sampling, trees
from airside.plans import features, models
from airside.plans.flights import flights_with_weather
from airside.sources.tables import create_local_table
from tests import brute_force, odd_rows
from tests.compare import assert_same_rows
from tests.tables import read_csv_folder, write_tables


@pytest.fixture(scope="module")
def stormy_dir(spark, tmp_path_factory) -> str:
    """A month of data where high wind causes cancellations and delays, and carrier CC often cancels for other reasons."""
    rng = random.Random(1)
    hours = [(f"2019-01-{day:02d}", hour) for day in range(1, 32) for hour in range(24)]
    wind_speeds = [round(rng.uniform(0, 60), 1) for _ in hours]
    noise_readings = {
        name: [round(rng.random(), 1) for _ in hours]
        for name in ("temperature_2m", "precipitation", "rain", "snowfall")
    }
    flights = []
    for (day, hour), wind_speed in rng.choices(list(zip(hours, wind_speeds)), k=3000):
        carrier = rng.choice(["AA", "BB", "CC", None])
        is_disrupted = wind_speed > 45 and rng.random() < 0.9
        code = (
            "B"
            if is_disrupted and rng.random() < 0.6
            else "A" if rng.random() < (0.2 if carrier == "CC" else 0.01) else None
        )
        outcome = {
            "cancelled": float(bool(code)),
            "cancellation_code": code,
            "weather_delay": 40.0 * (is_disrupted and not code),
        }
        flights.append(
            odd_rows.make_later_flight(
                fl_date=day, crs_dep_time=100 * hour, airline_code=carrier, **outcome
            )
        )
    response = odd_rows.make_response(
        [f"{day}T{hour:02d}:00" for day, hour in hours],
        lists=noise_readings | {"wind_speed_10m": wind_speeds},
    )
    return write_tables(
        tmp_path_factory.mktemp("stormy"),
        flights_recent=flights,
        weather_responses=[response | {"response_id": 1}],
        origin_coordinates=odd_rows.TABLES["origin_coordinates"],
    )


@pytest.fixture(scope="module")
def stored(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("models"))


@pytest.fixture(scope="module")
def run(spark, stormy_dir, stored):
    """A memoized function that runs the named training job and returns its predictions."""
    cache = {}

    def get_predictions(name: str):
        if name not in cache:
            cache[name] = getattr(models, name)(spark, stormy_dir, f"{stored}/{name}")
        return cache[name]

    return get_predictions


@pytest.fixture(scope="module")
def explained(spark, stormy_dir, stored, run):
    """A mapping from each explained tree's name to its predictions and its rules keyed by node ID."""
    predictions = {
        name: run(name).toPandas()
        for name in ("cancellation_tree", "weather_cause_tree")
    }
    rules = models.tree_rules(spark, stormy_dir, stored).collect()
    return {
        name: (pdf, {rule.node: rule for rule in rules if rule.model == name})
        for name, pdf in predictions.items()
    }


def predict_from_rules(rules: dict, pdf, node: int = 1) -> np.ndarray:
    rule = rules[node]
    if rule.feature is None:
        return np.full(len(pdf), rule.probability)
    return np.where(
        pdf[rule.feature] <= rule.threshold,
        predict_from_rules(rules, pdf, 2 * node),
        predict_from_rules(rules, pdf, 2 * node + 1),
    )


@pytest.mark.parametrize(
    "name, label, test_share, balanced_roles, most_leaves",
    [
        ("cancellation_tree", "is_cancelled", 0.3, ["train", "test"], 16),
        ("weather_cause_tree", "weather_cancelled", 0.3, ["train"], 16),
        ("weather_cancellation_tree", "weather_cancelled", 0.2, ["train"], 32),
        ("weather_delay_tree", "weather_delayed", 0.3, [], 1024),
        ("weather_delay_forest", "weather_delayed", 0.2, [], None),
        ("weather_cancellation_forest", "weather_cancelled", 0.2, [], None),
    ],
)
def test_training_job(
    spark, stormy_dir, stored, run, name, label, test_share, balanced_roles, most_leaves
):
    features_df = features.model_frame(spark, stormy_dir)
    population_df = (
        features_df.where("is_cancelled = 1")
        if name == "weather_cause_tree"
        else features_df
    )
    passthrough_df = run(name).drop("role", "probability", "predicted")
    assert_same_rows(
        passthrough_df,
        population_df.withColumnRenamed(label, "actual").select(
            *passthrough_df.columns
        ),
    )

    pdf = run(name).toPandas()
    train = pdf[pdf.role == "train"]
    test = pdf[pdf.role == "test"]
    n_split_rows = len(train) + len(test) if "test" in balanced_roles else len(pdf)
    assert abs(len(test) - test_share * n_split_rows) <= 1
    assert all(pdf[pdf.role == role].actual.mean() == 0.5 for role in balanced_roles)
    assert (pdf.role == "unused").any() == bool(balanced_roles)
    assert (pdf.predicted == (pdf.probability > 0.5)).all() and pdf.probability.between(
        0, 1
    ).all()
    if most_leaves:
        positive_rates = train.groupby("probability").actual.mean()
        assert (
            np.allclose(positive_rates, positive_rates.index)
            and pdf.probability.nunique() <= most_leaves
        )

    auc = brute_force.roc_auc(test.to_dict("records"))
    assert auc > 0.8
    assert float(
        read_csv_folder(f"{stored}/{name}/report/roc_auc")[0]["auc"]
    ) == pytest.approx(auc)
    accuracy = float(read_csv_folder(f"{stored}/{name}/report/classes")[0]["accuracy"])
    assert accuracy == pytest.approx((test.actual == test.predicted).mean())
    assert sum(
        int(cell["n_flights"])
        for cell in read_csv_folder(f"{stored}/{name}/report/confusion")
    ) == len(test)


def test_forest_is_independent_of_input_partitioning(spark, settings):
    rng = random.Random(9)
    rows = [
        (x, rng.random(), int(rng.random() < x / 4))
        for x in (rng.random() for _ in range(25_000))
    ]
    train_df = sampling.with_sampling_hash(
        create_local_table(spark, rows, "x double, y double, actual int"), 1
    )
    trainer = trees.TreeTrainer(("x", "y"), max_depth=3, trees=5)
    coalesced_model = trainer.fit(train_df.coalesce(1), 1)
    repartitioned_model = trainer.fit(train_df.repartition(13), 1)
    assert sorted(trees.score(train_df, coalesced_model).collect()) == sorted(
        trees.score(train_df, repartitioned_model).collect()
    )


@pytest.mark.parametrize(
    "experiment", [models.WEATHER_CANCELLATION_FOREST, models.WEATHER_DELAY_FOREST]
)
def test_small_forest_skips_node_id_cache_without_changing_scores(
    spark, monkeypatch, experiment
):
    rng = random.Random(5)
    rows = [
        (x, rng.random(), int(rng.random() < x / 4))
        for x in (rng.random() for _ in range(2000))
    ]
    train_df = sampling.with_sampling_hash(
        create_local_table(spark, rows, "x double, y double, actual int"), 1
    )
    trainer = experiment.tuned(features=("x", "y")).learner
    uncached_model = trainer.fit(train_df, 1)
    assert not uncached_model.stages[-1].getCacheNodeIds()
    monkeypatch.setattr(trees, "_LEAVES_OF_A_SMALL_FOREST", 100)
    cached_model = trainer.fit(train_df, 1)
    assert cached_model.stages[-1].getCacheNodeIds()
    assert sorted(trees.score(train_df, uncached_model).collect()) == sorted(
        trees.score(train_df, cached_model).collect()
    )


def test_saved_model_scores_match_training_job(
    spark, stormy_dir, stored, run, output, monkeypatch
):
    expected_df = (
        run("cancellation_tree")
        .drop("role")
        .withColumnRenamed("probability", "probability_cancelled")
    )
    assert_same_rows(
        models.cancellation_batch_scoring(spark, stormy_dir).select(
            *expected_df.columns
        ),
        expected_df,
    )
    monkeypatch.setattr(
        trees.TreeTrainer, "fit", lambda *_: pytest.fail("a model was fitted")
    )
    scored_df = models.cancellation_batch_scoring(
        spark, stormy_dir, output, f"{stored}/cancellation_tree/model"
    )
    assert_same_rows(scored_df.select(*expected_df.columns), expected_df)
    output_rows = read_csv_folder(output)
    assert len(output_rows) == 3000
    assert all(
        float(row["probability_not_cancelled"])
        == 1 - float(row["probability_cancelled"])
        for row in output_rows
    )


def test_cause_tree_writes_predictions_from_reloaded_model(stored, run):
    expected = sorted(row.probability for row in run("weather_cause_tree").collect())
    output_rows = read_csv_folder(f"{stored}/weather_cause_tree/predictions")
    assert sorted(float(row["probability_weather"]) for row in output_rows) == expected


def test_saved_cause_tree_scores_unseen_flights(
    spark, stormy_dir, odd_dir, stored, run, output, monkeypatch
):
    expected_df = (
        run("weather_cause_tree")
        .drop("role")
        .withColumnRenamed("probability", "probability_weather")
    )
    assert_same_rows(
        models.weather_cause_batch_scoring(spark, stormy_dir).select(
            *expected_df.columns
        ),
        expected_df,
    )
    monkeypatch.setattr(
        trees.TreeTrainer, "fit", lambda *_: pytest.fail("a model was fitted")
    )
    predictions = models.weather_cause_batch_scoring(
        spark, odd_dir, output, f"{stored}/weather_cause_tree/model"
    ).collect()
    assert len(predictions) == len(read_csv_folder(output)) == 3
    assert all(
        row.probability_weather + row.probability_not_weather == 1 and row.actual == 1
        for row in predictions
    )


def test_any_saved_model_can_score(spark, stormy_dir, stored, run, output):
    name = "weather_delay_forest"
    expected_df = (
        run(name)
        .drop("role")
        .withColumnRenamed("probability", "probability_weather_delayed")
    )
    scored_df = models.saved_model_scoring(
        spark, stormy_dir, name, f"{stored}/{name}/model", output
    )
    assert_same_rows(scored_df.select(*expected_df.columns), expected_df)


def test_max_depth_partitions_and_max_rows_are_configurable(spark):
    rng = random.Random(3)
    rows = [(rng.random(), rng.randrange(2)) for _ in range(2000)]
    train_df = sampling.with_sampling_hash(
        create_local_table(spark, rows, "x double, actual int"), 1
    )
    trainer = models.WEATHER_DELAY_FOREST.tuned(
        features=("x",), trees=2, max_depth=9, partitions=3
    ).learner
    assert [tree.depth for tree in trainer.fit(train_df, 1).stages[-1].trees] == [9, 9]
    full_tree, sampled_tree = (
        trees.TreeTrainer(("x",), 30, max_bins=2000, max_rows=n)
        .fit(train_df, 1)
        .stages[-1]
        for n in (None, 50)
    )
    assert (
        sampled_tree.numNodes < 100 < full_tree.numNodes and full_tree.getCacheNodeIds()
    )


def test_backtest_trains_on_prior_years_only(spark, tables):
    # Cancellations: none in 2019, windy flights in 2020 and 2021, and calm-weather flights in 2022.
    calm_time, windy_time, flights = 100, 200, []
    for year, cancelled_dep_time in (
        (2019, None),
        (2020, windy_time),
        (2021, windy_time),
        (2022, calm_time),
        (2023, None),
    ):
        for dep_time in [calm_time] * 60 + [windy_time] * (
            20 if cancelled_dep_time else 0
        ):
            outcome = {
                "crs_dep_time": dep_time,
                "cancelled": float(dep_time == cancelled_dep_time),
            }
            flights.append(
                odd_rows.make_later_flight(fl_date=f"{year}-01-01", **outcome)
            )
    responses = [
        odd_rows.make_response([f"{year}-01-01T01:00", f"{year}-01-01T02:00"])
        for year in range(2019, 2024)
    ]
    data_dir = tables(
        flights_recent=flights,
        weather_responses=odd_rows.add_sequence_numbers("response_id", responses),
        origin_coordinates=odd_rows.TABLES["origin_coordinates"],
    )
    assert sorted(
        map(tuple, models.cancellation_yearly_backtest(spark, data_dir).collect())
    ) == [
        (2021, 40, 80, 20, 20, 0, 0, 60, 1.0, 1.0, 1.0, 1.0),
        (2022, 80, 80, 60, 0, 20, 60, 0, 0.0, 0.0, 0.0, 0.0),
        (2023, 200, 60, 0, 0, 60, 0, 0, 0.0, 0.0, 0.0, None),
    ]


@pytest.fixture(scope="module")
def large_join(spark, large_dir, tmp_path_factory) -> str:
    joined_dir = str(tmp_path_factory.mktemp("joined"))
    flights_with_weather(spark, large_dir, joined_dir)
    return joined_dir


@pytest.mark.parametrize(
    "name, least_auc",
    [
        ("cancellation_tree", 0.68),
        ("weather_cause_tree", 0.8),
        ("weather_cancellation_tree", 0.78),
        ("weather_delay_tree", 0.6),
        ("weather_delay_forest", 0.72),
        ("weather_cancellation_forest", 0.75),
    ],
)
def test_held_out_auc_on_sample_tables(
    spark, large_dir, large_join, output, name, least_auc
):
    getattr(models, name)(spark, large_dir, output, large_join)
    assert float(read_csv_folder(f"{output}/report/roc_auc")[0]["auc"]) >= least_auc


def test_backtest_auc_on_sample_tables(spark, large_dir, large_join):
    metrics_df = models.cancellation_yearly_backtest(spark, large_dir, large_join)
    assert (
        min(
            row.auc
            for row in metrics_df.where(
                "n_train >= 1000 AND n_cancelled >= 200"
            ).collect()
        )
        > 0.66
    )


def test_tree_rules_reproduce_predicted_probabilities(explained):
    for pdf, rules in explained.values():
        assert (predict_from_rules(rules, pdf) == pdf.probability).all()
        assert rules[1].n_rows == (pdf.role == "train").sum()
        for node, rule in rules.items():
            assert rule.n_rows >= 5 and rule.depth == node.bit_length() - 1 <= 4
            assert (
                rule.feature is None
                or rule.n_rows == rules[2 * node].n_rows + rules[2 * node + 1].n_rows
            )


def test_retraining_produces_identical_rules(spark, stormy_dir, stored, explained):
    assert_same_rows(
        models.tree_rules(spark, stormy_dir),
        models.tree_rules(spark, stormy_dir, stored),
    )


def test_feature_importance_equals_normalized_gini_decrease(
    spark, stormy_dir, stored, explained
):
    importances = models.tree_feature_importance(spark, stormy_dir, stored).collect()
    assert len(importances) == 22
    for row in importances:
        rules = explained[row.model][1]
        gini = {
            node: rule.n_rows * 2 * rule.probability * (1 - rule.probability)
            for node, rule in rules.items()
        }
        decreases = [
            (rule.feature, gini[k] - gini[2 * k] - gini[2 * k + 1])
            for k, rule in rules.items()
            if rule.feature
        ]
        feature_decrease = sum(
            decrease for feature, decrease in decreases if feature == row.feature
        )
        assert row.importance == pytest.approx(
            feature_decrease / sum(decrease for _, decrease in decreases)
        )
        assert (row.position == 1) == (row.feature == "wind_speed_10m")


def test_partial_dependence_equals_rescoring_every_training_row(
    spark, stormy_dir, stored, explained
):
    curves = (
        models.tree_partial_dependence(spark, stormy_dir, stored)
        .toPandas()
        .sort_values("grid_no")
    )
    assert curves.groupby("model").feature.nunique().to_dict() == {
        "cancellation_tree": 6,
        "weather_cause_tree": 7,
    }
    for (name, feature), curve in curves.groupby(["model", "feature"]):
        pdf, rules = explained[name]
        bounds = np.percentile(pdf[feature], [5, 95], method="inverted_cdf")
        grid = (
            np.unique(pdf[feature])
            if pdf[feature].nunique() < 100
            else np.linspace(*bounds, 100)
        )
        train = pdf[pdf.role == "train"]
        assert np.allclose(curve.grid_value, grid) and list(curve.grid_no) == list(
            range(1, len(grid) + 1)
        )
        assert np.allclose(
            curve.mean_probability,
            [
                predict_from_rules(rules, train.assign(**{feature: v})).mean()
                for v in grid
            ],
        )


def test_class_balancing_improves_recall(spark, stormy_dir):
    unbalanced, balanced = sorted(
        models.cancellation_balance_comparison(spark, stormy_dir).collect()
    )
    n_cancelled = (
        features.model_frame(spark, stormy_dir).where("is_cancelled = 1").count()
    )
    assert (unbalanced.n_rows, balanced.n_rows) == (
        3000,
        2 * n_cancelled,
    ) and balanced.recall > unbalanced.recall
    for row in (unbalanced, balanced):
        n_test = row.tp + row.fp + row.fn + row.tn
        assert (
            abs(n_test - 0.3 * row.n_rows) <= 1
            and row.accuracy == (row.tp + row.tn) / n_test
        )
        assert row.f1 == pytest.approx(2 / (1 / row.precision + 1 / row.recall))


def test_feature_screening_identifies_wind_speed_and_unreliable_carrier(
    spark, stormy_dir
):
    ranked = sorted(
        models.cancellation_feature_screening(spark, stormy_dir).collect(),
        key=lambda row: row.position,
    )
    assert ranked[0].feature == "wind_speed_10m" and sum(
        row.importance for row in ranked
    ) == pytest.approx(1)
    assert [row.feature for row in ranked if row.feature not in features.FEATURES] == [
        "Carrier_CC",
        "Carrier_BB",
    ]


@pytest.fixture(scope="module")
def uneventful_dir(spark, tmp_path_factory) -> str:
    shared_tables = {
        name: odd_rows.TABLES[name]
        for name in ("origin_coordinates", "weather_responses")
    }
    flights = [odd_rows.make_later_flight(distance=float(n)) for n in range(10)]
    return write_tables(
        tmp_path_factory.mktemp("uneventful"), flights_recent=flights, **shared_tables
    )


@pytest.mark.parametrize(
    "name",
    [
        "cancellation_tree",
        "weather_cause_tree",
        "weather_delay_forest",
        "cancellation_balance_comparison",
        "cancellation_batch_scoring",
        "cancellation_yearly_backtest",
        "weather_cause_batch_scoring",
        "tree_partial_dependence",
    ],
)
def test_returns_no_rows_when_a_class_is_absent(spark, uneventful_dir, name):
    assert getattr(models, name)(spark, uneventful_dir).collect() == []


def test_unbalanced_training_yields_single_leaf_when_a_class_is_absent(
    spark, uneventful_dir
):
    assert [
        row.probability
        for row in models.weather_delay_tree(spark, uneventful_dir).collect()
    ] == [0.0] * 10
    assert [
        row.importance
        for row in models.cancellation_feature_screening(
            spark, uneventful_dir
        ).collect()
    ] == [0.0] * 12
