"""Cancellation and delay models: training, evaluating, explaining and scoring.

A training job writes ``model``, ``scores`` (every row with its split and prediction, as Parquet) and the CSV
folders under ``report`` to its output. Every job can start from ``joined``, a stored output of the weather
join, instead of the input tables. ``partitions`` is the number of training tasks; see ``TreeTrainer``.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, count_if, explode, lit

from airside.operators import explain, metrics, sampling, trees
from airside.operators.encoding import indicator_levels, with_indicators
from airside.operators.rows import union_by_name
from airside.operators.sampling import (
    balance_then_hold_out,
    hold_out,
    hold_out_then_balance,
    with_sampling_hash,
)
from airside.operators.trees import TreeTrainer
from airside.plans.features import (
    CARRIER_PREFIX,
    FEATURES,
    FLIGHT_KEY,
    SEED,
    model_frame,
)
from airside.session import run_concurrently
from airside.sources.scratch import materialize, scratch_path
from airside.sources.sinks import write, write_parquet

__all__ = [
    "cancellation_tree",
    "weather_cause_tree",
    "weather_cancellation_tree",
    "weather_delay_tree",
    "weather_delay_forest",
    "weather_cancellation_forest",
    "cancellation_yearly_backtest",
    "cancellation_balance_comparison",
    "cancellation_feature_screening",
    "cancellation_batch_scoring",
    "weather_cause_batch_scoring",
    "saved_model_scoring",
    "tree_rules",
    "tree_feature_importance",
    "tree_partial_dependence",
]

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Experiment:
    """Model configuration: label, flight population, split strategy and trainer."""

    name: str
    label: str
    quotas: sampling.QuotaFunction
    learner: TreeTrainer
    only_cancelled: bool = False

    @property
    def outcome(self) -> str:
        """The positive class name in output columns. For cancelled-only experiments, this is the cancellation cause."""
        return (
            self.label.removesuffix("_cancelled")
            if self.only_cancelled
            else self.label.removeprefix("is_")
        )

    def tuned(self, **overrides) -> Experiment:
        return replace(self, learner=replace(self.learner, **overrides))


def _features_without(*excluded: str) -> tuple[str, ...]:
    return tuple(name for name in FEATURES if name not in excluded)


_SHALLOW_TREE = TreeTrainer(_features_without("snowfall"), max_depth=4, min_leaf_rows=5)
_DEEP_TREE = TreeTrainer(_features_without("snowfall"), max_depth=10)
_DELAY_FEATURES = _features_without("crsarrtime", "crselapsedtime", "rain", "snowfall")
# Of the depths 6, 10 and 15, this one has the best held-out ROC AUC on the sample tables.
FOREST_DEPTH = 6
_MAX_TREE_DEPTH = 30

CANCELLATION_TREE = Experiment(
    "cancellation_tree", "is_cancelled", balance_then_hold_out(30), _SHALLOW_TREE
)
WEATHER_CAUSE_TREE = Experiment(
    "weather_cause_tree",
    "weather_cancelled",
    hold_out_then_balance(30),
    _SHALLOW_TREE,
    only_cancelled=True,
)
WEATHER_CANCELLATION_TREE = Experiment(
    "weather_cancellation_tree",
    "weather_cancelled",
    hold_out_then_balance(20),
    TreeTrainer(_features_without("crselapsedtime"), max_depth=5),
)
WEATHER_DELAY_TREE = Experiment(
    "weather_delay_tree",
    "weather_delayed",
    hold_out(30),
    TreeTrainer(_DELAY_FEATURES, max_depth=10),
)
WEATHER_DELAY_FOREST = Experiment(
    "weather_delay_forest",
    "weather_delayed",
    hold_out(20),
    TreeTrainer(_DELAY_FEATURES, FOREST_DEPTH, trees=50),
)
WEATHER_CANCELLATION_FOREST = Experiment(
    "weather_cancellation_forest",
    "weather_cancelled",
    hold_out(20),
    TreeTrainer(
        _features_without("precipitation", "rain", "snowfall"), FOREST_DEPTH, trees=100
    ),
)
_SAVED_EXPERIMENTS = {
    experiment.name: experiment
    for experiment in (
        CANCELLATION_TREE,
        WEATHER_CAUSE_TREE,
        WEATHER_CANCELLATION_TREE,
        WEATHER_DELAY_TREE,
        WEATHER_DELAY_FOREST,
        WEATHER_CANCELLATION_FOREST,
    )
}
_BALANCE_VARIANTS = (
    Experiment("plain", "is_cancelled", hold_out(30), _DEEP_TREE),
    Experiment("undersampled", "is_cancelled", balance_then_hold_out(30), _DEEP_TREE),
)

_CHARTED_FEATURES = (
    "temperature_2m",
    "wind_speed_10m",
    "month",
    "year",
    "precipitation",
    "distance",
)
_EXPLAINED_FEATURES = {
    CANCELLATION_TREE: _CHARTED_FEATURES,
    WEATHER_CAUSE_TREE: (*_CHARTED_FEATURES, "crselapsedtime"),
}


def cancellation_tree(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    joined: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Train a shallow tree on balanced classes that predicts cancellations from schedule and weather."""
    experiment = CANCELLATION_TREE.tuned(partitions=partitions)
    return run_experiment(model_frame(spark, data_dir, joined), experiment, output)


def weather_cause_tree(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    joined: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Train a shallow tree that distinguishes weather cancellations from other cancellations.

    The saved model is reloaded, and its ``predictions`` are written as CSV.
    """
    experiment = WEATHER_CAUSE_TREE.tuned(partitions=partitions)
    output = output or scratch_path(spark, experiment.name)
    scores = run_experiment(model_frame(spark, data_dir, joined), experiment, output)
    reloaded_model = _TreeArtifacts(spark, experiment, output).model()
    predictions = _predict(
        scores.drop("role", "probability", "predicted"), reloaded_model, experiment
    )
    write(predictions, f"{output}/predictions", "csv")
    return scores


def weather_cancellation_tree(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    joined: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Train a tree on undersampled rows that predicts weather cancellations among all flights."""
    experiment = WEATHER_CANCELLATION_TREE.tuned(partitions=partitions)
    return run_experiment(model_frame(spark, data_dir, joined), experiment, output)


def weather_delay_tree(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    joined: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Train a deep tree, without class balancing, that predicts weather delays over 15 minutes."""
    experiment = WEATHER_DELAY_TREE.tuned(partitions=partitions)
    return run_experiment(model_frame(spark, data_dir, joined), experiment, output)


def weather_delay_forest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    joined: str | None = None,
    partitions: int | None = None,
    max_depth: int = FOREST_DEPTH,
) -> DataFrame:
    """Train a class-weighted random forest that predicts weather delays over 15 minutes."""
    experiment = WEATHER_DELAY_FOREST.tuned(partitions=partitions, max_depth=max_depth)
    return run_experiment(model_frame(spark, data_dir, joined), experiment, output)


def weather_cancellation_forest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    joined: str | None = None,
    partitions: int | None = None,
    max_depth: int = FOREST_DEPTH,
) -> DataFrame:
    """Train a class-weighted random forest that predicts weather cancellations among all flights."""
    experiment = WEATHER_CANCELLATION_FOREST.tuned(
        partitions=partitions, max_depth=max_depth
    )
    return run_experiment(model_frame(spark, data_dir, joined), experiment, output)


def cancellation_yearly_backtest(
    spark: SparkSession, data_dir: str, joined: str | None = None
) -> DataFrame:
    """Backtest the cancellation tree on each full year, training on a class-balanced sample of all earlier years.

    A year is evaluated only if earlier years contain both cancelled and non-cancelled flights. Training rows for all
    folds are sampled in the same passes, and their trees are fitted concurrently.
    """
    trainer = CANCELLATION_TREE.learner
    hashed_df = with_sampling_hash(model_frame(spark, data_dir, joined), SEED)
    labelled_df = hashed_df.select(
        *trainer.features, col(CANCELLATION_TREE.label).alias("actual"), "draw"
    )
    years_by_class = [
        row[1]
        for row in labelled_df.groupBy("actual").agg(collect_set("year")).collect()
    ]
    min_train_end_year = (
        max(map(min, years_by_class)) if len(years_by_class) == 2 else math.inf
    )
    test_years = sorted(
        {
            year
            for years in years_by_class
            for year in years
            if year > min_train_end_year
        }
    )

    folds = labelled_df.withColumn(
        "tested", explode(lit(test_years).cast("array<int>"))
    ).filter("year < tested")
    balanced_df = sampling.assign_stratified_splits(
        folds, "actual", sampling.balanced, by=["tested"]
    )
    train_df = materialize(
        balanced_df.filter(col("role") != sampling.UNUSED_ROLE), "training-rows"
    )

    def backtest_year(year: int) -> DataFrame:
        model = trainer.fit(train_df.filter(col("tested") == year), SEED)
        return trees.score(labelled_df.filter(col("year") == year), model)

    scored_df = union_by_name(
        [
            trees.score(labelled_df, None),
            *run_concurrently(
                spark, *[partial(backtest_year, year) for year in test_years]
            ),
        ]
    )
    scores = materialize(
        scored_df.select("year", "actual", "probability", "predicted"), "scores"
    )
    train_counts = train_df.groupBy(col("tested").alias("year")).agg(
        count("*").alias("n_train")
    )
    counts = metrics.confusion_counts(scores, by=["year"]).withColumns(
        metrics.class_metrics(1)
    )
    yearly_metrics = train_counts.join(counts, "year").join(
        metrics.roc_auc(scores, "probability", by=["year"]), "year"
    )
    total_exprs = [
        "n_train",
        "n_positive + n_negative AS n_test",
        "n_positive AS n_cancelled",
    ]
    return yearly_metrics.selectExpr(
        "year", *total_exprs, *counts.drop("year").columns, "auc"
    )


def cancellation_balance_comparison(
    spark: SparkSession, data_dir: str, joined: str | None = None
) -> DataFrame:
    """Compare deep cancellation trees trained with and without class balancing, on their held-out rows."""
    df = with_sampling_hash(model_frame(spark, data_dir, joined), SEED)
    if df.select("is_cancelled").distinct().count() < 2:
        df = df.filter(lit(False))

    def evaluate(variant: Experiment) -> DataFrame:
        split_df, model = _train(df, variant)
        n_rows = split_df.agg(count_if(col("role") != sampling.UNUSED_ROLE)).scalar()
        counts = metrics.confusion_counts(
            trees.score(split_df.filter(col("role") == "test"), model)
        )
        summary = counts.select(
            lit(variant.name).alias("variant"), n_rows.alias("n_rows"), *counts.columns
        )
        return summary.withColumns(
            {"accuracy": metrics.accuracy(), **metrics.class_metrics(1)}
        ).filter(lit(bool(model)))

    return union_by_name(
        run_concurrently(
            spark, *[partial(evaluate, variant) for variant in _BALANCE_VARIANTS]
        )
    )


def cancellation_feature_screening(
    spark: SparkSession,
    data_dir: str,
    min_leaf_rows: int = 1,
    joined: str | None = None,
    partitions: int | None = None,
    max_training_rows: int = 5_000_000,
) -> DataFrame:
    """Rank schedule, weather and carrier features by their importance in a fully grown cancellation tree.

    The tree grows with the training set and must fit in one machine's memory. It is trained on 70% of the flights,
    randomly downsampled to ``max_training_rows`` if there are more. Raise ``min_leaf_rows`` along with that limit.
    """
    features = (*FEATURES, "indicators")
    trainer = TreeTrainer(
        features,
        _MAX_TREE_DEPTH,
        min_leaf_rows,
        partitions=partitions,
        max_rows=max_training_rows,
    )
    experiment = Experiment("screening", "is_cancelled", hold_out(30), trainer)
    df = with_sampling_hash(model_frame(spark, data_dir, joined), SEED)
    levels = indicator_levels(df, "uniquecarrier")
    encoded_df = with_indicators(df, "uniquecarrier", levels)
    _, model = _train(
        encoded_df.withColumn("indicators", array_to_vector(col("indicators"))),
        experiment,
    )
    indicator_names = [
        CARRIER_PREFIX + row.uniquecarrier
        for row in sorted(levels.collect(), key=lambda row: row.level)
    ]
    return explain.importances(spark, model, [*FEATURES, *indicator_names])


def cancellation_batch_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
    joined: str | None = None,
) -> DataFrame:
    """Score flights with a saved cancellation model, and write predictions with their labels and features.

    ``model`` is the folder that ``cancellation_tree`` saved. If omitted, that tree is trained and saved first.
    """
    return _score_with_saved_model(
        model_frame(spark, data_dir, joined), CANCELLATION_TREE, model, output
    )


def weather_cause_batch_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
    joined: str | None = None,
) -> DataFrame:
    """Score cancelled flights with a saved weather-cause tree, and write the probability that weather was the cause.

    ``model`` is the folder that ``weather_cause_tree`` saved, trained on these flights or any others. If omitted, that
    tree is trained and saved first.
    """
    return _score_with_saved_model(
        model_frame(spark, data_dir, joined), WEATHER_CAUSE_TREE, model, output
    )


def saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    trained_by: str,
    model: str,
    output: str,
    joined: str | None = None,
) -> DataFrame:
    """Score flights with a ``model`` saved by any of the six training jobs; ``trained_by`` names that job."""
    if trained_by not in _SAVED_EXPERIMENTS:
        raise ValueError(f"trained_by must be one of {', '.join(_SAVED_EXPERIMENTS)}")
    return _score_with_saved_model(
        model_frame(spark, data_dir, joined),
        _SAVED_EXPERIMENTS[trained_by],
        model,
        output,
    )


def tree_rules(
    spark: SparkSession,
    data_dir: str,
    models: str | None = None,
    joined: str | None = None,
) -> DataFrame:
    """List the decision rules of the two cancellation trees, node by node.

    ``models`` holds the outputs of ``cancellation_tree`` and ``weather_cause_tree`` in folders of those
    names. If omitted, both are trained first.
    """
    return _explain_models(
        spark,
        data_dir,
        joined,
        models,
        lambda tree: explain.tree_to_dataframe(spark, tree.nodes()),
    )


def tree_feature_importance(
    spark: SparkSession,
    data_dir: str,
    models: str | None = None,
    joined: str | None = None,
) -> DataFrame:
    """Rank the features of the two cancellation trees by importance. See ``tree_rules`` for ``models``."""

    def get_importances(tree: _TreeArtifacts) -> DataFrame:
        return explain.importances(
            spark, tree.model(), tree.experiment.learner.features
        )

    return _explain_models(spark, data_dir, joined, models, get_importances)


def tree_partial_dependence(
    spark: SparkSession,
    data_dir: str,
    models: str | None = None,
    joined: str | None = None,
) -> DataFrame:
    """Compute the partial dependence of the two cancellation trees on each charted feature.

    See ``tree_rules`` for ``models``.
    """

    def compute_partial_dependence(tree: _TreeArtifacts) -> DataFrame:
        grids = explain.build_value_grids(
            tree.scores, _EXPLAINED_FEATURES[tree.experiment]
        )
        return explain.partial_dependence(
            tree.nodes(), tree.scores.filter(col("role") == "train"), grids
        )

    return _explain_models(spark, data_dir, joined, models, compute_partial_dependence)


def run_experiment(
    df: DataFrame, experiment: Experiment, output: str | None = None
) -> DataFrame:
    """Split a model frame, train and save the model, score every row, and write test set evaluation reports."""
    spark = df.sparkSession
    output = output or scratch_path(spark, experiment.name)
    scores, model = _train_and_store(
        with_sampling_hash(_filter_population(df, experiment), SEED), experiment, output
    )
    test_df = scores.filter(col("role") == "test")
    counts = metrics.confusion_counts(test_df)

    def write_report(name: str, report_df: DataFrame) -> None:
        write(report_df, f"{output}/report/{name}", "csv")

    run_concurrently(
        spark,
        lambda: write_report("classes", metrics.classification_report(counts)),
        lambda: write_report("confusion", metrics.confusion_matrix(counts)),
        lambda: write_report(
            "roc_auc", metrics.roc_auc(test_df, "probability", by=["role"])
        ),
        lambda: write_report(
            "importances",
            explain.importances(spark, model, experiment.learner.features).coalesce(1),
        ),
    )
    return scores


class _TreeArtifacts:
    """The artifacts saved by a training job. Empty scores mean that the run trained no tree."""

    def __init__(self, spark: SparkSession, experiment: Experiment, output: str):
        self.experiment = experiment
        self.scores = spark.read.parquet(f"{output}/scores")
        self._saved_model = None if self.scores.isEmpty() else f"{output}/model"

    def model(self) -> PipelineModel | None:
        return PipelineModel.load(self._saved_model) if self._saved_model else None

    def nodes(self) -> explain.Tree:
        if not self._saved_model:
            return {}
        return explain.read_tree_nodes(
            self.scores.sparkSession,
            self._saved_model,
            self.experiment.learner.features,
        )


def _filter_population(df: DataFrame, experiment: Experiment) -> DataFrame:
    return df.filter(col("is_cancelled") == 1) if experiment.only_cancelled else df


def _train(
    hashed_df: DataFrame, experiment: Experiment
) -> tuple[DataFrame, PipelineModel | None]:
    labelled_df = _filter_population(hashed_df, experiment).select(
        *FLIGHT_KEY,
        *experiment.learner.features,
        col(experiment.label).alias("actual"),
        "draw",
    )
    split_df = sampling.assign_stratified_splits(
        labelled_df, "actual", experiment.quotas, expected_classes=2
    )
    model = experiment.learner.fit(split_df.filter(col("role") == "train"), SEED)
    if model is None:
        log.warning("Too few rows to train %s", experiment.name)
    return split_df.drop("draw"), model


def _train_and_store(
    hashed_df: DataFrame, experiment: Experiment, output: str
) -> tuple[DataFrame, PipelineModel | None]:
    split_df, model = _train(hashed_df, experiment)
    scored_df = trees.score(split_df, model)
    scores, _ = run_concurrently(
        hashed_df.sparkSession,
        lambda: write_parquet(scored_df, f"{output}/scores"),
        lambda: _save_model(model, f"{output}/model"),
    )
    return scores, model


def _save_model(model: PipelineModel | None, path: str) -> None:
    if model:
        model.write().overwrite().save(path)


def _score_with_saved_model(
    df: DataFrame, experiment: Experiment, model: str | None, output: str | None
) -> DataFrame:
    spark = df.sparkSession
    df = _filter_population(df, experiment)
    if model:
        df = materialize(df, "model-frame")
        loaded_model = PipelineModel.load(model)
    else:
        df = with_sampling_hash(df, SEED)
        model_path = scratch_path(spark, experiment.name)
        _, fitted_model = _train(df, experiment)
        _save_model(fitted_model, model_path)
        loaded_model = PipelineModel.load(model_path) if fitted_model else None
    labelled_df = df.select(
        *FLIGHT_KEY, *experiment.learner.features, col(experiment.label).alias("actual")
    )
    predictions = _predict(labelled_df, loaded_model, experiment)
    write(predictions, output or scratch_path(spark, "predictions"), "csv")
    return predictions


def _predict(
    df: DataFrame, model: PipelineModel | None, experiment: Experiment
) -> DataFrame:
    probability = col("probability")
    outcome = experiment.outcome
    probability_cols = [
        (1 - probability).alias(f"probability_not_{outcome}"),
        probability.alias(f"probability_{outcome}"),
    ]
    return trees.score(df, model).select(*df.columns, "predicted", *probability_cols)


def _explain_models(
    spark: SparkSession,
    data_dir: str,
    joined: str | None,
    models: str | None,
    describe: Callable[[_TreeArtifacts], DataFrame],
) -> DataFrame:
    hashed_df = (
        None
        if models
        else with_sampling_hash(model_frame(spark, data_dir, joined), SEED)
    )
    root = models or scratch_path(spark, "trees")

    def explain_experiment(experiment: Experiment) -> DataFrame:
        output = f"{root}/{experiment.name}"
        if hashed_df is not None:
            _train_and_store(hashed_df, experiment, output)
        return describe(_TreeArtifacts(spark, experiment, output)).select(
            lit(experiment.name).alias("model"), "*"
        )

    return union_by_name(
        run_concurrently(
            spark,
            *[
                partial(explain_experiment, experiment)
                for experiment in _EXPLAINED_FEATURES
            ],
        )
    )
