"""Topic models per carrier and kind of text, using latent Dirichlet allocation (LDA) on TF-IDF weights.

All models are fitted together. Each pass scans the documents once without shuffling them and aggregates a few
statistics per vocabulary term, so neither a large number of carriers nor carrier skew slows it down. Only the
parameters are collected to the driver: models x vocabulary size x topics, regardless of the document count.
If there are too many parameters to broadcast at once, the models are processed in groups.
"""

from __future__ import annotations

import string
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrow_udf,
    collect_list,
    get,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType, DoubleType

from airside.functions import dirichlet
from airside.operators.rows import union_by_name
from airside.operators.tfidf import (
    MODEL_KEY,
    VOCABULARY_SIZE,
    TfidfVectoriser,
    fit_vocabulary,
    model_kind,
)
from airside.schemas import to_ddl
from airside.sources.scratch import materialize
from airside.sources.sinks import replace_partitions
from airside.sources.tables import create_local_table

# Pickle the inference module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(dirichlet)

N_TOPICS = 5
SEED = 42
PASSES = 10
TERMS_PER_GROUP = 1_000_000

# Sums use fixed-point arithmetic in multiples of this unit. Integer addition is order-independent, so
# the fitted models do not depend on partitioning or task retries.
_FIXED_POINT_UNIT = 2.0**-20

_SAVED_MODEL_SCHEMA = {
    "code": "string",
    "kind": "string",
    "terms": "array<string>",
    "idf": "array<double>",
    "pseudo_counts": "array<array<double>>",
    "titles": "array<string>",
}


@dataclass(frozen=True)
class TopicModel:
    """Topic model for one carrier and kind of text. ``pseudo_counts`` has shape (terms, topics)."""

    code: str
    kind: str
    terms: Sequence[str]
    idf: Sequence[float]
    pseudo_counts: np.ndarray
    titles: Sequence[str] = ()

    def weights(self, topic: int) -> dict[str, float]:
        """Return each term's normalised weight in the topic, in descending order."""
        counts = self.pseudo_counts[:, topic]
        term_weights = zip(self.terms, (counts / counts.sum()).tolist())
        return dict(sorted(term_weights, key=lambda pair: (-pair[1], pair[0])))

    def leading_terms(self, topic: int) -> list[str]:
        return list(self.weights(topic))

    def keywords(self, topic: int) -> str:
        """Return all terms as a comma-separated string, in ascending order of weight."""
        weights = self.weights(topic)
        return ", ".join(sorted(weights, key=lambda term: (weights[term], term)))

    def titled(
        self,
        stem_to_word: Mapping[str, str] | None = None,
        excluded_stems: Collection[str] = (),
    ) -> TopicModel:
        """Return a copy with each topic titled by its top two words, or more if needed to make the title unique.

        ``stem_to_word`` maps stems to readable words, and ``excluded_stems`` are never used in titles. Titles
        contain only letters and spaces.
        """
        titles: list[str] = []
        for topic in range(self.pseudo_counts.shape[1]):
            stems = [
                stem
                for stem in " ".join(self.leading_terms(topic)).split(" ")
                if stem not in excluded_stems
            ]
            display_words = (
                "".join(
                    filter(str.isalpha, (stem_to_word or {}).get(stem, stem))
                ).capitalize()
                for stem in stems
            )
            words = [word for word in dict.fromkeys(display_words) if word]
            candidates = [
                f"{' '.join(words[:n])} and {words[n]}"
                for n in range(1, min(len(words), topic + 2))
            ]
            fallback = f"Topic {string.ascii_uppercase[topic % 26] * (topic // 26 + 1)}"
            titles.append(
                next(
                    title
                    for title in [*candidates, *words, fallback]
                    if title not in titles
                )
            )
        return replace(self, titles=titles)


class TopicModels:
    """A set of fitted models that scores documents with ``code``, ``kind`` and normalised ``content``."""

    def __init__(self, spark: SparkSession, models: Sequence[TopicModel]):
        self.spark = spark
        self.models = sorted(models, key=lambda model: (model.code, model.kind))

    @classmethod
    def fit(
        cls,
        documents_df: DataFrame,
        vocabulary_size: int = VOCABULARY_SIZE,
        n_topics: int = N_TOPICS,
        seed: int = SEED,
        passes: int = PASSES,
    ) -> TopicModels:
        """Fit a vocabulary and a model per code and kind. ``documents_df`` is read twice, plus once per model group."""
        spark = documents_df.sparkSession
        sorted_terms = sort_array(collect_list(struct("term", "idf")))
        vocabularies_df = (
            fit_vocabulary(documents_df, vocabulary_size)
            .groupBy(*MODEL_KEY)
            .agg(sorted_terms["term"].alias("terms"), sorted_terms["idf"].alias("idf"))
        )

        def init_model(
            code: str, kind: str, terms: list[str], idf: list[float]
        ) -> TopicModel:
            initial_counts = np.random.RandomState(seed).gamma(
                100.0, 0.01, (len(terms), n_topics)
            )
            return TopicModel(code, kind, terms, idf, initial_counts)

        fitted_models = []
        for group in cls(
            spark, [init_model(**row) for row in vocabularies_df.toArrow().to_pylist()]
        )._groups:
            tfidf_df = group._vectoriser.with_vector(documents_df)
            vectors_df = materialize(
                tfidf_df.select("vector.slot", "vector.weight"), "vectors"
            )
            for _ in range(passes):
                group = group._refitted(vectors_df)
            fitted_models += [model.titled() for model in group.models]
        return cls(spark, fitted_models)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TopicModels:
        """Load the models saved at ``path``. The path must exist, as scoring without models would drop every document."""
        models_df = (
            spark.read.schema(to_ddl(_SAVED_MODEL_SCHEMA))
            .parquet(path)
            .fillna("", ["code"])
        )
        rows = models_df.toArrow().to_pylist()
        return cls(
            spark,
            [
                TopicModel(**row | {"pseudo_counts": np.array(row["pseudo_counts"])})
                for row in rows
            ],
        )

    def save(self, path: str) -> None:
        """Save vocabularies, topics and titles partitioned by code and kind, leaving other partitions intact."""
        rows = [
            (m.code, m.kind, m.terms, m.idf, m.pseudo_counts.tolist(), m.titles)
            for m in self.models
        ]
        replace_partitions(
            create_local_table(self.spark, rows, to_ddl(_SAVED_MODEL_SCHEMA)),
            path,
            "parquet",
            MODEL_KEY,
        )

    def term_weights(self) -> DataFrame:
        """Return one row per model, topic and term, with the term's ``position`` by weight and the topic title."""
        rows = [
            (model.code, model.kind, topic, position, term, weight, title)
            for model in self.models
            for topic, title in enumerate(model.titles)
            for position, (term, weight) in enumerate(
                model.weights(topic).items(), start=1
            )
        ]
        schema = "code string, kind string, topic int, position int, term string, weight double, title string"
        return create_local_table(self.spark, rows, schema)

    def unmodelled(self, documents_df: DataFrame) -> DataFrame:
        """Return the documents that have no matching model."""
        keys_df = create_local_table(
            self.spark,
            [(m.code, m.kind) for m in self.models],
            "code string, model_kind string",
        )
        unmatched_df = documents_df.withColumn("model_kind", model_kind()).join(
            keys_df, keys_df.columns, "left_anti"
        )
        return unmatched_df.select(*documents_df.columns)

    def score(
        self, documents_df: DataFrame, keep_unmodelled: bool = False
    ) -> DataFrame:
        """Add the topic ``mixture``, the dominant ``topic_no``, its ``topic`` title and its ``keywords``.

        Documents without vocabulary terms get a uniform mixture, and ties go to the lowest topic number. Documents
        without a model are dropped, unless ``keep_unmodelled`` is set, in which case they get a uniform mixture with
        null title and keywords. No shuffle is needed.
        """
        first_group, *other_groups = self._groups or [self]
        remaining_df = documents_df
        for group in other_groups:
            remaining_df = group.unmodelled(remaining_df)
        scored_df = first_group._scored(
            remaining_df, "left" if keep_unmodelled else "inner"
        )
        return union_by_name(
            [
                scored_df,
                *[group._scored(documents_df, "inner") for group in other_groups],
            ]
        )

    @cached_property
    def _groups(self) -> list[TopicModels]:
        """The models in groups of at most ``TERMS_PER_GROUP`` terms; a larger model gets its own group."""
        groups, remaining_capacity = [], 0
        for model in self.models:
            if len(model.terms) > remaining_capacity:
                groups.append([])
                remaining_capacity = TERMS_PER_GROUP
            groups[-1].append(model)
            remaining_capacity -= len(model.terms)
        return [TopicModels(self.spark, group) for group in groups]

    def _scored(self, documents_df: DataFrame, how: str) -> DataFrame:
        affinity_bc = self.spark.sparkContext.broadcast(self._affinity)
        infer = dirichlet.infer

        def infer_mixtures(slots: pa.Array, weights: pa.Array) -> pa.Array:
            topic_probs = infer(slots, weights, affinity_bc.value)[0]
            offsets = np.arange(
                0, topic_probs.size + 1, topic_probs.shape[1], dtype=np.int32
            )
            return pa.ListArray.from_arrays(offsets, topic_probs.ravel())

        labels_df = create_local_table(
            self.spark,
            [
                (
                    m.code,
                    m.kind,
                    m.titles,
                    [m.keywords(topic) for topic in range(len(m.titles))],
                )
                for m in self.models
            ],
            "code string, model_kind string, titles array<string>, keywords array<string>",
        )
        mixture = arrow_udf(infer_mixtures, ArrayType(DoubleType()))(
            "vector.slot", "vector.weight"
        )
        mixtures_df = self._vectoriser.with_vector(documents_df).withColumns(
            {"mixture": mixture, "model_kind": model_kind()}
        )
        dominant_topic = (array_position("mixture", array_max("mixture")) - 1).cast(
            "int"
        )
        return mixtures_df.join(labels_df, ["code", "model_kind"], how).select(
            *documents_df.columns,
            "mixture",
            dominant_topic.alias("topic_no"),
            get("titles", dominant_topic).alias("topic"),
            get("keywords", dominant_topic).alias("keywords"),
        )

    @cached_property
    def _vectoriser(self) -> TfidfVectoriser:
        """A vectoriser that labels every model's terms with consecutive slots, the row indices of ``_affinity``."""
        terms = [
            (model.code, model.kind, *term)
            for model in self.models
            for term in zip(model.terms, model.idf)
        ]
        indexed_terms = [(slot, *term) for slot, term in enumerate(terms)]
        vocabulary_df = create_local_table(
            self.spark,
            indexed_terms,
            "slot int, code string, kind string, term string, idf double",
        )
        return TfidfVectoriser(vocabulary_df, "slot")

    @cached_property
    def _affinity(self) -> np.ndarray:
        blocks = [
            dirichlet.exp_dirichlet_expectation(model.pseudo_counts)
            for model in self.models
        ]
        return np.concatenate(blocks) if blocks else np.empty((0, N_TOPICS))

    def _refitted(self, vectors_df: DataFrame) -> TopicModels:
        """Run one EM pass, setting each term's pseudo-counts to the prior plus its total weight assigned to each topic."""
        n_slots, n_topics = self._affinity.shape
        affinity_bc = self.spark.sparkContext.broadcast(self._affinity)
        infer, unit = dirichlet.infer, _FIXED_POINT_UNIT

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            units = np.zeros(n_slots * n_topics, dtype=np.int64)
            for batch in batches:
                _, slots, topic_weights = infer(
                    batch.column("slot"), batch.column("weight"), affinity_bc.value
                )
                flat_indices = slots[:, None] * n_topics + np.arange(n_topics)
                units += np.bincount(
                    flat_indices.ravel(),
                    np.rint(topic_weights / unit).ravel(),
                    len(units),
                ).astype(np.int64)
            nonzero_indices = np.flatnonzero(units)
            yield pa.record_batch(
                {"cell": nonzero_indices, "units": units[nonzero_indices]}
            )

        sums_df = (
            vectors_df.mapInArrow(sum_partition, "cell bigint, units bigint")
            .groupBy("cell")
            .sum("units")
        )
        counts = np.full((n_slots, n_topics), 1 / n_topics)
        for flat_index, units in sums_df.collect():
            counts.flat[flat_index] += units * unit
        affinity_bc.destroy()
        counts_per_model = np.split(
            counts, np.cumsum([len(model.terms) for model in self.models])[:-1]
        )
        updated_models = [
            replace(model, pseudo_counts=model_counts)
            for model, model_counts in zip(self.models, counts_per_model)
        ]
        return TopicModels(self.spark, updated_models)
