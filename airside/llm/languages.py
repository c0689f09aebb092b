"""Language identification using unigram models marginalised over segmentations.

Each language has a probability for every subword piece in a fixed public vocabulary. The forward algorithm sums over
all segmentations of a text, so the score does not depend on a single tokenisation. The probabilities are fitted by
expectation maximisation (EM) on per-language word counts; the vocabulary itself is never changed.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, lit, pmod, xxhash64

from airside.llm.frames import (
    column,
    flat_map_batches,
    sanitise_text,
    with_computed_columns,
)
from airside.llm.lattice import SegmentationLattice, PieceVocabulary
from airside.llm.vocabularies import read_pieces
from airside.llm.words import split_words
from airside.operators.joins import broadcast_if_small
from airside.sources.scratch import workspace
from airside.sources.tables import create_local_table

UNDETERMINED = "und"

# Probability mass spread uniformly over the vocabulary, so an unseen piece never gives a language zero likelihood.
_SMOOTHING = 0.001
_SAMPLE_HASH_RANGE = 2**40


class LanguageModel(NamedTuple):
    """Unigram models. ``log_probabilities`` has shape (languages, pieces): about 128 KB per language for any corpus."""

    languages: list[str]
    pieces: PieceVocabulary
    log_probabilities: np.ndarray


def fit_language_model(
    labelled_df: DataFrame,
    pieces_path: str | None = None,
    docs_per_language: int = 2000,
    iterations: int = 3,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit a model on about ``docs_per_language`` full texts per language, or on all of them if there are fewer.

    Texts are sampled by hash and deduplicated. Rows with a null label or text are ignored. If no rows remain, the
    model has no languages.
    """
    spark = labelled_df.sparkSession
    pieces = PieceVocabulary(read_pieces(pieces_path))
    examples_df = labelled_df.filter(
        column(label_column).isNotNull() & column(text_column).isNotNull()
    ).select(
        column(label_column).cast("string").alias("label"),
        sanitise_text(text_column).alias("text"),
        (
            pmod(xxhash64(column(text_column)), lit(_SAMPLE_HASH_RANGE))
            / _SAMPLE_HASH_RANGE
        ).alias("draw"),
    )
    n_texts = dict(
        sorted(
            examples_df.groupBy("label").agg(approx_count_distinct("draw")).collect()
        )
    )
    sample_rates = [
        (label, idx, docs_per_language / n_texts[label])
        for idx, label in enumerate(n_texts)
    ]
    sample_rates = broadcast_if_small(
        create_local_table(
            spark, sample_rates, "label string, language int, rate double"
        )
    )
    sample_df = (
        examples_df.join(sample_rates, "label")
        .filter("draw < rate")
        .select("language", "text")
        .distinct()
    )

    log_probabilities = np.full(
        (len(n_texts), pieces.size), -np.log(pieces.size), np.float32
    )
    with workspace(spark, "languages") as store:
        partial_counts_df = flat_map_batches(
            sample_df, _count_words, "language int, word string, n bigint"
        )
        word_counts_df = store(
            partial_counts_df.groupBy("language", "word").agg(F.sum("n").alias("n"))
        )
        for _ in range(iterations):
            log_probabilities = _run_em_step(word_counts_df, pieces, log_probabilities)
    return LanguageModel(list(n_texts), pieces, log_probabilities)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add the most likely language of each full text as ``lang_pred`` and its posterior probability as ``score``.

    Case, digits and punctuation are ignored, and the prior is uniform. Ties are broken by ascending language name.
    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model has no languages.
    Existing columns with these names are replaced. Rows are scored independently, without a shuffle, so duplicate
    rows get the same result and an empty input gives an empty output.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})

    def predict_batch(batch: pa.RecordBatch) -> dict:
        words = split_words(batch["text"])
        has_letter = batch["has_letter"].to_numpy(zero_copy_only=False)
        unique_words, word_idx = words.distinct()
        lattice = SegmentationLattice(_normalise_words(unique_words), model.pieces)
        scores = np.array(
            [
                words.sum_per_text(lattice.log_likelihoods(row)[word_idx])
                for row in model.log_probabilities
            ]
        )
        best_idx = np.where(has_letter, scores.argmax(axis=0), len(model.languages))
        posterior = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
        return {
            "lang_pred": pa.array([*model.languages, UNDETERMINED]).take(best_idx),
            "score": posterior * has_letter,
        }

    text = sanitise_text(text_column)
    output_ddl = "lang_pred string, score double"
    return with_computed_columns(
        docs,
        lambda: predict_batch,
        output_ddl,
        text=text,
        has_letter=text.rlike(r"\p{L}"),
    )


def _normalise_words(words: pa.BinaryArray) -> pa.StringArray:
    """Lowercase each word and keep only its runs of letters, each prefixed with a space."""
    prefixed = pc.binary_join_element_wise(
        " ", pc.utf8_lower(words.view(pa.string())), ""
    )
    return pc.ascii_rtrim(
        pc.replace_substring_regex(prefixed, r"[^\p{L}\p{M}]+", " "), " "
    )


def _count_words(batch: pa.RecordBatch) -> dict:
    words = split_words(batch["text"])
    unique_words, word_idx = words.distinct()
    language = np.repeat(batch["language"].to_numpy().astype(np.int64), words.counts)
    pair_keys, counts = np.unique(
        language * len(unique_words) + word_idx, return_counts=True
    )
    language, pair_word_idx = np.divmod(pair_keys, max(len(unique_words), 1))
    return {
        "language": language,
        "word": _normalise_words(unique_words).take(pair_word_idx),
        "n": counts,
    }


def _run_em_step(
    word_counts_df: DataFrame, pieces: PieceVocabulary, log_probabilities: np.ndarray
) -> np.ndarray:
    """Run one EM iteration and return the updated log probabilities."""
    e_step = partial(
        _expected_piece_counts, pieces=pieces, log_probabilities=log_probabilities
    )
    expected_df = flat_map_batches(
        word_counts_df, e_step, "cell bigint, uses double", slice_bytes=64 * 1024 * 1024
    )
    totals = expected_df.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(log_probabilities.shape)
    counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    probabilities = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.log((1 - _SMOOTHING) * probabilities + _SMOOTHING / pieces.size).astype(
        np.float32
    )


def _expected_piece_counts(
    batch: pa.RecordBatch, pieces: PieceVocabulary, log_probabilities: np.ndarray
) -> dict:
    counts = np.zeros(log_probabilities.shape)
    for language in batch["language"].unique().to_pylist():
        group = batch.filter(pc.equal(batch["language"], language))
        counts[language] = SegmentationLattice(group["word"], pieces).expected_uses(
            log_probabilities[language], group["n"].to_numpy()
        )
    nonzero_idx = np.flatnonzero(counts)
    return {"cell": nonzero_idx, "uses": counts.flat[nonzero_idx]}
