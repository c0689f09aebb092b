"""A document quality classifier based on random-indexing word vectors (Kanerva, Kristoferson and Holst, 2000).

Each word has a sparse random index vector derived from its hash. A word's vector is the sum of its neighbours' index
vectors across the corpus, so words that occur in similar contexts get similar vectors. Word shapes such as ``Aa,`` or
``0-0`` are embedded the same way, so the shape half of the representation is informative even for rare and unseen
words. Words and shapes are hashed into a fixed number of slots, so the vectors take a few megabytes for any corpus.

Word vectors are pooled per document, and a two-layer MLP maps the pooled features to a calibrated probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, xxhash64

from airside.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    combine_hashes,
    row_indices,
    to_ragged_bytes,
    row_sums,
)
from airside.llm.frames import column, slice_batch, with_computed_columns
from airside.llm.network import MlpClassifier, fit_mlp
from airside.llm.vectors import to_matrix
from airside.llm.words import WordBatch, hash_strings, split_words
from airside.operators.joins import broadcast_if_small

_WORD_SLOTS, _SHAPE_SLOTS = 2**15, 2**12
_DIMENSIONS = 32
_INDEX_VECTOR_NONZEROS = 2
_N_FEATURES = 4 * _DIMENSIONS + 4
_WORDS_PER_CHUNK = 2**12


class QualityModel(NamedTuple):
    word_vectors: np.ndarray
    network: MlpClassifier


def fit_word_vectors(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """Fit a unit vector for each hash slot from all texts. Slots with no observed context get a zero vector.

    Each task accumulates integer counts in a fixed-size table, so the result does not depend on the partitioning.
    """
    texts = docs.select(column(text_column).cast("string").alias("text"))
    partial_sums = texts.mapInArrow(
        _sum_context_vectors, "slot int, context array<bigint>"
    )
    elementwise_sum = array(
        *[F.sum(col("context")[dimension]) for dimension in range(_DIMENSIONS)]
    )
    totals = (
        partial_sums.groupBy("slot").agg(elementwise_sum.alias("context")).toArrow()
    )
    vectors = np.zeros((_WORD_SLOTS + _SHAPE_SLOTS, _DIMENSIONS))
    vectors[totals["slot"].to_numpy()] = to_matrix(totals["context"], _DIMENSIONS)
    return (
        vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    ).astype(np.float32)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Fit word vectors on all ``docs`` and train the classifier on at most ``max_examples`` labelled documents.

    Examples are sampled by id hash. Null ids and labels other than 0 and 1 are ignored; an id with multiple labels
    or texts produces multiple examples. If there are no examples, every score is 0.5.
    """
    word_vectors = fit_word_vectors(docs, text_column)
    typed_labels = labels.select(
        column(id_column).alias("id"),
        column(label_column).cast("double").alias("label"),
    )
    sample_key = xxhash64(lit(seed), "id")
    sampled_labels = (
        typed_labels.filter("id IS NOT NULL AND label IN (0, 1)")
        .orderBy(sample_key, "label")
        .limit(max_examples)
    )
    texts = docs.select(
        column(id_column).alias("id"), column(text_column).cast("string").alias("text")
    )

    def extract_features(batch: pa.RecordBatch) -> dict:
        features = _pool_features(batch["text"], word_vectors)
        return {
            "features": to_list_array(
                features.ravel(), np.arange(batch.num_rows + 1) * _N_FEATURES
            )
        }

    labelled = texts.join(broadcast_if_small(sampled_labels), "id")
    with_features = with_computed_columns(
        labelled, lambda: extract_features, "features array<float>", text=col("text")
    ).drop("text")
    examples = (
        with_features.orderBy(sample_key, "label", "features")
        .limit(max_examples)
        .toArrow()
    )
    network = fit_mlp(
        to_matrix(examples["features"], _N_FEATURES),
        examples["label"].to_numpy(),
        seed=seed,
    )
    return QualityModel(word_vectors, network)


def score_quality(
    docs: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace the ``score`` column: the probability of label 1, based only on the document's full text.

    Null and empty texts are scored as texts with no words. Rows are scored independently, so duplicate rows get the
    same score and empty input returns an empty result. No shuffle is required.
    """
    score_fn = partial(_score_batch, model=model)
    return with_computed_columns(
        docs, lambda: score_fn, "score double", text=column(text_column).cast("string")
    )


def _score_batch(batch: pa.RecordBatch, model: QualityModel) -> dict:
    # Round because the low-order bits of a matrix product depend on the row's position in its batch.
    return {
        "score": model.network.probabilities(
            _pool_features(batch["text"], model.word_vectors)
        ).round(9)
    }


def _word_shapes(words: pa.BinaryArray) -> pa.BinaryArray:
    """Collapse runs of capitals to ``A``, digits to ``0``, other letters to ``a``, and a repeated symbol to itself."""
    char_classes = np.arange(256, dtype=np.uint8)
    char_classes[0x80:] = ord("a")
    for first, last in (b"az", b"AZ", b"09"):
        char_classes[first : last + 1] = first
    data, offsets = to_ragged_bytes(words)
    shape_bytes = char_classes[data]
    is_run_start = np.r_[True, shape_bytes[1:] != shape_bytes[:-1]][: len(shape_bytes)]
    is_run_start[offsets[:-1]] = True
    return to_binary_array(
        shape_bytes[is_run_start],
        lengths_to_offsets(row_sums(is_run_start.astype(np.int64), offsets)),
    )


def _hash_words_and_shapes(
    words: WordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashes and slots for the distinct words (row 0) and their shapes (row 1), and each word's column index."""
    vocabulary, word_indices = words.distinct()
    shapes = _word_shapes(vocabulary).dictionary_encode()
    hashes = np.array(
        [
            hash_strings(vocabulary),
            hash_strings(shapes.dictionary)[shapes.indices.to_numpy()],
        ]
    )
    return (
        hashes,
        np.array(
            [hashes[0] % _WORD_SLOTS, hashes[1] % _SHAPE_SLOTS + _WORD_SLOTS], np.int32
        ),
        word_indices,
    )


def _sum_context_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the index vectors of adjacent words per slot, using separate index vectors for left and right context."""
    counters_per_slot = 2 * _DIMENSIONS
    counts = np.zeros((_WORD_SLOTS + _SHAPE_SLOTS) * counters_per_slot, np.int64)
    for batch in (
        batch_slice
        for input_batch in batches
        for batch_slice in slice_batch(input_batch)
    ):
        words = split_words(batch["text"])
        all_hashes, all_slots, word_indices = _hash_words_and_shapes(words)
        is_same_doc = np.diff(row_indices(words.counts)) == 0
        left = word_indices[:-1][is_same_doc]
        right = word_indices[1:][is_same_doc]
        for hashes, slots in zip(all_hashes, all_slots):
            for side, (target, neighbour) in enumerate([(left, right), (right, left)]):
                slot_offsets = (slots * counters_per_slot)[target]
                for entry in range(_INDEX_VECTOR_NONZEROS):
                    signed_dimension = (
                        combine_hashes(hashes, 2 * entry + side) % counters_per_slot
                    ).astype(np.int32)
                    np.add.at(counts, slot_offsets + signed_dimension[neighbour], 1)
    contexts = (counts[0::2] - counts[1::2]).reshape(-1, _DIMENSIONS)
    nonzero_slots = np.flatnonzero(contexts.any(axis=1)).astype(np.int32)
    offsets = np.arange(len(nonzero_slots) + 1) * _DIMENSIONS
    yield pa.record_batch(
        {
            "slot": nonzero_slots,
            "context": to_list_array(contexts[nonzero_slots].ravel(), offsets),
        }
    )


def _pool_features(texts: pa.Array, word_vectors: np.ndarray) -> np.ndarray:
    """Pool word and shape vectors into one feature vector per text.

    The features are the vectors' mean and standard deviation, the mean cosine similarity of adjacent vectors, the
    type-token ratio and the log word count.
    """
    words = split_words(texts)
    _, slots, word_indices = _hash_words_and_shapes(words)
    slots = slots.T[word_indices]
    offsets = words.bounds.tolist()
    sums = np.zeros((3, len(texts), 2 * _DIMENSIONS), np.float32)
    n_distinct = np.zeros(len(texts))
    ones = np.ones(_WORDS_PER_CHUNK, np.float32)
    for row, (start, stop) in enumerate(zip(offsets, offsets[1:])):
        n_distinct[row] = np.count_nonzero(
            np.diff(np.sort(slots[start:stop, 0]), prepend=-1)
        )
        for chunk_start in range(start, stop, _WORDS_PER_CHUNK):
            chunk_with_next = word_vectors.take(
                slots[chunk_start:stop][: _WORDS_PER_CHUNK + 1], axis=0
            ).reshape(-1, 2 * _DIMENSIONS)
            chunk = chunk_with_next[:_WORDS_PER_CHUNK]
            for total, terms in zip(
                sums, (chunk, chunk * chunk, chunk_with_next[:-1] * chunk_with_next[1:])
            ):
                total[row] += ones[: len(terms)] @ terms

    n_words = np.maximum(words.counts, 1)
    mean, mean_square, mean_product = sums / n_words[:, None]
    std = np.sqrt(np.maximum(mean_square - mean**2, 0))
    adjacent_similarity = mean_product.reshape(-1, 2, _DIMENSIONS).sum(axis=2)
    return np.column_stack(
        [mean, std, adjacent_similarity, n_distinct / n_words, np.log1p(words.counts)]
    ).astype(np.float32)
