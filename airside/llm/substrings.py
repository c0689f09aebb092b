"""Exact substring deduplication using the compacted De Bruijn graph of a corpus.

Every window of words is an edge of the graph. An edge is a junction if its occurrences differ in their preceding
or following word. Splitting the documents around the junctions yields the graph's nonbranching paths, each with its
source location: document, first word and last word. A window is duplicated if and only if its path is, so a long
passage is compared once, using the words at that location, rather than window by window.

Junctions are rare, and are found without shuffling a row per word. Consecutive edges that share a minimizer (their
n-gram with the smallest hash) form a run. All occurrences of an edge have the same minimizer, so only a minimizer
whose runs differ can have junctions. One representative of each of its distinct runs is expanded into edges, and
the junctions found there are joined back to all identical runs.

Every count is partially aggregated before its shuffle and joined back in a way that lets adaptive execution split
skewed partitions, so even a passage shared by a third of all documents never lands in a single task. The texts are
shuffled once.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, struct

from airside.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    combine_hashes,
    hash_ngrams,
    list_lengths,
    row_indices,
    concat_ranges,
    to_ragged_bytes,
    row_sums,
)
from airside.llm.frames import (
    DOC_KEY,
    flat_map_batches,
    to_keyed_documents,
    restore_columns,
    with_computed_columns,
)
from airside.llm.words import WordBatch, split_words
from airside.operators.joins import join_lookup
from airside.operators.rows import first_per_key
from airside.sources.scratch import materialize

# Long enough to make chance matches rare, and short enough for a run to cover many edges. Does not affect results.
_MINIMIZER_WORDS = 8
_DIGEST_BYTES = 16
_SLICE_BYTES = 1024 * 1024
_RUN_KEY = ["minimizer", "variant", "n_edges"]
_RUN_KEY_SCHEMA = "minimizer bigint, variant bigint, n_edges int"
_LOCATION_SCHEMA = "doc bigint, stamp bigint, start int"


def remove_repeated_spans(
    docs: DataFrame,
    window: int = 35,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once in the corpus.

    All occurrences are removed, including those within one document, and duplicates are detected on the original
    input. Words are separated by ASCII whitespace and compared without normalization. The whitespace after a removed
    word is also removed; everything else is preserved.

    Returns every row with its remaining text, plus ``n_words``, ``n_removed`` and ``removed_spans`` (0-based word
    positions, ``stop`` exclusive), which overwrite existing columns of those names. A null text stays null and has no
    words. A text shorter than the window is unchanged. Duplicate rows count as separate occurrences. Ids are integers
    and may be null or non-unique. Empty input gives an empty result.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    texts = to_keyed_documents(docs, id_column, text_column)

    def apply_extractor(df: DataFrame, extractor, *schema_parts: str) -> DataFrame:
        return flat_map_batches(
            df, partial(extractor, window=window), ", ".join(schema_parts), _SLICE_BYTES
        )

    def join_to_texts(matches: DataFrame, match_column: Column, how: str) -> DataFrame:
        return texts.join(
            matches.groupBy(*DOC_KEY).agg(collect_set(match_column).alias("found")),
            DOC_KEY,
            how,
        )

    runs = apply_extractor(
        texts.drop("others"), _extract_minimizer_runs, _LOCATION_SCHEMA, _RUN_KEY_SCHEMA
    )
    candidate_runs = materialize(
        _filter_multivalued_keys(runs, "minimizer", "variant"), "contested-runs"
    )

    representatives = join_to_texts(
        first_per_key(candidate_runs, _RUN_KEY, *DOC_KEY, "start"),
        struct("start", *_RUN_KEY),
        "inner",
    )
    edges = apply_extractor(
        representatives,
        _extract_edges,
        _RUN_KEY_SCHEMA,
        "offset int, edge bigint, neighbours bigint",
    )
    junctions = candidate_runs.join(
        _filter_multivalued_keys(edges, "edge", "neighbours"), _RUN_KEY
    )

    texts_with_junctions = join_to_texts(
        junctions, col("start") + col("offset"), "left"
    )
    paths = apply_extractor(
        texts_with_junctions,
        _extract_paths,
        _LOCATION_SCHEMA,
        "stop int, digest binary",
    )
    duplicate_spans = join_lookup(
        paths,
        paths.groupBy("digest").count().filter("count > 1"),
        ["digest"],
        "left_semi",
    )

    cleaned = with_computed_columns(
        join_to_texts(duplicate_spans, struct("start", "stop"), "left"),
        lambda: _remove_spans,
        "text string, n_words bigint, n_removed bigint, removed_spans array<struct<start: int, stop: int>>",
        text=col("text"),
        found=col("found"),
    )
    added_columns = {
        name: col(name) for name in ("n_words", "n_removed", "removed_spans")
    }
    return cleaned.select(*restore_columns(docs, text_column, **added_columns))


def _filter_multivalued_keys(df: DataFrame, key: str, value: str) -> DataFrame:
    """Return the rows whose ``key`` has more than one distinct ``value``."""
    multivalued_keys = (
        df.groupBy(key)
        .agg((F.min(value) != F.max(value)).alias("varies"))
        .filter("varies")
    )
    return join_lookup(df, multivalued_keys, [key], "left_semi")


def _extract_minimizer_runs(batch: pa.RecordBatch, window: int) -> dict:
    """Extract runs of edges that share a minimizer occurrence. ``variant`` hashes the edges and their neighbours."""
    words = split_words(batch["text"])
    n_edges = _count_edges(words, window)
    row = row_indices(n_edges)
    first_word = concat_ranges(words.bounds[:-1], n_edges)
    hashes = words.hashes()
    edge_hashes, neighbour_hashes = _hash_edges(words, hashes, row, first_word, window)
    ngram_size = min(_MINIMIZER_WORDS, window)
    ngram_hashes = hash_ngrams(hashes, ngram_size)
    minimizer_positions = _sliding_argmin(ngram_hashes, window - ngram_size + 1)[
        first_word
    ]
    run_starts = np.flatnonzero(np.diff(minimizer_positions, prepend=-1))
    run_bounds = np.append(run_starts, len(row))
    return _location_columns(batch, words, row[run_starts], first_word[run_starts]) | {
        "n_edges": np.diff(run_bounds),
        "minimizer": ngram_hashes[minimizer_positions[run_starts]].view(np.int64),
        "variant": row_sums(
            combine_hashes(edge_hashes, neighbour_hashes), run_bounds
        ).view(np.int64),
    }


def _extract_edges(batch: pa.RecordBatch, window: int) -> dict:
    """Expand the runs in ``found`` into edges, each with a hash of its neighbours and its ``offset`` in the run."""
    words = split_words(batch["text"])
    row, start, *run_key_values = _flatten_matches(batch)
    runs = dict(zip(_RUN_KEY, run_key_values))
    run = row_indices(runs["n_edges"])
    offset = concat_ranges(0, runs["n_edges"])
    first_word = (words.bounds[row] + start)[run] + offset
    edge_hashes, neighbour_hashes = _hash_edges(
        words, words.hashes(), row[run], first_word, window
    )
    edge_columns = {
        "offset": offset,
        "edge": edge_hashes.view(np.int64),
        "neighbours": neighbour_hashes.view(np.int64),
    }
    return {name: values[run] for name, values in runs.items()} | edge_columns


def _extract_paths(batch: pa.RecordBatch, window: int) -> dict:
    """Extract the junctions in ``found`` and the nonbranching paths between them, with SHA-256 digests of the words."""
    words = split_words(batch["text"])
    n_edges = _count_edges(words, window)
    row = row_indices(list_lengths(batch["found"]))
    start = batch["found"].flatten().to_numpy()
    junction = words.bounds[row] + start
    has_next = start + 1 < n_edges[row]
    first_word = np.unique(
        np.r_[words.bounds[:-1][n_edges > 0], junction, junction[has_next] + 1]
    )
    row = np.searchsorted(words.bounds, first_word, "right") - 1
    next_path_start = np.append(first_word, words.bounds[-1])[1:]
    stop = np.minimum(next_path_start + window - 1, words.bounds[row + 1])

    delimited_bytes, word_bounds = to_ragged_bytes(
        pc.binary_join_element_wise(words.values, b"", b" ")
    )
    view = memoryview(delimited_bytes)
    spans = zip(word_bounds[first_word].tolist(), word_bounds[stop].tolist())
    digests = [
        hashlib.sha256(view[begin:end]).digest()[:_DIGEST_BYTES] for begin, end in spans
    ]
    return _location_columns(batch, words, row, first_word) | {
        "stop": stop - words.bounds[row],
        "digest": digests,
    }


def _remove_spans(batch: pa.RecordBatch) -> dict:
    """Merge adjacent or overlapping spans in ``found``, then remove all spans from the texts."""
    words, (data, text_bounds) = split_words(batch["text"]), to_ragged_bytes(
        batch["text"]
    )
    row, start, stop = _flatten_matches(batch)
    order = np.lexsort((start, row))
    row = row[order]
    start = start[order]
    stop = stop[order]
    is_gap = np.ones(len(row) + 1, bool)
    is_gap[1:-1] = (row[1:] != row[:-1]) | (start[1:] > stop[:-1])
    row = row[is_gap[:-1]]
    start = start[is_gap[:-1]]
    stop = stop[is_gap[1:]]
    span_bounds = lengths_to_offsets(np.bincount(row, minlength=batch.num_rows))

    first_byte = words.starts[words.bounds[row] + start]
    next_word_start = np.append(words.starts, len(data))[words.bounds[row] + stop]
    n_bytes = np.minimum(next_word_start, text_bounds[row + 1]) - first_byte
    cleaned = to_binary_array(
        np.delete(data, concat_ranges(first_byte, n_bytes)),
        text_bounds - lengths_to_offsets(n_bytes)[span_bounds],
    )
    return {
        "text": pc.if_else(batch["text"].is_null(), None, cleaned.view(pa.string())),
        "n_words": words.counts,
        "n_removed": row_sums(stop - start, span_bounds),
        "removed_spans": to_list_array(
            pa.StructArray.from_arrays([start, stop], ["start", "stop"]), span_bounds
        ),
    }


def _count_edges(words: WordBatch, window: int) -> np.ndarray:
    return np.maximum(words.counts - window + 1, 0)


def _hash_edges(
    words: WordBatch,
    hashes: np.ndarray,
    row: np.ndarray,
    first_word: np.ndarray,
    window: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each edge and its neighbours: the preceding and following words, or 0 at a text boundary."""
    prev_hash = np.where(first_word > words.bounds[row], hashes[first_word - 1], 0)
    next_hash = np.where(
        first_word + window < words.bounds[row + 1],
        hashes.take(first_word + window, mode="clip"),
        0,
    )
    return hash_ngrams(hashes, window)[first_word], combine_hashes(prev_hash, next_hash)


def _sliding_argmin(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``window_size`` values."""
    positions = np.arange(len(values), dtype=np.int32)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        positions = np.where(
            values[step:] < values[:-step], positions[step:], positions[:-step]
        )
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return positions


def _location_columns(
    batch: pa.RecordBatch, words: WordBatch, row: np.ndarray, first_word: np.ndarray
) -> dict:
    return {name: batch[name].take(row) for name in DOC_KEY} | {
        "start": first_word - words.bounds[row]
    }


def _flatten_matches(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Flatten the ``found`` lists into an array of row indices followed by one array per struct field."""
    fields = batch["found"].flatten().flatten()
    return [
        row_indices(list_lengths(batch["found"])),
        *[field.to_numpy(zero_copy_only=False) for field in fields],
    ]
