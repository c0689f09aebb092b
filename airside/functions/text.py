"""Unicode-aware tokenisation, stemming, n-gram extraction and chunking of free text."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    arrow_udf,
    concat,
    concat_ws,
    get,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType

from airside.functions import porter
from airside.functions.arrays import bind_once

# Pickle the stemmer by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(porter)

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
_WORDS_PER_SLICE = 200_000


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return regexp_replace(
        text,
        rf"\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z",
        "",
    )


def words(text: Column) -> Column:
    """Lowercase text, delete digits, punctuation, symbols and combining marks, then split on whitespace."""
    cleaned = regexp_replace(
        lower(text), rf"[^a-z \p{{L}}\p{{Nl}}\p{{No}}_{_WHITESPACE_PATTERN}]++", ""
    )
    return regexp_extract_all(cleaned, lit(rf"[^{_WHITESPACE_PATTERN}]++"), 0)


def split_on_spaces(normalised: Column) -> Column:
    """Tokenise text that is already normalised to words separated by single spaces."""
    return array_remove(split(normalised, " "), "")


def stems(word_list: Column) -> Column:
    """Stem every word in an array. Stems are cached per task to avoid recomputing them for repeated words.

    Batches are processed in slices of roughly equal word count, so long texts do not increase working memory.
    """
    stem_word = porter.stem

    def stem_lists(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_stem = functools.lru_cache(maxsize=200_000)(stem_word)
        for batch in batches:
            lengths = batch.value_lengths().fill_null(0).to_numpy()
            split_points = (
                np.flatnonzero(np.diff(np.cumsum(lengths) // _WORDS_PER_SLICE)) + 1
            )
            for start, end in zip([0, *split_points], [*split_points, len(batch)]):
                lists = batch[start:end]
                offsets = pa.array(
                    np.append(0, np.cumsum(lengths[start:end])), pa.int32()
                )
                encoded = lists.flatten().dictionary_encode()
                stemmed = pa.array(
                    [cached_stem(word) for word in encoded.dictionary.to_pylist()],
                    pa.string(),
                )
                yield pa.ListArray.from_arrays(
                    offsets, stemmed.take(encoded.indices), mask=lists.is_null()
                )
        # Python workers are reused and would otherwise retain this memory.
        cached_stem.cache_clear()
        pa.default_memory_pool().release_unused()

    return arrow_udf(stem_lists, ArrayType(StringType()))(word_list)


def terms(normalised: Column) -> Column:
    """Return the unigrams followed by the bigrams, after dropping words shorter than two characters."""

    def append_bigrams(unigrams: Column) -> Column:
        next_words = F.slice(unigrams, 2, array_size(unigrams))
        return concat(
            unigrams,
            transform(
                next_words, lambda word, i: concat_ws(" ", get(unigrams, i), word)
            ),
        )

    return bind_once(
        F.filter(split(normalised, " "), lambda word: length(word) > 1), append_bigrams
    )


def chunk_text(text: Column, limit: int) -> Column:
    """Split text into chunks of at most ``limit`` code points.

    Each chunk ends before the last space within the limit, or at the limit if there is none. The remainder
    is trimmed after each split. Text that already fits is returned unchanged as a single chunk.
    """
    chunk_pattern = rf".{{0,{limit - 1}}}(?= )|.{{{limit}}}"
    first_chunk = regexp_extract(text, rf"(?s)\A(?:{chunk_pattern})", 0)
    remainder = strip(substr(text, length(first_chunk) + 1))
    other_chunks = regexp_extract_all(
        remainder,
        lit(rf"(?s)(\A\z|.{{1,{limit}}}+\z|{chunk_pattern}){_WHITESPACE_PATTERN}*+"),
        1,
    )
    return when(length(text) <= limit, array(text)).otherwise(
        concat(array(first_chunk), other_chunks)
    )
