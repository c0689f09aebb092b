"""Word splitting for batches of texts, so that each distinct word is processed only once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from airside.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_ragged_bytes,
    row_sums,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class WordBatch(NamedTuple):
    """The words of a batch of texts, as a ragged array of byte strings, with each word's starting byte offset."""

    values: pa.BinaryArray
    bounds: np.ndarray
    starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def distinct(self) -> tuple[pa.BinaryArray, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index into them."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        distinct_words, inverse_indices = self.distinct()
        return hash_strings(distinct_words)[inverse_indices]

    def sum_per_text(self, word_values: np.ndarray) -> np.ndarray:
        return row_sums(word_values, self.bounds)


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts into words matching ``WORD_PATTERN``. A null text has no words."""
    data, text_bounds = to_ragged_bytes(texts)
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[text_bounds] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    last_bytes = np.flatnonzero(is_word_byte & ~continues_word[1:])
    return WordBatch(
        to_binary_array(
            data[is_word_byte], lengths_to_offsets(last_bytes - starts + 1)
        ),
        np.searchsorted(starts, text_bounds),
        starts,
    )


def split_before_spaces(texts: pa.Array) -> WordBatch:
    """Split losslessly before each space that follows a word. Tokens in common vocabularies never span these splits."""
    data, text_bounds = to_ragged_bytes(texts)
    space_offsets = np.flatnonzero(data == 0x20)
    last, second_last, third_last = (
        data[np.maximum(space_offsets - lookback, 0)] for lookback in (1, 2, 3)
    )
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1, E2 or E3.
    may_be_unicode_space = (second_last == 0xC2) | (
        (third_last >= 0xE1) & (third_last <= 0xE3)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_offsets[(last > 0x20) & ~may_be_unicode_space]] = is_boundary[
        text_bounds
    ] = True
    split_offsets = np.flatnonzero(is_boundary)
    return WordBatch(
        to_binary_array(data, split_offsets),
        np.searchsorted(split_offsets, text_bounds),
        split_offsets[:-1],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(strings)
    )
