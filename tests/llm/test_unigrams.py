"""Test the segmentation lattice against brute-force enumeration, and token counts against Hugging Face tokenizers."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from airside.llm.lattice import SegmentationLattice, PieceVocabulary, Trie
from airside.llm.token_counts import count_tokens
from airside.llm.vocabularies import read_pieces
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    keeps_clashing_columns,
    generate_text,
    make_texts_df,
    with_clashing_columns,
)

PIECES = [bytes([byte]) for byte in range(256)] + [
    b"ab",
    b"ba",
    b"aa",
    b"aba",
    b"bbb",
    b"abab",
    b"\0a",
]
WORDS = [
    b"",
    b"\0a\0",
    b"ab",
    *[bytes(word) for n in range(7) for word in itertools.product(b"ab", repeat=n)],
]


def segmentations(word: bytes) -> list[list[int]]:
    prefix_ids = [
        piece_id for piece_id, piece in enumerate(PIECES) if word.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id in prefix_ids
        for rest in segmentations(word[len(PIECES[piece_id]) :])
    ] or [[]]


def test_trie_has_one_node_per_prefix():
    assert len(Trie(pa.array(WORDS))) == len(
        {word[:length] for word in WORDS for length in range(len(word) + 1)}
    )


def test_best_segmentations_break_ties_by_length():
    scores = -np.random.default_rng(11).integers(1, 4, len(PIECES))
    expected = [
        max(
            (scores[path].sum() if path else 0, -len(path))
            for path in segmentations(word)
        )
        for word in WORDS
    ]
    best_scores, token_counts = SegmentationLattice(
        pa.array(WORDS), PieceVocabulary(PIECES)
    ).best(scores)
    assert list(zip(best_scores, -token_counts)) == expected


def test_forward_backward_sums_over_all_segmentations():
    rng = np.random.default_rng(12)
    probabilities = rng.random(len(PIECES))
    word_counts = rng.integers(1, 9, len(WORDS))
    likelihoods = []
    expected_counts = np.zeros(len(PIECES))
    for word, count in zip(WORDS, word_counts):
        weighted_paths = [
            (path, math.prod(probabilities[piece_id] for piece_id in path))
            for path in segmentations(word)
        ]
        likelihoods.append(sum(weight for _, weight in weighted_paths))
        for path, weight in weighted_paths:
            np.add.at(
                expected_counts, np.array(path, int), count * weight / likelihoods[-1]
            )
    lattice = SegmentationLattice(pa.array(WORDS), PieceVocabulary(PIECES))
    assert np.exp(lattice.log_likelihoods(np.log(probabilities))) == pytest.approx(
        likelihoods
    )
    assert lattice.expected_uses(np.log(probabilities), word_counts) == pytest.approx(
        expected_counts
    )


def test_token_counts_match_reference_unigram_tokenizer(spark):
    pieces = {
        piece.decode(errors="ignore"): score for piece, score in read_pieces().items()
    }
    vocabulary = [("<unk>", 0.0), *[(f"<0x{byte:02X}>", -99.0) for byte in range(256)]]
    vocabulary += [(piece, score) for piece, score in pieces.items() if piece]
    tokenizer = Tokenizer(Unigram(vocabulary, unk_id=0, byte_fallback=True))
    rng = random.Random(13)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[generate_text(rng, 200, lang) for lang in ("en", "de", "fr")],
    ]
    texts += [generate_text(rng, 100_000), generate_text(rng, 3000).replace(" ", "")]
    result = collect_sorted_by_id(count_tokens(make_texts_df(spark, texts)))
    assert [row.n_tokens for row in result] == [
        len(tokenizer.encode(f" {text}").ids) if text else 0 for text in texts
    ]
    assert all((row.log_probability < 0) == bool(row.text) for row in result)


def test_handles_empty_input_nulls_and_clashing_columns(spark):
    assert count_tokens(make_texts_df(spark, [])).collect() == []
    counts_df = count_tokens(
        with_clashing_columns(
            make_texts_df(spark, [None, ""], [None, None]), "n_tokens"
        )
    )
    assert [(row.n_tokens, row.log_probability) for row in counts_df.collect()] == [
        (0, 0)
    ] * 2
    assert keeps_clashing_columns(counts_df)
