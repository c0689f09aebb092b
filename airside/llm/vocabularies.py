"""Readers for the vocabulary files of public tokenizers. Vocabularies are read once and sent to the tasks."""

from __future__ import annotations

import base64
import os
from pathlib import Path

import numpy as np
import sentencepiece

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PIECES_FILE = "piece_bpe_32k.model"

_BYTE_PENALTY = 10.0


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a mapping of token to rank (token id), by default from ``BYTE_RANKS_FILE`` in ``$TOKENIZER_DIR``."""
    lines = _resolve_path(path, BYTE_RANKS_FILE).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }


def read_pieces(path: str | None = None) -> dict[bytes, float]:
    """Read SentencePiece pieces and their log-probabilities, by default from ``PIECES_FILE`` in ``$TOKENIZER_DIR``.

    A unigram model stores its probabilities. A BPE model only ranks its pieces, so they are assigned Zipf
    probabilities. Missing single bytes are added with a score below the rarest piece, so any text can be segmented.
    """
    model = sentencepiece.SentencePieceProcessor(
        model_file=str(_resolve_path(path, PIECES_FILE))
    )
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        piece_id
        for piece_id in range(model.get_piece_size())
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = np.array([model.get_score(piece_id) for piece_id in ids])
    if np.array_equal(scores, np.round(scores)):
        zipf_weights = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(zipf_weights / zipf_weights.sum())
    pieces = [
        model.id_to_piece(piece_id).replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()
        for piece_id in ids
    ]
    byte_fallbacks = {
        bytes([byte]): float(scores.min()) - _BYTE_PENALTY for byte in range(256)
    }
    return byte_fallbacks | dict(zip(pieces, scores.tolist()))


def _resolve_path(path: str | None, default_name: str) -> Path:
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)
