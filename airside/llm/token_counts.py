"""Token counting for a unigram tokenizer, without materializing the tokens.

The distinct pre-tokens of each batch are inserted into a trie. The best forward score is computed once per shared
prefix, each terminal node stores the token count of its best path, and the pre-token counts are summed per text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, nullif

from airside.llm.frames import sanitise_text, with_computed_columns
from airside.llm.lattice import SegmentationLattice, PieceVocabulary
from airside.llm.vocabularies import read_pieces
from airside.llm.words import split_before_spaces

# Scores are summed as integer multiples of this unit, so that ties do not depend on summation order.
SCORE_UNIT = 2.0**-24


def count_tokens(
    docs: DataFrame, pieces_path: str | None = None, text_column: str = "text"
) -> DataFrame:
    """Add or overwrite ``n_tokens`` and ``log_probability`` for the most likely segmentation of each full text.

    As in SentencePiece, each text gets a leading space and unknown characters use byte fallback. Ties go to the
    segmentation with the fewest tokens. A null or empty text has 0 tokens and log-probability 0. Rows are processed
    independently, so duplicate rows get equal counts and empty input stays empty. No shuffle is needed.
    """
    vocabulary = read_pieces(pieces_path)
    pieces = PieceVocabulary(vocabulary)
    scores = np.round(np.array(list(vocabulary.values())) / SCORE_UNIT).astype(np.int64)

    def count_batch(batch: pa.RecordBatch) -> dict:
        pre_tokens = split_before_spaces(batch["text"])
        distinct_pre_tokens, inverse_indices = pre_tokens.distinct()
        best_scores, n_tokens = SegmentationLattice(distinct_pre_tokens, pieces).best(
            scores
        )
        return {
            "n_tokens": pre_tokens.sum_per_text(n_tokens[inverse_indices]),
            "log_probability": pre_tokens.sum_per_text(best_scores[inverse_indices])
            * SCORE_UNIT,
        }

    text = concat(lit(" "), nullif(sanitise_text(text_column), lit("")))
    return with_computed_columns(
        docs, lambda: count_batch, "n_tokens bigint, log_probability double", text=text
    )
