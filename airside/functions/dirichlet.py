"""The per-document E-step of variational latent Dirichlet allocation (Hoffman, Blei and Bach, 2010).

Inference is vectorised over a batch of sparse documents. Each document's result depends only on its own
terms, so batching does not affect the output.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-3


def exp_digamma(x: np.ndarray) -> np.ndarray:
    """Compute ``exp(digamma(x))`` for positive values, using six recurrence steps and the asymptotic series."""
    shifted = x + 6
    inv_sq = 1 / (shifted * shifted)
    # Sum the six reciprocals of the recurrence in pairs that share the numerator 2x + 5.
    base_denom = x * (x + 5)
    correction = (2 * x + 5) * (
        1 / base_denom + 1 / (base_denom + 4) + 1 / (base_denom + 6)
    )
    return shifted * np.exp(
        -0.5 / shifted
        - inv_sq * (1 / 12 - inv_sq * (1 / 120 - inv_sq / 252))
        - correction
    )


def exp_dirichlet_expectation(pseudo_counts: np.ndarray) -> np.ndarray:
    """Compute ``exp(E[log p(term | topic)])`` from one model's pseudo-counts. Both have shape (terms, topics)."""
    return exp_digamma(pseudo_counts) / exp_digamma(pseudo_counts.sum(axis=0))


def infer(
    slot_lists: pa.ListArray, weight_lists: pa.ListArray, affinity: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Infer topic distributions from each document's term indices (rows of ``affinity``) and term weights.

    Returns the distributions, the flattened term indices, and each term's weight allocated across topics.
    """
    lengths = slot_lists.value_lengths().fill_null(0).to_numpy()
    term_indices = slot_lists.flatten().to_numpy()
    weights = weight_lists.flatten().to_numpy()
    exp_elog_beta = affinity.T.take(term_indices, axis=1)
    gamma = _infer_document_topics(lengths, exp_elog_beta, weights)
    return (
        (gamma / sum(gamma)).T,
        term_indices,
        _allocate_term_weights(gamma, lengths, exp_elog_beta, weights).T,
    )


def _allocate_term_weights(
    gamma: np.ndarray,
    lengths: np.ndarray,
    exp_elog_beta: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Allocate each term's weight across topics. Topics are on the first axis so that summing over them is fast."""
    allocations = np.repeat(exp_digamma(gamma), lengths, axis=1)
    allocations *= exp_elog_beta
    allocations *= weights / sum(allocations)
    return allocations


def _infer_document_topics(
    lengths: np.ndarray, exp_elog_beta: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Update each document's variational topic parameters (gamma) until convergence, skipping converged documents."""
    n_topics = len(exp_elog_beta)
    gamma = np.ones((n_topics, len(lengths)))
    active_docs = np.flatnonzero(lengths)
    lengths = lengths[lengths > 0]
    for _ in range(_MAX_ITERATIONS):
        if not len(active_docs):
            break
        old_gamma = gamma.take(active_docs, axis=1)
        starts = np.cumsum(lengths) - lengths
        new_gamma = 1 / n_topics + np.add.reduceat(
            _allocate_term_weights(old_gamma, lengths, exp_elog_beta, weights),
            starts,
            axis=1,
        )
        gamma[:, active_docs] = new_gamma
        unconverged = sum(np.abs(new_gamma - old_gamma)) > _TOLERANCE * n_topics
        active_terms = np.flatnonzero(np.repeat(unconverged, lengths))
        active_docs = active_docs[unconverged]
        lengths = lengths[unconverged]
        exp_elog_beta = exp_elog_beta.take(active_terms, axis=1)
        weights = weights[active_terms]
    return gamma
