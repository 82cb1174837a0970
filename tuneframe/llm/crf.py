"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) over batches of sequences.

The tokens of all sequences are concatenated. Each recursion step is vectorized across sequences at that position.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tuneframe.llm.fitting import Weights, minimize

_STEPS, _RATE, _L2 = 80, 0.3, 2e-5


class Features(NamedTuple):
    """Deduplicated features: `table[rows[i]]` holds the feature indices of token i."""

    table: np.ndarray
    rows: np.ndarray


def emission_scores(weights: Weights, features: list[Features]) -> np.ndarray:
    """Compute the emission score of each label for each token."""
    return sum(
        weights["emission"][table].sum(axis=1).take(rows, axis=0)
        for table, rows in features
    )


def viterbi(weights: Weights, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each token's label on the highest-scoring path through its sequence. Ties go to the lower label."""
    steps = _token_indices_by_position(lengths)
    transition = weights["transition"]
    trellis: list[np.ndarray] = []
    for tokens in steps:
        if trellis:
            incoming_scores = (
                trellis[-1][:, None, : len(tokens)] + transition[:, :, None]
            ).max(axis=0)
        else:
            incoming_scores = weights["start"][:, None]
        trellis.append(
            np.add(incoming_scores, scores.take(tokens, axis=0).T, order="C")
        )

    labels = np.zeros(len(scores), np.int64)
    next_labels = np.empty(0, np.int64)
    for tokens, path_scores in zip(reversed(steps), reversed(trellis)):
        path_scores[:, : len(next_labels)] += transition.take(next_labels, axis=1)
        labels[tokens] = next_labels = path_scores.argmax(axis=0)
    return labels


def gradient(
    weights: Weights, features: list[Features], lengths: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the per-token negative log-likelihood gradient (expected minus observed counts) by forward-backward."""
    steps = _token_indices_by_position(lengths)
    scores = emission_scores(weights, features)
    emission = np.exp(scores - scores.max(axis=1, keepdims=True))
    transition = np.exp(weights["transition"])

    forward = np.empty_like(emission)
    scale = np.empty((len(emission), 1))
    for position, tokens in enumerate(steps):
        unnormalized = emission[tokens] * (
            forward[tokens - 1] @ transition if position else np.exp(weights["start"])
        )
        scale[tokens] = unnormalized.sum(axis=1, keepdims=True)
        forward[tokens] = unnormalized / scale[tokens]

    backward = np.ones_like(emission)
    grad_transition = np.zeros_like(transition)
    for tokens in reversed(steps[1:]):
        backward_message = emission[tokens] * backward[tokens] / scale[tokens]
        backward[tokens - 1] = backward_message @ transition.T
        grad_transition += transition * (forward[tokens - 1].T @ backward_message)
        np.subtract.at(grad_transition, (labels[tokens - 1], labels[tokens]), 1)

    grad_scores = forward * backward
    grad_scores[np.arange(len(labels)), labels] -= 1
    grad_emission = np.zeros_like(weights["emission"])
    for table, rows in features:
        grad_rows = np.column_stack(
            [np.bincount(rows, column, len(table)) for column in grad_scores.T]
        )
        np.add.at(grad_emission, table, grad_rows[:, None])
    totals = {
        "emission": grad_emission,
        "transition": grad_transition,
        "start": grad_scores[steps[0]].sum(axis=0),
    }
    return {name: total / len(labels) for name, total in totals.items()}


def train(
    features: list[Features],
    lengths: np.ndarray,
    labels: np.ndarray,
    shape: tuple[int, int],
) -> Weights:
    """Fit L2-regularized maximum likelihood weights for `shape` (features, labels); all zero if there are no tokens."""
    n_labels = shape[1]
    weights = {
        "emission": np.zeros(shape),
        "transition": np.zeros((n_labels, n_labels)),
        "start": np.zeros(n_labels),
    }
    if len(labels):
        weights = minimize(
            weights,
            lambda params: gradient(params, features, lengths, labels),
            _STEPS,
            _RATE,
            _L2,
        )
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _token_indices_by_position(lengths: np.ndarray) -> list[np.ndarray]:
    """For each position, return the token indices of all sequences that reach it, longest sequence first."""
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    n_active = (-lengths[order]).searchsorted(-np.arange(lengths.max(initial=0)))
    return [starts[:n] + position for position, n in enumerate(n_active.tolist())]
