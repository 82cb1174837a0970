"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

A passage x is encoded as h = tanh(xE + e). Its attention is the softmax, over the passages of its document, of
(tanh(hV) * sigmoid(hU)) . w. The document's score is a logistic function of its attention-weighted mean of h.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tuneframe.llm.fitting import Weights, minimize
from tuneframe.llm.passages import PassageBags

_HIDDEN, _ATTENTION = 24, 12
_STEPS = 400
_DOCUMENTS_PER_STEP = 128
_RATE = 0.04
_L2 = 1e-4


class ForwardPass(NamedTuple):
    """Forward pass activations. The first four fields are per passage and the last two are per document."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


def forward(weights: Weights, bags: PassageBags) -> ForwardPass:
    def reduce_per_bag(reduction: np.ufunc, values: np.ndarray) -> np.ndarray:
        return np.repeat(reduction.reduceat(values, bags.starts), bags.sizes)

    encoded = np.tanh(bags.features @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(encoded @ weights["content"])
    gate = _sigmoid(encoded @ weights["gate"])
    logits = (content * gate) @ weights["attention"]
    exp_logits = np.exp(logits - reduce_per_bag(np.maximum, logits))
    attention = exp_logits / reduce_per_bag(np.add, exp_logits)
    pooled = np.add.reduceat(attention[:, None] * encoded, bags.starts)
    score = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
    return ForwardPass(encoded, content, gate, attention, pooled, score)


def gradient(weights: Weights, bags: PassageBags, labels: np.ndarray) -> Weights:
    """Compute the gradient of the mean cross-entropy loss over documents."""
    encoded, content, gate, attention, pooled, score = forward(weights, bags)
    error = (score - labels) / len(labels)
    weighted_error = attention * np.repeat(error, bags.sizes)
    grad_logits = weighted_error * (
        encoded @ weights["output"] - np.repeat(pooled @ weights["output"], bags.sizes)
    )
    grad_gated = np.outer(grad_logits, weights["attention"])
    grad_content = grad_gated * gate * (1 - content**2)
    grad_gate = grad_gated * content * gate * (1 - gate)
    grad_encoded = (
        np.outer(weighted_error, weights["output"])
        + grad_content @ weights["content"].T
        + grad_gate @ weights["gate"].T
    )
    grad_encoded *= 1 - encoded**2
    return {
        "encoder": bags.features.T @ grad_encoded,
        "encoder_bias": grad_encoded.sum(axis=0),
        "content": encoded.T @ grad_content,
        "gate": encoded.T @ grad_gate,
        "attention": (content * gate).T @ grad_logits,
        "output": pooled.T @ error,
        "output_bias": error.sum(keepdims=True),
    }


def fit(bags: PassageBags, labels: np.ndarray, seed: int) -> Weights:
    """Fit weights on document-level labels. With no labels, the returned weights score every document 0.5."""
    rng = np.random.default_rng(seed)
    weights = {
        "encoder": rng.normal(0, 0.1, (bags.features.shape[1], _HIDDEN)),
        "encoder_bias": np.zeros(_HIDDEN),
        "content": rng.normal(0, 0.3, (_HIDDEN, _ATTENTION)),
        "gate": rng.normal(0, 0.3, (_HIDDEN, _ATTENTION)),
        "attention": rng.normal(0, 0.3, _ATTENTION),
        "output": np.zeros(_HIDDEN),
        "output_bias": np.zeros(1),
    }
    if not len(labels):
        return weights

    # Mean-centre the features for faster convergence; the shift is folded into the encoder bias after training.
    feature_means = bags.features.mean(axis=0)
    centred_bags = PassageBags(bags.features - feature_means, bags.sizes)

    def minibatch_gradient(params: Weights) -> Weights:
        batch_indices = rng.choice(
            len(labels), min(len(labels), _DOCUMENTS_PER_STEP), replace=False
        )
        return gradient(params, centred_bags.take(batch_indices), labels[batch_indices])

    weights = minimize(weights, minibatch_gradient, _STEPS, _RATE, _L2)
    return weights | {
        "encoder_bias": weights["encoder_bias"] - feature_means @ weights["encoder"]
    }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
