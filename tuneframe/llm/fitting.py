"""Gradient descent for small models trained on a bounded sample of labelled rows."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def minimize(
    weights: Weights,
    grad_fn: Callable[[Weights], Weights],
    steps: int,
    lr: float,
    l2: float,
) -> Weights:
    """Run `steps` iterations of Adam with L2 regularization and linear learning rate decay, and return the weights."""
    weights = dict(weights)
    first_moment = dict.fromkeys(weights, 0.0)
    second_moment = dict.fromkeys(weights, 0.0)
    for step in range(1, steps + 1):
        step_size = (
            lr * (1 - (step - 1) / steps) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        for name, grad in grad_fn(weights).items():
            grad = grad + l2 * weights[name]
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * grad
            second_moment[name] = 0.999 * second_moment[name] + 0.001 * grad**2
            weights[name] = weights[name] - step_size * first_moment[name] / (
                np.sqrt(second_moment[name]) + 1e-8
            )
    return weights
