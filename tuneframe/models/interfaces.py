"""Protocols for user-supplied models, and a per-worker cache that reuses a model across tasks.

Operators take a *factory*, a picklable zero-argument function, so that weights are loaded on the executors
and never serialized with the query plan. All arrays have one row per example; the attention mask is 0 on padding.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from typing import Generic, Protocol, TypeVar

import numpy as np

from tuneframe.settings import GenerationSettings

Model = TypeVar("Model")

_model_cache: dict[str, object] = {}


class Generator(Protocol):
    def generate(
        self,
        input_ids: np.ndarray,
        attention_mask: np.ndarray,
        seeds: np.ndarray,
        settings: GenerationSettings,
    ) -> Sequence[Sequence[int]]:
        """Generate completions for left-padded prompts, returning each padded prompt followed by its new token ids.

        Each row must be sampled with its own seed, so that its output does not depend on batching.
        """


class Scorer(Protocol):
    def score(
        self, input_ids: np.ndarray, attention_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next-token loss and predicted token id at every position but the last of right-padded rows."""


class CachedModel(Generic[Model]):
    """A model that is loaded lazily on each worker and cached until a different model is requested."""

    def __init__(self, factory: Callable[[], Model]) -> None:
        self._factory = factory
        self._name = uuid.uuid4().hex

    def get(self) -> Model:
        if self._name not in _model_cache:
            _model_cache.clear()
            _model_cache[self._name] = self._factory()
        return _model_cache[self._name]
