"""Deterministic stub models that need no weights.

Use them to dry-run a job at full scale and validate its results before paying for accelerators.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tuneframe.models.tokenizers import END_OF_TEXT
from tuneframe.settings import GenerationSettings


@dataclass(frozen=True)
class ReverseGenerator:
    """Generates the prompt's token ids in reverse order, followed by the EOS token."""

    end_id: int = END_OF_TEXT

    def generate(
        self,
        input_ids: np.ndarray,
        attention_mask: np.ndarray,
        seeds: np.ndarray,
        settings: GenerationSettings,
    ) -> list[np.ndarray]:
        return [
            np.append(
                row,
                np.append(row[mask == 1][::-1], self.end_id)[: settings.max_new_tokens],
            )
            for row, mask in zip(input_ids, attention_mask)
        ]


@dataclass(frozen=True)
class EchoGenerator:
    """Generates the prompt's token ids in their original order, followed by the EOS token."""

    end_id: int = END_OF_TEXT

    def generate(
        self,
        input_ids: np.ndarray,
        attention_mask: np.ndarray,
        seeds: np.ndarray,
        settings: GenerationSettings,
    ) -> list[np.ndarray]:
        return [
            np.concatenate([row, row[mask == 1], [self.end_id]])
            for row, mask in zip(input_ids, attention_mask)
        ]


class RepeatScorer:
    """Predicts that every token repeats. Losses are multiples of 0.25, so they sum exactly in any order."""

    def score(
        self, input_ids: np.ndarray, attention_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        current_ids = input_ids[:, :-1]
        next_ids = input_ids[:, 1:]
        return ((31 * current_ids + next_ids) % 8 + 1) / 4, current_ids
