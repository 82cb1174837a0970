"""Generation from a model whose next-token distribution depends only on the previous token's slot."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tuneframe.settings import GenerationSettings

# Each decoding step runs a fixed number of array operations, so large batches amortize the overhead.
PROMPTS_PER_DRAW = 2048


@dataclass(frozen=True)
class SlotSampler:
    """A batched inverse-CDF sampler for distributions that are already filtered by top-k and top-p.

    The CDFs of all slots are concatenated into one sorted array. The interval for `tokens[i]` begins at `starts[i]`,
    which is its slot plus the cumulative probability of the preceding tokens in that slot. Sampling is therefore a
    single binary search for `slot + uniform`.
    """

    starts: np.ndarray
    tokens: np.ndarray
    n_slots: int
    end_id: int

    def generate(
        self,
        input_ids: np.ndarray,
        attention_mask: np.ndarray,
        seeds: np.ndarray,
        settings: GenerationSettings,
    ) -> list[np.ndarray]:
        max_new_tokens = settings.max_new_tokens
        prompt_length = input_ids.shape[1]
        # Use 32 random bits so that `slot + uniform` is exact and cannot round up into the next slot.
        uniforms = (
            np.stack(
                [
                    np.random.default_rng(seed).integers(2**32, size=max_new_tokens)
                    for seed in seeds
                ]
            )
            / 2**32
        )
        has_candidates = np.isin(np.arange(self.n_slots), self.starts)
        output = np.pad(input_ids, ((0, 0), (0, max_new_tokens)))
        lengths = np.full(len(output), prompt_length)
        active_rows = np.arange(len(output))
        for step in range(max_new_tokens):
            active_rows = active_rows[
                has_candidates[
                    output[active_rows, prompt_length + step - 1] % self.n_slots
                ]
            ]
            search_keys = (
                output[active_rows, prompt_length + step - 1] % self.n_slots
                + uniforms[active_rows, step]
            )
            next_tokens = self.tokens[
                np.searchsorted(self.starts, search_keys, side="right") - 1
            ]
            output[active_rows, prompt_length + step] = next_tokens
            lengths[active_rows] += 1
            active_rows = active_rows[next_tokens != self.end_id]
        return [row[:length] for row, length in zip(output, lengths)]
