"""Expressions on arrays of token ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The label that trainers exclude from the loss.
IGNORE_INDEX = -100


def pad(ids: Column, width: Column, pad_value: int, side: str) -> Column:
    """Pad the ids to `width` on the 'left' or 'right' side."""
    if side not in ("left", "right"):
        raise ValueError(f"side must be 'left' or 'right', got {side!r}")
    padding = F.array_repeat(F.lit(pad_value), width - F.array_size(ids))
    return F.concat(padding, ids) if side == "left" else F.concat(ids, padding)


def attention_mask(ids: Column, width: Column, side: str) -> Column:
    """Build a mask with 1 for each token and 0 for each padding position added by `pad`."""
    return pad(F.array_repeat(F.lit(1), F.array_size(ids)), width, 0, side)


def slice_after_prompt(ids: Column, prompt_width: Column, max_tokens: int) -> Column:
    """Return up to `max_tokens` ids after the prompt, or null if `prompt_width` is null or negative."""
    start = F.least(prompt_width, F.array_size(ids)) + 1
    return F.when(prompt_width >= 0, F.slice(ids, start.cast("int"), max_tokens))


def truncate_after_eos(ids: Column, end_id: int) -> Column:
    """Truncate the ids after the first EOS token, or return them unchanged if there is none."""
    eos_pos = F.array_position(ids, end_id).cast("int")
    return F.when(eos_pos > 0, F.slice(ids, 1, eos_pos)).otherwise(ids)


def next_token_ids(ids: Column) -> Column:
    """Drop the first id so that entry i is the next-token target for `ids[i]`."""
    return F.slice(ids, 2, F.array_size(ids))
