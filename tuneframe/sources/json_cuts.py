"""Split a JSON file of any size into independently parseable parts, without heuristics.

Each byte block is summarised independently for both possible start states: outside a string and inside one. A summary
records the brackets the block closes and opens, the number of commas at the shallowest comma depth, and the offset of
the first such comma. A sequential pass over a file's summaries then resolves each block's actual start state and the
brackets open at that comma. These commas are the split points.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_QUOTE, _COMMA = b'",'
_STRUCTURAL_BYTE_MASK = bytes(byte in b'",[]{}' for byte in range(256))
_DEPTH_DELTA = np.array(
    [(byte in b"[{") - (byte in b"]}") for byte in range(256)], np.int8
)


class FilePart(NamedTuple):
    """A file byte range, the prefix and suffix that make it standalone JSON, and the number of preceding elements."""

    start: int
    length: int
    opening: str
    closing: str
    first_ordinal: int


def summarise_block(file: pa.NativeFile, start: int, length: int) -> dict:
    """Return a block's first non-whitespace character, quote count, end offset and nesting for both start states."""
    block = file.read_at(length, start)
    first_char = block.lstrip(b" \t\r\n")[:1].decode("latin-1")
    if _is_escaped(file, start):
        block = b"_" + block[1:]
    block = block.replace(b"\\\\", b"__").replace(b'\\"', b"__")

    offsets = np.flatnonzero(
        np.frombuffer(block.translate(_STRUCTURAL_BYTE_MASK), bool)
    )
    tokens = np.frombuffer(block, np.uint8)[offsets]
    is_quote = tokens == _QUOTE
    quote_parity = np.logical_xor.accumulate(is_quote)
    unquoted_masks = (
        ~is_quote & (quote_parity == starts_in_string)
        for starts_in_string in (False, True)
    )
    nesting_by_state = [
        _summarise_nesting(tokens[mask], start + offsets[mask])
        for mask in unquoted_masks
    ]
    return {
        "first": first_char,
        "n_quotes": int(is_quote.sum()),
        "end": start + length,
        "readings": nesting_by_state,
    }


def plan_parts(summaries: Iterable[dict]) -> Iterator[FilePart]:
    """Yield a file's parts from all its block summaries, in order. The file is valid JSON if every part is valid.

    A potentially valid array is split only between top-level elements, so each part is a subarray; an empty part
    indicates an extra comma. Any other file only needs validation and is split at commas of any depth, so that a
    truncated file or an array nested in an object does not end up as one large part.
    """
    first_char = ""
    in_string = False
    stack = ""
    end = 0
    commas = []
    for summary in summaries:
        nesting = summary["readings"][in_string]
        if "comma" in nesting:
            commas.append(
                (
                    nesting["comma"],
                    nesting["n_commas"],
                    _update_bracket_stack(stack, *nesting["before_comma"]),
                )
            )
        first_char = first_char or summary["first"]
        stack = _update_bracket_stack(stack, *nesting["whole"])
        end = summary["end"]
        in_string ^= summary["n_quotes"] % 2 == 1

    if first_char == "[" and not stack and not in_string:
        split_points = (
            (offset, n, "]", "[")
            for offset, n, open_brackets in commas
            if open_brackets == "["
        )
    else:
        split_points = (
            (offset, n, *_split_suffix_and_prefix(open_brackets))
            for offset, n, open_brackets in commas
        )
    start = 0
    opening = ""
    first_ordinal = 0
    n_commas_seen = 0
    for offset, n_commas, closing, next_opening in split_points:
        yield FilePart(start, offset - start, opening, closing, first_ordinal)
        start = offset + 1
        opening = next_opening
        first_ordinal = n_commas_seen + 1
        n_commas_seen = n_commas_seen + n_commas
    yield FilePart(start, end - start, opening, "", first_ordinal)


def _is_escaped(file: pa.NativeFile, offset: int) -> bool:
    """Return whether an odd number of backslashes immediately precedes `offset`."""
    lookback = 64
    while True:
        preceding = file.read_at(min(lookback, offset), max(offset - lookback, 0))
        n_backslashes = len(preceding) - len(preceding.rstrip(b"\\"))
        if n_backslashes < lookback:
            return n_backslashes % 2 == 1
        lookback *= 8


def _summarise_nesting(tokens: np.ndarray, offsets: np.ndarray) -> dict:
    """Compute the bracket stack changes from unquoted tokens, both in total and up to the first shallowest comma."""
    depth = np.cumsum(_DEPTH_DELTA[tokens], dtype=np.int64)

    def get_stack_delta(n_tokens: int) -> tuple[int, str]:
        suffix_min_depth = np.minimum.accumulate(depth[:n_tokens][::-1])[::-1]
        is_unclosed = (_DEPTH_DELTA[tokens[:n_tokens]] > 0) & (
            depth[:n_tokens] == suffix_min_depth
        )
        return (
            -int(suffix_min_depth.min(initial=0)),
            tokens[:n_tokens][is_unclosed].tobytes().decode(),
        )

    nesting = {"whole": get_stack_delta(len(tokens))}
    comma_indices = np.flatnonzero(tokens == _COMMA)
    if len(comma_indices):
        shallowest = comma_indices[depth[comma_indices] == depth[comma_indices].min()]
        first = shallowest[0]
        nesting |= {
            "comma": int(offsets[first]),
            "n_commas": len(shallowest),
            "before_comma": get_stack_delta(first),
        }
    return nesting


def _update_bracket_stack(stack: str, n_closed: int, opened: str) -> str:
    return stack[: max(len(stack) - n_closed, 0)] + opened


def _split_suffix_and_prefix(stack: str) -> tuple[str, str]:
    """Return the suffix and prefix for the parts around a split. A placeholder value preserves the comma in both."""
    placeholder = ',"":0' if stack.endswith("{") else ",0"
    return (
        placeholder + stack[::-1].translate(str.maketrans("[{", "]}")),
        stack.replace("{", '{"":') + "0,",
    )
