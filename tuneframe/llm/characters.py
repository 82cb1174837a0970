"""Vectorized word segmentation and hashing over arrays of Unicode code points."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Unicode planes 0 to 3 contain every letter and digit.
_CLASS_TABLE_SIZE = 0x40000


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the newline-terminated texts, and start offsets plus the total length."""
    code_points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4")
    return code_points, np.cumsum([0, *(len(text) + 1 for text in texts)])


def build_class_table(classify: Callable[[str], int]) -> np.ndarray:
    """Build a lookup table with one class byte per code point. Index it with `take(code_points, mode="clip")`."""
    return np.fromiter(
        map(classify, map(chr, range(_CLASS_TABLE_SIZE))), np.uint8, _CLASS_TABLE_SIZE
    )


def find_runs(
    mask: np.ndarray, singleton_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of runs of True. Each position set in `singleton_mask` is its own run."""
    mergeable = mask if singleton_mask is None else mask & ~singleton_mask
    continues_run = np.concatenate([[False], mergeable[:-1] & mergeable[1:], [False]])
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def hash_runs(
    code_points: np.ndarray, mask: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each run's code points, independent of the run's position."""
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    offsets = np.cumsum(lengths) - lengths
    # The uint8 cumulative sum resets to zero at each run, giving each code point's index in its run modulo 256.
    increments = np.ones(lengths.sum(), np.uint8)
    increments[offsets] = np.concatenate([[0], 1 - lengths[:-1]]).astype(np.uint8)
    terms = mix64(np.arange(1, 257, dtype=np.uint64)).take(
        np.cumsum(increments, dtype=np.uint8)
    )
    terms *= code_points[mask]
    return mix64(np.add.reduceat(terms, offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )
