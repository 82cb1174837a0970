"""Span tagging with a conditional random field (CRF) over word shape features.

A word shape maps uppercase letters to X, other letters to x and digits to d: `Ann.Lee7` becomes `Xxx.Xxxd`. A token's
features are its shape, the adjacent shapes, and nearby cue words that were frequent in training, such as `Dr` or `key`.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tuneframe.llm import characters, crf
from tuneframe.llm.fitting import Weights
from tuneframe.llm.texts import to_python_strings

# Token delimiters in addition to whitespace. A period or colon is only a delimiter at the end of a token.
_SEPARATORS = "\"',;<>[]{}|!?=*&%$#"

_MIN_CUE_COUNT = 3
_CHAIN_TOKENS, _MAX_CHAIN_TOKENS = 256, 16_384
_SHAPE_OFFSETS = (-1, 0, 1)
_WORD_OFFSETS = (-2, -1, 0)


class Span(NamedTuple):
    """A labelled text span with code point offsets; `end` is exclusive."""

    kind: str
    start: int
    end: int


class Tokens:
    """The flattened tokens of a batch of texts, with their word shapes and CRF chain boundaries.

    Each line is a chain. To keep very long lines from slowing down a batch, chains are also split roughly every
    `_CHAIN_TOKENS` tokens, between two plain lowercase words, and unconditionally every `_MAX_CHAIN_TOKENS` tokens.
    """

    def __init__(self, texts: list[str]):
        code_points, self.offsets = characters.to_code_points(texts)
        char_shapes = _build_shape_table().take(code_points, mode="clip")
        in_token = char_shapes != ord(" ")
        in_token[:-1] &= in_token[1:] | (
            (char_shapes[:-1] != ord(".")) & (char_shapes[:-1] != ord(":"))
        )
        self.starts, self.ends = characters.find_runs(in_token)
        self.words = characters.hash_runs(
            code_points | np.uint32(32), in_token, self.starts, self.ends
        )

        value_offsets = np.concatenate([[0], np.cumsum(self.ends - self.starts)])
        buffers = [
            None,
            pa.py_buffer(value_offsets),
            pa.py_buffer(char_shapes[in_token]),
        ]
        encoded_shapes = pa.Array.from_buffers(
            pa.large_string(), len(self.starts), buffers
        ).dictionary_encode()
        self.shapes = to_python_strings(encoded_shapes.dictionary)
        self.shape_numbers = encoded_shapes.indices.to_numpy()

        tokens_per_line = np.diff(
            self.starts.searchsorted(np.flatnonzero(code_points == ord("\n"))),
            prepend=0,
        )
        self.n_before = characters.concat_ranges(
            np.zeros_like(tokens_per_line), tokens_per_line
        )
        self.n_after = tokens_per_line.repeat(tokens_per_line) - self.n_before - 1

    def chain_lengths(self) -> np.ndarray:
        is_lowercase = np.array([not shape.strip("x") for shape in self.shapes], bool)[
            self.shape_numbers
        ]
        split_points = np.flatnonzero(
            is_lowercase & np.roll(is_lowercase, 1) & (self.n_before >= _CHAIN_TOKENS)
        )
        _, first_per_chunk = np.unique(
            split_points - self.n_before[split_points] % _CHAIN_TOKENS,
            return_index=True,
        )
        is_chain_start = self.n_before % _MAX_CHAIN_TOKENS == 0
        is_chain_start[split_points[first_per_chunk]] = True
        return np.diff(np.flatnonzero(is_chain_start), append=len(is_chain_start))

    def beside(self, values: np.ndarray, offset: int, fill_value: int) -> np.ndarray:
        """Return the value at `offset` from each token, or `fill_value` if that position is outside its line."""
        in_bounds = self.n_after >= offset if offset > 0 else self.n_before >= -offset
        return np.where(in_bounds, np.roll(values, -offset), fill_value)


@dataclass(frozen=True)
class Vocabulary:
    """The shape feature index (`traits`) and sorted cue word hashes (`cues`) built from the training data."""

    traits: dict[str, int]
    cues: np.ndarray

    @classmethod
    def of(cls, tokens: Tokens) -> Vocabulary:
        shape_features = sorted(
            {
                name
                for shape in [*tokens.shapes, ""]
                for name in _extract_shape_features(shape)
            }
        )
        words, counts = np.unique(tokens.words, return_counts=True)
        return cls(
            {name: i for i, name in enumerate(shape_features)},
            words[counts >= _MIN_CUE_COUNT],
        )

    @property
    def n_features(self) -> int:
        return len(_SHAPE_OFFSETS) * (len(self.traits) + 1) + len(_WORD_OFFSETS) * (
            len(self.cues) + 1
        )

    def features(self, tokens: Tokens) -> list[crf.Features]:
        """Build one feature group per offset. Each has its own id range, whose last id means out-of-vocabulary."""
        n_shape_features = len(self.traits)
        n_cues = len(self.cues)
        feature_ids = np.array(
            [
                [
                    self.traits.get(f, n_shape_features)
                    for f in _extract_shape_features(shape)
                ]
                for shape in [*tokens.shapes, ""]
            ]
        )
        cue_ids = self.cues.searchsorted(tokens.words)
        cue_ids[np.append(self.cues, np.uint64(0))[cue_ids] != tokens.words] = n_cues

        groups, base_id = [], 0
        for offset in _SHAPE_OFFSETS:
            groups.append(
                crf.Features(
                    base_id + feature_ids,
                    tokens.beside(tokens.shape_numbers, offset, len(tokens.shapes)),
                )
            )
            base_id += n_shape_features + 1
        for offset in _WORD_OFFSETS:
            groups.append(
                crf.Features(
                    base_id + np.arange(n_cues + 1)[:, None],
                    tokens.beside(cue_ids, offset, n_cues),
                )
            )
            base_id += n_cues + 1
        return groups


@dataclass(frozen=True)
class ShapeTagger:
    """A trained tagger with BIO labels: 0 is outside any span, and kind k uses 2k + 1 (begin) and 2k + 2 (inside)."""

    kinds: list[str]
    vocabulary: Vocabulary
    weights: Weights

    @classmethod
    def train(cls, texts: list[str], spans: list[list[Span]]) -> ShapeTagger:
        """Train on texts and their annotated spans. A token is labelled as part of a span if it overlaps it."""
        tokens = Tokens(texts)
        kinds = sorted({span.kind for text_spans in spans for span in text_spans})
        labels = np.zeros(len(tokens.starts), np.int64)
        for text, offset, text_spans in zip(texts, tokens.offsets, spans):
            for kind, start, end in text_spans:
                first = tokens.ends.searchsorted(offset + max(start, 0), side="right")
                stop = tokens.starts.searchsorted(offset + min(end, len(text)))
                labels[first:stop] = (
                    2 * kinds.index(kind) + 1 + (np.arange(first, stop) > first)
                )
        vocabulary = Vocabulary.of(tokens)
        weight_shape = (vocabulary.n_features, 2 * len(kinds) + 1)
        return cls(
            kinds,
            vocabulary,
            crf.train(
                vocabulary.features(tokens),
                tokens.chain_lengths(),
                labels,
                weight_shape,
            ),
        )

    def tag(self, texts: list[str]) -> list[list[Span]]:
        """Predict the spans of each text, ordered by position. Spans never cross a line break."""
        tokens = Tokens(texts)
        scores = crf.emission_scores(self.weights, self.vocabulary.features(tokens))
        labels = crf.viterbi(self.weights, scores, tokens.chain_lengths())
        kind_ids = (labels - 1) // 2
        continues_span = (
            (labels > 0)
            & (labels % 2 == 0)
            & (kind_ids == tokens.beside(kind_ids, -1, -1))
        )
        first_tokens, last_tokens = (
            np.flatnonzero((labels > 0) & ~mask)
            for mask in (continues_span, np.roll(continues_span, -1))
        )

        spans: list[list[Span]] = [[] for _ in texts]
        for k, start, end in zip(
            kind_ids[first_tokens],
            tokens.starts[first_tokens],
            tokens.ends[last_tokens],
        ):
            row = tokens.offsets.searchsorted(start, side="right") - 1
            spans[row].append(
                Span(
                    self.kinds[k],
                    int(start - tokens.offsets[row]),
                    int(end - tokens.offsets[row]),
                )
            )
        return spans


def _extract_shape_features(shape: str) -> list[str]:
    """Extract the collapsed shape, character set, bucketed run count, length and digit count, and an `@` flag."""
    collapsed = re.sub(r"(.)\1++", r"\1", shape)
    n_digits = shape.count("d")
    return [
        f"short {collapsed if len(collapsed) <= 9 else '...'}",
        f"set {''.join(sorted(set(collapsed)))}",
        f"changes {min(len(collapsed).bit_length(), 5)}",
        f"length {min(len(shape).bit_length(), 6)}",
        f"digits {n_digits if n_digits <= 4 else min(n_digits // 4 * 4 + 1, 21)}",
        f"at {'@' in collapsed}",
    ]


@cache
def _build_shape_table() -> np.ndarray:
    def get_shape_code(character: str) -> int:
        if character.isdigit():
            return ord("d")
        if character.isalpha():
            return ord("X" if character.isupper() else "x")
        return ord(
            character
            if "!" <= character <= "~" and character not in _SEPARATORS
            else " "
        )

    return characters.build_class_table(get_shape_code)
