"""Language-agnostic splitting of texts into passages, with a fixed-length feature vector per passage."""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tuneframe.llm.characters import mix64, concat_ranges
from tuneframe.llm.texts import to_python_strings

_LENGTH_BIN_EDGES = (2, 3, 4, 5, 7, 9, 12, 16, 24)
_LAST_CHAR_CLASSES = (
    b".",
    b",;:",
    b"!?",
    b"\"')]",
    b"0123456789",
    b"#$%&*+-/<=>@[\\^_`{|}~(",
)
_PUNCTUATION = ".,;:?\"'()"
_WORD_BUCKETS = 64

# Cardinality of each word feature: length bin, case, last character class, alphabetic flag and hash bucket.
_WORD_FEATURE_SIZES = (
    len(_LENGTH_BIN_EDGES) + 1,
    4,
    len(_LAST_CHAR_CLASSES) + 1,
    2,
    _WORD_BUCKETS,
)

# Word feature frequencies, plus three repetition rates and the passage length.
N_FEATURES = sum(_WORD_FEATURE_SIZES) + 4


@dataclass(frozen=True)
class PassageBags:
    """Passages grouped by document: `features` has one row per passage, `sizes` the passage count per document."""

    features: np.ndarray
    sizes: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    def take(self, doc_indices: np.ndarray) -> PassageBags:
        return PassageBags(
            self.features[
                concat_ranges(self.starts[doc_indices], self.sizes[doc_indices])
            ],
            self.sizes[doc_indices],
        )


def featurize_passages(texts: pa.Array, passage_words: int) -> PassageBags:
    """Split each text evenly into passages of at most `passage_words` words and compute their features.

    All features are in [0, 1]. A text with no words yields a single all-zero passage.
    """
    word_lists = pc.utf8_split_whitespace(texts)
    is_non_empty = pc.not_equal(word_lists.flatten(), "")
    encoded_words = word_lists.flatten().filter(is_non_empty).dictionary_encode()
    word_ids = encoded_words.indices.to_numpy().astype(np.int64)
    doc_indices = pc.list_parent_indices(word_lists).filter(is_non_empty).to_numpy()

    n_words = np.bincount(doc_indices, minlength=len(texts))
    sizes = np.maximum(-(-n_words // passage_words), 1)
    positions = concat_ranges(np.zeros_like(n_words), n_words)
    passage_ids = (np.cumsum(sizes) - sizes)[doc_indices] + positions * sizes[
        doc_indices
    ] // n_words[doc_indices]
    n_passages = sizes.sum()

    counts = [
        np.bincount(
            passage_ids * size + feature[word_ids], minlength=n_passages * size
        ).reshape(-1, size)
        for feature, size in zip(
            _extract_word_features(encoded_words.dictionary), _WORD_FEATURE_SIZES
        )
    ]
    counts += [
        np.bincount(ids, minlength=n_passages)
        for ids in _find_repetitions(word_ids, passage_ids, doc_indices)
    ]
    lengths = np.bincount(passage_ids, minlength=n_passages)
    frequencies = np.column_stack(counts) / np.maximum(lengths, 1)[:, None]
    return PassageBags(
        np.column_stack([frequencies, lengths / passage_words]).astype(np.float32),
        sizes,
    )


def _extract_word_features(words: pa.Array) -> list[np.ndarray]:
    def to_numpy(array: pa.Array) -> np.ndarray:
        return array.to_numpy(zero_copy_only=False)

    word_bytes = to_python_strings(words.cast(pa.binary()))
    last_bytes = np.frombuffer(b"".join(word_bytes), np.uint8)[
        np.cumsum(to_numpy(pc.binary_length(words))) - 1
    ]
    byte_to_class = np.zeros(256, np.int64)
    for class_id, characters in enumerate(_LAST_CHAR_CLASSES, 1):
        byte_to_class[list(characters)] = class_id
    case_masks = [
        to_numpy(predicate(words))
        for predicate in (pc.utf8_is_lower, pc.utf8_is_title, pc.utf8_is_upper)
    ]
    return [
        np.digitize(to_numpy(pc.utf8_length(words)), _LENGTH_BIN_EDGES),
        np.select(case_masks, [1, 2, 3]),
        byte_to_class[last_bytes],
        to_numpy(pc.utf8_is_alpha(pc.ascii_trim(words, _PUNCTUATION))),
        np.fromiter(map(zlib.crc32, word_bytes), np.int64, len(word_bytes))
        % _WORD_BUCKETS,
    ]


def _find_repetitions(
    word_ids: np.ndarray, passage_ids: np.ndarray, doc_indices: np.ndarray
) -> list[np.ndarray]:
    """Return three arrays of passage ids, with one entry per consecutive duplicate word, per duplicate word within
    a passage, and per start of a trigram that occurs more than once in its document."""
    equals_previous = (word_ids[1:] == word_ids[:-1]) & (
        doc_indices[1:] == doc_indices[:-1]
    )
    passage_word_keys = np.sort(passage_ids << 32 | word_ids)

    starts = np.flatnonzero(doc_indices[2:] == doc_indices[:-2])
    heads = doc_indices[starts] << 32 | word_ids[starts]
    tails = word_ids[starts + 1] << 32 | word_ids[starts + 2]
    trigram_hashes = mix64(heads.astype(np.uint64)) + tails.astype(np.uint64)
    _, trigram_ids, trigram_counts = np.unique(
        trigram_hashes, return_inverse=True, return_counts=True
    )
    return [
        passage_ids[1:][equals_previous],
        passage_word_keys[1:][passage_word_keys[1:] == passage_word_keys[:-1]] >> 32,
        passage_ids[starts[trigram_counts[trigram_ids] > 1]],
    ]
