"""Convert between Arrow columns and the formats used by tokenizers and models, inside a Python worker."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tuneframe.models.interfaces import Generator
from tuneframe.models.tokenizers import Tokenizer
from tuneframe.settings import GenerationSettings, require_positive

ID_LIST_TYPE = pa.list_(pa.int32())
_SPACE, _DELETE = 0x20, 0x7F
_UNKNOWN_ID = -1

# Encoding uses many times the memory of its input, so columns are encoded in slices of roughly this many bytes.
_SLICE_BYTES = 4 << 20


def lengths_of(id_lists: pa.Array) -> pa.Array:
    return pc.list_value_length(id_lists).cast(pa.int64())


def encode_column(
    tokenizer: Tokenizer,
    texts: pa.Array,
    keep: Callable[[pa.ListArray], pa.Array] = lambda ids: ids,
) -> pa.Array:
    """Encode each text to token ids without truncation, then apply `keep`. Null texts produce null ids.

    The column is encoded one slice at a time, and only the output of `keep` is retained in memory.
    """
    return pa.concat_arrays(
        [
            keep(_encode_slice(tokenizer, text_slice))
            for text_slice in _slice_texts(texts)
        ]
    )


def decode_column(
    tokenizer: Tokenizer, id_lists: pa.Array, skip_special: bool
) -> pa.Array:
    """Decode each list of token ids to text. Null lists stay null, and null ids are skipped."""
    ids = id_lists.flatten().fill_null(_UNKNOWN_ID).to_numpy()
    end_offsets = np.cumsum(lengths_of(id_lists).fill_null(0).to_numpy())
    texts = [
        tokenizer.decode(row.tolist(), skip_special)
        for row in np.split(ids, end_offsets)[:-1]
    ]
    return pa.array(
        texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
    )


def iter_padded_batches(
    id_lists: pa.Array, batch_size: int, pad_id: int, padding_side: str, min_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield padded batches of `(row indices, ids, attention mask)` for rows with at least `min_length` tokens.

    Rows are batched by length to reduce the compute spent on padding.
    """
    require_positive(batch_size=batch_size)
    lengths = lengths_of(id_lists).fill_null(0).to_numpy()
    sorted_indices = np.argsort(lengths, kind="stable")
    sorted_indices = sorted_indices[lengths[sorted_indices] >= min_length]
    for start in range(0, len(sorted_indices), batch_size):
        row_indices = sorted_indices[start : start + batch_size]
        mask = np.arange(lengths[row_indices].max()) < lengths[row_indices, None]
        if padding_side == "left":
            mask = mask[:, ::-1]
        ids = np.full(mask.shape, pad_id, np.int64)
        ids[mask] = id_lists.take(row_indices).flatten().to_numpy()
        yield row_indices, ids, mask.astype(np.int64)


def generate_completions(
    model: Generator,
    tokenizer: Tokenizer,
    prompts: pa.Array,
    seeds: pa.Array,
    settings: GenerationSettings,
    batch_size: int,
) -> tuple[pa.Array, pa.Array]:
    """Return each prompt's truncated token ids and the generated ids, up to and including the first EOS token."""
    prompt_ids = pc.list_slice(
        encode_column(tokenizer, prompts), 0, settings.max_length
    )
    new_ids = [None] * len(prompts)
    for row_indices, ids, mask in iter_padded_batches(
        prompt_ids, batch_size, tokenizer.padding_id, "left", min_length=1
    ):
        for row_index, output in zip(
            row_indices,
            model.generate(ids, mask, seeds.to_numpy()[row_indices], settings),
            strict=True,
        ):
            generated_ids = np.asarray(
                output[ids.shape[1] :][: settings.max_new_tokens], np.int32
            )
            eos_positions = np.flatnonzero(generated_ids == tokenizer.end_id)
            new_ids[row_index] = (
                generated_ids[: eos_positions[0] + 1]
                if eos_positions.size
                else generated_ids
            )
    return prompt_ids, pa.array(new_ids, ID_LIST_TYPE)


def _slice_texts(texts: pa.Array) -> Iterator[pa.Array]:
    """Split a column into slices of texts starting in the same `_SLICE_BYTES` range. An empty column is one slice."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    start_offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    boundaries = np.flatnonzero(np.diff(start_offsets // _SLICE_BYTES)) + 1
    return (
        texts[start:end]
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def _encode_slice(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    """Encode a slice of texts. Words repeat heavily, so each distinct word is encoded once if the tokenizer allows."""
    non_null_texts = texts.fill_null("").cast(pa.large_string())
    if tokenizer.encodes_word_by_word:
        segments, segment_offsets = _split_before_words(non_null_texts)
    else:
        segments = non_null_texts
        segment_offsets = np.arange(len(non_null_texts) + 1)
    dict_encoded = segments.dictionary_encode()
    ids = pa.array(
        tokenizer.encode(dict_encoded.dictionary.to_pylist()), ID_LIST_TYPE
    ).take(dict_encoded.indices)
    return pa.ListArray.from_arrays(
        ids.offsets.take(segment_offsets), ids.values, mask=texts.is_null()
    )


def _split_before_words(texts: pa.LargeStringArray) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space that is followed by a visible ASCII character, without copying the bytes.

    Return the segments and the index of each text's first segment.
    """
    _, offset_buffer, byte_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(byte_buffer, np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (
        (data[:-1] == _SPACE) & (data[1:] > _SPACE) & (data[1:] < _DELETE)
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return segments, np.searchsorted(boundaries, offsets)
