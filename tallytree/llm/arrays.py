"""NumPy helpers for vectorized processing of text batches."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_SIZE = 1 << 20
# Longer byte strings are hashed individually instead of in vectorized eight-byte steps.
_LONG_STRING_THRESHOLD = 128


class TextBuffer(NamedTuple):
    """Concatenated texts, each followed by a space. Text ``i`` starts at ``bounds[i]``."""

    data: np.ndarray
    bounds: np.ndarray


class WordOffsets(NamedTuple):
    """Word offsets in a ``TextBuffer``. Text ``i`` has words ``bounds[i]`` to ``bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Yield slices of strings or lists totalling about ``size`` bytes or elements; no value is split."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    slice_ids = (
        lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())[:-1] // size
    )
    for start, end in pairwise([*np.flatnonzero(changes(slice_ids)), len(values)]):
        yield values[start:end]


def build_text_buffer(values: pa.Array | pa.ChunkedArray) -> TextBuffer:
    """Concatenate binary values, with padding so that eight bytes can be read at any offset."""
    texts = values.to_pylist()
    data = np.frombuffer(b" ".join([*texts, b" " * 8]), np.uint8)
    return TextBuffer(data, lengths_to_offsets([len(text) + 1 for text in texts]))


def split_words(texts: TextBuffer) -> WordOffsets:
    """Split texts on ASCII whitespace and return the word offsets."""
    is_word_byte = (texts.data != 0x20) & ((texts.data < 0x09) | (texts.data > 0x0D))
    edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts = edges[::2].copy()
    return WordOffsets(starts, edges[1::2], np.searchsorted(starts, texts.bounds))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values, using the SplitMix64 multipliers."""
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(29)
    return values


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Return a 64-bit hash of each range ``data[start : start + length]``. Ranges must be non-empty."""
    lengths = np.broadcast_to(lengths, starts.shape)
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix64(lengths.astype(np.uint64))
    for index in np.flatnonzero(lengths > _LONG_STRING_THRESHOLD):
        hashes[index] = digest(data[starts[index] : starts[index] + lengths[index]])
    active = np.flatnonzero(lengths <= _LONG_STRING_THRESHOLD)
    offsets = starts[active]
    remaining = lengths[active]
    while len(active):
        excess_bits = (8 * np.maximum(8 - remaining, 0)).astype(np.uint64)
        hashes[active] = mix64(hashes[active] ^ (uint64_view[offsets] << excess_bits))
        unfinished = np.flatnonzero(remaining > 8)
        active = active[unfinished]
        offsets = offsets[unfinished] + 8
        remaining = remaining[unfinished] - 8
    return hashes


def digest(values: np.ndarray) -> int:
    """Return a 64-bit hash of the whole array."""
    return int.from_bytes(hashlib.blake2b(values.tobytes(), digest_size=8).digest())


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row. The first row is always True."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return differs


def run_start_indices(is_run_start: np.ndarray) -> np.ndarray:
    """Return, for each row, the index of the first row in its run."""
    return np.flatnonzero(is_run_start)[np.cumsum(is_run_start) - 1]


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all integers in the ranges ``[start, start + count)`` and the range index of each."""
    range_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        np.arange(len(range_ids))
        + (starts - lengths_to_offsets(counts)[:-1])[range_ids],
        range_ids,
    )


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges. The result is sorted."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_range_start = np.ones(len(starts), bool)
    is_range_start[1:] = starts[1:] > ends[:-1]
    return starts[is_range_start], ends[np.roll(is_range_start, -1)]


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions inside the ranges, which must be merged."""
    edges = np.zeros(size + 1, bool)
    edges[starts] = edges[ends] = True
    return np.logical_xor.accumulate(edges[:-1])


def to_span_lists(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> pa.ListArray:
    """Group sorted ranges into one list per text, with offsets relative to the start of that text."""
    offsets = np.searchsorted(starts, bounds)
    text_starts = np.repeat(bounds[:-1], np.diff(offsets))
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), spans)


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each segment of ``values`` into one binary value, which the JVM treats as opaque bytes."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def unpack(
    packed: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Invert ``pack``, returning the values and their bounds."""
    segments = packed.to_pylist()
    bounds = (
        lengths_to_offsets([len(segment) for segment in segments])
        // np.dtype(dtype).itemsize
    )
    return np.frombuffer(b"".join(segments), dtype), bounds
