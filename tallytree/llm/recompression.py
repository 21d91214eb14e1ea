"""Recompression of word sequences into context-independent symbols.

The algorithm alternates two steps. Run compression replaces each run of a symbol with a new symbol.
Pair compression splits the symbols into a left and a right class and replaces each left-right pair.
A new symbol's id (``names``) is a hash of what it replaces, and its class is one bit of that id, so
all tasks agree on both without sharing a dictionary.

Each step trims the boundary symbols of a window that could merge with symbols outside it. The rest,
the window's *interior*, compresses identically wherever the window occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from tallytree.llm.arrays import changes, mix64


class _CompressionLevel(NamedTuple):
    """The symbols before a compression step, and the non-empty window interiors ``[low, high)``."""

    names: np.ndarray
    first_word: np.ndarray
    windows: np.ndarray
    low: np.ndarray
    high: np.ndarray
    shed_left: np.ndarray
    shed_right: np.ndarray


def compute_core_ids(
    words: np.ndarray, starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the id and first word position of each window's core.

    The core is the most compressed interior that still spans a third of the window. Identical
    windows have the same core at the same offset. Many windows that only overlap also share a core.
    """
    core_ids = np.zeros(len(starts), np.uint64)
    positions = np.zeros(len(starts), np.int64)
    for level in _iter_levels(words, starts, length):
        span = level.first_word[level.high] - level.first_word[level.low]
        eligible = np.flatnonzero(span >= length // 3)
        if not len(eligible):
            break
        low = level.low[eligible]
        high = level.high[eligible]
        pair_hash_sums = np.cumsum(mix64(mix64(np.roll(level.names, 1)) ^ level.names))
        core_ids[level.windows[eligible]] = (
            level.names[low] + pair_hash_sums[high - 1] - pair_hash_sums[low]
        )
        positions[level.windows[eligible]] = level.first_word[low]
    return core_ids, positions


def signatures(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash each window from the symbols trimmed at every level, which together determine its content."""
    result = np.zeros(len(starts), np.uint64)
    for level in _iter_levels(words, starts, length):
        left = level.names[level.low] + level.shed_left.astype(np.uint64)
        right = level.names[level.high - 1] + level.shed_right.astype(np.uint64)
        result[level.windows] = mix64(mix64(result[level.windows] ^ left) ^ right)
    return result


def _iter_levels(
    names: np.ndarray, starts: np.ndarray, length: int
) -> Iterator[_CompressionLevel]:
    """Yield compression levels until every interior is empty, which takes about log(length) steps."""
    first_word = np.arange(len(names) + 1)
    windows = np.arange(len(starts))
    low = starts
    high = starts + length
    for step in count():
        if not len(windows):
            return
        compress = _compress_pairs if step % 2 else _compress_runs
        merged, is_start, trim_left, trim_right = compress(
            mix64(names + np.uint64(step)), low, high
        )
        yield _CompressionLevel(
            names, first_word, windows, low, high, trim_left, trim_right
        )
        low, high = low + trim_left, high - trim_right
        non_empty = np.flatnonzero(low < high)
        is_start = np.append(is_start, True)
        merged_idx = np.cumsum(is_start) - 1
        windows = windows[non_empty]
        low = merged_idx[low[non_empty]]
        high = merged_idx[high[non_empty]]
        names = merged
        first_word = first_word[np.flatnonzero(is_start)]


def _compress_runs(
    names: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge runs. Trim each interior's first and last run, since they may extend beyond it."""
    is_start = changes(names)
    run_offsets = np.append(np.flatnonzero(is_start), len(names))
    run_idx = np.cumsum(is_start) - 1
    merged = names[run_offsets[:-1]] + np.diff(run_offsets).astype(np.uint64)
    trim_left = np.minimum(run_offsets[run_idx[low] + 1], high) - low
    trim_right = high - np.maximum(run_offsets[run_idx[high - 1]], low)
    return merged, is_start, trim_left, trim_right


def _compress_pairs(
    names: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge pairs. Trim a leading right-class and a trailing left-class symbol from each interior."""
    is_right = names.view(np.int64) < 0
    is_start = np.append(True, is_right[:-1] | ~is_right[1:])
    second_idx = np.flatnonzero(~is_start)
    merged = names.copy()
    merged[second_idx - 1] = mix64(names[second_idx - 1]) ^ names[second_idx]
    return (
        merged[np.flatnonzero(is_start)],
        is_start,
        is_right[low],
        ~is_right[high - 1],
    )
