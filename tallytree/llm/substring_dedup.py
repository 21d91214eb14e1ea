"""Word-level exact substring deduplication using recompression.

Each text is recompressed into symbols with globally consistent IDs. Spark counts the high-level
symbols at the core of each window across the corpus, and a core that occurs more than once marks a
candidate duplicate. Candidates are then verified by their signatures, the complete symbol sequences
that encode them.

Each block is deduplicated locally first, so even a passage found in a third of the corpus is
shuffled only once per block. IDs are 64-bit hashes: a false match between two windows requires both
their cores and their signatures to collide.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallytree.errors import InputError
from tallytree.llm import arrays, claims, recompression
from tallytree.llm.blocks import BLOCK_BYTES, SPANS_TYPE, Block, BlockedCorpus

_RESULT_SCHEMA = pa.schema(
    {"n_words": pa.int64(), "removed_spans": SPANS_TYPE, "kept_text": pa.string()}
)
# Number of windows recompressed at a time, chosen so the arrays fit in the CPU cache.
_CHUNK_SIZE = 1 << 15


def remove_repeated_words(
    docs: DataFrame, length: int = 20, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove words covered by a sequence of ``length`` words that also occurs earlier.

    An earlier occurrence has a smaller ``doc_id`` or starts earlier in the same row. Words are split
    on ASCII whitespace and compared without normalization, and matching uses the original input.
    Adds ``n_words``, ``removed_spans`` (maximal runs, as half-open word index ranges) and
    ``kept_text`` (the remaining words, joined by single spaces).

    Null text has no words, and text with fewer than ``length`` words keeps all of them. Null IDs
    sort last. Rows with the same ID, including duplicate rows, are not deduplicated against each
    other. Empty input produces an empty result.
    """
    if length < 1:
        raise InputError("the length of a repeat must be at least one word")
    corpus = BlockedCorpus(docs, block_bytes)
    counts = corpus.count(lambda block: _Windows(block, length).cores())
    claims_df = corpus.visit(
        counts, partial(_claim_windows, length), claims.CLAIMS_SCHEMA
    )
    return corpus.annotate(
        claims.resolve_claims(claims_df).later,
        partial(_remove_duplicate_spans, length),
        _RESULT_SCHEMA,
    )


class _Windows:
    """Sliding word windows over a block's texts, each identified by the index of its first word."""

    def __init__(self, block: Block, length: int):
        words = arrays.split_words(block.texts)
        self._names = arrays.hash_byte_ranges(
            block.texts.data, words.starts, words.ends - words.starts
        )
        self._length = length
        windows_per_row = np.maximum(np.diff(words.bounds) - length + 1, 0)
        self.starts, self.rows = arrays.expand_ranges(
            words.bounds[:-1], windows_per_row
        )
        self.core, core_positions = np.empty(
            len(self.starts), np.uint64
        ), np.empty_like(self.starts)
        for chunk, word_hashes, starts in self._stretches(self.starts):
            self.core[chunk], core_offsets = recompression.compute_core_ids(
                word_hashes, starts, length
            )
            core_positions[chunk] = self.starts[chunk.start] + core_offsets
        # Adjacent windows often share one core occurrence, which must be counted only once. In
        # periodic text they have equal cores at different positions, and each counts separately.
        self.new_core = arrays.changes(self.core, self.rows, core_positions)

    def cores(self) -> np.ndarray:
        """Return one ID per core occurrence."""
        return self.core[self.new_core]

    def signatures(self, indices: np.ndarray) -> np.ndarray:
        """Return the signatures of the windows at ``indices``."""
        result = np.empty(len(indices), np.uint64)
        for chunk, word_hashes, starts in self._stretches(self.starts[indices]):
            result[chunk] = recompression.signatures(word_hashes, starts, self._length)
        return result

    def _stretches(
        self, starts: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each chunk of ``starts`` as (slice, word hashes spanned, chunk-relative starts)."""
        for offset in range(0, len(starts), _CHUNK_SIZE):
            chunk = slice(offset, offset + _CHUNK_SIZE)
            chunk_starts = starts[chunk]
            yield chunk, self._names[
                chunk_starts[0] : chunk_starts[-1] + self._length
            ], chunk_starts - chunk_starts[0]


def _claim_windows(length: int, block: Block, counts: pa.Table) -> pa.Table:
    """Build claims, keyed by signature, for windows whose core occurs more than once."""
    windows = _Windows(block, length)
    is_shared = block.counts(windows.cores(), counts) > 1
    shared_indices = np.flatnonzero(is_shared[np.cumsum(windows.new_core) - 1])
    candidates = claims.WindowRuns(
        start=windows.starts[shared_indices],
        windows=np.ones_like(shared_indices),
        row=windows.rows[shared_indices],
        group=windows.signatures(shared_indices),
        name=windows.core[shared_indices],
    )
    return claims.build_claims(
        block, *claims.split_in_block(block, candidates, within_row=True)
    )


def _remove_duplicate_spans(length: int, block: Block, repeats: pa.Table) -> pa.Table:
    words = arrays.split_words(block.texts)
    start, window_counts = claims.unpack_window_runs(repeats)
    end = start + window_counts + length - 1
    keep_mask = ~arrays.covered(*arrays.merge_ranges(start, end), len(words.starts))
    # Insert a True sentinel before each row so spans in adjacent rows do not merge.
    edges = np.flatnonzero(np.diff(np.insert(keep_mask, words.bounds, True)))
    spans = arrays.to_span_lists(
        edges[::2], edges[1::2], words.bounds + np.arange(len(words.bounds))
    )
    return pa.table(
        [np.diff(words.bounds), spans, _join_kept_words(block, words, keep_mask)],
        schema=_RESULT_SCHEMA,
    )


def _join_kept_words(
    block: Block, words: arrays.WordOffsets, keep_mask: np.ndarray
) -> pa.Array:
    """Join each row's retained words with single spaces."""
    edges = np.append(
        np.column_stack([words.starts, words.ends]), len(block.texts.data)
    )
    kept_words = arrays.pack(block.texts.data, edges).take(
        2 * np.flatnonzero(keep_mask)
    )
    offsets = arrays.lengths_to_offsets(keep_mask)[words.bounds].astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(offsets, kept_words), b" ").view(
        pa.string()
    )
