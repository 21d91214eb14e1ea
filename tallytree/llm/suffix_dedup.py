"""Byte-level exact substring deduplication across documents using prefix doubling.

A *window* is a byte string of the threshold length. Suffixes are ranked by a short prefix; Spark
then sorts and re-ranks the pairs ``(rank[p], rank[p + offset])`` at increasing offsets. A suffix is
dropped as soon as its rank is unique, and the rest continue until each rank identifies a window.

Ranking every byte would shuffle hundreds of times the corpus size, so the suffix array is built in
buckets and only for candidate duplicates:

* Each window contains a content-defined *anchor* (a minimizer), so equal windows have equal
  anchors. Windows whose anchor appears in no other document are unique and are not ranked.
* Consecutive windows around one anchor form a *segment*. Equal segments would get equal ranks, so
  only those in the earliest document are ranked, and the others are marked as duplicates.
* A hot anchor, one found in many documents, is split: its windows are bucketed by full content.

Segments are compared using 128 bits of hash. Ranks are computed from the raw bytes.
"""

from __future__ import annotations

import math
from functools import partial, reduce
from itertools import pairwise
from operator import or_

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallytree.errors import InputError
from tallytree.llm import arrays, claims
from tallytree.llm.blocks import BLOCK_BYTES, SPANS_TYPE, Block, BlockedCorpus
from tallytree.llm.claims import WindowRuns

# Maximum prefix length ranked by direct byte comparison; longer prefixes use prefix doubling.
SEED_BYTES = 16
# Anchors found in more than this many documents are split across buckets to avoid skew.
HOT_ANCHOR = 2048
# Approximate maximum number of suffixes per task. A task holds them in several sorts at once.
SUFFIXES_PER_TASK = 1 << 19
# Chunk size for anchor selection (offsets must fit in 16 bits) and maximum candidates per window.
_STRETCH, _MOST_CHOICES = 1 << 15, 64

_SEGMENTS = pa.schema(
    {
        "block": pa.int32(),
        "start": pa.int32(),
        "bucket": pa.int64(),
        "order": pa.int64(),
        "content": pa.binary(),
    }
)
_RESULT = pa.schema({"removed_spans": SPANS_TYPE, "kept_bytes": pa.binary()})


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 50,
    block_bytes: int = BLOCK_BYTES,
    hot_anchor: int = HOT_ANCHOR,
) -> DataFrame:
    """Remove bytes covered by a ``length``-byte substring that also occurs in a smaller ``doc_id``.

    Adds ``removed_spans`` (maximal removed runs, as half-open byte ranges) and ``kept_bytes``, which
    is binary because a span may split a multi-byte character. Matching uses the original input, and
    substrings never cross document boundaries.

    Null text is treated as empty, and text shorter than ``length`` is unchanged. Null IDs sort last.
    Rows with the same ID, including duplicate rows, are not deduplicated against each other, and
    repeats within a single document are kept. Empty input produces an empty result.
    """
    if length < 1:
        raise InputError("the length of a repeat must be at least one byte")
    corpus = BlockedCorpus(docs, block_bytes)
    counts = corpus.count(
        lambda block: _deduplicate_anchors_per_row(_find_anchor_runs(block, length))[0]
    )
    claims_df = corpus.visit(
        counts, partial(_claim_segments, length, hot_anchor), claims.CLAIMS_SCHEMA
    )
    duplicate_segments, candidates = claims.resolve_claims(claims_df, stored=True)
    segments = corpus.visit(
        candidates, partial(_extract_segment_bytes, length), _SEGMENTS
    )
    duplicate_ranges = (
        _rank_windows(
            segments, length, _estimate_ranking_partitions(candidates, length)
        )
        .where("order > earliest")
        # All windows in a segment overlap, so any subset covers one contiguous range.
        .groupBy("bucket", "segment", "block")
        .agg(F.min("position").alias("first"), F.max("position").alias("last"))
        .select("block", "first", "last")
    )
    removals = duplicate_segments.unionByName(
        duplicate_ranges, allowMissingColumns=True
    )
    return corpus.annotate(removals, partial(_remove_duplicate_spans, length), _RESULT)


def _estimate_ranking_partitions(rivals: DataFrame, length: int) -> int:
    """Estimate the partition count for ranking, assuming about ``length`` suffixes per segment.

    Uses the actual segment count because the fraction of shared anchors grows with corpus size.
    """
    required_partitions = math.ceil(
        claims.count_window_runs(rivals) * length / SUFFIXES_PER_TASK
    )
    return max(required_partitions, rivals.sparkSession.sparkContext.defaultParallelism)


def _rank_windows(segments: DataFrame, length: int, partitions: int) -> DataFrame:
    """Return one row per candidate duplicate window, with the ``earliest`` order it occurs in.

    Every sort is within a bucket, so no shuffle is needed after the initial repartition.
    """
    lengths = _prefix_lengths(length)
    bucket_window = Window.partitionBy("bucket")
    offsets = F.sequence(F.lit(0), F.octet_length("content") - lengths[0])
    # Each segment explodes into dozens of rows, so partitions must not be coalesced by byte size.
    suffixes = (
        segments.repartition(partitions, "bucket")
        .withColumn("segment", F.row_number().over(bucket_window.orderBy("content")))
        .withColumn("offset", F.explode(offsets))
        .where(_is_part_of_window(lengths))
        .select(
            "bucket",
            "segment",
            "block",
            "order",
            (F.col("start") + F.col("offset")).alias("position"),
            F.substring("content", F.col("offset") + 1, F.lit(lengths[0])).alias("key"),
        )
    )
    for current_length, next_length in pairwise(lengths):
        suffixes = _with_rank_pair_key(
            _rank_and_drop_unique(suffixes), next_length - current_length
        )
    return suffixes.withColumn(
        "earliest", F.min("order").over(Window.partitionBy("bucket", "key"))
    )


def _prefix_lengths(length: int) -> list[int]:
    """Return prefix lengths that at most double and end at ``length``, e.g. [13, 25, 50] for 50."""
    return (
        [length]
        if length <= SEED_BYTES
        else [*_prefix_lengths((length + 1) // 2), length]
    )


def _is_part_of_window(lengths: list[int]) -> Column:
    """Check whether the suffix at ``offset`` contributes to any window's rank in its segment."""
    shifts = {0}
    for current_length, next_length in pairwise(lengths):
        shifts |= {shift + next_length - current_length for shift in shifts}
    last_window_offset = F.octet_length("content") - lengths[-1]
    return reduce(
        or_,
        [(F.col("offset") - shift).between(0, last_window_offset) for shift in shifts],
    )


def _rank_and_drop_unique(suffixes: DataFrame) -> DataFrame:
    """Replace ``key`` with its dense ``rank`` in the bucket and drop suffixes with a unique key."""
    key_window = Window.partitionBy("bucket").orderBy("key")
    is_tied = F.col("key").isin(
        F.lag("key").over(key_window), F.lead("key").over(key_window)
    )
    ranked = suffixes.withColumns(
        {"rank": F.dense_rank().over(key_window), "tied": is_tied}
    )
    return ranked.where("tied").drop("key", "tied")


def _with_rank_pair_key(suffixes: DataFrame, offset: int) -> DataFrame:
    """Set ``key`` to the packed ranks of each suffix and the suffix ``offset`` bytes later.

    Sorting by position modulo the offset makes the two rows adjacent. If the second was already
    dropped as unique, the pair is also unique and is dropped.
    """
    position = F.col("position")
    residue_window = Window.partitionBy("bucket").orderBy(
        "segment", "residue", "position"
    )
    has_successor = (F.lead("segment").over(residue_window) == F.col("segment")) & (
        F.lead(position).over(residue_window) == position + offset
    )
    rank_pair = F.shiftleft(F.col("rank").cast("long"), 32) + F.lead("rank").over(
        residue_window
    )
    return (
        suffixes.withColumn("residue", position % offset)
        .withColumn("key", F.when(has_successor, rank_pair))
        .where("key IS NOT NULL")
        .drop("rank", "residue")
    )


def _anchor_candidate_count(length: int) -> int:
    """Return the number of positions in a window where its anchor can start."""
    return min(length // 2 + 1, _MOST_CHOICES)


def _find_anchor_runs(block: Block, length: int) -> WindowRuns:
    """Find runs of windows sharing an anchor; ``group`` is its hash and ``name`` its position."""
    data, bounds = block.texts
    anchor_bytes = length - _anchor_candidate_count(length) + 1
    anchors = _find_anchor_positions(
        data, _anchor_candidate_count(length), min(anchor_bytes, 8)
    )
    window_ends = np.maximum(bounds[1:] - length, bounds[:-1])
    is_run_start = arrays.changes(anchors)
    is_run_start[bounds] = is_run_start[window_ends] = True
    run_bounds = np.flatnonzero(is_run_start[: bounds[-1] + 1])
    row = np.repeat(
        np.arange(len(bounds) - 1), np.diff(run_bounds.searchsorted(bounds))
    )
    valid_runs = np.flatnonzero(run_bounds[:-1] < window_ends[row])
    anchor_positions = anchors[run_bounds[valid_runs]].astype(np.int64)
    anchor_hashes = arrays.hash_byte_ranges(data, anchor_positions, anchor_bytes)
    return WindowRuns(
        run_bounds[valid_runs],
        np.diff(run_bounds)[valid_runs],
        row[valid_runs],
        anchor_hashes,
        anchor_positions,
    )


def _find_anchor_positions(
    data: np.ndarray, num_candidates: int, width: int
) -> np.ndarray:
    """For each position, return which of the next ``num_candidates`` positions hashes lowest.

    Each hash covers ``width`` bytes. Ties go to the leftmost position.
    """
    padded = np.pad(data, (0, num_candidates + 8))
    uint64_view = np.ndarray(
        len(data) + num_candidates - 1, "<u8", padded, strides=(1,)
    )
    # Shifting the multiplier discards the bytes beyond the width.
    multiplier = np.uint64((0x9E3779B97F4A7C15 << 8 * (8 - width)) % 2**64)
    positions = np.empty(len(data), np.int32)
    for start in range(0, len(data), _STRETCH):
        hashes = uint64_view[start : start + _STRETCH + num_candidates - 1] * multiplier
        minima = (hashes >> np.uint64(48)).astype(np.uint32) << np.uint32(16)
        minima |= np.arange(len(minima), dtype=np.uint32)
        span = 1
        while span < num_candidates:
            step = min(span, num_candidates - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span += step
        positions[start : start + _STRETCH] = (minima & np.uint32(0xFFFF)) + np.uint32(
            start
        )
    return positions


def _deduplicate_anchors_per_row(runs: WindowRuns) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor hashes deduplicated within each row, and each run's index into them."""
    sort_order = np.argsort(runs.group + runs.row.astype(np.uint64))
    is_first = arrays.changes(runs.group[sort_order], runs.row[sort_order])
    inverse_index = np.empty(len(sort_order), np.int64)
    inverse_index[sort_order] = np.cumsum(is_first) - 1
    return runs.group[sort_order[is_first]], inverse_index


def _claim_segments(
    length: int, hot_anchor: int, block: Block, counts: pa.Table
) -> pa.Table:
    """Build claims for segments whose anchor also occurs in another document."""
    runs = _find_anchor_runs(block, length)
    anchors, inverse_index = _deduplicate_anchors_per_row(runs)
    doc_counts = block.counts(anchors, counts)[inverse_index]
    split_duplicates = partial(claims.split_in_block, block, within_row=False)
    is_hot = doc_counts > hot_anchor
    first_segments, duplicates = split_duplicates(
        _split_into_segments(block, runs.where((doc_counts > 1) & ~is_hot), length)
    )
    hot_segments, hot_duplicates = split_duplicates(
        _split_into_segments(block, runs.where(is_hot), length)
    )

    start, segment_index = arrays.expand_ranges(
        hot_segments.start, hot_segments.windows
    )
    content_hashes = arrays.hash_byte_ranges(block.texts.data, start, length)
    hot_windows = WindowRuns(
        start,
        np.ones_like(start),
        hot_segments.row[segment_index],
        content_hashes,
        hot_segments.group[segment_index],
    )
    first_windows, duplicate_windows = split_duplicates(hot_windows)
    duplicates = duplicates.joined(hot_duplicates).joined(duplicate_windows)
    return claims.build_claims(block, first_segments.joined(first_windows), duplicates)


def _split_into_segments(block: Block, runs: WindowRuns, length: int) -> WindowRuns:
    """Split each run in two so the bucket key can cover more bytes than the anchor alone.

    Windows in the left half share a margin before the anchor; those in the right share one after it.
    """
    num_candidates = _anchor_candidate_count(length)
    margin = num_candidates // 2
    anchor = runs.name
    end = runs.start + runs.windows
    middle = np.clip(anchor - margin + 1, runs.start, end)

    def build_segments(
        start: np.ndarray, end: np.ndarray, key_start: np.ndarray, key_size: int
    ) -> WindowRuns:
        segments = WindowRuns(start, end - start, runs.row, key_start, key_start).where(
            start < end
        )
        return segments._replace(
            group=arrays.hash_byte_ranges(block.texts.data, segments.group, key_size),
            name=arrays.hash_byte_ranges(
                block.texts.data, segments.start, segments.windows + length - 1
            ),
        )

    left_segments = build_segments(
        runs.start, middle, anchor - margin, length - num_candidates + 1 + margin
    )
    return left_segments.joined(
        build_segments(middle, end, anchor, length - margin + 1)
    )


def _extract_segment_bytes(length: int, block: Block, rivals: pa.Table) -> pa.Table:
    """Return one row per candidate segment in ``rivals``, with its bytes for ranking."""
    data, bounds = block.texts
    start, window_counts = claims.unpack_window_runs(rivals)
    sizes = window_counts + length - 1
    max_size = int(sizes.max(initial=1))
    padded_segments = sliding_window_view(np.pad(data, (0, max_size)), max_size)[start]
    content = arrays.pack(
        padded_segments[np.arange(max_size) < sizes[:, None]],
        arrays.lengths_to_offsets(sizes),
    )
    order = block.order[np.searchsorted(bounds, start, "right") - 1]
    bucket, _ = arrays.unpack(rivals["group"], np.int64)
    return block.table(_SEGMENTS, start, bucket, order, content)


def _remove_duplicate_spans(length: int, block: Block, removals: pa.Table) -> pa.Table:
    data, bounds = block.texts
    start, window_counts = claims.unpack_window_runs(
        removals.select(["start", "windows"]).drop_null()
    )
    first, last = (removals[name].drop_null().to_numpy() for name in ("first", "last"))
    last = np.append(start + window_counts - 1, last)
    starts, ends = arrays.merge_ranges(np.append(start, first), last + length)
    keep_mask = ~arrays.covered(starts, ends, bounds[-1])
    keep_mask[bounds[1:] - 1] = False
    removed_before = arrays.lengths_to_offsets(ends - starts)[
        np.searchsorted(starts, bounds)
    ]
    kept_bounds = bounds - removed_before - np.arange(len(bounds))
    kept_bytes = arrays.pack(data[: bounds[-1]][keep_mask], kept_bounds)
    return pa.table(
        [arrays.to_span_lists(starts, ends, bounds), kept_bytes], schema=_RESULT
    )
