"""Find the first occurrence of each hashed text span in a ``BlockedCorpus``.

Each block deduplicates its spans locally and emits claims for the rest, so even a very frequent span
is shuffled only once per block. Claims are shuffled as packed arrays, and the smallest id wins.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallytree.llm import arrays
from tallytree.llm.blocks import Block
from tallytree.llm.steps import materialize

_PACKED_DTYPES = {
    "group": np.uint64,
    "name": np.uint64,
    "order": np.int64,
    "start": np.int32,
    "windows": np.int32,
}
CLAIMS_SCHEMA = pa.schema(
    {"block": pa.int32(), "bucket": pa.int32()}
    | dict.fromkeys(_PACKED_DTYPES, pa.binary())
)
_RESOLUTION_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "start": pa.binary(),
        "windows": pa.binary(),
        "group": pa.binary(),
    }
)


class WindowRuns(NamedTuple):
    """Runs of consecutive ``windows`` within a row. Runs with the same ``group`` and ``name`` are equal."""

    start: np.ndarray
    windows: np.ndarray
    row: np.ndarray
    group: np.ndarray
    name: np.ndarray

    def where(self, indexer: np.ndarray) -> WindowRuns:
        """Return the runs selected by a boolean mask or an index array."""
        return WindowRuns(*[values[indexer] for values in self])

    def joined(self, other: WindowRuns) -> WindowRuns:
        """Concatenate these runs with ``other``."""
        return WindowRuns(*map(np.concatenate, zip(self, other)))


class ClaimResolution(NamedTuple):
    """Rows of packed ``start`` and ``windows`` arrays, keyed by ``block``.

    ``later`` holds the duplicate runs. ``rivals`` holds the first occurrences that share their
    ``group`` with a different run from another id.
    """

    later: DataFrame
    rivals: DataFrame


def split_in_block(
    block: Block, found: WindowRuns, within_row: bool
) -> tuple[WindowRuns, WindowRuns]:
    """Split a block's runs into first occurrences and duplicates.

    Repeats inside a single row count as duplicates only if ``within_row`` is set.
    """
    found = found.where(_argsort_by_keys(found.group, found.name, found.start))
    is_new_key = arrays.changes(found.group, found.name)
    order = block.order[found.row]
    is_first = order == order[arrays.run_start_indices(is_new_key)]
    if within_row:
        is_first &= is_new_key | arrays.changes(found.row)
    return found.where(is_first), found.where(~is_first)


def build_claims(
    block: Block, first_runs: WindowRuns, duplicate_runs: WindowRuns
) -> pa.Table:
    """Bucket first occurrences by group, and append one row with the block's local duplicates."""
    first_runs = first_runs.where(np.argsort(first_runs.group, kind="stable"))
    columns = (
        first_runs.group,
        first_runs.name,
        block.order[first_runs.row],
        first_runs.start,
        first_runs.windows,
    )
    typed_columns = [
        values.astype(dtype) for values, dtype in zip(columns, _PACKED_DTYPES.values())
    ]
    claims = block.to_buckets(
        CLAIMS_SCHEMA, block.bucket_of(first_runs.group), *typed_columns
    )
    starts, ends = arrays.merge_ranges(
        duplicate_runs.start, duplicate_runs.start + duplicate_runs.windows
    )
    packed_duplicates = [
        [values.astype(np.int32).tobytes()] for values in (starts, ends - starts)
    ]
    return pa.concat_tables(
        [
            claims,
            block.table(
                CLAIMS_SCHEMA, [block.number], *[[None]] * 3, *packed_duplicates
            ),
        ]
    )


def resolve_claims(claims: DataFrame, stored: bool = False) -> ClaimResolution:
    """Resolve claims across all blocks. If ``stored``, materialize the result so it is cheap to count."""
    resolved = claims.groupBy("bucket").applyInArrow(
        _resolve_bucket, from_arrow_schema(_RESOLUTION_SCHEMA)
    )
    resolved = materialize(resolved) if stored else resolved
    is_conflict = resolved["group"].isNotNull()
    return ClaimResolution(
        resolved.where(~is_conflict).drop("group"), resolved.where(is_conflict)
    )


def count_window_runs(resolved: DataFrame) -> int:
    """Count the runs packed into the resolved claims."""
    total_bytes = resolved.agg(F.sum(F.octet_length("start"))).first()[0] or 0
    return total_bytes // np.dtype(_PACKED_DTYPES["start"]).itemsize


def unpack_window_runs(resolved: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the ``start`` and ``windows`` arrays from a block's resolved claims."""
    start, windows = (
        arrays.unpack(resolved[name], np.int32)[0] for name in ("start", "windows")
    )
    return start.astype(np.int64), windows.astype(np.int64)


def _resolve_bucket(claims: pa.Table) -> pa.Table:
    tables = [
        claims.filter(claims["group"].is_null())
        .select(_RESOLUTION_SCHEMA.names)
        .cast(_RESOLUTION_SCHEMA)
    ]
    claims = claims.drop_null()
    group, name, order, start, windows = [
        arrays.unpack(claims[column], dtype)[0]
        for column, dtype in _PACKED_DTYPES.items()
    ]
    _, offsets = arrays.unpack(claims["start"], np.int32)

    sorted_idx = _argsort_by_keys(group, name, order)
    earliest_idx = sorted_idx[
        arrays.run_start_indices(arrays.changes(group[sorted_idx], name[sorted_idx]))
    ]
    is_duplicate = order[sorted_idx] > order[earliest_idx]
    first_idx = sorted_idx[~is_duplicate]
    group_idx = np.cumsum(arrays.changes(group[first_idx])) - 1
    owner_counts = np.bincount(
        group_idx, arrays.changes(group[first_idx], order[first_idx])
    )

    for selected, include_group in (
        (sorted_idx[is_duplicate], False),
        (first_idx[owner_counts[group_idx] > 1], True),
    ):
        selected = np.sort(selected)
        selected_offsets = np.searchsorted(selected, offsets)
        groups = (
            arrays.pack(group[selected], selected_offsets)
            if include_group
            else pa.nulls(len(claims))
        )
        packed = [
            arrays.pack(values[selected], selected_offsets)
            for values in (start, windows)
        ]
        table = pa.table([claims["block"], *packed, groups], schema=_RESOLUTION_SCHEMA)
        tables.append(table.filter(np.diff(selected_offsets) > 0))
    return pa.concat_tables(tables)


def _argsort_by_keys(
    group: np.ndarray, name: np.ndarray, tiebreaker: np.ndarray
) -> np.ndarray:
    """Argsort by all three keys. Most groups are singletons, so only ties need the slower lexsort."""
    sorted_idx = np.argsort(group)
    is_new_group = arrays.changes(group[sorted_idx])
    tie_positions = np.flatnonzero(~(is_new_group & np.roll(is_new_group, -1)))
    tied_idx = sorted_idx[tie_positions]
    sorted_idx[tie_positions] = tied_idx[
        np.lexsort((tiebreaker[tied_idx], name[tied_idx], group[tied_idx]))
    ]
    return sorted_idx
