"""Exact nearest neighbour search by inner product, using a block matrix join on int8 vectors.

Queries and candidates are hash-partitioned into blocks, and every query block is cogrouped with
every candidate block. Inner products are estimated tile by tile from int8 codes, with a bound on
the quantisation error. Only pairs that could be in a query's top k are rescored in double
precision, and the per-block results are combined with a heap merge. The bounds always hold, so the
result matches a brute-force search.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallytree.errors import InputError
from tallytree.llm import arrays

# Approximate number of vector components per block, and of query-candidate pairs per tile.
BLOCK_VALUES, _TILE_PAIRS = 1 << 19, 1 << 20
# Maximum number of candidate blocks per heap merge; more blocks are merged in multiple rounds.
_FAN_IN = 16
# Up to this dimension, sums of int8 products are exact in float32, which is fast in BLAS.
_MAX_EXACT_FLOAT32_DIMS = 2**24 // 127**2

_TOP_K_SCHEMA = pa.schema(
    {
        "query_block": pa.int32(),
        "block": pa.int32(),
        "query_id": pa.int64(),
        "digest": pa.int64(),
        "ids": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float64()),
    }
)


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top ``k`` inner products.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Ranks start at 1, and
    ties are broken by the smaller id. Candidates with the query's own id are excluded, and only
    vectors of the same dimension are compared. A row is dropped if its id is null or its vector is
    null, empty, all zeros, or contains a null or non-finite value. Query rows are deduplicated, but
    duplicate candidate rows can each be returned. Empty input returns an empty result.
    """
    if k < 1:
        raise InputError("ask for at least one neighbour")
    queries = _filter_valid_vectors(queries).distinct()
    candidates = _filter_valid_vectors(candidates)
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    n_query_blocks = _block_count(queries, block_values, per_row=k * _FAN_IN // 4)
    n_blocks = max(
        _block_count(candidates, block_values), math.ceil(parallelism / n_query_blocks)
    )
    block_keys = ["query_block", "block"]
    # Rename the query columns to avoid ambiguous references when both sides come from one table.
    query_renames = {"vec_id": "query_id", "embedding": "query"}
    left = _assign_and_replicate_blocks(
        queries, "query_block", n_query_blocks, "block", n_blocks
    )
    left = left.withColumnsRenamed(query_renames).groupBy(block_keys)
    right = _assign_and_replicate_blocks(
        candidates, "block", n_blocks, "query_block", n_query_blocks
    ).groupBy(block_keys)
    schema = from_arrow_schema(_TOP_K_SCHEMA)
    top_k = left.cogroup(right).applyInArrow(
        lambda query_rows, candidate_rows: _search_block(query_rows, candidate_rows, k),
        schema,
    )
    while n_blocks > 1:
        n_blocks = math.ceil(n_blocks / _FAN_IN)
        grouped = top_k.withColumn("block", F.col("block") % n_blocks).groupBy(
            block_keys
        )
        top_k = grouped.applyInArrow(lambda rows: _merge_top_k(rows, k), schema)
    exploded_matches = F.posexplode(F.arrays_zip("ids", "scores")).alias(
        "place", "found"
    )
    return top_k.select("query_id", exploded_matches).select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        F.col("found.ids").alias("vec_id"),
        F.col("found.scores").alias("score"),
    )


class QuantisedVectors(NamedTuple):
    """Vectors approximated as ``scale * codes``.

    ``length`` is the L2 norm of the approximation, and ``error`` bounds the norm of the residual.
    """

    codes: np.ndarray
    scale: np.ndarray
    length: np.ndarray
    error: np.ndarray


def quantise(vectors: np.ndarray) -> QuantisedVectors:
    """Quantise non-zero vectors to int8 with a per-vector scale."""
    max_abs = np.abs(vectors).max(axis=1)
    scaled = vectors / max_abs[:, None] * 127
    codes, scale = np.rint(scaled), max_abs / 127
    norm = np.linalg.norm(codes, axis=1)
    error = np.linalg.norm(scaled - codes, axis=1)
    # The extra margin accounts for floating-point rounding error.
    return QuantisedVectors(
        codes.astype(np.int8), scale, norm * scale, (error + 1e-9 * norm) * scale
    )


def inner_product_bounds(
    left: QuantisedVectors, right: QuantisedVectors
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper Cauchy-Schwarz bounds on all pairwise inner products."""
    dtype = np.float32 if left.codes.shape[1] <= _MAX_EXACT_FLOAT32_DIMS else np.float64
    estimate = (left.codes.astype(dtype) @ right.codes.astype(dtype).T) * right.scale
    estimate *= left.scale[:, None]
    left_norms = np.column_stack([left.error, left.length])
    error_bound = left_norms @ np.stack([right.length + right.error, right.error])
    return estimate - error_bound, estimate + error_bound


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_non_zero = F.exists("embedding", lambda value: value != 0)
    valid_df = vectors.where(F.col("vec_id").isNotNull() & is_finite & is_non_zero)
    return valid_df.select(F.col("vec_id").cast("long"), "embedding")


def _block_count(vectors: DataFrame, block_values: int, per_row: int = 0) -> int:
    total_values = vectors.agg(F.sum(F.size("embedding") + per_row)).first()[0] or 1
    return math.ceil(total_values / block_values)


def _assign_and_replicate_blocks(
    vectors: DataFrame,
    block_col: str,
    n_blocks: int,
    other_block_col: str,
    n_other_blocks: int,
) -> DataFrame:
    """Hash each vector into one of ``n_blocks`` blocks and replicate it per block of the other side."""
    return (
        vectors.withColumn("digest", F.xxhash64("vec_id", "embedding"))
        .withColumn(block_col, F.pmod("digest", F.lit(n_blocks)).cast("int"))
        .withColumn(
            other_block_col, F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1)))
        )
    )


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` matches in one candidate block for each query in one query block."""
    tables = [_TOP_K_SCHEMA.empty_table()]
    candidates_by_dim = _group_by_dimension(candidates, "embedding")
    for dim, (query_rows, query_matrix) in _group_by_dimension(
        queries, "query"
    ).items():
        if dim not in candidates_by_dim:
            continue
        candidate_rows, candidate_matrix = candidates_by_dim[dim]
        ids = candidate_rows["vec_id"].to_numpy()
        find_top_k = partial(
            _search_tile, ids, candidate_matrix, quantise(candidate_matrix), k
        )
        tile_size = max(1, _TILE_PAIRS // len(candidate_matrix))
        for start in range(0, len(query_matrix), tile_size):
            tile = query_rows[start : start + tile_size].select(
                ["query_block", "block", "query_id", "digest"]
            )
            top_k = find_top_k(
                tile["query_id"].to_numpy(), query_matrix[start : start + tile_size]
            )
            tables.append(pa.table([*tile.columns, *top_k], schema=_TOP_K_SCHEMA))
    return pa.concat_tables(tables)


def _group_by_dimension(
    rows: pa.Table, vector_col: str
) -> dict[int, tuple[pa.Table, np.ndarray]]:
    """Map each vector dimension to its rows and their vectors as a float64 matrix."""
    dims = rows[vector_col].combine_chunks().value_lengths().to_numpy()
    groups = {}
    for dim in np.unique(dims):
        group_rows = rows.filter(dims == dim)
        values = group_rows[vector_col].combine_chunks().flatten().to_numpy()
        groups[dim] = group_rows, values.reshape(-1, dim).astype(np.float64, order="F")
    return groups


def _search_tile(
    ids: np.ndarray,
    vectors: np.ndarray,
    quantised: QuantisedVectors,
    k: int,
    query_ids: np.ndarray,
    queries: np.ndarray,
) -> list[pa.Array]:
    """Return the top ``k`` ids and their scores as two list arrays with one entry per query."""
    lower, upper = inner_product_bounds(quantise(queries), quantised)
    is_self_match = query_ids[:, None] == ids
    lower[is_self_match] = -np.inf
    kth = max(len(ids) - k, 0)
    lower.partition(kth, axis=1)
    query_idx, candidate_idx = np.nonzero(~(is_self_match | (upper < lower[:, [kth]])))
    # Sum in component order so that identical vectors get identical scores in every tile.
    scores = np.zeros(len(query_idx))
    for query_component, candidate_component in zip(queries.T, vectors.T):
        scores += query_component[query_idx] * candidate_component[candidate_idx]
    sort_order = np.lexsort((ids[candidate_idx], -scores, query_idx))
    candidate_counts = np.bincount(query_idx, minlength=len(queries))
    result_counts = np.minimum(candidate_counts, k)
    top_idx = sort_order[
        arrays.expand_ranges(
            arrays.lengths_to_offsets(candidate_counts)[:-1], result_counts
        )[0]
    ]
    offsets = arrays.lengths_to_offsets(result_counts).astype(np.int32)
    return [
        pa.ListArray.from_arrays(offsets, values)
        for values in (ids[candidate_idx[top_idx]], scores[top_idx])
    ]


def _merge_top_k(partial_results: pa.Table, k: int) -> pa.Table:
    """Heap-merge each query's sorted result lists and keep the top ``k``."""
    lists_by_query = defaultdict(list)
    for *query_key, ids, scores in zip(
        *[column.to_pylist() for column in partial_results.columns]
    ):
        lists_by_query[*query_key].append(zip(ids, scores))
    rows = []
    for query_key, sorted_lists in lists_by_query.items():
        merged = heapq.merge(
            *sorted_lists, key=lambda neighbour: (-neighbour[1], neighbour[0])
        )
        if top_k := list(islice(merged, k)):
            rows.append(dict(zip(_TOP_K_SCHEMA.names, [*query_key, *zip(*top_k)])))
    return pa.Table.from_pylist(rows, _TOP_K_SCHEMA)
