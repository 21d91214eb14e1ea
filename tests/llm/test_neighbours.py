"""Tests comparing the block matrix join with a brute-force nearest neighbour search."""

import math

import numpy as np
import pytest

from tallytree.llm.neighbours import nearest_neighbours, inner_product_bounds, quantise

SCHEMA = "vec_id long, embedding array<double>, block string"


def dot_product(left, right) -> float:
    return float(np.cumsum(np.multiply(left, right))[-1])


@pytest.mark.parametrize("dimension", [1, 64, 2000])
def test_bounds_contain_exact_inner_product(dimension):
    rng = np.random.default_rng(1)
    vectors = rng.standard_cauchy((60, dimension)) * 10.0 ** rng.integers(
        -30, 30, (60, 1)
    )
    lower, upper = inner_product_bounds(quantise(vectors), quantise(vectors))
    assert (lower <= vectors @ vectors.T).all() and (vectors @ vectors.T <= upper).all()


@pytest.mark.parametrize("block_values", [150, 1 << 19])
def test_neighbours_match_brute_force(spark, block_values):
    vectors = np.random.default_rng(2).normal(size=(300, 8))
    vectors[::3] = vectors[0]
    valid_rows = [*enumerate(vectors.tolist()), (1, vectors[1].tolist())]
    valid_rows += [(400, [1.0, 2.0]), (401, [3.0, -1.0]), (450, [1.0])]
    invalid_vectors = [
        None,
        [],
        [0.0] * 8,
        [None] + [1.0] * 7,
        [math.nan] * 8,
        [math.inf] * 8,
    ]
    rows = [
        *valid_rows,
        *[(1000 + 50 * i, vec) for i, vec in enumerate(invalid_vectors)],
        (None, [9.0] * 8),
    ]
    embeddings_df = spark.createDataFrame([(*row, "own") for row in rows], SCHEMA)
    expected = []
    for query_id, query in (row for row in valid_rows if row[0] % 50 == 0):
        candidates = [
            (i, vec)
            for i, vec in valid_rows
            if i != query_id and len(vec) == len(query)
        ]
        top_k = sorted((-dot_product(query, vec), i) for i, vec in candidates)[:5]
        expected += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(top_k, 1)
        ]
    actual_df = nearest_neighbours(
        embeddings_df.where("vec_id % 50 = 0"), embeddings_df, 5, block_values
    )
    assert sorted(map(tuple, actual_df.collect())) == expected


def test_empty_input_returns_no_neighbours(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert nearest_neighbours(empty_df, empty_df).count() == 0
