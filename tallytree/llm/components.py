"""Union-find over an edge list, implemented with DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallytree.llm.steps import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each node that the edges ``(a, b)`` connect to a smaller node.

    The root is the smallest node in the component and has no row of its own. Each iteration hooks
    every root under its smallest neighbour, compresses paths and drops edges within a tree, so the
    number of iterations is logarithmic. No task has to hold a whole component: the edges of a
    high-degree node are handled by partial aggregation and by adaptive execution's skew joins.
    """
    edges = materialize(_canonicalize_edges(edges))
    if edges.isEmpty():
        return edges.toDF("node", "root")
    forest = _hook_and_compress(edges)
    while not (
        edges := materialize(_canonicalize_edges(_map_edges_to_roots(edges, forest)))
    ).isEmpty():
        forest = materialize(_merge_forests(forest, _hook_and_compress(edges)))
    return forest


def merge_components(forest: DataFrame, edges: DataFrame) -> DataFrame:
    """Update a ``connected_components`` result with additional ``edges``."""
    return _merge_forests(
        forest, connected_components(_map_edges_to_roots(edges, forest))
    )


def with_root(
    df: DataFrame, forest: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the root of ``node_col``. A node with no row in ``forest`` is its own root."""
    roots = forest.select(F.col("node").alias("_node"), F.col("root").alias("_root"))
    # A null-safe join reshuffles both sides, which lets Spark split a large tree's skewed partition.
    joined = df.join(roots, F.col(node_col).eqNullSafe(F.col("_node")), "left")
    return joined.withColumn(output_col, F.coalesce("_root", node_col)).drop(
        "_node", "_root"
    )


def _map_edges_to_roots(edges: DataFrame, forest: DataFrame) -> DataFrame:
    return with_root(with_root(edges, forest, "a", "a"), forest, "b", "b")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge so that ``a > b``, and deduplicate."""
    endpoints = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    return edges.where("a != b").select(endpoints).distinct()


def _hook_and_compress(edges: DataFrame) -> DataFrame:
    """Hook each node under its smallest neighbour, then flatten the trees by pointer jumping."""
    forest = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
    while True:
        with_grandparent = materialize(with_root(forest, forest, "root", "above"))
        forest = with_grandparent.select("node", F.col("above").alias("root"))
        if with_grandparent.where("above != root").isEmpty():
            return forest


def _merge_forests(forest: DataFrame, root_forest: DataFrame) -> DataFrame:
    """Merge ``forest`` and a forest over its roots into a single flat forest."""
    return with_root(forest, root_forest, "root", "root").unionByName(root_forest)
