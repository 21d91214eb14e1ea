"""Group billing accounts that are linked by shared projects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallytree.functions.billing import project_id
from tallytree.operators.joins import null_safe_join
from tallytree.sources.scratch import materialize


def group_linked_accounts(billing: DataFrame) -> DataFrame:
    """Return each account with its group ID (the minimum account ID) and the group's size."""
    account_projects = materialize(
        billing.select("billing_account_id", project_id()).distinct()
    )
    # Link each project's accounts to its minimum account ID to avoid generating all pairs.
    lead_accounts = (
        account_projects.where(F.col("projectid").isNotNull())
        .groupBy("projectid")
        .agg(F.min("billing_account_id").alias("lead"))
    )
    edges = materialize(
        null_safe_join(account_projects, lead_accounts, ["projectid"], "left")
        .groupBy("billing_account_id", "lead")
        .agg(F.count("projectid").alias("projects"))
    )
    # Count each project only under its lead account, so it is counted once per group.
    lead_projects = F.when(
        F.col("lead") == F.col("billing_account_id"), F.col("projects")
    ).otherwise(0)
    accounts = edges.groupBy("billing_account_id").agg(
        F.sum(lead_projects).alias("projects")
    )
    roots = connected_components(edges.select("billing_account_id", "lead"))
    members = accounts.join(
        roots.toDF("billing_account_id", "root"), "billing_account_id", "left"
    ).withColumn("group_id", F.coalesce("root", "billing_account_id"))
    groups = members.groupBy("group_id").agg(
        F.count("*").alias("account_count"), F.sum("projects").alias("project_count")
    )
    return null_safe_join(
        members.select("billing_account_id", "group_id"), groups, ["group_id"]
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the minimum reachable node.

    Root nodes are omitted. This alternates the large-star and small-star steps of Kiveris et
    al., "Connected Components in MapReduce and Beyond" (2014), so the number of edges never grows
    and even a long chain takes only a logarithmic number of iterations.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    edges = edges.where(F.col("high") != F.col("low")).distinct()
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's minimum lower neighbour, if any."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = null_safe_join(edges, min_neighbours, ["low"], "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its minimum neighbour."""
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = null_safe_join(edges, _min_neighbours(edges), ["high"])
    return joined.select(high.alias("high"), F.col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or has a single edge to a root."""
    endpoints = edges.select(F.posexplode(F.array("high", "low")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.bool_or(F.col("end") == 0).alias("has_lower"), F.count("*").alias("edges")
    )
    return degrees.where(F.col("has_lower") & (F.col("edges") > 1)).isEmpty()
