"""Map costs and billing accounts to the current tree, regardless of their billed paths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallytree.functions.billing import project_id
from tallytree.functions.dates import usage_date
from tallytree.functions.money import (
    sum_partial_totals,
    cast_totals_to_double,
    exact_sum,
)
from tallytree.functions.paths import level_id
from tallytree.operators import tree
from tallytree.operators.joins import null_safe_join
from tallytree.operators.tree import FOLDER, ORGANIZATION, PROJECT
from tallytree.sources.scratch import materialize


def compute_subtree_costs(billing: DataFrame, nodes: DataFrame) -> DataFrame:
    """Roll up project count, direct cost and total cost per resolved organization and folder."""
    costs = billing.groupBy(project_id()).agg(exact_sum("cost")).toDF("node_id", "cost")
    resolved = (
        tree.resolve_ancestors(nodes)
        .where(F.col("error").isNull())
        .join(costs, "node_id", "left")
    )
    # A project's cost rolls up to all its ancestors. Other nodes emit a zero-cost row for
    # themselves, so nodes without projects still appear in the output.
    is_project = F.col("node_type") == PROJECT
    rollup_targets = F.when(is_project, F.col("ancestors")).otherwise(
        F.array(tree.to_chain_entry())
    )
    contributions = resolved.select(
        is_project.alias("is_project"),
        F.coalesce(F.when(is_project, F.col("cost")), F.lit(0)).alias("cost"),
        F.posexplode(rollup_targets).alias("steps_above_parent", "node"),
    )
    is_direct = F.col("steps_above_parent") == 0
    return cast_totals_to_double(
        contributions.where(F.col("node.type").isin(ORGANIZATION, FOLDER))
        .groupBy(
            F.col("node.id").alias("node_id"),
            F.col("node.type").alias("node_type"),
            F.col("node.name").alias("display_name"),
        )
        .agg(
            F.count_if("is_project").alias("project_count"),
            F.sum(F.when(is_direct, F.col("cost")).otherwise(0)).alias("direct_cost"),
            F.sum("cost").alias("total_cost"),
        )
    )


def compute_reorg_shifts(billing: DataFrame, chains: DataFrame) -> DataFrame:
    """Sum the cost that changes organization or top folder when restated under the current tree."""
    billed = (
        billing.groupBy(project_id(), "project.ancestry_numbers", "currency")
        .agg(exact_sum("cost").alias("cost"))
        .withColumns(
            {
                "billed_org_id": level_id("ancestry_numbers", 0),
                "billed_folder_id": level_id("ancestry_numbers", 1),
            }
        )
    )
    current = chains.select(
        "projectid",
        tree.topmost_of_type("ancestors", ORGANIZATION)["id"].alias("current_org_id"),
        tree.topmost_of_type("ancestors", FOLDER)["id"].alias("current_folder_id"),
    )
    billed_keys = ["billed_org_id", "billed_folder_id"]
    current_keys = ["current_org_id", "current_folder_id"]
    return cast_totals_to_double(
        null_safe_join(billed, current, ["projectid"])
        .where(
            F.when(
                F.col("billed_org_id").isNotNull(),
                F.array(*billed_keys) != F.array(*current_keys),
            )
        )
        .groupBy(*billed_keys, *current_keys, "currency")
        .agg(
            F.count_distinct("projectid").alias("project_count"),
            *sum_partial_totals("cost"),
        )
    )


def find_account_owners(billing: DataFrame, chains: DataFrame) -> DataFrame:
    """Find the lowest common ancestor of each billing account's projects.

    The common prefix of a set of root-first chains equals that of its lexicographic min and max,
    so two aggregates suffice regardless of how many projects an account has.
    """
    account_projects = billing.select("billing_account_id", project_id()).distinct()
    root_first_chains = chains.select(
        "projectid", F.reverse("ancestors").alias("descent")
    )
    chain_bounds = (
        null_safe_join(account_projects, root_first_chains, ["projectid"], "left")
        .groupBy("billing_account_id")
        .agg(
            F.count("descent").alias("project_count"),
            F.min("descent").alias("least"),
            F.max("descent").alias("greatest"),
        )
    )
    common_prefix = F.filter(
        "least", lambda entry, i: entry["id"] == F.get("greatest", i)["id"]
    )
    common_ancestor = F.try_element_at("shared", F.lit(-1))
    return chain_bounds.withColumn("shared", common_prefix).select(
        "billing_account_id",
        "project_count",
        *[
            common_ancestor[field].alias(f"ancestor_{field}")
            for field in ("id", "type", "name")
        ],
        F.when(common_ancestor.isNotNull(), F.array_size("shared") - 1).alias("depth"),
    )


def dormant_projects(
    billing: DataFrame, chains: DataFrame, idle_days: int = 30
) -> DataFrame:
    """Return current projects that are idle or unbilled, with their organization and top folder.

    ``idle_days`` is measured back from the latest usage date across all billing rows.
    """
    last_usage = materialize(
        billing.groupBy(project_id()).agg(F.max(usage_date()).alias("last_used"))
    )
    as_of_date = last_usage.select(F.max("last_used")).scalar()
    projects = chains.join(last_usage, "projectid", "left").select(
        "projectid",
        tree.topmost_of_type("ancestors", ORGANIZATION)["name"].alias(
            "organization_name"
        ),
        tree.topmost_of_type("ancestors", FOLDER)["name"].alias("top_folder"),
        "last_used",
        F.datediff(as_of_date, "last_used").alias("idle_days"),
    )
    return projects.where(F.isnull("last_used") | (F.col("idle_days") >= idle_days))
