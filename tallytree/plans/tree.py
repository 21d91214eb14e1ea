"""Plans for the current and historical resource tree, and for attributing cost to its nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallytree.jobs import hierarchy as jobs
from tallytree.operators import history, tree, tree_costs
from tallytree.plans.trial import REFRESH_AUDIT_STAMP, create_temp_table
from tallytree.sources.inputs import load


def ancestor_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ancestors of every project, nearest first.

    This is the tree's closure table; ``hop`` 0 is the project itself. Projects with a broken or
    cyclic ancestor chain are excluded, so the result never contains a partial chain.
    """
    return tree.build_closure_table(load(spark, data_dir, "org_nodes"))


def tree_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair broken branches using the ancestry response log and return the resulting tree.

    The ``repair-tree`` command writes the repaired tree to a location of your choice.
    """
    nodes_df = load(spark, data_dir, "org_nodes")
    responses_df = load(spark, data_dir, "ancestry_responses")
    return jobs.repair_tree(nodes_df, responses_df, create_temp_table(spark))


def tree_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every node for cycles, missing parents and a missing organization.

    ``status`` is 'ok', 'no_organization', 'missing_ancestor', 'in_cycle' or 'below_cycle'. Nodes
    with the same ``top_id`` share a root, missing ancestor or cycle and are repaired together.
    """
    return tree.check_integrity(load(spark, data_dir, "org_nodes"))


def build_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the path dimension: each project's paths, its folder and that folder's parent.

    The ID path starts at the organization and the name path at the top-level folder. Projects
    whose ancestor chain does not reach a root are excluded.

    The ``build-paths`` command writes the dimension with user and timestamp audit columns.
    """
    output_table = create_temp_table(spark)
    jobs.build_path_dimension(
        load(spark, data_dir, "org_nodes"), output_table, REFRESH_AUDIT_STAMP
    )
    return output_table.read().drop("create_user", "create_timestamp")


def subtree_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the direct and total cost of each organization and folder in the current tree.

    All of a project's cost is attributed to its current path, regardless of the paths it was
    billed under. ``project_count`` includes projects that were never billed.
    """
    billing_df = load(spark, data_dir, "billing")
    nodes_df = load(spark, data_dir, "org_nodes")
    return tree_costs.compute_subtree_costs(billing_df, nodes_df)


def reorg_cost_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute historical cost whose current top-level folder differs from the billed one.

    Returns one row per billed location, current location and currency, showing the cost that a
    restatement after a reorganization would reallocate.
    """
    return tree_costs.compute_reorg_shifts(
        load(spark, data_dir, "billing"), _load_ancestor_chains(spark, data_dir)
    )


def dormant_projects(
    spark: SparkSession, data_dir: str, idle_days: int = 30
) -> DataFrame:
    """Find existing projects that were never billed or have been idle for at least ``idle_days``.

    These are shutdown candidates, each listed with the top-level folder responsible for it.
    """
    billing_df = load(spark, data_dir, "billing")
    return tree_costs.dormant_projects(
        billing_df, _load_ancestor_chains(spark, data_dir), idle_days
    )


def account_common_ancestor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each billing account's owner, defined as the lowest common ancestor of its projects.

    Only projects whose ancestor chain reaches a root are considered. The owner is null if there
    are no such projects or they have no common ancestor.
    """
    return tree_costs.find_account_owners(
        load(spark, data_dir, "billing"), _load_ancestor_chains(spark, data_dir)
    )


def project_path_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each project's path history as versions with validity intervals (SCD Type 2).

    A version is valid until billing first shows a different path, so there are no overlaps or
    gaps. Returning to an earlier path starts a new version.
    """
    return history.build_path_history(load(spark, data_dir, "billing"))


def moved_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find folders that appear at more than one position in the billing ancestry paths.

    Returns one row per folder, level and parent, with the first and last usage timestamps seen at
    that position.
    """
    return history.moved_folders(load(spark, data_dir, "billing"))


def cost_as_of_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute cost to the organization and top-level folder last reported as of its usage time.

    The as-of join also covers rows with no ancestry path. Every billing row is counted once;
    ``matched`` is false when there is no prior usable ancestry response.
    """
    billing_df = load(spark, data_dir, "billing")
    responses_df = load(spark, data_dir, "ancestry_responses")
    return history.attribute_cost_as_of_replies(billing_df, responses_df)


def _load_ancestor_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return tree.get_project_chains(load(spark, data_dir, "org_nodes"))
