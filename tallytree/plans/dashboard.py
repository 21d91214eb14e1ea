"""Queries for the cost dashboard and its data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallytree.functions.billing import project_id
from tallytree.jobs import reporting
from tallytree.operators import dashboard, hierarchy, ledger
from tallytree.plans.trial import REFRESH_AUDIT_STAMP, create_temp_table
from tallytree.sources.inputs import load
from tallytree.sources.scratch import new_scratch_path


def cost_with_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross and credit line items with their project's organization and four folder levels.

    This table backs the cost dashboard. Each billing row produces one ' Gross' line and one line
    per named credit, so cost and credits can be aggregated by any column. A project stored under
    two organization names has its lines duplicated; an unmatched project gets null hierarchy columns.

    The ``build-dashboard`` command writes this table, preserving the nested billing columns.
    """
    output_table = create_temp_table(spark)
    reporting.build_dashboard(
        *_load_billing_and_hierarchy(spark, data_dir), output_table
    )
    return dashboard.flatten_ledger_lines(output_table.read())


def dashboard_after_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly totals that the nightly job publishes after refreshing the hierarchy.

    One row per invoice month, currency and hierarchy path. Refreshed projects are counted once,
    under their current names; all others use their existing hierarchy rows.

    The ``nightly`` command runs both stages against persisted tables.
    """
    billing_df, hierarchy_df = _load_billing_and_hierarchy(spark, data_dir)
    project_ids_df = hierarchy.parse_project_ids(load(spark, data_dir, "project_list"))
    nodes_df = load(spark, data_dir, "org_nodes")
    hierarchy_table = create_temp_table(spark, hierarchy_df)
    output_table = create_temp_table(spark)
    reporting.run_nightly(
        billing_df,
        project_ids_df,
        nodes_df,
        hierarchy_table,
        new_scratch_path(spark),
        output_table,
        REFRESH_AUDIT_STAMP,
    )
    return output_table.read()


def cost_rollup_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up gross cost, credits and net cost, with a subtotal at each hierarchy level.

    ``depth`` ranges from 0 (the grand total per currency) to 5 (the fourth folder level). It also
    distinguishes a subtotal from a group whose name is null.
    """
    return dashboard.rollup(*_load_billing_and_hierarchy(spark, data_dir))


def unattributed_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost that cannot be attributed to a top-level folder, with the reason.

    One row per account, project and currency. ``reason`` identifies what to fix: the charge has no
    project, the project is missing from the hierarchy, or it has no top-level folder.
    """
    return dashboard.find_unattributed_cost(
        *_load_billing_and_hierarchy(spark, data_dir)
    )


def double_counted_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the projects that are double-counted in reports, with the excess cost.

    A moved project has multiple wide dimension rows, and a project stored under several organization
    names has multiple dashboard entries. Each extra row duplicates the project's full cost.
    """
    return dashboard.find_double_counted_cost(
        *_load_billing_and_hierarchy(spark, data_dir)
    )


def cost_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross and credit line items before the join to the hierarchy."""
    return dashboard.flatten_ledger_lines(
        ledger.ledger(load(spark, data_dir, "billing")), place=()
    )


def unnest_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per named credit, with its billing row's account, project and start time."""
    return ledger.unnest_credits(load(spark, data_dir, "billing")).select(
        "billing_account_id",
        project_id(),
        "usage_start_time",
        "credit_name",
        "credit_amount",
    )


def pivot_nested_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each project's stored hierarchy to one column per folder level for the dashboard."""
    return dashboard.pivot_levels(load(spark, data_dir, "project_hierarchy"))


def _load_billing_and_hierarchy(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "billing"), load(spark, data_dir, "project_hierarchy")
