"""Cost dashboard: the ledger joined to the stored hierarchy, its totals and attribution checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallytree.functions.billing import invoice_month, project_id, service_id, sku_id
from tallytree.functions.dates import usage_date
from tallytree.functions.money import (
    sum_partial_totals,
    cast_totals_to_double,
    exact_sum,
)
from tallytree.functions.paths import has_folders, path_ids
from tallytree.operators.dimensions import NUM_FOLDER_LEVELS, aggregate_path_costs
from tallytree.operators.hierarchy import folder_name_at
from tallytree.operators.joins import null_safe_join, lookup_wide_facts
from tallytree.operators.ledger import sum_gross_and_credits, ledger, net

# Dashboard columns for folder levels 1 to 4, named after the role that usually owns each level.
LEVEL_NAMES = ("svp", "vp", "sr_dir", "dir")
HIERARCHY_COLUMNS = ("organization_name", *LEVEL_NAMES)

DAILY_KEY = ["usage_date", "organization_name", "svp", "currency", "cost_metric_type"]


def pivot_levels(
    hierarchy: DataFrame, level_names: Sequence[str] = LEVEL_NAMES
) -> DataFrame:
    """Pivot to one entry per organization name and project, with a folder name column per level.

    Conflicting names resolve to the maximum. Projects without folders are kept.
    """
    name_cols = [
        F.max(folder_name_at(level)).alias(name)
        for level, name in enumerate(level_names, start=1)
    ]
    return hierarchy.groupBy("organization_name", "projectid").agg(*name_cols)


def lines(
    billing: DataFrame, hierarchy: DataFrame, level_names: Sequence[str] = LEVEL_NAMES
) -> DataFrame:
    """Return each ledger line once per hierarchy entry of its project, keeping unmatched lines.

    Rows are joined before they are exploded into lines, so each is shuffled at most once.
    """
    hierarchy_entries = pivot_levels(hierarchy, level_names)
    joined = lookup_wide_facts(
        billing.withColumn("_project", F.col("project.id")),
        hierarchy_entries.withColumn("_project", F.col("projectid")),
        ["_project"],
    )
    return ledger(joined.drop("_project"))


def flatten_ledger_lines(
    ledger_lines: DataFrame, place: Sequence[str] = HIERARCHY_COLUMNS
) -> DataFrame:
    """Flatten ledger lines for tools that cannot read nested types.

    ``place`` lists the hierarchy columns to include.
    """
    return ledger_lines.select(
        "billing_account_id",
        service_id(),
        sku_id(),
        "usage_start_time",
        "usage_end_time",
        F.col("project.id").alias("project_id"),
        F.col("project.name").alias("project_name"),
        "cost",
        "currency",
        F.col("usage.amount").alias("usage_amount"),
        "cost_metric_type",
        "credit_amount",
        invoice_month(),
        "cost_type",
        *place,
    )


def rollup(billing: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Compute subtotals per currency, from the grand total (``depth`` 0) to the last folder level."""
    joined = _join_hierarchy_entries(
        sum_gross_and_credits(billing, project_id(), "currency"),
        pivot_levels(hierarchy),
    )
    grouping_sets = [
        ["currency", *HIERARCHY_COLUMNS[:depth]]
        for depth in range(len(HIERARCHY_COLUMNS) + 1)
    ]
    depth = (len(HIERARCHY_COLUMNS) - F.bit_count(F.grouping_id())).alias("depth")
    totals = joined.groupingSets(grouping_sets, "currency", *HIERARCHY_COLUMNS).agg(
        depth, *sum_partial_totals("gross", "credit_total")
    )
    return cast_totals_to_double(
        totals.select(
            "currency", "depth", *HIERARCHY_COLUMNS, "gross", "credit_total", net()
        )
    )


def compute_monthly_totals(billing: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Compute project count, gross, credits and net per invoice month, currency and folder path."""
    project_totals = sum_gross_and_credits(
        billing, project_id(), invoice_month(), "currency"
    )
    totals = (
        _join_hierarchy_entries(project_totals, pivot_levels(hierarchy)).groupBy(
            "invoice_month", "currency", *HIERARCHY_COLUMNS
        )
        # A project has one entry per organization name, so no distinct count is needed.
        .agg(
            F.count("projectid").alias("project_count"),
            *sum_partial_totals("gross", "credit_total"),
        )
    )
    return cast_totals_to_double(totals.select("*", net()))


def compute_daily_totals(billing: DataFrame, hierarchy_entries: DataFrame) -> DataFrame:
    """Compute exact ledger totals per usage date, top-level folder, currency and metric type.

    ``hierarchy_entries`` is the output of ``pivot_levels``, so a streaming job pivots only once.
    """
    project_totals = (
        ledger(billing)
        .groupBy(project_id(), usage_date(), "currency", "cost_metric_type")
        .agg(
            F.count("*").alias("line_count"),
            exact_sum("cost").alias("cost"),
            exact_sum(F.coalesce("credit_amount", F.lit(0))).alias("credit_amount"),
        )
    )
    return (
        _join_hierarchy_entries(project_totals, hierarchy_entries)
        .groupBy(*DAILY_KEY)
        .agg(*sum_partial_totals("line_count", "cost", "credit_amount"))
    )


def find_unattributed_cost(billing: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Return cost not attributed to a top-level folder, per account and project, with the reason."""
    spend = billing.groupBy("billing_account_id", project_id(), "currency").agg(
        F.count("*").alias("row_count"),
        exact_sum("cost").alias("cost"),
        F.max("usage_start_time").alias("last_usage"),
    )
    hierarchy_projects = hierarchy.groupBy("projectid").agg(
        F.bool_or(folder_name_at(1).isNotNull()).alias("has_top_folder")
    )
    reason = (
        F.when(F.col("projectid").isNull(), "no_project")
        .when(F.col("has_top_folder").isNull(), "not_in_hierarchy")
        .when(~F.col("has_top_folder"), "no_folder")
        .alias("reason")
    )
    report = null_safe_join(spend, hierarchy_projects, ["projectid"], "left").select(
        "billing_account_id",
        "projectid",
        "currency",
        reason,
        "row_count",
        "cost",
        "last_usage",
    )
    return cast_totals_to_double(report.where(F.col("reason").isNotNull()))


def find_double_counted_cost(billing: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Return projects with multiple wide dimension or dashboard rows, and the overcounted cost."""
    level_ids = F.slice(path_ids("ancestry_numbers"), 1, NUM_FOLDER_LEVELS + 1)
    wide_row_key = F.when(has_folders("ancestry_numbers", NUM_FOLDER_LEVELS), level_ids)
    project_costs = (
        aggregate_path_costs(billing)
        .where(F.col("projectid").isNotNull())
        .groupBy("projectid")
        .agg(
            F.count_distinct(wide_row_key).alias("wide_rows"),
            *sum_partial_totals("cost"),
        )
    )
    dashboard_counts = hierarchy.groupBy("projectid").agg(
        F.count_distinct("organization_name").alias("dashboard_rows")
    )
    excess_cols = {
        f"{report}_excess": F.col("cost")
        * F.greatest(F.col(f"{report}_rows") - 1, F.lit(0))
        for report in ("wide", "dashboard")
    }
    return cast_totals_to_double(
        project_costs.join(dashboard_counts, "projectid", "left")
        .fillna({"dashboard_rows": 0})
        .where(F.greatest("wide_rows", "dashboard_rows") > 1)
        .select("projectid", "wide_rows", "dashboard_rows", "cost")
        .withColumns(excess_cols)
    )


def _join_hierarchy_entries(
    project_totals: DataFrame, hierarchy_entries: DataFrame
) -> DataFrame:
    """Left join project totals to their hierarchy entries, with the same fan-out as ``lines``."""
    return null_safe_join(project_totals, hierarchy_entries, ["projectid"], "left")
