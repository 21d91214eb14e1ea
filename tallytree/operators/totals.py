"""Gross cost per project, ancestor and folder.

Billing is first aggregated to one row per project and path, so map-side aggregation handles the
skew from the busiest project. Only those rows are exploded by ancestor or joined.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallytree.functions.billing import project_id
from tallytree.functions.dates import usage_date_between
from tallytree.functions.money import (
    sum_partial_totals,
    cast_totals_to_double,
    exact_sum,
    safe_divide,
)
from tallytree.functions.paths import organization_id, path_ids
from tallytree.operators.joins import null_safe_join


def sum_cost_by_group(df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Return the row count and gross cost per group, or overall. Cost is null for empty input."""
    return cast_totals_to_double(
        df.groupBy(*group_cols).agg(
            F.count("*").alias("row_count"), exact_sum("cost").alias("total_cost")
        )
    )


def find_busiest_organization(df: DataFrame) -> str:
    """Return the most frequent organization id in ``ancestry_numbers``, or '' if there is none."""
    counts = (
        df.groupBy(organization_id("ancestry_numbers").alias("id")).count().dropna()
    )
    busiest = counts.orderBy(F.desc("count"), "id").first()
    return busiest.id if busiest else ""


def sum_cost_by_ancestor(
    billing: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Roll up gross cost to each ancestor, both overall and for usage within the date range."""
    path_costs = billing.groupBy(project_id(), "project.ancestry_numbers").agg(
        exact_sum("cost").alias("total_cost"),
        exact_sum(
            F.when(usage_date_between(start_date, end_date), F.col("cost"))
        ).alias("range_cost"),
    )
    return cast_totals_to_double(
        _explode_ancestors(path_costs)
        .groupBy("ancestor_id")
        .agg(*sum_partial_totals("total_cost", "range_cost"), _project_count())
    )


def list_projects_under_ancestors(paths: DataFrame) -> DataFrame:
    """Return one row per project path and ancestor, with the ancestor's level in that path."""
    level = F.array_position(path_ids("ancestry_numbers"), F.col("ancestor_id")) - 1
    return _explode_ancestors(paths.where(F.col("projectid").isNotNull())).select(
        "ancestor_id",
        "projectid",
        "ancestry_numbers",
        level.cast("int").alias("ancestor_level"),
    )


def get_top_projects(billing: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the most expensive projects per ancestor and currency, with their share of cost."""
    group_cols = ["ancestor_id", "currency"]
    path_costs = (
        billing.where(F.col("project.id").isNotNull())
        .groupBy(project_id(), "project.ancestry_numbers", "currency")
        .agg(exact_sum("cost").alias("cost"))
    )
    project_costs = (
        _explode_ancestors(path_costs)
        .groupBy(*group_cols, "projectid")
        .agg(*sum_partial_totals("cost"))
    )
    # When row_number is the only window function, Spark limits each group before the shuffle. The
    # group total therefore comes from a separate aggregation instead of a second window function.
    rank = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(F.desc("cost"), "projectid")
    )
    top_projects = project_costs.withColumn("place", rank).where(
        F.col("place") <= top_n
    )
    group_totals = project_costs.groupBy(*group_cols).agg(F.sum("cost").alias("whole"))
    share = F.when(F.col("whole") > 0, safe_divide("cost", "whole")).alias("share")
    return cast_totals_to_double(
        null_safe_join(top_projects, group_totals, group_cols).select(
            *group_cols, "place", "projectid", "cost", share
        )
    )


def with_organization_total(paths: DataFrame) -> DataFrame:
    """Replace each project path's cost with the total cost of its organization.

    A window would put the largest organization in a single task, so the total is joined back.
    """
    paths = paths.withColumn("organization_id", organization_id("ancestry_numbers"))
    totals = paths.groupBy("organization_id").agg(
        F.sum("cost").alias("total_cost_by_org")
    )
    return cast_totals_to_double(
        null_safe_join(paths.drop("cost"), totals, ["organization_id"])
    )


def sum_cost_by_folder(
    paths: DataFrame, long_dim: DataFrame, folder_col: str = "folder_name"
) -> DataFrame:
    """Return the gross cost and project count per folder.

    Pass ``"folder_id"`` to distinguish folders with the same name. A project's full cost is counted
    once for each of its rows in the long-format dimension.
    """
    return cast_totals_to_double(
        _with_project_cost(long_dim, paths)
        .groupBy(folder_col)
        .agg(F.sum("cost").alias("total_cost"), _project_count())
    )


def reconcile_folder_costs(paths: DataFrame, long_dim: DataFrame) -> DataFrame:
    """Compare each folder's cost with the total cost of its child folders.

    The difference is the cost directly in the folder or below the last level of the dimension.
    """
    edges = (
        _with_project_cost(long_dim.where(F.col("folder_id").isNotNull()), paths)
        .groupBy("folder_id", "parent_folder_id")
        .agg(*sum_partial_totals("cost"))
    )
    endpoints = F.posexplode(F.array("folder_id", "parent_folder_id")).alias(
        "end", "folder_id"
    )
    is_own_cost = F.col("end") == 0
    is_child_cost = F.col("end") == 1
    folder_totals = (
        edges.select("cost", endpoints)
        .groupBy("folder_id")
        .agg(
            F.sum(F.when(is_own_cost, F.col("cost"))).alias("total"),
            F.sum(F.when(is_child_cost, F.col("cost")).otherwise(0)).alias(
                "children_total"
            ),
            F.count_if(is_child_cost).alias("child_count"),
        )
        .where(F.col("total").isNotNull())
    )
    return cast_totals_to_double(
        folder_totals.withColumn("difference", F.col("total") - F.col("children_total"))
    )


def _project_count() -> Column:
    return F.count_distinct("projectid").alias("project_count")


def _explode_ancestors(paths: DataFrame) -> DataFrame:
    """Explode each row into one row per distinct ancestor id in its path."""
    ancestor_ids = F.array_distinct(path_ids("ancestry_numbers"))
    return paths.withColumn("ancestor_id", F.explode(ancestor_ids))


def _with_project_cost(long_dim: DataFrame, paths: DataFrame) -> DataFrame:
    """Join each project's total ``cost`` to its rows in the long-format dimension."""
    costs = (
        paths.where(F.col("projectid").isNotNull())
        .groupBy("projectid")
        .agg(*sum_partial_totals("cost"))
    )
    return null_safe_join(long_dim, costs, ["projectid"])
