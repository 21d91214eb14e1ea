"""Billing queries: ingestion, scans and filters, and aggregations over ancestry paths."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallytree.functions import dates, paths
from tallytree.functions.billing import invoice_month, project_id, service_id, sku_id
from tallytree.jobs import loading, reporting
from tallytree.operators import (
    attribution,
    charges,
    dimensions,
    sampling,
    sketches,
    totals,
    tree,
)
from tallytree.plans.folders import build_wide_dim
from tallytree.plans.trial import create_temp_table
from tallytree.sources.inputs import load
from tallytree.sources.landing import LandedBilling
from tallytree.sources.scratch import materialize, new_scratch_path

# The report date, and the year-to-date range of usage dates that are complete as of that date.
REPORT_DAY = date(2019, 5, 22)
FIRST_DAY = date(2019, 1, 1)
LAST_DAY = date(2019, 5, 21)


def billing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest billing and return control totals of loaded and quarantined rows per ingest date.

    A row is quarantined if it ends before it starts or has no positive conversion rate. All other
    rows are loaded unchanged, so the two counts sum to the export's row count.

    The ``ingest-billing`` command runs the same job against a persistent table.
    """
    target = LandedBilling(spark, new_scratch_path(spark))
    loading.ingest_billing(_load_billing(spark, data_dir), target)
    return charges.control_totals(target.read())


def scan_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all billing rows with the main nested fields flattened."""
    return _load_billing(spark, data_dir).select(
        "billing_account_id",
        service_id(),
        sku_id(),
        "usage_start_time",
        "usage_end_time",
        project_id(),
        "project.ancestry_numbers",
        "location.region",
        "cost",
        "currency",
        F.col("usage.amount").alias("usage_amount"),
        invoice_month(),
        "cost_type",
        "ingest_date",
    )


def scan_ingest_day(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return one ingest date's cost rows that are at least three folders deep, with level ids.

    ``day`` is the ingest date, not the usage date. If billing is partitioned by ingest date,
    partition pruning limits the scan to that day's files.
    """
    ingested_rows = _load_billing(spark, data_dir).where(
        F.col("ingest_date") == F.lit(day)
    )
    nested_rows = attribution.select_cost_columns(ingested_rows).where(
        paths.has_folders("ancestry_numbers", 3)
    )
    return dimensions.with_level_ids(nested_rows)


def filter_usage_dates(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Return cost rows whose usage started between ``first_day`` and ``last_day``, inclusive."""
    return _load_cost_rows(spark, data_dir).where(
        dates.usage_date_between(first_day, last_day)
    )


def filter_min_depth(spark: SparkSession, data_dir: str, folders: int = 4) -> DataFrame:
    """Return cost rows whose path contains at least the given number of folders."""
    return _load_cost_rows(spark, data_dir).where(
        paths.has_folders("ancestry_numbers", folders)
    )


def filter_under_ancestor(
    spark: SparkSession,
    data_dir: str,
    ancestor_id: str | None = None,
    substring: bool = False,
) -> DataFrame:
    """Return cost rows under an organization or folder.

    Defaults to the organization with the most rows. ``ancestor_id`` must match a full path segment
    unless ``substring`` is set.
    """
    cost_rows = _load_cost_rows(spark, data_dir)
    ancestor_id = ancestor_id or totals.find_busiest_organization(cost_rows)
    return cost_rows.where(
        paths.has_ancestor("ancestry_numbers", ancestor_id, substring)
    )


def path_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cost rows with the ids of their organization and first four folders."""
    return dimensions.with_level_ids(_load_cost_rows(spark, data_dir))


def path_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct path with its raw organization and top folder segments."""
    return _load_distinct_paths(spark, data_dir).withColumns(
        {
            "organization": paths.path_segment("ancestry_numbers", 1),
            "highest_folder": paths.path_segment("ancestry_numbers", 2),
        }
    )


def path_substring(
    spark: SparkSession, data_dir: str, position: int = 2, length: int = 12
) -> DataFrame:
    """Return each distinct path with a fixed substring, its organization id and its folder part.

    ``position`` is 1-based. The default substring is the organization id if that has 12 digits.
    """
    return _load_distinct_paths(spark, data_dir).withColumns(
        {
            "path_slice": F.substring("ancestry_numbers", position, length),
            "organization_id": paths.organization_id("ancestry_numbers"),
            "folder_part": paths.folder_part("ancestry_numbers"),
        }
    )


def masked_cost_export(
    spark: SparkSession, data_dir: str, secret: str = "demo-key"
) -> DataFrame:
    """Export billing with deterministic tokens for account, project, organization and folder ids.

    The default secret is insecure. The ``export-masked`` command reads your secret from a file.
    """
    output = create_temp_table(spark)
    reporting.export_masked(_load_billing(spark, data_dir), output, secret)
    return output.read().select(
        F.col("billing_account_id").alias("account_token"),
        F.col("project.id").alias("project_token"),
        F.col("project.ancestry_numbers").alias("masked_path"),
        service_id(),
        sku_id(),
        "usage_start_time",
        "usage_end_time",
        "cost",
        "currency",
        invoice_month(),
        "ingest_date",
    )


def usage_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billing row count and gross cost per usage date and currency."""
    return totals.sum_cost_by_group(
        _load_billing(spark, data_dir), dates.usage_date(), "currency"
    )


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all billing rows, those with a project and those with a path."""
    return _load_billing(spark, data_dir).agg(
        F.count("*").alias("row_count"),
        F.count("project.id").alias("rows_with_project"),
        F.count("project.ancestry_numbers").alias("rows_with_path"),
    )


def total_cost(
    spark: SparkSession,
    data_dir: str,
    project: str | None = None,
    ancestor_id: str | None = None,
    folder_name: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Return the gross cost of the billing rows that match all given filters, if any are given.

    ``ancestor_id`` is matched against each row's billed path. ``folder_name`` is matched against
    the long-format dimension, as in ``cost_by_folder``. The cost is null if no rows match.
    """
    cost_rows = _load_cost_rows(spark, data_dir).where(
        dates.usage_date_between(first_day, last_day)
    )
    if project is not None:
        cost_rows = cost_rows.where(F.col("projectid") == project)
    if ancestor_id is not None:
        cost_rows = cost_rows.where(paths.has_ancestor("ancestry_numbers", ancestor_id))
    if folder_name is not None:
        long_dim = dimensions.unpivot_dimension(build_wide_dim(spark, data_dir))
        cost_rows = attribution.join_long_dimension(
            cost_rows, long_dim.where(F.col("folder_name") == folder_name)
        )
    return totals.sum_cost_by_group(cost_rows)


def total_cost_by_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billing row count and gross cost per project.

    Rows without a project form one group, so the totals sum to the overall cost. As in all gross
    totals without a currency column, amounts are summed without currency conversion.
    """
    return totals.sum_cost_by_group(_load_billing(spark, data_dir), project_id())


def total_cost_by_ancestor(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Return gross cost per organization and folder, overall and within a usage date range.

    A row counts once toward each id in its billed path, at any depth. ``range_cost`` is null if
    there was no usage in the range.
    """
    return totals.sum_cost_by_ancestor(
        _load_billing(spark, data_dir), first_day, last_day
    )


def projects_under_ancestor(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct projects and paths billed under each organization and folder."""
    return totals.list_projects_under_ancestors(
        dimensions.aggregate_path_costs(_load_billing(spark, data_dir))
    )


def top_projects_per_folder(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the ``count`` most expensive projects under each organization and folder.

    Projects are ranked by gross cost within each currency, with ties broken by ascending id.
    ``share`` is the project's fraction of the total project cost under that ancestor, or null if
    that total is not positive.
    """
    return totals.get_top_projects(_load_billing(spark, data_dir), count)


def org_cost_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each billed path of each current project, with its organization's total cost.

    The organization is the first id in the billed path. Only projects whose ancestor chain reaches
    a root are listed and included in the totals.
    """
    project_chains = tree.get_project_chains(load(spark, data_dir, "org_nodes"))
    path_costs = dimensions.aggregate_path_costs(_load_billing(spark, data_dir))
    matched_costs = path_costs.join(project_chains.select("projectid"), "projectid")
    return totals.with_organization_total(materialize(matched_costs))


def approx_projects_per_ancestor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct active projects under each ancestor, per month and overall."""
    return sketches.estimate_projects_per_ancestor(_load_billing(spark, data_dir))


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of each service's charges.

    Returns one row per service and currency. Every estimate is an observed cost; the count, min
    and max are exact.
    """
    return sketches.estimate_cost_quantiles(_load_billing(spark, data_dir))


def approx_frequent_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the label key-value pairs that appear on at least 0.5% of billing rows."""
    return sketches.find_frequent_labels(_load_billing(spark, data_dir))


def billing_audit_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 1
) -> DataFrame:
    """Draw a reproducible, weighted random sample of each account's charges.

    Returns ``size`` rows per account, or all rows if it has fewer. The sum of cost times ``weight``
    estimates the account's total. The same input and seed always produce the same sample.
    """
    return sampling.draw_audit_sample(_load_billing(spark, data_dir), size, seed)


def _load_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "billing")


def _load_cost_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution.select_cost_columns(_load_billing(spark, data_dir))


def _load_distinct_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_cost_rows(spark, data_dir).select("ancestry_numbers").distinct()
