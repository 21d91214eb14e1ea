"""Queries for financial statements, spend trends and forecasts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallytree.jobs import loading
from tallytree.models import anomalies, forecast, peers
from tallytree.operators import accounts, charges, finance, planning, trends
from tallytree.plans.billing import REPORT_DAY
from tallytree.plans.trial import create_temp_table
from tallytree.sources.inputs import load, repartition_if_skewed


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's monthly invoice total in its billing currency and in USD.

    The total is split into regular charges, tax, other charges and credits. The USD total is
    null if any row of the invoice lacks a positive conversion rate.
    """
    return finance.compute_invoice_totals(load(spark, data_dir, "billing"))


def redelivered_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoices whose totals are inflated by duplicate rows in the billing export.

    Rows are duplicates if they match on every column except the ingestion date. ``repeated_cost``
    is the portion of ``billed_cost`` from all occurrences after the first.
    """
    return charges.summarize_duplicate_charges(
        repartition_if_skewed(load(spark, data_dir, "billing"))
    )


def monthly_chargeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly chargeback per top-level folder, with the month-over-month change.

    Rows are attributed by their ancestry path at billing time and their usage month. ``net_change``
    is null if the previous calendar month has no cost.
    """
    return finance.compute_chargeback(
        load(spark, data_dir, "billing"), load(spark, data_dir, "org_nodes")
    )


def credits_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate credits by service and credit type.

    One row per service, currency and credit name. ``discount_rate`` is relative to the service's
    total gross cost, including rows without credits.
    """
    return finance.credits_by_type(load(spark, data_dir, "billing"))


def cost_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross cost, credits and net cost per label, including unlabeled spend.

    A billing row is counted once per label, so only sum within a single label key.
    """
    return finance.cost_by_label(load(spark, data_dir, "billing"))


def shared_cost_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate charges that have no project across the projects on the same invoice.

    Shared charges such as tax and support are allocated in proportion to each project's positive
    direct cost. If an invoice has no such project, they remain on a separate row to preserve totals.
    """
    return finance.allocate_shared_cost(load(spark, data_dir, "billing"))


def prorated_daily_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's prorated daily cost.

    A multi-day charge, such as a month of support, is split across the days it covers in proportion
    to its overlap with each day.
    """
    return finance.prorate_by_day(load(spark, data_dir, "billing"))


def linked_billing_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that share projects and therefore must be reconciled together.

    Links are transitive, so each group is a connected component, identified by its minimum account
    ID. Every account has a row.
    """
    return accounts.group_linked_accounts(load(spark, data_dir, "billing"))


def daily_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily cost per organization, with month-to-date and rolling 7-day totals."""
    return trends.compute_daily_trend(load(spark, data_dir, "billing"))


def cost_spikes(spark: SparkSession, data_dir: str, factor: int = 3) -> DataFrame:
    """Return the days on which a project's cost exceeded ``factor`` times its rolling median.

    The median is computed over the billed days in the preceding 28-day window, and requires at
    least seven such days.
    """
    return trends.detect_spikes(load(spark, data_dir, "billing"), factor)


def late_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of ingestion lag for each month's cost.

    One row per usage month, currency and lag in days from the end of usage to ingestion.
    ``arrived_share`` is the cumulative fraction of the month's cost ingested within that lag.
    """
    return trends.compute_arrival_lags(load(spark, data_dir, "billing"))


def daily_cost_merge(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Build the daily summary from rows ingested before ``day``, then incrementally merge the rest.

    One row per project, currency and usage date, matching a full rebuild. ``status`` indicates
    whether the merge kept, updated or inserted the row.

    The ``merge-daily-cost`` command runs the same job against a persisted table.
    """
    billing_df = load(spark, data_dir, "billing")
    summary_table = create_temp_table(spark)
    loading.merge_daily_cost(billing_df, summary_table, before=day)
    loading.merge_daily_cost(billing_df, summary_table)
    return trends.with_merge_status(summary_table.read(), since=day)


def cost_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the change in each account's gross cost between consecutive usage months.

    The change is split into started SKUs, stopped SKUs, volume changes at the previous unit price,
    and unit price changes.
    """
    return planning.compute_change_breakdown(load(spark, data_dir, "billing"))


def commitment_plan(
    spark: SparkSession, data_dir: str, discount_percent: int = 30, days: int = 60
) -> DataFrame:
    """Recommend a daily spend commitment per account and service for the given discount.

    The recommendation is the amount that would have maximized savings over the last ``days`` days
    of billing data. The result includes those savings and the commitment's utilization.
    """
    return planning.recommend_commitments(
        load(spark, data_dir, "billing"), discount_percent, days
    )


def cost_forecast(
    spark: SparkSession, data_dir: str, last_training_day: date = date(2019, 5, 31)
) -> DataFrame:
    """Return each service's four-week spend forecast alongside its actual spend.

    The model is a linear trend with multiplicative weekly seasonality, in USD. Usage after
    ``last_training_day`` is excluded from training.
    """
    return forecast.forecast_spend(load(spark, data_dir, "billing"), last_training_day)


def project_usage_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 6
) -> DataFrame:
    """Cluster projects by the mix of services they use.

    Each cluster is a peer group for cost comparison, and ``squared_distance`` measures how typical
    a project is of its cluster.
    """
    return peers.cluster_projects(load(spark, data_dir, "billing"), clusters)


def unusual_project_spend(
    spark: SparkSession, data_dir: str, min_score: float = 3.0
) -> DataFrame:
    """Detect anomalies in daily project spend, including both spikes and outages.

    The baseline is fitted per service from the project's other days and its peers' weekly
    seasonality. ``score`` is in standard deviations, ``place`` is the rank within the top-level
    folder, and ``main_service_id`` is the service to investigate first.
    """
    billing_df = load(spark, data_dir, "billing")
    hierarchy_df = load(spark, data_dir, "project_hierarchy")
    return anomalies.detect_spend_anomalies(billing_df, hierarchy_df, min_score)


def usage_invoice_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each account's monthly usage with its invoice and report the open balance."""
    return finance.reconcile_usage_to_invoices(load(spark, data_dir, "billing"))
