"""Plans that replay historical data through each streaming job in micro-batches.

The ``stream-`` commands run the same jobs against a directory of incoming files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallytree.sources.inputs import load
from tallytree.sources.scratch import new_scratch_path
from tallytree.streaming import billing, hierarchy, labels, members
from tallytree.streaming.feeds import replay


def stream_cost_with_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate the dashboard's daily totals per top-level folder.

    Aggregates the same line items as ``cost_with_hierarchy``. Late rows are always included.
    """
    hierarchy_df = load(spark, data_dir, "project_hierarchy")
    job = billing.DashboardTotals(spark, new_scratch_path(spark), hierarchy_df)
    return replay(job, load(spark, data_dir, "billing"), "ingest_date")


def stream_billing_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate charges, keeping the earliest ingested record of each.

    Rows are duplicates if they match on every column except ``ingest_date``.
    """
    job = billing.DistinctCharges(spark, new_scratch_path(spark))
    return replay(job, load(spark, data_dir, "billing"), "ingest_date")


def stream_sliding_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend per organization over 24-hour sliding windows, excluding late rows.

    Windows slide every six hours. Rows ingested more than seven days after their usage date are
    considered late and routed to a side table.
    """
    parallelism = spark.sparkContext.defaultParallelism
    job = billing.SlidingCost(spark, new_scratch_path(spark), partitions=parallelism)
    return replay(job, load(spark, data_dir, "billing"), "ingest_date")


def stream_budget_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when an account's monthly spend reaches a budget threshold.

    Spend is checked at the end of each ingestion day. Each alert fires once and is not retracted
    if refunds later reduce the spend.
    """
    job = billing.BudgetAlerts(spark, new_scratch_path(spark))
    return replay(job, load(spark, data_dir, "billing"), "ingest_date")


def stream_usage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize usage by project and SKU, and compute the cost of each session.

    Overlapping or adjacent intervals form one session, and a late row may merge two sessions.
    """
    job = billing.UsageSessions(spark, new_scratch_path(spark))
    return replay(job, load(spark, data_dir, "billing"), "ingest_date")


def stream_label_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update resource labels, recording the request that set each one.

    Requests are replayed out of order, but the final labels still match ``label_update``.
    """
    job = labels.LabelUpdates(
        spark, new_scratch_path(spark), load(spark, data_dir, "cloud_resources")
    )
    return replay(job, load(spark, data_dir, "label_sheet"), "row_no", in_order=False)


def stream_member_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each member's document as scores arrive.

    Scores are replayed out of order. An older or null score never overwrites a newer one.
    """
    job = members.MemberDocuments(spark, new_scratch_path(spark))
    return replay(job, load(spark, data_dir, "member_scores"), "seq", in_order=False)


def stream_project_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect project moves by comparing the paths in consecutive ancestry responses.

    Responses are replayed out of order, so a late one may add, update or retract a move.
    """
    job = hierarchy.ProjectMoves(spark, new_scratch_path(spark))
    return replay(
        job, load(spark, data_dir, "ancestry_responses"), "response_id", in_order=False
    )


def stream_hierarchy_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the hierarchy table as ancestry responses arrive.

    Responses are replayed out of order. Each project reflects its latest valid response, and
    invalid responses are ignored.
    """
    nodes_df = load(spark, data_dir, "org_nodes")
    hierarchy_df = load(spark, data_dir, "project_hierarchy")
    job = hierarchy.HierarchyRefresh(
        spark, new_scratch_path(spark), nodes_df, hierarchy_df
    )
    return replay(
        job, load(spark, data_dir, "ancestry_responses"), "response_id", in_order=False
    )
