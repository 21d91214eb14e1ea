"""Placement history of projects and folders, derived from billing paths and ancestry replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallytree.functions.billing import project_id
from tallytree.functions.money import (
    sum_partial_totals,
    cast_totals_to_double,
    exact_sum,
)
from tallytree.functions.paths import path_ids
from tallytree.operators import replies as reply_log
from tallytree.operators.joins import lookup
from tallytree.operators.ordered import find_run_starts, with_row_number_and_lead
from tallytree.operators.tree import FOLDER, ORGANIZATION, topmost_of_type
from tallytree.sources.scratch import materialize


def build_path_history(billing: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each project's path, with versions and validity intervals.

    If several paths share a timestamp, the maximum is used. Versions are detected and numbered per
    day, so even a project whose path changes on every row is distributed across many tasks.
    """
    path = F.col("project.ancestry_numbers")
    observations = (
        billing.where(F.col("project.id").isNotNull() & (path != ""))
        .groupBy(project_id(), F.col("usage_start_time").alias("valid_from"))
        .agg(F.max(path).alias("ancestry_numbers"))
    )
    day = F.col("valid_from").cast("date")
    versions = materialize(
        find_run_starts(
            observations, ["projectid"], ["valid_from"], "ancestry_numbers", day
        )
    )
    return with_row_number_and_lead(versions, ["projectid"], "valid_from", day).select(
        "projectid",
        F.col("place").cast("int").alias("version"),
        "ancestry_numbers",
        "valid_from",
        F.col("next").alias("valid_to"),
    )


def moved_folders(billing: DataFrame) -> DataFrame:
    """Return all placements (level and parent) of folders that have more than one in billing."""
    paths = billing.groupBy(project_id(), "project.ancestry_numbers").agg(
        F.min("usage_start_time").alias("first_seen"),
        F.max("usage_start_time").alias("last_seen"),
    )
    placements = (
        paths.withColumn("ids", path_ids("ancestry_numbers"))
        .select("*", F.posexplode("ids").alias("level", "folder_id"))
        .where(F.col("level") > 0)
        .groupBy(
            "folder_id", "level", F.get("ids", F.col("level") - 1).alias("parent_id")
        )
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.count_distinct("projectid").alias("project_count"),
        )
    )
    with_counts = placements.withColumn(
        "places", F.count("*").over(Window.partitionBy("folder_id"))
    )
    return with_counts.where(F.col("places") > 1).drop("places")


def detect_project_moves(observations: DataFrame) -> DataFrame:
    """Return the distinct reply observations whose path differs from the project's previous one."""
    day = F.col("fetched_at").cast("date")
    changes = find_run_starts(
        observations, ["projectid"], reply_log.ORDER_COLUMNS, "path", block=day
    )
    return changes.where(F.col("previous").isNotNull()).select(
        "response_id",
        "projectid",
        "fetched_at",
        F.col("previous").alias("old_path"),
        F.col("path").alias("new_path"),
    )


def get_affected_observations(
    observations: DataFrame, new_observations: DataFrame
) -> DataFrame:
    """Return the deduplicated observations to reprocess when ``new_observations`` arrive.

    For each project, these are all observations from its earliest new one onward, flagged as
    ``affected``, plus the one preceding them. In-order data never reprocesses the full history.
    """
    earliest = new_observations.groupBy("projectid").agg(
        F.min("fetched_at").alias("earliest")
    )
    affected_id = F.when(F.col("fetched_at") >= F.col("earliest"), F.col("response_id"))
    return (
        lookup(observations, earliest, ["projectid"], "inner")
        .groupBy("projectid", affected_id.alias("affected_id"))
        .agg(F.max(F.struct(*reply_log.ORDER_COLUMNS, "path")).alias("last"))
        .select("projectid", "last.*", F.isnotnull("affected_id").alias("affected"))
    )


def attribute_cost_as_of_replies(billing: DataFrame, replies: DataFrame) -> DataFrame:
    """Attribute gross cost to the organization and top folder last reported as of the usage time.

    This is a sort-based as-of join: charges and replies are unioned into one timeline, and the
    latest placement is forward-filled. The fill runs within each project and day first, then across
    days after daily aggregation. A charge never fans out to multiple replies.
    """
    timeline = _aggregate_charges_by_time(billing).unionByName(
        _get_reported_placements(replies), allowMissingColumns=True
    )
    attributed = _forward_fill_across_days(_forward_fill_within_days(timeline))
    return cast_totals_to_double(
        attributed.groupBy(
            F.isnotnull("place").alias("matched"),
            "place.organization_id",
            "place.folder_id",
            "currency",
        ).agg(*sum_partial_totals("row_count", "cost"))
    )


def _aggregate_charges_by_time(billing: DataFrame) -> DataFrame:
    # A charge without a project cannot match any reply, so its timestamp is irrelevant.
    usage_time = F.when(F.col("project.id").isNotNull(), F.col("usage_start_time"))
    return billing.groupBy(project_id(), usage_time.alias("at"), "currency").agg(
        F.count("*").alias("row_count"), exact_sum("cost").alias("cost")
    )


def _get_reported_placements(replies: DataFrame) -> DataFrame:
    """Convert usable replies to timeline rows, with the reported placement in ``place``."""
    placement = F.struct(
        topmost_of_type("ancestors", ORGANIZATION)["id"].alias("organization_id"),
        topmost_of_type("ancestors", FOLDER)["id"].alias("folder_id"),
    )
    return reply_log.filter_usable(replies).select(
        "projectid",
        F.col("fetched_at").alias("at"),
        "response_id",
        placement.alias("place"),
    )


def _forward_fill_within_days(timeline: DataFrame) -> DataFrame:
    """Forward-fill placements within each day, sum charges by placement and keep the last reply."""
    day_window = Window.partitionBy("projectid", "day").orderBy(
        "at", F.asc_nulls_last("response_id")
    )
    running_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_day_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    filled_cols = {
        "place": F.last("place", ignorenulls=True).over(running_window),
        "last_reply": F.last("response_id", ignorenulls=True).over(full_day_window),
    }
    return (
        timeline.withColumn("day", F.col("at").cast("date"))
        .withColumns(filled_cols)
        .where("response_id IS NULL OR response_id = last_reply")
        .withColumn("is_reply", F.isnotnull("response_id"))
        .groupBy("projectid", "day", "is_reply", "currency", "place")
        .agg(*sum_partial_totals("row_count", "cost"))
    )


def _forward_fill_across_days(days: DataFrame) -> DataFrame:
    """Return daily charges, filling missing placements from the latest reply on an earlier day."""
    is_reply = F.col("is_reply")
    # Charges that already have a placement need not share a partition with the project's other days.
    resolved_day = F.when(~is_reply & F.isnotnull("place"), F.col("day"))
    running_window = Window.partitionBy("projectid", resolved_day).orderBy(
        "day", "is_reply"
    )
    last_placement = F.last(F.when(is_reply, F.col("place")), ignorenulls=True).over(
        running_window
    )
    return days.withColumn("place", F.coalesce("place", last_placement)).where(
        ~is_reply
    )
