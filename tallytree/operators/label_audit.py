"""Label audit reports: case violations, coverage and cost attribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallytree.functions.billing import project_id
from tallytree.functions.maps import merge_maps
from tallytree.functions.money import (
    sum_partial_totals,
    cast_totals_to_double,
    exact_sum,
)
from tallytree.operators import label_merge
from tallytree.operators.hierarchy import get_latest_placements
from tallytree.operators.joins import null_safe_join, lookup
from tallytree.operators.label_merge import RESOURCE_KEY


def get_project_resources(resources: DataFrame) -> DataFrame:
    """Return the single resource per project that represents the project itself."""
    has_other_fields = F.concat("resourceid", "sub_resource_id", "zone") != ""
    return resources.where((F.col("kind") == "project") & ~has_other_fields)


def label_value(key: str) -> Column:
    """Return a resource's value for a label key, or null if it is not set."""
    return F.try_element_at("labels", F.lit(key))


def find_case_violations(resources: DataFrame) -> DataFrame:
    """Find labels that are not lowercase, flagging keys that would collide once lowercased."""

    def has_upper_case(key: Column, value: Column) -> Column:
        return (key != F.lower(key)) | (value != F.lower(value))

    violating_resources = resources.where(
        F.size(F.map_filter("labels", has_upper_case)) > 0
    )
    labels = label_merge.flatten(violating_resources).withColumns(
        {"lower_key": F.lower("label_key"), "lower_value": F.lower("label_value")}
    )
    lower_key_count = F.count("*").over(Window.partitionBy(*RESOURCE_KEY, "lower_key"))
    return labels.withColumn("key_collides", lower_key_count > 1).where(
        has_upper_case(F.col("label_key"), F.col("label_value"))
    )


def coverage(resources: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Compute the fraction of resources that have each label key, per top folder and kind."""
    group_cols = ["organization_name", "top_folder", "kind"]
    placements = get_latest_placements(hierarchy)
    # Append a null key to every resource, so the count for that key gives the group size.
    label_keys = F.array_append(
        F.coalesce(F.map_keys("labels"), F.array()), F.lit(None).cast("string")
    )
    counts = (
        lookup(
            resources.select("projectid", "kind", label_keys.alias("keys")),
            placements,
            ["projectid"],
        )
        .withColumn("label_key", F.explode("keys"))
        .groupBy(*group_cols, "label_key")
        .agg(
            F.count("label_key").alias("labelled_count"),
            F.count("*").alias("resources"),
        )
    )
    group_sizes = counts.groupBy(*group_cols).agg(
        F.max("resources").alias("resource_count"),
        F.max("labelled_count").alias("most_labelled"),
    )
    return (
        null_safe_join(counts, group_sizes, group_cols)
        .where(F.col("label_key").isNotNull() | (F.col("most_labelled") == 0))
        .select(*group_cols, "label_key", "labelled_count", "resource_count")
        .withColumn("coverage", F.col("labelled_count") / F.col("resource_count"))
    )


def compute_relabeling_cost_shift(
    billing: DataFrame, resources: DataFrame, requests: DataFrame, key: str = "team"
) -> DataFrame:
    """Aggregate gross cost by a project label's value before and after applying the requests."""
    before_col = f"{key}_before"
    after_col = f"{key}_after"
    project_requests = requests.where(
        (F.col("kind") == "project") & (F.col("label_key") == key)
    )
    projects = get_project_resources(resources).withColumn(before_col, label_value(key))
    label_values = label_merge.apply(projects, project_requests).select(
        "projectid", before_col, label_value(key).alias(after_col)
    )
    costs = billing.groupBy(project_id(), "currency").agg(
        exact_sum("cost").alias("cost")
    )
    return cast_totals_to_double(
        costs.join(label_values, "projectid", "left")
        .groupBy(before_col, after_col, "currency")
        .agg(F.count("projectid").alias("project_count"), *sum_partial_totals("cost"))
    )


def inherited(resources: DataFrame) -> DataFrame:
    """Return each non-project resource's effective labels, including those of its project.

    ``origin`` is 'inherited' if only the project sets the value, 'overridden' if the resource's
    value differs from the project's, and 'own' otherwise. Null values are treated as unset.
    """
    project_labels = get_project_resources(resources).select(
        "projectid", F.col("labels").alias("defaults")
    )
    child_resources = resources.where(F.col("kind") != "project").withColumnRenamed(
        "labels", "own"
    )
    effective_labels = lookup(
        child_resources, project_labels, ["projectid"]
    ).withColumn("labels", merge_maps("defaults", "own"))
    own_value, project_value = (
        F.try_element_at(name, F.col("label_key")) for name in ("own", "defaults")
    )
    origin = (
        F.when(own_value.isNull(), "inherited")
        .when(own_value != project_value, "overridden")
        .otherwise("own")
    )
    return label_merge.flatten(effective_labels, origin.alias("origin")).dropna(
        subset="label_value"
    )


def compute_billed_label_drift(billing: DataFrame, resources: DataFrame) -> DataFrame:
    """Aggregate cost billed under a label value that differs from the project's current value."""
    billed_labels = (
        billing.withColumn("label", F.explode(F.array_distinct("labels")))
        .groupBy(
            project_id(),
            F.col("label.key").alias("label_key"),
            F.col("label.value").alias("billed_value"),
            "currency",
        )
        .agg(
            F.count("*").alias("row_count"),
            exact_sum("cost").alias("cost"),
            F.max("usage_start_time").alias("last_usage"),
        )
    )
    current_labels = get_project_resources(resources).select(
        "projectid", F.explode("labels").alias("label_key", "project_value")
    )
    joined = null_safe_join(billed_labels, current_labels, ["projectid", "label_key"])
    return cast_totals_to_double(
        joined.where(F.col("billed_value") != F.col("project_value"))
    )
