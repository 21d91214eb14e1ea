"""Approximate aggregations using mergeable sketches, where exact ones would shuffle far more."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallytree.functions.billing import service_id
from tallytree.functions.dates import usage_month
from tallytree.functions.paths import path_ids
from tallytree.operators.joins import blocked_cross_join
from tallytree.sources.scratch import materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_cost_quantiles(billing: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Estimate cost quantiles per service, with a relative rank error within ``1 / accuracy``."""
    estimates = F.percentile_approx("cost", list(QUANTILES.values()), accuracy)
    return billing.groupBy(service_id(), "currency").agg(
        F.count("*").alias("row_count"),
        F.min("cost").alias("min_cost"),
        *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        F.max("cost").alias("max_cost"),
    )


def estimate_projects_per_ancestor(
    billing: DataFrame, lg_config_k: int = 13
) -> DataFrame:
    """Estimate the active project count under each ancestor, per month and overall (null month).

    Billing is first deduplicated by project, path and month. After that only HyperLogLog sketches
    are shuffled, so large organizations cause no skew. The default sketch size has a standard error
    of about 1.2%.
    """
    # The sketch ignores empty strings, so hash the ids first.
    project_hash = F.xxhash64("project.id").alias("project")
    active_projects = (
        billing.where(F.col("project.id").isNotNull())
        .select("project.ancestry_numbers", usage_month(), project_hash)
        .distinct()
    )
    rollup_months = F.array("usage_month", F.lit(None).cast("date"))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("project", lg_config_k))
    return (
        active_projects.withColumn(
            "ancestor_id", F.explode(path_ids("ancestry_numbers"))
        )
        .withColumn("usage_month", F.explode(rollup_months))
        .groupBy("ancestor_id", "usage_month")
        .agg(estimate.alias("project_estimate"))
    )


def find_frequent_labels(billing: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the label key-value pairs that appear on at least ``min_share`` of all billing rows.

    The counts are exact. Frequent pairs are combined map-side and rare ones distribute evenly over
    the cluster, whereas per-task sketches would all have to be merged in a single task.
    """
    return (
        billing.select(F.inline(F.array_distinct("labels")))
        .dropna(subset=["key", "value"])
        .groupBy(F.col("key").alias("label_key"), F.col("value").alias("label_value"))
        .agg(F.count("*").alias("row_estimate"))
        .withColumn("total_rows", billing.select(F.count("*")).scalar())
        .where(F.col("row_estimate") / F.col("total_rows") >= min_share)
    )


def estimate_model_overlap(scores: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Estimate the union and intersection sizes of the scored members for each pair of models.

    Members are scanned once to build one theta sketch per model. Only the sketches are
    cross-joined, so that step scales with the number of models, not the number of members.
    """
    sketches = materialize(
        scores.dropna(subset=["id_no", "modelcode", "r_bb"])
        .groupBy("modelcode")
        .agg(F.theta_sketch_agg(F.xxhash64("id_no"), lg_nom_entries).alias("members"))
    )
    num_partitions = scores.sparkSession.sparkContext.defaultParallelism
    repartitioned = sketches.toDF("model_a", "a").repartition(num_partitions, "model_a")
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", lg_nom_entries))
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return (
        blocked_cross_join(
            repartitioned, sketches.toDF("model_b", "b"), "model_b", block_rows=16
        )
        .where(F.col("model_a") < F.col("model_b"))
        .select(
            "model_a",
            "model_b",
            union_size.alias("union_estimate"),
            intersection_size.alias("shared_estimate"),
        )
        .withColumn("shared_estimate", F.least("shared_estimate", "union_estimate"))
    )
