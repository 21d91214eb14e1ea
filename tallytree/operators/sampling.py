"""Reproducible sampling that depends only on the data and seed, not row order or partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallytree.functions.billing import project_id, sku_id
from tallytree.operators.joins import lookup

# Number of buckets per group. Rows are assigned to buckets by content hash.
_NUM_BUCKETS = 1024


def draw_audit_sample(billing: DataFrame, size: int = 20, seed: int = 1) -> DataFrame:
    """Sample ``size`` charges per account, with a ``weight`` to extrapolate to the full account."""
    charges = billing.select(
        "billing_account_id",
        project_id(),
        sku_id(),
        "usage_start_time",
        "cost",
        "currency",
    )
    sampled = sample_per_group(charges, ["billing_account_id"], size, seed)
    return sampled.withColumnRenamed("group_rows", "account_rows").withColumn(
        "weight", F.col("account_rows") / F.least("account_rows", F.lit(size))
    )


def sample_per_group(
    df: DataFrame, keys: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample ``size`` rows per group, uniformly and without replacement, and add ``group_rows``.

    Each group's rows are logically ordered by content hash, and positions in that order are
    sampled. Per-bucket counts map each position to a bucket, so only rows in the sampled buckets
    are shuffled. Duplicate rows are separate candidates.
    """
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    hash_inputs = [
        expr for name in df.columns for expr in (F.col(name), F.isnull(name))
    ]
    bucket = F.pmod(F.xxhash64(*hash_inputs), F.lit(_NUM_BUCKETS))
    bucketed = df.withColumns({"_group": F.struct(*keys), "_bucket": bucket})
    bucket_keys = ["_group", "_bucket"]

    counts = bucketed.groupBy(*bucket_keys).agg(F.count("*").alias("_rows"))
    totals = counts.withColumn(
        "group_rows", F.sum("_rows").over(Window.partitionBy("_group"))
    )
    with_positions = totals.withColumn(
        "_positions", _sample_positions(F.xxhash64(F.lit(seed), "_group"), size)
    )
    sampled_buckets = _filter_sampled_buckets(
        with_positions, Window.partitionBy("_group").orderBy("_bucket")
    ).drop("_rows")

    candidates = (
        lookup(bucketed, sampled_buckets, bucket_keys, "inner")
        .groupBy(*bucket_keys, "group_rows", "_positions", *df.columns)
        .agg(F.count("*").alias("_rows"))
    )
    sampled = _filter_sampled_buckets(
        candidates, Window.partitionBy(*bucket_keys).orderBy(*df.columns)
    )
    return sampled.withColumn("_each", F.explode("_positions")).select(
        *df.columns, "group_rows"
    )


def _sample_positions(seed: Column, size: int) -> Column:
    """Sample up to ``size`` distinct positions in ``[0, group_rows)`` using Floyd's algorithm."""

    def append_position(acc: Column, max_position: Column) -> Column:
        candidate = F.pmod(F.xxhash64(seed, max_position), max_position + 1)
        return F.array_append(
            acc,
            F.when(F.array_contains(acc, candidate), max_position).otherwise(candidate),
        )

    group_size = F.col("group_rows")
    max_positions = F.sequence(F.greatest(group_size - size, F.lit(0)), group_size - 1)
    return F.aggregate(
        F.slice(max_positions, 1, size),
        F.array().cast("array<bigint>"),
        append_position,
    )


def _filter_sampled_buckets(buckets: DataFrame, window: WindowSpec) -> DataFrame:
    """Keep buckets that contain a sampled position, making ``_positions`` relative to each one."""
    start_offset = F.sum("_rows").over(window) - F.col("_rows")
    relative_positions = F.transform("_positions", lambda pos: pos - F.col("_start"))
    bucket_positions = F.filter(
        relative_positions, lambda pos: (pos >= 0) & (pos < F.col("_rows"))
    )
    with_positions = (
        buckets.withColumn("_start", start_offset)
        .withColumn("_positions", bucket_positions)
        .drop("_start")
    )
    return with_positions.where(F.size("_positions") > 0)
