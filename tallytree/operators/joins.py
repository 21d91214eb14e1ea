"""Skew-resistant joins for data where one key, or null, accounts for a large share of the rows."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from tallytree.functions.columns import all_null_safe_equal
from tallytree.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Fraction of rows sampled to detect hot keys. The join itself uses every row.
SAMPLE_FRACTION = 0.01
# Any key ranked beyond this limit holds under 0.1% of the rows and is joined without salting.
MAX_HOT_KEYS = 1000
# Salt buckets are much smaller than a partition, so several can safely hash to the same one.
SALT_BUCKETS_PER_PARTITION = 8
# Keys of similar frequency are hashed into this many tiers, so that a subset can be broadcast.
_NUM_TIERS = 64


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns.

    Intended for aggregated inputs. Spark reshuffles both sides for a null-safe join, which is the
    plan shape that lets adaptive query execution split a skewed partition.
    """
    right_key_names = {key: f"_right_{key}" for key in keys}
    joined = left.join(
        right.withColumnsRenamed(right_key_names),
        all_null_safe_equal(right_key_names),
        how,
    )
    return joined.drop(*right_key_names.values())


def lookup(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join fact rows to a dimension; ``how`` is inner, left, left_semi or left_anti.

    A dimension within the session's broadcast threshold is broadcast, so the facts are not
    shuffled. Spark overestimates derived tables, so one that appears too large is materialized and
    measured first. If it is still too large, both sides are shuffled and the hot keys are salted.
    """
    if not fits_broadcast(dimension):
        dimension = materialize(dimension)
        if not fits_broadcast(dimension):
            return salted_join(facts, dimension, keys, how)
    return facts.join(F.broadcast(dimension), list(keys), how)


def lookup_wide_facts(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a left ``lookup`` on stored facts so wide that a second scan is cheaper than a shuffle.

    If the whole dimension is too large to broadcast, the rows for as many of the most frequent
    keys as fit are broadcast. Only the facts for the remaining keys are shuffled.
    """
    if not fits_broadcast(dimension):
        dimension = materialize(dimension)
    if fits_broadcast(dimension):
        return lookup(facts, dimension, keys)
    if _get_broadcast_threshold(dimension) <= 0:
        return salted_join(facts, dimension, keys, "left")
    tier = F.floor(F.log2("count")) * _NUM_TIERS + F.pmod(
        F.xxhash64(*keys), F.lit(_NUM_TIERS)
    )
    key_tiers = facts.groupBy(*keys).count().select(*keys, tier.alias("_tier"))
    # An unmatched key gets a row of nulls here, so its facts can also avoid the shuffle.
    tiered_dim = materialize(key_tiers.join(dimension, list(keys), "left"))
    is_frequent = F.col("_tier") > _find_broadcast_cutoff_tier(tiered_dim)
    broadcast_dim = F.broadcast(tiered_dim.where(is_frequent).drop("_tier"))
    joined = null_safe_join(facts, broadcast_dim, keys)
    if fits_broadcast(tiered_dim):
        return joined.select(*keys, *joined.drop(*keys).columns)
    remaining_facts = null_safe_join(facts, broadcast_dim, keys, "left_anti")
    return salted_join(
        remaining_facts, tiered_dim.where(~is_frequent).drop("_tier"), keys, "left"
    ).unionByName(joined)


def blocked_cross_join(
    rows: DataFrame, entries: DataFrame, key: str, block_rows: int
) -> DataFrame:
    """Cross join ``rows`` with ``entries``, for reports that need the full Cartesian product.

    Entries are hashed by their unique ``key`` into blocks of about ``block_rows``, and each row is
    joined to every block. Neither side has to fit in a single task.
    """
    num_blocks = max(1, math.ceil(entries.count() / block_rows))
    by_block = entries.groupBy(F.pmod(F.hash(key), F.lit(num_blocks)).alias("_block"))
    blocks = by_block.agg(F.collect_list(F.struct(*entries.columns)).alias("_entries"))
    replicated_rows = rows.withColumn(
        "_block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    return lookup(replicated_rows, blocks, ["_block"], "inner").select(
        *rows.columns, F.inline("_entries")
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark sizes ``rows`` within ``spark.sql.autoBroadcastJoinThreshold``."""
    return _size(rows) <= _get_broadcast_threshold(rows)


def hot_key_shares(
    rows: DataFrame, keys: Sequence[str], fraction: float = SAMPLE_FRACTION
) -> dict[int, float]:
    """Estimate each hot key's share of the rows, indexed by the ``xxhash64`` of the key.

    A key, including null, is hot if it would fill more than half of an average shuffle partition.
    """
    min_share = 0.5 / _get_shuffle_partitions(rows)
    sampled_keys = rows.select(F.xxhash64(*keys).alias("key")).sample(fraction, seed=0)
    counts = sampled_keys.rollup("key").agg(F.count("*").alias("rows"))
    top_counts = counts.orderBy(F.desc("rows"), F.asc_nulls_first("key")).take(
        MAX_HOT_KEYS + 1
    )
    # The first row is the rollup's grand total.
    shares = {row.key: row.rows / top_counts[0].rows for row in top_counts[1:]}
    return {key: share for key, share in shares.items() if share > min_share}


def salted_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with hot keys salted in proportion to their share, replicating their dimension rows."""
    hot_keys = hot_key_shares(facts, keys)
    logger.info(
        "shuffling the join on %s, with %d hot keys salted",
        ", ".join(keys),
        len(hot_keys),
    )
    if not hot_keys:
        return facts.join(dimension, list(keys), how)
    total_buckets = _get_shuffle_partitions(facts) * SALT_BUCKETS_PER_PARTITION
    bucket_counts = [math.ceil(share * total_buckets) for share in hot_keys.values()]
    buckets_by_key = F.map_from_arrays(
        F.lit(list(hot_keys)).cast("array<long>"), F.lit(bucket_counts)
    )
    num_buckets = F.try_element_at(buckets_by_key, F.xxhash64(*keys))
    is_hot = F.xxhash64(*keys).isin(list(hot_keys))
    # The salt must be deterministic across task retries, so it is not random. Including the
    # partition id spreads even exact duplicate rows across buckets.
    atomic_cols = [
        field.name for field in facts.schema if isinstance(field.dataType, AtomicType)
    ]
    salt = F.pmod(F.hash(F.spark_partition_id(), *atomic_cols), num_buckets)
    all_salts = F.sequence(F.lit(0), F.when(is_hot, num_buckets - 1).otherwise(0))
    return (
        facts.withColumn("_salt", F.when(is_hot, salt).otherwise(0))
        .join(
            dimension.withColumn("_salt", F.explode(all_salts)), [*keys, "_salt"], how
        )
        .drop("_salt")
    )


def _find_broadcast_cutoff_tier(rows: DataFrame) -> int:
    """Return the ``_tier`` above which the rows fit in a broadcast, or -1 if all rows fit."""
    tier_counts = sorted(rows.groupBy("_tier").count().collect(), reverse=True)
    row_budget = (
        sum(count for _, count in tier_counts)
        * _get_broadcast_threshold(rows)
        // max(_size(rows), 1)
    )
    for tier, count in tier_counts:
        row_budget -= count
        if row_budget < 0:
            return tier
    return -1


def _size(rows: DataFrame) -> int:
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
