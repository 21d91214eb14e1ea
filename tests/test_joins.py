"""Tests that join strategies agree and limit skew when one key holds a third of the rows."""

import pytest
from pyspark.sql import functions as F

from tallytree.operators.joins import null_safe_join, lookup, lookup_wide_facts
from tests.builders import (
    to_multiset,
    get_final_plan,
    create_df,
    get_max_partition_fraction,
)

NUM_ROWS = 60_000


def make_skewed_facts(spark, hot_key):
    """Build facts where every third row is a hot-key duplicate and the rest span 2,000 keys."""
    is_hot = F.col("id") % 3 == 0
    key = F.when(is_hot, F.lit(hot_key)).otherwise(F.col("id") % 2000)
    amount = F.when(is_hot, 0).otherwise(F.col("id"))
    return spark.range(NUM_ROWS, numPartitions=40).select(
        key.alias("key"), amount.alias("amount")
    )


def dimension(spark):
    """Build a dimension table covering half of the fact keys, with the lowest ten duplicated."""
    return spark.range(1010).select(
        (F.col("id") % 1000).alias("key"), F.col("id").alias("name")
    )


def digest(df):
    return df.agg(F.count("*"), F.sum(F.hash(*sorted(df.columns)))).first()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_key", [7, 1500, None])
def test_salted_join_matches_plain_join(spark, no_broadcast, hot_key, how):
    left = make_skewed_facts(spark, hot_key)
    right = dimension(spark)
    assert digest(lookup(left, right, ["key"], how)) == digest(
        left.join(right, "key", how)
    )


@pytest.mark.parametrize("hot_key", [500, None])
def test_salting_reduces_skew_from_duplicate_rows(
    spark, configure, no_broadcast, hot_key
):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )
    left = make_skewed_facts(spark, hot_key)
    right = dimension(spark)
    assert get_max_partition_fraction(left.join(right, "key", "left")) > 1 / 3
    assert get_max_partition_fraction(lookup(left, right, ["key"])) < 0.1


def test_lookup_broadcasts_dimension_only_within_threshold(spark, configure):
    left = make_skewed_facts(spark, 7).where("amount < 100")
    right = dimension(spark)
    broadcast_plan = get_final_plan(lookup(left, right, ["key"]))
    assert (
        "BroadcastHashJoin" in broadcast_plan
        and "hashpartitioning" not in broadcast_plan
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "100"})
    assert "Broadcast" not in get_final_plan(lookup(left, right, ["key"]))


@pytest.mark.parametrize("limit", ["-1", "10k", "200k"])
@pytest.mark.parametrize("hot_key", [7, None])
def test_hot_key_broadcast_matches_plain_join(spark, configure, hot_key, limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    unmatched_df = spark.range(5000, 65_000).selectExpr(
        "nullif(id, 5000) AS key", "xxhash64(id) AS name"
    )
    left = make_skewed_facts(spark, hot_key)
    right = dimension(spark).union(unmatched_df)
    actual = lookup_wide_facts(left, right, ["key"])
    expected = left.join(right, "key", "left")
    assert (actual.columns, digest(actual)) == (expected.columns, digest(expected))


def test_null_safe_join_matches_null_keys(spark):
    left = create_df(spark, "key string, own int", [(None, 1), ("", 2), ("a", 3)])
    right = create_df(spark, "key string, total int", [(None, 10), ("a", 30)])
    assert to_multiset(null_safe_join(left, right, ["key"])) == to_multiset(
        [(None, 1, 10), ("a", 3, 30)]
    )


def test_aqe_splits_skewed_partition_when_joining_to_group_totals(
    spark, configure, no_broadcast
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    facts_df = make_skewed_facts(spark, 7).withColumn(
        "amount", F.xxhash64(F.monotonically_increasing_id())
    )
    totals_df = facts_df.groupBy("key").count()
    assert "skew=true" in get_final_plan(null_safe_join(facts_df, totals_df, ["key"]))
