"""With a third of the rows on one hot key and no broadcasts, no partition exceeds 10% of rows."""

import pytest
from pyspark.sql import functions as F

from tallytree import schemas
from tallytree.operators import history, joins, label_merge, label_requests, ordered
from tallytree.sources.tables import Table
from tests.builders import get_final_plan, get_max_partition_fraction

NUM_ROWS = 60_000


@pytest.fixture(autouse=True)
def fixed_partitions(configure, no_broadcast):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )


@pytest.fixture
def rows(spark):
    return spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 'hot', string(id % 2000)) AS projectid"
    )


def requests(df, resource: str, label_value: str = "v"):
    columns = dict.fromkeys(schemas.SHEET_COLUMNS[2:], F.lit(""))
    columns |= {
        "resource": F.lit(resource),
        "label": F.concat("id", F.lit(f":{label_value}")),
    }
    return label_requests.prepare_requests(
        df.withColumns(columns).withColumnRenamed("id", "row_no")
    )


def projects(df):
    blank_columns = dict.fromkeys(label_merge.RESOURCE_KEY[2:], F.lit(""))
    return (
        df.select("projectid", F.lit("project").alias("kind"))
        .distinct()
        .withColumns(blank_columns)
    )


def test_failed_requests_avoid_skew_for_unrouted_and_unknown_resources(rows):
    requests_df = requests(rows, "project").union(
        requests(rows.where("id % 2 = 0"), "Project")
    )
    failed_df = label_merge.get_failed_requests(
        projects(rows.where("id = 1")), requests_df
    )
    assert get_max_partition_fraction(failed_df) < 0.1


def test_conflict_detection_avoids_skew_for_hot_resource(rows):
    requests_df = requests(rows, "project").union(requests(rows, "project", "other"))
    assert (
        get_max_partition_fraction(
            label_merge.find_conflicts(projects(rows), requests_df)
        )
        < 0.1
    )


def test_sessionization_avoids_skew_for_hot_workload(rows):
    start = F.timestamp_seconds(F.col("id") * 300).cast("timestamp_ntz")
    intervals_df = rows.withColumns(
        {"start": start, "end": start + F.expr("INTERVAL 1 MINUTE")}
    )
    sessions_df = ordered.merge_intervals(
        intervals_df, ["projectid"], "start", "end", []
    )
    assert get_max_partition_fraction(sessions_df) < 0.1


def test_observation_lookup_avoids_skew_for_hot_project(rows, monkeypatch):
    partition_fractions = []

    def lookup_and_record_skew(*args):
        partition_fractions.append(
            get_max_partition_fraction(joined_df := joins.lookup(*args))
        )
        return joined_df

    monkeypatch.setattr(history, "lookup", lookup_and_record_skew)
    observations_df = rows.selectExpr(
        "projectid", "id AS fetched_at", "id AS response_id", "'/' AS path"
    )
    history.get_affected_observations(observations_df, observations_df)
    assert partition_fractions and max(partition_fractions) < 0.1


def test_pending_upserts_use_aqe_skew_join_for_hot_key(
    spark, rows, configure, tmp_path
):
    configure(
        {
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        }
    )
    table = Table(spark, str(tmp_path), rows)
    table.upsert(rows.where("id < 2000 AND id % 3 > 0"), ["projectid"])
    assert "skew=true" in get_final_plan(table.read())
