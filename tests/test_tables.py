"""Persisted table state after successful, interrupted and retried writes."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallytree import schemas
from tallytree.errors import InputError, SchemaError, TableExistsError
from tallytree.jobs import loading
from tallytree.sources import scratch, tables
from tallytree.sources.inputs import read_table, repartition_if_skewed
from tallytree.sources.landing import LandedBilling
from tallytree.sources.tables import Table
from tests.builders import (
    to_multiset,
    billing,
    charge,
    get_final_plan,
    create_df,
    sum_plan_metric,
)

MAY_1, MAY_2, MAY_3 = (date(2019, 5, day) for day in (1, 2, 3))


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_df(spark, "key string, value int", rows)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"))


def read_persisted_rows(table):
    return to_multiset(read_table(table.spark, table.path))


def test_create_requires_overwrite_to_replace_existing_table(table, pairs):
    table.create(pairs(("a", 1)))
    with pytest.raises(TableExistsError):
        table.create(pairs(("b", 2)))
    table.create(pairs(("c", 3)), overwrite=True)
    assert read_persisted_rows(table) == to_multiset([("c", 3)])


def test_replace_accepts_rows_read_from_same_table(table, pairs):
    table.create(pairs(("a", 1)))
    original_df = table.read()
    table.replace(original_df.withColumn("value", F.col("value") + 1))
    assert (to_multiset(original_df), read_persisted_rows(table)) == (
        to_multiset([("a", 1)]),
        to_multiset([("a", 2)]),
    )


def test_failed_write_preserves_previous_state(table, pairs):
    table.create(pairs(("a", 1)))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            table.read().withColumn("value", F.raise_error("stopped").cast("int"))
        )
    assert read_persisted_rows(table) == to_multiset([("a", 1)])


def test_uncommitted_write_is_ignored_and_its_tag_is_reusable(table, pairs):
    table.create(pairs(("a", 1)))
    uncommitted_writer = pairs(("half", 0)).write
    uncommitted_writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    uncommitted_writer.parquet(f"{table.path}/v000000002-append-batch")
    assert read_persisted_rows(table) == to_multiset([("a", 1)])
    table.append(pairs(("b", 2)), "batch")
    assert read_persisted_rows(table) == to_multiset([("a", 1), ("b", 2)])


def test_tagged_write_is_idempotent_across_snapshots(table, pairs):
    table.append(pairs(("a", 1)), "first")
    table.replace(table.read())
    table.append(pairs(("a", 1)), "first")
    assert read_persisted_rows(table) == to_multiset([("a", 1)])


def test_upsert_replaces_all_matching_rows_including_null_keys(table, pairs):
    table.create(pairs(("a", 1), ("a", 1), (None, 1), ("b", 1), ("b", 1), ("c", 1)))
    table.upsert(
        pairs(("a", 2), ("a", 3), (None, 2)), ["key"], removed=pairs(("c", 0), ("a", 0))
    )
    table.append(pairs(("c", 4)))
    assert read_persisted_rows(table) == to_multiset(
        [("a", 2), ("a", 3), (None, 2), ("b", 1), ("b", 1), ("c", 4)]
    )


def test_pending_upserts_are_compacted_into_snapshot(table, pairs):
    steps = range(tables.MAX_PENDING_UPSERTS + 3)
    for step in steps:
        table.upsert(pairs(("latest", step), (str(step), step)), ["key"])
    assert read_persisted_rows(table) == to_multiset(
        [("latest", steps[-1]), *((str(step), step) for step in steps)]
    )
    assert len(list(Path(table.path).glob("v*-snapshot"))) == 2


def test_pending_appends_are_compacted_into_snapshot(table, pairs, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PENDING_APPENDS", 2)
    for step in range(5):
        table.append(pairs(("a", step)))
    assert read_persisted_rows(table) == to_multiset(("a", step) for step in range(5))
    assert len(table.superseded()) == 3


def test_key_lookup_on_clustered_table_avoids_full_scan(spark, tmp_path, pairs):
    seed_df = spark.range(1_000_000).selectExpr("string(id) AS key", "0 AS value")
    table = Table(spark, str(tmp_path), seed_df, cluster=F.col("key"))
    table.upsert(pairs(("7", 1)), ["key"], removed=pairs(("8", 0)))
    pruned_df = table.read_near(pairs(("7", 0), ("8", 0)))
    assert 0 < sum_plan_metric(pruned_df, "Scan parquet", "numOutputRows") < 100_000
    assert to_multiset(pruned_df.where("key IN ('7', '8')")) == to_multiset([("7", 1)])
    Table(spark, table.path).consolidate()
    assert ("7", 1) in to_multiset(table.read_near(pairs(("7", 0))))


def test_upsert_of_hot_key_avoids_quadratic_join(spark, table, pairs):
    table.create(pairs(("a", 0), ("b", 0)))
    hot_key_df = spark.range(300_000).selectExpr("'a' AS key", "int(id) AS value")
    table.upsert(hot_key_df, ["key"])
    assert table.read().count() == 300_001


def test_retried_write_returns_originally_stored_rows(table, pairs):
    table.create(pairs(("a", 1)))
    for value in (2, 3):
        assert to_multiset(
            table.upsert(pairs(("b", value)), ["key"], tag="one")
        ) == to_multiset([("b", 2)])
        assert to_multiset(table.append(pairs(("c", value)), tag="two")) == to_multiset(
            [("c", 2)]
        )
    assert read_persisted_rows(table) == to_multiset([("a", 1), ("b", 2), ("c", 2)])


def test_tags_match_exactly_and_reject_path_traversal(table, pairs):
    table.append(pairs(("a", 1)), "load-1")
    assert table.has("load-1") and not table.has("1")
    with pytest.raises(InputError, match="tag"):
        table.append(pairs(("b", 2)), "../elsewhere")


def test_append_conforms_rows_to_table_schema(spark, table, pairs):
    table.create(
        create_df(spark, "value bigint, key string, note string", [(1, "a", "first")])
    )
    table.append(pairs(("b", 2)))
    assert read_persisted_rows(table) == to_multiset(
        [(1, "a", "first"), (2, "b", None)]
    )


def test_consolidate_writes_plain_parquet_and_retains_old_versions(spark, table, pairs):
    table.create(pairs(("a", 1), ("b", 1)))
    table.upsert(pairs(("b", 2)), ["key"])
    assert table.superseded() == []
    snapshot = table.consolidate()
    assert to_multiset(spark.read.parquet(snapshot.path)) == to_multiset(
        [("a", 1), ("b", 2)]
    )
    assert table.consolidate() == snapshot
    assert len(table.superseded()) == 2 and len(list(Path(table.path).glob("v*"))) == 3


def test_uncommitted_first_write_does_not_create_table(table, pairs):
    uncommitted_writer = pairs(("half", 0)).write
    uncommitted_writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    uncommitted_writer.parquet(f"{table.path}/v000000001-snapshot")
    with pytest.raises(InputError, match="no table"):
        read_persisted_rows(table)
    table.create(pairs(("a", 1)))
    assert read_persisted_rows(table) == to_multiset([("a", 1)])


def test_seed_rows_are_persisted_after_first_write(spark, tmp_path, pairs):
    table = Table(spark, str(tmp_path / "table"), seed=pairs(("a", 1), ("b", 1)))
    table.upsert(pairs(("b", 2)), ["key"])
    assert read_persisted_rows(table) == to_multiset([("a", 1), ("b", 2)])


def test_plain_parquet_is_read_only(table, pairs):
    pairs(("a", 1)).write.parquet(table.path)
    with pytest.raises(InputError, match="seed"):
        table.replace(pairs(("b", 2)))
    assert read_persisted_rows(table) == to_multiset([("a", 1)])


def test_missing_table_error_includes_path(table):
    with pytest.raises(InputError, match=table.path):
        table.read()
    with pytest.raises(InputError, match=table.path):
        read_persisted_rows(table)


def test_schema_error_lists_all_missing_fields_and_type_mismatches(spark):
    invalid_df = billing(spark, charge()).withColumns(
        {
            "project": F.col("project").dropFields("id"),
            "credits": F.col("credits").cast(
                "array<struct<name string, amount string>>"
            ),
        }
    )
    with pytest.raises(
        SchemaError, match=r"project.id is missing; credits\[\].amount is string"
    ):
        schemas.validate_schema(invalid_df, schemas.BILLING, "billing")


@pytest.mark.parametrize(
    ("rows", "files", "dealt_out"),
    [(300_000, 1, True), (300_000, 64, False), (1000, 1, False)],
)
def test_only_large_tables_with_too_few_row_groups_are_repartitioned(
    spark, tmp_path, monkeypatch, rows, files, dealt_out
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    spark.range(rows, numPartitions=files).write.parquet(str(tmp_path / "export"))
    source_df = read_table(spark, str(tmp_path / "export"))
    result_df = repartition_if_skewed(source_df)
    assert (result_df is not source_df, result_df.count()) == (dealt_out, rows)


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(spark, pairs):
    unscoped_df = scratch.materialize(pairs(("a", 1)))
    with scratch.scratch_scope(spark):
        scoped_path = (
            scratch.materialize(pairs(("b", 2))).inputFiles()[0].removeprefix("file://")
        )
        assert (
            scoped_path.startswith(spark.conf.get("spark.checkpoint.dir"))
            and Path(scoped_path).exists()
        )
    assert not Path(scoped_path).exists() and to_multiset(unscoped_df) == to_multiset(
        [("a", 1)]
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_reloading_a_day_replaces_only_that_day_and_clears_its_quarantine(
    spark, tmp_path
):
    landed = LandedBilling(spark, str(tmp_path))
    valid_rows = [charge(1.0, ingested=MAY_1), charge(2.0, ingested=MAY_2)]
    invalid_rows = [charge(3.0, ingested=MAY_1, hours=-1)]
    invalid_rows.append(charge(4.0, ingested=MAY_2, currency_conversion_rate=0.0))
    loading.ingest_billing(billing(spark, *valid_rows, *invalid_rows), landed)
    corrected_df = billing(
        spark, charge(9.0, ingested=MAY_1), charge(5.0, ingested=MAY_2)
    )
    for _ in range(2):
        loading.ingest_billing(corrected_df, landed, day=MAY_2)
    assert to_multiset(landed.loaded(), "ingest_date", "cost") == to_multiset(
        [(MAY_1, 1.0), (MAY_2, 5.0)]
    )
    assert to_multiset(landed.quarantined(), "cost", "reason") == to_multiset(
        [(3.0, "ends_before_start")]
    )


def test_landed_billing_round_trips_and_date_filter_prunes_partitions(spark, tmp_path):
    rows = [charge(ingested=day, credits=[("promo", -1.0)]) for day in (MAY_1, MAY_2)]
    export_df = billing(spark, *rows)
    loading.ingest_billing(export_df, LandedBilling(spark, str(tmp_path)))
    stored_df = read_table(spark, str(tmp_path), schemas.BILLING)
    assert stored_df.orderBy("ingest_date").collect() == export_df.collect()
    single_day_df = stored_df.where(F.col("ingest_date") == F.lit(MAY_2))
    assert "PartitionFilters: [isnotnull(" in get_final_plan(single_day_df)
    assert "DataFilters: []" in get_final_plan(single_day_df)


def test_merge_daily_cost_adds_late_rows_once_and_skips_processed_days(spark, table):
    old_row, late_row, incomplete_day_row = (
        charge(project=None, ingested=day) for day in (MAY_1, MAY_2, MAY_3)
    )
    loading.merge_daily_cost(billing(spark, old_row), table)
    modified_row = old_row | {"cost": 1000.0}
    for _ in range(2):
        loading.merge_daily_cost(
            billing(spark, modified_row, late_row, incomplete_day_row),
            table,
            before=MAY_3,
        )
    assert to_multiset(
        table.read(), "row_count", "cost", "last_ingest_date"
    ) == to_multiset([(2, 2, MAY_2)])
    loading.merge_daily_cost(
        billing(spark, modified_row, late_row), table, rebuild=True
    )
    assert to_multiset(table.read(), "row_count", "cost") == to_multiset([(2, 1001)])


@pytest.mark.parametrize("upserted", [False, True])
def test_key_lookup_across_all_buckets_returns_only_matching_rows(
    spark, tmp_path, upserted
):
    df = spark.range(100_000).withColumn("value", F.lit(0))
    table = Table(spark, str(tmp_path), df, cluster=F.col("id"))
    if upserted:
        updates_df = df.where("id % 2 = 0").withColumn("value", F.lit(1))
        table.upsert(updates_df, ["id"], removed=df.where("id = 5"))
    assert to_multiset(table.read_near(df.where("id % 5 = 0"))) == to_multiset(
        table.read().where("id % 5 = 0")
    )
