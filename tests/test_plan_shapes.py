"""Physical plan checks that keep queries efficient on large billing datasets."""

import re

import pytest

from tallytree import schemas
from tallytree.operators import (
    charges,
    dashboard,
    label_merge,
    label_requests,
    sampling,
)
from tallytree.plans.catalog import get_named_queries
from tallytree.sources.inputs import load
from tallytree.sources.scratch import materialize
from tests.builders import (
    charge,
    get_final_plan,
    create_df,
    sum_plan_metric,
    get_physical_plan,
    stored_row,
)

QUERIES = get_named_queries()


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


def find_billing_scans(plan):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "billing.parquet" in line
    ]


@pytest.mark.parametrize(
    "name",
    [
        "cost_as_of_lookup",
        "cost_by_label",
        "cost_ledger",
        "cost_rollup_by_level",
        "credits_by_type",
        "double_counted_cost",
        "monthly_chargeback",
        "shared_cost_allocation",
        "top_projects_per_folder",
        "total_cost_by_ancestor",
    ],
)
def test_billing_is_scanned_once(spark, small_dir, name):
    assert len(find_billing_scans(get_final_plan(QUERIES[name](spark, small_dir)))) == 1


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("scan_ingest_day", "EqualTo(ingest_date,2019-05-22)"),
        ("filter_usage_dates", "LessThan(usage_start_time,2019-05-22T00:00)"),
        ("filter_under_ancestor", "StringContains(project.ancestry_numbers,"),
        (
            "total_cost_by_project",
            "ReadSchema: struct<project:struct<id:string>,cost:double>",
        ),
    ],
)
def test_scan_uses_predicate_pushdown_and_nested_column_pruning(
    spark, small_dir, name, pushed
):
    (scan,) = find_billing_scans(get_final_plan(QUERIES[name](spark, small_dir)))
    assert pushed in scan


def test_sampling_shuffles_small_fraction_of_large_group(spark):
    df = spark.range(500_000, numPartitions=4).selectExpr("'account' AS key", "id")
    sample_df = sampling.sample_per_group(df, ["key"], size=20, seed=1)
    assert 0 < sum_plan_metric(sample_df, "Exchange", "shuffleRecordsWritten") < 25_000


def test_sorted_report_does_not_rescan_billing(spark, small_dir):
    assert not find_billing_scans(
        get_final_plan(QUERIES["sparse_level_columns"](spark, small_dir))
    )


def test_small_label_sheet_is_applied_without_shuffling_resources(spark, medium_dir):
    requests_df = label_requests.prepare_requests(
        load(spark, medium_dir, "label_sheet").where("row_no < 20")
    )
    updated_df = label_merge.apply(
        load(spark, medium_dir, "cloud_resources"), requests_df
    )
    assert sum_plan_metric(updated_df, "Exchange", "shuffleRecordsWritten") < 50


@pytest.mark.parametrize("name", ["top_offers_per_member", "top_projects_per_folder"])
def test_top_n_applies_partial_window_group_limit_before_shuffle(
    spark, small_dir, name
):
    plan = get_final_plan(QUERIES[name](spark, small_dir))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_dashboard_does_not_shuffle_billing_when_hierarchy_is_small(spark, small_dir):
    billing_df, hierarchy_df = (
        load(spark, small_dir, name) for name in ("billing", "project_hierarchy")
    )
    plan = get_final_plan(dashboard.lines(billing_df, hierarchy_df))
    (shuffle,) = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert (
        "hashpartitioning(organization_name" in shuffle
        and len(find_billing_scans(plan)) == 1
    )


def test_dashboard_does_not_shuffle_hot_projects_when_hierarchy_is_large(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    names = [f"project-{number}" for number in range(2000)]
    hierarchy_df = create_df(
        spark, schemas.HIERARCHY, [stored_row(name, "org", name) for name in names]
    )
    billing_rows = [charge(project=name) for name in names + 400 * names[:50]]
    lines_df = dashboard.lines(
        create_df(spark, schemas.BILLING, billing_rows), hierarchy_df
    )
    match_flags_df = lines_df.selectExpr("project.id = svp AS is_right")
    assert sum_plan_metric(
        match_flags_df, "Exchange", "shuffleRecordsWritten"
    ) < 2 * len(names)
    assert match_flags_df.where("is_right").count() == len(billing_rows)


def test_deduplication_shuffles_new_rows_once(spark, small_dir, no_broadcast):
    billing_df = load(spark, small_dir, "billing")
    existing_df = materialize(charges.with_fingerprint(billing_df.where("cost > 1")))
    # One shuffle for the new rows and one for the existing fingerprints.
    assert (
        get_final_plan(charges.deduplicate_charges(billing_df, existing_df)).count(
            "hashpartitioning"
        )
        == 2
    )


@pytest.mark.parametrize(
    "name",
    [
        "build_label_plan",
        "cost_by_team_after_update",
        "cost_ledger",
        "invoice_totals",
        "label_conflicts",
        "merge_table_labels",
        "missing_resources",
    ],
)
def test_codegen_methods_stay_within_jit_size_limit(spark, small_dir, configure, name):
    # The JVM does not JIT-compile methods over 8,000 bytes; interpreting is several times slower.
    configure({"spark.sql.adaptive.enabled": "false"})
    code = get_physical_plan(QUERIES[name](spark, small_dir), "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) <= 8000
