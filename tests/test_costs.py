"""Tests for cost reports: hand-computed cases and reconciliation of totals."""

from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallytree import schemas
from tallytree.errors import TableExistsError
from tallytree.jobs import reporting
from tallytree.operators import (
    accounts,
    attribution,
    dashboard,
    dimensions,
    finance,
    totals,
    trends,
)
from tallytree.sources.inputs import load
from tallytree.sources.tables import Table
from tests.builders import NOON, to_multiset, billing, charge, create_df, stored_row


@pytest.fixture(scope="module")
def bill(spark, awkward_dir):
    return load(spark, awkward_dir, "billing")


@pytest.fixture(scope="module")
def names(spark, awkward_dir):
    return load(spark, awkward_dir, "name_updates")


def test_dashboard_has_one_gross_line_per_row_and_one_line_per_named_credit(spark):
    billing_df = billing(
        spark,
        charge(10.0, credits=[("promo", -2.0), ("commit", None)]),
        charge(5.0, project="unknown", credits=[]),
        charge(3.0, project=None, credits=[(None, -1.0)]),
    )
    hierarchy_df = create_df(
        spark,
        schemas.HIERARCHY,
        [stored_row("p", "org", top_folder) for top_folder in "AB"],
    )
    lines_df = dashboard.lines(billing_df, hierarchy_df)
    assert to_multiset(
        lines_df, "cost_metric_type", "cost", "credit_amount", "svp"
    ) == to_multiset(
        [
            (" Gross", 10, 0, "B"),
            ("promo", 0, -2, "B"),
            ("commit", 0, None, "B"),
            (" Gross", 5, 0, None),
            (" Gross", 3, 0, None),
        ]
    )


def test_dashboard_build_preserves_nested_columns_and_is_idempotent(
    spark, tmp_path, bill
):
    output = Table(spark, str(tmp_path))
    uncredited_df = bill.where(F.col("credits").isNull())
    for _ in range(2):
        reporting.build_dashboard(
            uncredited_df, create_df(spark, schemas.HIERARCHY, []), output
        )
    expected_df = uncredited_df.drop("credits", "ingest_date")
    actual_df = output.read().select(expected_df.columns)
    assert sorted(map(repr, actual_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )
    assert len(list(tmp_path.iterdir())) == 1
    updated_df = uncredited_df.withColumn("cost", F.col("cost") + 1)
    reporting.build_dashboard(
        updated_df, create_df(spark, schemas.HIERARCHY, []), output
    )
    assert to_multiset(output.read(), "cost") == to_multiset(updated_df, "cost")


def test_dashboard_accepts_decimal_costs_and_custom_level_names(spark):
    billing_df = billing(spark, charge(0.1), charge(0.2))
    billing_df = billing_df.withColumn("cost", F.col("cost").cast("decimal(12,2)"))
    hierarchy_df = create_df(
        spark, schemas.HIERARCHY, [stored_row("p", "org", *"ABCDE")]
    )
    validated_df = schemas.validate_schema(billing_df, schemas.BILLING, "billing")
    lines_df = dashboard.lines(validated_df, hierarchy_df, list("vwxyz"))
    assert to_multiset(totals.sum_cost_by_group(lines_df, "z")) == to_multiset(
        [("E", 2, 0.3)]
    )


def test_name_update_affects_only_matching_level(spark):
    columns = ("projectid", "organization_id", "folder_level_1_id", "organization_name")
    schema = ", ".join(f"{column} string" for column in columns)
    renames = [(1, 1, "7", "old"), (2, 1, "7", "new"), (3, 1, "7", None)]
    updates_df = create_df(spark, schemas.NAME_UPDATES, renames)
    renamed_df = dimensions.apply_name_updates(
        create_df(spark, schema, [("p", "7", "7", "kept")]), updates_df
    )
    assert to_multiset(
        renamed_df, "organization_name", "folder_level_1_name"
    ) == to_multiset([("kept", "new")])


@pytest.mark.parametrize("levels", [2, 4, 5])
def test_as_of_path_join_matches_long_dimension_join_at_every_level(
    bill, names, levels
):
    costs_df = attribution.select_cost_columns(bill)
    paths_df = dimensions.aggregate_path_costs(bill)
    wide_df = dimensions.build_wide_dimension(paths_df, names, levels)
    long_df = dimensions.unpivot_dimension(wide_df)
    assert long_df.count() == levels * wide_df.count() > 0
    joined_df = attribution.join_matching_levels(
        costs_df, paths_df, long_df, "inner", levels
    )
    assert to_multiset(joined_df) == to_multiset(
        attribution.join_path_as_of_usage(costs_df, names, levels)
    )


def test_dimension_build_resumes_if_partial_and_requires_overwrite_if_complete(
    spark, tmp_path, bill, names
):
    partial_output = reporting.FolderDimensionTables(spark, str(tmp_path))
    partial_output.wide.replace(
        dimensions.build_wide_dimension(dimensions.aggregate_path_costs(bill), names)
    )
    output = reporting.FolderDimensionTables(spark, str(tmp_path))
    empty_billing_df = bill.limit(0)
    reporting.build_dimensions(empty_billing_df, names, output)
    assert output.long.read().count() == 4 * output.names.read().count() > 0
    assert {"create_user", "create_timestamp"} <= set(output.names.read().columns)
    with pytest.raises(TableExistsError):
        reporting.build_dimensions(empty_billing_df, names, output)
    reporting.build_dimensions(empty_billing_df, names, output, overwrite=True)
    assert output.pivot.read().isEmpty()


def test_export_sorts_by_project_and_splits_large_project_across_files(
    spark, tmp_path, configure, bill, names
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    wide_df = dimensions.build_wide_dimension(
        dimensions.aggregate_path_costs(bill), names
    )
    report_df = reporting.export_sorted_report(
        bill, wide_df, Table(spark, str(tmp_path))
    )
    files = sorted(tmp_path.glob("v*/part-*"))
    partitions = [pq.read_table(file)["projectid"].to_pylist() for file in files]
    projects = [project for partition in partitions for project in partition]
    assert (
        projects == sorted(projects) == [row.projectid for row in report_df.collect()]
    )
    largest_project = max(set(projects), key=projects.count)
    assert sum(largest_project in partition for partition in partitions) > 1


def test_shared_cost_is_allocated_to_positive_cost_projects_or_left_unallocated(spark):
    costs = {None: 12.0, "a": 1.0, "b": 3.0, "refunded": -5.0}
    rows = [charge(cost, project) for project, cost in costs.items()]
    rows.append(charge(-7.0, None, currency="EUR"))
    allocation_df = finance.allocate_shared_cost(billing(spark, *rows))
    assert to_multiset(allocation_df, "projectid", "allocated") == to_multiset(
        [("a", 3), ("b", 9), ("refunded", 0), (None, -7)]
    )


def test_prorates_charge_by_day_with_exclusive_midnight_end(spark):
    start_time = datetime(2019, 3, 9, 18)
    negative_duration_charge = charge(1.0, start=start_time, hours=-40)
    billing_df = billing(
        spark, charge(30.0, start=start_time, hours=30), negative_duration_charge
    )
    assert to_multiset(
        finance.prorate_by_day(billing_df), "usage_date", "row_count", "cost"
    ) == to_multiset([(date(2019, 3, 9), 2, 7), (date(2019, 3, 10), 1, 24)])


def test_spike_must_strictly_exceed_three_times_median_in_exact_arithmetic(spark):
    history = [0.1, 0.1, 0.1, 0.1, 0.100002, 0.2, 0.2, 0.2]
    rows = [
        charge(cost, project, start=NOON + timedelta(day))
        for project, latest_cost in {"level": 0.300003, "spiking": 0.300004}.items()
        for day, cost in enumerate([*history, latest_cost])
    ]
    spikes_df = trends.detect_spikes(billing(spark, *rows))
    assert to_multiset(
        spikes_df, "projectid", "baseline", "history_days"
    ) == to_multiset([("spiking", 0.100001, 8)])


@given(
    st.lists(
        st.tuples(st.integers(0, 60), st.integers(0, 60)), min_size=30, max_size=60
    )
)
@example([(node * 37 % 211, (node + 1) * 37 % 211) for node in range(210)])
def test_connected_components_match_naive_union_find(spark, edges):
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    roots_df = accounts.connected_components(
        create_df(spark, "one int, other int", edges)
    )
    expected_roots = {node: min(component) for node, component in components.items()}
    assert to_multiset(roots_df) == to_multiset(
        (node, root) for node, root in expected_roots.items() if node != root
    )
