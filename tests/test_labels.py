"""Tests for label sheet processing, from CSV input to the resources table."""

import pytest

from tallytree import schemas
from tallytree.jobs import labels as jobs
from tallytree.operators import label_audit, label_merge, label_requests
from tallytree.plans import labels as plans
from tallytree.sources.inputs import load
from tallytree.sources.sheets import read_sheet
from tallytree.sources.tables import Table
from tests.builders import to_multiset, billing, charge, read_exported_lines, create_df

SHEET = """\
p1,project,,,,,tier:gold
p1,project,,,,, tier : silver
p1,compute engine,vm1,,,,tier:gold
p1,bigquery,d1,view,,,tier:gold
p1,bigquery,d1,table,t1,,pii:
p1,queue,q1,,,,tier:gold
,Project,,,,,tier:gold
p1,storage,b1,,,,a:b:c
p1,storage,gone,,,,tier:gold
,,,,,,
"""

# One case per resource kind: the resource and the first six fields of a matching request.
RESOURCE_MATCH_CASES = [
    (("project", "p", "", "", ""), ("p", "project", "ignored", "", "", "")),
    (("instance", "p", "r", "", "z"), ("p", "compute engine", "r", "", "", "z")),
    (("bucket", "p", "r", "", ""), ("another", "storage", "r", "", "", "")),
    (("kv_instance", "p", "r", "", ""), ("p", "bigtable", "r", "", "", "ignored")),
    (("dataset", "p", "r", "", ""), ("p", "bigquery", "r", "", "", "")),
    (("table", "p", "r", "t", ""), ("p", "bigquery", "r", "view", "t", "")),
]


def test_update_labels_is_idempotent_and_writes_report_and_error_log(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text(SHEET)
    resources = [
        ("project", "p1", "", "", "", {"tier": "bronze", "owner": "ops"}),
        ("table", "p1", "d1", "t1", "", None),
    ]
    target = Table(
        spark,
        str(tmp_path / "resources"),
        create_df(spark, schemas.RESOURCES, resources),
    )
    sheet_df = read_sheet(spark, str(tmp_path / "sheet.csv"))
    for _ in range(2):
        jobs.update_labels(
            sheet_df, target, str(tmp_path / "report"), str(tmp_path / "errors")
        )
    assert dict(target.read().select("kind", "labels").collect()) == {
        "project": {"tier": "silver", "owner": "ops"},
        "table": {"pii": ""},
    }
    assert read_exported_lines(tmp_path / "report") == [
        "Total record count in label file: 10",
        "Invalid record count : 5",
        "Percent of invalid record count : 50.0%",
        "Invalid Records are below:",
        "p1,compute engine,vm1,,,,tier:gold,missing_zone",
        "p1,bigquery,d1,view,,,tier:gold,missing_sub_resource_id",
        "p1,queue,q1,,,,tier:gold,unknown_resource",
        "p1,storage,b1,,,,a:b:c,malformed_label",
        ",,,,,,,unknown_resource",
    ]
    assert sorted(read_exported_lines(tmp_path / "errors")) == [
        'Project||||{"tier":"gold"}|unrouted',
        'storage|p1|gone||{"tier":"gold"}|not_found',
    ]


@pytest.mark.parametrize("labels", [{"env": "dev", "size": "8"}, {}, {"owner": "new"}])
def test_merge_upserts_labels_and_preserves_others_for_each_resource_kind(
    spark, labels
):
    existing_rows = [
        (*resource, {"owner": "old"}) for resource, _ in RESOURCE_MATCH_CASES
    ]
    resources_df = create_df(spark, schemas.RESOURCES, existing_rows)
    requests = [
        (*fields, f"{key}:{kind}-{value}")
        for (kind, *_), fields in RESOURCE_MATCH_CASES
        for key, value in labels.items()
    ]
    sheet_df = create_df(
        spark, schemas.LABEL_SHEET, [(n, *fields) for n, fields in enumerate(requests)]
    )
    updated_df = label_merge.apply(
        resources_df, label_requests.prepare_requests(sheet_df)
    )
    assert dict(updated_df.select("kind", "labels").collect()) == {
        kind: {"owner": "old"}
        | {key: f"{kind}-{value}" for key, value in labels.items()}
        for (kind, *_), _ in RESOURCE_MATCH_CASES
    }


def test_merge_is_idempotent_and_independent_of_partitioning(spark, awkward_dir):
    resources_df = load(spark, awkward_dir, "cloud_resources")
    sheet_df = load(spark, awkward_dir, "label_sheet")
    first_run_df = label_merge.apply(
        resources_df, label_requests.prepare_requests(sheet_df)
    )
    rerun_df = label_merge.apply(
        first_run_df, label_requests.prepare_requests(sheet_df.repartition(7))
    )
    assert to_multiset(label_merge.flatten(rerun_df)) == to_multiset(
        label_merge.flatten(first_run_df)
    )


def test_validation_report_has_one_line_per_rejected_row(spark, awkward_dir):
    summary = plans.label_validation_summary(spark, awkward_dir).first()
    lines = [
        line for (line,) in plans.write_validation_report(spark, awkward_dir).collect()
    ]
    assert f"Invalid record count : {summary.invalid_count}" in lines
    assert len(lines) == 4 + summary.invalid_count


def test_resource_inherits_only_unset_labels(spark):
    rows = [
        ("project", "p", "", "", "", {"env": "prod", "team": "maps", "tier": "gold"}),
        ("bucket", "p", "b", "", "", {"env": "test", "team": "maps", "pii": ""}),
        ("bucket", "unknown", "c", "", "", None),
    ]
    labels_df = label_audit.inherited(create_df(spark, schemas.RESOURCES, rows))
    assert to_multiset(labels_df, "label_key", "label_value", "origin") == to_multiset(
        [
            ("env", "test", "overridden"),
            ("team", "maps", "own"),
            ("pii", "", "own"),
            ("tier", "gold", "inherited"),
        ]
    )


def test_billed_label_drift_reports_only_values_differing_from_project(spark):
    def make_charge(cost, *teams):
        return charge(cost, labels=[{"key": "team", "value": team} for team in teams])

    billing_df = billing(
        spark,
        make_charge(1.0, "maps"),
        make_charge(2.0, "ads", "ads"),
        make_charge(4.0, None),
    )
    project_df = create_df(
        spark, schemas.RESOURCES, [("project", "p", "", "", "", {"team": "maps"})]
    )
    drift_df = label_audit.compute_billed_label_drift(billing_df, project_df)
    assert to_multiset(
        drift_df, "billed_value", "project_value", "cost"
    ) == to_multiset([("ads", "maps", 2)])


def test_parse_labels_requires_exactly_one_colon_and_allows_empty_key_or_value(spark):
    well_formed = {":": ("", ""), "é : b": ("é", "b"), ":b": ("", "b"), "a:": ("a", "")}
    expected = well_formed | dict.fromkeys(
        ["", "a", "::", "a::", ":a:", "a:b:c"], (None, None)
    )
    labels_df = create_df(spark, "label string", [(label,) for label in expected])
    parsed = label_requests.parse_labels(labels_df).collect()
    assert {label: (key, value) for label, key, value in parsed} == expected
