"""Tests for tree traversal and the jobs that maintain the hierarchy table."""

from datetime import datetime

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from tallytree import schemas
from tallytree.errors import InputError, SchemaError
from tallytree.functions.audit import Stamp
from tallytree.jobs import hierarchy as jobs
from tallytree.operators import hierarchy, tree
from tallytree.sources.files import read_lines
from tallytree.sources.tables import Table
from tests.builders import to_multiset, read_exported_lines, create_df, stored_row

AUDIT_STAMP = Stamp("tester", datetime(2019, 9, 1))
HIERARCHY_COLUMNS = ("projectid", "organization_name", "folder_level", "folder_name")
SPECIAL_CHARS_NAME = 'Kim\'s "team" }, {'


@pytest.fixture(scope="module")
def nodes(spark):
    rows = [
        ("10", "organization", None, "example.org"),
        ("21", "folder", "10", "Retail"),
        ("31", "folder", "21", SPECIAL_CHARS_NAME),
        ("40", "folder", "41", "Loop"),
        ("41", "folder", "40", "Loop"),
        ("deep", "project", "31", None),
        ("top", "project", "10", None),
        ("alone", "project", None, None),
        ("orphan", "project", "99", None),
        ("looped", "project", "40", None),
    ]
    return create_df(spark, schemas.NODES, rows)


@pytest.fixture(scope="module")
def ids(spark):
    project_ids = ["deep", "top", "alone", "orphan", "looped", "unknown", "21"]
    return create_df(
        spark, "projectid string", [(project_id,) for project_id in project_ids]
    )


def create_hierarchy_table(spark, tmp_path, *rows):
    return Table(
        spark, str(tmp_path / "hierarchy"), create_df(spark, schemas.HIERARCHY, rows)
    )


def walk_to_root(parents, node):
    """Return a node's status, top ancestor and depth by following parent pointers iteratively."""
    visited = [node]
    while (parent := parents[visited[-1]]) is not None:
        if parent not in parents:
            return "missing_ancestor", parent, None
        if parent in visited:
            cycle = visited[visited.index(parent) :]
            return "in_cycle" if parent == node else "below_cycle", min(cycle), None
        visited.append(parent)
    return "no_organization", visited[-1], len(visited) - 1


@given(st.lists(st.none() | st.integers(0, 42), min_size=40, max_size=40))
@example([None, *range(299)])
@example([*range(1, 70), 0, *range(69, 140)])
def test_check_integrity_matches_reference_traversal(spark, pointers):
    parents = {
        str(node): None if ptr is None else str(ptr)
        for node, ptr in enumerate(pointers)
    }
    rows = [(node, "folder", parent, None) for node, parent in parents.items()]
    expected = [(node, "folder", *walk_to_root(parents, node)) for node in parents]
    assert to_multiset(
        tree.check_integrity(create_df(spark, schemas.NODES, rows))
    ) == to_multiset(expected)


def test_refresh_upserts_resolved_projects_and_preserves_failed_ones(
    spark, tmp_path, nodes, ids
):
    existing_rows = [stored_row("deep", "old", "A"), stored_row("deep", "older")]
    existing_rows += [stored_row("orphan", "old")] * 2
    target = create_hierarchy_table(spark, tmp_path, *existing_rows)
    for _ in range(2):
        jobs.refresh(ids, nodes, target, str(tmp_path / "errors"), AUDIT_STAMP)
        assert to_multiset(
            hierarchy.flatten(target.read()), *HIERARCHY_COLUMNS, "create_user"
        ) == to_multiset(
            [
                ("deep", "example.org", 1, "Retail", "tester"),
                ("deep", "example.org", 2, SPECIAL_CHARS_NAME, "tester"),
                ("top", "example.org", None, None, "tester"),
                ("alone", "", None, None, "tester"),
                *[("orphan", "old", None, None, "earlier")] * 2,
            ]
        )
        assert sorted(read_exported_lines(tmp_path / "errors")) == [
            "ProjectId:21|Error Message:unknown_project",
            "ProjectId:looped|Error Message:cycle",
            "ProjectId:orphan|Error Message:missing_ancestor",
            "ProjectId:unknown|Error Message:unknown_project",
        ]


def test_refresh_validates_target_before_writing(spark, tmp_path, nodes, ids):
    errors_path = tmp_path / "errors"
    with pytest.raises(InputError, match="no table"):
        jobs.refresh(
            ids, nodes, Table(spark, str(tmp_path / "absent")), str(errors_path)
        )
    with pytest.raises(SchemaError, match="folder_structure is missing"):
        jobs.refresh(
            ids, nodes, Table(spark, str(tmp_path / "flat"), seed=ids), str(errors_path)
        )
    assert not errors_path.exists()


def test_lookup_export_load_round_trip(spark, tmp_path, nodes, ids):
    documents = dict(jobs.export_lookups(ids, nodes, str(tmp_path / "saved")).collect())
    assert documents["alone"] == '{"project":"alone","folder_hierarchy":[]}'
    target = create_hierarchy_table(spark, tmp_path)
    lines_df = read_lines(spark, str(tmp_path / "saved"))
    for _ in range(2):
        jobs.load_lookups(
            lines_df, target, str(tmp_path / "skipped"), AUDIT_STAMP, load_id="once"
        )
    expected_df = hierarchy.to_hierarchy_rows(hierarchy.look_up_ancestry(ids, nodes))
    assert to_multiset(
        hierarchy.flatten(target.read()), *HIERARCHY_COLUMNS
    ) == to_multiset(hierarchy.flatten(expected_df))


def test_load_lookups_quarantines_invalid_lines_verbatim(spark, tmp_path):
    # Synthetic malformed lines.
    malformed_lines = [' {"project": "cut', '{"project": null}', " ", None]
    lines_df = create_df(spark, schemas.LINES, [(line,) for line in malformed_lines])
    target = create_hierarchy_table(spark, tmp_path)
    jobs.load_lookups(lines_df, target, str(tmp_path / "skipped"))
    assert target.read().isEmpty()
    assert read_exported_lines(tmp_path / "skipped") == [
        ' {"project": "cut',
        '{"project": null}',
    ]


def test_delete_projects_reports_only_existing_projects(spark, tmp_path, ids):
    target = create_hierarchy_table(
        spark, tmp_path, *[stored_row("top", "")] * 2, stored_row("Top", "")
    )
    report = Table(spark, str(tmp_path / "report"))
    jobs.delete_projects(ids, target, report)
    assert to_multiset(target.read(), "projectid") == to_multiset([("Top",)])
    assert to_multiset(report.read()) == to_multiset([("top", 2)])


def test_detect_drift_classifies_all_drift_types(spark, nodes):
    rows = [
        stored_row("deep", "example.org", "Retail", SPECIAL_CHARS_NAME),
        stored_row("gone", ""),
    ]
    rows += [
        stored_row("top", "example.org"),
        stored_row("top", "example.org", "Retail"),
    ]
    drift_df = hierarchy.detect_drift(create_df(spark, schemas.HIERARCHY, rows), nodes)
    assert dict(drift_df.drop("stored_rows").collect()) == {
        "deep": "current",
        "top": "stale",
        "alone": "missing",
        "orphan": "unresolved",
        "looped": "unresolved",
        "gone": "deleted",
    }


def test_path_dimension_includes_nearest_folder_and_its_parent(nodes):
    assert to_multiset(
        tree.path_dimension(tree.get_project_chains(nodes))
    ) == to_multiset(
        [
            (
                "deep",
                "example.org",
                SPECIAL_CHARS_NAME,
                "31",
                "/10/21/31",
                f"/Retail/{SPECIAL_CHARS_NAME}",
                "Retail",
                "21",
            ),
            ("top", "example.org", None, None, "/10", "", None, None),
            ("alone", "", None, None, "/", "", None, None),
        ]
    )


def test_refreshing_one_project_writes_only_its_row(spark, tmp_path):
    seed_df = create_df(
        spark, schemas.HIERARCHY, [stored_row(name, "old") for name in "abc"]
    )
    nodes_df = create_df(
        spark, schemas.TABLES["org_nodes"], [("a", "project", None, None)]
    )
    target = Table(spark, str(tmp_path / "table"), seed_df)
    jobs.refresh(
        create_df(spark, "projectid string", [("a",)]),
        nodes_df,
        target,
        str(tmp_path / "log"),
    )
    assert spark.read.parquet(str(max((tmp_path / "table").iterdir()))).count() == 1
    assert to_multiset(target.read(), *HIERARCHY_COLUMNS[:2]) == to_multiset(
        [("a", ""), ("b", "old"), ("c", "old")]
    )
