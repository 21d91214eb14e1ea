"""Test reports against hand-calculated results for a small synthetic resource hierarchy.

    Acme 10 - Retail 21 - Web 31 - Shop 41 - Prod 51 - project a
            |                    - project idle
            - Labs 22 - project b

Web was a child of Labs until the end of April.
"""

import json
from datetime import date, timedelta
from functools import partial

import pytest

from tallytree.plans.catalog import get_named_queries
from tallytree.schemas import TABLES
from tests.awkward import write_tables
from tests.builders import NOON, to_multiset, charge, stored_row

PREVIOUS_NOON = NOON - timedelta(days=1)
APRIL = date(2019, 4, 1)
MAY = date(2019, 5, 1)
LATE = date(2019, 5, 3)
TODAY = "/10/21/31/41/51/"
BEFORE = "/10/22/31/41/51/"
MAY_INVOICE = {"invoice": {"month": "201905"}}
DUPLICATE_TEAM_LABELS = [{"key": "team", "value": "red"}] * 2
PROMO_CREDITS = [("promo", -1.0), ("promo", -2.0)]


def reply(folder_id: str) -> str:
    ancestors = [("folder", folder_id), ("organization", "10")]
    return json.dumps(
        {"ancestor": [{"resourceId": {"type": t, "id": i}} for t, i in ancestors]}
    )


BILLING = [
    charge(
        10.0,
        "a",
        TODAY,
        credits=PROMO_CREDITS,
        labels=DUPLICATE_TEAM_LABELS,
        cost_type="regular",
        **MAY_INVOICE,
    ),
    charge(
        4.0, "a", BEFORE, PREVIOUS_NOON, ingested=LATE, cost_type="tax", **MAY_INVOICE
    ),
    charge(3.0, "b", "/10/22/", credits=[(None, -9.0)], ingested=LATE, **MAY_INVOICE),
    charge(1.0, None, None, billing_account_id="other", currency_conversion_rate=None),
]
DOCUMENTS = {
    b"m": b'{"a":0.50,"b":"0.1","b":"0.2","e":[1]}',
    b"n": b'{"a":"0.1"}],"x":[1',
    b"o": b"{}",
    b"p": b'{"a":"0.3"}',
}
OTHER_TABLES = {
    "org_nodes": [
        ("10", "organization", None, "Acme"),
        ("21", "folder", "10", "Retail"),
        ("22", "folder", "10", "Labs"),
        ("31", "folder", "21", "Web"),
        ("41", "folder", "31", "Shop"),
        ("51", "folder", "41", "Prod"),
        ("a", "project", "51", None),
        ("b", "project", "22", None),
        ("idle", "project", "31", None),
    ],
    "name_updates": [
        (1, 0, "10", "Acme"),
        (2, 1, "21", "Retail"),
        (3, 2, "31", "Web"),
        (4, 3, "41", "Shop"),
        (5, 4, "51", "Prod"),
    ],
    "project_hierarchy": [
        stored_row("a", "Acme", "Retail", "Web"),
        stored_row("a", "Old", "Retail", time=PREVIOUS_NOON),
        stored_row("tied", "Acme", "A"),
        stored_row("tied", "Acme", "A", "B"),
        stored_row("tied", "Aaa", "Z"),
    ],
    "ancestry_responses": [
        (1, "a", NOON, reply("22")),
        (2, "a", NOON, reply("21")),
        (3, "b", NOON + timedelta(seconds=1), reply("22")),
        (4, "b", PREVIOUS_NOON, reply("22") + '],"x":[1'),
    ],
    "cloud_resources": [
        ("project", "a", "", "", "", {"team": "red", "Env": "x", "env": "y"}),
        ("project", "b", "", "", "", None),
    ],
    "label_sheet": [
        (1, "a", "project", "", "", "", "", "team:blue"),
        (2, " a ", "project", "ignored", "", "", "", "team: green"),
        (3, "b", "project", "", "", "", "", "team:Blue"),
    ],
    "member_scores": [
        (1, "m", "a", "0.9"),
        (2, "m", "b", "0.7"),
        (3, "m", "c", "0.7"),
        (4, "m", "d", "n/a"),
        (100_000, "m", "a", "0.50"),
        (200_000, "m", "a", None),
        (7, "n", "a", "0.1"),
        (7, "n", "a", "0.1"),
    ],
    "member_cells": [
        (key, b"offers", b"category", value) for key, value in DOCUMENTS.items()
    ],
}

EXPECTED_ROLLUP = {
    ("Acme", "Retail", "Web"): (14, -3, 11),
    ("Old", "Retail"): (14, -3, 11),
    (): (4, 0, 4),
}
WEB_SUBTREE_EDGES = [("31", "21"), ("31", "22"), ("41", "31"), ("51", "41")]
A, B = (("project", name, "", "", "") for name in "ab")

# Expected rows per report. Column names after the report name limit the comparison to those columns.
EXPECTED = {
    "invoice_totals": [
        ("account", "201905", "USD", 10, 4, 3, -3, 14, 14),
        ("other", None, "USD", 0, 0, 1, 0, 1, None),
    ],
    "usage_invoice_reconciliation": [
        ("account", "USD", APRIL, 4, 0, 4, 0, 0, 4),
        ("account", "USD", MAY, 10, 4, 0, 0, 14, 0),
        ("other", "USD", MAY, 1, 0, 0, 1, 0, 1),
    ],
    "monthly_chargeback": [
        ("10", "21", "USD", MAY, "Retail", 10, -3, 7, None),
        ("10", "22", "USD", APRIL, "Labs", 4, 0, 4, None),
        ("10", "22", "USD", MAY, "Labs", 3, 0, 3, -1),
        (None, None, "USD", MAY, None, 1, 0, 1, None),
    ],
    "credits_by_type": [("service", "USD", "promo", 2, 1, -3, 18, 3 / 18)],
    "cost_by_label": [
        ("team", "red", "USD", 1, 10, -3, 7),
        (None, None, "USD", 3, 8, 0, 8),
    ],
    "daily_cost_trend": [
        ("10", "USD", PREVIOUS_NOON.date(), 4, 4, 4),
        ("10", "USD", MAY, 13, 13, 17),
        (None, "USD", MAY, 1, 1, 1),
    ],
    "late_cost_report": [
        (APRIL, "USD", 3, 1, 4, 4, 1),
        (MAY, "USD", 0, 2, 11, 11, 11 / 14),
        (MAY, "USD", 2, 1, 3, 14, 1),
    ],
    "cost_rollup_by_level": [("USD", 0, *[None] * 5, 32, -6, 26)]
    + [
        ("USD", depth, *[*names[:depth], *[None] * 5][:5], *amounts)
        for names, amounts in EXPECTED_ROLLUP.items()
        for depth in range(1, 6)
    ],
    "unattributed_cost": [
        ("account", "b", "USD", "not_in_hierarchy", 1, 3, NOON),
        ("other", None, "USD", "no_project", 1, 1, NOON),
    ],
    "double_counted_cost": [("a", 2, 2, 14, 14, 14)],
    "reconcile_rollup": [
        *[(folder, 14, 14, 1, 0) for folder in ("21", "22")],
        *[(folder, 28, 28, 1, 0) for folder in ("31", "41")],
        ("51", 28, 0, 0, 28),
    ],
    "org_cost_window": [
        ("a", TODAY, "10", 17),
        ("a", BEFORE, "10", 17),
        ("b", "/10/22/", "10", 17),
    ],
    "cost_by_wide_dim cost organization_name folder_level_1_name folder_level_4_name": [
        (cost, "Acme", top_folder, "Prod")
        for cost in (10, 4)
        for top_folder in ("Retail", None)
    ],
    "cost_by_any_level cost folder_id parent_folder_id": [
        (10, "21", "10"),
        (4, "22", "10"),
        *[(cost, *edge) for cost in (10, 4) for edge in WEB_SUBTREE_EDGES],
    ],
    "top_projects_per_folder": [
        ("10", "USD", 1, "a", 14, 14 / 17),
        ("10", "USD", 2, "b", 3, 3 / 17),
        ("21", "USD", 1, "a", 10, 1),
        ("22", "USD", 1, "a", 4, 4 / 7),
        ("22", "USD", 2, "b", 3, 3 / 7),
        *[(folder, "USD", 1, "a", 14, 1) for folder in ("31", "41", "51")],
    ],
    "unnamed_folders": [(1, "22", "Labs", 2, 7)],
    "subtree_cost node_id project_count direct_cost total_cost": [
        ("10", 3, 0, 17),
        ("21", 2, 0, 14),
        ("22", 1, 3, 3),
        ("31", 2, 0, 14),
        ("41", 1, 0, 14),
        ("51", 1, 14, 14),
    ],
    "reorg_cost_shift": [("10", "22", "10", "21", "USD", 1, 4)],
    "account_common_ancestor": [
        ("account", 2, "10", "organization", "Acme", 0),
        ("other", 0, None, None, None, None),
    ],
    "dormant_projects": [("idle", "Acme", "Retail", None, None)],
    "moved_folders": [
        ("31", 2, "21", NOON, NOON, 1),
        ("31", 2, "22", PREVIOUS_NOON, PREVIOUS_NOON, 1),
    ],
    "cost_as_of_lookup": [
        (True, "10", "21", "USD", 1, 10),
        (False, None, None, "USD", 3, 8),
    ],
    "hierarchy_compaction projectid organization_name folder_name": [
        ("a", "Acme", "Retail"),
        ("a", "Acme", "Web"),
        ("tied", "Acme", "A"),
        ("tied", "Acme", "B"),
    ],
    "label_conflicts": [(*A, "team", 2, 2, "blue", "green", 2)],
    "overlay_labels": [
        (*A, "team", "green", "red"),
        (*A, "Env", "x", "x"),
        (*A, "env", "y", "y"),
        (*B, "team", "Blue", None),
    ],
    "label_case_audit": [
        (*A, "Env", "x", "env", "x", True),
        (*B, "team", "Blue", "team", "blue", False),
    ],
    "label_coverage_by_folder": [
        *[
            ("Acme", "Retail", "project", key, 1, 1, 1)
            for key in ("team", "Env", "env")
        ],
        (None, None, "project", None, 0, 1, 0),
    ],
    "cost_by_team_after_update": [
        ("red", "green", "USD", 1, 14),
        (None, "Blue", "USD", 1, 3),
        (None, None, "USD", 0, 1),
    ],
    "read_member_cells": [
        ("m", "a", "0.50", "ok"),
        ("m", "b", "0.2", "ok"),
        ("m", "e", "[1]", "ok"),
        ("n", None, None, "malformed"),
        ("o", None, None, "empty"),
        ("p", "a", "0.3", "ok"),
    ],
    "member_score_changes": [
        ("m", "b", "change", "0.2", "0.7"),
        ("m", "c", "add", None, "0.7"),
        ("m", "d", "add", None, "n/a"),
        ("m", "e", "remove", "[1]", None),
        ("n", "a", "add", None, "0.1"),
    ],
    "top_offers_per_member": [
        ("m", 1, "b", 0.7),
        ("m", 2, "c", 0.7),
        ("m", 3, "a", 0.5),
        ("n", 1, "a", 0.1),
    ],
    "model_score_drift": [
        ("a", 1, 2, 0.3, 0.3, 0.5),
        ("b", 1, 1, 0.2, 0.7, 1),
        ("c", 0, 1, None, 0.7, None),
    ],
    "member_score_history": [
        ("m", 1, 1, "a", "0.9", "replaced", 100_000),
        ("m", 2, 2, "b", "0.7", "current", None),
        ("m", 3, 3, "c", "0.7", "current", None),
        ("m", 4, 4, "d", "n/a", "current", None),
        ("m", 5, 100_000, "a", "0.50", "current", None),
        ("m", 6, 200_000, "a", None, "unusable", None),
        ("n", 1, 7, "a", "0.1", "current", None),
    ],
}


@pytest.fixture(scope="module")
def estate(tmp_path_factory) -> str:
    tables = {
        name: [dict(zip(TABLES[name].names, row)) for row in rows]
        for name, rows in OTHER_TABLES.items()
    }
    return write_tables(
        tmp_path_factory.mktemp("estate"), tables | {"billing": BILLING}
    )


def check(spark, estate, report):
    name, *columns = report.split()
    assert to_multiset(
        get_named_queries()[name](spark, estate), *columns
    ) == to_multiset(EXPECTED[report])


@pytest.mark.parametrize("report", EXPECTED)
def test_report_matches_expected_rows(spark, estate, side_by_side, report):
    side_by_side(partial(check, spark, estate))
