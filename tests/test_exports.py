"""The masked bill, the label backup and the mended tree. The secrets are made up for the tests."""

import hmac
import json

import pytest

from tallytree import schemas
from tallytree.jobs import hierarchy, labels, reporting
from tallytree.operators import label_merge, masking
from tallytree.sources.sheets import read_sheet
from tallytree.sources.tables import Table
from tests.builders import (
    NOON,
    to_multiset,
    billing,
    charge,
    create_df,
    get_physical_plan,
)


@pytest.mark.parametrize("secret", ["sésame", "long " * 20])
def test_masking_replaces_ids_with_hmac_without_leaking_secret_in_plan(
    spark, tmp_path, secret
):
    def hmac_token(text):
        return hmac.digest(secret.encode(), text.encode(), "sha256").hex()[:32]

    pii_row = charge(
        1.0, labels=[{"key": "owner", "value": "someone"}], credits=[("promo", -1.0)]
    )
    pii_row["project"] = {"id": "é", "name": "Name", "ancestry_numbers": "/10//é/"}
    billing_df = billing(
        spark, pii_row, charge(2.0, "", ""), charge(3.0) | {"project": None}
    )
    output = Table(spark, str(tmp_path))
    reporting.export_masked(billing_df, output, secret)
    masked_df = output.read().orderBy("cost")
    assert masked_df.dtypes == billing_df.dtypes
    assert [row.project for row in masked_df.collect()] == [
        (hmac_token("é"), None, f"/{hmac_token('10')}//{hmac_token('é')}/"),
        (hmac_token(""), None, ""),
        None,
    ]
    assert to_multiset(masked_df, "billing_account_id", "labels") == {
        (hmac_token("account"), None): 3
    }
    masked_columns = ["billing_account_id", "project", "labels"]
    assert (
        masked_df.drop(*masked_columns).collect()
        == billing_df.drop(*masked_columns).collect()
    )
    plan = get_physical_plan(masking.mask_billing(billing_df, secret), "extended")
    assert secret not in plan and "3636363636" not in plan


def test_label_backup_restores_exportable_labels(spark, tmp_path):
    exportable = {"a": 'x,"y"\r\nz\rw', "empty": "", "": "no key"}
    unexportable = {"colon": "a:b", " padded": "x", "null": None}
    resources = [
        ("project", "p", "", "", "", exportable | unexportable),
        ("table", "p", "d", "t", "", {"k": "table"}),
        ("bucket", "p", "shared", "", "", {"k": "bucket"}),
        ("bucket", "q", "shared", "", "", None),
        ("instance", "p", "vm", "", "", {"k": "no zone"}),
        ("dataset", "p", " d", "", "", {"k": "padded name"}),
        ("queue", "p", "r", "", "", {"k": "unknown kind"}),
    ]
    sheet, report, errors, skipped, target = (str(tmp_path / name) for name in "abcde")
    labelled_df = create_df(spark, schemas.RESOURCES, resources)
    export_df = labels.export_labels(labelled_df, sheet, Table(spark, skipped))
    assert to_multiset(export_df, "exported") == {(True,): 4, (False,): 7}
    assert to_multiset(
        Table(spark, skipped).read(), "label_key", "label_value"
    ) >= to_multiset(unexportable.items())

    target_table = Table(
        spark,
        target,
        create_df(spark, schemas.RESOURCES, [row[:5] for row in resources]),
    )
    labels.update_labels(read_sheet(spark, sheet), target_table, report, errors)
    restored_df = label_merge.flatten(target_table.read()).dropna(subset="label_key")
    assert to_multiset(restored_df, "label_key", "label_value") == to_multiset(
        [*exportable.items(), ("k", "table")]
    )


def test_repair_tree_fixes_broken_branches_from_latest_ancestry_response(
    spark, tmp_path
):
    def make_response(seq, *ids):
        node_types = {"p": "project", "f": "folder", "o": "organization"}
        entries = [
            {"resourceId": {"type": node_types[node[0]], "id": node}} for node in ids
        ]
        return seq, ids[0], NOON, json.dumps({"ancestor": entries})

    nodes = [
        ("o1", "organization", None),
        ("p1", "project", "o1"),
        ("p2", "project", "f1"),
    ]
    nodes += [
        ("f3", "folder", "f3"),
        ("p3", "project", "f3"),
        ("p4", "project", "gone"),
    ]
    responses = [
        make_response(1, "p2", "f9", "o1"),
        make_response(2, "p2", "f1", "f2", "o2"),
    ]
    responses += [
        make_response(3, "p1", "f3", "o1"),
        make_response(4, "p4"),
        make_response(5, "p8", "f8"),
    ]
    output = Table(spark, str(tmp_path))
    nodes_df = create_df(spark, schemas.TABLES["org_nodes"], nodes)
    repaired_df = hierarchy.repair_tree(
        nodes_df, create_df(spark, schemas.ANCESTRY_RESPONSES, responses), output
    )
    assert to_multiset(
        repaired_df, "node_id", "parent_id", "action", "sound"
    ) == to_multiset(
        [
            ("o1", None, "kept", True),
            ("p1", "o1", "kept", True),
            ("p2", "f1", "kept", True),
            ("f1", "f2", "added", True),
            ("f2", "o2", "added", True),
            ("o2", None, "added", True),
            ("f3", "o1", "reparented", True),
            ("p3", "f3", "kept", True),
            ("p4", None, "reparented", False),
        ]
    )
    assert output.read().dtypes == nodes_df.dtypes and to_multiset(
        output.read()
    ) == to_multiset(repaired_df, *nodes_df.columns)
