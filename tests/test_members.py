"""Tests for member documents and audiences."""

import pytest

from tallytree import schemas
from tallytree.errors import SchemaError
from tallytree.jobs import members as jobs
from tallytree.operators import members, offers
from tallytree.sources.tables import Table
from tests.builders import to_multiset, create_df


def documents(scores_df):
    return dict(
        members.documents(members.collect_member_scores(scores_df))
        .select("id_no", "document")
        .collect()
    )


def test_documents_keep_latest_non_null_score(spark):
    rows = [(1, "m1", "b", "0.9"), (2, "m1", "a", "0.5"), (3, "m1", "b", "0.2")]
    rows += [(4, "m1", "b", None)]
    rows += [(5, "m2", None, "0.1"), (6, "m2", "a", None), (7, None, "a", "0.3")]
    scores_df = create_df(spark, schemas.MEMBER_SCORES, rows)
    assert documents(scores_df) == {"m1": '{"a":"0.5","b":"0.2"}', "m2": "{}"}
    assert documents(scores_df.drop("seq"))["m1"] == '{"a":"0.5","b":"0.9"}'


def test_only_quotes_backslashes_and_control_characters_are_escaped(spark):
    scores_df = create_df(
        spark, schemas.MEMBER_SCORES, [(1, "m", 'é/"', "\\\n\x1f\x7f")]
    )
    assert documents(scores_df)["m"] == '{"é/\\"":"\\\\\\n\\' + 'u001F\x7f"}'


def test_load_cells_overwrites_only_target_column(spark, tmp_path):
    other_cells = [
        (b"m", b"offers", b"category", b"old"),
        (b"\xff", b"f", b"q", b"\x00"),
    ]
    seed_df = create_df(
        spark, schemas.CELLS, [*other_cells, (b"m", b"f", b"q", b'{"stale":"1"}')]
    )
    target = Table(spark, str(tmp_path), seed_df)
    scores_df = create_df(spark, schemas.MEMBER_SCORES, [(1, "m", "a", "1")])
    for _ in range(2):
        jobs.load_cells(scores_df, target, members.CellColumn("f", "q"))
    assert to_multiset(target.read()) == to_multiset(
        [*other_cells, (b"m", b"f", b"q", b'{"a":"1"}')]
    )
    assert spark.read.parquet(str(max(tmp_path.iterdir()))).count() == 1


def test_source_query_must_return_required_string_columns(spark, tmp_path):
    (tmp_path / "query.sql").write_text(
        "SELECT '1' AS id_no, 'a' AS modelCode, 0.5 AS R_BB"
    )
    with pytest.raises(
        SchemaError, match=r"schema: r_bb is decimal\(1,1\), not string$"
    ):
        jobs.read_source_scores(spark, {}, str(tmp_path / "query.sql"))


def test_build_audiences_includes_ties_at_cutoff(spark):
    values = ["10", "9", "9.0", "9", "8.9999999", *["0"] * 16]
    rows = [(seq, str(seq), "a", value) for seq, value in enumerate(values)]
    scores_df = create_df(spark, schemas.MEMBER_SCORES, rows)
    assert to_multiset(
        offers.build_audiences(scores_df), "id_no", "score_rank", "scored_members"
    ) == to_multiset([("0", 1, 21), ("1", 2, 21), ("2", 2, 21), ("3", 2, 21)])
