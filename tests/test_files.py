"""Text, CSV, JSON and SQL files. Their damaged lines are made up for the tests."""

import pytest

from tallytree import schemas
from tallytree.errors import InputError, TableExistsError
from tallytree.jobs import loading
from tallytree.operators import hierarchy
from tallytree.sources import files, sheets
from tallytree.sources.tables import Table
from tests.builders import to_multiset, create_df


def test_parse_project_ids_trims_deduplicates_and_skips_blank_lines(spark, tmp_path):
    (tmp_path / "ids.txt").write_bytes(b"a\r\n\n  b\t\na\nA")
    ids_df = hierarchy.parse_project_ids(
        files.read_lines(spark, str(tmp_path / "ids.txt"))
    )
    assert to_multiset(ids_df) == to_multiset([("a",), ("b",), ("A",)])


def test_read_sheet_reads_columns_by_position_as_strings(spark, tmp_path):
    text = 'any,header\np,project,007,,, z ,"k:a,""b""",extra\n\n,,,,,,\nshort\n'
    (tmp_path / "sheet.csv").write_text(text)
    sheet_df = sheets.read_sheet(spark, str(tmp_path), header=True)
    assert to_multiset(sheet_df) == to_multiset(
        [
            (1, "p", "project", "007", "", "", " z ", 'k:a,"b"'),
            (2, "", "", "", "", "", "", ""),
            (3, "short", "", "", "", "", "", ""),
        ]
    )


def test_read_sheet_defaults_to_no_header(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text("projectid,resource\np,project\n")
    assert sheets.read_sheet(spark, str(tmp_path)).count() == 2


@pytest.mark.parametrize("read", [sheets.read_sheet, sheets.read_legacy_sheet])
def test_row_order_is_preserved_across_files_and_splits(
    spark, tmp_path, configure, read
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    for name, numbers in {
        "a.csv": range(1, 40),
        "b.csv": range(40, 900),
        "c.csv": [900],
    }.items():
        (tmp_path / name).write_text(
            "header\n" + "".join(f"{n},project\n" for n in numbers)
        )
    rows = read(spark, str(tmp_path), header=True).orderBy("row_no").collect()
    assert [int(row.projectid) for row in rows] == list(range(1, 901))


def test_legacy_sheet_has_label_column_before_zone(spark, tmp_path):
    (tmp_path / "old.csv").write_bytes(
        b"\r\np,compute engine,1234567890123456789,env:dev,z1\r\n"
    )
    sheet_df = sheets.read_legacy_sheet(spark, str(tmp_path), header=True).drop(
        "row_no"
    )
    expected = ("p", "compute engine", "1234567890123456789", "", "", "z1", "env:dev")
    assert to_multiset(sheet_df) == to_multiset([expected])


def test_sheet_write_read_round_trip(spark, tmp_path):
    row = (1, " p", "project", "", 'a"b', "c,d", "e\\", "k:line\nbreak")
    sheets.write_sheet(create_df(spark, schemas.LABEL_SHEET, [row]), str(tmp_path))
    assert to_multiset(sheets.read_sheet(spark, str(tmp_path))) == to_multiset([row])


def test_read_sheet_preserves_quoted_newlines_and_strips_row_terminators(
    spark, tmp_path
):
    content = b'p,project,,,,,"k:a\r\nb"\r\n\r\nq,project\r\nr,,,,,,k:v\r\n'
    (tmp_path / "sheet.csv").write_bytes(content)
    sheet_df = sheets.read_sheet(spark, str(tmp_path))
    expected = [(1, "project", "k:a\r\nb"), (2, "project", ""), (3, "", "k:v")]
    assert to_multiset(sheet_df, "row_no", "resource", "label") == to_multiset(expected)


def test_legacy_sheet_does_not_parse_truncated_field_as_label(spark, tmp_path):
    (tmp_path / "old.csv").write_text('p,project,,"k:a\nb",\nq,project,5",",k:""a"""\n')
    sheet_df = sheets.read_legacy_sheet(spark, str(tmp_path))
    assert to_multiset(sheet_df, "label") == {("",): 2, (',k:"a"',): 1}


@pytest.mark.parametrize(
    ("name", "message"), [(None, "no label sheet was given"), ("x", "not found")]
)
def test_missing_sheet_raises_input_error(spark, tmp_path, name, message):
    with pytest.raises(InputError, match=message):
        sheets.read_sheet(spark, name and str(tmp_path / name))


def test_query_file_supports_comments_braces_and_parameters(spark, tmp_path):
    text = (
        "-- the large ones\nSELECT id, '{}' /* note */\nFROM numbers WHERE id > :low;\n"
    )
    (tmp_path / "query.sql").write_text(text)
    query = files.read_query(spark, str(tmp_path / "query.sql"))
    result_df = files.run_query(spark, query, {"numbers": spark.range(3)}, {"low": 1})
    assert to_multiset(result_df) == to_multiset([(2, "{}")])


def test_load_json_infers_schema_from_all_valid_lines(spark, tmp_path):
    valid_lines = [
        '{"n": 1, "a.b": [{"x": 1}, {"x": "1"}, null]}',
        '{"n": 2.5,\n"rare": true}',
    ]
    lines = [*valid_lines, '{"cut": 1', "[1]", None]
    lines = create_df(spark, schemas.LINES, [(line,) for line in lines])
    output = Table(spark, str(tmp_path))
    report_df = loading.load_json(lines, output)
    assert to_multiset(report_df) == to_multiset(
        [("n", "double", 2), ("a.b.x", "string", 2), ("rare", "boolean", 1)]
    )
    stored_rows = output.read().orderBy("n").collect()
    assert stored_rows == [([("1",), ("1",), None], 1.0, None), (None, 2.5, True)]
    with pytest.raises(TableExistsError):
        loading.load_json(lines, output)


def test_load_json_widens_field_to_double_on_bigint_overflow(spark, tmp_path):
    lines_df = create_df(
        spark, schemas.LINES, [('{"n": [1]}',), (f'{{"n": [{10**20}]}}',)]
    )
    assert to_multiset(
        loading.load_json(lines_df, Table(spark, str(tmp_path)))
    ) == to_multiset([("n", "double", 2)])


@pytest.mark.parametrize(
    ("lines", "report", "stored"),
    [
        (['{"n":1.50}', '{"n":""}'], [("n", "string", 2)], [("1.50",), ("",)]),
        (
            ['{"p":"a"}', '{"P":true}'],
            [("p", "string", 1), ("P", "boolean", 1)],
            [(None, "a"), (True, None)],
        ),
        (['{"a":1}', '{"a":[2,3]}'], [("a", "bigint", 3)], [([1],), ([2, 3],)]),
        (
            ['{"f":{"n":"A"}}', '{"f":[{"n":"B"}]}'],
            [("f.n", "string", 2)],
            [([("A",)],), ([("B",)],)],
        ),
        (
            ['{"f":{"n":1}}', '{"f":7,"f.n":0.5}', '{"f":1}],"x":[1', '{"f":NaN}'],
            [("f", "bigint", 1), ("f.n", "double", 2)],
            [((1, None), None), ((None, 7), 0.5)],
        ),
    ],
)
def test_schema_inference_preserves_all_values(spark, tmp_path, lines, report, stored):
    output = Table(spark, str(tmp_path))
    lines_df = create_df(spark, schemas.LINES, [(line,) for line in lines]).coalesce(1)
    assert to_multiset(loading.load_json(lines_df, output)) == to_multiset(report)
    assert output.read().collect() == stored
