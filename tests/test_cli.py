"""End-to-end tests that run the CLI commands against files."""

import shlex
import shutil
from pathlib import Path

import pytest

from tallytree.cli import main
from tallytree.operators import hierarchy, label_merge, members
from tallytree.plans import (
    dashboard_sql,
    folders_sql,
    hierarchy_sql,
    labels_sql,
    members_sql,
)
from tallytree.plans.catalog import get_named_queries
from tallytree.sources.inputs import load, read_table
from tallytree.sources.sheets import write_sheet
from tests.builders import read_exported_lines
from tests.comparison import assert_matches_sql

EXAMPLES_DIR = Path(__file__).parents[1] / "examples"


@pytest.fixture
def run(spark, small_dir, tmp_path):
    """Return a CLI runner that expands ``@name`` to an input table and ``./name`` to a temp path."""

    def expand_arg(arg):
        name, separator, value = arg.rpartition("=")
        if value.startswith("@"):
            value = f"{small_dir}/{value[1:]}.parquet"
        return (
            name
            + separator
            + (str(tmp_path / value) if value.startswith("./") else value)
        )

    def run_command(command_line, status=0):
        assert (
            main([expand_arg(arg) for arg in shlex.split(command_line)], spark)
            == status
        )

    return run_command


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: read_table(spark, str(tmp_path / name))


@pytest.fixture
def id_file(spark, small_dir, tmp_path):
    lines = [row.line or "" for row in load(spark, small_dir, "project_list").collect()]
    (tmp_path / "ids.txt").write_text("\n".join(lines))


def test_nightly_reads_project_ids_from_file(run, stored, small_dir, id_file):
    run(
        "nightly --billing @billing --ids ./ids.txt --nodes @org_nodes --target ./hierarchy"
        " --seed @project_hierarchy --errors ./errors --output ./totals"
        " --user refresh --time 2019-09-01T02:00+02:00"
    )
    refreshed_df = hierarchy.flatten(stored("hierarchy"))
    assert_matches_sql(refreshed_df, hierarchy_sql.HIERARCHY_REFRESH, small_dir)
    assert_matches_sql(
        stored("totals"), dashboard_sql.DASHBOARD_AFTER_REFRESH, small_dir
    )


def test_refresh_without_target_prints_resolved_project(spark, run, small_dir, capsys):
    project = get_named_queries()["build_paths"](spark, small_dir).first().projectid
    run(f"refresh-hierarchy --project {project} --nodes @org_nodes --errors ./errors")
    assert f'{{"project":"{project}",' in capsys.readouterr().out


def test_hierarchy_commands_can_be_chained(run, stored, id_file):
    run("compact-hierarchy --target ./hierarchy --seed @project_hierarchy")
    run("delete-projects --ids ./ids.txt --target ./hierarchy --report ./deleted")
    remaining_count = stored("hierarchy").count()
    run("export-lookups --ids ./ids.txt --nodes @org_nodes --output ./saved")
    run("load-lookups --input ./saved --target ./hierarchy --skipped ./skipped")
    run("load-json --input ./saved --output ./loaded")
    assert stored("hierarchy").count() == remaining_count + stored("loaded").count()
    run(
        "refresh-from-replies --replies @ancestry_responses --nodes @org_nodes"
        " --target ./hierarchy --errors ./errors"
    )
    assert stored("hierarchy").groupBy("projectid").count().where("count > 1").isEmpty()


def test_builds_reports_from_ingested_billing(run, stored):
    run("ingest-billing --billing @billing --output ./billing --day 2019-05-22")
    run("merge-daily-cost --billing ./billing --output ./daily")
    run(
        "build-dashboard --billing ./billing --hierarchy @project_hierarchy --output ./dashboard"
    )
    ingested_count = stored("billing").count()
    assert 0 < ingested_count == stored("daily").groupBy().sum("row_count").first()[0]
    assert stored("dashboard").count() >= ingested_count


def test_daily_summary_handles_reloaded_and_late_arriving_days(
    spark, run, stored, small_dir, tmp_path
):
    def ingest_and_merge(source, day, options=""):
        run(f"ingest-billing --billing {source} --output ./billing --day {day}")
        for extra_args in (options, ""):
            run(f"merge-daily-cost --billing ./billing --output ./daily {extra_args}")
        row_count, cost = stored("billing").selectExpr("count(*)", "sum(cost)").first()
        merged_totals = (
            stored("daily").selectExpr("sum(row_count)", "double(sum(cost))").first()
        )
        assert tuple(merged_totals) == (row_count, pytest.approx(cost))
        return [
            folder.name.split("-")[1]
            for folder in sorted((tmp_path / "daily").iterdir())
        ]

    billing_df = load(spark, small_dir, "billing")
    billing_df.withColumn("cost", billing_df.cost + 1).write.parquet(
        str(tmp_path / "corrected")
    )
    assert ingest_and_merge("@billing", "2019-05-22") == ["snapshot"]
    assert ingest_and_merge("@billing", "2019-05-23")[1:] == ["changes"]
    assert ingest_and_merge("./corrected", "2019-05-22")[2:] == ["snapshot"]
    assert ingest_and_merge("@billing", "2019-05-21")[3:] == ["snapshot"]
    assert ingest_and_merge("@billing", "2019-05-24", "--before 2019-05-24")[4:] == [
        "changes"
    ]


def test_rebuilding_dimensions_and_reports_requires_overwrite_flag(
    run, stored, small_dir, capsys
):
    for command in ("build-dimensions", "build-level-report"):
        command_line = (
            f"{command} --billing @billing --names @name_updates --output ./{command}"
        )
        run(command_line)
        run(command_line, status=2)
        assert "already written" in capsys.readouterr().err
        run(f"{command_line} --overwrite")
    run(
        "export-sorted-report --billing @billing --dimensions ./build-dimensions --output ./sorted"
    )
    assert_matches_sql(
        stored("build-dimensions/pivot"), folders_sql.PIVOT_LONG_DIM, small_dir
    )
    assert_matches_sql(stored("sorted"), folders_sql.SPARSE_LEVEL_COLUMNS, small_dir)


def test_updates_labels_from_csv_sheet(spark, run, stored, small_dir, tmp_path):
    write_sheet(
        load(spark, small_dir, "label_sheet").orderBy("row_no"), str(tmp_path / "sheet")
    )
    run(
        "update-labels --sheet ./sheet --target ./resources --seed @cloud_resources"
        " --report ./report --errors ./errors"
    )
    assert_matches_sql(
        label_merge.flatten(stored("resources")), labels_sql.LABEL_UPDATE, small_dir
    )


@pytest.mark.parametrize(
    ("setting", "rows"),
    [("", 2), ("--header", 1), ("--header ' yes'", 1), ("--header N", 2)],
)
def test_header_option_controls_skipping_first_row(run, tmp_path, setting, rows):
    header = "projectid,resource,resourceid,label,zone"
    (tmp_path / "old.csv").write_text(f"{header}\np,project,p,a:b,\n")
    run(f"validate-labels --legacy-sheet ./old.csv --report ./report {setting}")
    assert read_exported_lines(tmp_path / "report")[0].endswith(f": {rows}")


@pytest.mark.parametrize(
    ("sheet", "message"), [("", "no label sheet"), ("--sheet ./x.csv", "not found")]
)
def test_missing_sheet_exits_with_error(run, capsys, sheet, message):
    run(f"update-labels {sheet} --target ./t --report ./r --errors ./e", status=2)
    assert message in capsys.readouterr().err


def test_loads_members_from_query_file(run, stored, small_dir, tmp_path):
    query = "-- every score\nSELECT seq, id_no, modelCode, R_BB\nFROM log\n"
    (tmp_path / "scores.sql").write_text(query)
    run(
        "load-members --query ./scores.sql --view log=@member_scores"
        " --target ./cells --seed @member_cells"
    )
    assert_matches_sql(
        members.hex_encode_cells(stored("cells")),
        members_sql.MEMBER_CELLS_LOAD,
        small_dir,
    )


def test_stream_processes_files_in_micro_batches(
    spark, run, stored, small_dir, tmp_path
):
    load(spark, small_dir, "member_scores").repartition(2).write.parquet(
        str(tmp_path / "inbox")
    )
    run("stream-members --inbox ./inbox --output ./job --files-per-batch 1")
    assert len(list(tmp_path.glob("job/cells/v*"))) == 2
    assert_matches_sql(
        members.from_cells(stored("job/cells")), members_sql.WRITE_CELLS, small_dir
    )


def test_named_query_accepts_typed_parameters(run, stored, small_dir, capsys):
    run(
        f"query top_projects_per_folder --data {small_dir} --set count=2 --output ./top"
    )
    assert stored("top").groupBy().max("place").first()[0] == 2
    run(f"query scan_ingest_day --data {small_dir} --set day=tomorrow", status=2)
    run("show ./top --rows 1")
    run("list-queries")
    captured = capsys.readouterr()
    assert (
        "not a valid day" in captured.err
        and "scan_ingest_day [day=2019-05-22]" in captured.out
    )


def test_reads_arguments_from_file_and_writes_log_file(spark, tmp_path):
    (tmp_path / "my sheet.csv").write_text("p,project,,,,,a:b\np,queue,,,,,a:b\n")
    (tmp_path / "labels.args").write_text(
        f"# the weekly sheet\n--sheet '{tmp_path}/my sheet.csv'\n--report {tmp_path}/report\n"
    )
    log_path = tmp_path / "run.log"
    assert (
        main(
            [
                "--log-file",
                str(log_path),
                "validate-labels",
                f"@{tmp_path}/labels.args",
            ],
            spark,
        )
        == 0
    )
    assert "WARNING 1 of 2 label requests are invalid" in log_path.read_text()


def test_sql_command_reads_and_creates_catalog_tables(spark, run, tmp_path, capsys):
    (tmp_path / "types.sql").write_text(
        "SELECT DISTINCT node_type FROM n WHERE node_type <> :skip"
    )
    run("show @org_nodes --save-as tree_copy")
    run(
        "sql ./types.sql --view n=table:tree_copy --set skip=project --save-as node_types"
    )
    assert sorted(spark.table("node_types").collect()) == [
        ("folder",),
        ("organization",),
    ]
    run("show @org_nodes --save-as node_types", status=2)
    run("show table:absent", status=2)
    assert "no table named absent" in capsys.readouterr().err


def test_consolidate_prints_parquet_path_for_external_tools(spark, run, stored, capsys):
    for _ in range(2):
        run("build-paths --nodes @org_nodes --output ./paths")
    run("consolidate ./paths")
    paths_by_status = dict(
        line.split("\t") for line in capsys.readouterr().out.splitlines()
    )
    assert (
        spark.read.parquet(paths_by_status["current"]).count()
        == stored("paths").count()
    )
    assert paths_by_status["superseded"] < paths_by_status["current"]


def test_stream_with_missing_inbox_exits_with_error(run, capsys):
    run("stream-moves --inbox ./absent --output ./job", status=2)
    assert "inbox not found" in capsys.readouterr().err


def test_folder_total_matches_across_report_named_query_and_sql(
    spark, run, stored, small_dir, tmp_path
):
    folder = get_named_queries()["cost_by_folder"](spark, small_dir).dropna().first()
    name = shlex.quote(folder.folder_name)
    data_arg = f"--data {small_dir}"
    shutil.copy(EXAMPLES_DIR / "folder_cost.sql", tmp_path / "total.sql")
    run(f"query total_cost {data_arg} --set folder_name={name} --output ./named")
    run(
        f"sql ./total.sql {data_arg} --using billing build_dimensions --set name={name} --output ./sql"
    )
    totals = [stored(result).first().total_cost for result in ("named", "sql")]
    assert totals == pytest.approx([folder.total_cost] * 2)


def test_total_cost_filters_by_ancestor_and_date_range(spark, run, stored, small_dir):
    ancestor = (
        get_named_queries()["total_cost_by_ancestor"](spark, small_dir).dropna().first()
    )
    run(
        f"query total_cost --data {small_dir} --set ancestor_id={ancestor.ancestor_id}"
        " --set first_day=2019-01-01 --set last_day=2019-05-21 --output ./range"
    )
    run(f"query total_cost --data {small_dir} --set project=nobody --output ./nothing")
    assert stored("range").first().total_cost == ancestor.range_cost
    assert stored("nothing").first() == (0, None)


def test_where_and_count_options_apply_to_result(spark, run, stored, small_dir):
    run(
        """show @org_nodes --where "node_type IN ('folder')" --count --output ./folders"""
    )
    folders_df = load(spark, small_dir, "org_nodes").where("node_type = 'folder'")
    assert stored("folders").first() == (folders_df.count(),)


def test_invalid_user_sql_exits_with_error(run, tmp_path, capsys):
    (tmp_path / "broken.sql").write_text("SELECT FROM WHERE (")
    run("sql ./broken.sql", status=2)
    run("show @org_nodes --where 'colour > 1'", status=2)
    stderr = capsys.readouterr().err
    assert "the query is not valid" in stderr and "the condition is not valid" in stderr


def test_stream_rejects_files_with_mismatched_schema(
    spark, run, small_dir, tmp_path, capsys
):
    load(spark, small_dir, "member_scores").write.parquet(str(tmp_path / "inbox"))
    run("stream-moves --inbox ./inbox --output ./job", status=2)
    assert "body is missing" in capsys.readouterr().err


@pytest.mark.parametrize(
    "line",
    [
        "export-masked --billing @billing --secret-file ./secret --output ./result",
        "export-labels --resources @cloud_resources --set-aside ./result --output ./sheet",
        "repair-tree --nodes @org_nodes --replies @ancestry_responses --output ./result",
        "store-score-history --scores @member_scores --output ./result",
    ],
)
def test_export_command_writes_output_table(run, stored, tmp_path, line):
    (tmp_path / "secret").write_text("made up for the test\n")
    run(line)
    assert stored("result").columns


def test_masked_export_requires_secret_file(run):
    run(
        "export-masked --billing @billing --secret-file ./absent --output ./result",
        status=2,
    )
