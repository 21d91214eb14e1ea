"""Commands that look up project ancestry and maintain the hierarchy table."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallytree.cli.options import (
    ERRORS,
    OUTPUT,
    SEED,
    STAMP,
    TARGET,
    Commands,
    location,
    option,
    read_input,
    get_audit_stamp,
    table_input,
    get_target_table,
)
from tallytree.jobs import hierarchy as jobs
from tallytree.jobs import reporting
from tallytree.operators import hierarchy
from tallytree.sources.files import read_lines
from tallytree.sources.tables import Table

commands = Commands()

_NODES = table_input("nodes")


def _add_project_id_options(parser: ArgumentParser) -> None:
    """Add mutually exclusive options for a file of project ids or a single id."""
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument(
        "--ids", metavar="PATH", help="a text file with one project id per line"
    )
    group.add_argument("--project", metavar="ID", help="a single project id")


@commands.command(
    _add_project_id_options,
    _NODES,
    location(
        "--target",
        "the stored hierarchy; without it, projects are only resolved",
        False,
    ),
    SEED,
    ERRORS,
    *STAMP,
)
def refresh_hierarchy(spark: SparkSession, args: Namespace) -> None:
    """Resolve projects to their organization and folders, and upsert them into the hierarchy."""
    target = get_target_table(spark, args) if args.target else None
    nodes = read_input(spark, args, "nodes")
    lookups = jobs.refresh(
        _read_ids(spark, args), nodes, target, args.errors, get_audit_stamp(args)
    )
    if target is None:
        hierarchy.to_documents(lookups).select("document").show(truncate=False)
    hierarchy.outcomes(lookups).show(truncate=False)


@commands.command(table_input("replies"), _NODES, *TARGET, ERRORS, *STAMP)
def refresh_from_replies(spark: SparkSession, args: Namespace) -> None:
    """Upsert each project's latest ancestry response into the hierarchy."""
    responses = read_input(spark, args, "replies")
    nodes = read_input(spark, args, "nodes")
    target = get_target_table(spark, args)
    lookups = jobs.refresh_from_replies(
        responses, nodes, target, args.errors, get_audit_stamp(args)
    )
    hierarchy.outcomes(lookups).show(truncate=False)


@commands.command(
    table_input("billing"),
    _add_project_id_options,
    _NODES,
    *TARGET,
    ERRORS,
    OUTPUT,
    *STAMP,
)
def nightly(spark: SparkSession, args: Namespace) -> None:
    """Refresh the hierarchy, then publish the dashboard's monthly totals from it."""
    reporting.run_nightly(
        read_input(spark, args, "billing"),
        _read_ids(spark, args),
        read_input(spark, args, "nodes"),
        get_target_table(spark, args),
        args.errors,
        Table(spark, args.output),
        get_audit_stamp(args),
    )


@commands.command(_add_project_id_options, _NODES, OUTPUT)
def export_lookups(spark: SparkSession, args: Namespace) -> None:
    """Export project ancestry lookups as newline-delimited JSON."""
    jobs.export_lookups(
        _read_ids(spark, args), read_input(spark, args, "nodes"), args.output
    )


@commands.command(
    location("--input", "newline-delimited JSON files of saved lookups"),
    *TARGET,
    location("--skipped", "where to write the lines that add nothing"),
    option("--load-id", "a name for this load, so that repeating it adds nothing"),
    *STAMP,
)
def load_lookups(spark: SparkSession, args: Namespace) -> None:
    """Append exported lookups to the hierarchy."""
    lines = read_lines(spark, args.input, "JSON file")
    jobs.load_lookups(
        lines,
        get_target_table(spark, args),
        args.skipped,
        get_audit_stamp(args),
        args.load_id,
    )


@commands.command(
    _add_project_id_options,
    *TARGET,
    location("--report", "where to list the deleted projects"),
)
def delete_projects(spark: SparkSession, args: Namespace) -> None:
    """Delete all rows of the given projects from the hierarchy."""
    jobs.delete_projects(
        _read_ids(spark, args), get_target_table(spark, args), Table(spark, args.report)
    )


@commands.command(*TARGET)
def compact_hierarchy(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate the hierarchy, keeping the latest row for each project."""
    jobs.compact(get_target_table(spark, args))


@commands.command(_NODES, OUTPUT, *STAMP)
def build_paths(spark: SparkSession, args: Namespace) -> None:
    """Build a dimension table with each project's id path and name path."""
    output = Table(spark, args.output)
    jobs.build_path_dimension(
        read_input(spark, args, "nodes"), output, get_audit_stamp(args)
    )


@commands.command(_NODES, table_input("replies"), OUTPUT)
def repair_tree(spark: SparkSession, args: Namespace) -> None:
    """Write a copy of the tree with broken parent links repaired from ancestry responses."""
    nodes = read_input(spark, args, "nodes")
    responses = read_input(spark, args, "replies")
    jobs.repair_tree(nodes, responses, Table(spark, args.output))


def _read_ids(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.project is None:
        return hierarchy.parse_project_ids(read_lines(spark, args.ids, "project list"))
    return hierarchy.parse_project_ids(
        spark.range(1).select(F.lit(args.project).alias("line"))
    )
