"""Commands that validate and apply label request sheets."""

from __future__ import annotations

from argparse import ArgumentParser, BooleanOptionalAction, Namespace

from pyspark.sql import DataFrame, SparkSession

from tallytree.cli.options import (
    ERRORS,
    OUTPUT,
    TARGET,
    Commands,
    location,
    option,
    read_input,
    table_input,
    get_target_table,
    yes_or_no,
)
from tallytree.jobs import labels as jobs
from tallytree.sources import sheets
from tallytree.sources.tables import Table

commands = Commands()

_REPORT = location("--report", "where to write the validation report")


def _add_sheet_options(parser: ArgumentParser) -> None:
    """Add the options for reading a sheet from CSV, legacy CSV or an uploads table."""
    source = parser.add_mutually_exclusive_group()
    source.add_argument("--sheet", metavar="PATH", help="CSV files of seven cells")
    source.add_argument(
        "--legacy-sheet", metavar="PATH", help="CSV files of five cells"
    )
    table_input("uploads", required=False)(source)
    parser.add_argument(
        "--header",
        nargs="?",
        const=True,
        default=False,
        type=yes_or_no,
        metavar="Y|N",
        help="whether each CSV file starts with a header (default: no)",
    )
    parser.add_argument(
        "--multiline",
        action=BooleanOptionalAction,
        default=True,
        help="whether cells may hold line breaks; without them, a large file is read in parallel",
    )


@commands.command(_add_sheet_options, *TARGET, _REPORT, ERRORS)
def update_labels(spark: SparkSession, args: Namespace) -> None:
    """Validate label requests and merge them into the labels of the stored resources."""
    jobs.update_labels(
        _read_sheet(spark, args),
        get_target_table(spark, args),
        args.report,
        args.errors,
    )


@commands.command(_add_sheet_options, _REPORT)
def validate_labels(spark: SparkSession, args: Namespace) -> None:
    """Write a validation report for label requests without applying them."""
    jobs.validate_sheet(_read_sheet(spark, args), args.report).show()


@commands.command(
    table_input("billing"),
    table_input("resources"),
    OUTPUT,
    option(
        "--min-confidence", "leave out less certain proposals", type=float, default=0.0
    ),
)
def propose_env_labels(spark: SparkSession, args: Namespace) -> None:
    """Write a sheet that proposes an env label for each project that lacks one."""
    billing = read_input(spark, args, "billing")
    resources = read_input(spark, args, "resources")
    jobs.propose_environments(billing, resources, args.output, args.min_confidence)


@commands.command(
    table_input("resources"),
    OUTPUT,
    location("--set-aside", "where to store the other labels"),
)
def export_labels(spark: SparkSession, args: Namespace) -> None:
    """Back up labels as a sheet, writing those it cannot represent to a separate table."""
    resources = read_input(spark, args, "resources")
    jobs.export_labels(resources, args.output, Table(spark, args.set_aside))


def _read_sheet(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.uploads:
        return sheets.parse_sheet_uploads(read_input(spark, args, "uploads"))
    if args.legacy_sheet:
        return sheets.read_legacy_sheet(spark, args.legacy_sheet, args.header)
    return sheets.read_sheet(spark, args.sheet, args.header, args.multiline)
