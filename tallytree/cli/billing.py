"""Commands that load billing data and build the reporting tables."""

from __future__ import annotations

from argparse import Namespace
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from tallytree.cli.options import (
    OUTPUT,
    OVERWRITE,
    STAMP,
    Commands,
    flag,
    location,
    option,
    read_input,
    get_audit_stamp,
    table_input,
)
from tallytree.errors import InputError
from tallytree.jobs import loading, reporting
from tallytree.operators.dashboard import LEVEL_NAMES
from tallytree.operators.dimensions import NUM_FOLDER_LEVELS
from tallytree.sources.files import read_lines
from tallytree.sources.inputs import is_landed_billing
from tallytree.sources.landing import LandedBilling
from tallytree.sources.tables import Table

commands = Commands()

_BILLING = table_input("billing")


@commands.command(
    _BILLING, OUTPUT, option("--day", "load only this day", type=date.fromisoformat)
)
def ingest_billing(spark: SparkSession, args: Namespace) -> None:
    """Ingest a billing export, partitioned by ingestion day, and quarantine invalid rows."""
    target = LandedBilling(spark, args.output)
    loading.ingest_billing(read_input(spark, args, "billing"), target, args.day)


@commands.command(
    _BILLING,
    OUTPUT,
    option("--before", "the first day to hold back", type=date.fromisoformat),
    flag(
        "--rebuild", "start again from all days, after a merged day has been corrected"
    ),
)
def merge_daily_cost(spark: SparkSession, args: Namespace) -> None:
    """Merge the newly ingested days into the daily cost summary."""
    summary = Table(spark, args.output)
    if is_landed_billing(spark, args.billing):
        landed = LandedBilling(spark, args.billing)
        loading.merge_landed_cost(landed, summary, args.before, args.rebuild)
    else:
        billing = read_input(spark, args, "billing")
        loading.merge_daily_cost(billing, summary, args.before, args.rebuild)


@commands.command(
    _BILLING,
    table_input("hierarchy"),
    OUTPUT,
    option(
        "--level-names",
        "a column name per folder level",
        nargs="+",
        default=LEVEL_NAMES,
    ),
)
def build_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Build the dashboard table of gross and credit line items, joined to the hierarchy."""
    billing = read_input(spark, args, "billing")
    hierarchy = read_input(spark, args, "hierarchy")
    reporting.build_dashboard(
        billing, hierarchy, Table(spark, args.output), args.level_names
    )


@commands.command(
    _BILLING,
    table_input("names"),
    OUTPUT,
    OVERWRITE,
    option(
        "--levels",
        f"how many folder levels (default: {NUM_FOLDER_LEVELS})",
        type=int,
        default=NUM_FOLDER_LEVELS,
    ),
    *STAMP,
)
def build_dimensions(spark: SparkSession, args: Namespace) -> None:
    """Build the wide, long, pivoted and names-only folder dimensions."""
    billing = read_input(spark, args, "billing")
    names = read_input(spark, args, "names")
    output = reporting.FolderDimensionTables(spark, args.output)
    reporting.build_dimensions(
        billing, names, output, args.overwrite, args.levels, get_audit_stamp(args)
    )


@commands.command(_BILLING, table_input("names"), OUTPUT, OVERWRITE)
def build_level_report(spark: SparkSession, args: Namespace) -> None:
    """Build the table of cost rows enriched with the names of the folders they were billed under."""
    billing = read_input(spark, args, "billing")
    names = read_input(spark, args, "names")
    reporting.build_level_report(
        billing, names, Table(spark, args.output), args.overwrite
    )


@commands.command(
    _BILLING, location("--dimensions", "the output of build-dimensions"), OUTPUT
)
def export_sorted_report(spark: SparkSession, args: Namespace) -> None:
    """Export cost rows by folder level to files sorted by project."""
    wide_dimension = reporting.FolderDimensionTables(spark, args.dimensions).wide.read()
    output = Table(spark, args.output)
    reporting.export_sorted_report(
        read_input(spark, args, "billing"), wide_dimension, output
    )


@commands.command(
    location("--input", "newline-delimited JSON files"), OUTPUT, OVERWRITE
)
def load_json(spark: SparkSession, args: Namespace) -> None:
    """Load JSON lines into a new table with an inferred schema."""
    lines = read_lines(spark, args.input, "JSON file")
    report = loading.load_json(lines, Table(spark, args.output), args.overwrite)
    for field in report.collect():
        print(*field, sep="\t")


@commands.command(
    _BILLING, OUTPUT, location("--secret-file", "a local file that holds the secret")
)
def export_masked(spark: SparkSession, args: Namespace) -> None:
    """Export a copy of the billing data with ids masked by deterministic tokens."""
    secret_path = Path(args.secret_file)
    secret = (
        secret_path.read_text("utf-8").rstrip("\r\n") if secret_path.is_file() else ""
    )
    if not secret:
        raise InputError(f"there is no secret in {secret_path}")
    reporting.export_masked(
        read_input(spark, args, "billing"), Table(spark, args.output), secret
    )
