"""Commands that run the streaming jobs on a directory of incoming Parquet files."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from tallytree.cli.members import CELL_COLUMN
from tallytree.cli.options import Commands, location, option, read_input, table_input
from tallytree.operators.budgets import THRESHOLDS
from tallytree.operators.members import CellColumn
from tallytree.streaming import billing, hierarchy, labels, members
from tallytree.streaming.feeds import run_file_stream
from tallytree.streaming.job import StreamJob

commands = Commands()

_FEED = (
    location("--inbox", "the folder in which Parquet files arrive"),
    location("--output", "where the job keeps its tables and checkpoints"),
    option(
        "--every",
        "poll at an interval such as '5 minutes' (default: stop once caught up)",
    ),
    option("--files-per-batch", "take in at most this many files at a time", type=int),
)


@commands.command(*_FEED, table_input("hierarchy"))
def stream_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Update the dashboard's daily totals as billing rows arrive."""
    _watch(
        billing.DashboardTotals(
            spark, args.output, read_input(spark, args, "hierarchy")
        ),
        args,
    )


@commands.command(*_FEED)
def stream_distinct_charges(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate incoming billing rows so that redelivered rows are stored only once."""
    _watch(billing.DistinctCharges(spark, args.output), args)


@commands.command(
    *_FEED,
    option("--grace-days", "how late a row may be (default: 7)", type=int, default=7),
    option("--partitions", "how many state stores; fixed by the first run", type=int),
)
def stream_sliding_cost(spark: SparkSession, args: Namespace) -> None:
    """Monitor each organization's spend over a 24-hour sliding window."""
    job = billing.SlidingCost(
        spark, args.output, grace_days=args.grace_days, partitions=args.partitions
    )
    _watch(job, args)


@commands.command(
    *_FEED,
    option("--thresholds", "monthly amounts", type=int, nargs="+", default=THRESHOLDS),
)
def stream_budget_alerts(spark: SparkSession, args: Namespace) -> None:
    """Raise an alert when an account's monthly spend first reaches a threshold."""
    _watch(billing.BudgetAlerts(spark, args.output, args.thresholds), args)


@commands.command(*_FEED)
def stream_sessions(spark: SparkSession, args: Namespace) -> None:
    """Merge incoming usage intervals into contiguous sessions per project and SKU."""
    _watch(billing.UsageSessions(spark, args.output), args)


@commands.command(*_FEED, table_input("resources"))
def stream_labels(spark: SparkSession, args: Namespace) -> None:
    """Apply label requests as they arrive, starting from the given resources."""
    _watch(
        labels.LabelUpdates(spark, args.output, read_input(spark, args, "resources")),
        args,
    )


@commands.command(*_FEED, *CELL_COLUMN)
def stream_members(spark: SparkSession, args: Namespace) -> None:
    """Update each member's document as scores arrive."""
    column = CellColumn(args.family, args.qualifier)
    _watch(members.MemberDocuments(spark, args.output, column), args)


@commands.command(*_FEED)
def stream_moves(spark: SparkSession, args: Namespace) -> None:
    """Detect project moves within the hierarchy from incoming ancestry responses."""
    _watch(hierarchy.ProjectMoves(spark, args.output), args)


@commands.command(*_FEED, table_input("nodes"), table_input("hierarchy"))
def stream_hierarchy(spark: SparkSession, args: Namespace) -> None:
    """Update the hierarchy from incoming ancestry responses, starting from the given snapshot."""
    nodes = read_input(spark, args, "nodes")
    initial_hierarchy = read_input(spark, args, "hierarchy")
    _watch(
        hierarchy.HierarchyRefresh(spark, args.output, nodes, initial_hierarchy), args
    )


def _watch(job: StreamJob, args: Namespace) -> None:
    run_file_stream(job, args.inbox, args.every, args.files_per_batch)
