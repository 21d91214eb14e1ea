"""Commands that write member documents and score histories."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from tallytree.cli.options import (
    OUTPUT,
    TARGET,
    Commands,
    location,
    option,
    read_input,
    table_input,
    get_target_table,
)
from tallytree.cli.queries import VIEWS
from tallytree.jobs import members as jobs
from tallytree.operators.members import OFFERS_COLUMN, CellColumn
from tallytree.sources.inputs import read_table
from tallytree.sources.tables import Table

commands = Commands()

CELL_COLUMN = (
    option(
        "--family",
        f"the cell family (default: {OFFERS_COLUMN.family})",
        default=OFFERS_COLUMN.family,
    ),
    option(
        "--qualifier",
        f"the qualifier (default: {OFFERS_COLUMN.qualifier})",
        default=OFFERS_COLUMN.qualifier,
    ),
)


@commands.command(
    location(
        "--query",
        "a SQL file that selects the scores (default: all member_scores)",
        False,
    ),
    VIEWS,
    *CELL_COLUMN,
    *TARGET,
)
def load_members(spark: SparkSession, args: Namespace) -> None:
    """Aggregate each member's scores into a JSON document and upsert it as a cell."""
    views = {name: read_table(spark, path) for name, path in args.view}
    scores = jobs.read_source_scores(spark, views, args.query)
    jobs.load_cells(
        scores, get_target_table(spark, args), CellColumn(args.family, args.qualifier)
    )


@commands.command(table_input("scores"), OUTPUT)
def store_score_history(spark: SparkSession, args: Namespace) -> None:
    """Write each member's ordered score history, flagging rows as current or superseded."""
    jobs.store_histories(read_input(spark, args, "scores"), Table(spark, args.output))
