"""Commands that run named queries or SQL files and inspect stored tables."""

from __future__ import annotations

import inspect
import textwrap
import typing
from argparse import Namespace
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallytree import schemas
from tallytree.cli.options import (
    OVERWRITE,
    Commands,
    flag,
    location,
    option,
    pair,
    true_or_false,
)
from tallytree.errors import InputError, TableExistsError, checking_sql
from tallytree.plans.catalog import get_named_queries
from tallytree.sources.files import read_query, run_query
from tallytree.sources.inputs import load, read_table
from tallytree.sources.tables import Table

commands = Commands()

_PAIRS = {"type": pair, "action": "append", "default": []}
VIEWS = option("--view", "a table that the SQL may read", metavar="NAME=PATH", **_PAIRS)
_PARAMETERS = option(
    "--set", "a parameter of the query", metavar="NAME=VALUE", **_PAIRS
)
_DATA_HELP = "a folder that holds each input as <table>.parquet"
_RESULT = (
    option(
        "--where",
        "keep only the rows that meet this SQL condition",
        metavar="CONDITION",
    ),
    flag("--count", "give the number of rows instead of the rows"),
    option("--rows", "how many rows to show (default: 20)", type=int, default=20),
    location(
        "--output", "store the result as a table instead of showing it", required=False
    ),
    OVERWRITE,
    option(
        "--save-as", "store the result as a new table of the catalog", metavar="NAME"
    ),
)

# Command-line parsers for query parameters, keyed by type annotation.
_PARSERS: dict[object, Callable[[str], object]] = {
    str: str,
    str | None: str,
    int: int,
    float: float,
    bool: true_or_false,
    date: date.fromisoformat,
    date | None: date.fromisoformat,
    tuple[str, ...]: lambda text: tuple(text.split(",")),
}


@commands.command()
def list_queries(spark: SparkSession, args: Namespace) -> None:
    """List the named queries and their parameters."""
    for name, query_fn in get_named_queries().items():
        defaults = "".join(
            f" [{key}={value}]"
            for key, value in _get_parameter_defaults(query_fn).items()
        )
        description = textwrap.indent(inspect.getdoc(query_fn), "    ")
        print(f"{name}{defaults}\n{description}\n")


@commands.command(
    option("name", "see list-queries"),
    location("--data", _DATA_HELP),
    _PARAMETERS,
    *_RESULT,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query."""
    query_fn = _get_query(args.name)
    params = {name: _parse_parameter(query_fn, name, text) for name, text in args.set}
    _output_result(query_fn(spark, args.data, **params), args)


@commands.command(
    option("file", "a file that holds one query"),
    VIEWS,
    location("--data", _DATA_HELP, required=False),
    option(
        "--using", "inputs and named queries over --data to read", nargs="+", default=[]
    ),
    _PARAMETERS,
    *_RESULT,
)
def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL query from a file."""
    sql_text = read_query(spark, args.file)
    if args.using and not args.data:
        raise InputError("--using needs --data")
    views = {name: read_table(spark, path) for name, path in args.view}
    views |= {name: _read_input_or_query(spark, args.data, name) for name in args.using}
    _output_result(run_query(spark, sql_text, views, dict(args.set)), args)


@commands.command(option("table", "a table that a job wrote"), *_RESULT)
def show(spark: SparkSession, args: Namespace) -> None:
    """Show a stored table, or copy its current rows to a new table."""
    _output_result(read_table(spark, args.table), args)


@commands.command(
    option("table", "a table that a job wrote, while no job is writing to it")
)
def consolidate(spark: SparkSession, args: Namespace) -> None:
    """Compact a stored table into one plain Parquet directory and list the superseded ones."""
    table = Table(spark, args.table)
    print("current", table.consolidate().path, sep="\t")
    for directory in table.superseded():
        print("superseded", directory, sep="\t")


def _get_query(name: str) -> Callable[..., DataFrame]:
    query_fn = get_named_queries().get(name)
    if query_fn is None:
        raise InputError(f"there is no query named {name}")
    return query_fn


def _read_input_or_query(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    if name in schemas.TABLES:
        return load(spark, data_dir, name)
    return _get_query(name)(spark, data_dir)


def _output_result(rows: DataFrame, args: Namespace) -> None:
    """Apply the ``--where`` and ``--count`` options, then write or show the result."""
    spark = rows.sparkSession
    if args.where:
        with checking_sql("the condition"):
            rows = rows.where(args.where)
    if args.count:
        rows = rows.groupBy().count()
    if args.output:
        Table(spark, args.output).create(rows, args.overwrite)
    elif args.save_as:
        if spark.catalog.tableExists(args.save_as):
            raise TableExistsError(
                f"the catalog already has a table named {args.save_as}"
            )
        rows.write.format("parquet").saveAsTable(args.save_as)
    else:
        rows.show(args.rows, truncate=False)


def _get_parameter_defaults(query_fn: Callable) -> dict[str, object]:
    parameters = inspect.signature(query_fn).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }


def _parse_parameter(query_fn: Callable, name: str, text: str) -> object:
    """Parse the value of an optional query parameter according to its type annotation."""
    if name not in _get_parameter_defaults(query_fn):
        raise InputError(f"{query_fn.__name__} has no parameter {name}")
    try:
        return _PARSERS[typing.get_type_hints(query_fn)[name]](text)
    except ValueError as error:
        raise InputError(f"{text!r} is not a valid {name}: {error}") from error
