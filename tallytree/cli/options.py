"""Command registration and shared command-line options."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallytree import schemas
from tallytree.functions.audit import Stamp
from tallytree.sources.inputs import read_table
from tallytree.sources.tables import Table

Option = Callable[[ArgumentParser], Any]
Handler = Callable[[SparkSession, Namespace], None]

# Maps each input option name to its table name in ``schemas.TABLES``.
INPUTS = {
    "billing": "billing",
    "nodes": "org_nodes",
    "hierarchy": "project_hierarchy",
    "replies": "ancestry_responses",
    "names": "name_updates",
    "resources": "cloud_resources",
    "uploads": "label_uploads",
    "scores": "member_scores",
}


class Commands:
    """A group of commands, each named after its handler and using its docstring as help text."""

    def __init__(self) -> None:
        self._declared: list[tuple[Handler, tuple[Option, ...]]] = []

    def command(self, *options: Option) -> Callable[[Handler], Handler]:
        """Return a decorator that registers a ``(spark, args)`` handler as a command."""

        def register(handler: Handler) -> Handler:
            self._declared.append((handler, options))
            return handler

        return register

    def add_to(self, subparsers: Any) -> None:
        """Add a subparser for each command in the group."""
        for handler, options in self._declared:
            name = handler.__name__.replace("_", "-")
            summary = handler.__doc__
            parser = subparsers.add_parser(name, help=summary, description=summary)
            parser.set_defaults(run=handler)
            for add_option in options:
                add_option(parser)


def option(name: str, description: str, **kwargs: Any) -> Option:
    """Define a reusable argument; ``kwargs`` are passed to argparse's ``add_argument``."""
    return lambda parser: parser.add_argument(name, help=description, **kwargs)


def flag(name: str, description: str) -> Option:
    """Define a boolean flag."""
    return option(name, description, action="store_true")


def location(name: str, description: str, required: bool = True) -> Option:
    """Define an option that takes a path."""
    return option(name, description, required=required, metavar="PATH")


def table_input(name: str, required: bool = True) -> Option:
    """Define the path option for one of the ``INPUTS``."""
    return location(f"--{name}", f"a table with the schema of {INPUTS[name]}", required)


def pair(text: str) -> tuple[str, str]:
    """Parse ``NAME=VALUE``."""
    name, value = text.split("=", 1)
    return name, value


def yes_or_no(text: str) -> bool:
    """Parse a yes/no value, treating anything that starts with y or Y as true."""
    return text.strip().lower().startswith("y")


def true_or_false(text: str) -> bool:
    """Parse ``true`` or ``false`` case-insensitively, rejecting any other value."""
    if text.lower() not in ("true", "false"):
        raise ValueError("expected true or false")
    return text.lower() == "true"


def utc_time(text: str) -> datetime:
    """Parse an ISO timestamp into a naive UTC datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


OUTPUT = location("--output", "where to write the result")
ERRORS = location("--errors", "where to write one line per failure")
OVERWRITE = flag("--overwrite", "supersede a finished output")
SEED = location(
    "--seed", "Parquet data that the target holds until first written", required=False
)
TARGET = (location("--target", "the stored table to change"), SEED)
STAMP = (
    option("--user", "the user to stamp rows with (default: the session's)"),
    option("--time", "the time to stamp rows with (default: now)", type=utc_time),
)


def read_input(spark: SparkSession, args: Namespace, name: str) -> DataFrame:
    """Read the table given for one of the ``INPUTS`` and validate its schema."""
    return read_table(spark, getattr(args, name), schemas.TABLES[INPUTS[name]])


def get_target_table(spark: SparkSession, args: Namespace) -> Table:
    """Return the table specified by the ``TARGET`` options."""
    return Table(
        spark, args.target, read_table(spark, args.seed) if args.seed else None
    )


def get_audit_stamp(args: Namespace) -> Stamp:
    """Return the audit values specified by the ``STAMP`` options."""
    return Stamp(args.user, args.time)
