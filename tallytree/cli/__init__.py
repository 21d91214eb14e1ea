"""Command-line interface: one command per job, plus ``query`` for the named queries."""

from __future__ import annotations

import argparse
import logging
import shlex
import sys
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tallytree.cli import billing, hierarchy, labels, members, queries, streams
from tallytree.cli.options import Commands
from tallytree.errors import TallytreeError
from tallytree.session import build_session

logger = logging.getLogger("tallytree")

GROUPS = [
    module.commands
    for module in (queries, billing, hierarchy, labels, members, streams)
]


class _Parser(argparse.ArgumentParser):
    """Argument parser that supports shell-style quoting and comments in argument files."""

    def convert_arg_line_to_args(self, arg_line: str) -> list[str]:
        return shlex.split(arg_line, comments=True)


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    groups: Sequence[Commands] = GROUPS,
) -> int:
    """Run one command. Return 0 on success, or 2 after reporting invalid arguments or inputs."""
    args = _build_parser(groups).parse_args(argv)
    with _logging_to(args.log_file):
        try:
            args.run(spark or build_session(), args)
        except TallytreeError as error:
            if args.log_file:
                logger.error("%s", error)
            print(f"tallytree: {error}", file=sys.stderr)
            return 2
    return 0


def _build_parser(groups: Sequence[Commands]) -> argparse.ArgumentParser:
    parser = _Parser(
        prog="tallytree",
        description="Cloud cost attribution, resource hierarchies and label upkeep on Spark.",
        epilog="An argument @FILE stands for the arguments kept in that file.",
        fromfile_prefix_chars="@",
    )
    parser.add_argument(
        "--log-file", metavar="PATH", help="log here instead of to standard error"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for group in groups:
        group.add_to(subparsers)
    return parser


@contextmanager
def _logging_to(path: str | None) -> Iterator[None]:
    """Attach a log handler for the duration of one command. Spark's own logging is unaffected."""
    handler = (
        logging.FileHandler(path, encoding="utf-8") if path else logging.StreamHandler()
    )
    handler.setFormatter(logging.Formatter("%(asctime)s %(levelname)s %(message)s"))
    logger.addHandler(handler)
    logger.setLevel(logging.INFO)
    try:
        yield
    finally:
        logger.removeHandler(handler)
        handler.close()
