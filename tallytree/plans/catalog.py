"""Registry of named queries that the CLI can list and run."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallytree.plans import (
    billing,
    dashboard,
    finance,
    folders,
    hierarchy,
    labels,
    members,
    streams,
    tree,
)

QUERY_MODULES = (
    dashboard,
    billing,
    folders,
    finance,
    tree,
    hierarchy,
    labels,
    members,
    streams,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }
