"""Helpers for working with columns of any type."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column or column name to a ``Column``, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def all_null_safe_equal(pairs: Mapping[str, str]) -> Column:
    """Return whether every pair of named columns is equal under null-safe comparison."""
    return F.expr(
        " AND ".join(f"`{left}` <=> `{right}`" for left, right in pairs.items())
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it repeatedly."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Like ``withColumns``, but avoid re-evaluating expensive expressions in downstream filters.

    Predicate pushdown inlines projected expressions into the filter, which would repeat a parse
    for every reference. Filters on a generator's output cannot be pushed down, so a single-row
    generator serves as an optimization barrier.
    """
    computed = df.withColumns(columns)
    other_columns = [name for name in computed.columns if name not in columns]
    return computed.select(
        *other_columns, F.inline(F.array(F.struct(*columns)))
    ).select(computed.columns)
