"""Deletes and running totals by key."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallytree.operators.joins import null_safe_join, lookup
from tallytree.sources.scratch import materialize


def count_stored_rows(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the ``keys`` present in the table, each with its row count in ``stored_rows``."""
    counts = stored.groupBy(*keys.columns).agg(F.count("*").alias("stored_rows"))
    return counts.join(keys, keys.columns, "left_semi")


def delete(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the stored rows that do not match ``keys``, preserving duplicates."""
    return lookup(stored, keys, keys.columns, "left_anti").select(*stored.columns)


def accumulate_totals(
    stored: DataFrame,
    increments: DataFrame,
    key_cols: Sequence[str],
    date_col: str,
    aggregators: Mapping[str, Callable[[str], Column]] | None = None,
) -> DataFrame:
    """Return updated totals for the keys in ``increments``; other stored rows are omitted.

    ``date_col`` is one of ``key_cols`` and is used to prune older stored rows from the scan. Each
    non-key column is summed, unless ``aggregators`` specifies another aggregate function for it.
    """
    increments = materialize(increments)
    recent_rows = stored.where(
        F.col(date_col) >= increments.select(F.min(date_col)).scalar()
    )
    matched_rows = null_safe_join(
        recent_rows, increments.select(*key_cols), key_cols, "left_semi"
    )
    agg_exprs = [
        (aggregators or {})
        .get(field.name, F.sum)(field.name)
        .cast(field.dataType)
        .alias(field.name)
        for field in increments.schema
        if field.name not in key_cols
    ]
    return increments.unionByName(matched_rows).groupBy(*key_cols).agg(*agg_exprs)
