"""Enrich cost rows with the names of the folders they belong to.

Billing is by far the largest table, so each report joins it exactly once. Values that depend on a
row's ancestry path are precomputed on the distinct paths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallytree.functions.billing import project_id
from tallytree.functions.paths import has_folders, organization_id, path_ids
from tallytree.operators import dimensions
from tallytree.operators.dimensions import NUM_FOLDER_LEVELS
from tallytree.operators.joins import lookup
from tallytree.sources.scratch import materialize

_PROJECT_PATH_KEY = ["projectid", "ancestry_numbers"]
_CHARGE_COLUMNS = [
    "cost",
    "usage_start_time",
    "usage_end_time",
    "projectid",
    "project_name",
]


def select_cost_columns(billing: DataFrame) -> DataFrame:
    """Select the flattened billing columns used by the reports in this module."""
    return billing.select(
        project_id(),
        F.col("project.name").alias("project_name"),
        "cost",
        "usage_start_time",
        "usage_end_time",
        "project.ancestry_numbers",
    )


def join_wide_dimension(costs: DataFrame, wide_dim: DataFrame) -> DataFrame:
    """Join each cost row to the level names of every path its project has had."""
    names = dimensions.drop_id_columns(wide_dim)
    return _join_names(costs.select(*_CHARGE_COLUMNS), names, ["projectid"])


def join_long_dimension(costs: DataFrame, long_dim: DataFrame) -> DataFrame:
    """Join each cost row to its project's long dimension rows. Only sum within a single level."""
    names = long_dim.select(
        "projectid", "organization_name", "folder_name", "level", "parent_folder_name"
    )
    return _join_names(costs.select(*_CHARGE_COLUMNS), names, ["projectid"])


def join_sparse_levels_sorted(costs: DataFrame, wide_dim: DataFrame) -> DataFrame:
    """Return each cost row once per named folder on its project's paths, sorted by project.

    Only the column for the folder's level holds its name; the other level columns are null. Rows
    are sorted before being exploded by level, so only a fraction of the output is shuffled.
    The join is materialized so that sampling and sorting do not rescan billing.
    """
    levels = dimensions.get_folder_levels(wide_dim)
    joined = _join_names(
        costs.select("cost", "projectid"),
        dimensions.drop_id_columns(wide_dim),
        ["projectid"],
    )
    names = F.array(*map(dimensions.name_column, levels))
    return (
        _sort_by_project(materialize(joined))
        .select("*", F.posexplode(names).alias("level", "folder_name"))
        .where(F.col("folder_name").isNotNull())
        .select("cost", "projectid", "organization_name", "folder_name", _level_label())
        .withColumns(dimensions.build_level_name_columns(len(levels)))
        .drop("folder_name", "level")
    )


def join_path_as_of_usage(
    costs: DataFrame, updates: DataFrame, levels: int = NUM_FOLDER_LEVELS
) -> DataFrame:
    """Return project cost rows with a full-depth path, named from their path at usage time.

    Equivalent to an inner ``join_matching_levels`` against a dimension built from the same rows,
    but avoids building that dimension.
    """
    costs = costs.where(F.col("projectid").isNotNull())
    paths = costs.select("ancestry_numbers").distinct()
    level_ids = dimensions.with_level_ids(
        paths.where(has_folders("ancestry_numbers", levels)), levels
    )
    folder_cols = [
        F.col(dimensions.name_column(level)).alias(f"folder_level_{level}")
        for level in range(1, levels + 1)
    ]
    named_paths = dimensions.apply_name_updates(level_ids, updates)
    names = named_paths.select("ancestry_numbers", "organization_name", *folder_cols)
    return _join_names(costs, names, ["ancestry_numbers"])


def join_matching_levels(
    costs: DataFrame,
    paths: DataFrame,
    long_dim: DataFrame,
    how: str = "left",
    levels: int = NUM_FOLDER_LEVELS,
) -> DataFrame:
    """Look up each level of a row's path in the long dimension by project, level and folder.

    ``paths`` holds the distinct project paths of ``costs``. With ``how="inner"`` a row must match
    at every level; with ``"left"`` every row that has a path is kept. Rows are never duplicated.
    """
    matches = _explode_path_folders(paths, levels).join(
        long_dim.drop("parent_folder_id", "parent_folder_name").distinct(),
        ["projectid", "organization_id", "level", "folder_id"],
    )
    names = matches.groupBy(*_PROJECT_PATH_KEY).agg(
        F.max(F.when(F.col("level") == "1", F.col("organization_name"))).alias(
            "organization_name"
        ),
        *[
            F.max(name).alias(column)
            for column, name in dimensions.build_level_name_columns(levels).items()
        ],
        F.count("*").alias("_matched"),
    )
    if how == "inner":
        names = names.where(F.col("_matched") >= levels)
    costs_with_path = costs.where(F.col("ancestry_numbers").isNotNull())
    return _join_names(costs_with_path, names.drop("_matched"), _PROJECT_PATH_KEY, how)


def join_any_level(
    costs: DataFrame,
    paths: DataFrame,
    long_dim: DataFrame,
    levels: int = NUM_FOLDER_LEVELS,
) -> DataFrame:
    """Join each cost row to its project's distinct long dimension rows for folders on its path."""
    folders = _explode_path_folders(paths, levels, each_once=True).drop("level")
    matches = folders.join(
        long_dim.distinct(), ["projectid", "organization_id", "folder_id"]
    ).select(
        *_PROJECT_PATH_KEY,
        "organization_name",
        "folder_id",
        "folder_name",
        "level",
        "parent_folder_id",
        "parent_folder_name",
    )
    return _join_names(costs, matches, _PROJECT_PATH_KEY)


def _explode_path_folders(
    paths: DataFrame, levels: int, each_once: bool = False
) -> DataFrame:
    """Explode each project path into one row per folder in its first ``levels`` levels."""
    folder_ids = F.slice(path_ids("ancestry_numbers"), 2, levels)
    if each_once:
        folder_ids = F.array_distinct(folder_ids)
    return paths.select(
        *_PROJECT_PATH_KEY,
        organization_id("ancestry_numbers").alias("organization_id"),
        F.posexplode(folder_ids).alias("level", "folder_id"),
    ).withColumn("level", _level_label())


def _level_label() -> Column:
    """Convert a zero-based ``level`` to the one-based string used in the long dimension."""
    return (F.col("level") + 1).cast("string").alias("level")


def _sort_by_project(df: DataFrame) -> DataFrame:
    """Sort cost rows by project, salting the sort key so a large project can span partitions."""
    salted = df.withColumn("_spread", F.hash(F.spark_partition_id(), "cost"))
    return salted.orderBy("projectid", "_spread").drop("_spread")


def _join_names(
    costs: DataFrame, names: DataFrame, join_keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join ``names`` to the cost rows, keeping the columns of ``costs`` first."""
    lookup_cols = [column for column in names.columns if column not in join_keys]
    return lookup(costs, names, join_keys, how).select(*costs.columns, *lookup_cols)
