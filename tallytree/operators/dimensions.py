"""Folder dimensions, built from the ancestry paths in billing and manually maintained names.

*wide*   one row per project and path, with an ID and a name column for each level
*long*   one row per wide row and level, with that level's folder and its parent
*pivot*  one row per project and organization name, with a name column for each level

A project that moved has one wide row per path, so joining on project alone duplicates its cost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallytree.functions.money import (
    sum_partial_totals,
    cast_totals_to_double,
    exact_sum,
)
from tallytree.functions.paths import has_folders, path_ids
from tallytree.operators.joins import null_safe_join

NUM_FOLDER_LEVELS = 4


def id_column(level: int) -> str:
    """Return the wide dimension's ID column for a level. Level 0 is the organization."""
    return f"folder_level_{level}_id" if level else "organization_id"


def name_column(level: int) -> str:
    """Return the wide dimension's name column for a level."""
    return f"folder_level_{level}_name" if level else "organization_name"


def get_folder_levels(wide_dim: DataFrame) -> range:
    """Return the folder levels present in a wide dimension's schema."""
    level = 1
    while id_column(level) in wide_dim.columns:
        level += 1
    return range(1, level)


def aggregate_path_costs(billing: DataFrame) -> DataFrame:
    """Sum gross ``cost`` by ``projectid`` and ``ancestry_numbers``.

    The result is far smaller than billing, so paths are parsed and named on it instead of per row.
    """
    return billing.groupBy(
        F.col("project.id").alias("projectid"), "project.ancestry_numbers"
    ).agg(exact_sum("cost").alias("cost"))


def with_level_ids(df: DataFrame, levels: int = NUM_FOLDER_LEVELS) -> DataFrame:
    """Split ``ancestry_numbers`` into one ID column per level. Missing levels are null."""
    ids = path_ids("ancestry_numbers")
    return df.withColumns(
        {id_column(level): F.get(ids, level) for level in range(levels + 1)}
    )


def build_wide_ids(
    paths: DataFrame, levels: int = NUM_FOLDER_LEVELS, min_folders: int | None = None
) -> DataFrame:
    """Build the wide dimension without names. By default, only full-depth paths are included."""
    required_folders = levels if min_folders is None else min_folders
    level_ids = with_level_ids(
        paths.where(has_folders("ancestry_numbers", required_folders)), levels
    )
    return level_ids.select("projectid", *map(id_column, range(levels + 1))).distinct()


def get_latest_names(updates: DataFrame) -> DataFrame:
    """Return the latest non-null ``name`` for each ``level`` and ``id``."""
    non_null_updates = updates.where(F.col("name").isNotNull())
    return non_null_updates.groupBy(
        F.col("level").cast("int").alias("level"), "id"
    ).agg(F.max_by("name", "seq").alias("name"))


def apply_name_updates(wide_dim: DataFrame, updates: DataFrame) -> DataFrame:
    """Update or add the name columns of distinct wide rows. Names with no update are unchanged.

    All level IDs are looked up in a single join, regardless of the number of levels and updates.
    """
    levels = [0, *get_folder_levels(wide_dim)]
    exploded = wide_dim.select(
        "*", F.posexplode(F.array(*map(id_column, levels))).alias("level", "id")
    )
    joined = null_safe_join(
        exploded, get_latest_names(updates), ["level", "id"], "left"
    )
    with_new_names = joined.groupBy(*wide_dim.columns).agg(
        F.array(
            *[F.max(F.when(F.col("level") == n, F.col("name"))) for n in levels]
        ).alias("_new")
    )
    name_cols = {}
    for level in levels:
        column = name_column(level)
        new_name = F.col("_new")[level]
        name_cols[column] = (
            F.coalesce(new_name, column) if column in wide_dim.columns else new_name
        )
    return with_new_names.withColumns(name_cols).drop("_new")


def build_wide_dimension(
    paths: DataFrame,
    updates: DataFrame,
    levels: int = NUM_FOLDER_LEVELS,
    min_folders: int | None = None,
) -> DataFrame:
    """Build the wide dimension from the given project paths and apply all name updates."""
    return apply_name_updates(build_wide_ids(paths, levels, min_folders), updates)


def unpivot_dimension(wide_dim: DataFrame) -> DataFrame:
    """Unpivot a wide dimension, with or without names. Missing folders get a null-level row."""

    def name_or_null(level: int) -> Column:
        column = name_column(level)
        return (
            F.col(column) if column in wide_dim.columns else F.lit(None).cast("string")
        )

    level_structs = [
        F.struct(
            F.col(id_column(level)).alias("folder_id"),
            name_or_null(level).alias("folder_name"),
            F.when(F.col(id_column(level)).isNotNull(), str(level)).alias("level"),
            F.col(id_column(level - 1)).alias("parent_folder_id"),
            name_or_null(level - 1).alias("parent_folder_name"),
        )
        for level in get_folder_levels(wide_dim)
    ]
    return wide_dim.select(
        "projectid",
        "organization_id",
        name_or_null(0).alias("organization_name"),
        F.inline(F.array(*level_structs)),
    )


def build_level_name_columns(levels: int = NUM_FOLDER_LEVELS) -> dict[str, Column]:
    """Build a folder name column per level for long rows, null except at the row's own level."""
    return {
        f"folder_level_{level}": F.when(
            F.col("level") == str(level), F.col("folder_name")
        )
        for level in range(1, levels + 1)
    }


def pivot_dimension(long_dim: DataFrame, levels: int = NUM_FOLDER_LEVELS) -> DataFrame:
    """Pivot a long dimension. Conflicting names at a level resolve to the maximum."""
    name_cols = [
        F.max(name).alias(column)
        for column, name in build_level_name_columns(levels).items()
    ]
    return long_dim.groupBy("projectid", "organization_name").agg(*name_cols)


def drop_id_columns(wide_dim: DataFrame) -> DataFrame:
    """Drop the level ID columns from a wide dimension for reporting."""
    return wide_dim.select(
        "projectid", *map(name_column, [0, *get_folder_levels(wide_dim)])
    )


def count_projects_per_folder(long_dim: DataFrame) -> DataFrame:
    """Return the exact distinct project count for each folder and parent."""
    return long_dim.groupBy(
        "level", "parent_folder_id", "folder_id", "parent_folder_name", "folder_name"
    ).agg(F.count_distinct("projectid").alias("project_count"))


def find_unnamed_ids(
    paths: DataFrame,
    updates: DataFrame,
    nodes: DataFrame,
    levels: int = NUM_FOLDER_LEVELS,
) -> DataFrame:
    """Return the IDs in billing paths that have no name in reports, with the cost of each.

    ``suggested_name`` is the ID's display name in the current hierarchy. Together with ``level``
    and ``id``, it forms the missing name update.
    """
    ids = F.slice(path_ids("ancestry_numbers"), 1, levels + 1)
    cost_by_id = (
        paths.select("*", F.posexplode(ids).alias("level", "id"))
        .groupBy("level", "id")
        .agg(
            F.count_distinct("projectid").alias("project_count"),
            *sum_partial_totals("cost"),
        )
    )
    suggested_names = nodes.select("node_id", "display_name").toDF(
        "id", "suggested_name"
    )
    return cast_totals_to_double(
        cost_by_id.join(get_latest_names(updates), ["level", "id"], "left")
        .where(F.col("name").isNull())
        .join(suggested_names, "id", "left")
        .select("level", "id", "suggested_name", "project_count", "cost")
    )
