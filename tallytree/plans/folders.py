"""Queries for the folder dimensions and the cost reports built on them.

Unless noted otherwise, the dimensions only include paths with at least four folders, and a
moved project has rows for each of its ancestry paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallytree.jobs import reporting
from tallytree.operators import attribution, dimensions, totals
from tallytree.plans.trial import REFRESH_AUDIT_STAMP, create_temp_table
from tallytree.sources.inputs import load
from tallytree.sources.scratch import materialize, new_scratch_path


def build_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the long, wide, pivoted and names-only dimensions, and return the long dimension.

    The long dimension has four rows per wide row, each with one level's folder and its parent.

    The ``build-dimensions`` command writes all four to a given location.
    """
    output_tables = reporting.FolderDimensionTables(spark, new_scratch_path(spark))
    reporting.build_dimensions(
        load(spark, data_dir, "billing"), _names(spark, data_dir), output_tables
    )
    return output_tables.long.read()


def build_wide_dim(
    spark: SparkSession, data_dir: str, min_folders: int = 4
) -> DataFrame:
    """Return one row per project and path, with IDs and names of the organization and four folders.

    IDs come from billing ancestry paths. Each name is the latest manual name update for that ID and
    level, or null if there is none.
    """
    paths_df = _load_path_costs(spark, data_dir)
    names_df = _names(spark, data_dir)
    return dimensions.build_wide_dimension(paths_df, names_df, min_folders=min_folders)


def update_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide dimension for paths of any depth without names, then apply the name updates."""
    table = create_temp_table(spark)
    table.create(
        dimensions.build_wide_ids(_load_path_costs(spark, data_dir), min_folders=0)
    )
    table.replace(dimensions.apply_name_updates(table.read(), _names(spark, data_dir)))
    return table.read()


def unnamed_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unnamed organizations and folders in billing paths of any depth.

    Each row includes the cost reported without a name and the node's name in the current hierarchy,
    so maintainers can prioritize the missing names.
    """
    nodes_df = load(spark, data_dir, "org_nodes")
    return dimensions.find_unnamed_ids(
        _load_path_costs(spark, data_dir), _names(spark, data_dir), nodes_df
    )


def unpivot_wide_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the long dimension for paths of any depth, with nulls for missing levels."""
    return dimensions.unpivot_dimension(build_wide_dim(spark, data_dir, min_folders=0))


def pivot_long_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the long dimension to one row of level names per project and organization name.

    Each level takes the maximum name, so a moved project can mix names from different paths.
    """
    return dimensions.pivot_dimension(_build_long_dim(spark, data_dir))


def create_table_as(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pivoted dimension for paths of any depth to a new table and read it back."""
    table = create_temp_table(spark)
    table.create(dimensions.pivot_dimension(unpivot_wide_dim(spark, data_dir)))
    return table.read()


def project_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names-only wide dimension with user and timestamp audit columns."""
    names_only_df = dimensions.drop_id_columns(build_wide_dim(spark, data_dir))
    return names_only_df.withColumns(REFRESH_AUDIT_STAMP.columns())


def level_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the long dimension with each folder name in the column for its level."""
    long_df = _build_long_dim(spark, data_dir).select(
        "projectid", "level", "folder_name"
    )
    return long_df.withColumns(dimensions.build_level_name_columns())


def projects_per_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact project count for each folder under each parent."""
    return dimensions.count_projects_per_folder(_build_long_dim(spark, data_dir))


def distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pairs of parent folder name and folder name."""
    return (
        _build_long_dim(spark, data_dir)
        .select("parent_folder_name", "folder_name")
        .distinct()
    )


def cost_by_wide_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join cost rows to the level names of every ancestry path their project has had.

    The project is the only join key, so rows fan out for moved projects and are dropped for projects
    with no path deep enough. Use ``cost_by_level_joins`` to count each row once.
    """
    return attribution.join_wide_dimension(
        _load_cost_rows(spark, data_dir), build_wide_dim(spark, data_dir)
    )


def cost_by_long_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cost row once per folder level, with the folder and parent folder names.

    Intended for drill-down: filter to one level before summing.
    """
    return attribution.join_long_dimension(
        _load_cost_rows(spark, data_dir), _build_long_dim(spark, data_dir)
    )


def filter_by_value(
    spark: SparkSession,
    data_dir: str,
    column: str = "level",
    values: tuple[str, ...] = ("1", "2"),
) -> DataFrame:
    """Return gross cost per folder for the long dimension rows where ``column`` is in ``values``."""
    paths_df, long_df = _build_paths_and_long_dim(spark, data_dir)
    return totals.sum_cost_by_folder(
        paths_df, long_df.where(F.col(column).isin(*values)), "folder_id"
    )


def cost_by_level_joins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a report of cost rows with the names of the four folders they were billed under.

    Every row with a project and at least four folders appears once, even if the project moved.

    The ``build-level-report`` command writes the report to a given location.
    """
    output_table = create_temp_table(spark)
    reporting.build_level_report(
        load(spark, data_dir, "billing"), _names(spark, data_dir), output_table
    )
    return output_table.read()


def cost_by_level_joins_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cost row that has a path, with any matching level names from the dimension.

    A shallow path gets a level's name only if its project also had a deep path through that folder.
    """
    paths_df, long_df = _build_paths_and_long_dim(spark, data_dir)
    return attribution.join_matching_levels(
        _load_cost_rows(spark, data_dir), paths_df, long_df
    )


def cost_by_any_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each cost row to every folder of its project that appears in the row's ancestry path.

    Level is not part of the join key, so a moved folder matches once for each position it has had.
    """
    paths_df, long_df = _build_paths_and_long_dim(spark, data_dir)
    return attribution.join_any_level(
        _load_cost_rows(spark, data_dir), paths_df, long_df
    )


def sparse_level_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return a report with each folder name in its level's column, sorted by project.

    A cost row appears once per named folder of its project, with exactly one level column set.

    The ``export-sorted-report`` command writes the report to a given location.
    """
    billing_df = load(spark, data_dir, "billing")
    wide_df = materialize(build_wide_dim(spark, data_dir))
    return reporting.export_sorted_report(billing_df, wide_df, create_temp_table(spark))


def order_by_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same sorted report as ``sparse_level_columns`` without exporting it."""
    wide_df = build_wide_dim(spark, data_dir)
    return attribution.join_sparse_levels_sorted(
        _load_cost_rows(spark, data_dir), wide_df
    )


def cost_by_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross cost and project count per folder name.

    A project's full cost is counted for each of its long dimension rows. Folders with the same name
    are aggregated together.
    """
    return totals.sum_cost_by_folder(*_build_paths_and_long_dim(spark, data_dir))


def reconcile_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each folder's cost against the sum of its child folders' costs.

    ``difference`` is exactly 0 for folders in the first three levels. At the fourth level it equals
    the cost of the folder and its descendants, because the dimension omits deeper levels.
    """
    paths_df = materialize(_load_path_costs(spark, data_dir))
    return totals.reconcile_folder_costs(
        paths_df, dimensions.unpivot_dimension(dimensions.build_wide_ids(paths_df))
    )


def _load_cost_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution.select_cost_columns(load(spark, data_dir, "billing"))


def _load_path_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.aggregate_path_costs(load(spark, data_dir, "billing"))


def _names(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "name_updates")


def _build_long_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.unpivot_dimension(build_wide_dim(spark, data_dir))


def _build_paths_and_long_dim(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the project paths and the long dimension derived from them, scanning billing once."""
    paths_df = materialize(_load_path_costs(spark, data_dir))
    wide_df = dimensions.build_wide_dimension(paths_df, _names(spark, data_dir))
    return paths_df, dimensions.unpivot_dimension(wide_df)
