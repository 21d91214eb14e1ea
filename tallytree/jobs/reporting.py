"""Jobs that build the tables used by dashboards and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallytree import schemas
from tallytree.errors import TableExistsError
from tallytree.functions.audit import DEFAULT_STAMP, Stamp
from tallytree.jobs import hierarchy
from tallytree.operators import attribution, dashboard, dimensions, masking
from tallytree.operators.dashboard import LEVEL_NAMES
from tallytree.operators.dimensions import NUM_FOLDER_LEVELS
from tallytree.sources.inputs import repartition_if_skewed
from tallytree.sources.tables import Table


class FolderDimensionTables:
    """The wide, long, pivot and names tables of the folder dimension, under one base path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.wide = Table(spark, f"{path}/wide")
        self.long = Table(spark, f"{path}/long")
        self.pivot = Table(spark, f"{path}/pivot")
        self.names = Table(spark, f"{path}/names")

    def source_tag(self) -> str:
        """Return the tag that marks a table as derived from the current version of the wide table."""
        return f"of-wide-{self.wide.version()}"

    def finished(self) -> bool:
        """Check whether all derived tables were built from the current version of the wide table."""
        tag = self.source_tag()
        return all(table.has(tag) for table in (self.long, self.pivot, self.names))


def build_dimensions(
    billing: DataFrame,
    name_updates: DataFrame,
    output: FolderDimensionTables,
    overwrite: bool = False,
    levels: int = NUM_FOLDER_LEVELS,
    stamp: Stamp = DEFAULT_STAMP,
) -> None:
    """Write the wide dimension and derive the other tables from the stored copy.

    After an interruption, a rerun writes only the missing tables and does not rescan billing.
    """
    if output.finished() and not overwrite:
        raise TableExistsError(f"{output.path} is already written; ask to overwrite it")
    if overwrite or not output.wide.exists():
        path_costs = dimensions.aggregate_path_costs(billing)
        output.wide.replace(
            dimensions.build_wide_dimension(path_costs, name_updates, levels)
        )
    wide_df = output.wide.read()
    tag = output.source_tag()
    long_df = dimensions.unpivot_dimension(wide_df)
    output.long.replace(long_df, tag)
    output.pivot.replace(
        dimensions.pivot_dimension(long_df, len(dimensions.get_folder_levels(wide_df))),
        tag,
    )
    output.names.replace(
        dimensions.drop_id_columns(wide_df).withColumns(stamp.columns()), tag
    )


def build_dashboard(
    billing: DataFrame,
    hierarchy_df: DataFrame,
    output: Table,
    level_names: Sequence[str] = LEVEL_NAMES,
) -> None:
    """Write the dashboard line items, preserving their nested billing columns.

    The output has one column for each of ``level_names``, from the top folder down. A rerun that
    produces the same rows skips the write, so only one copy is stored.
    """
    schemas.validate_schema(billing, schemas.BILLING, "billing")
    schemas.validate_schema(hierarchy_df, schemas.HIERARCHY, "the hierarchy")
    output.replace_if_changed(
        dashboard.lines(repartition_if_skewed(billing), hierarchy_df, level_names)
    )


def run_nightly(
    billing: DataFrame,
    project_ids: DataFrame,
    nodes: DataFrame,
    target: Table,
    errors: str,
    output: Table,
    stamp: Stamp = DEFAULT_STAMP,
) -> None:
    """Refresh the hierarchy in ``target``, then publish monthly totals using the refreshed table."""
    hierarchy.refresh(project_ids, nodes, target, errors, stamp)
    output.replace(dashboard.compute_monthly_totals(billing, target.read()))


def build_level_report(
    billing: DataFrame, name_updates: DataFrame, output: Table, overwrite: bool = False
) -> None:
    """Write each cost row with the names of the folders it was billed under."""
    output.refuse_if_finished(unless=overwrite)
    output.replace(
        attribution.join_path_as_of_usage(
            attribution.select_cost_columns(billing), name_updates
        )
    )


def export_sorted_report(
    billing: DataFrame, wide_df: DataFrame, output: Table
) -> DataFrame:
    """Write the sparse level report so that its files, in name order, are sorted by project.

    Returns the sorted report, since reading the files back with Spark would not preserve the order.
    """
    report = attribution.join_sparse_levels_sorted(
        attribution.select_cost_columns(billing), wide_df
    )
    output.replace(report)
    return report


def export_masked(billing: DataFrame, output: Table, secret: str) -> None:
    """Write a copy of the billing data with tokenized ids. The secret is not stored or logged."""
    schemas.validate_schema(billing, schemas.BILLING, "billing")
    output.replace(masking.mask_billing(repartition_if_skewed(billing), secret))
