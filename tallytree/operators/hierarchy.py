"""The hierarchy table: an organization name and a list of numbered folders for each project.

A *lookup* is a row with a ``projectid``, its ``ancestors`` chain and an ``error`` that is null on
success. Lookups come from the resource tree or from stored ancestry replies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallytree.functions.columns import with_columns_once
from tallytree.functions.documents import parse_json, variant_to_bigint
from tallytree.functions.text import escape_newlines, or_empty, strip
from tallytree.operators import keyed, tree
from tallytree.operators.tree import FOLDER, MISSING_ANCESTOR, ORGANIZATION, PROJECT

UNKNOWN_PROJECT = "unknown_project"

# Log line format for a failed project lookup.
ERROR_LINE_FORMAT = "ProjectId:%s|Error Message:%s"

# Schema of a saved lookup. The level is read as a variant because it may be a number or a string.
DOCUMENT_SCHEMA = (
    "struct<project string, organization string,"
    " folder_hierarchy array<struct<folder_name string, folder_level variant>>>"
)


def folder_name_at(level: int) -> Column:
    """Return a hierarchy row's folder name at ``level``, or the maximum if there are several."""
    folders = F.filter(
        "folder_structure", lambda folder: folder["folder_level"] == level
    )
    return F.array_max(folders["folder_name"])


def parse_project_ids(lines: DataFrame) -> DataFrame:
    """Parse distinct project ids from text lines, trimming whitespace and skipping blank lines."""
    project_ids = lines.select(strip("line").alias("projectid"))
    return project_ids.where(F.col("projectid") != "").distinct()


def look_up_ancestry(project_ids: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return one lookup per project id. ``missing_id`` is the ancestor that could not be read."""
    projects = nodes.where(F.col("node_type") == PROJECT).withColumn(
        "projectid", F.col("node_id")
    )
    start_nodes = project_ids.join(projects, "projectid", "left").withColumn(
        "node_id", F.col("projectid")
    )
    error = F.when(F.col("node_type").isNull(), UNKNOWN_PROJECT).otherwise(
        F.col("error")
    )
    return tree.resolve_ancestors(nodes, start_nodes).select(
        F.col("node_id").alias("projectid"),
        "ancestors",
        error.alias("error"),
        F.when(F.col("error") == MISSING_ANCESTOR, F.col("stop_id")).alias(
            "missing_id"
        ),
    )


def to_hierarchy_rows(lookups: DataFrame, *extra_cols: Column) -> DataFrame:
    """Convert successful lookups to hierarchy rows, numbering folders top-down from 1."""
    return lookups.where(F.col("error").isNull()).select(
        "projectid",
        or_empty(tree.topmost_of_type("ancestors", ORGANIZATION)["name"]).alias(
            "organization_name"
        ),
        _to_folder_structure(_folder_names()).alias("folder_structure"),
        *extra_cols,
    )


def to_documents(lookups: DataFrame) -> DataFrame:
    """Serialize successful lookups to the JSON format that ``from_documents`` reads."""
    organization = tree.topmost_of_type("ancestors", ORGANIZATION)
    document = F.struct(
        F.col("projectid").alias("project"),
        F.when(organization.isNotNull(), or_empty(organization["name"])).alias(
            "organization"
        ),
        _to_folder_structure(F.transform(_folder_names(), or_empty)).alias(
            "folder_hierarchy"
        ),
    )
    return lookups.where(F.col("error").isNull()).select(
        "projectid", F.to_json(document, {"ignoreNullFields": "true"}).alias("document")
    )


def from_documents(lines: DataFrame) -> DataFrame:
    """Parse each JSON ``line`` into a hierarchy row; ``projectid`` is null for invalid lines."""
    parsed = with_columns_once(lines, {"saved": parse_json("line", DOCUMENT_SCHEMA)})
    folders = F.transform(
        "saved.folder_hierarchy",
        lambda folder: F.struct(
            folder["folder_name"].alias("folder_name"),
            variant_to_bigint(folder["folder_level"]).alias("folder_level"),
        ),
    )
    return parsed.select(
        "line",
        F.col("saved.project").alias("projectid"),
        or_empty("saved.organization").alias("organization_name"),
        F.coalesce(folders, F.array()).alias("folder_structure"),
    )


def format_error_lines(lookups: DataFrame) -> DataFrame:
    """Format one log ``line`` per failed lookup."""
    line = F.format_string(ERROR_LINE_FORMAT, escape_newlines("projectid"), "error")
    return lookups.where(F.col("error").isNotNull()).select(line.alias("line"))


def outcomes(lookups: DataFrame) -> DataFrame:
    """Count lookups by outcome: either resolved or the failure reason."""
    return lookups.groupBy(
        F.coalesce("error", F.lit("resolved")).alias("outcome")
    ).count()


def get_failed_lookups(lookups: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Return failed tree lookups with the number of stale rows each one leaves in the table."""
    failed = lookups.where(F.col("error").isNotNull())
    counts = keyed.count_stored_rows(hierarchy, failed.select("projectid"))
    return failed.join(counts, "projectid", "left").select(
        "projectid",
        F.col("error").alias("reason"),
        "missing_id",
        F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"),
    )


def flatten(hierarchy: DataFrame, keep_folderless: bool = True) -> DataFrame:
    """Explode to one row per folder, optionally keeping rows without folders as null-filled rows."""
    explode_fn = F.explode_outer if keep_folderless else F.explode
    columns = []
    for column in hierarchy.columns:
        is_folder_col = column == "folder_structure"
        columns += (
            ["_folder.folder_level", "_folder.folder_name"]
            if is_folder_col
            else [column]
        )
    return hierarchy.withColumn("_folder", explode_fn("folder_structure")).select(
        *columns
    )


def get_latest_rows(hierarchy: DataFrame) -> DataFrame:
    """Return the full latest row per project. Ties are broken by value, never by row order."""
    order_cols = [
        "create_timestamp",
        "organization_name",
        "create_user",
        "folder_structure",
    ]
    other_cols = [
        column
        for column in hierarchy.columns
        if column not in ["projectid", *order_cols]
    ]
    latest = hierarchy.groupBy("projectid").agg(
        F.max(F.struct(*order_cols, *other_cols)).alias("row")
    )
    return latest.select("projectid", "row.*").select(*hierarchy.columns)


def get_latest_placements(hierarchy: DataFrame) -> DataFrame:
    """Return the latest ``organization_name`` and ``top_folder`` for each project."""
    placement = F.struct(
        "create_timestamp", "organization_name", folder_name_at(1).alias("top_folder")
    )
    latest = hierarchy.groupBy("projectid").agg(F.max(placement).alias("place"))
    return latest.select("projectid", "place.organization_name", "place.top_folder")


def detect_drift(hierarchy: DataFrame, nodes: DataFrame) -> DataFrame:
    """Classify each stored or existing project as current, stale, missing, unresolved or deleted."""
    projects = tree.resolve_ancestors(nodes, nodes.where(F.col("node_type") == PROJECT))
    organization = or_empty(tree.topmost_of_type("ancestors", ORGANIZATION)["name"])
    current_placements = projects.select(
        F.col("node_id").alias("projectid"),
        "error",
        _placement_key(organization, _to_folder_structure(_folder_names())).alias(
            "today"
        ),
    )
    # All of a project's rows match the tree if and only if its min and max placements both do.
    stored_placements = (
        hierarchy.withColumn(
            "place",
            _placement_key(F.col("organization_name"), F.col("folder_structure")),
        )
        .groupBy("projectid")
        .agg(
            F.count("*").alias("stored_rows"),
            F.min("place").alias("least"),
            F.max("place").alias("greatest"),
        )
    )
    status = (
        F.when(F.col("today").isNull(), "deleted")
        .when(F.col("error").isNotNull(), "unresolved")
        .when(F.col("stored_rows").isNull(), "missing")
        .when(
            (F.col("least") == F.col("today")) & (F.col("greatest") == F.col("today")),
            "current",
        )
        .otherwise("stale")
    )
    return (
        current_placements.join(stored_placements, "projectid", "full")
        .select("projectid", status.alias("status"), "stored_rows")
        .fillna({"stored_rows": 0})
    )


def _folder_names() -> Column:
    """Return the folder names in a lookup's ancestor chain, ordered top-down."""
    return F.reverse(tree.filter_by_type("ancestors", FOLDER)["name"])


def _to_folder_structure(names: Column) -> Column:
    """Convert an array of folder names to a ``folder_structure``."""
    return F.transform(
        names,
        lambda name, index: F.struct(
            name.alias("folder_name"), (index + 1).cast("bigint").alias("folder_level")
        ),
    )


def _placement_key(organization: Column, folders: Column) -> Column:
    """Build a canonical key for comparing placements by organization and set of folders."""
    non_null_folders = F.filter(
        F.coalesce(folders, F.array()),
        lambda folder: folder["folder_name"].isNotNull()
        | folder["folder_level"].isNotNull(),
    )
    return F.struct(
        organization.alias("organization"),
        F.sort_array(F.array_distinct(non_null_folders)).alias("folders"),
    )
