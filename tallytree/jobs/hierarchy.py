"""Maintenance jobs for the stored hierarchy table.

``project_ids`` holds distinct project ids, as returned by ``operators.hierarchy.parse_project_ids``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallytree import schemas
from tallytree.functions.audit import DEFAULT_STAMP, Stamp
from tallytree.functions.text import strip
from tallytree.operators import hierarchy, keyed, replies, tree
from tallytree.sources.files import write_lines
from tallytree.sources.scratch import materialize
from tallytree.sources.tables import Table


def refresh(
    project_ids: DataFrame,
    nodes: DataFrame,
    target: Table | None,
    errors: str,
    stamp: Stamp = DEFAULT_STAMP,
) -> DataFrame:
    """Look up the given projects, upsert those that resolve and log failures under ``errors``.

    A project that fails keeps its existing rows. Only the new rows are written, and they supersede
    the old ones atomically, so an interrupted run never leaves a project without rows. If
    ``target`` is None, the projects are resolved but not stored. Returns the lookups.
    """
    if target is not None:
        read_hierarchy_table(target)
    lookups = materialize(hierarchy.look_up_ancestry(project_ids, nodes))
    write_lines(hierarchy.format_error_lines(lookups), errors)
    if target is not None:
        _upsert(target, lookups, stamp)
    return lookups


def refresh_from_replies(
    reply_log: DataFrame,
    nodes: DataFrame,
    target: Table,
    errors: str,
    stamp: Stamp = DEFAULT_STAMP,
) -> DataFrame:
    """Upsert each project's ancestry from its latest reply, and log the projects that fail.

    Only the latest replies are parsed, with no fallback to older ones. Returns the lookups.
    """
    read_hierarchy_table(target)
    lookups = materialize(replies.resolve(replies.latest(reply_log), nodes))
    write_lines(hierarchy.format_error_lines(lookups), errors)
    _upsert(target, lookups, stamp)
    return lookups


def report_failures(
    project_ids: DataFrame, nodes: DataFrame, hierarchy_df: DataFrame, errors: str
) -> DataFrame:
    """Log the given projects that would fail a refresh, and return the failure details."""
    lookups = hierarchy.look_up_ancestry(project_ids, nodes)
    failed = materialize(lookups.where(F.col("error").isNotNull()).drop("ancestors"))
    write_lines(hierarchy.format_error_lines(failed), errors)
    return hierarchy.get_failed_lookups(failed, hierarchy_df)


def export_lookups(project_ids: DataFrame, nodes: DataFrame, output: str) -> DataFrame:
    """Write the given projects' ancestry as newline-delimited JSON, and return the documents."""
    lookups = hierarchy.look_up_ancestry(project_ids, nodes)
    output_dir = write_lines(hierarchy.to_documents(lookups).select("document"), output)
    documents = nodes.sparkSession.read.text(output_dir).toDF("document")
    return documents.select(
        F.get_json_object("document", "$.project").alias("projectid"), "document"
    )


def load_lookups(
    lines: DataFrame,
    target: Table,
    skipped_path: str,
    stamp: Stamp = DEFAULT_STAMP,
    load_id: str | None = None,
) -> None:
    """Append exported lookups, and quarantine non-blank lines without one under ``skipped_path``.

    Rerunning a load appends its rows again, unless it is given the same ``load_id``.
    """
    read_hierarchy_table(target)
    is_invalid = F.col("projectid").isNull()
    # Parse once for both writes, keeping the raw text only for invalid lines.
    quarantine_cols = {
        "line": F.when(is_invalid, F.col("line")),
        "at": F.monotonically_increasing_id(),
    }
    parsed = materialize(hierarchy.from_documents(lines).withColumns(quarantine_cols))
    write_lines(
        parsed.where(strip("line") != "").orderBy("at").select("line"), skipped_path
    )
    target.append(
        parsed.where(~is_invalid).drop(*quarantine_cols).withColumns(stamp.columns()),
        load_id,
    )


def delete_projects(project_ids: DataFrame, target: Table, report: Table) -> None:
    """Delete the given projects, after recording which ones existed and their row counts."""
    hierarchy_df = read_hierarchy_table(target)
    report.replace(keyed.count_stored_rows(hierarchy_df, project_ids))
    target.replace(keyed.delete(hierarchy_df, project_ids))


def compact(target: Table) -> None:
    """Deduplicate the table, keeping the latest row for each project."""
    target.replace(hierarchy.get_latest_rows(read_hierarchy_table(target)))


def build_path_dimension(
    nodes: DataFrame, output: Table, stamp: Stamp = DEFAULT_STAMP
) -> None:
    """Write the id path and the name path of every project that resolves."""
    output.replace(
        tree.path_dimension(tree.get_project_chains(nodes)).withColumns(stamp.columns())
    )


def repair_tree(nodes: DataFrame, reply_log: DataFrame, output: Table) -> DataFrame:
    """Repair the tree from the reply log and write it; return it with the action taken per node."""
    repaired = materialize(
        tree.repair(nodes, replies.get_last_known_parents(reply_log))
    )
    output.replace(repaired.drop("action", "sound"))
    return repaired


def read_hierarchy_table(target: Table) -> DataFrame:
    """Read the table, validating that it exists and has the nested hierarchy schema."""
    return schemas.validate_schema(target.read(), schemas.HIERARCHY, target.path)


def _upsert(target: Table, lookups: DataFrame, stamp: Stamp) -> None:
    target.upsert(
        hierarchy.to_hierarchy_rows(lookups).withColumns(stamp.columns()), ["projectid"]
    )
