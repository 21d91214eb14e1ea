"""Plans for ancestry lookups and the jobs that modify the hierarchy table.

The table is always returned flattened, with one row per stored row and folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallytree.jobs import hierarchy as jobs
from tallytree.jobs import loading
from tallytree.operators import hierarchy, keyed, replies, tree, typos
from tallytree.plans.trial import (
    LOAD_AUDIT_STAMP,
    REFRESH_AUDIT_STAMP,
    create_temp_table,
)
from tallytree.sources.files import read_lines
from tallytree.sources.inputs import load
from tallytree.sources.scratch import new_scratch_path
from tallytree.sources.tables import Table


def hierarchy_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the requested projects against the org tree, upsert them and return the table.

    A resolved project's existing rows are replaced by a single row with its organization name and
    its folders numbered from the root. An unresolved project is logged and keeps its rows.

    The ``refresh-hierarchy`` command runs the same job on a text file of IDs or a single ID.
    """
    target = _create_target_table(spark, data_dir)
    jobs.refresh(
        *_load_ids_and_nodes(spark, data_dir),
        target,
        new_scratch_path(spark),
        REFRESH_AUDIT_STAMP,
    )
    return hierarchy.flatten(target.read())


def hierarchy_refresh_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each project's latest ancestry response and return the table.

    Responses contain IDs, whose names are looked up in the org tree. A project whose latest
    response is invalid, or lists an ancestor missing from the tree, is logged and keeps its rows.

    The ``refresh-from-replies`` command runs the same job against a stored table.
    """
    target = _create_target_table(spark, data_dir)
    errors_path = new_scratch_path(spark)
    jobs.refresh_from_replies(
        *_load_replies_and_nodes(spark, data_dir),
        target,
        errors_path,
        REFRESH_AUDIT_STAMP,
    )
    return hierarchy.flatten(target.read())


def upsert_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh of every project in the org tree and return the table."""
    nodes_df = load(spark, data_dir, "org_nodes")
    target = _create_target_table(spark, data_dir)
    ids_df = (
        nodes_df.where(F.col("node_type") == tree.PROJECT)
        .select("node_id")
        .toDF("projectid")
    )
    jobs.refresh(ids_df, nodes_df, target, new_scratch_path(spark), REFRESH_AUDIT_STAMP)
    return hierarchy.flatten(target.read())


def insert_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the requested projects, keeping their existing rows, and return the table."""
    target = _create_target_table(spark, data_dir)
    target.append(
        _build_lookup_rows(spark, data_dir).withColumns(REFRESH_AUDIT_STAMP.columns())
    )
    return hierarchy.flatten(target.read())


def load_hierarchy_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a file of exported lookups and return the table.

    Every line that is a JSON object with a project adds a row, even if the project is already
    stored. Other lines are rejected.

    The ``load-lookups`` command runs the same job on newline-delimited JSON files.
    """
    lines_df = load(spark, data_dir, "hierarchy_dump")
    target = _create_target_table(spark, data_dir)
    jobs.load_lookups(lines_df, target, new_scratch_path(spark), LOAD_AUDIT_STAMP)
    return hierarchy.flatten(target.read())


def delete_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested projects and return the table.

    IDs must match exactly. IDs that are not in the table are ignored.

    The ``delete-projects`` command runs the same job and saves its report of the stored projects.
    """
    target = _create_target_table(spark, data_dir)
    jobs.delete_projects(
        scan_project_ids(spark, data_dir), target, report=create_temp_table(spark)
    )
    return hierarchy.flatten(target.read())


def hierarchy_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the table to the latest row per project and return it.

    This removes the duplicates left by appends, which make the dashboard double-count cost.

    The ``compact-hierarchy`` command runs the same job against a stored table.
    """
    target = _create_target_table(spark, data_dir)
    jobs.compact(target)
    return hierarchy.flatten(target.read())


def hierarchy_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested projects that fail to resolve, with the reason and stale row count.

    ``reason`` is 'unknown_project', 'cycle' or 'missing_ancestor' (reported with the missing ID).
    """
    stored_df = load(spark, data_dir, "project_hierarchy")
    return jobs.report_failures(
        *_load_ids_and_nodes(spark, data_dir), stored_df, new_scratch_path(spark)
    )


def project_id_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a correction for each requested ID that matches no project.

    A suggestion is within an edit distance of one, ignoring case. It is null if no project is that
    close, for example when the project was deleted.
    """
    return typos.suggest_projects(*_load_ids_and_nodes(spark, data_dir))


def write_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a resolve-only refresh, without a target table, and return its error log."""
    errors_path = new_scratch_path(spark)
    jobs.refresh(*_load_ids_and_nodes(spark, data_dir), target=None, errors=errors_path)
    return read_lines(spark, errors_path)


def hierarchy_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each project's stored rows with the current org tree.

    'missing' and 'stale' projects need a refresh, 'deleted' projects need to be removed, and
    'unresolved' projects need the tree to be fixed. All others are 'current'.
    """
    stored_df = load(spark, data_dir, "project_hierarchy")
    nodes_df = load(spark, data_dir, "org_nodes")
    return hierarchy.detect_drift(stored_df, nodes_df)


def existing_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested projects that are already stored, with their row counts."""
    stored_df = load(spark, data_dir, "project_hierarchy")
    return keyed.count_stored_rows(stored_df, scan_project_ids(spark, data_dir))


def scan_project_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct project IDs in the project list."""
    return hierarchy.parse_project_ids(load(spark, data_dir, "project_list"))


def unnest_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the stored rows into one row per folder, dropping rows without folders."""
    return hierarchy.flatten(
        load(spark, data_dir, "project_hierarchy"), keep_folderless=False
    )


def build_folder_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the organization and numbered folders of each requested project that resolves."""
    return hierarchy.flatten(_build_lookup_rows(spark, data_dir))


def ancestry_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ancestry of each requested project as JSON and return the documents.

    A document holds the project, its organization's name and its numbered folders. The export is
    newline-delimited, so it can be loaded into a hierarchy table later.

    The ``export-lookups`` command writes it to a given location.
    """
    return jobs.export_lookups(
        *_load_ids_and_nodes(spark, data_dir), new_scratch_path(spark)
    )


def parse_ancestry_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored ancestry responses into one row per response and ancestor.

    Responses are deduplicated. Error responses and truncated or malformed JSON bodies produce no
    rows.
    """
    return replies.flatten(load(spark, data_dir, "ancestry_responses"))


def lookup_folder_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the folder names for each fully resolved response."""
    resolved_df = _build_reply_rows(spark, data_dir).drop("organization_name")
    return hierarchy.flatten(resolved_df, keep_folderless=False)


def lookup_org_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the organization name for each fully resolved response, or '' if it has none."""
    return _build_reply_rows(spark, data_dir).drop("folder_structure")


def parse_folder_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the organization and folders of each exported lookup, parsing levels as integers."""
    return hierarchy.flatten(_load_saved_rows(spark, data_dir))


def audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the projects that loading the exported lookups would add, with their audit columns."""
    return (
        _load_saved_rows(spark, data_dir)
        .select("projectid")
        .withColumns(LOAD_AUDIT_STAMP.columns())
    )


def load_ndjson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported lookups with schema inference and return the inferred fields.

    The result has one row per field that is non-null in any valid line, with its dotted path, the
    type that fits all its values, and its value count.

    The ``load-json`` command runs the same job on any newline-delimited JSON files.
    """
    return loading.load_json(
        load(spark, data_dir, "hierarchy_dump"), create_temp_table(spark)
    )


def _create_target_table(spark: SparkSession, data_dir: str) -> Table:
    return create_temp_table(spark, load(spark, data_dir, "project_hierarchy"))


def _load_ids_and_nodes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return scan_project_ids(spark, data_dir), load(spark, data_dir, "org_nodes")


def _load_replies_and_nodes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "ancestry_responses"), load(
        spark, data_dir, "org_nodes"
    )


def _build_lookup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy.to_hierarchy_rows(
        hierarchy.look_up_ancestry(*_load_ids_and_nodes(spark, data_dir))
    )


def _build_reply_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    responses_df, nodes_df = _load_replies_and_nodes(spark, data_dir)
    return hierarchy.to_hierarchy_rows(
        replies.resolve(responses_df.distinct(), nodes_df), F.col("response_id")
    )


def _load_saved_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed_df = hierarchy.from_documents(load(spark, data_dir, "hierarchy_dump"))
    return parsed_df.dropna(subset="projectid").drop("line")
