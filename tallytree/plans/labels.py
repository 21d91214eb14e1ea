"""Plans for each stage of the label update pipeline, and for label audit reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallytree.functions.text import parse_yes_flag, strip
from tallytree.jobs import labels as jobs
from tallytree.operators import label_audit, label_merge, label_requests
from tallytree.operators.label_merge import NOT_FOUND
from tallytree.plans.trial import create_temp_table
from tallytree.schemas import SHEET_COLUMNS
from tallytree.sources.files import read_lines
from tallytree.sources.inputs import load, repartition_if_skewed
from tallytree.sources.scratch import new_scratch_path
from tallytree.sources.sheets import parse_sheet_uploads


def label_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the label sheet and return every resource's labels.

    Each valid request upserts one label on its target resource, and the last request wins. Other
    labels are preserved and no resource is created. A resource without labels has one row with a
    null key.

    The ``update-labels`` command runs the same job on a CSV sheet, with or without a header.
    """
    return _apply_label_updates(
        spark, data_dir, repartition_if_skewed(load(spark, data_dir, "label_sheet"))
    )


def label_update_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the uploaded five-column CSV files and return every resource's labels.

    Files are applied in upload ID order, each with its own header setting. This legacy format
    cannot target tables; otherwise the rules of ``label_update`` apply.

    The ``update-labels`` command accepts these files through ``--legacy-sheet`` or ``--uploads``.
    """
    return _apply_label_updates(
        spark, data_dir, parse_sheet_uploads(load(spark, data_dir, "label_uploads"))
    )


def label_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels that the sheet would add, change or leave unchanged (dry run)."""
    return label_merge.preview_changes(
        _load_resources(spark, data_dir), _load_validated_requests(spark, data_dir)
    )


def label_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary totals of the validation report.

    Every non-empty row is counted, including pasted header rows. The percentage is null for an
    empty sheet.

    The ``validate-labels`` command writes the full report for a CSV sheet.
    """
    return jobs.validate_sheet(
        load(spark, data_dir, "label_sheet"), new_scratch_path(spark)
    )


def write_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the validation report and return its lines."""
    report_path = new_scratch_path(spark)
    jobs.validate_sheet(load(spark, data_dir, "label_sheet"), report_path)
    return read_lines(spark, report_path)


def label_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the invalid requests, with their raw values and rejection reasons.

    A request is invalid if its resource type is unknown, a field required by its type is empty, or
    its label does not have exactly one colon. The first failed check is reported as the reason.
    """
    output = create_temp_table(spark)
    output.create(
        label_requests.get_rejected(_load_validated_requests(spark, data_dir))
    )
    return output.read()


def build_label_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested labels for each resource in the sheet; the last request wins.

    There is one row per label key and resource as written in the sheet, whether or not the resource
    exists.
    """
    return label_requests.plan(_load_validated_requests(spark, data_dir))


def label_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planned updates that match no resource kind or no existing resource.

    ``error`` is 'unrouted' for a type in the wrong case or an unknown sub-type, both of which pass
    validation, and 'not_found' otherwise.
    """
    sheet_df = load(spark, data_dir, "label_sheet")
    return jobs.report_failures(
        sheet_df, _load_resources(spark, data_dir), new_scratch_path(spark)
    )


def missing_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw sheet rows that reference a nonexistent resource."""
    failed_df = label_merge.get_failed_requests(
        _load_resources(spark, data_dir), _load_validated_requests(spark, data_dir)
    )
    return failed_df.where(F.col("error") == NOT_FOUND).drop("error")


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels that the sheet sets to conflicting values on the same resource.

    The update silently keeps the last value, so review these before applying the sheet.
    """
    return label_merge.find_conflicts(
        _load_resources(spark, data_dir), _load_validated_requests(spark, data_dir)
    )


def label_case_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels that would violate the lowercase rule once the sheet is applied.

    ``key_collides`` flags keys that, once lowercased, collide with another key on the resource.
    """
    updated_df = label_merge.apply(
        _load_resources(spark, data_dir), _load_validated_requests(spark, data_dir)
    )
    return label_audit.find_case_violations(updated_df)


def label_coverage_by_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the resources with each label key, per top-level folder and resource kind.

    Each resource is assigned to a single group, using its project's latest hierarchy row. A group
    without labels has one row with a null key.
    """
    hierarchy_df = load(spark, data_dir, "project_hierarchy")
    return label_audit.coverage(_load_resources(spark, data_dir), hierarchy_df)


def inherited_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resource's effective labels, inheriting missing keys from its project.

    ``origin`` indicates whether a label is the resource's own, is inherited, or overrides the
    project's value.
    """
    return label_audit.inherited(_load_resources(spark, data_dir))


def billing_label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost whose billing labels differ from the project's current labels.

    This is the cost on which reports by billing label and by project label disagree. There is one
    row per project, label key, billed value and currency.
    """
    return label_audit.compute_billed_label_drift(
        load(spark, data_dir, "billing"), _load_resources(spark, data_dir)
    )


def cost_by_team_after_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how applying the sheet would reallocate project cost between teams.

    A project's team is its own 'team' label. Every billing row is counted once, including rows
    whose team does not change.
    """
    billing_df = load(spark, data_dir, "billing")
    return label_audit.compute_relabeling_cost_shift(
        billing_df,
        _load_resources(spark, data_dir),
        _load_validated_requests(spark, data_dir),
    )


def suggest_env_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each project's environment from its usage and write the proposals as a label sheet.

    Features come from charge times, services and amounts, never from names or other labels.
    ``data_split`` indicates whether a project was used for training, held out for testing, or given
    a proposed label.

    The ``propose-env-labels`` command writes the sheet to a given location.
    """
    billing_df = load(spark, data_dir, "billing")
    return jobs.propose_environments(
        billing_df, _load_resources(spark, data_dir), new_scratch_path(spark)
    )


def scan_label_sheet_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the uploaded five-column CSV files into the seven-column sheet schema."""
    sheet_df = parse_sheet_uploads(load(spark, data_dir, "label_uploads"))
    return sheet_df.select("row_no.*", *SHEET_COLUMNS)


def clean_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's free-text header setting, trimmed and parsed as a boolean."""
    return load(spark, data_dir, "label_uploads").select(
        "upload_id",
        strip("header_flag").alias("setting"),
        parse_yes_flag("header_flag").alias("has_header"),
    )


def normalize_label_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests with whitespace trimmed from each field."""
    return _load_validated_requests(spark, data_dir).select("row_no", *SHEET_COLUMNS)


def parse_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each request's label into key and value; both are null if it is malformed."""
    return _load_validated_requests(spark, data_dir).select(
        "row_no", "label", "label_key", "label_value"
    )


def validate_label_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's rejection reason, or null if it is valid."""
    return _load_validated_requests(spark, data_dir).select("row_no", "reason")


def route_label_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid request's target resource kind and join keys."""
    routed_df = label_requests.filter_valid(
        _load_validated_requests(spark, data_dir)
    ).select("row_no", label_merge.target())
    return routed_df.select("row_no", "target.*")


def overlay_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label's value before and after the sheet is merged into the resources."""
    resources_df = _load_resources(spark, data_dir).withColumn(
        "before", F.col("labels")
    )
    flattened_df = label_merge.flatten(
        label_merge.apply(resources_df, _load_validated_requests(spark, data_dir)),
        "before",
    )
    return flattened_df.withColumn(
        "old_value", F.try_element_at("before", "label_key")
    ).drop("before")


def label_sheet_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every label as a backup sheet row, flagging whether a sheet can represent it.

    The ``export-labels`` command writes the sheet and the unsupported labels to given locations.
    """
    return jobs.export_labels(
        _load_resources(spark, data_dir),
        new_scratch_path(spark),
        create_temp_table(spark),
    )


def merge_project_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the updated project labels."""
    return _merge_labels_for_kind(spark, data_dir, "project")


def merge_instance_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the updated VM instance labels, matching instances on project, ID and zone."""
    return _merge_labels_for_kind(spark, data_dir, "instance")


def merge_bucket_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the updated bucket labels, matching buckets on name only."""
    return _merge_labels_for_kind(spark, data_dir, "bucket")


def merge_kv_instance_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the updated wide-column store instance labels."""
    return _merge_labels_for_kind(spark, data_dir, "kv_instance")


def merge_dataset_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the updated dataset labels."""
    return _merge_labels_for_kind(spark, data_dir, "dataset")


def merge_table_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the updated table and view labels."""
    return _merge_labels_for_kind(spark, data_dir, "table")


def _load_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "cloud_resources")


def _load_validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_requests.prepare_requests(load(spark, data_dir, "label_sheet"))


def _apply_label_updates(
    spark: SparkSession, data_dir: str, sheet: DataFrame
) -> DataFrame:
    target = create_temp_table(spark, _load_resources(spark, data_dir))
    jobs.update_labels(
        sheet, target, report=new_scratch_path(spark), errors=new_scratch_path(spark)
    )
    return label_merge.flatten(target.read())


def _merge_labels_for_kind(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    kind_filter = F.col("kind") == kind
    resources_df = _load_resources(spark, data_dir)
    requests_df = _load_validated_requests(spark, data_dir)
    return label_merge.flatten(
        label_merge.apply(
            resources_df.where(kind_filter), requests_df.where(kind_filter)
        )
    )
