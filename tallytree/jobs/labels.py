"""Jobs that apply label request sheets to the stored resources."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallytree import schemas
from tallytree.models import environments
from tallytree.operators import label_merge, label_requests
from tallytree.sources.files import write_lines
from tallytree.sources.scratch import materialize, scratch_scope
from tallytree.sources.sheets import write_sheet
from tallytree.sources.tables import Table

logger = logging.getLogger(__name__)


def update_labels(sheet: DataFrame, target: Table, report: str, errors: str) -> None:
    """Write the validation ``report``, apply the valid requests, and log failed updates.

    Bad rows never fail the job. Only the resources referenced in the sheet are written, in one
    atomic upsert. Applying a sheet is idempotent, so an interrupted job can simply be rerun.
    """
    resources = schemas.validate_schema(target.read(), schemas.RESOURCES, target.path)
    with scratch_scope(target.spark):
        requests = materialize(
            label_requests.trim_for_storage(label_requests.prepare_requests(sheet))
        )
        _write_report(requests, report)
        updated = label_merge.apply(resources, requests, only_named=True)
        upserted = target.upsert(updated, label_merge.RESOURCE_KEY)
        write_lines(
            label_merge.format_error_lines(
                label_merge.get_failed_plans(upserted, requests)
            ),
            errors,
        )


def validate_sheet(sheet: DataFrame, report: str) -> DataFrame:
    """Write the validation ``report`` without applying any requests, and return its summary."""
    requests = label_requests.trim_for_storage(label_requests.prepare_requests(sheet))
    validation_results = materialize(requests.select("row_no", "given", "reason"))
    _write_report(validation_results, report)
    return label_requests.summarize_validation(validation_results)


def report_failures(sheet: DataFrame, resources: DataFrame, errors: str) -> DataFrame:
    """Log the planned updates that would fail, and return them with their label counts."""
    failed = materialize(
        label_merge.get_failed_plans(resources, label_requests.prepare_requests(sheet))
    )
    write_lines(label_merge.format_error_lines(failed), errors)
    return failed.withColumn("label_count", F.size("labels").cast("bigint")).drop(
        "labels"
    )


def export_labels(resources: DataFrame, output: str, skipped_table: Table) -> DataFrame:
    """Export the labels as a request sheet that can restore them.

    Labels that a sheet cannot restore are written to ``skipped_table``. Returns all labels, each
    with its sheet row and an ``exported`` flag.
    """
    labels = materialize(label_merge.export_as_requests(resources))
    write_sheet(labels.where("exported"), output)
    skipped = labels.where("NOT exported")
    skipped_table.replace(
        skipped.select(*label_merge.RESOURCE_KEY, "label_key", "label_value")
    )
    return labels.drop("label_value")


def propose_environments(
    billing: DataFrame, resources: DataFrame, output: str, min_confidence: float = 0.0
) -> DataFrame:
    """Write a sheet of proposed ``env`` labels for unlabelled projects; return all predictions."""
    predictions = environments.predict_environments(billing, resources)
    write_sheet(environments.to_label_requests(predictions, min_confidence), output)
    return predictions


def _write_report(requests: DataFrame, report: str) -> None:
    total, invalid, percent = label_requests.summarize_validation(requests).first()
    header = label_requests.format_report_header(total, invalid, percent)
    report_dir = write_lines(
        label_requests.build_report_lines(header, requests), report
    )
    if invalid:
        logger.warning(
            "%d of %d label requests are invalid; see %s", invalid, total, report_dir
        )
