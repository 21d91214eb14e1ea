"""Match validated label requests to resources and merge them into the existing labels.

Requests and resources share a ``target`` join key: the kind plus that kind's lookup fields. A
single join therefore covers all six kinds. Requests are deduplicated per label before being
collected, so a resource's collected size depends on its labels, not on its number of requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallytree.functions.maps import collect_map, merge_maps, merge_maps_by_max
from tallytree.functions.text import escape_newlines
from tallytree.operators import label_requests
from tallytree.operators.joins import null_safe_join, lookup, salted_join
from tallytree.operators.label_requests import PLANNED_RESOURCE_KEY
from tallytree.schemas import SHEET_COLUMNS
from tallytree.sources.scratch import materialize

RESOURCE_KEY = ["kind", "projectid", "resourceid", "sub_resource_id", "zone"]

# Lookup fields for each resource kind. Bucket names are unique across projects.
LOOKUP_KEYS_BY_KIND = {
    "project": ("projectid",),
    "instance": ("projectid", "resourceid", "zone"),
    "bucket": ("resourceid",),
    "kv_instance": ("projectid", "resourceid"),
    "dataset": ("projectid", "resourceid"),
    "table": ("projectid", "resourceid", "sub_resource_id"),
}

UNROUTED, NOT_FOUND = "unrouted", "not_found"


def target() -> Column:
    """Build the join key for a resource or routed request, blanking fields unused by its kind."""
    fields = []
    for field in RESOURCE_KEY[1:]:
        excluded_kinds = [
            kind
            for kind, lookup_keys in LOOKUP_KEYS_BY_KIND.items()
            if field not in lookup_keys
        ]
        fields.append(
            F.when(~F.col("kind").isin(excluded_kinds), F.col(field))
            .otherwise("")
            .alias(field)
        )
    return F.struct(*fields, "kind").alias("target")


def apply(
    resources: DataFrame, requests: DataFrame, only_named: bool = False
) -> DataFrame:
    """Apply the latest request for each label to the resources. No resources are created.

    If ``only_named`` is set, resources without a matching request are omitted.
    """
    by_target = _get_winning_requests(requests).groupBy("target")
    updates = by_target.agg(collect_map("label_key", "label_value").alias("wanted"))
    joined = _join_by_target(resources, updates, "inner" if only_named else "left")
    return joined.withColumn("labels", merge_maps("labels", "wanted")).select(
        *resources.columns
    )


def with_request_history(resources: DataFrame) -> DataFrame:
    """Add ``requested``, an initially null map from each label key to the request that set it."""
    null_history = F.lit(None).cast(
        "map<string, struct<row_no bigint, label_value string>>"
    )
    return resources.withColumn("requested", null_history)


def apply_incremental(resources: DataFrame, requests: DataFrame) -> DataFrame:
    """Like ``apply``, but for one batch of a sheet, returning only the matched resources.

    ``resources`` must have the column added by ``with_request_history``. A request takes effect
    only if it is newer than the one that last set its label. The resources are scanned only once,
    since reading them may require a merge.
    """
    by_target = _get_winning_requests(requests).groupBy("target")
    request = F.struct("row_no", "label_value")
    updates = by_target.agg(collect_map("label_key", request).alias("wanted"))
    requested_labels = F.transform_values(
        "requested", lambda _, latest: latest["label_value"]
    )
    return (
        null_safe_join(resources.select("*", target()), updates, ["target"])
        .withColumn("requested", merge_maps_by_max("requested", "wanted"))
        .withColumn("labels", merge_maps("labels", requested_labels))
        .select(*resources.columns)
    )


def flatten(resources: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Explode to one row per resource and label; an unlabeled resource yields a row with nulls."""
    labels = resources.select(
        "*", F.explode_outer("labels").alias("label_key", "label_value")
    )
    return labels.select(*RESOURCE_KEY, "label_key", "label_value", *extra_cols)


def flatten_with_history(resources: DataFrame) -> DataFrame:
    """Like ``flatten``, but add the ``row_no`` of the request that set each label, if any."""
    labels_with_row_no = F.map_zip_with(
        "labels",
        F.coalesce("requested", F.create_map()),
        lambda _, value, request: F.struct(
            value.alias("text"), request["row_no"].alias("row_no")
        ),
    )
    flattened = flatten(
        resources.withColumn("labels", labels_with_row_no), "label_value.row_no"
    )
    return flattened.withColumn("label_value", F.col("label_value.text"))


def preview_changes(resources: DataFrame, requests: DataFrame) -> DataFrame:
    """Report whether ``apply`` would add, change or leave unchanged each requested label."""
    old_value = F.try_element_at("labels", F.col("label_key"))
    new_value = F.col("label_value")
    action = (
        F.when(old_value == new_value, "same")
        .when(F.map_contains_key("labels", F.col("label_key")), "change")
        .otherwise("add")
    )
    return _join_labels_to_resources(resources, _get_winning_requests(requests)).select(
        *RESOURCE_KEY,
        "label_key",
        old_value.alias("old_value"),
        new_value.alias("new_value"),
        action.alias("action"),
        "row_no",
    )


def find_conflicts(resources: DataFrame, requests: DataFrame) -> DataFrame:
    """Find labels that the sheet sets to multiple values, with the first and the winning value."""
    by_value = _filter_routed_requests(requests).groupBy(
        target(), "label_key", "label_value"
    )
    value_stats = by_value.agg(
        F.count("*").alias("requests"),
        F.min("row_no").alias("first_row"),
        F.max("row_no").alias("last_row"),
    )
    label_stats = value_stats.groupBy("target", "label_key").agg(
        F.sum("requests").alias("request_count"),
        F.count("*").alias("value_count"),
        F.min_by("label_value", "first_row").alias("first_requested"),
        F.max_by("label_value", "last_row").alias("winning_value"),
        F.max("last_row").alias("winning_row_no"),
    )
    return _join_labels_to_resources(
        resources.select(*RESOURCE_KEY), label_stats.where(F.col("value_count") > 1)
    )


def get_failed_plans(resources: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the planned resources that cannot be updated, with their ``labels`` and ``error``."""
    unmatched = _find_unmatched_requests(
        label_requests.filter_valid(requests).drop("given"), resources
    )
    plan_cols = [*PLANNED_RESOURCE_KEY, "kind"]
    return (
        label_requests.get_latest_requests(unmatched, *plan_cols, "error")
        .groupBy(*plan_cols, "error")
        .agg(collect_map("label_key", "label_value").alias("labels"))
        .select(*plan_cols, "labels", "error")
    )


def get_failed_requests(resources: DataFrame, requests: DataFrame) -> DataFrame:
    """Return all rejected or unmatched requests, with their raw cell values and ``error``."""
    rejected = label_requests.get_rejected(requests).withColumnRenamed(
        "reason", "error"
    )
    unmatched = _find_unmatched_requests(
        label_requests.filter_valid(requests), resources
    )
    return rejected.unionByName(unmatched.select("row_no", "given.*", "error"))


def export_as_requests(resources: DataFrame) -> DataFrame:
    """Export each label as a sheet row; ``exported`` is true if it restores exactly that label.

    Rows go through the real validation, so anything an import would alter or reject is flagged false.
    """
    kind_by_type = label_requests.KIND_BY_RESOURCE_TYPE
    type_by_kind = {kind: name for name, kind in kind_by_type.items()}
    type_by_kind["table"] = label_requests.TYPE_WITH_TABLES
    sheet_exprs = {
        "resource": F.coalesce(
            *[
                F.when(F.col("kind") == kind, name)
                for kind, name in type_by_kind.items()
            ]
        ),
        "sub_resource": F.when(F.col("kind") == "table", "table").otherwise(""),
        "label": F.concat("label_key", F.lit(":"), "label_value"),
    }
    duplicate_targets = resources.groupBy(target()).count().where("count > 1")
    has_unique_target = F.isnull("count").alias("alone")
    labels = flatten(
        _join_by_target(resources, duplicate_targets, "left"),
        target(),
        has_unique_target,
    )
    sheet_rows = labels.where(F.isnotnull("label_key")).withColumns(sheet_exprs)
    validated = label_requests.prepare_requests(
        sheet_rows.select(F.struct("*").alias("own"), *SHEET_COLUMNS)
    )
    round_trips = F.expr(
        "label_key = own.label_key AND label_value = own.label_value AND own.alone"
    )
    is_exported = F.isnull("reason") & (target() == F.col("own.target")) & round_trips
    flagged = validated.select("own.*", is_exported.eqNullSafe(True).alias("exported"))
    resource_cols = ["kind", *SHEET_COLUMNS[:-1]]
    return flagged.select(
        *resource_cols, "label_key", "label", "label_value", "exported"
    )


def format_error_lines(failed_plans: DataFrame) -> DataFrame:
    """Format one pipe-delimited log ``line`` per failed plan."""
    fields = [
        "resource",
        "projectid",
        "resourceid",
        "zone",
        F.to_json("labels"),
        "error",
    ]
    return failed_plans.select(escape_newlines(F.concat_ws("|", *fields)).alias("line"))


def _filter_routed_requests(requests: DataFrame) -> DataFrame:
    return label_requests.filter_valid(requests).where(F.col("kind").isNotNull())


def _get_winning_requests(requests: DataFrame) -> DataFrame:
    """Return the latest request for each target and label key."""
    return label_requests.get_latest_requests(
        _filter_routed_requests(requests), target()
    )


def _join_by_target(resources: DataFrame, dimension: DataFrame, how: str) -> DataFrame:
    """Join a dimension that is unique by target. A small sheet avoids shuffling the resources."""
    return lookup(resources.select("*", target()), dimension, ["target"], how).drop(
        "target"
    )


def _join_labels_to_resources(resources: DataFrame, labels: DataFrame) -> DataFrame:
    """Join labels to their resources, with salting because labels may be skewed by target."""
    labels = materialize(labels)
    targeted_resources = _filter_targeted_resources(resources, labels).select(
        "*", target()
    )
    joined = salted_join(labels, targeted_resources, ["target"], "inner")
    return joined.select(*resources.columns, *labels.drop("target").columns)


def _filter_targeted_resources(resources: DataFrame, targets: DataFrame) -> DataFrame:
    return _join_by_target(resources, targets.select("target").distinct(), "left_semi")


def _find_unmatched_requests(requests: DataFrame, resources: DataFrame) -> DataFrame:
    """Return the requests that match no resource, with the reason in ``error``."""
    routed = requests.where(F.isnotnull("kind")).select("*", target())
    not_found = lookup(
        routed, resources.select(target()), ["target"], "left_anti"
    ).drop("target")
    unrouted = requests.where(F.isnull("kind")).withColumn("error", F.lit(UNROUTED))
    return unrouted.unionByName(not_found.withColumn("error", F.lit(NOT_FOUND)))
