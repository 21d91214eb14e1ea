"""Label requests: normalize, validate and route sheet rows, then deduplicate them into a plan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallytree.functions.columns import with_columns_once
from tallytree.functions.text import escape_newlines, or_empty, strip
from tallytree.schemas import SHEET_COLUMNS
from tallytree.sources.sheets import CSV_OPTIONS

# Resource types allowed in a sheet, mapped to the resource kind that each one targets.
KIND_BY_RESOURCE_TYPE = {
    "project": "project",
    "compute engine": "instance",
    "storage": "bucket",
    "bigtable": "kv_instance",
    "bigquery": "dataset",
}
# The only type with sub-types, the sub-types that target a table, and the sentinel for no sub-type.
TYPE_WITH_TABLES = "bigquery"
TABLE_SUB_TYPES = ("table", "view")
NO_SUB_TYPE = "_NULL_"

# Header of the validation report.
REPORT_HEADER_TEMPLATE = (
    "Total record count in label file: %d\n"
    "Invalid record count : %d\n"
    "Percent of invalid record count : %s\n"
    "Invalid Records are below:"
)

# Sheet columns that identify a resource.
PLANNED_RESOURCE_KEY = [
    "resource",
    "sub_resource",
    "projectid",
    "resourceid",
    "sub_resource_id",
    "zone",
]


def prepare_requests(sheet: DataFrame) -> DataFrame:
    """Normalize, parse, validate and route a sheet. Downstream functions expect this output."""
    return route(validate(parse_labels(normalize(sheet))))


def normalize(sheet: DataFrame) -> DataFrame:
    """Drop all-null rows and trim whitespace, keeping the raw cell values in ``given``."""
    cleaned_cols = {column: strip(column) for column in SHEET_COLUMNS}
    cleaned_cols["sub_resource"] = F.when(
        or_empty("sub_resource") == "", NO_SUB_TYPE
    ).otherwise(cleaned_cols["sub_resource"])
    rows = sheet.dropna(how="all", subset=SHEET_COLUMNS).withColumn(
        "given", F.struct(*SHEET_COLUMNS)
    )
    return with_columns_once(rows, cleaned_cols)


def parse_labels(requests: DataFrame) -> DataFrame:
    """Split ``label`` into ``label_key`` and ``label_value``, both null unless it has one colon."""
    part_indexes = {"label_key": 1, "label_value": -1}
    parsed = requests.withColumns(
        {
            name: F.substring_index("label", ":", index)
            for name, index in part_indexes.items()
        }
    )
    return parsed.withColumns(
        {name: F.when(_has_one_colon(), strip(name)) for name in part_indexes}
    )


def validate(requests: DataFrame) -> DataFrame:
    """Add ``reason``: the request's first validation error, or null if it is valid.

    A resource type in the wrong case skips the required-field checks and later fails as unrouted.
    """
    resource = F.col("resource")
    is_known_type = resource.rlike(rf"(?i)\A(?:{'|'.join(KIND_BY_RESOURCE_TYPE)})\z")

    def is_empty(column: str) -> Column:
        return F.col(column) == ""

    missing_field_error = (
        F.when(is_empty("projectid"), "missing_projectid")
        .when(is_empty("resourceid") & (resource != "project"), "missing_resourceid")
        .when(is_empty("zone") & (resource == "compute engine"), "missing_zone")
        .when(is_empty("sub_resource_id") & _targets_table(), "missing_sub_resource_id")
    )
    resource_error = F.when(
        resource.isin(*KIND_BY_RESOURCE_TYPE), missing_field_error
    ).when(~is_known_type, "unknown_resource")
    label_error = F.when(~_has_one_colon(), "malformed_label")
    return requests.withColumn("reason", F.coalesce(resource_error, label_error))


def route(requests: DataFrame) -> DataFrame:
    """Add the ``kind`` of resource that a request targets, or null if there is no exact match."""
    kind_by_type = F.create_map(
        *[F.lit(item) for pair in KIND_BY_RESOURCE_TYPE.items() for item in pair]
    )
    is_valid_sub_type = (F.col("resource") != TYPE_WITH_TABLES) | (
        F.col("sub_resource") == NO_SUB_TYPE
    )
    kind = F.when(_targets_table(), "table").when(
        is_valid_sub_type, F.try_element_at(kind_by_type, "resource")
    )
    return requests.withColumn("kind", kind)


def filter_valid(requests: DataFrame) -> DataFrame:
    """Return the requests that passed validation."""
    return requests.where(F.col("reason").isNull())


def get_rejected(requests: DataFrame) -> DataFrame:
    """Return the rejected requests with their raw cell values."""
    return requests.where(F.col("reason").isNotNull()).select(
        "row_no", "given.*", "reason"
    )


def trim_for_storage(requests: DataFrame) -> DataFrame:
    """Prepare requests for storage: drop ``label`` and keep raw values only for rejected rows."""
    raw_values = F.when(F.col("reason").isNotNull(), F.col("given"))
    return requests.withColumn("given", raw_values).drop("label")


def summarize_validation(requests: DataFrame) -> DataFrame:
    """Return one row with the total request count, invalid count and invalid percentage."""
    return requests.agg(
        F.count("*").alias("total_count"), F.count("reason").alias("invalid_count")
    ).withColumn("invalid_percent", F.try_divide("invalid_count", "total_count") * 100)


def format_report_header(total: int, invalid: int, percent: float | None) -> str:
    """Format the validation report header from the output of ``summarize_validation``."""
    return REPORT_HEADER_TEMPLATE % (
        total,
        invalid,
        "n/a" if percent is None else f"{percent}%",
    )


def build_report_lines(header: str, requests: DataFrame) -> DataFrame:
    """Build the ordered report: the header, then each rejected row as CSV with its reason."""
    csv_line = F.to_csv(
        F.struct(*SHEET_COLUMNS, "reason"), CSV_OPTIONS | {"emptyValue": ""}
    )
    body = get_rejected(requests).select(
        "row_no", escape_newlines(csv_line).alias("line")
    )
    # The header has a null row number, so it sorts first.
    header_row = requests.sparkSession.range(1, numPartitions=1).select(
        F.lit(header).alias("line")
    )
    return (
        body.unionByName(header_row, allowMissingColumns=True)
        .orderBy("row_no")
        .select("line")
    )


def plan(requests: DataFrame) -> DataFrame:
    """Return the latest valid request per resource, as identified in the sheet, and label key."""
    return get_latest_requests(filter_valid(requests), *PLANNED_RESOURCE_KEY)


def get_latest_requests(requests: DataFrame, *resource_cols: Column | str) -> DataFrame:
    """Return the latest ``label_value`` and ``row_no`` per resource and ``label_key``."""
    return requests.groupBy(*resource_cols, "label_key").agg(
        F.max_by("label_value", "row_no").alias("label_value"),
        F.max("row_no").alias("row_no"),
    )


def _has_one_colon() -> Column:
    return F.expr("contains(label, ':') AND substring_index(label, ':', 2) = label")


def _targets_table() -> Column:
    return (F.col("resource") == TYPE_WITH_TABLES) & F.col("sub_resource").isin(
        *TABLE_SUB_TYPES
    )
