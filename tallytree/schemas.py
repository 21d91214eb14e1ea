"""Input table schemas and the schema validation applied on every read."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tallytree.errors import SchemaError

_STRING = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIMESTAMP_NTZ = TimestampNTZType()
_BINARY = BinaryType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_LABEL_ARRAY = ArrayType(_struct(key=_STRING, value=_STRING))

BILLING = _struct(
    billing_account_id=_STRING,
    service=_struct(id=_STRING, description=_STRING),
    sku=_struct(id=_STRING, description=_STRING),
    usage_start_time=_TIMESTAMP_NTZ,
    usage_end_time=_TIMESTAMP_NTZ,
    project=_struct(id=_STRING, name=_STRING, ancestry_numbers=_STRING),
    labels=_LABEL_ARRAY,
    system_labels=_LABEL_ARRAY,
    location=_struct(location=_STRING, country=_STRING, region=_STRING, zone=_STRING),
    cost=_DOUBLE,
    currency=_STRING,
    currency_conversion_rate=_DOUBLE,
    usage=_struct(
        amount=_DOUBLE,
        unit=_STRING,
        amount_in_pricing_units=_DOUBLE,
        pricing_unit=_STRING,
    ),
    credits=ArrayType(_struct(name=_STRING, amount=_DOUBLE)),
    invoice=_struct(month=_STRING),
    cost_type=_STRING,
    ingest_date=DateType(),
)
NODES = _struct(
    node_id=_STRING, node_type=_STRING, parent_id=_STRING, display_name=_STRING
)
LINES = _struct(line=_STRING)
ANCESTRY_RESPONSES = _struct(
    response_id=_LONG, projectid=_STRING, fetched_at=_TIMESTAMP_NTZ, body=_STRING
)
HIERARCHY = _struct(
    projectid=_STRING,
    organization_name=_STRING,
    folder_structure=ArrayType(_struct(folder_name=_STRING, folder_level=_LONG)),
    create_user=_STRING,
    create_timestamp=_TIMESTAMP_NTZ,
)
NAME_UPDATES = _struct(seq=_LONG, level=IntegerType(), id=_STRING, name=_STRING)
RESOURCES = _struct(
    kind=_STRING,
    projectid=_STRING,
    resourceid=_STRING,
    sub_resource_id=_STRING,
    zone=_STRING,
    labels=MapType(_STRING, _STRING),
)
LABEL_SHEET = _struct(
    row_no=_LONG,
    projectid=_STRING,
    resource=_STRING,
    resourceid=_STRING,
    sub_resource=_STRING,
    sub_resource_id=_STRING,
    zone=_STRING,
    label=_STRING,
)
LABEL_UPLOADS = _struct(upload_id=_LONG, header_flag=_STRING, csv_text=_STRING)
MEMBER_SCORES = _struct(seq=_LONG, id_no=_STRING, modelcode=_STRING, r_bb=_STRING)
CELLS = _struct(row_key=_BINARY, family=_BINARY, qualifier=_BINARY, value=_BINARY)

TABLES = {
    "billing": BILLING,
    "org_nodes": NODES,
    "project_list": LINES,
    "ancestry_responses": ANCESTRY_RESPONSES,
    "project_hierarchy": HIERARCHY,
    "hierarchy_dump": LINES,
    "name_updates": NAME_UPDATES,
    "cloud_resources": RESOURCES,
    "label_sheet": LABEL_SHEET,
    "label_uploads": LABEL_UPLOADS,
    "member_scores": MEMBER_SCORES,
    "member_cells": CELLS,
}

# Column order of a label request in the current and legacy sheet layouts.
SHEET_COLUMNS = (
    "projectid",
    "resource",
    "resourceid",
    "sub_resource",
    "sub_resource_id",
    "zone",
    "label",
)
LEGACY_SHEET_COLUMNS = ("projectid", "resource", "resourceid", "label", "zone")

# Schema validation treats the types within each group as interchangeable.
_COMPATIBLE_TYPES = (
    (DoubleType, DecimalType),
    (LongType, IntegerType),
    (TimestampNTZType, TimestampType),
)


def validate_schema(df: DataFrame, expected: StructType, source: str) -> DataFrame:
    """Return ``df`` if it matches ``expected``, or raise ``SchemaError`` listing all mismatches.

    Extra fields are allowed at any nesting level.
    """
    mismatches = list(_find_schema_mismatches(df.schema, expected, ""))
    if mismatches:
        raise SchemaError(
            f"{source} does not have the declared schema: {'; '.join(mismatches)}"
        )
    return df


def _find_schema_mismatches(
    actual: DataType, expected: DataType, path: str
) -> Iterator[str]:
    """Yield a message for each missing field or incompatible type at or below ``path``."""
    if isinstance(expected, StructType) and isinstance(actual, StructType):
        actual_types = {field.name.lower(): field.dataType for field in actual}
        for field in expected:
            field_path = f"{path}.{field.name}" if path else field.name
            if field.name in actual_types:
                yield from _find_schema_mismatches(
                    actual_types[field.name], field.dataType, field_path
                )
            else:
                yield f"{field_path} is missing"
    elif isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        yield from _find_schema_mismatches(
            actual.elementType, expected.elementType, f"{path}[]"
        )
    elif actual.simpleString() != expected.simpleString() and not any(
        isinstance(actual, group) and isinstance(expected, group)
        for group in _COMPATIBLE_TYPES
    ):
        yield f"{path} is {actual.simpleString()}, not {expected.simpleString()}"
