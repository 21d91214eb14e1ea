"""Data profiling for tables with nested columns."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

_REPORT_SCHEMA = (
    "array<struct<field_path string, field_type string, value_count bigint>>"
)


def profile_fields(df: DataFrame) -> DataFrame:
    """Return the dotted path, type and non-null count of every populated scalar field.

    Arrays add no path segment, and each of their elements is counted. All fields are profiled in
    one scan. A field loaded from JSON is reported under its original key.
    """
    field_stats = [
        F.struct(
            F.lit(path),
            F.lit(dtype.simpleString()),
            F.sum(F.size(F.array_compact(values))),
        )
        for path, dtype, values in _iter_leaf_fields(
            F.array(F.struct("*")), df.schema, ()
        )
    ]
    report = df.agg(
        F.count("*"), F.array(*field_stats).cast(_REPORT_SCHEMA).alias("fields")
    )
    # A key that contains a dot can have the same path as a nested field.
    field_types = F.sort_array(F.collect_set("field_type"))
    common_type = F.when(
        field_types == F.lit(["bigint", "double"]), "double"
    ).otherwise("string")
    return (
        report.select(F.inline("fields"))
        .where(F.col("value_count") > 0)
        .groupBy("field_path")
        .agg(
            F.when(F.size(field_types) == 1, field_types[0])
            .otherwise(common_type)
            .alias("field_type"),
            F.sum("value_count").alias("value_count"),
        )
    )


def _iter_leaf_fields(
    values: Column, dtype: DataType, path: tuple[str, ...]
) -> Iterator[tuple[str, DataType, Column]]:
    """Recursively yield the dotted path, type and values of each scalar field under ``path``.

    ``values`` is an array of all of a row's values at ``path``.
    """
    if isinstance(dtype, StructType):
        for field in dtype:
            key = field.metadata.get("key", field.name)
            segment = () if key is None else (key,)
            yield from _iter_leaf_fields(
                values[field.name], field.dataType, (*path, *segment)
            )
    elif isinstance(dtype, ArrayType):
        yield from _iter_leaf_fields(
            F.flatten(F.array_compact(values)), dtype.elementType, path
        )
    else:
        yield ".".join(path), dtype, values
