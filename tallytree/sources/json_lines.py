"""Read newline-delimited JSON with an inferred schema wide enough for every value.

Spark's built-in inference drops values that do not match the inferred type and conflates keys that
differ only in case. This module first scans all lines to collect field paths and types, then
coerces each record to the merged schema:

* Mixed-type fields become strings, and their numbers keep their original text. A mix of integers
  and other numbers is widened to double.
* A field that is an array in any record is an array in all of them; other values are wrapped.
* A field that is an object in any record stores its scalar values in the nested field ``_value``.
* Keys that collide case-insensitively get a suffix. Field metadata stores the original ``key``.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PATH_TYPES_SCHEMA = pa.schema(
    {"path": pa.list_(pa.string()), "lists": pa.int32(), "kind": pa.string()}
)
_SCALAR_TYPES = {"boolean": BooleanType(), "bigint": LongType(), "double": DoubleType()}


def infer_json(lines_df: DataFrame) -> DataFrame:
    """Parse each line that is a valid JSON object, using a schema inferred from all such lines."""
    lines_df = lines_df.select(F.col("line").cast("binary")).dropna()
    root = _SchemaNode()
    path_types_df = lines_df.mapInArrow(
        _infer_path_types, from_arrow_schema(_PATH_TYPES_SCHEMA)
    ).distinct()
    for path, array_depth, json_type in path_types_df.collect():
        node = root
        for key in path:
            node = node.fields.setdefault(key, _SchemaNode())
        node.lists = max(node.lists, array_depth)
        node.kinds.add(json_type)
    if not root.fields:
        return lines_df.select().limit(0)
    schema = root.spark_type()
    row_type = pa.struct(to_arrow_schema(schema))

    def coerce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [root.fitted(record) for record in _parse_json_objects(batch)]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return lines_df.mapInArrow(coerce_batches, schema)


class _RawNumber(str):
    """A JSON number preserved as its original text."""


@dataclass
class _SchemaNode:
    """The maximum array depth, value types and child fields observed at one JSON path."""

    lists: int = 0
    kinds: set[str] = field(default_factory=set)
    fields: dict[str, _SchemaNode] = field(default_factory=dict)

    @cached_property
    def scalar(self) -> str | None:
        scalar_types = self.kinds - {"null", "object"}
        if len(scalar_types) > 1:
            return "double" if scalar_types == {"bigint", "double"} else "string"
        return next(iter(scalar_types), None)

    @cached_property
    def keys(self) -> list[str | None]:
        """The JSON keys of the struct's fields. ``None`` represents the ``_value`` field."""
        return sorted(self.fields) + [None] * bool(self.scalar or not self.fields)

    def spark_type(self) -> DataType:
        data_type = scalar_type = _SCALAR_TYPES.get(self.scalar, StringType())
        if "object" in self.kinds:
            data_type, used_names = StructType(), set()
            for key in self.keys:
                name = "_value" if key is None else key
                while not name or name.lower() in used_names:
                    name += "_"
                used_names.add(name.lower())
                field_type = (
                    scalar_type if key is None else self.fields[key].spark_type()
                )
                data_type.add(name, field_type, metadata={"key": key})
        for _ in range(self.lists):
            data_type = ArrayType(data_type)
        return data_type

    def fitted(self, value: Any, array_depth: int = 0) -> Any:
        if value is None:
            return None
        if array_depth < self.lists:
            elements = value if type(value) is list else [value]
            return [self.fitted(element, array_depth + 1) for element in elements]
        if type(value) is dict:
            field_values = {
                key: self.fields[key].fitted(child) for key, child in value.items()
            }
            return tuple(map(field_values.get, self.keys))
        if self.scalar == "string":
            value = (
                json.dumps(value)
                if type(value) is bool
                else _sanitize_surrogates(value)
            )
        elif self.scalar != "boolean":
            value = int(value) if self.scalar == "bigint" else float(value)
        return (*[None] * len(self.fields), value) if "object" in self.kinds else value


def _parse_json_objects(batch: pa.RecordBatch) -> Iterator[dict]:
    decoder = json.JSONDecoder(
        object_hook=lambda obj: {
            _sanitize_surrogates(key): value for key, value in obj.items()
        },
        parse_float=_RawNumber,
        parse_int=_RawNumber,
        parse_constant=_reject_constant,
    )
    for line in batch.column(0).to_pylist():
        try:
            value = decoder.decode(line.decode())
        except (ValueError, RecursionError):
            continue
        if type(value) is dict:
            yield value


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _sanitize_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON allows but UTF-8 cannot encode."""
    return text if text.isascii() else text.encode(errors="replace").decode()


def _infer_path_types(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    path_types = {
        entry
        for batch in batches
        for record in _parse_json_objects(batch)
        for entry in _walk_json(record, (), 0)
    }
    yield pa.RecordBatch.from_struct_array(
        pa.array(list(path_types), pa.struct(_PATH_TYPES_SCHEMA))
    )


def _walk_json(value: Any, path: tuple[str, ...], array_depth: int) -> Iterator[tuple]:
    """Yield the path, array depth and type of ``value`` and every value nested in it."""
    if type(value) is list:
        for element in value or [None]:
            yield from _walk_json(element, path, array_depth + 1)
        return
    yield path, array_depth, _infer_json_type(value)
    if type(value) is dict:
        for key, child in value.items():
            yield from _walk_json(child, (*path, key), 0)


def _infer_json_type(value: Any) -> str:
    if type(value) is _RawNumber:
        is_int64 = (
            value.lstrip("-").isdigit()
            and len(value) <= 20
            and -(2**63) <= int(value) < 2**63
        )
        return "bigint" if is_int64 else "double"
    return {dict: "object", str: "string", bool: "boolean"}.get(type(value), "null")
