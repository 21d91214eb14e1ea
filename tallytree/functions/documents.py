"""Strict parsing of JSON documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallytree.functions.columns import ColumnOrName, let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Anchored at the previous match: group 1 is complete strings and punctuation, group 2 a number.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'


def parse_json(text: ColumnOrName, schema: str) -> Column:
    """Parse text that is exactly one valid JSON value matching ``schema``; otherwise return null.

    Plain ``from_json`` returns partial results for truncated input and ignores trailing content.
    Wrapping the text in an array turns both into errors. The text could close that array itself,
    so it must also parse as an object member; only a single value is valid in both positions.
    """
    envelope = F.from_json(
        F.concat(F.lit('{"items":['), text, F.lit('],"closed":true}')),
        f"items array<{schema}>, closed boolean, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    object_json = F.concat(F.lit('{"item":'), text, F.lit(',"closed":true}'))
    is_valid_member = F.from_json(object_json, "closed boolean", _STRICT_JSON_OPTIONS)[
        "closed"
    ]

    def extract_single_item(parsed: Column) -> Column:
        is_single_value = (
            parsed["closed"]
            & parsed["corrupt"].isNull()
            & (F.array_size(parsed["items"]) == 1)
        )
        return F.when(is_single_value & is_valid_member, F.get(parsed["items"], 0))

    return let(envelope, extract_single_item)


def replace_numbers(document: ColumnOrName, replacement: str) -> Column:
    """Replace every number in valid JSON text; ``$2`` in ``replacement`` is the original literal."""
    return F.regexp_replace(document, _NEXT_NUMBER_PATTERN, f"$1{replacement}")


def variant_to_bigint(value: Column) -> Column:
    """Cast a variant to bigint if it is a JSON integer or digit string; otherwise return null."""
    variant_type = F.schema_of_variant(value)
    text = F.try_variant_get(value, "$", "string")
    is_integer = (variant_type == "BIGINT") | (
        (variant_type == "STRING") & text.rlike(r"\A[0-9]+\z")
    )
    return F.when(is_integer, text.try_cast("bigint"))
