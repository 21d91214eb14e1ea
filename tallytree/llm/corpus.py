"""Column conventions and helpers shared by all corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallytree.llm.arrays import slices

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_ID = 2**63 - 1

BatchFunction = Callable[[pa.Array], pa.RecordBatch]


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text().cast("binary")


def id_sort_key() -> Column:
    """Return ``doc_id`` as a sort key that orders nulls last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID))


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any special characters."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any column of the same name."""
    temp_col = unique_column_name(df, "fields")
    with_struct = df.withColumn(temp_col, struct)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def with_arrow_columns(
    df: DataFrame,
    source: Column,
    make_batch_fn: Callable[[], BatchFunction],
    schema: pa.Schema,
) -> DataFrame:
    """Add the columns of ``schema``, computed in Python from ``source`` without a shuffle.

    Each task calls ``make_batch_fn`` once and applies the returned function to slices of bounded
    size. Only ``source`` is sent from the JVM to Python.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            for chunk in slices(batch):
                yield batch_fn(chunk).to_struct_array()

    return with_struct_fields(
        df, F.arrow_udf(process_batches, from_arrow_schema(schema))(source)
    )
