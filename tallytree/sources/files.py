"""Text file I/O for lists, logs and saved SQL queries."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallytree.errors import InputError, checking_sql
from tallytree.sources.versions import VersionedFolder

EXPORT_KIND = "export"


def resolve_input_path(spark: SparkSession, path: str | None, description: str) -> str:
    """Return the latest version's path if ``path`` is a versioned export, otherwise ``path``."""
    if not path:
        raise InputError(f"no {description} was given")
    folder = VersionedFolder(spark, path)
    if not folder.files.has_match(path):
        raise InputError(f"{description} not found: {path}")
    latest_version = folder.latest()
    return latest_version.path if latest_version else path


def read_lines(
    spark: SparkSession, path: str | None, description: str = "text file"
) -> DataFrame:
    """Read a text file or directory into a DataFrame with a single ``line`` column."""
    return spark.read.text(resolve_input_path(spark, path, description)).select(
        F.col("value").alias("line")
    )


def write_lines(lines_df: DataFrame, path: str) -> str:
    """Export a single text column as the next version under ``path`` and return its directory."""
    return (
        VersionedFolder(lines_df.sparkSession, path)
        .write(lines_df.write.format("text"), EXPORT_KIND)
        .path
    )


def read_query(spark: SparkSession, path: str | None) -> str:
    """Read a SQL query from a file, preserving the newlines that terminate its comments."""
    files = spark.read.text(
        resolve_input_path(spark, path, "query file"), wholetext=True
    ).take(2)
    if len(files) != 1:
        raise InputError(f"{path} must be one file that holds a query")
    return files[0].value


def run_query(
    spark: SparkSession,
    query: str,
    views: Mapping[str, DataFrame],
    parameters: dict[str, Any] | None = None,
) -> DataFrame:
    """Register ``views`` as temporary views in the session and run a query against them.

    ``parameters`` are bound to ``:name`` markers, so values are never interpolated into the SQL.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    with checking_sql("the query"):
        return spark.sql(query, args=parameters)
