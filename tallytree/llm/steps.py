"""Helpers for materializing intermediate tables in multi-step operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallytree.operators.ordered import with_preceding_total
from tallytree.session import setting
from tallytree.sources.scratch import new_scratch_path, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage, clean up its shuffle files and read it back."""
    return _write(df, new_scratch_path(df.sparkSession))


def outcome(spark: SparkSession, build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate tables it created."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        return _write(build_df(), path)


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``preceding``, the sum of ``value_col`` over the key's earlier rows, and the key's ``total``.

    Rows are range-partitioned first, so even a heavily skewed key is summed in parallel.
    ``order_by`` must be unique within a key.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "range", F.spark_partition_id()
    )
    summed = with_preceding_total(
        materialize(partitioned), keys, F.struct(*order_by), value_col, F.col("range")
    )
    return summed.drop("range")


def _write(df: DataFrame, path: str) -> DataFrame:
    with setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
