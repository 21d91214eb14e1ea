"""Read input tables and validate them against their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallytree import schemas
from tallytree.errors import InputError
from tallytree.sources.landing import DAILY_LOAD_KIND, LandedBilling
from tallytree.sources.tables import Table
from tallytree.sources.versions import VersionedFolder

CATALOG_PREFIX = "table:"

# A partition is skewed if it exceeds both this row count and this multiple of mean rows per core.
_SKEW_MIN_TASK_ROWS = 250_000
_SKEW_FACTOR = 3


def read_table(
    spark: SparkSession, location: str, schema: StructType | None = None
) -> DataFrame:
    """Read plain Parquet, a versioned table written by a job, or ``table:NAME`` from the catalog.

    Raises ``InputError`` if the table does not exist, and ``SchemaError`` if a field of ``schema``
    is missing or has an incompatible type.
    """
    if location.startswith(CATALOG_PREFIX):
        df = _read_from_catalog(spark, location.removeprefix(CATALOG_PREFIX))
    else:
        df = _read_from_path(spark, location)
    return df if schema is None else schemas.validate_schema(df, schema, location)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and validate it against the table's declared schema."""
    return read_table(spark, f"{data_dir}/{name}.parquet", schemas.TABLES[name])


def is_landed_billing(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` contains landed billing data partitioned by ingestion date."""
    if location.startswith(CATALOG_PREFIX):
        return False
    latest_version = VersionedFolder(spark, location).latest()
    return latest_version is not None and latest_version.kind == DAILY_LOAD_KIND


def repartition_if_skewed(df: DataFrame) -> DataFrame:
    """Repartition a table scan across all cores if its input partitions are skewed.

    Parquet splits only at row group boundaries, so an export with a few large row groups leaves
    cores idle during expensive per-row work, such as writing nested columns. The check reads only
    file footers, and a table with enough row groups is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    partition_counts_df = df.groupBy(F.spark_partition_id()).count()
    max_rows, total_rows = partition_counts_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    if total_rows and max_rows > max(
        _SKEW_MIN_TASK_ROWS, _SKEW_FACTOR * total_rows / parallelism
    ):
        return df.repartition(parallelism)
    return df


def _read_from_catalog(spark: SparkSession, name: str) -> DataFrame:
    if not spark.catalog.tableExists(name):
        raise InputError(f"there is no table named {name}")
    return spark.table(name)


def _read_from_path(spark: SparkSession, path: str) -> DataFrame:
    """Detect the storage layout at ``path`` and load it with the matching reader."""
    folder = VersionedFolder(spark, path)
    latest_version = folder.latest()
    if latest_version is None:
        # A directory containing only uncommitted writes is not a readable table yet.
        if not folder.files.has_match(path) or any(folder.started()):
            raise InputError(f"there is no table at {path}")
        return spark.read.parquet(path)
    if latest_version.kind == DAILY_LOAD_KIND:
        return LandedBilling(spark, path).loaded()
    return Table(spark, path).read()
