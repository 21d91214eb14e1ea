"""Landing storage for valid and quarantined billing rows, partitioned by ingestion date."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallytree.schemas import BILLING
from tallytree.sources.versions import VersionedFolder

DAILY_LOAD_KIND = "days"
LOADED, QUARANTINE = "loaded", "quarantine"


class LandedBilling:
    """Billing loads stored as ``<version>/area=<loaded|quarantine>/ingest_date=<day>/``.

    Each date is read from the latest committed load that contains it. Valid and quarantined rows
    are written together, so a reload replaces both atomically, even if it has no invalid rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = VersionedFolder(spark, path)

    def write(self, df: DataFrame, gather_days: bool = True) -> None:
        """Replace the date partitions in ``df``, quarantining rows with a non-null ``reason``.

        ``gather_days`` rebalances each date's rows into well-sized files, splitting skewed
        partitions. It is not needed when loading a single date.
        """
        area = F.when(F.col("reason").isNull(), LOADED).otherwise(QUARANTINE)
        df = df.withColumn("area", area)
        if gather_days:
            df = df.hint("rebalance", "area", "ingest_date")
        self._folder.write(
            df.write.format("parquet").partitionBy("area", "ingest_date"),
            DAILY_LOAD_KIND,
        )

    def read(self) -> DataFrame:
        """Return all current rows. ``reason`` is null unless the row is quarantined."""
        return self._scan().drop("area")

    def loaded(self) -> DataFrame:
        """Return the valid billing rows. Filtering on ``ingest_date`` prunes partitions."""
        return self._scan().where(F.col("area") == LOADED).drop("area", "reason")

    def quarantined(self) -> DataFrame:
        """Return the quarantined rows, each with its rejection ``reason``."""
        return self._scan().where(F.col("area") == QUARANTINE).drop("area")

    def last_load(self, end_date: date) -> int:
        """Return the latest version number with data on or before ``end_date``, or 0 if none."""
        version_numbers = (
            number
            for number, day, _ in self._day_folders()
            if day <= end_date.isoformat()
        )
        return next(version_numbers, 0)

    def _scan(self) -> DataFrame:
        """Read the current rows from both areas, including the partition columns."""
        partition_paths = self._current_day_folders()
        if not partition_paths:
            schema = (
                StructType(list(BILLING)).add("reason", "string").add("area", "string")
            )
            return self.spark.createDataFrame([], schema)
        # Date partitions can intentionally be under different version directories.
        read_options = {
            "basePath": self._folder.path,
            "ignoreInvalidPartitionPaths": "true",
        }
        return self.spark.read.options(**read_options).parquet(*partition_paths)

    def _current_day_folders(self) -> list[str]:
        """Return each date's partition paths from the latest version that contains that date."""
        latest_version_by_day: dict[str, int] = {}
        return [
            partition_path
            for version_number, day, partition_path in self._day_folders()
            if latest_version_by_day.setdefault(day, version_number) == version_number
        ]

    def _day_folders(self) -> Iterator[tuple[int, str, str]]:
        """Yield the version number, date and path of every partition, newest version first."""
        for version in self._folder.finished():
            for partition_path in self._folder.files.glob(
                f"{version.path}/area=*/ingest_date=*"
            ):
                yield version.number, partition_path.rpartition("=")[2], partition_path
