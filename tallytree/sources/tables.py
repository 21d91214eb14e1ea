"""Mutable Parquet tables that stay consistent if a job is interrupted.

Plain Parquet supports neither ``MERGE`` nor atomic overwrite. Only this module emulates them, so it
is the only one to replace when migrating to a table format that supports them natively.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallytree.errors import InputError, TableExistsError
from tallytree.functions.columns import all_null_safe_equal
from tallytree.operators.joins import fits_broadcast
from tallytree.sources.scratch import materialize
from tallytree.sources.versions import Version, VersionedFolder

SNAPSHOT = "snapshot"
APPEND = "append"
CHANGES = "changes"

# Once this many upserts are pending, compact them before the next one to keep reads cheap.
MAX_PENDING_UPSERTS = 16
# Each append only adds a directory to scan, so many more can accumulate before compaction.
MAX_PENDING_APPENDS = 256
# Number of hash buckets used to sort the rows of a clustered table.
BUCKETS = 4096

_MICROSECONDS = "yyyy-MM-dd HH:mm:ss.SSSSSS"


class Table:
    """A merge-on-read table: the latest versioned snapshot plus subsequent appends and upserts.

    ``seed`` provides the table's contents until the first write. A write with a ``tag`` is
    committed at most once, which makes job reruns and replayed micro-batches idempotent.

    ``append`` and ``upsert`` write only the new rows. They return those rows as persisted by that
    call or an earlier one with the same tag, so downstream steps need not recompute them.

    Rows with the same ``cluster`` value are co-located so that ``read_near`` can skip the rest.
    That value must be functionally dependent on the key of every upsert.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        seed: DataFrame | None = None,
        cluster: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self._seed = seed
        self._digest = None if cluster is None else F.xxhash64(cluster)
        self._bucket = None if cluster is None else F.pmod(self._digest, F.lit(BUCKETS))
        self._folder = VersionedFolder(spark, path)
        # Cache the schemas this instance writes to avoid a schema inference job on read.
        self._written_schemas: dict[int, StructType] = {}

    def exists(self) -> bool:
        """Return whether the table has a seed or any committed write."""
        return self._seed is not None or self.version() > 0

    def version(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        latest = self._folder.latest()
        return latest.number if latest else 0

    def has(self, tag: str | None) -> bool:
        """Return whether a write with this tag has been committed."""
        return self._folder.find(tag) is not None

    def read(self, like: DataFrame | None = None) -> DataFrame:
        """Return the table's current rows, isolated from later writes.

        If the table does not exist, return an empty DataFrame with the schema of ``like``, or raise
        ``InputError`` if ``like`` is not given.
        """
        if live_versions := self._live():
            return _merge_on_read(live_versions, self._scan)
        if self._seed is not None:
            return self._seed
        if like is not None:
            return like.limit(0)
        raise InputError(f"there is no table at {self.path}")

    def read_near(self, keys: DataFrame) -> DataFrame:
        """Return a superset of the rows whose ``cluster`` value appears in ``keys``.

        The scan prunes buckets with no matching key, but a few thousand keys hit every bucket. If
        the key hashes are small enough to broadcast, a semi join also filters before any shuffle.
        """
        if self._bucket is None:
            return self.read()
        key_hashes_df = materialize(
            keys.select(self._digest.alias("_wanted")).distinct()
        )

        def filter_by_key_hash(rows: DataFrame) -> DataFrame:
            if not fits_broadcast(key_hashes_df):
                return rows
            return rows.join(
                F.broadcast(key_hashes_df),
                self._digest == F.col("_wanted"),
                "left_semi",
            )

        if not (live_versions := self._live()):
            return filter_by_key_hash(self.read())
        bucket_rows = (
            key_hashes_df.select(F.pmod("_wanted", F.lit(BUCKETS))).distinct().collect()
        )
        buckets = [bucket for (bucket,) in bucket_rows]
        return _merge_on_read(
            live_versions,
            lambda versions: filter_by_key_hash(self._scan(versions, buckets)),
        )

    def refuse_if_finished(self, unless: bool = False) -> None:
        """Prevent accidental overwrites: raise if the table exists and ``unless`` is false."""
        if self.exists() and not unless:
            raise TableExistsError(
                f"{self.path} is already written; ask to overwrite it"
            )

    def create(self, rows: DataFrame, overwrite: bool = False) -> None:
        """Write ``rows`` as a new table."""
        self.refuse_if_finished(unless=overwrite)
        self.replace(rows)

    def replace(self, rows: DataFrame, tag: str | None = None) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        if not self.has(tag):
            self._write(rows, SNAPSHOT, tag)

    def replace_if_changed(self, rows: DataFrame) -> None:
        """Overwrite the table unless it equals ``rows``. The row count detects most changes."""
        existing_df = self.read() if self.version() else None
        checks = (lambda df: df.dtypes, lambda df: df.count(), _compute_checksum)
        if existing_df is None or any(
            check(existing_df) != check(rows) for check in checks
        ):
            self.replace(rows)

    def append(self, rows: DataFrame, tag: str | None = None) -> DataFrame:
        """Append ``rows``, conformed to the table's schema, creating the table if needed."""
        version = self._folder.find(tag)
        if version is None and not self.exists():
            version = self._write(rows, SNAPSHOT, tag)
        elif version is None:
            live_versions = self._live()
            needs_compaction = (
                not live_versions
                or live_versions[-1].kind == CHANGES
                or len(live_versions) > MAX_PENDING_APPENDS
            )
            latest = self.consolidate() if needs_compaction else live_versions[-1]
            version = self._write(rows.to(self._scan([latest]).schema), APPEND, tag)
        return self._scan([version])

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        removed: DataFrame | None = None,
        tag: str | None = None,
    ) -> DataFrame:
        """Insert ``rows``, deleting existing rows whose key appears in ``rows`` or ``removed``."""
        version = self._folder.find(tag)
        if version is None and not self.exists():
            version = self._write(rows, SNAPSHOT, tag)
        elif version is None:
            kinds = [v.kind for v in self._live()]
            if not kinds or kinds.count(CHANGES) >= MAX_PENDING_UPSERTS:
                self.consolidate()
            version = self._write(
                _build_change_records(rows, removed, key, self.version()), CHANGES, tag
            )
        written_df = self._scan([version])
        return (
            _get_upserted_rows(written_df).drop("_order")
            if version.kind == CHANGES
            else written_df
        )

    def consolidate(self) -> Version:
        """Compact the table into a single plain Parquet directory that any tool can read."""
        live_versions = self._live()
        return (
            live_versions[0]
            if len(live_versions) == 1
            else self._write(self.read(), SNAPSHOT, None)
        )

    def superseded(self) -> list[str]:
        """List directories older than the latest snapshot, deletable once no job is reading them.

        Deleting a directory also deletes its tag, so retain those of any load that might be rerun.
        """
        min_live_version = min((version.number for version in self._live()), default=0)
        return [
            version.path
            for version in self._folder.started()
            if version.number < min_live_version
        ]

    def _live(self) -> list[Version]:
        """Return the latest snapshot and all later committed versions, oldest first."""
        live_versions = []
        for version in self._folder.finished():
            if version.kind not in (SNAPSHOT, APPEND, CHANGES):
                raise InputError(
                    f"{self.path} holds another kind of output: {version.kind}"
                )
            live_versions.append(version)
            if version.kind == SNAPSHOT:
                break
        return live_versions[::-1]

    def _scan(
        self, versions: list[Version], buckets: list[int] | None = None
    ) -> DataFrame:
        cached_schema = self._written_schemas.get(versions[0].number)
        reader = (
            self.spark.read.schema(cached_schema) if cached_schema else self.spark.read
        )
        rows = reader.parquet(*[version.path for version in versions])
        # Tools that are unaware of the clustering, such as ``consolidate``, omit the bucket column.
        if buckets is not None:
            if "_bucket" not in rows.columns:
                rows = rows.withColumn("_bucket", self._bucket)
            rows = rows.where(f"_bucket IN ({', '.join(map(str, buckets)) or 'NULL'})")
        return rows.drop("_bucket")

    def _write(self, rows: DataFrame, kind: str, tag: str | None) -> Version:
        if self._bucket is not None:
            rows = rows.withColumn("_bucket", self._bucket)
            rows = rows.hint("rebalance", "_bucket") if kind == SNAPSHOT else rows
            rows = rows.sortWithinPartitions("_bucket")
        version = self._folder.write(rows.write.format("parquet"), kind, tag)
        if kind == SNAPSHOT:
            self._written_schemas.clear()
        self._written_schemas[version.number] = rows.schema
        return version


def _merge_on_read(
    live_versions: list[Version], scan: Callable[[list[Version]], DataFrame]
) -> DataFrame:
    base_df = scan([version for version in live_versions if version.kind != CHANGES])
    change_versions = [version for version in live_versions if version.kind == CHANGES]
    return (
        _apply_changes(base_df, scan(change_versions)) if change_versions else base_df
    )


def _compute_checksum(rows: DataFrame) -> Decimal | None:
    """Compute a checksum over all values that is independent of row order."""
    json_options = {
        "timestampNTZFormat": _MICROSECONDS,
        "timestampFormat": f"{_MICROSECONDS}XXX",
    }
    row_hash = F.xxhash64(F.to_json(F.struct("*"), json_options))
    return rows.agg(F.sum(row_hash.cast("decimal(28,0)"))).first()[0]


def _build_change_records(
    rows: DataFrame, removed: DataFrame | None, key: Sequence[str], order: int
) -> DataFrame:
    """Combine upserts and tombstones, storing the key column names in metadata for readers."""
    changes_df = rows.withColumn("_removed", F.lit(False))
    if removed is not None:
        tombstones_df = removed.select(*key).withColumn("_removed", F.lit(True))
        changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
    return changes_df.select(
        "*", F.lit(order).alias("_order", metadata={"key": list(key)})
    )


def _get_upserted_rows(changes_df: DataFrame) -> DataFrame:
    return changes_df.where("NOT _removed").drop("_removed")


def _apply_changes(rows: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Union base and upserted rows, dropping any superseded by a later change to the same key."""
    key_aliases = {
        name: f"_changed_{name}" for name in changes_df.schema["_order"].metadata["key"]
    }
    # Aggregate to one row per key so the join stays linear even when many rows share a key.
    latest_changes_df = changes_df.groupBy(*key_aliases).agg(
        F.max("_order").alias("_newest")
    )
    is_superseded = all_null_safe_equal(key_aliases) & F.expr("_order < _newest")
    return (
        rows.withColumn("_order", F.lit(0))
        .unionByName(_get_upserted_rows(changes_df), allowMissingColumns=True)
        .join(
            latest_changes_df.withColumnsRenamed(key_aliases),
            is_superseded,
            "left_anti",
        )
        .drop("_order")
    )
