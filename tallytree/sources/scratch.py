"""Scratch storage for intermediate results, under the cluster's shared checkpoint directory.

Each application creates its own subdirectory and deletes it on exit.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallytree.errors import InputError
from tallytree.sources.filesystem import FileSystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_application_dirs: dict[tuple[str, str], str] = {}
_scope_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Local mode falls back to the warehouse."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master == "local" or sc.master.startswith("local["):
        return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    raise InputError(f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the scratch directory."""
    return f"{_scope_dir.get() or _get_application_dir(spark)}/{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage as Parquet and read it back.

    This truncates lineage, survives executor loss, and provides size statistics for join planning.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so long-running streams do not exhaust storage."""
    scratch_dir = new_scratch_path(spark)
    token = _scope_dir.set(scratch_dir)
    try:
        yield
    finally:
        _scope_dir.reset(token)
        FileSystem(spark, scratch_dir).remove(scratch_dir)


def _get_application_dir(spark: SparkSession) -> str:
    """Return this application's scratch directory, creating it on first use."""
    shared_dir = get_shared_dir(spark)
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    if cache_key not in _application_dirs:
        app_dir = f"{shared_dir}/tallytree-{uuid4().hex}"
        fs = FileSystem(spark, app_dir)
        fs.make_folder(app_dir)
        fs.remove_at_exit(app_dir)
        _application_dirs[cache_key] = app_dir
    return _application_dirs[cache_key]
