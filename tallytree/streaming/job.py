"""Base class and helpers for streaming jobs, covering storage layout and restart recovery."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import ClassVar

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallytree.sources.scratch import scratch_scope
from tallytree.sources.tables import Table

logger = logging.getLogger(__name__)


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoints under one directory.

    After an interruption, Spark replays the last micro-batch. Each write is tagged with its batch,
    making it idempotent. If a batch performs several writes, the later ones must therefore produce
    the same output whether or not the earlier ones were committed before the interruption.
    """

    SCHEMA: ClassVar[StructType]
    """The input columns the job requires."""

    NEEDS_WHOLE_DAYS: ClassVar[bool] = False
    """Whether each batch must contain all rows for its ingestion dates."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def process(self, batch_df: DataFrame, tag: str) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output. Requires at least one processed batch."""

    def table(
        self, name: str, seed: DataFrame | None = None, cluster: Column | None = None
    ) -> Table:
        """Return the named table under the job's directory."""
        return Table(self.spark, f"{self.path}/{name}", seed, cluster)

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""
        return {"main": for_each_batch(stream_df, self.process)}

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the job's queries, polling at ``trigger_interval`` (e.g. ``"5 minutes"``).

        Without an interval, the queries stop once all available input is processed.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return [
            writer.trigger(**trigger).start(
                checkpointLocation=f"{self.path}/checkpoints/{name}"
            )
            for name, writer in self.writers(
                stream_df.select(*self.SCHEMA.names)
            ).items()
        ]

    def run(self, stream_df: DataFrame, trigger_interval: str | None = None) -> None:
        """Start the job and await termination. If any query fails, stop them all."""
        active_queries = self.start(stream_df, trigger_interval)
        try:
            while active_queries := [
                query for query in active_queries if not query.awaitTermination(1)
            ]:
                continue
        finally:
            for query in active_queries:
                query.stop()


def for_each_batch(
    stream_df: DataFrame, process_batch: Callable[[DataFrame, str], object]
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` with each batch and a tag stable on replay."""

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID persists in the checkpoint and distinguishes streams writing to one table.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        logger.info("processing batch %d of stream %s", batch_id, query_id)
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, f"{query_id}.{batch_id}")

    return stream_df.writeStream.foreachBatch(handle_batch)


@contextmanager
def kept_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` to disk for reuse within the block, and unpersist on exit."""
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


def select_schema_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, preserving their nested types."""
    return StructType([schema[name] for name in names])


@contextmanager
def state_partitions(spark: SparkSession, count: int | None) -> Iterator[None]:
    """Override the number of state store partitions for queries started within the block.

    Spark creates one store per shuffle partition and fixes that count for the checkpoint's
    lifetime. Each store writes files every batch, so a count tuned for large batch jobs is far too
    high.
    """
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, count or original_value)
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)
