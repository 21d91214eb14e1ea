"""Streaming jobs for ancestry responses, which may be duplicated or arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallytree.operators import hierarchy, history, replies
from tallytree.operators.joins import lookup
from tallytree.schemas import ANCESTRY_RESPONSES
from tallytree.sources.scratch import materialize
from tallytree.streaming.job import StreamJob

STREAM_USER = "stream"


class ProjectMoves(StreamJob):
    """Tracks each project's moves within the hierarchy in the ``moves`` table.

    A late response can add, change or remove moves, so all observations are retained in
    ``sightings`` and a project's moves are recomputed from its earliest new response onward.
    """

    SCHEMA = ANCESTRY_RESPONSES

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.moves = self.table("moves")
        self.sightings = self.table("sightings", cluster=F.col("projectid"))

    def process(self, batch_df: DataFrame, tag: str) -> None:
        new_observations_df = self.sightings.append(replies.sightings(batch_df), tag)
        observations_df = materialize(
            history.get_affected_observations(
                self.sightings.read_near(new_observations_df), new_observations_df
            )
        )
        moves_df = history.detect_project_moves(observations_df)
        self.moves.upsert(
            moves_df,
            ["response_id"],
            removed=observations_df.where("affected"),
            tag=tag,
        )

    def result(self) -> DataFrame:
        return self.moves.read()


class HierarchyRefresh(StreamJob):
    """Upserts each project's latest valid response into ``hierarchy``; failures go to ``errors``.

    Each upserted row stores its response's timestamp and ``response_id``, which later batches use
    to detect stale responses.
    """

    SCHEMA = ANCESTRY_RESPONSES

    def __init__(
        self, spark: SparkSession, path: str, nodes: DataFrame, stored: DataFrame
    ):
        super().__init__(spark, path)
        self.nodes = nodes
        seed_df = stored.withColumn("response_id", F.lit(None).cast("bigint"))
        self.hierarchy = self.table("hierarchy", seed_df, cluster=F.col("projectid"))
        self.errors = self.table("errors")

    def process(self, batch_df: DataFrame, tag: str) -> None:
        lookups_df = materialize(replies.resolve(batch_df, self.nodes))
        failed_df = lookups_df.where(F.col("error").isNotNull()).select(
            "response_id", "error"
        )
        self.errors.append(
            lookup(batch_df, failed_df, ["response_id"], "inner").distinct(), tag
        )

        latest_df = replies.latest(lookups_df.where(F.col("error").isNull()))
        updates_df = hierarchy.to_hierarchy_rows(
            self._newer_than_stored(latest_df),
            F.lit(STREAM_USER).alias("create_user"),
            F.col("fetched_at").alias("create_timestamp"),
            F.col("response_id"),
        )
        self.hierarchy.upsert(updates_df, ["projectid"], tag=tag)

    def result(self) -> DataFrame:
        return hierarchy.flatten(self.hierarchy.read().drop("response_id"))

    def _newer_than_stored(self, lookups_df: DataFrame) -> DataFrame:
        """Filter out lookups whose project already has a row from the same or a newer response."""
        applied_df = self.hierarchy.read_near(lookups_df).where(
            F.col("response_id").isNotNull()
        )
        is_superseded = F.expr(
            """new.projectid = old.projectid
            AND (new.fetched_at, new.response_id) <= (old.create_timestamp, old.response_id)"""
        )
        return lookups_df.alias("new").join(
            applied_df.alias("old"), is_superseded, "left_anti"
        )
