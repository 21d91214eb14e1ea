"""Streaming job that applies label requests incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallytree.operators import label_merge, label_requests
from tallytree.schemas import LABEL_SHEET
from tallytree.sources.scratch import materialize
from tallytree.streaming.job import StreamJob


class LabelUpdates(StreamJob):
    """Applies label requests to the ``resources`` table and appends failed requests to ``errors``.

    Each label records the request that set it, so requests may arrive out of order.
    """

    SCHEMA = LABEL_SHEET

    def __init__(self, spark: SparkSession, path: str, resources: DataFrame):
        super().__init__(spark, path)
        seed_df = label_merge.with_request_history(resources)
        self.resources = self.table("resources", seed_df, cluster=label_merge.target())
        self.errors = self.table("errors")

    def process(self, batch_df: DataFrame, tag: str) -> None:
        requests_df = materialize(label_requests.prepare_requests(batch_df))
        updates_df = label_merge.apply_incremental(
            self.resources.read_near(requests_df), requests_df
        )
        upserted_df = self.resources.upsert(
            updates_df, label_merge.RESOURCE_KEY, tag=tag
        )
        self.errors.append(
            label_merge.get_failed_requests(upserted_df, requests_df), tag
        )

    def result(self) -> DataFrame:
        return label_merge.flatten_with_history(self.resources.read())
