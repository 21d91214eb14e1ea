"""Streaming job that updates member documents as scores arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallytree.operators import members
from tallytree.operators.members import CELL_KEY, OFFERS_COLUMN, CellColumn
from tallytree.schemas import MEMBER_SCORES
from tallytree.streaming.job import StreamJob


class MemberDocuments(StreamJob):
    """Upserts a document for each member in a batch into the ``cells`` table.

    The ``members`` table stores each score's sequence number, so scores may arrive out of order.
    """

    SCHEMA = MEMBER_SCORES

    def __init__(
        self, spark: SparkSession, path: str, column: CellColumn = OFFERS_COLUMN
    ):
        super().__init__(spark, path)
        self.column = column
        self.cells = self.table("cells")
        self.members = self.table("members", cluster=F.col("id_no"))

    def process(self, batch_df: DataFrame, tag: str) -> None:
        scores_df = members.collect_member_scores(batch_df)
        if self.members.exists():
            member_ids_df = batch_df.select("id_no").distinct()
            existing_df = self.members.read_near(member_ids_df).join(
                member_ids_df, "id_no", "left_semi"
            )
            scores_df = members.merge_member_scores(scores_df, existing_df)
        upserted_df = self.members.upsert(scores_df, ["id_no"], tag=tag)
        cells_df = members.to_cells(members.documents(upserted_df), self.column)
        self.cells.upsert(cells_df, CELL_KEY, tag=tag)

    def result(self) -> DataFrame:
        documents_df = members.from_cells(self.cells.read(), self.column)
        return documents_df.join(
            self.members.read().select("id_no", "last_seq"), "id_no"
        )
