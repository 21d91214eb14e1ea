"""Jobs that load member documents into the wide-column table."""

from __future__ import annotations

from collections.abc import Mapping
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallytree import schemas
from tallytree.operators import members
from tallytree.operators.members import CELL_KEY, OFFERS_COLUMN, CellColumn
from tallytree.sources.files import read_query, run_query
from tallytree.sources.scratch import materialize, scratch_scope
from tallytree.sources.tables import Table

_SOURCE_SCHEMA = StructType(
    [field for field in schemas.MEMBER_SCORES if field.name != "seq"]
)


def read_source_scores(
    spark: SparkSession, views: Mapping[str, DataFrame], query_file: str | None = None
) -> DataFrame:
    """Run the query in ``query_file`` over ``views``. The default query reads ``member_scores``."""
    if query_file is None:
        query = (
            resources.files(__package__)
            .joinpath("member_scores.sql")
            .read_text("utf-8")
        )
    else:
        query = read_query(spark, query_file)
    return schemas.validate_schema(
        run_query(spark, query, views), _SOURCE_SCHEMA, "the query"
    )


def load_cells(
    scores: DataFrame, target: Table, column: CellColumn = OFFERS_COLUMN
) -> None:
    """Upsert each member's document into ``column``, creating the table if it does not exist.

    Only these cells are written, in files sorted by cell key as bulk imports require. All other
    cells are left unchanged.
    """
    cells = members.to_cells(
        members.documents(members.collect_member_scores(scores)), column
    )
    schemas.validate_schema(target.read(like=cells), schemas.CELLS, target.path)
    with scratch_scope(target.spark):
        # Materialize the cells first because the sort reads its input twice.
        target.upsert(materialize(cells).orderBy(*CELL_KEY), CELL_KEY)


def store_histories(scores: DataFrame, output: Table) -> None:
    """Write all members' score histories, in files sorted by member and time."""
    schemas.validate_schema(scores, schemas.MEMBER_SCORES, "the scores")
    with scratch_scope(output.spark):
        output.replace(
            materialize(members.build_score_history(scores)).orderBy("id_no", "place")
        )
