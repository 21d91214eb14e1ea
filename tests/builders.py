"""Helpers for building test data and inspecting results and query plans."""

from __future__ import annotations

import contextlib
import io
from collections import Counter
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallytree import schemas

NOON = datetime(2019, 5, 1, 12)


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries. Missing fields are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def charge(
    cost: float = 1.0,
    project: str | None = "p",
    path: str | None = "/10/",
    start: datetime = NOON,
    hours: float = 1,
    credits: list[tuple] | None = None,
    ingested: date | None = None,
    **others,
) -> dict:
    """Build a billing row."""
    return {
        "billing_account_id": "account",
        "service": {"id": "service"},
        "sku": {"id": "sku"},
        "usage_start_time": start,
        "usage_end_time": start + timedelta(hours=hours),
        "project": {"id": project, "ancestry_numbers": path},
        "cost": cost,
        "currency": "USD",
        "currency_conversion_rate": 1.0,
        "credits": credits
        and [{"name": name, "amount": amount} for name, amount in credits],
        "ingest_date": ingested or start.date(),
        **others,
    }


def billing(spark: SparkSession, *charges: dict) -> DataFrame:
    return create_df(spark, schemas.BILLING, charges)


def stored_row(
    project: str, organization: str, *folders: str | None, time=NOON
) -> tuple:
    """Build a row of the stored project hierarchy table."""
    levels = [
        {"folder_name": name, "folder_level": n}
        for n, name in enumerate(folders, start=1)
    ]
    return project, organization, levels, "earlier", time


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*columns or "*").collect()
    return Counter(map(tuple, rows))


def read_exported_lines(path: Path) -> list[str]:
    """Return the lines of the latest export under ``path``, reading part files in name order."""
    latest_dir = max(path.glob("v*"))
    part_files = sorted(latest_dir.glob("part-*"))
    return [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan, which is the final plan if the DataFrame has been collected."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue().split("== Initial Plan ==")[0]


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return get_physical_plan(df)


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def sum_plan_metric(df: DataFrame, node_prefix: str, metric: str) -> int:
    """Run a query and sum a Spark metric over plan nodes whose names start with ``node_prefix``."""

    def sum_subtree(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        value = (
            node.metrics().apply(metric).value()
            if node.nodeName().startswith(node_prefix)
            else 0
        )
        return value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return sum_subtree(
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    )
