"""Temporary output tables and fixed audit values for reproducible trial runs of jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallytree.functions.audit import Stamp
from tallytree.sources.scratch import new_scratch_path
from tallytree.sources.tables import Table

RUN_TIME = datetime(2019, 9, 1)
REFRESH_AUDIT_STAMP = Stamp("refresh", RUN_TIME)
LOAD_AUDIT_STAMP = Stamp("load", RUN_TIME)


def create_temp_table(spark: SparkSession, seed_df: DataFrame | None = None) -> Table:
    """Create a table in the scratch directory, initialized from ``seed_df`` without copying it."""
    return Table(spark, new_scratch_path(spark), seed_df)
