"""Date and time expressions for usage. Billing timestamps are UTC, stored without a time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp(value: date) -> Column:
    """Convert a date or datetime to a ``timestamp_ntz`` literal, ignoring the host's time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def usage_date() -> Column:
    """Return the billing row's usage start date."""
    return F.col("usage_start_time").cast("date").alias("usage_date")


def usage_month() -> Column:
    """Return the billing row's usage start date, truncated to the month."""
    return F.trunc(usage_date(), "month").alias("usage_month")


def usage_date_between(start_date: date | None, end_date: date | None) -> Column:
    """Return whether usage started in the inclusive date range. Either bound may be ``None``.

    The predicate is on the raw timestamp so that Spark can push it down to the source. The Parquet
    reader prunes row groups on dates and zoned timestamps, but not on ``timestamp_ntz``.
    """
    start_time = F.col("usage_start_time")
    in_range = F.lit(True)
    if start_date is not None:
        in_range &= start_time >= timestamp(start_date)
    if end_date is not None:
        in_range &= start_time < timestamp(end_date + timedelta(days=1))
    return in_range


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds between two timestamps, with microsecond precision."""
    return (end - start).cast("decimal(20,6)").cast("double")
