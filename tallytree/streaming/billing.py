"""Streaming jobs for billing data.

Except in ``SlidingCost``, rows may arrive weeks late and must still be counted, so a
watermark could never evict state. State is kept in persisted tables instead: each micro-batch is
aggregated first, then merged with only the existing rows it affects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallytree.functions.billing import project_id, sku_id
from tallytree.functions.dates import usage_date
from tallytree.functions.money import (
    sum_partial_totals,
    cast_totals_to_double,
    exact_sum,
)
from tallytree.functions.paths import organization_id
from tallytree.operators import budgets, charges, dashboard, keyed
from tallytree.operators.charges import WORKLOAD_KEY
from tallytree.schemas import BILLING
from tallytree.sources.scratch import materialize
from tallytree.streaming.job import (
    StreamJob,
    select_schema_fields,
    for_each_batch,
    kept_on_disk,
    state_partitions,
)

_CHARGE_COLUMNS = ("usage_start_time", "cost", "currency", "ingest_date")
_WINDOW_KEY_COLUMNS = ("organization_id", "currency", "window_start", "window_end")


class DashboardTotals(StreamJob):
    """Maintains the dashboard's daily totals per top-level folder in the ``totals`` table.

    Rows are attributed using a snapshot of ``hierarchy`` taken when the job is created.
    """

    SCHEMA = select_schema_fields(BILLING, *_CHARGE_COLUMNS, "project", "credits")

    def __init__(self, spark: SparkSession, path: str, hierarchy: DataFrame):
        super().__init__(spark, path)
        self.entries = materialize(dashboard.pivot_levels(hierarchy))
        self.totals = self.table("totals")

    def process(self, batch_df: DataFrame, tag: str) -> None:
        totals_df = dashboard.compute_daily_totals(batch_df, self.entries)
        if self.totals.exists():
            totals_df = keyed.accumulate_totals(
                self.totals.read(), totals_df, dashboard.DAILY_KEY, "usage_date"
            )
        self.totals.upsert(totals_df, dashboard.DAILY_KEY, tag=tag)

    def result(self) -> DataFrame:
        return cast_totals_to_double(self.totals.read())


class DistinctCharges(StreamJob):
    """Deduplicates charges, appending the first occurrence of each to the ``charges`` table.

    Duplicates are dropped no matter how late they arrive. Ingestion days must arrive in order for
    each charge to keep its earliest ``ingest_date``.
    """

    SCHEMA = BILLING

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.charges = self.table("charges")

    def process(self, batch_df: DataFrame, tag: str) -> None:
        # Persist the index: the batch gets no column pruning, so each scan rereads every column.
        with kept_on_disk(charges.build_delivery_index(batch_df)) as index_df:
            new_charges_df = charges.deduplicate_charges(
                batch_df, self._possible_originals(index_df), index_df
            )
            self.charges.append(new_charges_df.select("*", usage_date()), tag)

    def result(self) -> DataFrame:
        return self.charges.read().select(
            "billing_account_id",
            project_id(),
            sku_id(),
            "usage_start_time",
            "usage_end_time",
            "cost",
            "currency",
            "ingest_date",
        )

    def _possible_originals(self, index_df: DataFrame) -> DataFrame | None:
        """Return the existing charges that the batch could duplicate.

        A duplicate has the same usage date as its original, so older row groups can be skipped.
        """
        min_usage_date = (
            index_df.select(F.min("usage_date")).first()[0]
            if self.charges.exists()
            else None
        )
        if min_usage_date is None:
            return None
        return self.charges.read().where(F.col("usage_date") >= F.lit(min_usage_date))


class SlidingCost(StreamJob):
    """Maintains 24-hour sliding spend per organization in ``windows``; late rows go to ``late``.

    Rows must arrive in ingestion date order. Because lateness is bounded, open windows are held in
    Spark's state store and evicted by a watermark. ``partitions`` sets the number of state store
    partitions.
    """

    SCHEMA = BILLING

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        slide_hours: int = 6,
        grace_days: int = 7,
        partitions: int | None = None,
    ):
        super().__init__(spark, path)
        self.slide_hours = slide_hours
        self.grace_days = grace_days
        self.partitions = partitions
        self.windows = self.table("windows")
        self.late = self.table("late")

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        with state_partitions(stream_df.sparkSession, self.partitions):
            return super().start(stream_df, trigger_interval)

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        is_late = F.datediff("ingest_date", usage_date()) > self.grace_days
        totals_df = self._window_totals(stream_df.where(~is_late))
        return {
            "windows": for_each_batch(totals_df, self.process).outputMode("update"),
            "late": for_each_batch(stream_df.where(is_late), self.late.append),
        }

    def process(self, batch_df: DataFrame, tag: str) -> None:
        if self.windows.has(tag):
            # A replayed batch must still be evaluated for the state store to advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.windows.upsert(batch_df, [*_WINDOW_KEY_COLUMNS, "clock"], tag=tag)

    def result(self) -> DataFrame:
        # A window has multiple rows only if some of its usage was billed in advance.
        return cast_totals_to_double(
            self.windows.read()
            .groupBy(*_WINDOW_KEY_COLUMNS)
            .agg(*sum_partial_totals("row_count", "cost"))
        )

    def _window_totals(self, on_time_df: DataFrame) -> DataFrame:
        """Aggregate the stream's row count and cost by organization, currency and window."""
        window = F.window("usage_start_time", "24 hours", f"{self.slide_hours} hours")
        # Event time is the window start, capped at the end of the ingestion day. Otherwise a charge
        # for future usage would advance the watermark and cause current rows to be dropped.
        ingest_day_end = F.date_add("ingest_date", 1).cast("timestamp")
        # Allow three extra days: a row's first window starts up to a day before it, event time runs
        # up to a day ahead of the ingestion date, and one more covers clock changes such as DST.
        watermark_delay = f"{self.grace_days + 3} days"
        return (
            on_time_df.select("*", window)
            .select(
                organization_id("project.ancestry_numbers").alias("organization_id"),
                "currency",
                F.col("window.start").alias("window_start"),
                F.col("window.end").alias("window_end"),
                F.least(F.col("window.start").cast("timestamp"), ingest_day_end).alias(
                    "clock"
                ),
                "cost",
            )
            .withWatermark("clock", watermark_delay)
            .groupBy(*_WINDOW_KEY_COLUMNS, "clock")
            .agg(F.count("*").alias("row_count"), exact_sum("cost").alias("cost"))
        )


class BudgetAlerts(StreamJob):
    """Appends to ``alerts`` when an account's monthly spend first reaches a threshold.

    Ingestion days must arrive complete and in order, since spend is checked at the end of each day.
    """

    SCHEMA = select_schema_fields(BILLING, *_CHARGE_COLUMNS, "billing_account_id")
    NEEDS_WHOLE_DAYS = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        thresholds: Sequence[int] = budgets.THRESHOLDS,
    ):
        super().__init__(spark, path)
        self.thresholds = thresholds
        self.alerts = self.table("alerts")
        self.standing = self.table("standing")

    def process(self, batch_df: DataFrame, tag: str) -> None:
        budget_state_df = self.standing.read() if self.standing.exists() else None
        cumulative_spend_df = materialize(
            budgets.cumulative_spend_by_day(batch_df, budget_state_df)
        )
        self.alerts.append(budgets.alerts(cumulative_spend_df, self.thresholds), tag)
        self.standing.upsert(
            budgets.standing(cumulative_spend_df), budgets.BUDGET_KEY, tag=tag
        )

    def result(self) -> DataFrame:
        return cast_totals_to_double(self.alerts.read())


class UsageSessions(StreamJob):
    """Sessionizes continuous usage per project and SKU into ``sessions``, in any arrival order."""

    SCHEMA = select_schema_fields(
        BILLING, *_CHARGE_COLUMNS, "usage_end_time", "project", "sku"
    )

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.sessions = self.table("sessions")

    def process(self, batch_df: DataFrame, tag: str) -> None:
        intervals_df = materialize(charges.get_usage_intervals(batch_df))
        extendable_df = None
        if self.sessions.exists():
            extendable_df = materialize(
                charges.find_extendable_runs(self.sessions.read(), intervals_df)
            )
            intervals_df = intervals_df.unionByName(extendable_df)
        session_key = [*WORKLOAD_KEY, "session_start"]
        self.sessions.upsert(
            charges.merge_sessions(intervals_df),
            session_key,
            removed=extendable_df,
            tag=tag,
        )

    def result(self) -> DataFrame:
        return cast_totals_to_double(self.sessions.read().drop("last_day"))
