"""Cost time series. All windows run over daily totals, so the date range bounds partition size."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallytree.functions.billing import project_id
from tallytree.functions.dates import usage_date, usage_month
from tallytree.functions.money import (
    cast_totals_to_double,
    exact_sum,
    to_micros,
    safe_divide,
)
from tallytree.functions.paths import organization_id


def compute_daily_trend(billing: DataFrame) -> DataFrame:
    """Compute zero-filled daily cost per organization, with month-to-date and 7-day sums."""
    series_keys = ["organization_id", "currency"]
    organization = organization_id("project.ancestry_numbers").alias("organization_id")
    daily_costs = billing.groupBy(organization, "currency", usage_date()).agg(
        exact_sum("cost").alias("cost")
    )
    series_window = Window.partitionBy(*series_keys).orderBy("usage_date")
    fill_end_date = F.coalesce(
        F.date_sub(F.lead("usage_date").over(series_window), 1), "usage_date"
    )
    gap_filled = (
        daily_costs.withColumn("until", fill_end_date)
        .select(
            "*",
            F.posexplode(F.sequence("usage_date", "until")).alias("idle_days", "day"),
        )
        .select(
            *series_keys,
            F.col("day").alias("usage_date"),
            F.when(F.col("idle_days") == 0, F.col("cost")).otherwise(0).alias("cost"),
        )
    )
    month_window = Window.partitionBy(
        *series_keys, F.trunc("usage_date", "month")
    ).orderBy("usage_date")
    return cast_totals_to_double(
        gap_filled.withColumns(
            {
                "month_to_date": F.sum("cost").over(month_window),
                "last_7_days": F.sum("cost").over(series_window.rowsBetween(-6, 0)),
            }
        )
    )


def detect_spikes(
    billing: DataFrame,
    factor: int = 3,
    lookback_days: int = 28,
    min_history_days: int = 7,
) -> DataFrame:
    """Return the days on which a project's cost exceeded ``factor`` times its ``baseline``.

    The baseline is the median daily cost over the billed days in the preceding ``lookback_days``.
    It must be positive and based on at least ``min_history_days`` billed days.
    """
    daily = build_daily_summary(billing.where(F.col("project.id").isNotNull()))
    lookback_window = (
        Window.partitionBy("projectid", "currency")
        .orderBy(F.unix_date("usage_date"))
        .rangeBetween(-lookback_days, -1)
    )
    history_size = F.array_size("history")
    lower_mid_index = F.shiftright(history_size - 1, 1)
    upper_mid_index = F.shiftright(history_size, 1)
    # Doubling the cost instead of halving the median keeps the comparison exact.
    twice_median = F.get("history", lower_mid_index) + F.get("history", upper_mid_index)
    return cast_totals_to_double(
        daily.withColumn("amount", to_micros("cost"))
        .withColumn(
            "history", F.sort_array(F.collect_list("amount").over(lookback_window))
        )
        .where(history_size >= min_history_days)
        .where((twice_median > 0) & (F.col("amount") * 2 > twice_median * factor))
        .select(
            "projectid",
            "currency",
            "usage_date",
            "cost",
            (twice_median / 2e6).alias("baseline"),
            history_size.cast("bigint").alias("history_days"),
        )
    )


def compute_arrival_lags(billing: DataFrame) -> DataFrame:
    """Compute each month's cumulative cost by ingestion lag, in days since the usage ended."""
    lag_days = F.datediff("ingest_date", F.col("usage_end_time").cast("date")).alias(
        "lag_days"
    )
    costs_by_lag = billing.groupBy(usage_month(), "currency", lag_days).agg(
        F.count("*").alias("row_count"), exact_sum("cost").alias("cost")
    )
    month_window = Window.partitionBy("usage_month", "currency")
    cumulative_cost = F.sum("cost").over(month_window.orderBy("lag_days"))
    return cast_totals_to_double(
        costs_by_lag.withColumns(
            {
                "arrived_cost": cumulative_cost,
                "arrived_share": safe_divide(
                    cumulative_cost, F.sum("cost").over(month_window)
                ),
            }
        )
    )


def build_daily_summary(billing: DataFrame) -> DataFrame:
    """Aggregate row count, exact cost and ingest date range by project, currency and usage date."""
    return billing.groupBy(project_id(), "currency", usage_date()).agg(
        F.count("*").alias("row_count"),
        exact_sum("cost").alias("cost"),
        F.min("ingest_date").alias("first_ingest_date"),
        F.max("ingest_date").alias("last_ingest_date"),
    )


def with_merge_status(summary: DataFrame, since: date) -> DataFrame:
    """Mark summary rows as kept, updated or inserted by data ingested on or after ``since``."""
    status = (
        F.when(F.col("last_ingest_date") < F.lit(since), "kept")
        .when(F.col("first_ingest_date") < F.lit(since), "updated")
        .otherwise("inserted")
    )
    return cast_totals_to_double(
        summary.withColumn("status", status).drop("first_ingest_date")
    )
