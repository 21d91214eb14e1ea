"""Monthly budgets: cumulative spend per ingestion day, and threshold alerts.

A budget is an account's spend in one currency and usage month. Billing is first aggregated to one
row per budget and day, so window partitions are bounded by the number of days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallytree.functions.dates import usage_month
from tallytree.functions.money import MONEY_TYPE, exact_sum

BUDGET_KEY = ["billing_account_id", "currency", "usage_month"]
THRESHOLDS = (10, 100, 1000)


def cumulative_spend_by_day(
    billing: DataFrame, previous_state: DataFrame | None = None
) -> DataFrame:
    """Compute each budget's cumulative ``spend`` and ``earlier_peak`` per ingestion day.

    ``previous_state`` is the output of ``standing`` for the days before those in ``billing``, if any.
    """
    daily = billing.groupBy(
        "billing_account_id", "currency", usage_month(), "ingest_date"
    ).agg(exact_sum("cost").alias("cost"))
    if previous_state is None:
        daily = daily.withColumns(
            dict.fromkeys(["spend", "peak"], F.lit(None).cast(MONEY_TYPE))
        )
    else:
        daily = daily.join(previous_state, BUDGET_KEY, "left")
    budget_window = Window.partitionBy(*BUDGET_KEY).orderBy("ingest_date")
    spend = (F.coalesce("spend", F.lit(0)) + F.sum("cost").over(budget_window)).cast(
        MONEY_TYPE
    )
    prior_days_window = budget_window.rowsBetween(Window.unboundedPreceding, -1)
    peak = F.greatest("peak", F.max("spend").over(prior_days_window))
    return daily.withColumn("spend", spend).select(
        *BUDGET_KEY, "ingest_date", "spend", peak.alias("earlier_peak")
    )


def alerts(daily_spend: DataFrame, thresholds: Sequence[int] = THRESHOLDS) -> DataFrame:
    """Return one alert per budget and threshold, on the first day that spend reaches it."""
    threshold = F.col("threshold")
    not_yet_reached = F.coalesce(F.col("earlier_peak") < threshold, F.lit(True))
    return (
        daily_spend.withColumn("threshold", F.explode(F.lit(list(thresholds))))
        .where((F.col("spend") >= threshold) & not_yet_reached)
        .select(
            *BUDGET_KEY, "threshold", F.col("ingest_date").alias("alert_date"), "spend"
        )
    )


def standing(daily_spend: DataFrame) -> DataFrame:
    """Return each budget's latest ``spend`` and its ``peak``, the only state later days need."""
    return daily_spend.groupBy(*BUDGET_KEY).agg(
        F.max_by("spend", "ingest_date").alias("spend"),
        F.max(F.greatest("spend", "earlier_peak")).alias("peak"),
    )
