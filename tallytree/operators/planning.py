"""Month-over-month cost variance analysis and spend commitment recommendations.

Both operate on monthly or daily totals, so window sizes are bounded by the number of periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallytree.functions.billing import service_id, sku_id
from tallytree.functions.dates import usage_date, usage_month, usage_date_between
from tallytree.functions.money import (
    MONEY_TYPE,
    cast_totals_to_double,
    exact_sum,
    safe_divide,
)
from tallytree.sources.scratch import materialize

_ACCOUNT_KEY = ["billing_account_id", "currency"]


def compute_change_breakdown(billing: DataFrame) -> DataFrame:
    """Break down each account's month-over-month change in gross cost.

    Each SKU's change is attributed to ``started`` or ``stopped``, or split into ``volume`` at the
    previous unit price and ``price`` for the remainder. The four sum to the total change. If either
    month has no positive quantity, unit prices cannot be compared and the change is all volume.
    """
    cost = F.col("cost")
    previous_cost = F.col("previous_cost")
    has_unit_prices = (F.col("quantity") > 0) & (F.col("previous_quantity") > 0)
    cost_at_previous_price = previous_cost * safe_divide(
        "quantity", "previous_quantity"
    )
    price_effect = F.when(has_unit_prices, cost - cost_at_previous_price).otherwise(0.0)
    metrics = {
        "previous_cost": previous_cost,
        "cost": cost,
        "started": F.when(previous_cost.isNull(), cost),
        "stopped": F.when(cost.isNull(), -previous_cost),
        "volume": cost - previous_cost - price_effect,
        "price": price_effect,
    }
    agg_exprs = [
        F.sum(F.coalesce(metric, F.lit(0))).alias(name)
        for name, metric in metrics.items()
    ]
    return cast_totals_to_double(
        _pair_consecutive_months(billing)
        .groupBy(*_ACCOUNT_KEY, "usage_month")
        .agg(*agg_exprs)
    )


def recommend_commitments(
    billing: DataFrame, discount_percent: int = 30, days: int = 60
) -> DataFrame:
    """Find the daily commitment per account and service that would have maximized recent savings.

    A commitment is charged daily at a discount, whether or not it is used. Increasing it saves
    money as long as it is used on more than ``100 - discount_percent`` percent of days, so the
    optimum is a quantile of daily spend over the last ``days`` days of billing data. Services with
    no potential savings are excluded.
    """
    service_keys = [*_ACCOUNT_KEY, "service_id"]
    start_date = billing.select(F.date_sub(F.max(usage_date()), days - 1)).first()[0]
    daily_spend = (
        billing.where(usage_date_between(start_date, None))
        .groupBy(*_ACCOUNT_KEY, service_id(), usage_date())
        .agg(exact_sum("cost").alias("spend"))
        .where(F.col("spend") > 0)
    )
    paid_percent = 100 - discount_percent
    spend_window = (
        Window.partitionBy(*service_keys)
        .orderBy(F.desc("spend"))
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    optimal_commitment = F.nth_value("spend", days * paid_percent // 100 + 1).over(
        spend_window
    )
    total_commitment = F.col("daily_commitment") * days
    return cast_totals_to_double(
        daily_spend.withColumn("daily_commitment", optimal_commitment)
        .where(F.col("daily_commitment").isNotNull())
        .groupBy(*service_keys, "daily_commitment")
        .agg(
            F.sum("spend").alias("spend"),
            F.sum(F.least("spend", "daily_commitment"))
            .cast(MONEY_TYPE)
            .alias("covered"),
        )
        .withColumns(
            {
                "utilization": safe_divide("covered", total_commitment),
                "saving": safe_divide(
                    F.col("covered") * 100 - total_commitment * paid_percent, F.lit(100)
                ),
            }
        )
    )


def _pair_consecutive_months(billing: DataFrame) -> DataFrame:
    """Pair each SKU's monthly ``cost`` and ``quantity`` with the prior month's; null if absent."""
    sku_keys = [*_ACCOUNT_KEY, "sku_id"]
    monthly = materialize(
        billing.groupBy(*_ACCOUNT_KEY, sku_id(), usage_month()).agg(
            exact_sum("cost").alias("cost"),
            F.sum("usage.amount_in_pricing_units").alias("quantity"),
        )
    )
    lagged = monthly.select(
        *sku_keys,
        F.add_months("usage_month", 1).alias("usage_month"),
        F.col("cost").alias("previous_cost"),
        F.col("quantity").alias("previous_quantity"),
    )
    # Exclude the month that has not been billed yet, where every SKU would appear to have stopped.
    lagged = lagged.where(
        F.col("usage_month") <= monthly.select(F.max("usage_month")).scalar()
    )
    metric_cols = ["cost", "quantity", "previous_cost", "previous_quantity"]
    return (
        monthly.unionByName(lagged, allowMissingColumns=True)
        .groupBy(*sku_keys, "usage_month")
        .agg(*[F.max(name).alias(name) for name in metric_cols])
    )
