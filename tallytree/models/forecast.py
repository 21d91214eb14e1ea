"""Daily spend forecasts per service, using a linear trend with multiplicative weekly seasonality."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallytree.functions.billing import service_id
from tallytree.functions.dates import usage_date
from tallytree.functions.money import exact_sum, to_usd
from tallytree.sources.scratch import materialize

# Clip training spend to these quantiles so a single outlier cannot distort the trend.
_CLIP_QUANTILES = (0.02, 0.98)
# Each weekday factor is smoothed with a prior of this many days of average spend.
_PRIOR_DAYS = 4


def forecast_spend(
    billing: DataFrame, last_training_day: date, horizon_days: int = 28
) -> DataFrame:
    """Return forecast and actual USD spend for the days after ``last_training_day``.

    Billing is first aggregated to one row per service and day, so the cost of fitting depends on
    the number of days rather than the number of billing rows.
    """
    daily_spend = _aggregate_daily_spend(
        billing, last_training_day, last_training_day + timedelta(horizon_days)
    )
    day_offset = F.datediff("usage_date", F.lit(last_training_day))
    return (
        daily_spend.withColumn(
            "known", _winsorize(F.when(day_offset <= 0, F.col("spend")))
        )
        .withColumn("factor", _weekday_factor(F.col("known")))
        .withColumn(
            "trend", _linear_trend(F.col("known") / F.col("factor"), day_offset)
        )
        .withColumn(
            "forecast_usd", F.greatest(F.col("trend") * F.col("factor"), F.lit(0.0))
        )
        .where(day_offset > 0)
        .select("service_id", "usage_date", "actual_usd", "forecast_usd")
    )


def _service_window(*extra_keys: Column) -> WindowSpec:
    """Return an unbounded window per service, ordered so floating-point sums are deterministic."""
    ordered_window = Window.partitionBy("service_id", *extra_keys).orderBy("usage_date")
    return ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def _winsorize(spend: Column) -> Column:
    low, high = (
        F.percentile(spend, quantile).over(_service_window())
        for quantile in _CLIP_QUANTILES
    )
    return F.when(spend.isNotNull(), F.least(F.greatest(spend, low), high))


def _weekday_factor(spend: Column) -> Column:
    """Return the smoothed ratio of weekday to average spend, or 1 if it is null or non-positive."""
    weekday_window = _service_window(F.weekday("usage_date"))
    relative_spend = F.try_divide(
        F.sum(spend).over(weekday_window), F.avg(spend).over(_service_window())
    )
    factor = (relative_spend + _PRIOR_DAYS) / (
        F.count(spend).over(weekday_window) + _PRIOR_DAYS
    )
    return F.when(factor > 0, factor).otherwise(1.0)


def _linear_trend(level: Column, day_offset: Column) -> Column:
    """Fit a least-squares line to the non-null levels, falling back to the mean for a single day."""
    window = _service_window()
    trend = (
        F.regr_intercept(level, day_offset).over(window)
        + F.regr_slope(level, day_offset).over(window) * day_offset
    )
    return F.coalesce(trend, F.avg(level).over(window))


def _aggregate_daily_spend(
    billing: DataFrame, last_training_day: date, last_day: date
) -> DataFrame:
    """Return zero-filled daily spend through ``last_day`` for services used during training."""
    cost_usd = to_usd("cost")
    daily_spend = materialize(
        billing.where(F.col("project.id").isNotNull() & F.col("service.id").isNotNull())
        .where(cost_usd.isNotNull())
        .groupBy(service_id(), usage_date())
        # Train on the exact sum, which does not depend on row order.
        .agg(
            F.sum(cost_usd).alias("actual_usd"),
            exact_sum(cost_usd).cast("double").alias("spend"),
        )
    )
    training = daily_spend.where(F.col("usage_date") <= F.lit(last_training_day))
    all_dates = F.explode(F.sequence("first_day", F.lit(last_day)))
    date_spine = (
        training.select("service_id")
        .distinct()
        .withColumn("first_day", training.select(F.min("usage_date")).scalar())
        .select("service_id", all_dates.alias("usage_date"))
    )
    return date_spine.join(daily_spend, ["service_id", "usage_date"], "left").fillna(
        0.0
    )
