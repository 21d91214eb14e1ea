"""Anomaly detection for daily project spend.

A project's log daily spend on a service is modelled as its own baseline level plus its peer group's
weekday effect. Peers are the projects under the same top-level folder. Estimates for projects with
little history are shrunk towards priors. Level and spread are median-based, so outliers do not mask
each other. Days without charges are zero-filled, so outages are detected as well as spikes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallytree.functions.billing import project_id, service_id
from tallytree.functions.dates import usage_date
from tallytree.functions.money import exact_sum, to_usd, round_to_micros
from tallytree.operators.hierarchy import get_latest_placements
from tallytree.operators.joins import null_safe_join
from tallytree.operators.ordered import with_preceding_total
from tallytree.sources.scratch import materialize

_PEERS = ["organization_name", "top_folder"]

# Weight of each prior, in equivalent days of observations.
_PEER_LEVEL_DAYS = 0.5
_NO_WEEKDAY_EFFECT_DAYS = 10
_TYPICAL_SPREAD_DAYS = 5
# Prior variance of log spend, which dominates until a project has enough history.
_TYPICAL_VARIANCE = 1.0
# Converts median absolute deviation (MAD) to standard deviation for a normal distribution.
_DEVIATIONS = 1.4826
# The scale is linear below this fraction of expected spend, so it handles zero spend and refunds.
_NEGLIGIBLE_SHARE = 0.005
# A service used on at least this fraction of a project's days has its missing days zero-filled.
_STEADY_SHARE = 0.9
# Target number of days per task, including idle days. A task holds them in several sorts at once.
DAYS_PER_TASK = 250_000


def detect_spend_anomalies(
    billing: DataFrame, hierarchy: DataFrame, min_score: float = 3.0
) -> DataFrame:
    """Return project days whose absolute score is at least ``min_score``, with the main service.

    ``score`` is the deviation from ``expected_usd`` in the project's own standard deviations,
    positive for overspend. ``place`` is the day's rank within its peer group.
    """
    service_days = _aggregate_daily_service_spend(billing, hierarchy)
    scored_days = _scored(
        _aggregate_daily_project_spend(
            _with_expected_spend(service_days),
            _estimate_scoring_partitions(service_days),
        )
    )
    anomalies = materialize(
        scored_days.where(F.abs("score") >= min_score).withColumn("one", F.lit(1))
    )
    neg_abs_score = -F.abs("score")
    sort_key = F.struct(neg_abs_score, "projectid", "usage_date")
    return with_preceding_total(
        anomalies, _PEERS, sort_key, "one", F.floor(neg_abs_score * 1000)
    ).select(
        *_PEERS,
        (F.col("preceding") + 1).alias("place"),
        "projectid",
        "usage_date",
        *[
            round_to_micros(amount).alias(amount)
            for amount in ("actual_usd", "expected_usd")
        ],
        "score",
        "main_service_id",
    )


def _aggregate_daily_service_spend(
    billing: DataFrame, hierarchy: DataFrame
) -> DataFrame:
    """Sum USD spend by project, service and day.

    Adds each series' number of ``days`` with positive spend and its median log spend as ``level``.
    """
    spend = (
        billing.where(F.col("project.id").isNotNull())
        .groupBy(project_id(), service_id(), usage_date())
        .agg(exact_sum(to_usd("cost")).cast("double").alias("spend"))
    )
    series_window = Window.partitionBy("projectid", "service_id")
    return materialize(
        spend.join(get_latest_placements(hierarchy), "projectid", "left").withColumns(
            {
                "weekday": F.weekday("usage_date"),
                "days": F.count(F.log("spend")).over(series_window),
                "level": F.median(F.log("spend")).over(series_window),
            }
        )
    )


def _with_expected_spend(days: DataFrame) -> DataFrame:
    """Add the ``expected`` spend for each service day; null for a series with no positive spend."""
    group_keys = [*_PEERS, "service_id", "weekday"]
    log_spend = F.log("spend")
    peer_service_window = Window.partitionBy(*_PEERS, "service_id")
    peer_level = F.try_divide(
        F.sum("total").over(peer_service_window),
        F.sum("size").over(peer_service_window),
    )
    peer_baselines = (
        days.groupBy(*group_keys)
        .agg(
            F.count(log_spend).alias("size"),
            F.sum(log_spend).alias("total"),
            F.coalesce(F.sum(log_spend - F.col("level")), F.lit(0)).alias("lift"),
        )
        .select(
            *group_keys,
            (F.col("lift") / (F.col("size") + _NO_WEEKDAY_EFFECT_DAYS)).alias(
                "weekday_effect"
            ),
            peer_level.alias("peer_level"),
        )
    )
    # Exclude the current day from the count, as it is not evidence for its own baseline.
    other_days = F.col("days") - 1
    level = (other_days * F.col("level") + _PEER_LEVEL_DAYS * F.col("peer_level")) / (
        other_days + _PEER_LEVEL_DAYS
    )
    expected = F.exp(level + F.col("weekday_effect"))
    return null_safe_join(days, peer_baselines, group_keys, "left").withColumn(
        "expected", expected
    )


def _estimate_scoring_partitions(service_days: DataFrame) -> int:
    """Estimate the partition count, since Spark would size partitions before gaps are filled."""
    span = F.datediff(F.max("usage_date"), F.min("usage_date")) + 1
    projects = service_days.groupBy("projectid").agg(
        (F.count("*") + span).alias("days")
    )
    required_partitions = math.ceil(
        (projects.agg(F.sum("days")).first()[0] or 0) / DAYS_PER_TASK
    )
    return max(
        required_partitions, service_days.sparkSession.sparkContext.defaultParallelism
    )


def _aggregate_daily_project_spend(
    service_days: DataFrame, partitions: int
) -> DataFrame:
    """Return actual and expected spend for every day from a project's first to its last."""
    project_window = Window.partitionBy("projectid")
    series_window = Window.partitionBy("projectid", "service_id")
    # All steps reuse this shuffle. A project has at most one row per service and day.
    with_date_range = service_days.repartition(partitions, "projectid").withColumns(
        {
            "first": F.min("usage_date").over(project_window),
            "last": F.max("usage_date").over(project_window),
        }
    )
    is_steady = F.col("days") >= _STEADY_SHARE * (F.datediff("last", "first") + 1)
    abs_deviation = F.abs(F.col("spend") - F.col("expected"))
    days = (
        _fill_missing_days(with_date_range, series_window, is_steady)
        .groupBy("projectid", "usage_date", "last", *_PEERS)
        .agg(
            F.sum("spend").alias("spend"),
            # Exclude charges without a conversion rate from the expected total.
            F.sum(F.when(F.isnotnull("spend"), F.col("expected"))).alias("expected"),
            F.max_by("service_id", F.struct(abs_deviation, "service_id")).alias(
                "main_service_id"
            ),
        )
    )
    filled = _fill_missing_days(days, project_window, F.lit(True))
    return filled.withColumnsRenamed(
        {"spend": "actual_usd", "expected": "expected_usd"}
    )


def _fill_missing_days(
    days: DataFrame, series_window: WindowSpec, should_fill: Column
) -> DataFrame:
    """Fill date gaps with zero spend and the series' median expected spend where ``should_fill``."""
    day_before_next = F.date_sub(
        F.lead("usage_date").over(series_window.orderBy("usage_date")), 1
    )
    fill_until = F.when(should_fill, F.coalesce(day_before_next, "last")).otherwise(
        F.col("usage_date")
    )
    is_idle = F.col("day") > F.col("usage_date")
    return (
        days.withColumns(
            {"until": fill_until, "usual": F.median("expected").over(series_window)}
        )
        .withColumn("day", F.explode(F.sequence("usage_date", "until")))
        .withColumns(
            {
                "spend": F.when(is_idle, 0.0).otherwise(F.col("spend")),
                "expected": F.when(is_idle, F.col("usual")).otherwise(
                    F.col("expected")
                ),
                "usage_date": F.col("day"),
            }
        )
        .drop("until", "usual", "day")
    )


def _scored(days: DataFrame) -> DataFrame:
    """Add the anomaly ``score``. A day without spend is anomalous only if such days are rare."""
    project_window = Window.partitionBy("projectid")
    zero_spend_offset = F.asinh(F.lit(1 / _NEGLIGIBLE_SHARE))
    spend_ratio = F.try_divide("actual_usd", "expected_usd")
    deviation = F.asinh(spend_ratio / _NEGLIGIBLE_SHARE) - zero_spend_offset
    has_spend = F.col("actual_usd") > 0

    def estimate_variance(sum_squares: Column, other_days: Column) -> Column:
        prior = _TYPICAL_SPREAD_DAYS * _TYPICAL_VARIANCE
        return (sum_squares + prior) / (other_days + _TYPICAL_SPREAD_DAYS)

    active_deviation = F.when(has_spend, F.abs(deviation))
    other_active_days = F.count(active_deviation).over(project_window) - 1
    robust_stddev = _DEVIATIONS * F.median(active_deviation).over(project_window)
    active_variance = estimate_variance(
        other_active_days * robust_stddev**2, other_active_days
    )
    # Add one idle day as a pseudo-observation, so flagging an idle day takes a week of history.
    other_sum_squares = (
        F.sum(deviation**2).over(project_window) - deviation**2 + zero_spend_offset**2
    )
    idle_variance = estimate_variance(
        other_sum_squares, F.count(deviation).over(project_window) - 1
    )
    stddev = F.sqrt(F.when(has_spend, active_variance).otherwise(idle_variance))
    return days.withColumn("score", round_to_micros(deviation / stddev))
