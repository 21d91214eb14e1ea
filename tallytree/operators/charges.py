"""Validate, deduplicate and sessionize raw billing rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallytree.functions.billing import invoice_month, project_id, sku_id
from tallytree.functions.columns import with_columns_once
from tallytree.functions.dates import usage_date
from tallytree.functions.money import MONEY_TYPE, cast_totals_to_double, exact_sum
from tallytree.operators.joins import fits_broadcast, null_safe_join
from tallytree.operators.ordered import merge_intervals
from tallytree.sources.scratch import materialize

WORKLOAD_KEY = ["projectid", "sku_id", "currency"]

# Spark's JSON writer truncates timestamps to milliseconds unless it is given a format.
_LOSSLESS_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}
# Matches the minus sign of a JSON -0.0, which is the same amount as 0.0.
_NEGATIVE_ZERO_PATTERN = r'-(?<=\w":-)(?=0\.0[,}])'


def with_quarantine_reason(billing: DataFrame) -> DataFrame:
    """Add a ``reason`` column naming the failed validation check, or null for a valid row."""
    rate = F.col("currency_conversion_rate")
    reason = (
        F.when(F.col("usage_end_time") < F.col("usage_start_time"), "ends_before_start")
        .when(rate.isNull(), "missing_rate")
        .when(rate <= 0, "rate_not_positive")
    )
    return billing.withColumn("reason", reason)


def control_totals(validated: DataFrame) -> DataFrame:
    """Total loaded and quarantined rows and cost per ingestion day, to reconcile with the export."""
    is_valid = F.col("reason").isNull()

    def sum_cost_where(condition: Column) -> Column:
        return exact_sum(F.when(condition, F.col("cost")).otherwise(0))

    return cast_totals_to_double(
        validated.groupBy("ingest_date").agg(
            F.count_if(is_valid).alias("loaded_rows"),
            F.count_if(~is_valid).alias("quarantined_rows"),
            sum_cost_where(is_valid).alias("loaded_cost"),
            sum_cost_where(~is_valid).alias("quarantined_cost"),
        )
    )


def with_fingerprint(billing: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` that is equal for rows that differ only in ``ingest_date``.

    It is a 128-bit hash of all the other columns, so duplicates can be detected without reading
    back whole rows; among a trillion charges the chance of any collision is about 1 in 10^15. The
    columns are hashed as JSON because Spark's hash functions skip nulls, and so cannot distinguish
    a null array from an empty one.
    """
    hash_cols = sorted(column for column in billing.columns if column != "ingest_date")
    row_json = F.col("_text")
    has_negative_zero = row_json.contains(":-0.0,") | row_json.contains(":-0.0}")
    normalized = F.when(
        has_negative_zero, F.regexp_replace(row_json, _NEGATIVE_ZERO_PATTERN, "")
    ).otherwise(row_json)
    hash_parts = [
        F.lpad(F.hex(F.xxhash64(F.lit(seed), row_json)), 16, "0") for seed in (1, 2)
    ]
    serialized = billing.withColumn(
        "_text", F.to_json(F.struct(*hash_cols), _LOSSLESS_JSON_OPTIONS)
    )
    hashed = with_columns_once(
        serialized.withColumn("_text", normalized),
        {"fingerprint": F.unhex(F.concat(*hash_parts))},
    )
    return hashed.drop("_text")


def build_delivery_index(billing: DataFrame) -> DataFrame:
    """Return each row's position, fingerprint and dates, which are enough to find duplicates."""
    fingerprinted = _with_row_position(with_fingerprint(billing))
    return fingerprinted.select("_position", "fingerprint", "ingest_date", usage_date())


def deduplicate_charges(
    billing: DataFrame, seen: DataFrame | None = None, index: DataFrame | None = None
) -> DataFrame:
    """Keep the earliest delivery of each charge whose ``fingerprint`` is not in ``seen``.

    Duplicates are found by shuffling only the fingerprints, and non-duplicate rows are not
    shuffled. All rows are shuffled, once, only if the duplicates are too large to broadcast.
    ``billing`` must return the same rows on every read.

    If ``index`` is the ``build_delivery_index`` output for a micro-batch, the rows to keep are
    selected from the index and the batch is scanned only once more.
    """
    fingerprinted = with_fingerprint(billing)
    duplicates = materialize(
        _find_duplicate_fingerprints(fingerprinted if index is None else index, seen)
    )
    already_seen = duplicates.where("was_seen")
    candidates = duplicates.select(F.xxhash64("fingerprint").alias("_suspect"))
    if not fits_broadcast(candidates):
        return _get_earliest_unseen(fingerprinted, already_seen)
    candidates = F.broadcast(candidates)
    is_candidate = F.xxhash64("fingerprint") == F.col("_suspect")
    if index is None or not _has_deterministic_order(billing):
        earliest = _get_earliest_unseen(
            fingerprinted.join(candidates, is_candidate, "left_semi"), already_seen
        )
        return fingerprinted.join(candidates, is_candidate, "left_anti").unionByName(
            earliest
        )
    earliest = _get_earliest_unseen(
        index.join(candidates, is_candidate, "left_semi"), already_seen
    )
    # At most one position per duplicated charge, so this is no larger than the candidates.
    positions_to_keep = F.broadcast(
        earliest.select(F.col("_position").alias("_chosen"))
    )
    return (
        _with_row_position(fingerprinted)
        .join(positions_to_keep, F.col("_position") == F.col("_chosen"), "left")
        .join(candidates, is_candidate & F.isnull("_chosen"), "left_anti")
        .select(*fingerprinted.columns)
    )


def _with_row_position(df: DataFrame) -> DataFrame:
    """Add a row ID to distinguish exact duplicates. It is stable only if row order is deterministic."""
    return df.withColumn("_position", F.monotonically_increasing_id())


def _has_deterministic_order(batch: DataFrame) -> bool:
    """Return whether Spark guarantees each task the same rows in the same order on every read.

    This holds for a file-source micro-batch, whose tasks are planned once, but not after a shuffle.
    """
    plan = batch._jdf.queryExecution().analyzed()
    is_logical_rdd = plan.nodeName() == "LogicalRDD"
    return (
        is_logical_rdd
        and plan.rdd().outputDeterministicLevel().toString() == "DETERMINATE"
    )


def _find_duplicate_fingerprints(df: DataFrame, seen: DataFrame | None) -> DataFrame:
    """Return fingerprints in ``df`` that occur more than once or are in ``seen`` (``was_seen``)."""
    deliveries = df.select("fingerprint", F.lit(False).alias("is_old"))
    if seen is not None:
        deliveries = deliveries.union(seen.select("fingerprint", F.lit(True)))
    return (
        deliveries.groupBy("fingerprint")
        .agg(
            F.count_if(~F.col("is_old")).alias("arrived"),
            F.bool_or("is_old").alias("was_seen"),
        )
        .where("arrived > 1 OR (arrived = 1 AND was_seen)")
        .drop("arrived")
    )


def _get_earliest_unseen(df: DataFrame, already_seen: DataFrame) -> DataFrame:
    """Return the earliest row for each fingerprint that is not in ``already_seen``.

    The window and anti join share one shuffle, before which Spark deduplicates within each task.
    """
    row_number = F.row_number().over(
        Window.partitionBy("fingerprint").orderBy("ingest_date")
    )
    earliest = df.withColumn("_delivery", row_number).where("_delivery = 1")
    return earliest.join(
        already_seen.select("fingerprint"), "fingerprint", "left_anti"
    ).select(*df.columns)


def summarize_duplicate_charges(billing: DataFrame) -> DataFrame:
    """Return the invoices that contain duplicate charges, with the cost those duplicates add."""
    invoice_key = ["billing_account_id", "invoice_month", "currency"]
    charges = (
        with_fingerprint(billing)
        .groupBy(
            "fingerprint", "billing_account_id", invoice_month(), "currency", "cost"
        )
        .agg(F.count("*").alias("deliveries"), exact_sum("cost").alias("billed"))
    )
    invoices = charges.groupBy(*invoice_key).agg(
        F.sum("deliveries").alias("row_count"),
        (F.sum("deliveries") - F.count("*")).alias("repeated_rows"),
        F.sum("billed").alias("billed_cost"),
        (F.sum("billed") - exact_sum("cost")).alias("repeated_cost"),
    )
    return cast_totals_to_double(invoices.where(F.col("repeated_rows") > 0))


def get_usage_intervals(billing: DataFrame) -> DataFrame:
    """Aggregate rows with a project, a SKU and a positive duration into one session per interval."""
    has_duration = F.col("usage_end_time") > F.col("usage_start_time")
    return (
        billing.where(has_duration)
        .select(
            project_id(),
            sku_id(),
            "currency",
            F.col("usage_start_time").alias("session_start"),
            F.col("usage_end_time").alias("session_end"),
            "cost",
        )
        .dropna(subset=["projectid", "sku_id"])
        .groupBy(*WORKLOAD_KEY, "session_start", "session_end")
        .agg(F.count("*").alias("row_count"), exact_sum("cost").alias("cost"))
    )


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each workload's overlapping or adjacent sessions into continuous runs.

    Also add a ``last_day`` date column, which Spark can use for data skipping on stored runs.
    """
    sum_cols = ["row_count", "cost"]
    runs = merge_intervals(
        sessions, WORKLOAD_KEY, "session_start", "session_end", sum_cols
    )
    return runs.withColumns(
        {
            "cost": F.col("cost").cast(MONEY_TYPE),
            "last_day": F.col("session_end").cast("date"),
        }
    )


def find_extendable_runs(runs: DataFrame, new_intervals: DataFrame) -> DataFrame:
    """Return the runs that overlap or adjoin the time range of their workload's new intervals."""
    time_ranges = new_intervals.groupBy(*WORKLOAD_KEY).agg(
        F.min("session_start").alias("earliest"), F.max("session_end").alias("latest")
    )
    # A single lower bound across all workloads lets the scan skip old runs.
    min_start_date = new_intervals.select(F.min("session_start").cast("date")).scalar()
    recent_runs = runs.where(F.col("last_day") >= min_start_date)
    overlaps = "session_end >= earliest AND session_start <= latest"
    return (
        null_safe_join(recent_runs, time_ranges, WORKLOAD_KEY)
        .where(overlaps)
        .select(*new_intervals.columns)
    )
