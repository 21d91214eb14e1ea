"""Skew-resistant window operations that split keys into blocks so no task sorts a whole hot key.

``block`` must be an expression that is non-decreasing in the sort order, such as a timestamp's day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallytree.functions.money import sum_partial_totals
from tallytree.operators.joins import hot_key_shares, null_safe_join


def find_run_starts(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    block: Column,
) -> DataFrame:
    """Return the first row of each run of equal values, with the ``previous`` run's value.

    ``value`` must be non-null and ``order`` unique within a key. Most rows have their predecessor
    in the same block, so only the first and last row of each block are compared across blocks.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    prev_value = F.lag(value).over(block_window)
    next_value = F.lead(value).over(block_window)
    is_boundary = F.col("_at_edge")
    boundary_window = Window.partitionBy(
        *keys, F.when(~is_boundary, F.col("_block"))
    ).orderBy(*order)
    is_run_start = ~F.equal_null("previous", value)
    return (
        rows.withColumn("_block", block)
        .withColumns(
            {
                "previous": prev_value,
                "_at_edge": prev_value.isNull() | next_value.isNull(),
            }
        )
        .where(is_run_start | is_boundary)
        .withColumn(
            "previous", F.coalesce("previous", F.lag(value).over(boundary_window))
        )
        .where(is_run_start)
        .drop("_block", "_at_edge")
    )


def with_row_number_and_lead(
    rows: DataFrame, keys: Sequence[str], order: str, block: Column
) -> DataFrame:
    """Add ``place``, the 1-based row number within the key, and ``next``, the lead of ``order``.

    ``order`` must be unique within a key. The per-key window sorts only one summary row per block.
    """
    rows = rows.withColumn("_block", block)
    key_window = Window.partitionBy(*keys).orderBy("_block")
    block_stats = (
        rows.groupBy(*keys, "_block")
        .agg(F.count("*").alias("_size"), F.min(order).alias("_first"))
        .select(
            *keys,
            "_block",
            (F.sum("_size").over(key_window) - F.col("_size")).alias("_before_block"),
            F.lead("_first").over(key_window).alias("_after_block"),
        )
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(order)
    new_cols = {
        "place": F.col("_before_block") + F.row_number().over(block_window),
        "next": F.coalesce(F.lead(order).over(block_window), "_after_block"),
    }
    return (
        null_safe_join(rows, block_stats, [*keys, "_block"])
        .withColumns(new_cols)
        .drop("_block", "_before_block", "_after_block")
    )


def with_preceding_total(
    rows: DataFrame, keys: Sequence[str], order: Column, amount: str, block: Column
) -> DataFrame:
    """Add ``preceding``, the exclusive running sum of ``amount`` per key, and the key's ``total``.

    ``order`` must be unique within a key.
    """
    rows = rows.withColumn("_block", block)
    key_window = Window.partitionBy(*keys)
    block_stats = (
        rows.groupBy(*keys, "_block")
        .agg(F.sum(amount).alias("_sum"))
        .select(
            *keys,
            "_block",
            (F.sum("_sum").over(key_window.orderBy("_block")) - F.col("_sum")).alias(
                "_before_block"
            ),
            F.sum("_sum").over(key_window).alias("total"),
        )
    )
    block_running_sum = F.sum(amount).over(
        Window.partitionBy(*keys, "_block").orderBy(order)
    )
    return (
        null_safe_join(rows, block_stats, [*keys, "_block"])
        .withColumn(
            "preceding", F.col("_before_block") + block_running_sum - F.col(amount)
        )
        .drop("_block", "_before_block")
    )


def merge_intervals(
    rows: DataFrame, keys: Sequence[str], start: str, end: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's overlapping or adjacent intervals, summing ``sum_cols``.

    Splitting a key by day takes six shuffles, so only hot keys are split; the rest take one
    shuffle. Both paths give the same result. Hot key detection also scans ``rows``, so it is best
    to materialize them first.
    """
    hot_key_hashes = list(hot_key_shares(rows, keys))
    is_hot = F.xxhash64(*keys).isin(hot_key_hashes)
    merged = _sweep_intervals(
        rows.where(~is_hot), keys, start, end, sum_partial_totals(*sum_cols)
    ).drop("_opens")
    if not hot_key_hashes:
        return merged
    return merged.unionByName(
        _merge_intervals_by_day(rows.where(is_hot), keys, start, end, sum_cols)
    )


def _merge_intervals_by_day(
    rows: DataFrame, keys: Sequence[str], start: str, end: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge intervals in two passes: first within each start day, then across days.

    At most two of a day's results can merge with those of other days: the one that continues an
    interval from an earlier day, and the one that ends last.
    """
    day_keys = [*keys, "_day"]
    agg_exprs = [*sum_partial_totals(*sum_cols), F.max("_last_end").alias("_last_end")]
    rows = rows.withColumn("_day", F.col(start).cast("date"))
    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    day_ends = rows.groupBy(*day_keys).agg(F.max(end).alias("_last_end"))
    day_ends = day_ends.withColumn(
        "_carried", F.max("_last_end").over(prior_days_window)
    )
    daily = _sweep_intervals(
        null_safe_join(rows, day_ends, day_keys),
        day_keys,
        start,
        end,
        agg_exprs,
        "_carried",
    )
    is_final = F.isnotnull("_opens") & (F.col(end) < F.col("_last_end"))
    regrouped = daily.withColumn("_day", F.when(is_final, F.col("_day")))
    return _sweep_intervals(regrouped, day_keys, start, end, agg_exprs).drop(
        "_day", "_opens", "_last_end"
    )


def _sweep_intervals(
    rows: DataFrame,
    groups: Sequence[str],
    start: str,
    end: str,
    agg_exprs: Sequence[Column],
    prior_end_col: str | None = None,
) -> DataFrame:
    """Merge each group's intervals into contiguous runs and aggregate them with ``agg_exprs``.

    ``_opens`` is the start of the interval that begins the run. ``prior_end_col`` holds the latest
    end of the intervals before the group. An interval that starts at or before it does not begin a
    run, so ``_opens`` is null for the run that continues those earlier intervals.
    """
    window = Window.partitionBy(*groups).orderBy(start)
    max_prior_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    if prior_end_col is not None:
        max_prior_end = F.greatest(max_prior_end, prior_end_col)
    run_start = F.when(
        F.coalesce(F.col(start) > max_prior_end, F.lit(True)), F.col(start)
    )
    return (
        rows.withColumn("_opens", run_start)
        .withColumn("_opens", F.max("_opens").over(window))
        .groupBy(*groups, "_opens")
        .agg(F.min(start).alias(start), F.max(end).alias(end), *agg_exprs)
    )
