"""Resample a corpus to target source proportions using only DataFrame operations.

To upsample a source by 1.4x, every document gets one guaranteed copy. The remaining 0.4 comes from
Pareto order sampling: each document is ranked by its random odds divided by its inclusion odds, and
the lowest-ranked documents are selected until the sample reaches its fixed size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallytree.errors import InputError
from tallytree.llm import corpus
from tallytree.llm.steps import outcome, materialize, with_running_total
from tallytree.operators.joins import null_safe_join, lookup

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightsFunction = Callable[[DataFrame], DataFrame]


def weights_from_table(weights_df: DataFrame) -> WeightsFunction:
    """Look up weights in a ``(source, weight)`` table. Unlisted sources are excluded from the mix."""
    source_weights = weights_df.groupBy("source").agg(F.sum("weight").alias("weight"))
    return lambda sources: null_safe_join(sources, source_weights, ["source"], "left")


def round_robin_weights(pattern: Sequence[float]) -> WeightsFunction:
    """Assign the weights in ``pattern`` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumns(
            {"unnamed": F.col("source").isNull(), "one": F.lit(1)}
        )
        numbered = with_running_total(flagged, ["one"], ["unnamed", "source"], "one")
        weight = F.lit([float(value) for value in pattern])[
            F.col("preceding") % len(pattern)
        ]
        return numbered.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def word_count() -> Column:
    """Return the number of words in the text column."""
    return F.regexp_count(corpus.text(), F.lit(corpus.WORD_PATTERN))


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    A budget of ``total`` times the corpus size is split across sources according to ``weights``.
    Each source is capped at ``max_copies`` times its own size, and any excess is redistributed to
    the others. ``size`` is the document size expression; use a constant 1 to sample by document
    count. ``preference`` maps that size to a positive multiplier on the document's inclusion odds.
    The default slightly favours longer documents.
    """

    weights: WeightsFunction
    total: float = 1.0
    max_copies: int = 2
    size: Column = field(default_factory=word_count)
    preference: Callable[[Column], Column] = lambda size: F.log(size + 2)
    seed: int = 0


def allocate_copies(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add per-document ``size`` and ``copies``, and per-source ``source_size`` and ``target``.

    Each source ends up within half a document of its target. Random draws are hashes of id and
    text, so they are stable across reruns and partitionings; duplicate rows share a draw and are
    sampled together. Null is treated as a regular source. Null or empty text has size 0, and a
    source with no size or no weight gets no copies. Empty input returns an empty result.

    Only sizes and draws are sorted. The full rows are then joined to a plan with one row per source.
    """
    allocated = _with_copy_counts(docs, config)
    added_cols = ["size", "source_size", "target", "copies"]
    input_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_cols
    ]
    return allocated.select(*input_cols, *added_cols)


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row unchanged, repeated by the copy count that ``allocate_copies`` assigns."""
    exploded_copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return (
        _with_copy_counts(docs, config).select("row", exploded_copies).select("row.*")
    )


def _with_copy_counts(docs: DataFrame, config: MixConfig) -> DataFrame:
    if config.total < 0 or config.max_copies < 1:
        raise InputError(
            "a mix needs a total of at least 0 and room for at least one copy"
        )
    draws = _with_random_draws(docs, config)
    plan = outcome(
        docs.sparkSession,
        lambda: _build_sampling_plan(materialize(draws.drop("row")), config),
    )
    # Wrap the join key in an array to make the join null-safe: nulls inside arrays compare equal.
    draws, plan = [df.withColumn("source", F.array("source")) for df in (draws, plan)]
    is_sampled = F.coalesce(_pareto_rank() <= F.col("last_rank"), F.lit(False))
    copies = F.col("certain") + is_sampled.cast("long")
    return lookup(draws, plan, ["source"]).withColumn("copies", copies)


def _with_random_draws(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each input row as a ``row`` struct with its source, size, preference and random odds."""
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), corpus.id_sort_key(), corpus.text()), 12
    )
    uniform = (hash_bits + 0.5) / float(2**52)
    size = F.coalesce(config.size.cast("long"), F.lit(0))
    return docs.select(
        F.struct("*").alias("row"),
        "source",
        size.alias("size"),
        config.preference(size).alias("preference"),
        (uniform / (1 - uniform)).alias("random_odds"),
    )


def _pareto_rank() -> Column:
    """Return random odds divided by inclusion odds, or infinity if the document cannot be sampled."""
    inclusion_odds = F.col("source_odds") * F.col("preference")
    return F.when(inclusion_odds > 0, F.col("random_odds") / inclusion_odds).otherwise(
        float("inf")
    )


def _build_sampling_plan(draws: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target, guaranteed copies (``certain``) and cutoff (``last_rank``)."""
    source_sizes = materialize(
        draws.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    fraction = rate - F.floor(rate)
    sources = _with_target_sizes(
        materialize(config.weights(source_sizes)), config
    ).withColumns({"certain": F.floor(rate), "source_odds": fraction / (1 - fraction)})
    sample_size = F.col("target") - F.col("certain") * F.col("source_size")
    ranked = (
        null_safe_join(draws, sources, ["source"])
        .groupBy(
            "source", sample_size.alias("sample_size"), _pareto_rank().alias("rank")
        )
        .agg(F.sum("size").alias("size"))
        .where(F.col("rank") < float("inf"))
    )
    rank_cutoffs = (
        with_running_total(ranked, ["source"], ["rank"], "size")
        .where("preceding + size / 2 < sample_size")
        .groupBy("source")
        .agg(F.max("rank").alias("last_rank"))
    )
    return null_safe_join(sources, rank_cutoffs, ["source"], "left")


def _with_target_sizes(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``target`` by water-filling, redistributing the excess of capped sources by weight."""
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    capacity = F.col("source_size") * config.max_copies
    size_per_weight = 0.0
    while True:
        is_capped = weight * size_per_weight >= capacity
        remaining_budget = F.sum("source_size") * config.total - F.sum(
            F.when(is_capped, capacity).otherwise(0)
        )
        next_size_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_size_per_weight is None or next_size_per_weight <= size_per_weight:
            return sources.withColumn(
                "target", F.least(weight * size_per_weight, capacity.cast("double"))
            )
        size_per_weight = next_size_per_weight
