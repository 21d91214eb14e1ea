"""Offer ranking, audience selection and drift detection based on the latest model scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallytree.functions.money import safe_divide
from tallytree.operators.joins import lookup
from tallytree.operators.members import get_latest_values, extract_stored_strings
from tallytree.operators.ordered import with_preceding_total
from tallytree.sources.scratch import materialize

PLAIN_NUMBER_PATTERN = r"\A[0-9]+(\.[0-9]+)?\z"

# Scores are ranked in log-scale buckets; this is the number of buckets per factor of e.
_NUM_SCORE_BUCKETS = 256


def get_numeric_scores(scores: DataFrame) -> DataFrame:
    """Return each member's latest ``score`` per model, with its ``seq``.

    The row is dropped if the latest value is not a plain number, such as an error message.
    """
    latest = get_latest_values(scores.dropna(subset=["modelcode", "r_bb"]))
    return latest.where(F.col("latest.r_bb").rlike(PLAIN_NUMBER_PATTERN)).select(
        "id_no",
        "modelcode",
        F.col("latest.r_bb").try_cast("double").alias("score"),
        "latest.seq",
    )


def get_top_offers(scores: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each member's highest-scoring models, breaking ties by ascending model code."""
    rank_window = Window.partitionBy("id_no").orderBy(F.desc("score"), "modelcode")
    return (
        get_numeric_scores(scores)
        .select(
            "id_no",
            F.row_number().over(rank_window).alias("place"),
            "modelcode",
            "score",
        )
        .where(F.col("place") <= top_n)
    )


def build_audiences(scores: DataFrame, num_tiles: int = 10) -> DataFrame:
    """Select the top ``1 / num_tiles`` of each model's members, including ties at the cutoff.

    There are few models and very many members, so members are never sorted. Exact ranks are
    computed from the member count per distinct score and joined back.
    """
    members = materialize(get_numeric_scores(scores).drop("seq"))
    counts = members.groupBy("modelcode", "score").agg(F.count("*").alias("members"))
    ranks = with_preceding_total(
        counts, ["modelcode"], F.desc("score"), "members", _score_bucket()
    )
    top_scores = ranks.where(F.col("preceding") * num_tiles < F.col("total")).select(
        "modelcode",
        "score",
        (F.col("preceding") + 1).alias("score_rank"),
        F.col("total").alias("scored_members"),
    )
    return lookup(members, top_scores, ["modelcode", "score"], "inner").select(
        "modelcode", "id_no", "score", "score_rank", "scored_members"
    )


def compute_score_drift(scores: DataFrame, cells: DataFrame) -> DataFrame:
    """Compare each model's latest score distribution with the one in the stored documents.

    ``max_gap`` is the exact Kolmogorov-Smirnov distance between the two, null if either is empty.
    It is computed from the member count per distinct score, so members are never sorted.
    """
    stored = extract_stored_strings(cells).where(
        F.col("r_bb").rlike(PLAIN_NUMBER_PATTERN)
    )
    old = stored.select(
        "modelcode", F.col("r_bb").try_cast("double").alias("score"), F.lit("old")
    )
    new = get_numeric_scores(scores).select(
        "modelcode", "score", F.lit("new").alias("side")
    )
    sides = ["old", "new"]
    by_score = new.union(old).groupBy("modelcode", "score")
    count_exprs = [F.count_if(F.col("side") == side).alias(side) for side in sides]
    counts = materialize(by_score.agg(*count_exprs))

    def mean_score(side: str) -> Column:
        weighted_sum = F.sum(F.when(F.col(side) > 0, F.col(side) * F.col("score")))
        return F.try_divide(weighted_sum, F.sum(side))

    model_stats = materialize(
        counts.groupBy("modelcode").agg(
            *[F.sum(side).alias(f"{side}_count") for side in sides],
            *[mean_score(side).alias(f"{side}_mean") for side in sides],
        )
    )
    # Scale both distributions to integers so that their cumulative difference is exact.
    old_count, new_count = (
        F.col(f"{side}_count").cast("decimal(18,0)") for side in sides
    )
    deltas = lookup(counts, model_stats, ["modelcode"]).withColumn(
        "step", F.col("old") * new_count - F.col("new") * old_count
    )
    cdf_diffs = with_preceding_total(
        deltas, ["modelcode"], F.desc("score"), "step", _score_bucket()
    )
    ks_distance = safe_divide(F.max(F.abs("preceding")), old_count * new_count)
    return cdf_diffs.groupBy(*model_stats.columns).agg(ks_distance.alias("max_gap"))


def _score_bucket() -> Column:
    """Return a log-scale bucket number that is non-decreasing in descending score order."""
    return -F.rint(
        F.coalesce(F.log("score"), F.lit(float("-inf"))) * _NUM_SCORE_BUCKETS
    )
