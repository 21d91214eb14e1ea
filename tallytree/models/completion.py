"""Imputation of missing member offer scores using factor analysis.

A member's scores are modelled as each offer model's mean, plus a few latent factors, plus noise.
Fitting uses distributed expectation maximisation (EM): the E-step infers each member's factors from
the models' loadings, and the M-step refits each model's loadings from sums over its members. Both
remain DataFrames, and the sums use partial aggregation, so a model that scores every member does
not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallytree.functions.maps import collect_map
from tallytree.functions.money import round_to_micros
from tallytree.operators.joins import blocked_cross_join, lookup
from tallytree.operators.offers import get_numeric_scores
from tallytree.sources.scratch import materialize

_FIT_ITERATIONS = 10
# Lower bound on a model's noise variance, as a fraction of the average variance.
_MIN_NOISE_SHARE = 0.1
# Input scores are unbounded, so cap them to keep sums of squares from overflowing.
_MAX_SCORE = 1e100


def impute_scores(
    scores: DataFrame, factors: int = 4, hold_out_every: int = 10
) -> DataFrame:
    """Return a ``predicted`` score for each pair of trained member and model with no training score.

    Scores whose ``seq`` is a multiple of ``hold_out_every`` are excluded from training and returned
    as ``held_out`` for evaluation. Predictions are clipped to the range of the training scores.
    """
    is_held_out = F.col("seq") % hold_out_every == 0
    numeric_scores = materialize(get_numeric_scores(scores))
    training = numeric_scores.where(~is_held_out).withColumn(
        "value", F.least("score", F.lit(_MAX_SCORE))
    )
    means = materialize(training.groupBy("modelcode").agg(F.avg("value").alias("mean")))
    centred = lookup(training, means, ["modelcode"]).withColumn(
        "residual", F.expr("value - mean")
    )
    stats = centred.agg(F.min("score"), F.max("score"), F.stddev_pop("residual"))
    min_score, max_score, residual_stddev = stats.first()
    residuals = centred.withColumn(
        "residual", F.col("residual") / (residual_stddev or 1)
    )

    models = _initialize_loadings(means, factors)
    for _ in range(_FIT_ITERATIONS):
        models = materialize(
            _refit_loadings(_infer_member_factors(residuals, models, factors), factors)
        )

    member_scores = numeric_scores.groupBy("id_no").agg(
        F.collect_list(F.when(~is_held_out, F.col("modelcode"))).alias("trained"),
        collect_map(F.when(is_held_out, F.col("modelcode")), "score").alias("held_out"),
    )
    members = (
        _infer_member_factors(residuals, models, factors)
        .select("id_no", "personal")
        .join(member_scores, "id_no")
    )
    predicted_residual = sum(
        F.col("personal")[index] * F.col("loadings")[index] for index in range(factors)
    )
    predicted = round_to_micros(
        F.col("mean") + F.lit(residual_stddev) * predicted_residual
    )
    return (
        blocked_cross_join(
            members, models.join(means, "modelcode"), "modelcode", block_rows=1024
        )
        .where(~F.array_contains("trained", F.col("modelcode")))
        .select(
            "id_no",
            "modelcode",
            F.col("held_out")[F.col("modelcode")].alias("held_out"),
            F.least(F.greatest(predicted, F.lit(min_score)), F.lit(max_score)).alias(
                "predicted"
            ),
        )
    )


def _initialize_loadings(means: DataFrame, factors: int) -> DataFrame:
    """Initialize the first loading to a constant and the rest from a hash of the model code."""
    hashed_loadings = [
        F.hash("modelcode", F.lit(index)) / 2.0**32 for index in range(1, factors)
    ]
    loadings = F.array(F.lit(0.5), *hashed_loadings).alias("loadings")
    return means.select("modelcode", loadings, F.lit(_MIN_NOISE_SHARE).alias("noise"))


def _infer_member_factors(
    residuals: DataFrame, models: DataFrame, factors: int
) -> DataFrame:
    """E-step: return each member's ``scored`` models and posterior factor mean and second moments."""
    loading, noise = F.col("loadings"), F.col("noise")
    index_pairs = [divmod(flat_index, factors) for flat_index in range(factors**2)]
    precision = [
        F.sum(loading[row] * loading[column] / noise) for row, column in index_pairs
    ]
    weighted_residuals = [
        F.sum(loading[row] * F.col("residual") / noise) for row in range(factors)
    ]
    solved = (
        lookup(residuals, models, ["modelcode"])
        .groupBy("id_no")
        .agg(
            F.collect_list(F.struct("modelcode", "residual")).alias("scored"),
            F.array(precision).alias("matrix"),
            F.array(weighted_residuals).alias("vector"),
        )
        .withColumn("solved", _make_linear_solver(factors)("matrix", "vector"))
    )
    mean = F.col("solved.solution")
    covariance = F.col("solved.inverse")
    moments = F.array(
        [
            covariance[flat_index] + mean[i] * mean[j]
            for flat_index, (i, j) in enumerate(index_pairs)
        ]
    )
    return solved.select(
        "id_no", "scored", mean.alias("personal"), moments.alias("moments")
    )


def _refit_loadings(members: DataFrame, factors: int) -> DataFrame:
    """M-step: refit each model's ``loadings`` and its residual variance, ``noise``."""
    residual = F.col("residual")
    member_factors = F.col("personal")
    solved = (
        members.select("personal", "moments", F.inline("scored"))
        .groupBy("modelcode")
        .agg(
            F.array(
                [
                    F.sum(F.col("moments")[flat_index])
                    for flat_index in range(factors**2)
                ]
            ).alias("matrix"),
            F.array(
                [F.sum(member_factors[row] * residual) for row in range(factors)]
            ).alias("vector"),
            F.sum(residual * residual).alias("squares"),
            F.count("*").alias("members"),
        )
        .withColumn(
            "loadings", _make_linear_solver(factors)("matrix", "vector")["solution"]
        )
    )
    explained = sum(
        F.col("loadings")[index] * F.col("vector")[index] for index in range(factors)
    )
    noise = F.greatest(
        (F.col("squares") - explained) / F.col("members"), F.lit(_MIN_NOISE_SHARE)
    )
    return solved.select("modelcode", "loadings", noise.alias("noise"))


def _make_linear_solver(size: int) -> Callable[[str, str], Column]:
    """Build a UDF that returns the ``inverse`` of ``matrix + I`` and its product with ``vector``."""

    def solve(matrices: pa.Array, vectors: pa.Array) -> pa.Array:
        matrix_batch = matrices.flatten().to_numpy().reshape(-1, size, size)
        inverse = np.linalg.inv(matrix_batch + np.eye(size))
        solution = inverse @ vectors.flatten().to_numpy().reshape(-1, size, 1)
        row_offsets = np.arange(len(inverse) + 1, dtype=np.int32)
        offsets_and_values = [
            (row_offsets * size**2, inverse.ravel()),
            (row_offsets * size, solution.ravel()),
        ]
        list_arrays = [pa.ListArray.from_arrays(*pair) for pair in offsets_and_values]
        return pa.StructArray.from_arrays(list_arrays, ["inverse", "solution"])

    return F.arrow_udf(solve, "inverse array<double>, solution array<double>")
