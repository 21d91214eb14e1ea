"""Classification of project environments from usage patterns.

Production runs around the clock, development in office hours and tests at night. A naive Bayes
model learns these patterns from the projects that already have an ``env`` label.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallytree.functions.billing import project_id
from tallytree.functions.maps import collect_map
from tallytree.operators.label_audit import label_value, get_project_resources
from tallytree.schemas import SHEET_COLUMNS
from tallytree.sources.scratch import materialize

ENV_KEY = "env"

# Start offsets of the four feature groups, then the vector size. A billing row counts once in each.
_HOUR = 0
_WEEKDAY = 25
_SERVICE = 32
_MAGNITUDE = 64
_SLOTS = 80
# Cap a project's time features at this many rows' weight so no large project dominates its class.
_MAX_WEIGHT = 30.0


def predict_environments(billing: DataFrame, resources: DataFrame) -> DataFrame:
    """Return a ``predicted_env`` and its ``confidence`` for every billed project.

    Labelled projects whose ID ends in a digit are held out as a test set.
    """
    actual_env = F.nullif(label_value(ENV_KEY), F.lit(""))
    data_split = (
        F.when(actual_env.isNull(), "unlabelled")
        .when(F.col("projectid").rlike(r"[0-9]\z"), "test")
        .otherwise("train")
    )
    project_labels = get_project_resources(resources).select(
        "projectid", data_split.alias("data_split"), actual_env.alias("actual_env")
    )
    projects = materialize(
        project_labels.join(_build_usage_features(billing), "projectid")
    )
    projects = projects.withColumn("features", array_to_vector(F.col("pattern")))
    training = projects.where(F.col("data_split") == "train")

    indexer = StringIndexer(inputCol="actual_env", outputCol="label").fit(training)
    if not indexer.labels:
        predicted = F.lit(None).cast("string")
        confidence = F.lit(None).cast("double")
    else:
        projects = NaiveBayes().fit(indexer.transform(training)).transform(projects)
        predicted = F.lit(indexer.labels)[F.col("prediction").cast("int")]
        confidence = F.round(F.array_max(vector_to_array(F.col("probability"))), 6)
    return projects.select(
        *project_labels.columns,
        predicted.alias("predicted_env"),
        confidence.alias("confidence"),
    )


def to_label_requests(predictions: DataFrame, min_confidence: float = 0.0) -> DataFrame:
    """Convert predictions for unlabelled projects to label requests.

    Values containing a colon cannot be represented in a sheet and are skipped.
    """
    columns = dict.fromkeys(SHEET_COLUMNS, F.lit("")) | {
        "projectid": F.col("projectid"),
        "resource": F.lit("project"),
        "label": F.concat(F.lit(f"{ENV_KEY}:"), "predicted_env"),
    }
    eligible_predictions = predictions.where(
        (F.col("data_split") == "unlabelled")
        & (F.col("confidence") >= min_confidence)
        & ~F.col("predicted_env").contains(":")
    )
    return eligible_predictions.select(
        [value.alias(name) for name, value in columns.items()]
    )


def _build_usage_features(billing: DataFrame) -> DataFrame:
    """Build per-project histograms of billing rows by hour, weekday, service and cost magnitude."""
    start = F.col("usage_start_time")
    is_hourly = F.col("usage_end_time") - start <= F.expr("INTERVAL 1 HOUR")
    magnitude = F.least(
        F.log2(F.abs("cost") + 1).cast("int"), F.lit(_SLOTS - _MAGNITUDE - 1)
    )
    feature_indices = F.array(
        _HOUR + F.when(is_hourly, F.hour(start)).otherwise(24),
        _WEEKDAY + F.weekday(start),
        _SERVICE + F.pmod(F.hash("service.id"), F.lit(_MAGNITUDE - _SERVICE)),
        _MAGNITUDE + magnitude,
    )
    counts = (
        billing.select(project_id(), F.explode(feature_indices).alias("slot"))
        .groupBy("projectid", "slot")
        .count()
        .groupBy("projectid")
        .agg(
            collect_map("slot", "count").alias("counts"),
            F.sum(F.when(F.col("slot") < _WEEKDAY, F.col("count"))).alias("rows"),
        )
    )

    def compute_feature(index: Column) -> Column:
        # Services and prices repeat across rows, so weight them as a single observation.
        weight = F.when(
            index < _SERVICE, F.least("rows", F.lit(_MAX_WEIGHT))
        ).otherwise(1.0)
        return F.coalesce(F.col("counts")[index], F.lit(0)) / F.col("rows") * weight

    features = F.transform(F.sequence(F.lit(0), F.lit(_SLOTS - 1)), compute_feature)
    return counts.select("projectid", features.alias("pattern"))
