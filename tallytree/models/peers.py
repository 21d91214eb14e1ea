"""K-means clustering of projects into peer groups by service usage."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallytree.functions.billing import project_id, service_id
from tallytree.operators.joins import lookup
from tallytree.operators.ordered import with_row_number_and_lead
from tallytree.sources.scratch import materialize, new_scratch_path


def cluster_projects(
    billing: DataFrame, clusters: int = 6, seed: int = 1, num_partitions: int = 32
) -> DataFrame:
    """Return each project's ``cluster_id`` and its squared distance to the cluster centroid.

    A project's profile is the share of its billing rows for each service. Profiles are sparse, so
    any number of services is supported. Training data is hash-partitioned by project into
    ``num_partitions`` partitions; like ``seed``, that number affects centroid initialization.
    """
    usage_counts = billing.groupBy(project_id(), service_id()).count().dropna()
    row_count = F.sum("count").over(Window.partitionBy("projectid"))
    usage_with_totals = usage_counts.withColumn("row_count", row_count)
    shares = materialize(
        usage_with_totals.withColumn("share", F.col("count") / F.col("row_count"))
    )
    services = materialize(_index_services(shares.select("service_id").distinct()))
    if not (num_services := services.count()):
        placeholder_columns = {"cluster_id": F.lit(0), "squared_distance": F.lit(0.0)}
        return shares.select("projectid", "row_count").withColumns(placeholder_columns)

    profiles = _build_feature_vectors(
        lookup(shares, services, ["service_id"]), num_services
    )
    training = profiles.repartition(num_partitions, "projectid").sortWithinPartitions(
        "projectid"
    )
    model = KMeans(k=clusters, seed=seed, maxIter=50, predictionCol="cluster_id").fit(
        training
    )
    return _with_centroid_distance(
        materialize(model.transform(profiles).drop("features")), shares
    )


def _index_services(services: DataFrame) -> DataFrame:
    """Assign each service a zero-based ``index`` in hash order."""
    with_sort_key = services.withColumn(
        "order", F.struct(F.hash("service_id"), "service_id")
    )
    numbered = with_row_number_and_lead(
        with_sort_key, [], "order", F.shiftright(F.hash("service_id"), 22)
    )
    return numbered.select(
        "service_id", (F.col("place") - 1).cast("int").alias("index")
    )


def _build_feature_vectors(shares: DataFrame, num_features: int) -> DataFrame:
    """Collect each project's shares into the sparse vector ``features``.

    Spark SQL cannot construct ML vectors, so this writes the underlying struct to Parquet and reads
    it back as ``VectorUDT``.
    """
    entries = F.sort_array(F.collect_list(F.struct("index", "share")))
    sparse_vector = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(num_features).alias("size"),
        entries["index"].alias("indices"),
        entries["share"].alias("values"),
    )
    spark = shares.sparkSession
    path = new_scratch_path(shares.sparkSession)
    shares.groupBy("projectid").agg(sparse_vector.alias("features")).write.parquet(path)
    schema = StructType().add("projectid", "string").add("features", VectorUDT())
    return spark.read.schema(schema).parquet(path)


def _with_centroid_distance(assignments: DataFrame, shares: DataFrame) -> DataFrame:
    """Compute each project's squared distance to its cluster centroid.

    Centroids are recomputed from the final assignments, since the fitted ones are only approximate.
    """
    shares = shares.join(assignments, "projectid")
    cluster_sizes = assignments.groupBy("cluster_id").agg(
        F.count("*").alias("projects")
    )
    totals = shares.groupBy("cluster_id", "service_id").agg(
        F.sum("share").alias("total")
    )
    mean = F.expr("total / projects").alias("mean")
    centroids = lookup(totals, cluster_sizes, ["cluster_id"]).select(
        "cluster_id", "service_id", mean
    )
    centroids = materialize(centroids)
    squared_norms = centroids.groupBy("cluster_id").agg(
        F.sum(F.col("mean") ** 2).alias("squared_length")
    )
    # Services the project does not use contribute the remainder of the centroid's squared norm.
    unused_contribution = F.greatest(
        F.max("squared_length") - F.sum(F.col("mean") ** 2), F.lit(0.0)
    )
    return (
        lookup(
            shares,
            centroids.join(squared_norms, "cluster_id"),
            ["cluster_id", "service_id"],
        )
        .groupBy("projectid", "row_count", "cluster_id")
        .agg(
            (F.sum((F.col("share") - F.col("mean")) ** 2) + unused_contribution).alias(
                "squared_distance"
            )
        )
    )
