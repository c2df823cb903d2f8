"""Cluster hosts by their failed compliance controls, so each cluster can share one hardening plan."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.learning.common import in_fixed_order, indexed_vectors
from riskloom.operators.joins import lookup
from riskloom.plans.compliance import get_latest_results
from riskloom.sources.tables import read_tables
from riskloom.storage.workspace import materialize

SEED = 17


def cluster_hosts(statuses: DataFrame, max_clusters: int = 8) -> DataFrame:
    """Assign hosts to at most `max_clusters` clusters using k-means on their failed controls.

    `statuses` has a `status` for each `host` and `control`. `squared_distance` is measured to the cluster centroid.
    """
    failures = materialize(
        statuses.selectExpr(
            "host", "IF(status = 'FAILED', control, NULL) AS control"
        ).distinct()
    )
    failure_counts = failures.groupBy("host").agg(
        F.count("control").alias("failed_controls")
    )
    profiles = materialize(
        failure_counts.join(indexed_vectors(failures, "host", "control"), "host")
    )
    distinct_profiles = profiles.groupBy("features").agg(
        F.count("*").alias("weight"), F.min("host").alias("host")
    )
    num_profiles = distinct_profiles.count()
    if num_profiles > 1:
        # KMeans fails if initialized with fewer than k distinct centroids, so cap k and increase initSteps.
        kmeans = KMeans(
            k=min(max_clusters, num_profiles),
            initSteps=5,
            seed=SEED,
            weightCol="weight",
            predictionCol="cluster_id",
        )
        assignments = kmeans.fit(
            in_fixed_order(distinct_profiles, num_profiles, "host")
        ).transform(profiles)
    else:
        assignments = profiles.withColumn("cluster_id", F.lit(0))
    return _with_distances(assignments.drop("features"), failures.dropna())


def host_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the audited hosts by their currently failing controls."""
    return cluster_hosts(
        get_latest_results(*read_tables(spark, data_dir, "audit_rows", "scans"))
    )


def _with_distances(hosts: DataFrame, failures: DataFrame) -> DataFrame:
    """Add each host's squared Euclidean distance to its cluster centroid.

    For a binary vector x and centroid m, |x - m|^2 = sum(x) - 2 * dot(x, m) + |m|^2, so only the nonzero entries
    are needed.
    """
    failures = failures.join(hosts, "host")
    cluster_sizes = hosts.groupBy("cluster_id").agg(F.count("*").alias("size"))
    centroids = (
        failures.groupBy("cluster_id", "control")
        .count()
        .join(cluster_sizes, "cluster_id")
    )
    centroids = materialize(
        centroids.selectExpr("cluster_id", "control", "count / size AS mean")
    )
    norms = centroids.groupBy("cluster_id").agg(F.expr("sum(mean * mean) AS norm"))
    dot_products = (
        failures.join(centroids, ["cluster_id", "control"])
        .groupBy("host")
        .agg(F.sum("mean").alias("product"))
    )
    terms = lookup(
        hosts.join(dot_products, "host", "left"), norms, ["cluster_id"], "left"
    ).fillna(0.0, ["product", "norm"])
    return terms.selectExpr(
        *hosts.columns,
        "abs(round(failed_controls - 2 * product + norm, 10)) AS squared_distance",
    )
