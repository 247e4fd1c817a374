"""K-means clustering of commodities by their price movement profiles."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, lit

from shelfgap.functions.vectors import squared_distance

log = logging.getLogger(__name__)

CLUSTER_COUNT = 8
MAX_ITERATIONS = 200
SEED = 1


def assign_clusters(
    profiles: DataFrame, cluster_count: int = CLUSTER_COUNT
) -> DataFrame:
    """Fit k-means and add `cluster_id`. Some ids are unused if there are fewer distinct profiles than clusters."""
    if profiles.isEmpty():
        return profiles.withColumn("cluster_id", lit(0).cast("long"))
    vectors = profiles.withColumn("features", array_to_vector(col("profile")))
    # Spark's block solver fails when it finds fewer distinct initial centroids than clusters.
    model = KMeans(
        k=cluster_count, maxIter=MAX_ITERATIONS, seed=SEED, solver="row"
    ).fit(vectors)
    if model.summary.numIter >= MAX_ITERATIONS:
        log.warning(
            "k-means was stopped after %d iterations; its clusters may still improve.",
            MAX_ITERATIONS,
        )
    return model.transform(vectors).select(
        *profiles.columns, col("prediction").cast("long").alias("cluster_id")
    )


def cluster_centres(assignments: DataFrame) -> DataFrame:
    """Compute each cluster's member count and centroid (mean profile)."""
    centre = vector_to_array(Summarizer.mean(array_to_vector(col("profile"))))
    return assignments.groupBy("cluster_id").agg(
        count("*").alias("member_count"), centre.alias("centre")
    )


def with_distances(assignments: DataFrame, centres: DataFrame) -> DataFrame:
    """Compute each commodity's squared distance to its cluster centroid, broadcasting the small `centres` table."""
    distance = squared_distance(col("profile"), col("centre")).alias("squared_distance")
    return assignments.join(broadcast(centres), "cluster_id").select(
        "commodity", "change_count", "cluster_id", distance
    )
