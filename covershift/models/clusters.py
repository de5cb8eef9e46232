"""K-means clustering of counties by change profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covershift.functions.arrays import array_sum
from covershift.operators.legend import ClassAxis, is_change
from covershift.session import materialize


def cluster_profiles(profiles: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Cluster the output of ``change_profiles`` with k-means and add ``cluster_no``.

    Produces fewer than ``k`` clusters only if there are fewer than ``k`` distinct profiles.
    """
    points = materialize(
        profiles.withColumn("features", array_to_vector(F.col("shares")))
    )
    if points.isEmpty():
        return points.withColumn("cluster_no", F.lit(0))
    kmeans = KMeans(k=k, predictionCol="cluster_no", seed=seed, tol=1e-3)
    model = kmeans.fit(points)
    if 0 in model.summary.clusterSizes:
        # The default initialisation can miss rare profiles. Each extra init step finds another.
        model = kmeans.setInitSteps(k).fit(points)
    return model.transform(points)


def cluster_means(clustered: DataFrame) -> DataFrame:
    """Compute each cluster's size (``n_units``) and centroid (``mean``)."""
    return clustered.groupBy("cluster_no").agg(
        F.count("*").alias("n_units"),
        vector_to_array(Summarizer.mean(F.col("features"))).alias("mean"),
    )


def labelled_means(centroids: DataFrame, axis: ClassAxis) -> DataFrame:
    """Explode the output of ``cluster_means`` to one row per cluster and transition."""
    return (
        centroids.select("*", F.posexplode("mean").alias("slot", "mean_share"))
        .withColumns(axis.pair_at(F.col("slot")))
        .where(is_change())
        .select("cluster_no", "n_units", *axis.pair_labels(), "mean_share")
    )


def cluster_distances(clustered: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each county's cluster and its Euclidean ``distance`` from the centroid."""
    squared_diffs = F.zip_with(
        "shares", "mean", lambda x, mean: (x - mean) * (x - mean)
    )
    return clustered.join(centroids, "cluster_no").select(
        "unit_id",
        F.col("pixels").alias("changed_pixels"),
        "cluster_no",
        F.sqrt(array_sum(squared_diffs, "double")).alias("distance"),
    )
