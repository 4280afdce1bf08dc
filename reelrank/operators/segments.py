"""User segmentation by k-means clustering of latent factors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, row_number, when

from reelrank.functions.ratings import DEFAULT_SEED
from reelrank.functions.vectors import squared_distance
from reelrank.operators.factors import DEFAULT_RANK, filter_valid_vectors
from reelrank.operators.joins import Lookup
from reelrank.runtime import checkpoint, map_concurrently, checkpoint_with_metrics


def cluster_users(
    user_factors: DataFrame,
    num_segments: int = 8,
    rank: int = DEFAULT_RANK,
    starts: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each user's k-means `segment` and squared `distance` to its centroid.

    Keeps the lowest-cost model out of `starts` initializations. Segments are numbered in order of
    their smallest user id, so the numbering does not depend on the model's cluster labels.
    """
    users, metrics = checkpoint_with_metrics(
        filter_valid_vectors(user_factors, rank).repartition("userid")
    )
    points = users.withColumn("point", array_to_vector("features"))
    if metrics["rows"] and num_segments > 1:
        estimators = [
            KMeans(
                k=num_segments,
                seed=seed + offset,
                featuresCol="point",
                predictionCol="cluster",
            )
            for offset in range(starts)
        ]
        models = map_concurrently(
            users.sparkSession, lambda kmeans: kmeans.fit(points), estimators
        )
        clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
            points
        )
    else:
        clustered = points.withColumn("cluster", lit(0))
    clustered = checkpoint(clustered.drop("point"))

    # K-means can return fewer clusters than requested. If so, move the vector farthest from its
    # centroid into a new cluster.
    while True:
        centroids = Lookup(_compute_centroids(clustered, rank), "cluster")
        assignments = centroids.join(clustered).withColumn(
            "distance", squared_distance("features", "centre", rank)
        )
        split_candidates = assignments.filter("mixed").orderBy(
            desc("distance"), "userid"
        )
        farthest = split_candidates.first() if centroids.rows < num_segments else None
        if farthest is None:
            return assignments.select("userid", "segment", "distance")
        is_farthest = col("features") == lit(farthest.features)
        cluster = when(is_farthest, num_segments + centroids.rows).otherwise(
            col("cluster")
        )
        clustered = clustered.withColumn("cluster", cluster)


def _compute_centroids(clustered: DataFrame, rank: int) -> DataFrame:
    """Return each cluster's `centre`, `segment` number and whether its vectors differ (`mixed`)."""
    means_sql = ", ".join(f"avg(features[{dim}])" for dim in range(rank))
    mixed_sql = " OR ".join(
        f"min(features[{dim}]) < max(features[{dim}])" for dim in range(rank)
    )
    return clustered.groupBy("cluster").agg(
        expr(f"array({means_sql}) AS centre"),
        expr(f"{mixed_sql} AS mixed"),
        (row_number().over(Window.orderBy(F.min("userid"))) - 1).alias("segment"),
    )
