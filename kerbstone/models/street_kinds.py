"""Cluster streets by their hourly ticket distribution."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.concurrency import run_concurrently
from kerbstone.plans.hotspots.streets import count_hourly_tickets
from kerbstone.scratch import materialize_measured

# A poor initialization can waste a cluster on a few outliers and merge two real clusters.
_NUM_INITS = 3


def cluster_streets(
    tickets: DataFrame, num_clusters: int = 4, min_tickets: int = 20, seed: int = 0
) -> DataFrame:
    """Cluster streets with at least `min_tickets` using k-means on their 24 hourly ticket shares.

    `squared_distance` is measured to the unweighted mean of the street's cluster.
    """
    shares = F.transform("by_hour", lambda count: count / F.col("ticket_count")).alias(
        "shares"
    )
    eligible_streets = count_hourly_tickets(tickets).filter(
        F.col("ticket_count") >= min_tickets
    )
    profiles, metrics = materialize_measured(
        eligible_streets.select("street_name", "ticket_count", shares),
        "street-profiles",
        streets=F.count("*"),
    )
    if metrics["streets"]:
        features = profiles.withColumn("features", array_to_vector(F.col("shares")))
        assignments = _fit_best_model(features, num_clusters, seed).transform(features)
    else:
        assignments = profiles.withColumn("cluster_id", F.lit(0))

    # Recompute the centroids, since the model's own predate its final cluster assignment.
    means_sql = ", ".join(f"avg(shares[{hour}])" for hour in range(24))
    centroids = assignments.groupBy("cluster_id").agg(
        F.expr(f"array({means_sql})").alias("centre")
    )
    squared_diffs = F.zip_with(
        "shares", "centre", lambda share, mean: (share - mean) ** 2
    )
    squared_distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    return assignments.join(F.broadcast(centroids), "cluster_id").select(
        "street_name",
        "ticket_count",
        "cluster_id",
        squared_distance.alias("squared_distance"),
    )


def _fit_best_model(features: DataFrame, num_clusters: int, seed: int) -> KMeansModel:
    # The block solver fails when there are fewer distinct profiles than clusters.
    estimators = [
        KMeans(
            k=num_clusters, seed=seed + offset, solver="row", predictionCol="cluster_id"
        )
        for offset in range(_NUM_INITS)
    ]
    models = run_concurrently(
        features.sparkSession, [partial(kmeans.fit, features) for kmeans in estimators]
    )
    return min(models, key=lambda model: model.summary.trainingCost)
