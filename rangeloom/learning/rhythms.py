"""Clustering of networks by their hour-of-day traffic distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    avg,
    broadcast,
    col,
    get,
    lit,
    sqrt,
    zip_with,
)

from rangeloom.functions.log_fields import hour_of_day
from rangeloom.learning.profiles import repartition_for_training, compute_feature_shares
from rangeloom.operators.access_log import parse_timed_requests

_HOURS = 24
_MOST_STARTS = 10


def _assign_clusters(profiles: DataFrame, k: int, seed: int) -> DataFrame:
    """Run k-means, retrying with a new seed if a cluster is empty; raise if all attempts fail.

    With at most ``k`` distinct profiles, each one is assigned its own cluster.
    """
    distinct_shares = [
        row.shares for row in profiles.select("shares").distinct().take(k + 1)
    ]
    if len(distinct_shares) <= k:
        position = array_position(lit(sorted(distinct_shares)), col("shares"))
        return profiles.withColumn("cluster_no", (position - 1).cast("int"))
    profiles = profiles.withColumn("features", array_to_vector("shares"))
    k_means = KMeans(k=k, initSteps=k + 1, maxIter=100, predictionCol="cluster_no")
    for attempt in range(_MOST_STARTS):
        model = k_means.setSeed(seed + attempt).fit(profiles)
        if min(model.summary.clusterSizes) > 0:
            return model.transform(profiles)
    raise RuntimeError(
        f"k-means left a cluster empty from {_MOST_STARTS} different starts"
    )


def cluster_hourly_profiles(
    log: DataFrame,
    ranges: DataFrame,
    *,
    clusters: int = 4,
    min_requests: int = 50,
    seed: int = 0,
) -> DataFrame:
    """Assign each network a ``cluster_no`` based on its share of requests per UTC hour.

    Networks with fewer than ``min_requests`` requests are excluded. ``distance`` is the Euclidean
    distance from a network's shares to its cluster centroid.
    """
    feature_indices = [hour_of_day("request_time")]
    shares = compute_feature_shares(
        parse_timed_requests(log), ranges, feature_indices, _HOURS, min_requests
    )
    profiles = repartition_for_training(shares)
    if profiles is None:
        clustered = shares.withColumn("cluster_no", lit(0))
    else:
        clustered = _assign_clusters(profiles, clusters, seed)
    centroid = array(*[avg(get("shares", hour)) for hour in range(_HOURS)])
    centroids = clustered.groupBy("cluster_no").agg(centroid.alias("mean"))
    squared_diffs = zip_with(
        "shares", "mean", lambda share, mean: F.pow(share - mean, 2)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there is only one centroid per cluster.
    return clustered.join(broadcast(centroids), "cluster_no").select(
        "network", "n_requests", "cluster_no", distance.alias("distance")
    )
