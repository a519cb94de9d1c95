"""Cluster zones by their hourly pickup distribution."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit

from farehouse.functions.predicates import all_not_null
from farehouse.schemas import PICKUP_TIME
from farehouse.session import checkpoint, materialize_with_metrics, run_concurrently

HOURS = range(24)
NUM_RESTARTS = 6


def build_hourly_profiles(trips: DataFrame, min_trips: int = 30) -> DataFrame:
    """Return ``trip_count`` and ``profile`` (share of trips by hour) per pickup zone with at least ``min_trips``."""
    shares_sql = ", ".join(
        f"sum(IF(hour_no = {hour}, count, 0)) / sum(count)" for hour in HOURS
    )
    return (
        trips.filter(all_not_null("pulocationid", PICKUP_TIME))
        .groupBy("pulocationid", F.hour(PICKUP_TIME).alias("hour_no"))
        .count()
        .groupBy("pulocationid")
        .agg(
            F.sum("count").alias("trip_count"), expr(f"array({shares_sql}) AS profile")
        )
        .filter(col("trip_count") >= min_trips)
    )


def cluster_zones(
    trips: DataFrame,
    num_clusters: int = 4,
    min_trips: int = 30,
    num_partitions: int = 8,
) -> DataFrame:
    """Return each zone's cluster, labelled by its smallest zone ID, and the zone's distance to the centroid.

    Training always uses ``num_partitions`` partitions, regardless of the number of profiles.
    """
    profiles, metrics = materialize_with_metrics(
        build_hourly_profiles(trips, min_trips), checkpoint, zones=count("*")
    )
    if metrics["zones"]:
        model = _fit_best_kmeans(profiles, num_clusters, num_partitions)
        assignments = model.transform(
            profiles.withColumn("features", array_to_vector("profile"))
        )
    else:
        assignments = profiles.withColumn("prediction", lit(0))
    means_sql = ", ".join(f"avg(profile[{hour}])" for hour in HOURS)
    centroids = assignments.groupBy("prediction").agg(
        F.min("pulocationid").alias("cluster_id"), expr(f"array({means_sql}) AS centre")
    )
    squared_distance_sql = " + ".join(
        f"pow(profile[{hour}] - centre[{hour}], 2)" for hour in HOURS
    )
    # Safe to broadcast: there is one centroid per cluster, regardless of the number of zones.
    with_centroids = assignments.join(broadcast(centroids), "prediction")
    return with_centroids.selectExpr(
        "pulocationid",
        "trip_count",
        "cluster_id",
        f"sqrt({squared_distance_sql}) AS centre_distance",
    )


def _fit_best_kmeans(
    profiles: DataFrame, num_clusters: int, num_partitions: int
) -> KMeansModel:
    """Run k-means with several seeds and return the lowest-cost model among those with the most clusters.

    Duplicate profiles become one weighted point, so no two initial centroids coincide. Initialisation
    depends on partitioning and row order, so points are partitioned and sorted by value for determinism.
    """
    weighted_profiles = profiles.groupBy("profile").agg(
        count("*").cast("double").alias("zones")
    )
    partitioned = weighted_profiles.repartition(
        num_partitions, "profile"
    ).sortWithinPartitions("profile")
    points = checkpoint(
        partitioned.select(array_to_vector("profile").alias("features"), "zones")
    )

    def fit_with_seed(seed: int) -> tuple[int, float, int, KMeansModel]:
        model = KMeans(
            k=num_clusters, weightCol="zones", seed=seed, maxIter=300, tol=1e-6
        ).fit(points)
        return (
            -len(model.clusterCenters()),
            round(model.summary.trainingCost, 9),
            seed,
            model,
        )

    return min(
        run_concurrently(
            profiles.sparkSession,
            [partial(fit_with_seed, seed) for seed in range(NUM_RESTARTS)],
        )
    )[-1]
