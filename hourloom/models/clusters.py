"""Clustering of stations by their diurnal PM2.5 profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit

from hourloom.functions.times import LOCAL_TZ, hour_of_day
from hourloom.session import materialize
from hourloom.sources.tables import load

NUM_STATION_CLUSTERS = 4
_HOURS = range(24)
_SEEDS = range(10)


def compute_diurnal_cycles(hours: DataFrame) -> DataFrame:
    """Return each station's `peak_hour` and `profile` (24 hourly means divided by their mean)."""
    means_sql = ", ".join(
        f"avg(pm2_5_cams) FILTER (WHERE hour = {hour})" for hour in _HOURS
    )
    return (
        hours.withColumn("hour", hour_of_day("datetime", LOCAL_TZ))
        .groupBy("location_id")
        .agg(expr(f"array({means_sql}) AS means"))
        .withColumn(
            "average", expr("aggregate(means, 0D, (total, mean) -> total + mean) / 24")
        )
        .filter("average > 0 AND average < double('inf')")
        .selectExpr(
            "location_id",
            "int(array_position(means, array_max(means))) - 1 AS peak_hour",
            "transform(means, mean -> mean / average) AS profile",
        )
    )


def _assign_clusters(cycles: DataFrame, k: int) -> DataFrame:
    """Assign clusters with k-means, retrying with a new seed if any cluster is empty."""
    n_clusters = cycles.select("profile").distinct().limit(k).count()
    if n_clusters < 2:
        return cycles.withColumn("cluster", lit(0))
    vectors = cycles.withColumn("features", array_to_vector("profile"))
    k_means = KMeans(k=n_clusters, tol=1e-7, maxIter=200, predictionCol="cluster")
    for seed in _SEEDS:
        model = k_means.setSeed(seed).fit(vectors)
        if sum(size > 0 for size in model.summary.clusterSizes) == n_clusters:
            break
    return model.transform(vectors).drop("features")


def station_types(hours: DataFrame, k: int = NUM_STATION_CLUSTERS) -> DataFrame:
    """Return each station's `cluster` and its Euclidean `distance` from the cluster centroid."""
    clustered = _assign_clusters(materialize(compute_diurnal_cycles(hours)), k)
    centroid_sql = ", ".join(f"avg(profile[{hour}])" for hour in _HOURS)
    centroids = clustered.groupBy("cluster").agg(
        expr(f"array({centroid_sql}) AS centre")
    )
    squared_distance_sql = " + ".join(
        f"pow(profile[{hour}] - centre[{hour}], 2)" for hour in _HOURS
    )
    return clustered.join(broadcast(centroids), "cluster").selectExpr(
        "location_id",
        "peak_hour",
        "cluster",
        f"sqrt({squared_distance_sql}) AS distance",
    )


def station_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by their mean-normalised diurnal PM2.5 profile."""
    return station_types(load(spark, data_dir, "station_hours"))
