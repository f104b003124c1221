"""Clustering of pickup locations by hourly demand profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.utc import HOURS_PER_DAY, hour_number
from ridelake.session import checkpoint, run_concurrently

_CLUSTERING_SEEDS = (1, 2, 3)


def cluster_locations(trips_df: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster pickup locations by the share of their trips in each hour of the day.

    Runs k-means with several seeds and keeps the best fit. ``centre_distance`` is the Euclidean
    distance between a location's 24 hourly shares and its cluster centroid.
    """
    profiles_df = checkpoint(
        _build_hourly_profiles(trips_df).withColumn(
            "features", array_to_vector("shares")
        )
    )
    centroids = [[0.0] * HOURS_PER_DAY]
    if not profiles_df.isEmpty():
        estimators = [
            KMeans(k=num_clusters, seed=seed, initSteps=4, maxIter=100, tol=0.0)
            for seed in _CLUSTERING_SEEDS
        ]
        models = run_concurrently(
            trips_df.sparkSession, lambda kmeans: kmeans.fit(profiles_df), estimators
        )
        centroids = [
            centroid.tolist()
            for centroid in min(models, key=_model_selection_key).clusterCenters()
        ]
    distances = F.transform(
        F.lit(centroids),
        lambda centroid: _euclidean_distance(F.col("shares"), centroid),
    )
    min_distance = F.array_min("distances")
    return profiles_df.withColumn("distances", distances).select(
        "location_id",
        "trip_count",
        (F.array_position("distances", min_distance) - 1)
        .cast("int")
        .alias("cluster_id"),
        min_distance.alias("centre_distance"),
    )


def _build_hourly_profiles(trips_df: DataFrame) -> DataFrame:
    hour = F.pmod(hour_number("pickup_datetime"), HOURS_PER_DAY)
    shares_sql = ", ".join(
        f"count_if(hour = {n}) / count(*)" for n in range(HOURS_PER_DAY)
    )
    return (
        trips_df.select(
            F.col("pu_location_id").alias("location_id"), hour.alias("hour")
        )
        .dropna()
        .groupBy("location_id")
        .agg(
            F.count("*").alias("trip_count"),
            F.expr(f"array({shares_sql})").alias("shares"),
        )
    )


def _model_selection_key(model: KMeansModel) -> tuple[int, float]:
    """Return a sort key: most non-empty clusters first, then lowest training cost."""
    return (
        -sum(size > 0 for size in model.summary.clusterSizes),
        model.summary.trainingCost,
    )


def _euclidean_distance(left: Column, right: Column) -> Column:
    squared_diffs = F.zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
