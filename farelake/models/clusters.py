"""K-means clustering of zones by their hourly pickup distribution."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.vectors import array_sql
from farelake.plans.demand import count_trips
from farelake.sources.workspace import materialize, create_local_dataframe
from farelake.trips.schema import PICKUP

HOURS = range(24)
CLUSTER_SCHEMA = "location_id int, trips bigint, cluster int, distance double"
_MEAN_PROFILE_SQL = (
    f"array({', '.join(f'avg(profile[{hour}])' for hour in HOURS)}) AS centre"
)

# Distances below this are treated as floating-point error.
_DISTANCE_TOLERANCE = 1e-12


def build_hourly_profiles(trips: DataFrame, min_trips: int) -> DataFrame:
    """Return 24 hourly `counts` and their proportions as `profile` for each pickup zone with at least `min_trips`."""
    with_location = trips.filter("pu_location_id IS NOT NULL")
    hourly = count_trips(
        with_location,
        F.col("pu_location_id").alias("location_id"),
        F.hour(PICKUP).alias("hour"),
    )
    counts_sql = ", ".join(f"sum(if(hour = {hour}, trips, 0))" for hour in HOURS)
    zones = hourly.groupBy("location_id").agg(
        F.expr(f"array({counts_sql}) AS counts"), F.sum("trips").alias("trips")
    )
    return zones.filter(F.col("trips") >= min_trips).withColumn(
        "profile", F.expr("transform(counts, n -> n / trips)")
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Assign each zone a `cluster`, labelled by its smallest location id, and a `distance` to the centroid.

    Lloyd's algorithm is initialised by grouping zones by their busiest part of the day, so it is deterministic and
    never worse than that heuristic. While there are too few clusters, the zone farthest from its centroid seeds one.
    """
    points = materialize(profiles)
    centroids = _init_centroids(points, num_clusters)
    if not centroids.size:
        return create_local_dataframe(profiles.sparkSession, [], CLUSTER_SCHEMA)
    while True:
        new_centroids = _update_centroids(points, centroids, num_clusters)
        if (
            new_centroids.shape == centroids.shape
            and np.abs(new_centroids - centroids).max() < _DISTANCE_TOLERANCE
        ):
            break
        centroids = new_centroids
    cluster_id = F.min("location_id").over(Window.partitionBy("nearest"))
    return _assign_clusters(points, centroids).select(
        "location_id", "trips", cluster_id.alias("cluster"), "distance"
    )


def _init_centroids(points: DataFrame, num_clusters: int) -> np.ndarray:
    """Split the day into one hour range per cluster and average the profiles of the zones that peak in each."""
    hour_ranges = np.array_split(HOURS, min(num_clusters, len(HOURS)))
    range_counts = F.array(
        *(
            F.expr(" + ".join(f"counts[{hour}]" for hour in hours))
            for hours in hour_ranges
        )
    )
    seeds = points.groupBy(
        F.array_position(range_counts, F.array_max(range_counts))
    ).agg(F.expr(_MEAN_PROFILE_SQL))
    return np.array([row.centre for row in sorted(seeds.collect())])


def _assign_clusters(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    squared_distance = "aggregate(zip_with(profile, centre, (a, b) -> (a - b) * (a - b)), 0D, (total, term) -> total + term)"
    candidates = (
        f"transform(array({', '.join(map(array_sql, centroids))}), "
        f"(centre, position) -> struct(sqrt({squared_distance}) AS distance, position AS nearest))"
    )
    return points.selectExpr("*", f"inline(array(array_min({candidates})))")


def _update_centroids(
    points: DataFrame, centroids: np.ndarray, num_clusters: int
) -> np.ndarray:
    grouped = _assign_clusters(points, centroids).groupBy("nearest")
    cluster_stats = sorted(
        grouped.agg(
            F.expr(_MEAN_PROFILE_SQL),
            F.expr("max(struct(distance, profile)) AS farthest"),
        ).collect()
    )
    new_centroids = [row.centre for row in cluster_stats]
    max_distance, farthest_profile = max(row.farthest for row in cluster_stats)
    if len(new_centroids) < num_clusters and max_distance > _DISTANCE_TOLERANCE:
        new_centroids.append(farthest_profile)
    return np.array(new_centroids)
