"""Named queries that run the graph analyses on the valid trips in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.network import paths
from farelake.network.communities import detect_communities
from farelake.network.graph import ZoneGraph
from farelake.network.rank import compute_pagerank
from farelake.trips.datasets import open_trips


def zone_flow_rank(
    spark: SparkSession, data_dir: str, damping: float = 0.85
) -> DataFrame:
    """Score zones by PageRank: the long-run distribution of vehicles if each picks up in its last drop-off zone."""
    dataset = open_trips(spark, data_dir)
    return compute_pagerank(ZoneGraph(dataset.valid_trips(), dataset.zones()), damping)


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect service areas: communities of zones with more internal trips than expected by chance."""
    dataset = open_trips(spark, data_dir)
    return detect_communities(ZoneGraph(dataset.valid_trips(), dataset.zones()))


def fastest_zone_paths(
    spark: SparkSession, data_dir: str, min_trips: int = 3
) -> DataFrame:
    """Find the fastest paths between zones, using the median durations of routes with at least `min_trips` trips."""
    return paths.find_fastest_paths(
        paths.compute_leg_durations(
            open_trips(spark, data_dir).valid_trips(), min_trips
        )
    )
