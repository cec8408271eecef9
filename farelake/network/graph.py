"""Aggregate trips into weighted edges between known zones, for graph algorithms built on iterative joins."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farelake.plans.demand import count_trips
from farelake.trips.dimensions import join_zone_labels
from farelake.trips.schema import ROUTE_KEYS


class ZoneGraph:
    """A directed graph with `zones` (zone, borough) as nodes and `edges` (source, target, trips) between zone ids."""

    def __init__(self, trips: DataFrame, zones: DataFrame):
        self.spark = trips.sparkSession
        self.zones = zones.selectExpr("LocationID AS zone", "Borough AS borough")
        routes = count_trips(trips, *ROUTE_KEYS).toDF("source", "target", "trips")
        self.edges = join_zone_labels(
            join_zone_labels(routes, zones, "target"), zones, "source"
        )

    def both_ways(self) -> DataFrame:
        """Return every edge once in each direction, excluding self-loops."""
        inter_zone_edges = self.edges.filter("source != target")
        return inter_zone_edges.selectExpr(
            "stack(2, source, target, target, source) AS (source, target)", "trips"
        )
