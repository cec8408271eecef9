"""Detect zone communities (service areas) by maximising modularity with local search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.network.graph import ZoneGraph
from farelake.network.modularity import optimize_modularity, modularity
from farelake.operators.joins import join_null_safe
from farelake.sources.workspace import create_local_dataframe, store

COMMUNITY_SCHEMA = "location_id int, trip_ends bigint, community int, modularity double"


def detect_communities(graph: ZoneGraph) -> DataFrame:
    """Cluster zones until neither moving a zone nor merging two communities increases modularity.

    The graph is treated as undirected, and intra-zone trips are excluded. The search starts from singleton
    communities and restarts from the borough grouping if that scores higher than the result. Each `community`
    is labelled with its minimum zone id.
    """
    edges = store(
        graph.both_ways().groupBy("source", "target").agg(F.sum("trips").alias("trips"))
    )
    (total_degree,) = edges.agg(F.sum("trips")).first()
    if not total_degree:
        return create_local_dataframe(graph.spark, [], COMMUNITY_SCHEMA)
    normalized_edges = edges.select(
        "source", "target", (F.col("trips") / total_degree).alias("share")
    )
    degrees = edges.groupBy("source").sum("trips").toDF("node", "trip_ends")
    zones = store(degrees.join(graph.zones.toDF("node", "borough"), "node"))

    def assign_communities_by(key: str) -> DataFrame:
        labelled = _add_min_node_id(zones.withColumn("key", F.col(key)), "key", "group")
        return store(
            labelled.select(
                "node", (F.col("trip_ends") / total_degree).alias("weight"), "group"
            )
        )

    assignments = optimize_modularity(normalized_edges, assign_communities_by("node"))
    borough_assignments = assign_communities_by("borough")
    score = modularity(normalized_edges, assignments)
    if score < modularity(normalized_edges, borough_assignments):
        assignments = optimize_modularity(normalized_edges, borough_assignments)
        score = modularity(normalized_edges, assignments)
    members = _add_min_node_id(assignments, "group", "community").join(zones, "node")
    return members.selectExpr(
        "node AS location_id", "trip_ends", "community"
    ).withColumn("modularity", F.lit(score))


def _add_min_node_id(nodes: DataFrame, key: str, output_col: str) -> DataFrame:
    return join_null_safe(
        nodes, nodes.groupBy(key).agg(F.min("node").alias(output_col)), [key]
    )
