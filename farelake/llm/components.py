"""Distributed connected components using alternating star contractions (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.sources.workspace import IterationCheckpointer


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each `id` that is connected to a smaller id, with the minimum reachable id as its `component`.

    Each edge runs from `high` to a smaller id, `low`. The number of iterations is logarithmic in the length of the
    longest path. Minimums are aggregated before the shuffle and then joined back, so the neighbours of a high-degree
    node are never collected in one place.
    """
    checkpointer = IterationCheckpointer()
    edges = checkpointer.store(edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpointer.store(
            _small_star(checkpointer.store(_shortcut_edges(edges)))
        )
    return edges.selectExpr("high AS id", "low AS component")


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's minimum neighbour, if it has a smaller one."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    return edges.join(min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to the minimum of those neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    return (
        edges.join(min_neighbours, "high")
        .selectExpr("if(low = least, high, low) AS high", "least AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "id")
    )
    nodes = endpoints.groupBy("id").agg(
        F.count("*").alias("degree"), F.max("is_high").alias("is_high")
    )
    return nodes.filter("is_high = 1 AND degree > 1").isEmpty()
