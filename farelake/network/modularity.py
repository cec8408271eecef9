"""Louvain-style multi-level modularity optimisation, implemented with joins.

`edges` (source, target, share) holds every edge in both directions, with its fraction of the total edge weight.
`assignments` (node, weight, group) maps nodes to groups. Node `weight` and group `volume` are fractions of total degree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.sources.workspace import IterationCheckpointer, store

# Smaller gains in modularity are floating-point noise.
MIN_GAIN = 1e-12


def modularity(edges: DataFrame, assignments: DataFrame) -> float:
    internal_shares = (
        _join_link_groups(edges, assignments).filter("home = other").select("share")
    )
    null_model_terms = _compute_group_volumes(assignments).selectExpr("-pow(volume, 2)")
    return internal_shares.union(null_model_terms).agg(F.sum("share")).first()[0]


def optimize_modularity(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    """Move nodes and merge groups until modularity stops improving; return the input object if nothing changed.

    Once local moves converge, each group is contracted to one node and the search recurses on the much smaller graph.
    """
    assignments = _run_local_moves(edges, assignments)
    while True:
        inter_group_edges = (
            _join_link_groups(edges, assignments)
            .filter("home != other")
            .groupBy("home", "other")
            .sum("share")
        )
        contracted_edges = store(inter_group_edges.toDF("source", "target", "share"))
        singletons = store(
            _compute_group_volumes(assignments).selectExpr(
                "`group` AS node", "volume AS weight", "`group`"
            )
        )
        merged = _run_local_moves(contracted_edges, singletons)
        if merged is singletons:
            return assignments
        group_mapping = optimize_modularity(contracted_edges, merged).selectExpr(
            "node AS `group`", "`group` AS merged"
        )
        assignments = _run_local_moves(
            edges,
            store(
                assignments.join(group_mapping, "group").selectExpr(
                    "node", "weight", "merged AS `group`"
                )
            ),
        )


def _run_local_moves(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    """Repeatedly find each node's best move and apply the compatible ones, until no move improves modularity."""
    move_checkpointer = IterationCheckpointer()
    assignment_checkpointer = IterationCheckpointer()
    while not (
        candidate_moves := move_checkpointer.store(_find_best_moves(edges, assignments))
    ).isEmpty():
        with_moves = assignments.join(
            _select_compatible_moves(candidate_moves).selectExpr(
                "mover AS node", "other"
            ),
            "node",
            "left",
        )
        assignments = assignment_checkpointer.store(
            with_moves.selectExpr(
                "node", "weight", "coalesce(other, `group`) AS `group`"
            )
        )
    return assignments


def _join_link_groups(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    """Add the source node's group (`home`) and `weight`, and the target node's group (`other`), to each edge."""
    sources = assignments.selectExpr("node AS source", "weight", "`group` AS home")
    return edges.join(sources, "source").join(
        assignments.selectExpr("node AS target", "`group` AS other"), "target"
    )


def _find_best_moves(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each node's best target group (`other`), if that move in isolation has a positive modularity `gain`."""
    by_node_and_group = _join_link_groups(edges, assignments).groupBy(
        F.col("source").alias("mover"), "weight", "home", "other"
    )
    node_window = Window.partitionBy("mover")
    return (
        by_node_and_group.agg(F.sum("share").alias("share"))
        .join(_compute_group_volumes(assignments).toDF("home", "home_volume"), "home")
        .join(
            _compute_group_volumes(assignments).toDF("other", "other_volume"), "other"
        )
        .withColumn(
            "home_share", F.sum(F.expr("if(home = other, share, 0)")).over(node_window)
        )
        .withColumn(
            "gain",
            F.expr(
                "share - home_share - weight * (other_volume - home_volume + weight)"
            ),
        )
        .filter((F.col("home") != F.col("other")) & (F.col("gain") > MIN_GAIN))
        .withColumn(
            "place", F.row_number().over(node_window.orderBy(F.desc("gain"), "other"))
        )
        .filter("place = 1")
        .select("mover", "weight", "home", "other", "gain")
    )


def _select_compatible_moves(candidate_moves: DataFrame) -> DataFrame:
    """Select moves guaranteed to increase modularity when applied together, always including the best one.

    Each group either only loses or only gains nodes, as decided by its best move, so edge weights from before the
    iteration can only understate each gain. Each move is also penalised for the weight shifted by higher-gain moves.
    """
    move_endpoints = candidate_moves.selectExpr(
        "gain", "mover", "stack(2, home, false, other, true) AS (party, takes)"
    )
    group_roles = move_endpoints.groupBy("party").agg(
        F.max_by("takes", F.struct("gain", "mover")).alias("takes")
    )
    source_groups = group_roles.filter("NOT takes").selectExpr("party AS home")
    target_groups = group_roles.filter("takes").selectExpr("party AS other")
    preceding_window = Window.orderBy(F.desc("gain"), F.desc("mover")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    weight_removed, weight_added = (
        F.zeroifnull(F.sum("weight").over(preceding_window.partitionBy(group_col)))
        for group_col in ("home", "other")
    )
    eligible_moves = candidate_moves.join(source_groups, "home").join(
        target_groups, "other"
    )
    adjusted_moves = eligible_moves.withColumn(
        "gain", F.col("gain") - F.col("weight") * (weight_removed + weight_added)
    )
    return adjusted_moves.filter(F.col("gain") > MIN_GAIN)


def _compute_group_volumes(assignments: DataFrame) -> DataFrame:
    return assignments.groupBy("group").agg(F.sum("weight").alias("volume"))
