"""PageRank over passenger flows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.network.graph import ZoneGraph
from farelake.session import temporarily
from farelake.sources.workspace import (
    IterationCheckpointer,
    cached,
    create_local_dataframe,
    store,
)

RANK_SCHEMA = "location_id int, departures bigint, arrivals bigint, score double"

# Iterations per Spark job. After each job, the scores are checkpointed and tested for convergence.
STEPS_PER_CHECK = 8

# Virtual node, outside the zone id range, that redistributes the score of dangling nodes (zones without departures).
# It keeps each iteration to a single join, with no separate aggregation of the dangling mass.
_HUB_NODE_ID = 2**32


def compute_pagerank(
    graph: ZoneGraph, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute each zone's PageRank: its stationary probability in a random walk along departing trips.

    With probability 1 - `damping`, and always from a zone without departures, the walk teleports to a random zone.
    The L1 error of the scores is less than `tolerance`.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    edges = store(graph.edges)
    departures = edges.groupBy("source").sum("trips").toDF("zone", "departures")
    arrivals = edges.groupBy("target").sum("trips").toDF("zone", "arrivals")
    zones = store(
        graph.zones.select("zone")
        .join(departures, "zone", "left")
        .join(arrivals, "zone", "left")
        .fillna(0)
    )
    num_zones = zones.count()
    if not num_zones:
        return create_local_dataframe(graph.spark, [], RANK_SCHEMA)

    scores = _run_power_iteration(
        _build_transitions(edges, zones, num_zones),
        zones,
        num_zones,
        damping,
        tolerance,
    )
    (total_zone_score,) = (
        scores.filter(F.col("zone") != _HUB_NODE_ID).agg(F.sum("score")).first()
    )
    ranked = zones.join(scores, "zone").withColumn(
        "score", F.col("score") / total_zone_score
    )
    return ranked.withColumnRenamed("zone", "location_id")


def _run_power_iteration(
    transitions: DataFrame,
    zones: DataFrame,
    num_zones: int,
    damping: float,
    tolerance: float,
) -> DataFrame:
    """Return the converged `score` of each `zone` and of the hub node.

    Scores stay co-partitioned with the cached transitions, so each iteration is one stage shuffling only partial sums.
    Adaptive execution is disabled because it would undo that partitioning and replan after every iteration.
    """
    spark = transitions.sparkSession
    checkpointer = IterationCheckpointer()
    num_partitions = spark.sparkContext.defaultParallelism
    static_plan_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    scores = zones.select(
        F.col("zone").cast("bigint"), F.lit(1 / num_zones).alias("score")
    )
    teleport_score = F.when(
        F.col("zone") != _HUB_NODE_ID, (1 - damping) / num_zones
    ).otherwise(0.0)
    # Each iteration scales the error by at most `damping`; excluding the hub's score amplifies it by a bounded factor.
    contraction = damping**STEPS_PER_CHECK
    l1_delta = 1.0
    with temporarily(spark, static_plan_conf), cached(
        transitions.repartition(num_partitions, "zone")
    ) as transitions:
        while (
            l1_delta * contraction / (1 - contraction) * 2 * (1 + 2 * damping)
            >= tolerance
        ):
            previous_scores = scores.withColumnRenamed("score", "previous")
            for _ in range(STEPS_PER_CHECK):
                scored_transitions = transitions.join(
                    scores.hint("shuffle_hash"), "zone"
                )
                contributions = scored_transitions.selectExpr(
                    "target AS zone", "chance * score AS share"
                ).groupBy("zone")
                scores = contributions.agg(
                    (teleport_score + damping * F.sum("share")).alias("score")
                )
            comparison = checkpointer.store(
                scores.join(previous_scores, "zone", "left").fillna(0)
            )
            (l1_delta,), scores = comparison.selectExpr(
                "sum(abs(score - previous))"
            ).first(), comparison.drop("previous")
    return scores


def _build_transitions(edges: DataFrame, zones: DataFrame, num_zones: int) -> DataFrame:
    """Build the transition probabilities (`chance`) from `zone` to `target`. The hub's self-loop prevents oscillation.

    Each zone also gets a zero-probability self-loop, so zones without arrivals are not dropped from the scores.
    """
    outgoing_edges = edges.withColumnRenamed("source", "zone").join(zones, "zone")
    return (
        create_local_dataframe(
            edges.sparkSession,
            [(_HUB_NODE_ID, _HUB_NODE_ID, 0.5)],
            "zone bigint, target bigint, chance double",
        )
        .union(outgoing_edges.selectExpr("zone", "target", "trips / departures"))
        .union(
            zones.filter("departures = 0").select(
                "zone", F.lit(_HUB_NODE_ID), F.lit(1.0)
            )
        )
        .union(zones.select(F.lit(_HUB_NODE_ID), "zone", F.lit(0.5 / num_zones)))
        .union(zones.selectExpr("zone", "zone AS target", "0D"))
    )
