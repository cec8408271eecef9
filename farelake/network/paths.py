"""All-pairs shortest paths between zones, weighted by the travel times of observed routes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.conform import union_all
from farelake.operators.quantiles import MEDIAN, compute_exact_quantiles
from farelake.sources.workspace import IterationCheckpointer, store
from farelake.trips.rules import filter_plausible_durations
from farelake.trips.schema import ROUTE_KEYS

PAIR_KEYS = ["from_location_id", "to_location_id"]

# Number of passes whose improved paths are stored separately before being merged into the full path table.
PASSES_PER_MERGE = 4


def compute_leg_durations(trips: DataFrame, min_trips: int) -> DataFrame:
    """Return the median `seconds` of each inter-zone route with at least `min_trips` trips of plausible duration."""
    inter_zone_trips = filter_plausible_durations(trips).filter(
        "pu_location_id != do_location_id"
    )
    routes = compute_exact_quantiles(
        inter_zone_trips, ROUTE_KEYS, "seconds", {"median": MEDIAN}, count_as="trips"
    )
    return (
        routes.filter(F.col("trips") >= min_trips)
        .drop("trips")
        .toDF(*PAIR_KEYS, "seconds")
    )


def find_fastest_paths(legs: DataFrame) -> DataFrame:
    """Return each connected pair's minimum `seconds`, the fewest `legs` that achieve it, and `direct_seconds`.

    Runs Bellman-Ford from all origins at once. Each pass extends only the paths improved by the previous pass, and
    checkpoints only its own improvements.
    """
    legs = store(legs)
    merge_checkpointer = IterationCheckpointer()
    pass_checkpointers = [IterationCheckpointer() for _ in range(PASSES_PER_MERGE)]
    frontier = legs.withColumn("legs", F.lit(1))
    path_dfs = [frontier]
    while not frontier.isEmpty():
        frontier = pass_checkpointers[len(path_dfs) - 1].store(
            _relax_paths(frontier, legs, union_all(path_dfs))
        )
        path_dfs.append(frontier)
        if len(path_dfs) > PASSES_PER_MERGE:
            path_dfs = [
                merge_checkpointer.store(_select_fastest_per_pair(union_all(path_dfs)))
            ]
    return _select_fastest_per_pair(union_all(path_dfs)).join(
        legs.withColumnRenamed("seconds", "direct_seconds"), PAIR_KEYS, "left"
    )


def _relax_paths(
    frontier: DataFrame, legs: DataFrame, known_paths: DataFrame
) -> DataFrame:
    """Extend frontier paths by one leg and keep those faster than all known paths, which have fewer legs."""
    extended = frontier.withColumnRenamed("to_location_id", "via").join(
        legs.toDF("via", "to_location_id", "onward"), "via"
    )
    by_pair = extended.filter("from_location_id != to_location_id").groupBy(PAIR_KEYS)
    candidates = by_pair.agg(
        F.expr("min(seconds + onward) AS seconds"), F.expr("min(legs) + 1 AS legs")
    )
    known_durations = known_paths.select(*PAIR_KEYS, "seconds").toDF(
        "origin", "destination", "known_seconds"
    )
    is_dominated = F.expr(
        "origin = from_location_id AND destination = to_location_id AND known_seconds <= seconds"
    )
    return candidates.join(known_durations, is_dominated, "left_anti")


def _select_fastest_per_pair(paths: DataFrame) -> DataFrame:
    """Return each pair's fastest path. Paths with more legs are only added if faster, so it also has the most legs."""
    return paths.groupBy(PAIR_KEYS).agg(
        F.min("seconds").alias("seconds"), F.max("legs").alias("legs")
    )
