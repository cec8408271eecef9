"""Tests for the graph algorithms against dense, brute-force reference implementations."""

import itertools
import random

import numpy as np
import pytest

from farelake.network import queries
from farelake.network.communities import detect_communities
from farelake.network.graph import ZoneGraph
from farelake.network.paths import find_fastest_paths
from farelake.network.rank import compute_pagerank
from farelake.sources.workspace import create_local_dataframe
from tests.support import (
    collect_sorted_tuples,
    make_trip,
    run_sql,
    run_stored_sql,
    make_trips_df,
    collect_tuples,
    make_zones_df,
)


def build_flow_matrix(data_dir):
    ids, boroughs = zip(
        *collect_tuples(
            run_sql("SELECT LocationID, Borough FROM zone_lookup ORDER BY 1", data_dir)
        )
    )
    matrix = np.zeros((len(ids), len(ids)))
    for origin, destination, trip_count in collect_tuples(
        run_stored_sql("farelake.network", "listed_route_counts", data_dir)
    ):
        matrix[ids.index(origin), ids.index(destination)] = trip_count
    return np.array(ids), np.array([str(borough) for borough in boroughs]), matrix


def solve_pagerank(matrix):
    num_nodes = len(matrix)
    out_degrees = matrix.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degrees > 0, matrix / np.maximum(out_degrees, 1), 1 / num_nodes
    )
    return np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T,
        np.full(num_nodes, 0.15 / num_nodes),
    )


def floyd_warshall(edges):
    edge_weights = {
        (origin, destination): seconds for origin, destination, seconds in edges
    }
    costs = {pair: (seconds, 1) for pair, seconds in edge_weights.items()}
    nodes = sorted({node for pair in edge_weights for node in pair})
    for via in nodes:
        incoming = [
            (origin, costs[origin, via]) for origin in nodes if (origin, via) in costs
        ]
        outgoing = [
            (destination, costs[via, destination])
            for destination in nodes
            if (via, destination) in costs
        ]
        for (origin, in_cost), (destination, out_cost) in itertools.product(
            incoming, outgoing
        ):
            candidate = (in_cost[0] + out_cost[0], in_cost[1] + out_cost[1])
            if origin != destination and candidate < costs.get(
                (origin, destination), (float("inf"), 0)
            ):
                costs[origin, destination] = candidate
    return sorted(
        (*pair, *cost, edge_weights.get(pair)) for pair, cost in costs.items()
    )


def make_zone_graph(spark, routes, zone_count):
    trips = make_trips_df(
        spark,
        [
            make_trip("2024-01-01", PULocationID=origin, DOLocationID=destination)
            for origin, destination in routes
        ],
    )
    return ZoneGraph(
        trips,
        make_zones_df(
            spark, [(zone_id, "Only", None, None) for zone_id in range(zone_count)]
        ),
    )


def assert_matches_exact_pagerank(pagerank_df, data_dir):
    ids, _, matrix = build_flow_matrix(data_dir)
    result = np.array(collect_sorted_tuples(pagerank_df))
    assert result[:, :3].T.tolist() == [
        ids.tolist(),
        matrix.sum(axis=1).tolist(),
        matrix.sum(axis=0).tolist(),
    ]
    assert np.abs(result[:, 3] - solve_pagerank(matrix)).sum() < 1e-10


def test_pagerank_matches_exact_solution(spark, data_dir):
    assert_matches_exact_pagerank(queries.zone_flow_rank(spark, data_dir), data_dir)


def test_pagerank_converges_on_long_cycle_with_source_node(spark):
    routes = [(i, (i + 1) % 12) for i in range(12)] + [(12, 0)]
    matrix = np.zeros((14, 14))
    matrix[tuple(zip(*routes))] = 1
    scores = np.array(
        collect_sorted_tuples(compute_pagerank(make_zone_graph(spark, routes, 14)))
    )[:, 3]
    assert np.abs(scores - solve_pagerank(matrix)).sum() < 1e-10
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def assert_modularity_locally_optimal(communities_df, data_dir):
    ids, boroughs, matrix = build_flow_matrix(data_dir)
    adjacency = (matrix + matrix.T) * (1 - np.eye(len(ids)))
    has_edges = adjacency.sum(axis=0) > 0
    adjacency, ids, boroughs = (
        adjacency[has_edges][:, has_edges],
        ids[has_edges],
        boroughs[has_edges],
    )
    result = collect_sorted_tuples(communities_df)
    assert [row[:2] for row in result] == list(zip(ids, adjacency.sum(axis=0)))
    if not result:
        return

    communities = np.array([row[2] for row in result])
    modularity_matrix = (
        adjacency / adjacency.sum()
        - np.outer(adjacency.sum(axis=0), adjacency.sum(axis=0)) / adjacency.sum() ** 2
    )

    def modularity(labels):
        return modularity_matrix[labels[:, None] == labels].sum()

    final_modularity = modularity(communities)
    assert [row[3] for row in result] == pytest.approx(
        [final_modularity] * len(result), abs=1e-12
    )
    assert final_modularity >= modularity(boroughs) - 1e-12
    assert all(
        community == ids[communities == community].min() for community in communities
    )
    for community in set(communities):
        move_masks = [ids == zone for zone in ids] + [
            communities == other for other in set(communities)
        ]
        assert (
            max(
                modularity(np.where(mask, community, communities))
                for mask in move_masks
            )
            <= final_modularity + 1e-9
        )


def test_community_modularity_is_locally_optimal(spark, data_dir):
    assert_modularity_locally_optimal(
        queries.zone_communities(spark, data_dir), data_dir
    )


def test_community_detection_splits_borough_into_cliques(spark):
    cliques = [range(0, 4), range(4, 8), range(8, 12)]
    routes = [
        pair for clique in cliques for pair in itertools.permutations(clique, 2)
    ] + [(0, 4), (5, 8), (3, 3)]
    assert collect_sorted_tuples(
        detect_communities(make_zone_graph(spark, routes, 13)),
        "location_id",
        "community",
    ) == [(zone, clique[0]) for clique in cliques for zone in clique]


def test_paths_match_floyd_warshall(spark, data_dir):
    edges = collect_tuples(
        run_stored_sql("farelake.network", "median_leg_times", data_dir)
    )
    assert collect_sorted_tuples(
        queries.fastest_zone_paths(spark, data_dir)
    ) == floyd_warshall(edges)


def test_paths_break_ties_by_fewest_hops(spark):
    rng = random.Random(3)
    pairs = rng.sample(list(itertools.permutations(range(-3, 12), 2)), 40)
    chain = [(100 + i, 101 + i, 60) for i in range(11)]
    edges = (
        [(*pair, rng.choice([60, 120, 180])) for pair in pairs]
        + chain
        + [(100, 102, 120), (100, 106, 9000)]
    )
    edges_df = create_local_dataframe(
        spark, edges, "from_location_id int, to_location_id int, seconds bigint"
    )
    assert collect_sorted_tuples(find_fastest_paths(edges_df)) == floyd_warshall(edges)
