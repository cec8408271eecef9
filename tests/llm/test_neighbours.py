"""Tests for the learned nearest-neighbour index, checked against brute-force search."""

import math
from dataclasses import replace

import numpy as np
import pytest

from farelake.llm.neighbours import build_index, search
from farelake.llm.routing import partition_graph
from farelake.sources.workspace import create_local_dataframe
from tests.support import assert_close, collect_sorted_tuples

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def find_exact_neighbours(vectors, query_ids, k=10):
    rows = []
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")[: k + 1].tolist()
            if vec_id != query_id
        ][:k]
        rows += [
            (query_id, rank, vec_id, float(distances[vec_id]))
            for rank, vec_id in enumerate(nearest_ids, 1)
        ]
    return rows


@pytest.mark.parametrize(
    ("separation", "most_probed"), [(0, 0.9), (3, 0.25)], ids=["formless", "clustered"]
)
def test_search_meets_recall_target_within_probe_budget(spark, separation, most_probed):
    rng = np.random.default_rng(1)
    vectors = separation * rng.normal(size=(60, 24))[
        rng.integers(60, size=4000)
    ] + rng.normal(size=(4000, 24))
    vectors_df = create_local_dataframe(
        spark, enumerate(vectors.tolist()), VECTORS_SCHEMA
    )
    index = build_index(vectors_df, sample_rows=2500)
    actual = collect_sorted_tuples(
        search(index, vectors_df.filter("vec_id % 20 = 0")), "query_id", "vec_id"
    )
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in find_exact_neighbours(vectors, range(0, 4000, 20))
    }
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.93 * len(expected)
    assert index.sizes.sum() == 4000 and index.probes <= most_probed * len(index.sizes)


def test_exhaustive_search_is_exact_with_small_blocks_and_many_duplicates(spark):
    vectors = 1e7 + np.random.default_rng(2).normal(size=(600, 4))
    vectors[::3] = vectors[0]
    vectors_df = create_local_dataframe(
        spark, enumerate(vectors.tolist()), VECTORS_SCHEMA
    )
    index = build_index(vectors_df)
    result_df = search(
        replace(index, probes=len(index.sizes)),
        vectors_df.filter("vec_id % 5 = 0"),
        block_values=200,
    )
    assert_close(
        collect_sorted_tuples(result_df),
        find_exact_neighbours(vectors, range(0, 600, 5)),
        tolerance=1e-14,
    )


def test_graph_partitions_are_balanced_with_low_edge_cut():
    rng = np.random.default_rng(3)
    points = rng.exponential(size=(800, 2))
    neighbours = np.array(
        [row[2] for row in find_exact_neighbours(points, range(800))]
    ).reshape(800, 10)
    partition_ids = partition_graph(points, neighbours, 8, rng)
    assert (
        90 <= np.bincount(partition_ids).min()
        and np.bincount(partition_ids).max() <= 111
    )
    assert (partition_ids[neighbours] != partition_ids[:, None]).mean() < 0.15


def test_search_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    edge_case_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (3, [1.0, 0.0]),
        (2, [1.0, 2.0]),
        *[(1, [1.0, 1.0])] * 2,
        (None, [1.0, 1.0]),
        *enumerate(edge_case_vectors, 10),
    ]
    vectors_df = create_local_dataframe(spark, rows, VECTORS_SCHEMA).selectExpr(
        "*", "1 AS id", "2 AS part", "3 AS score", "4 AS vector"
    )
    assert collect_sorted_tuples(search(build_index(vectors_df), vectors_df)) == [
        *((1, 1, 2, 1.0), (1, 2, 3, 1.0)),
        *((2, 1, 1, 1.0), (2, 2, 3, 2.0)),
        *((3, 1, 1, 1.0), (3, 2, 2, 2.0)),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_returns_no_rows_without_candidates(spark, rows):
    vectors_df = create_local_dataframe(spark, rows, VECTORS_SCHEMA)
    assert collect_sorted_tuples(search(build_index(vectors_df), vectors_df)) == []


def test_search_finds_neighbours_of_the_same_dimension(spark):
    rng = np.random.default_rng(4)
    rows = []
    expected_by_dimension = []
    for count, dimension in ((700, 6), (500, 9), (30, 2), (4, 7)):
        vectors, offset = rng.normal(size=(count, dimension)), len(rows)
        rows += enumerate(vectors.tolist(), offset)
        expected = find_exact_neighbours(vectors, range(count))
        expected_by_dimension.append(
            [
                (offset + query_id, rank, offset + vec_id, score)
                for query_id, rank, vec_id, score in expected
            ]
        )
    vectors_df = create_local_dataframe(spark, rows, VECTORS_SCHEMA)
    index = build_index(vectors_df)
    actual = set(collect_sorted_tuples(search(index, vectors_df), "query_id", "vec_id"))
    for expected in expected_by_dimension:
        assert sum(
            (query_id, vec_id) in actual for query_id, _, vec_id, _ in expected
        ) >= 0.93 * len(expected)
    exhaustive_df = search(
        replace(index, probes=len(index.sizes)), vectors_df, block_values=1000
    )
    assert_close(
        collect_sorted_tuples(exhaustive_df),
        [row for expected in expected_by_dimension for row in expected],
        tolerance=1e-14,
    )
