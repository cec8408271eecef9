"""Tests for jump consistent hashing, slot assignment and shard files."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from farelake.llm.sharding import (
    assign_shards,
    jump_hash,
    get_reassigned_rows,
    write_shards,
)
from farelake.sources.workspace import create_local_dataframe
from tests.support import collect_sorted_tuples


def jump_consistent_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_positions(assignments):
    positions = collect_sorted_tuples(assignments, "shard", "slot")
    shard_sizes = Counter(shard for shard, _ in positions)
    assert positions == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    return shard_sizes


def test_vectorised_jump_hash_matches_scalar_reference():
    keys = np.random.default_rng(1).integers(-(2**63), 2**63, 500)
    for num_shards in (1, 2, 24, 2**31 - 1):
        assert jump_hash(keys, num_shards).tolist() == [
            jump_consistent_hash(key % 2**64, num_shards) for key in keys.tolist()
        ]


def test_shards_are_balanced_and_resharding_moves_rows_only_to_new_shards(spark):
    df = spark.range(24_000).toDF("doc_id")
    assignments = assign_shards(df, 24).toArrow()
    shard_sizes = assert_contiguous_positions(assignments)
    assert sorted(shard_sizes) == list(range(24)) and all(
        880 < size < 1120 for size in shard_sizes.values()
    )
    reassigned = set(
        collect_sorted_tuples(assign_shards(df, 30), "doc_id", "shard")
    ) - set(collect_sorted_tuples(assignments, "doc_id", "shard"))
    assert (
        reassigned == set(collect_sorted_tuples(get_reassigned_rows(df, 24, 30)))
        and 4500 < len(reassigned) < 5100
    )
    assert collect_sorted_tuples(
        assign_shards(df.repartition(3), 24)
    ) == collect_sorted_tuples(assignments)


def test_assign_shards_handles_edge_cases_and_key_skew_and_preserves_columns(spark):
    rows = [
        (None, None, "a"),
        (None, "", "b"),
        *[(1, "x" * 2_000_000, "c")] * 2,
        *((n, "y", "c") for n in range(300)),
    ]
    df = create_local_dataframe(
        spark, rows, "doc_id bigint, cell string, start string"
    ).selectExpr("*", "-1 AS shard")
    for key in ("doc_id", "start"):
        assignments = assign_shards(
            df.selectExpr("*", "0 AS count", "0 AS slot"), 4, key_column=key
        ).toArrow()
        assert_contiguous_positions(assignments)
        assert collect_sorted_tuples(
            assignments, "doc_id", "cell", "start"
        ) == collect_sorted_tuples(df.drop("shard"))
    assert collect_sorted_tuples(assign_shards(df.limit(0), 4)) == []


def test_shard_files_contain_consecutive_slots(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(500).toDF("doc_id"), 2),
        str(tmp_path / "shards"),
        rows_per_file=100,
    )
    (file,) = tmp_path.glob("shards/shard=1/part=1/*.parquet")
    assert pq.ParquetFile(file).read()["slot"].to_pylist() == list(range(100, 200))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 500
