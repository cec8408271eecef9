"""Sharding with jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, with no hash ring or lookup table. Scaling from n to m
shards moves only a fraction 1 - n/m of the keys, all of them to the new shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.llm.columns import unique_column_name
from farelake.llm.tasks import prepare_workers

# Rows are numbered in about this many hash buckets, at least one per shard. This bounds the broadcast offset table.
NUMBERING_CELLS = 1 << 16

# The multiplier of the 64-bit linear congruential generator in the published algorithm.
_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard of each 64-bit key: the last shard in its jump sequence that is below `num_shards`."""
    state = keys.astype(np.uint64)
    shard_ids = np.zeros(len(keys), np.int32)
    active_idx = np.arange(len(keys))
    while len(active_idx):
        state = state * _MULTIPLIER + np.uint64(1)
        next_shards = (shard_ids[active_idx] + 1) * (
            2.0**31 / ((state >> np.uint64(33)) + 1)
        )
        in_range = next_shards < num_shards
        active_idx = active_idx[in_range]
        state = state[in_range]
        shard_ids[active_idx] = next_shards[in_range]
    return shard_ids


def shard_for_key(spark: SparkSession, key_column: str, num_shards: int) -> Column:
    """Return the zero-based shard for each key.

    Keys are hashed as strings, so widening their type does not change the shard. Null is a valid key.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    prepare_workers(spark)

    def compute_shards(keys: pa.Array) -> pa.Array:
        return pa.array(jump_hash(keys.to_numpy(), num_shards))

    return F.arrow_udf(compute_shards, "int")(
        F.xxhash64(F.col(key_column).cast("string"))
    )


def assign_shards(
    df: DataFrame,
    num_shards: int,
    *,
    key_column: str = "doc_id",
    id_column: str = "doc_id",
) -> DataFrame:
    """Add or replace the columns `shard` and `slot`, a gapless zero-based row number within the shard.

    Slots are ordered by a hash of `id_column`, which gives a reproducible pseudo-random order. No shard is sorted in
    a single task: each is split into hash buckets, which are numbered independently and offset by their cumulative
    row counts, so key skew is not a problem. Rows with the same id, including null, get adjacent slots. All other
    columns pass through unread, and empty input gives empty output.
    """
    bucket_col = unique_column_name(df, "cell")
    offset_col = unique_column_name(df, "start")
    sort_key = F.xxhash64(F.lit("slot"), F.col(id_column).cast("string"))
    sharded = df.withColumn(
        "shard", shard_for_key(df.sparkSession, key_column, num_shards)
    )
    bucket_bits = max((NUMBERING_CELLS // num_shards).bit_length() - 1, 1)
    sharded = sharded.withColumn(bucket_col, F.shiftright(sort_key, 64 - bucket_bits))
    preceding_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy(bucket_col)
    ) - F.col("count")
    offsets = (
        sharded.groupBy("shard", bucket_col)
        .count()
        .select("shard", bucket_col, preceding_count.alias(offset_col))
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", bucket_col).orderBy(sort_key, id_column)
    )
    numbered = sharded.join(
        F.broadcast(offsets), ["shard", bucket_col], "left"
    ).withColumn("slot", F.col(offset_col) + row_number - 1)
    return numbered.drop(bucket_col, offset_col)


def get_reassigned_rows(
    df: DataFrame, num_shards: int, new_num_shards: int, *, key_column: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when scaling from `num_shards` to `new_num_shards`, each with its new `shard`."""
    if new_num_shards < num_shards:
        raise ValueError("shards can only be appended")
    return df.withColumn(
        "shard", shard_for_key(df.sparkSession, key_column, new_num_shards)
    ).filter(F.col("shard") >= num_shards)


def write_shards(
    sharded: DataFrame, output_dir: str, rows_per_file: int = 250_000
) -> None:
    """Write the result of `assign_shards` to a new directory. Each `shard=S/part=P` holds a sorted range of slots."""
    with_part = sharded.withColumn("part", F.floor(F.col("slot") / rows_per_file))
    sorted_df = with_part.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_df.write.partitionBy("shard", "part").parquet(output_dir, compression="zstd")
