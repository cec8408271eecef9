"""Tests for how input is batched for functions that run inside Spark tasks."""

from farelake.llm.tasks import SLICE_BYTES, map_groups, map_slices
from tests.support import collect_sorted_tuples


def test_slices_respect_size_limit_and_multi_batch_groups_are_not_split(spark):
    df = spark.range(200, numPartitions=1).selectExpr(
        "0 AS key", "rpad(string(id), 100000, 'x') AS text"
    )
    slice_stats = collect_sorted_tuples(
        map_slices(
            df,
            lambda batches: ([[len(batch)], [batch.nbytes]] for batch in batches),
            "n int, size int",
        )
    )
    assert (
        sum(count for count, _ in slice_stats) == 200
        and max(size for _, size in slice_stats) <= SLICE_BYTES
    )
    assert collect_sorted_tuples(
        map_groups(df, ["key"], lambda group: [[len(group)]], "n int")
    ) == [(200,)]
