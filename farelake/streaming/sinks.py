"""Idempotent micro-batch sinks that are safe when Spark replays a batch after a crash."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.periods import in_periods, collect_distinct_periods
from farelake.operators.joins import join_null_safe
from farelake.sources.filesystem import FileSystem
from farelake.sources.monthly_table import MonthlyTable, repartition_by_month
from farelake.sources.parquet import write_atomically
from farelake.sources.workspace import cached, create_local_dataframe


class SnapshotTable:
    """A small table that each batch rewrites as a full snapshot, in a folder named after the batch id.

    A single rename both publishes the rows and marks the batch as committed. Readers use the latest
    snapshot; expiring older ones is left to the storage retention policy.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._files = FileSystem(spark, self.root)

    def last_batch(self) -> int | None:
        """Return the id of the latest committed batch, or None if there is none."""
        snapshots = self._files.glob(f"{self.root}/batch-*")
        return max(
            (int(snapshot.name.removeprefix("batch-")) for snapshot in snapshots),
            default=None,
        )

    def read(self) -> DataFrame:
        return self._snapshot(self.last_batch())

    def advance(
        self, batch_id: int, update_fn: Callable[[DataFrame], DataFrame]
    ) -> bool:
        """Apply `update_fn` to the current snapshot and commit the result. Skip a replayed batch and return False."""
        last_batch_id = self.last_batch()
        if last_batch_id is not None and batch_id <= last_batch_id:
            return False
        write_atomically(
            update_fn(self._snapshot(last_batch_id)), self._folder(batch_id)
        )
        return True

    def _folder(self, batch_id: int) -> str:
        return f"{self.root}/batch-{batch_id:012d}"

    def _snapshot(self, batch_id: int | None) -> DataFrame:
        if batch_id is None:
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._folder(batch_id))


def upsert_months(table: MonthlyTable, updates: DataFrame, keys: Sequence[str]) -> None:
    """Upsert rows into a summary table by key, rewriting only the monthly partitions present in `updates`.

    The updates must be absolute values rather than increments, which makes the upsert idempotent.
    """
    table.recover()
    with cached(updates):
        if periods := collect_distinct_periods(updates):
            unchanged_df = join_null_safe(
                table.read(periods), updates.select(*keys), keys, "left_anti"
            )
            table.replace(
                repartition_by_month(unchanged_df.unionByName(updates)), periods
            )


def merge_monthly_increments(
    table: MonthlyTable,
    increments: DataFrame,
    batch_id: int,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite each affected monthly partition by applying `merge_fn` to its existing rows and its `increments`.

    Reapplying increments would double-count them. To prevent this, each partition is committed with a
    `batch_id` column, and a replayed batch skips the partitions it has already committed.
    """
    table.recover()
    with cached(increments):
        affected_periods = collect_distinct_periods(increments)
        committed_periods = collect_distinct_periods(
            table.read(affected_periods).filter(F.col("batch_id") >= batch_id)
        )
        if pending_periods := sorted(set(affected_periods) - set(committed_periods)):
            combined_df = (
                table.read(pending_periods)
                .drop("batch_id")
                .unionByName(increments.filter(in_periods(pending_periods)))
            )
            table.replace(
                merge_fn(combined_df).withColumn(
                    "batch_id", F.lit(batch_id).cast("bigint")
                ),
                pending_periods,
            )
