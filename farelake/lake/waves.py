"""Split long-running jobs into separately published batches of months (waves), so a crash loses only one batch."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import SparkSession

from farelake.functions.periods import Period

# Sized to keep every core busy for several minutes.
WAVE_ROWS_PER_CORE = 50_000_000


def waves(
    spark: SparkSession, row_counts: Mapping[Period, int]
) -> Iterator[list[Period]]:
    """Yield batches of months in chronological order, sized by row count for the cluster's current parallelism."""
    batch, batch_row_count = [], 0
    for period, row_count in sorted(row_counts.items()):
        batch.append(period)
        batch_row_count += row_count
        if (
            batch_row_count
            >= WAVE_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
        ):
            yield batch
            batch, batch_row_count = [], 0
    if batch:
        yield batch
