"""Validate the sort order within data files without shuffling their rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def file_id() -> Column:
    """Return a hash of the row's source file path, aliased as `file`."""
    return F.xxhash64("_metadata.file_path").alias("file")


def count_sort_violations_by_file(df: DataFrame, sort_col: str) -> DataFrame:
    """Count `descents` per `file_id`: rows whose `sort_col` value is less than the previous row's.

    `df` must be an unfiltered scan of whole Parquet files. Adjacent rows are compared in scan order.
    Only the first and last value of each segment of consecutive rows is shuffled, to check the segment
    boundaries; a window over all rows would re-sort every file.
    """
    segment_columns = ["file", "position", "first", "last", "descents"]

    def summarize_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            file_ids = batch["file"].to_numpy()
            positions = batch["position"].to_numpy()
            values = batch["first"]
            is_adjacent = (file_ids[1:] == file_ids[:-1]) & (
                positions[1:] == positions[:-1] + 1
            )
            is_decreasing = (
                pc.less(values[1:], values[:-1])
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            starts = np.flatnonzero(np.append(True, ~is_adjacent))
            ends = np.append(starts[1:], len(batch)) - 1
            violation_counts = np.add.reduceat(
                np.append(0, is_decreasing & is_adjacent), starts
            )
            yield pa.record_batch(
                [*batch.take(starts).columns, values.take(ends), violation_counts],
                segment_columns,
            )

    indexed_rows = df.select(
        file_id(),
        F.col("_metadata.row_index").alias("position"),
        F.col(sort_col).alias("first"),
    )
    segments = indexed_rows.mapInArrow(
        summarize_segments,
        indexed_rows.selectExpr("*", "first AS last", "0L AS descents").schema,
    )
    previous_value = F.lag("last").over(Window.partitionBy("file").orderBy("position"))
    by_file = segments.withColumn(
        "falls_at_seam", F.col("first") < previous_value
    ).groupBy("file")
    return by_file.agg(
        (F.sum("descents") + F.count_if("falls_at_seam")).alias("descents")
    )
