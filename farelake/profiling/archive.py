"""Profile the contents and ingest backlog of a multi-feed archive using only file listings and Parquet footers.

`files` has one row per source file and `chunks` has one row per column chunk (one column of one row group)
of a lake file. Both have a `feed` column identifying the feed that the file belongs to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.money import rounded_ratio, sum_or_zero
from farelake.functions.periods import (
    PERIOD_COLUMNS,
    Period,
    explode_periods,
    extract_partition_period,
)
from farelake.profiling.layout import finished, row_groups
from farelake.trips.schema import SOURCE_FILE_FORMAT, SOURCE_FILE_PATTERN

# Archive path templates. The placeholders are feed, year and month.
SOURCE_PATH_FORMAT = f"archive/%s/raw/{SOURCE_FILE_FORMAT}"
LAKE_PATH_FORMAT = "archive/%s/lake/trips/year=%d/month=%d/trips.parquet"


def volume(files: DataFrame) -> DataFrame:
    """Count files, bytes and rows per feed, excluding incomplete downloads but including unreadable files."""
    total_bytes = sum_or_zero("size_bytes")
    return (
        finished(files)
        .groupBy("feed")
        .agg(
            F.count("*").alias("files"),
            total_bytes.alias("total_bytes"),
            rounded_ratio(total_bytes, 10**9, 2).alias("size_gb"),
            sum_or_zero("num_rows").alias("total_rows"),
            F.count_if(F.col("num_rows").isNull()).alias("unreadable_files"),
        )
    )


def compute_ingest_backlog(
    files: DataFrame,
    chunks: DataFrame,
    periods: Sequence[Period],
    part_prefix: str = "",
) -> DataFrame:
    """Return the ingest status of each feed for each month in `periods`.

    Paths must match exactly, except that a non-empty `part_prefix` lets any Parquet file whose name starts with
    it count as its month's lake file.
    """
    feeds = files.select("feed").union(chunks.select("feed")).distinct()
    expected = feeds.select("feed", explode_periods(periods)).withColumns(
        {
            "source_path": F.format_string(SOURCE_PATH_FORMAT, "feed", *PERIOD_COLUMNS),
            "lake_path": F.format_string(LAKE_PATH_FORMAT, "feed", *PERIOD_COLUMNS),
        }
    )
    sources = files.selectExpr(
        "file_path AS source_path", "num_rows IS NOT NULL AS readable"
    )
    normalized_path = F.regexp_replace(
        "file_path", rf"/\Q{part_prefix}\E[^/]*\.parquet\z", "/trips.parquet"
    )
    lake_path = (normalized_path if part_prefix else F.col("file_path")).alias(
        "lake_path"
    )
    loaded = (
        chunks.select("file_path")
        .distinct()
        .groupBy(lake_path)
        .agg(F.lit(True).alias("in_lake"))
    )
    joined = (
        expected.join(sources, "source_path", "left")
        .join(loaded, "lake_path", "left")
        .fillna(False, "in_lake")
    )
    status = (
        F.when(F.col("readable").isNull(), "source_missing")
        .when(~F.col("readable"), "unreadable")
        .when(F.col("in_lake"), "skipped")
        .otherwise("pending")
    )
    return joined.select(
        "feed",
        *PERIOD_COLUMNS,
        "source_path",
        "lake_path",
        "in_lake",
        status.alias("status"),
    )


def reconcile_counts(files: DataFrame, chunks: DataFrame) -> DataFrame:
    """Reconcile source and lake row counts per feed and month. Quality rules can drop rows but never add them."""
    period_cols = [
        F.regexp_extract("file_name", SOURCE_FILE_PATTERN, group)
        .try_cast("int")
        .alias(name)
        for group, name in enumerate(PERIOD_COLUMNS, start=1)
    ]
    source_counts = (
        finished(files)
        .groupBy("feed", *period_cols)
        .agg(F.sum("num_rows").alias("rows_read"))
    )
    lake_counts = (
        row_groups(chunks, "feed")
        .groupBy("feed", *extract_partition_period("file_path"))
        .agg(F.sum("row_group_rows").alias("rows_written"))
    )
    rows_read = F.col("rows_read")
    rows_written = F.col("rows_written")
    status = (
        F.when(rows_written.isNull(), "not_loaded")
        .when(rows_read.isNull(), "unverifiable")
        .when(rows_written > rows_read, "surplus")
        .otherwise("ok")
    )
    joined = source_counts.join(lake_counts, ["feed", *PERIOD_COLUMNS], "full")
    return joined.withColumns(
        {"rows_discarded": rows_read - rows_written, "verdict": status}
    )
