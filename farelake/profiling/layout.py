"""Lake storage layout and scan cost estimates. `chunks` has one row per Parquet column chunk."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.clock import explode_date_range, parse_timestamp_seconds
from farelake.functions.money import percent, rounded_ratio, sum_or_zero
from farelake.functions.periods import (
    PERIOD_COLUMNS,
    Period,
    extract_partition_period,
    in_periods,
)
from farelake.operators.subtotals import grand_total
from farelake.sources import footers
from farelake.sources.monthly_table import CODEC, ROW_GROUP_ROWS, MonthlyTable


class ScanSpec(NamedTuple):
    """The stored columns and periods that a query reads. If `periods` is None, it reads all periods."""

    columns: Sequence[str]
    periods: Sequence[Period] | None = None

    def needs_column(self) -> Column:
        return F.col("column_name").isin(*self.columns)

    def needs_period(self) -> Column:
        return F.lit(True) if self.periods is None else in_periods(self.periods)


def finished(df: DataFrame) -> DataFrame:
    """Keep only `.parquet` files. Incomplete downloads and writes have other extensions."""
    return df.filter(F.col("file_path").endswith(".parquet"))


def read_table_chunks(table: MonthlyTable) -> DataFrame:
    """Read column chunk metadata from a table's footers. A corrupt file fails the job rather than being skipped."""
    footers_df = footers.read_footers(footers.list_partition_files(table))
    assert_readable = F.assert_true(
        F.col("error_text").isNull(), F.concat_ws(": ", "file_path", "error_text")
    )
    return footers.explode_chunks(footers_df.filter(assert_readable.isNull()))


def row_groups(chunks: DataFrame, *group_keys: str) -> DataFrame:
    """Return each row group of the complete files, with its row count and whether all its chunks use the lake's codec."""
    return (
        finished(chunks)
        .groupBy(*group_keys, "file_path", "row_group_id")
        .agg(
            F.max("row_group_rows").alias("row_group_rows"),
            F.bool_and(F.col("codec") == CODEC).alias("standard_codec"),
        )
    )


def file_layout(chunks: DataFrame, target_rows: int = ROW_GROUP_ROWS) -> DataFrame:
    """Summarize each file's row groups, flagging it for rewrite if it has too many or uses a non-standard codec.

    Every row group costs one storage request per column read, so many small ones make wide scans slow.
    """
    target_groups = F.expr(
        f"greatest((sum(row_group_rows) + {target_rows - 1}) DIV {target_rows}, 1)"
    )
    return (
        row_groups(chunks)
        .groupBy("file_path")
        .agg(
            F.count("*").alias("row_groups"),
            F.max("row_group_rows").alias("largest_group_rows"),
            F.sum("row_group_rows").alias("num_rows"),
            target_groups.alias("target_groups"),
            ((F.count("*") > target_groups) | ~F.bool_and("standard_codec")).alias(
                "needs_rewrite"
            ),
        )
    )


def summarize_month_layout(chunks: DataFrame, time_column: str) -> DataFrame:
    """Summarize rows, columns, codec, time range, files, row groups and compressed size per non-empty month."""
    # Every row group has exactly one chunk for the time column, so filtering on it counts each group once.
    time_chunk_filter = f"FILTER (WHERE column_name = '{time_column}')"
    months_df = (
        finished(chunks)
        .groupBy(*extract_partition_period("file_path"))
        .agg(
            F.expr(f"sum(row_group_rows) {time_chunk_filter} AS num_rows"),
            F.size(F.collect_set("column_name")).alias("stored_columns"),
            F.array_join(F.sort_array(F.collect_set("codec")), ",").alias("codec"),
            F.expr(f"min(first_time) {time_chunk_filter} AS first_time"),
            F.expr(f"max(last_time) {time_chunk_filter} AS last_time"),
            F.expr(f"count_if(row_group_id = 0) {time_chunk_filter} AS files"),
            F.expr(f"count(*) {time_chunk_filter} AS row_groups"),
            F.max("row_group_rows").alias("largest_group_rows"),
            F.sum("compressed_bytes").alias("compressed_bytes"),
        )
    )
    return months_df.filter("num_rows > 0")


def column_storage(chunks: DataFrame) -> DataFrame:
    """Return each column's compressed size in bytes, in decimal MB and as a percentage of the total, largest first."""
    sizes_df = (
        finished(chunks)
        .groupBy("column_name")
        .agg(F.sum("compressed_bytes").alias("total_bytes"))
    )
    total_bytes = F.col("total_bytes")
    return sizes_df.withColumns(
        {
            "mb": rounded_ratio(total_bytes, 10**6, 1),
            "share_pct": percent(total_bytes, grand_total(sizes_df, "total_bytes")),
        }
    ).orderBy(total_bytes.desc(), "column_name")


def estimate_scan_cost(chunks: DataFrame, scans: Mapping[str, ScanSpec]) -> DataFrame:
    """Estimate the files, chunks and bytes that each named scan reads per feed. Partition columns add no cost."""
    costs = [
        F.struct(
            F.lit(name).alias("report"),
            F.count_if(scan.needs_column()).alias("file_chunks"),
            F.sum(F.when(scan.needs_column(), F.col("compressed_bytes"))).alias(
                "file_bytes"
            ),
        )
        for name, scan in scans.items()
    ]
    files_df = (
        finished(chunks)
        .groupBy("feed", "file_path")
        .agg(F.array(*costs).alias("costs"))
    )
    scan_costs_df = files_df.select(
        "feed", "costs", *extract_partition_period("file_path")
    ).select("*", F.inline("costs"))
    partition_filter = F.coalesce(
        *(
            F.when(F.col("report") == name, scan.needs_period())
            for name, scan in scans.items()
        )
    )
    is_scanned = partition_filter & (F.col("file_chunks") > 0)
    return scan_costs_df.groupBy("feed", "report").agg(
        F.count_if(is_scanned).alias("files"),
        sum_or_zero(F.when(is_scanned, F.col("file_chunks"))).alias("chunks"),
        sum_or_zero(F.when(is_scanned, F.col("file_bytes"))).alias("bytes_read"),
    )


def estimate_daily_row_group_pruning(chunks: DataFrame, time_column: str) -> DataFrame:
    """Count the row groups that a single-day filter reads and prunes, for each file and `day` of its month.

    A row group without usable min/max statistics can never be pruned.
    """
    row_groups_df = (
        finished(chunks)
        .filter(F.col("column_name") == time_column)
        .select(
            "file_path",
            "row_group_rows",
            parse_timestamp_seconds("stats_min").cast("date").alias("first_day"),
            parse_timestamp_seconds("stats_max").cast("date").alias("last_day"),
            *extract_partition_period("file_path"),
        )
    )
    month_start = F.make_date(*PERIOD_COLUMNS, F.lit(1))
    must_read = F.expr(
        "first_day IS NULL OR last_day IS NULL OR day BETWEEN first_day AND last_day"
    )
    return (
        row_groups_df.withColumn(
            "day", explode_date_range(month_start, F.last_day(month_start))
        )
        .groupBy("file_path", "day")
        .agg(
            F.count_if(must_read).alias("groups_read"),
            F.count_if(~must_read).alias("groups_skipped"),
            sum_or_zero(F.when(must_read, F.col("row_group_rows"))).alias("rows_read"),
        )
    )
