"""Fingerprints of a lake's files, used to detect stale derived data.

They are computed from the name, size and modification time in the file listing, without opening any files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.periods import PERIOD_COLUMNS
from farelake.sources.footers import list_partition_files, list_table_files
from farelake.sources.monthly_table import EMPTY_MONTH_FILE
from farelake.trips.datasets import Lake


def get_lake_version(lake: Lake) -> str:
    """Return a single fingerprint of all files that contain trips or zones."""
    files_df = (
        list_partition_files(lake.trip_table)
        .drop(*PERIOD_COLUMNS)
        .union(list_table_files(lake.spark, lake.zone_folder))
    )
    data_files_df = files_df.filter(
        ~F.col("file_path").endswith(f"/{EMPTY_MONTH_FILE}")
    )
    return data_files_df.agg(_fingerprint()).first().version


def get_month_versions(lake: Lake) -> DataFrame:
    """Return the `version` of each published month in the trip table."""
    return (
        list_partition_files(lake.trip_table)
        .groupBy(PERIOD_COLUMNS)
        .agg(_fingerprint())
    )


def _fingerprint() -> Column:
    # Hash the path from the year directory onward, so the fingerprint is independent of the lake's root path.
    digest = F.bit_xor(
        F.xxhash64(F.substring_index("file_path", "/", -3), "size_bytes", "modified")
    )
    return F.concat_ws("-", F.count("*"), F.hex(digest)).alias("version")
