"""Parquet footer profiling for a delivery folder, a lake, or an archive containing many of each."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.periods import Period
from farelake.profiling import archive, layout, schemas
from farelake.sources.footers import (
    explode_chunks,
    explode_fields,
    files_of,
    list_folder,
    list_folders,
    list_table_files,
    read_footers,
)
from farelake.sources.parquet import write_atomically
from farelake.sources.workspace import materialize
from farelake.trips.datasets import Lake
from farelake.trips.schema import PICKUP

# Columns and partitions that the standard reports scan with their default parameters.
REPORT_SCANS = {
    "trips_by_year": layout.ScanSpec(["is_suspect"]),
    "revenue_by_year": layout.ScanSpec(["is_suspect", "total_amount"]),
    "top_pickup_zones": layout.ScanSpec(
        ["is_suspect", "pu_location_id"], [Period(2024, 1)]
    ),
    "same_month_across_years": layout.ScanSpec(
        ["is_suspect", "trip_distance", "total_amount"],
        [Period(2019, 4), Period(2020, 4), Period(2025, 4)],
    ),
}

SOURCE_VIEWS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "files": files_of,
    "volume": lambda footers: archive.volume(files_of(footers)),
    "columns": lambda footers: schemas.count_matching_columns(explode_fields(footers)),
    "drift": lambda footers: schemas.summarize_schema_drift(explode_fields(footers)),
    "boundaries": lambda footers: schemas.drift_boundaries(explode_fields(footers)),
    "required": lambda footers: schemas.check_columns(explode_fields(footers)),
}

LAKE_VIEWS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "months": lambda chunks: layout.summarize_month_layout(chunks, PICKUP),
    "files": layout.file_layout,
    "columns": layout.column_storage,
    "reports": lambda chunks: layout.estimate_scan_cost(chunks, REPORT_SCANS),
    "days": lambda chunks: layout.estimate_daily_row_group_pruning(chunks, PICKUP),
}


def profile_sources(
    spark: SparkSession, folder: str, view: str = "columns"
) -> DataFrame:
    """Compute one of the `SOURCE_VIEWS` for a folder of Parquet files, treating the folder as a single feed."""
    footers = materialize(read_footers(list_folder(spark, folder), with_chunks=False))
    return SOURCE_VIEWS[view](footers.withColumn("feed", F.lit(folder)))


def profile_lake(lake: Lake, view: str = "months") -> DataFrame:
    """Compute one of the `LAKE_VIEWS` for the lake's trips table."""
    return LAKE_VIEWS[view](
        layout.read_table_chunks(lake.trip_table).withColumn("feed", F.lit(lake.folder))
    )


def write_archive_inventory(
    spark: SparkSession, archive_root: str, output_dir: str
) -> None:
    """Write `footer_files`, `footer_fields` and `footer_chunks` for an archive into a new folder.

    The archive has a folder per feed, with its source files in `raw` and its lake in `lake`. Paths are
    stored as archive/FEED/..., so that they do not depend on where the archive is mounted.
    """
    source_files = list_folders(spark, f"{archive_root}/*/raw", "yellow_tripdata_*")
    source_footers = _parse_archive_paths(
        materialize(read_footers(source_files, with_chunks=False)), "raw/[^/]+"
    )
    lake_footers = _parse_archive_paths(
        read_footers(list_table_files(spark, f"{archive_root}/*/lake/trips")),
        "lake/trips(/[^/]+){3}",
    )
    tables = {
        "footer_files": files_of(source_footers),
        "footer_fields": explode_fields(source_footers),
        "footer_chunks": explode_chunks(lake_footers),
    }
    for name, df in tables.items():
        write_atomically(df, f"{output_dir}/{name}.parquet")


def _parse_archive_paths(footers: DataFrame, subpath_pattern: str) -> DataFrame:
    """Add `feed` and normalize `file_path`, given a regex for the path relative to the feed's folder."""
    relative_path = F.regexp_extract("file_path", rf"[^/]+/{subpath_pattern}\z", 0)
    return footers.withColumns(
        {
            "feed": F.substring_index(relative_path, "/", 1),
            "file_path": F.concat(F.lit("archive/"), relative_path),
        }
    )
