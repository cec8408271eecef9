"""Incrementally sync a working lake to a separate serving root, copying only new or rewritten months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.periods import Period, in_periods
from farelake.lake.versions import get_month_versions
from farelake.sources.filesystem import FileSystem
from farelake.sources.footers import copy_files, list_partition_files, list_table_files
from farelake.sources.workspace import create_local_dataframe
from farelake.trips.datasets import Lake


class CopyMismatchError(RuntimeError):
    """Raised before publishing when a copied file differs from its source."""


def sync(working_lake: Lake, serving_lake: Lake) -> DataFrame:
    """Sync `working_lake` to `serving_lake`, and return each month's `action`: 'copied', 'replaced' or 'kept'.

    Changes are detected from file listings alone, by comparing each month's version with the serving lake's log.
    Executors copy the files byte for byte and read them back to verify them. All months are then published atomically.
    """
    table = serving_lake.trip_table
    table.recover()
    working_versions = {
        Period(year, month): version
        for year, month, version in get_month_versions(working_lake).collect()
    }
    serving_versions = dict.fromkeys(table.periods())
    serving_versions |= {
        entry.period: entry.notes.get("version")
        for entry in table.log()
        if entry.period in serving_versions
    }
    changed_periods = sorted(
        period
        for period, version in working_versions.items()
        if serving_versions.get(period) != version
    )

    _copy_zones(working_lake, serving_lake)
    serving_lake.remember_limits(working_lake.limits())
    if changed_periods:
        metadata = {
            period: {
                "source_path": working_lake.folder,
                "version": working_versions[period],
            }
            for period in changed_periods
        }
        with table.stage() as staged:
            _copy_and_verify(
                list_partition_files(working_lake.trip_table).filter(
                    in_periods(changed_periods)
                ),
                staged.root,
                levels=3,
            )
            table.publish(staged, changed_periods, notes=metadata)
    actions = dict.fromkeys(sorted(working_versions), "kept")
    actions |= {
        period: "replaced" if period in serving_versions else "copied"
        for period in changed_periods
    }
    rows = [(*period, action) for period, action in actions.items()]
    return create_local_dataframe(
        working_lake.spark, rows, "year int, month int, action string"
    )


def _copy_zones(working_lake: Lake, serving_lake: Lake) -> None:
    """Copy the zone dimension if the serving lake lacks it. It is loaded only once, so it never needs updating."""
    if working_lake.has("zones") and not serving_lake.has("zones"):
        fs = FileSystem(serving_lake.spark, serving_lake.folder)
        with fs.staging_folder(serving_lake.folder) as staging_dir:
            _copy_and_verify(
                list_table_files(working_lake.spark, working_lake.zone_folder),
                f"{staging_dir}/zones",
                levels=1,
            )
            fs.move(f"{staging_dir}/zones", serving_lake.zone_folder)


def _copy_and_verify(files_df: DataFrame, target_dir: str, levels: int) -> None:
    """Copy the files into `target_dir`, preserving the last `levels` path components, and verify each copy."""
    target_root = FileSystem(files_df.sparkSession, target_dir).qualified(target_dir)
    target_path = F.concat(
        F.lit(f"{target_root}/"), F.substring_index("file_path", "/", -levels)
    ).alias("target")
    copies_df = copy_files(files_df.select("file_path", target_path))
    (mismatched_path,) = (
        copies_df.filter("NOT identical").agg(F.min("file_path")).first()
    )
    if mismatched_path:
        raise CopyMismatchError(f"the copy of {mismatched_path} differs from it")
