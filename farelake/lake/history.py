"""Commit history and source file lineage for each monthly partition of the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farelake.functions.periods import Period
from farelake.sources.monthly_table import PublicationKind, LogEntry
from farelake.sources.workspace import create_local_dataframe
from farelake.trips.datasets import Lake

HISTORY_SCHEMA = """
    run string, kind string, year int, month int, source_path string, source_rows bigint, source_edition string
"""
_SOURCE_COLUMNS = ("source_path", "source_rows", "source_edition")


def read_history(lake: Lake) -> DataFrame:
    """Return one row per partition load, compaction, reflag or rollback, with the source file as of that commit.

    Each `run` is named after its UTC timestamp and is recorded by the same rename that commits its partitions.
    """
    log_entries = lake.trip_table.log()
    rows = [
        (
            entry.publication,
            entry.kind.value,
            *entry.period,
            *map(entry.notes.get, _SOURCE_COLUMNS),
        )
        for entry in log_entries
    ]
    return create_local_dataframe(lake.spark, rows, HISTORY_SCHEMA)


def get_current_editions(lake: Lake) -> dict[Period, LogEntry]:
    """Return the log entry of the load or rollback that produced each partition's current rows."""
    return {
        entry.period: entry
        for entry in lake.trip_table.log()
        if entry.kind in (PublicationKind.LOAD, PublicationKind.ROLLBACK)
    }
