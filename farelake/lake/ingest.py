"""Restartable ingest job that loads monthly source files into the lake and writes an audit report."""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.periods import PERIOD_COLUMNS, Period
from farelake.lake.history import get_current_editions
from farelake.lake.load import load_periods, load_zone_dimension
from farelake.lake.waves import waves
from farelake.sources.monthly_table import PublicationKind
from farelake.sources.text import read_csv, write_csv_file
from farelake.sources.workspace import create_local_dataframe
from farelake.trips.datasets import ZONE_LIST_FILE, Lake, MonthlyFiles, SourceFile
from farelake.trips.rules import Limits
from farelake.trips.schema import FIRST_PERIOD, LAST_PERIOD, format_source_file_name

log = logging.getLogger(__name__)

REPORT_FILE = "ingest_report.csv"
REPORT_SCHEMA = """
    year int, month int, status string, rows_read bigint, rows_written bigint, rows_discarded bigint,
    rows_suspect bigint, seconds double, error string
"""
PLAN_SCHEMA = "year int, month int, status string, rows_read bigint, error string, source_path string, lake_path string"


class Status(StrEnum):
    """Ingest status of a period. `PENDING` only appears in plans."""

    OK = "ok"
    SKIPPED = "skipped"
    SOURCE_MISSING = "source_missing"
    TRANSFORM_FAILED = "transform_failed"
    PENDING = "pending"


LOADED_STATUSES = (Status.OK.value, Status.SKIPPED.value)


class PeriodOutcome(NamedTuple):
    """A period's report row before the lake's row counts are added. `rows_read` comes from the Parquet footer."""

    status: Status
    rows_read: int | None = None
    error: str | None = None


def ingest(
    spark: SparkSession,
    source_folder: str,
    lake_root: str,
    first: Period = FIRST_PERIOD,
    last: Period = LAST_PERIOD,
    rebuild: bool = False,
    *,
    reload_changed: bool = False,
    limits: Limits | None = None,
    zone_list: str | None = None,
) -> DataFrame:
    """Load the months from `first` to `last` into the lake, then save and return the report.

    Existing partitions are skipped, so an interrupted run can safely be restarted. `rebuild` reloads them all,
    and `reload_changed` reloads only those whose source file has changed. `zone_list` is the zone lookup CSV
    and defaults to the one in the source folder. Pending months are loaded in batches, one job per batch, and
    each month reports its batch's duration as `seconds`.

    Trips are flagged using the lake's limits. Passing `limits` replaces the stored limits, but months not
    loaded in this run keep their flags until the next `reflag`.
    """
    lake = Lake(spark, lake_root)
    source = MonthlyFiles(spark, source_folder)
    lake.trip_table.recover()
    outcomes = _plan_periods(lake, source, first.through(last), rebuild, reload_changed)
    load_zone_dimension(lake, zone_list or f"{source.folder}/{ZONE_LIST_FILE}")
    if limits:
        lake.remember_limits(limits)

    pending_row_counts = {
        period: outcome.rows_read
        for period, outcome in outcomes.items()
        if outcome.status is Status.PENDING
    }
    durations = {}
    for batch in waves(spark, pending_row_counts):
        start_time = time.monotonic()
        outcomes |= _ingest_periods(lake, source, batch)
        durations |= dict.fromkeys(batch, round(time.monotonic() - start_time, 3))
    write_csv_file(
        _build_report(lake, outcomes, durations), f"{lake.folder}/{REPORT_FILE}"
    )
    return read_report(lake)


def plan_ingest(
    spark: SparkSession,
    source_folder: str,
    lake_root: str,
    first: Period = FIRST_PERIOD,
    last: Period = LAST_PERIOD,
    rebuild: bool = False,
    *,
    reload_changed: bool = False,
) -> DataFrame:
    """Dry-run `ingest`: return each month's planned status and paths without reading rows or writing anything."""
    lake = Lake(spark, lake_root)
    source = MonthlyFiles(spark, source_folder)
    rows = [
        (
            *period,
            *outcome,
            f"{source.folder}/{format_source_file_name(period)}",
            lake.trip_table.folder(period),
        )
        for period, outcome in _plan_periods(
            lake, source, first.through(last), rebuild, reload_changed
        ).items()
    ]
    return create_local_dataframe(spark, rows, PLAN_SCHEMA)


def read_report(lake: Lake) -> DataFrame:
    """Read the latest ingest report: one row per period, with row counts only for periods in the lake."""
    return read_csv(lake.spark, f"{lake.folder}/{REPORT_FILE}", REPORT_SCHEMA)


def _plan_periods(
    lake: Lake,
    source: MonthlyFiles,
    periods: Sequence[Period],
    rebuild: bool,
    reload_changed: bool,
) -> dict[Period, PeriodOutcome]:
    periods_to_skip = set() if rebuild else set(lake.trip_table.periods())
    current_entries = {
        period: entry
        for period, entry in get_current_editions(lake).items()
        if period in periods_to_skip
    }
    if reload_changed:
        loaded_versions = {
            period: entry.notes.get("source_edition")
            for period, entry in current_entries.items()
        }
        periods_to_skip &= {
            period
            for period, file in source.files.items()
            if loaded_versions.get(period) == file.edition
        }
    outcomes = {
        period: _precheck_period(
            period, source.files.get(period), period in periods_to_skip
        )
        for period in periods
    }
    for period, entry in current_entries.items():
        # For a rolled-back partition, report the restored version's source row count, not the replaced version's.
        if (
            entry.kind is PublicationKind.ROLLBACK
            and period in outcomes
            and outcomes[period].status is Status.SKIPPED
        ):
            outcomes[period] = PeriodOutcome(
                Status.SKIPPED,
                entry.notes.get("source_rows", outcomes[period].rows_read),
            )
    return outcomes


def _precheck_period(
    period: Period, file: SourceFile | None, should_skip: bool
) -> PeriodOutcome:
    """Determine a period's initial status from the file listing and Parquet footer alone."""
    if file is None:
        return PeriodOutcome(
            Status.SOURCE_MISSING,
            error=f"{format_source_file_name(period)} was not delivered",
        )
    if should_skip and file.error is None:
        return PeriodOutcome(Status.SKIPPED, file.num_rows)
    if file.problem:
        return PeriodOutcome(Status.TRANSFORM_FAILED, error=file.problem)
    return PeriodOutcome(Status.PENDING, file.num_rows)


def _ingest_periods(
    lake: Lake, source: MonthlyFiles, periods: Sequence[Period]
) -> dict[Period, PeriodOutcome]:
    failures = load_periods(lake, source, periods)
    loaded_files = {
        period: source.files[period] for period in periods if period not in failures
    }
    log.info(
        "published %d of the %d months from %s to %s",
        len(loaded_files),
        len(periods),
        periods[0],
        periods[-1],
    )
    failed_outcomes = {
        period: PeriodOutcome(Status.TRANSFORM_FAILED, error=reason)
        for period, reason in failures.items()
    }
    return failed_outcomes | {
        period: PeriodOutcome(Status.OK, file.num_rows)
        for period, file in loaded_files.items()
    }


def _build_report(
    lake: Lake, outcomes: dict[Period, PeriodOutcome], durations: dict[Period, float]
) -> DataFrame:
    """Build the audit report, counting written and suspect rows from the data stored in the lake."""
    outcomes_df = create_local_dataframe(
        lake.spark,
        [
            (*period, *outcome, durations.get(period, 0.0))
            for period, outcome in outcomes.items()
        ],
        "year int, month int, status string, rows_read bigint, error string, seconds double",
    )
    trips_df = lake.trips(
        [
            period
            for period, outcome in outcomes.items()
            if outcome.status in LOADED_STATUSES
        ]
    )
    counts_df = trips_df.groupBy(PERIOD_COLUMNS).agg(
        F.count("*").alias("trips"), F.count_if("is_suspect").alias("flagged")
    )
    joined_df = outcomes_df.join(counts_df, PERIOD_COLUMNS, "left").fillna(
        0, ["trips", "flagged"]
    )
    report_df = joined_df.selectExpr(
        *PERIOD_COLUMNS,
        "status",
        "rows_read",
        "nvl2(rows_read, trips, NULL) AS rows_written",
        "rows_read - trips AS rows_discarded",
        "nvl2(rows_read, flagged, NULL) AS rows_suspect",
        "seconds",
        "error",
    )
    return report_df.orderBy(PERIOD_COLUMNS)
