"""CLI command handlers. Each handler's docstring is its help text, and its return value is the exit status."""

from __future__ import annotations

import sys
import time
from argparse import Namespace
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from farelake.catalog import get_query_options
from farelake.lake import ingest as ingestion
from farelake.lake import maintenance, rollups
from farelake.lake import reconcile as reconciliation
from farelake.lake import sync as syncing
from farelake.lake.cache import ReportCache
from farelake.lake.export import export_trips
from farelake.lake.history import read_history
from farelake.profiling import folders
from farelake.profiling.explore import explore_files, schema_changes
from farelake.serving.gateway import SqlGateway
from farelake.sources.parquet import write_atomically
from farelake.streaming import feeds, monitors
from farelake.streaming.landing import Landing
from farelake.trips.datasets import Lake, MonthlyFiles, open_lake, open_trips
from farelake.trips.rules import Limits

STREAM_JOBS = {
    "ingest": feeds.LakeIngest,
    "distinct": feeds.DistinctTrips,
    "quality": monitors.QualityCounters,
    "hourly-demand": monitors.HourlyBoroughDemand,
    "airport-revenue": monitors.AirportRevenue,
    "zone-totals": monitors.ZoneTotals,
    "spells": monitors.DemandSpells,
}


def ingest(spark: SparkSession, args: Namespace) -> int:
    """Load monthly source files into a lake. Exits with 1 if an existing source file fails to load."""
    ingest_args = (spark, args.source, args.lake, args.first, args.last, args.rebuild)
    if args.dry_run:
        report_df = ingestion.plan_ingest(
            *ingest_args, reload_changed=args.reload_changed
        )
    else:
        report_df = ingestion.ingest(
            *ingest_args,
            reload_changed=args.reload_changed,
            limits=_limits(spark, args),
            zone_list=args.zone_list,
        )
    _show(report_df, args)
    status_counts = dict(report_df.groupBy("status").count().collect())
    print(
        ", ".join(
            f"{count} {status}" for status, count in sorted(status_counts.items())
        )
    )
    return int(ingestion.Status.TRANSFORM_FAILED in status_counts)


def reconcile(spark: SparkSession, args: Namespace) -> int:
    """Check the last ingest report against the sources and the lake. Exits with 1 on a mismatch."""
    totals = reconciliation.reconcile(
        open_lake(spark, args.lake), MonthlyFiles(spark, args.source)
    ).first()
    print("\n".join(f"{name}: {value}" for name, value in totals.asDict().items()))
    return int(not totals.balanced)


def history(spark: SparkSession, args: Namespace) -> None:
    """List each month's loads, rewrites and rollbacks with their source files, latest first."""
    _show(
        read_history(open_lake(spark, args.lake)).orderBy(
            "run", "year", "month", ascending=False
        ),
        args,
    )


def roll_back(spark: SparkSession, args: Namespace) -> int:
    """Roll back monthly partitions to their previous version. Exits with 1 if any has no previous version."""
    restored_periods = maintenance.roll_back(open_lake(spark, args.lake), args.periods)
    for period in args.periods:
        print(
            f"{period}: {'rolled back' if period in restored_periods else 'has no earlier edition'}"
        )
    return int(set(restored_periods) != set(args.periods))


def sync(spark: SparkSession, args: Namespace) -> None:
    """Publish a lake to a serving folder, copying and verifying only the months that are new or rewritten."""
    _show(syncing.sync(open_lake(spark, args.lake), Lake(spark, args.serving)), args)


def profile(spark: SparkSession, args: Namespace) -> None:
    """Profile a source folder from its file listing and Parquet footers, without reading rows."""
    _show(folders.profile_sources(spark, args.source, args.view), args)


def explore(spark: SparkSession, args: Namespace) -> None:
    """Summarise the columns of monthly source files, comparing each with the same column in the previous file."""
    profile_fn = schema_changes if args.schemas_only else explore_files
    _show(
        profile_fn(MonthlyFiles(spark, args.source), args.periods).orderBy(
            "file_name", "column_key"
        ),
        args,
    )


def layout(spark: SparkSession, args: Namespace) -> None:
    """Report a lake's storage layout and scan cost from its Parquet footers."""
    _show(folders.profile_lake(open_lake(spark, args.lake), args.view), args)


def inventory(spark: SparkSession, args: Namespace) -> None:
    """Extract Parquet footer metadata from a feed archive into the tables that the archive queries read."""
    folders.write_archive_inventory(spark, args.archive, args.output)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact monthly partitions into a few sorted files with large row groups."""
    lake = open_lake(spark, args.lake)
    _show(
        maintenance.compact(
            lake, args.periods or maintenance.find_fragmented_periods(lake)
        ),
        args,
    )


def reflag(spark: SparkSession, args: Namespace) -> None:
    """Recompute the lake's suspect flags with new limits."""
    _show(maintenance.reflag(open_lake(spark, args.lake), _limits(spark, args)), args)


def rollup(spark: SparkSession, args: Namespace) -> None:
    """Refresh the lake's daily and monthly summary tables."""
    _show(rollups.refresh_rollups(open_lake(spark, args.lake), args.periods), args)


def export(spark: SparkSession, args: Namespace) -> None:
    """Write trips with their pickup zone as JSON lines into a new folder."""
    source = open_trips(spark, args.data)
    export_trips(source.trips(args.periods), source.zones(), args.output)


def sql(spark: SparkSession, args: Namespace) -> int:
    """Run Spark SQL over the views trips, valid_trips and zones, and print the result as JSON."""
    gateway = SqlGateway(
        open_trips(spark, args.data), args.max_rows, args.timeout, args.portuguese
    )
    start_time = time.monotonic()
    response = (
        gateway.answer_file(args.statement)
        if args.file
        else gateway.answer(args.statement)
    )
    if response.row_count is None:
        print(f"status {response.status}: {response.body}", file=sys.stderr)
        return 1
    print(response.body)
    truncation_note = ", and there are more" if response.truncated else ""
    print(
        f"{response.row_count} rows in {time.monotonic() - start_time:.2f} s{truncation_note}",
        file=sys.stderr,
    )
    return 0


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on a landing folder, resuming from its last checkpoint."""
    limits = open_lake(spark, args.limits_of).limits() if args.limits_of else Limits()
    job = STREAM_JOBS[args.job](
        Landing(spark, args.landing, args.files_per_batch, args.pause, limits),
        args.output,
    )
    job.start(args.every).awaitTermination()
    _show(job.result(), args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a lake, a folder of monthly files or a folder of raw tables."""
    options = {name: getattr(args, name) for name in get_query_options(args.query)}
    if args.cache:
        result_df = (
            ReportCache(open_lake(spark, args.data), args.cache)
            .answer_query(args.query, **options)
            .rows
        )
    else:
        result_df = args.query(spark, args.data, **options)
    if args.output:
        write_atomically(result_df, args.output)
    else:
        _show(result_df, args)


def _show(df: DataFrame, args: Namespace) -> None:
    df.show(args.show, truncate=80)


def _limits(spark: SparkSession, args: Namespace) -> Limits:
    """Return the lake's limits with any command-line overrides applied."""
    overrides = {
        name: value
        for name in ("max_distance", "max_total")
        if (value := getattr(args, name)) is not None
    }
    return replace(Lake(spark, args.lake).limits(), **overrides)
