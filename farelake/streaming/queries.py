"""Named queries that run the streaming jobs.

Each query simulates rolling out a new job on a source folder: the job processes the recent schema versions,
stops, then restarts and backfills the oldest version, whose rows arrive years late. The output and
checkpoint are written to a new folder in the cluster's shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.lake.reconcile import compute_monthly_totals
from farelake.sources.workspace import generate_output_path
from farelake.streaming.base import StreamJob
from farelake.streaming.feeds import DistinctTrips, LakeIngest
from farelake.streaming.landing import Landing
from farelake.streaming.monitors import (
    AirportRevenue,
    DemandSpells,
    HourlyBoroughDemand,
    QualityCounters,
    ZoneTotals,
)

BACKFILLED_ERAS = ("v1",)


def stream_ingest_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each incoming trip into a lake exactly once and return the lake's monthly totals."""
    return compute_monthly_totals(_run_with_backfill(LakeIngest, spark, data_dir))


def stream_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and deduplicate incoming trips, regardless of how far apart the duplicates arrive."""
    return _run_with_backfill(DistinctTrips, spark, data_dir)


def stream_quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count read, discarded and suspect rows per month and vendor, and alert on a high ratio of bad rows."""
    return _run_with_backfill(QualityCounters, spark, data_dir)


def stream_hourly_borough_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly pickups and revenue per borough, updating past windows when late trips arrive."""
    return _run_with_backfill(HourlyBoroughDemand, spark, data_dir)


def stream_airport_sliding_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain pickups and revenue per airport in one-hour windows that slide every 15 minutes."""
    return _run_with_backfill(AirportRevenue, spark, data_dir)


def stream_zone_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a serving table of each pickup zone's running totals and latest trip."""
    return _run_with_backfill(ZoneTotals, spark, data_dir)


def stream_zone_demand_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain pickup sessions per zone. Late trips may extend or merge existing sessions."""
    return _run_with_backfill(DemandSpells, spark, data_dir)


def _run_with_backfill(
    job_class: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    output_path = generate_output_path(spark, "stream")
    job_class(Landing(spark, data_dir, paused=BACKFILLED_ERAS), output_path).catch_up()
    restarted_job = job_class(Landing(spark, data_dir), output_path)
    restarted_job.catch_up()
    return restarted_job.result()
