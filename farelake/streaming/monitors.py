"""Streaming jobs that maintain aggregates. State size grows with the time range, not with the number of trips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.money import exact_sum, from_cents, sum_cents
from farelake.functions.periods import PERIOD_COLUMNS
from farelake.operators.intervals import merge_intervals
from farelake.sources.monthly_table import MonthlyTable
from farelake.streaming.base import StreamJob
from farelake.streaming.landing import Landing
from farelake.streaming.sinks import (
    SnapshotTable,
    merge_monthly_increments,
    upsert_months,
)
from farelake.trips.dimensions import join_zone_labels, filter_zones_by_name
from farelake.trips.rules import IN_FILE_MONTH_SQL, build_suspect_sql
from farelake.trips.schema import AIRPORTS, FILE_PERIOD_SQL, PICKUP


class QualityCounters(StreamJob):
    """Count read, discarded and suspect rows per month and vendor. Alert if the bad row ratio exceeds `alert_share`."""

    output_mode = "complete"
    state_partitions = 4
    schema = """
        year int, month int, vendor_id int, rows_read bigint, rows_discarded bigint, rows_suspect bigint, alert boolean
    """

    def __init__(self, landing: Landing, folder: str, alert_share: float = 0.05):
        super().__init__(landing, folder)
        self.alert_share = alert_share
        self.table = SnapshotTable(self.spark, f"{self.folder}/counters", self.schema)

    def stream(self) -> DataFrame:
        quality_flags = self.landing.raw_rows().selectExpr(
            "source_file",
            "int(VendorID) AS vendor_id",
            f"({IN_FILE_MONTH_SQL}) IS TRUE AS kept",
            f"{build_suspect_sql(self.landing.limits())} AS is_suspect",
        )
        counters = quality_flags.groupBy(
            *map(F.expr, FILE_PERIOD_SQL), "vendor_id"
        ).agg(
            F.count("*").alias("rows_read"),
            F.expr("count_if(NOT kept) AS rows_discarded"),
            F.expr("count_if(kept AND is_suspect) AS rows_suspect"),
        )
        return counters.withColumn(
            "alert",
            F.expr("(rows_discarded + rows_suspect) / rows_read") > self.alert_share,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.table.advance(batch_id, lambda _: batch_df):
            # Spark commits aggregation state only when the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()

    def result(self) -> DataFrame:
        return self.table.read()


class WindowedTotals(StreamJob):
    """Totals per time window. Spark holds the sums in state and emits updated rows, including updates from late data.

    `zones` defaults to the zone lookup table in the landing folder.
    """

    output_mode = "update"
    state_partitions = 8
    schema: str
    keys: Sequence[str]

    def __init__(self, landing: Landing, folder: str, zones: DataFrame | None = None):
        super().__init__(landing, folder)
        self.zones = landing.zones() if zones is None else zones
        self.table = MonthlyTable(
            self.spark, f"{self.folder}/windows", self.schema, sort_by=self.keys
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        updates = batch_df.selectExpr(
            "*", "year(window_start) AS year", "month(window_start) AS month"
        )
        upsert_months(self.table, updates, self.keys)

    def result(self) -> DataFrame:
        return self.table.read().drop(*PERIOD_COLUMNS)


class HourlyBoroughDemand(WindowedTotals):
    """Pickups and revenue per borough in one-hour tumbling windows."""

    schema = "window_start timestamp_ntz, borough string, trips bigint, revenue double"
    keys = ("window_start", "borough")

    def stream(self) -> DataFrame:
        trips = join_zone_labels(
            self.landing.valid_trips(), self.zones, "pu_location_id", borough="Borough"
        )
        hourly_totals = _aggregate_window_totals(
            trips, F.window(PICKUP, "1 hour"), "borough"
        )
        return hourly_totals.selectExpr(
            "window.start AS window_start", "borough", "trips", "revenue"
        )


class AirportRevenue(WindowedTotals):
    """Pickups and revenue per airport in one-hour windows that slide every 15 minutes."""

    schema = "window_start timestamp_ntz, window_end timestamp_ntz, airport string, pickups bigint, revenue double"
    keys = ("window_start", "airport")

    def stream(self) -> DataFrame:
        airports = filter_zones_by_name(self.zones, AIRPORTS)
        trips = join_zone_labels(
            self.landing.valid_trips(), airports, "pu_location_id", airport="Zone"
        )
        window_totals = _aggregate_window_totals(
            trips, F.window(PICKUP, "60 minutes", "15 minutes"), "airport"
        )
        return window_totals.selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "airport",
            "trips AS pickups",
            "revenue",
        )


class ZoneTotals(StreamJob):
    """Maintain a serving table with each pickup zone's running totals and the total amount of its latest trip."""

    schema = """
        pu_location_id int, trips bigint, revenue double,
        first_pickup timestamp_ntz, last_pickup timestamp_ntz, last_total double
    """

    def __init__(self, landing: Landing, folder: str):
        super().__init__(landing, folder)
        self.table = SnapshotTable(self.spark, f"{self.folder}/totals", self.schema)

    def stream(self) -> DataFrame:
        """Project trips to the table schema so that a single aggregation can merge them with the existing rows."""
        return _read_trips_with_pickup_zone(self.landing).selectExpr(
            "pu_location_id",
            "1L AS trips",
            "total_amount AS revenue",
            f"{PICKUP} AS first_pickup",
            f"{PICKUP} AS last_pickup",
            "total_amount AS last_total",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        def upsert(existing_df: DataFrame) -> DataFrame:
            latest_trip = F.max(F.struct("last_pickup", "last_total"))
            return (
                existing_df.unionByName(batch_df)
                .groupBy("pu_location_id")
                .agg(
                    F.sum("trips").alias("trips"),
                    exact_sum("revenue").alias("revenue"),
                    F.min("first_pickup").alias("first_pickup"),
                    latest_trip["last_pickup"].alias("last_pickup"),
                    latest_trip["last_total"].alias("last_total"),
                )
            )

        self.table.advance(batch_id, upsert)

    def result(self) -> DataFrame:
        return self.table.read()


class DemandSpells(StreamJob):
    """Sessionize each zone's pickups using an inactivity gap of `gap_minutes`.

    Spark's session windows require a watermark, which would drop late trips, and sort all of a zone's trips in
    one task. Instead, each batch is pre-aggregated to one interval per zone and tumbling window of `gap_minutes`,
    which is too short to contain a gap. The intervals are then merged with the existing sessions of their months.
    Sessions are split at month boundaries so that a batch rewrites only its own months, and are merged on read.
    """

    schema = """
        pu_location_id int, first_pickup timestamp_ntz, last_pickup timestamp_ntz,
        trips bigint, cents bigint, batch_id bigint
    """

    def __init__(self, landing: Landing, folder: str, gap_minutes: int = 30):
        super().__init__(landing, folder)
        self.gap_minutes = gap_minutes
        self.table = MonthlyTable(self.spark, f"{self.folder}/spells", self.schema)

    def stream(self) -> DataFrame:
        return _read_trips_with_pickup_zone(self.landing).select(
            *PERIOD_COLUMNS, "pu_location_id", PICKUP, "total_amount"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        window_start = F.window(PICKUP, f"{self.gap_minutes} minutes")["start"].alias(
            "stretch"
        )
        intervals = batch_df.groupBy(
            *PERIOD_COLUMNS, "pu_location_id", window_start
        ).agg(
            F.min(PICKUP).alias("first_pickup"),
            F.max(PICKUP).alias("last_pickup"),
            F.count("*").alias("trips"),
            sum_cents("total_amount").alias("cents"),
        )

        def merge_sessions(df: DataFrame) -> DataFrame:
            # A month has at most one row per zone and window. One shuffle by month covers both the merge and the write.
            return self._join(df.repartition(*PERIOD_COLUMNS), *PERIOD_COLUMNS)

        merge_monthly_increments(
            self.table, intervals.drop("stretch"), batch_id, merge_sessions
        )

    def result(self) -> DataFrame:
        monthly_sessions = self.table.read()
        month_start = "make_timestamp_ntz(year, month, 1, 0, 0, 0)"
        gap = f"INTERVAL {self.gap_minutes} MINUTES"
        is_within_month = F.expr(
            f"first_pickup - {gap} >= {month_start} AND last_pickup + {gap} < {month_start} + INTERVAL 1 MONTH"
        )
        boundary_sessions = self._join(monthly_sessions.filter(~is_within_month))
        sessions = boundary_sessions.union(
            monthly_sessions.filter(is_within_month).select(boundary_sessions.columns)
        )
        return sessions.withColumn("revenue", from_cents("cents")).drop("cents")

    def _join(self, intervals: DataFrame, *partition_columns: str) -> DataFrame:
        keys = ["pu_location_id", *partition_columns]
        return merge_intervals(
            intervals,
            keys,
            "first_pickup",
            "last_pickup",
            self.gap_minutes,
            ["trips", "cents"],
        )


def _read_trips_with_pickup_zone(landing: Landing) -> DataFrame:
    return landing.valid_trips().filter("pu_location_id IS NOT NULL")


def _aggregate_window_totals(trips: DataFrame, window: Column, key: str) -> DataFrame:
    return trips.groupBy(window, key).agg(
        F.count("*").alias("trips"), exact_sum("total_amount").alias("revenue")
    )
