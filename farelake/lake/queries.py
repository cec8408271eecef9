"""Lake jobs exposed as named queries.

Each query runs its job end to end on the source data in a directory. Output goes to a new directory in the
cluster's shared storage, so these queries never modify an existing lake; use the CLI for that.
"""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.money import exact_sum
from farelake.functions.periods import PERIOD_COLUMNS, Period, in_periods
from farelake.lake import maintenance, rollups
from farelake.lake.cache import ReportCache
from farelake.lake.drill import CrashingLake, SimulatedWriterCrash
from farelake.lake.export import export_trips
from farelake.lake.ingest import Status
from farelake.lake.load import load_periods, create_lake, find_overflow_periods
from farelake.lake.reconcile import compute_monthly_totals
from farelake.lake.sync import sync
from farelake.operators.conform import union_all
from farelake.plans.demand import count_trips
from farelake.plans.revenue import aggregate_trips_and_revenue
from farelake.profiling.folders import profile_lake
from farelake.sources.monthly_table import MonthlyTable, repartition_by_month
from farelake.sources.parquet import write_atomically
from farelake.sources.workspace import (
    materialize,
    generate_output_path,
    create_local_dataframe,
)
from farelake.trips.datasets import Lake, open_delivery, open_resent, open_trips
from farelake.trips.dimensions import join_zone_labels
from farelake.trips.rules import Limits
from farelake.trips.schema import FIRST_PERIOD, LAST_PERIOD


def build_trip_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform all source schemas into one flagged table, write it partitioned by month, and return the stored trips."""
    return create_lake(open_delivery(spark, data_dir)).trips()


def audit_lake_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lake and summarize each month's file layout from the Parquet footers."""
    return maintenance.audit_layout(create_lake(open_delivery(spark, data_dir)))


def lake_column_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lake and report storage size per column from its Parquet footers."""
    return profile_lake(create_lake(open_delivery(spark, data_dir)), "columns")


def reflag_lake(
    spark: SparkSession,
    data_dir: str,
    max_distance: float = 30.0,
    max_total: float = 200.0,
) -> DataFrame:
    """Build a lake with the default limits, reflag it with the given limits, and summarize the flag changes."""
    return maintenance.reflag(
        create_lake(open_delivery(spark, data_dir)), Limits(max_distance, max_total)
    )


def ingest_rebuild_resent(
    spark: SparkSession,
    data_dir: str,
    first: Period = FIRST_PERIOD,
    last: Period = LAST_PERIOD,
) -> DataFrame:
    """Build a lake, rebuild each resent month from only its new file, and report every month's status and totals."""
    lake = create_lake(open_delivery(spark, data_dir))
    resent = open_resent(spark, data_dir)
    resent_periods = resent.periods()
    failures = load_periods(lake, resent, resent_periods)
    statuses = {
        period: (Status.TRANSFORM_FAILED if period in failures else Status.OK).value
        for period in resent_periods
    }
    status_df = create_local_dataframe(
        spark,
        [
            (*period, statuses.get(period, "untouched"))
            for period in first.through(last)
        ],
        "year int, month int, status string",
    )
    return status_df.join(
        compute_monthly_totals(lake.trips()).drop("valid_trips"), PERIOD_COLUMNS, "left"
    ).fillna(0)


def roll_back_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lake, rebuild the resent months, roll them back, and report their trip counts after rebuild and rollback.

    A month that is new to the lake has no previous version to restore, so it keeps its new rows.
    """
    lake = create_lake(open_delivery(spark, data_dir))
    resent = open_resent(spark, data_dir)
    resent_periods = resent.periods()
    rebuilt_periods = sorted(
        set(resent_periods) - load_periods(lake, resent, resent_periods).keys()
    )
    rebuilt_counts_df = materialize(
        count_trips(lake.trips(rebuilt_periods), *PERIOD_COLUMNS)
    )
    restored_periods = maintenance.roll_back(lake, rebuilt_periods)
    status_rows = [(*period, period in restored_periods) for period in rebuilt_periods]
    return (
        create_local_dataframe(
            spark, status_rows, "year int, month int, rolled_back boolean"
        )
        .join(
            rebuilt_counts_df.withColumnRenamed("trips", "rebuilt_trips"),
            PERIOD_COLUMNS,
            "left",
        )
        .join(
            count_trips(lake.trips(rebuilt_periods), *PERIOD_COLUMNS),
            PERIOD_COLUMNS,
            "left",
        )
        .fillna(0)
    )


def read_during_month_swap(
    spark: SparkSession,
    data_dir: str,
    first: Period = FIRST_PERIOD,
    last: Period = LAST_PERIOD,
) -> DataFrame:
    """Crash a rebuild of resent months mid-publish, and report what readers see after staging, the crash and a retry."""
    lake = create_lake(open_delivery(spark, data_dir))
    resent = open_resent(spark, data_dir)
    resent_periods, snapshots = resent.periods(), {}

    def capture_snapshot(phase: str) -> None:
        snapshots[phase] = materialize(
            aggregate_trips_and_revenue(
                Lake(spark, lake.folder).trips(), PERIOD_COLUMNS
            )
        )

    with suppress(SimulatedWriterCrash):
        load_periods(
            CrashingLake(lake, when_staged=lambda: capture_snapshot("staged")),
            resent,
            resent_periods,
        )
    capture_snapshot("stopped")
    load_periods(lake, resent, resent_periods)
    capture_snapshot("finished")

    result_df = create_local_dataframe(
        spark, first.through(last), "year int, month int"
    )
    for phase in ("staged", "stopped", "finished"):
        # With no months to replace, there is no "staged" snapshot and the lake is unchanged.
        totals_df = snapshots.get(phase, snapshots["stopped"]).toDF(
            *PERIOD_COLUMNS, f"trips_{phase}", f"revenue_{phase}"
        )
        result_df = result_df.join(totals_df, PERIOD_COLUMNS, "left")
    return result_df.fillna(0)


def sync_serving_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a lake to a serving root, rebuild its resent months, sync twice more, and report the result of each sync."""
    delivery = open_delivery(spark, data_dir)
    resent = open_resent(spark, data_dir)
    working_lake = Lake(spark, generate_output_path(spark, "lake"))
    serving_lake = Lake(spark, generate_output_path(spark, "serving"))
    write_atomically(delivery.zones(), working_lake.zone_folder)
    load_periods(working_lake, delivery, delivery.periods())

    def run_sync(sync_no: int) -> DataFrame:
        actions_df = sync(working_lake, serving_lake)
        enriched_df = join_zone_labels(
            serving_lake.trips(),
            serving_lake.zones(),
            "pu_location_id",
            how="left",
            listed_id="LocationID",
        )
        totals_df = enriched_df.groupBy(PERIOD_COLUMNS).agg(
            F.count("*").alias("trips"),
            F.count("listed_id").alias("zoned_trips"),
            exact_sum("total_amount").alias("revenue"),
        )
        result_df = actions_df.join(
            materialize(totals_df), PERIOD_COLUMNS, "left"
        ).fillna(0)
        return result_df.select(F.lit(sync_no).alias("sync_no"), "*")

    initial_sync_df = run_sync(1)
    load_periods(working_lake, resent, resent.periods())
    return union_all([initial_sync_df, run_sync(2), run_sync(3)])


def daily_zone_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a daily rollup of valid trips by pickup zone and payment type, and return the stored table."""
    return _create_daily_rollup(spark, data_dir).read().drop(*PERIOD_COLUMNS)


def yearly_report_from_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly trips and revenue from a lake's daily rollup, scanning trips only for missing or stale months.

    Raw source data has no rollup, so one is written first.
    """
    source = open_trips(spark, data_dir)
    daily_df = (
        rollups.get_current_daily_summary(source)
        if isinstance(source, Lake)
        else _create_daily_rollup(spark, data_dir).read()
    )
    return rollups.reaggregate(daily_df, ["year"]).orderBy("year")


def refresh_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a monthly rollup by zone, merge in the resent months that can be loaded, and list the changes."""
    table = rollups.monthly_table(spark, generate_output_path(spark, "monthly-rollup"))
    table.replace(
        repartition_by_month(
            rollups.build_monthly_summary(open_delivery(spark, data_dir).valid_trips())
        )
    )
    resent = open_resent(spark, data_dir)
    valid_periods = sorted(
        set(resent.periods()) - set(find_overflow_periods(resent.sources()))
    )
    return rollups.merge_months(
        table,
        rollups.build_monthly_summary(resent.valid_trips(valid_periods)),
        valid_periods,
        rollups.MONTHLY_KEYS,
    )


def refresh_stale_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lake and its rollups, rebuild the resent months, then detect and refresh only the stale months."""
    lake = create_lake(open_delivery(spark, data_dir))
    resent = open_resent(spark, data_dir)
    rollups.refresh_rollups(lake)
    load_periods(lake, resent, resent.periods())
    stale_periods = rollups.find_stale_periods(lake)
    rollups.refresh_rollups(lake, stale_periods)
    totals_df = rollups.reaggregate(
        rollups.get_rollups(lake).monthly.read(), PERIOD_COLUMNS
    )
    return totals_df.withColumn("refreshed", in_periods(stale_periods))


def cached_yearly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query a cache for yearly revenue twice before and twice after loading late months, and return each result."""
    delivery = open_delivery(spark, data_dir)
    resent = open_resent(spark, data_dir)
    lake = create_lake(delivery)
    cache = ReportCache(lake, f"{lake.folder}/cache")

    def query_cache(call_no: int) -> DataFrame:
        result = cache.answer(
            "yearly_revenue",
            lambda source: aggregate_trips_and_revenue(source.valid_trips(), ["year"]),
        )
        return result.rows.select(
            F.lit(call_no).alias("call_no"),
            "*",
            F.lit(result.from_cache).alias("from_cache"),
        )

    initial_results = [query_cache(1), query_cache(2)]
    load_periods(lake, resent, sorted(set(resent.periods()) - set(delivery.periods())))
    return union_all([*initial_results, query_cache(3), query_cache(4)])


def export_trips_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every trip with its pickup zone as JSON Lines, and return each line with its fields."""
    source = open_trips(spark, data_dir)
    return export_trips(
        source.trips(), source.zones(), generate_output_path(spark, "trip-export")
    )


def _create_daily_rollup(spark: SparkSession, data_dir: str) -> MonthlyTable:
    table = rollups.get_daily_table(spark, generate_output_path(spark, "daily-rollup"))
    table.replace(
        repartition_by_month(
            rollups.build_daily_summary(open_trips(spark, data_dir).valid_trips())
        )
    )
    return table
