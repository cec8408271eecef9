"""Pre-aggregated tables of valid trips, so that full-history reports can run without scanning the trip table."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.clock import to_calendar_date
from farelake.functions.money import exact_sum
from farelake.functions.periods import (
    PERIOD_COLUMNS,
    Period,
    in_periods,
    collect_distinct_periods,
)
from farelake.lake.versions import get_month_versions
from farelake.plans.demand import count_trips
from farelake.plans.revenue import aggregate_trips_and_revenue
from farelake.sources.filesystem import FileSystem, generate_unique_name
from farelake.sources.monthly_table import MonthlyTable, repartition_by_month
from farelake.sources.parquet import write_atomically
from farelake.sources.workspace import materialize, create_local_dataframe
from farelake.trips.datasets import Lake, TripSource
from farelake.trips.schema import PICKUP

FOLDER = "rollups"

DAILY_SCHEMA = """
    pickup_date date, pu_location_id int, payment_type int,
    trips bigint, revenue double, fares double, tips double, miles double
"""
DAILY_SUMS = {
    "revenue": "total_amount",
    "fares": "fare_amount",
    "tips": "tip_amount",
    "miles": "trip_distance",
}

MONTHLY_SCHEMA = "pu_location_id int, trips bigint, revenue double"
MONTHLY_KEYS = [*PERIOD_COLUMNS, "pu_location_id"]

_REFRESH_STATE_SCHEMA = (
    "year int, month int, version string, trips bigint, revenue double"
)


class Rollups(NamedTuple):
    """A lake's rollup tables."""

    daily: MonthlyTable
    monthly: MonthlyTable


def get_rollups(lake: TripSource) -> Rollups:
    """Return the tables in a lake's `rollups` directory, which may not be populated yet."""
    rollups_dir = f"{lake.folder}/{FOLDER}"
    return Rollups(
        get_daily_table(lake.spark, f"{rollups_dir}/daily"),
        monthly_table(lake.spark, f"{rollups_dir}/monthly"),
    )


def get_daily_table(spark: SparkSession, table_dir: str) -> MonthlyTable:
    """Return the table that stores the output of `build_daily_summary`."""
    return MonthlyTable(
        spark, table_dir, DAILY_SCHEMA, sort_by=["pickup_date", "pu_location_id"]
    )


def build_daily_summary(trips_df: DataFrame) -> DataFrame:
    """Aggregate trips, revenue, fares, tips and miles by day, pickup zone and payment type."""
    daily_df = trips_df.groupBy(
        to_calendar_date(PICKUP).alias("pickup_date"), "pu_location_id", "payment_type"
    ).agg(
        F.count("*").alias("trips"),
        *(exact_sum(column).alias(name) for name, column in DAILY_SUMS.items()),
    )
    return daily_df.selectExpr(
        "*", "year(pickup_date) AS year", "month(pickup_date) AS month"
    )


def monthly_table(spark: SparkSession, table_dir: str) -> MonthlyTable:
    """Return the table that stores the output of `build_monthly_summary`."""
    return MonthlyTable(spark, table_dir, MONTHLY_SCHEMA, sort_by=["pu_location_id"])


def build_monthly_summary(trips_df: DataFrame) -> DataFrame:
    """Aggregate trips and revenue by month and pickup zone."""
    return aggregate_trips_and_revenue(trips_df, MONTHLY_KEYS)


def reaggregate(summary_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up a summary's trips and revenue to the coarser grain of `keys`, keeping revenue exact to the cent."""
    return summary_df.groupBy(*keys).agg(
        F.sum("trips").alias("trips"), exact_sum("revenue").alias("revenue")
    )


def find_stale_periods(lake: Lake) -> list[Period]:
    """Return the months whose trips were loaded, rewritten or rolled back since their last rollup refresh."""
    return collect_distinct_periods(
        get_month_versions(lake).join(
            _read_refresh_state(lake), [*PERIOD_COLUMNS, "version"], "left_anti"
        )
    )


def get_current_daily_summary(lake: Lake) -> DataFrame:
    """Return an up-to-date daily summary, scanning trips only for months whose rollup is stale or missing."""
    stale_periods = find_stale_periods(lake)
    stored_df = get_rollups(lake).daily.read().filter(~in_periods(stale_periods))
    return (
        stored_df.unionByName(build_daily_summary(lake.valid_trips(stale_periods)))
        if stale_periods
        else stored_df
    )


def count_valid_trips(source: TripSource, *keys: str) -> DataFrame:
    """Count valid `trips` by year, or by year and month. Up-to-date months use the count saved in the refresh state."""
    if not (isinstance(source, Lake) and source.has(FOLDER)):
        return count_trips(source.valid_trips(), *keys)
    state_rows = (
        get_month_versions(source)
        .join(_read_refresh_state(source), [*PERIOD_COLUMNS, "version"], "left")
        .collect()
    )
    saved_counts = [(row.year, row.month, row.trips) for row in state_rows if row.trips]
    stale_periods = [
        Period(row.year, row.month) for row in state_rows if row.trips is None
    ]
    counts_df = create_local_dataframe(
        source.spark, saved_counts, "year int, month int, trips bigint"
    )
    if stale_periods:
        counts_df = counts_df.unionByName(
            count_trips(source.valid_trips(stale_periods), *PERIOD_COLUMNS)
        )
    return counts_df.groupBy(*keys).agg(F.sum("trips").alias("trips"))


def refresh_rollups(lake: Lake, periods: Sequence[Period] | None = None) -> DataFrame:
    """Recompute the rollups for `periods` (default: stale months), and count the monthly rollup's rows by change type.

    Trips are scanned only once, because the monthly rollup is aggregated from the daily one.
    """
    periods = find_stale_periods(lake) if periods is None else periods
    versions_df = materialize(get_month_versions(lake).filter(in_periods(periods)))
    daily_rollup, monthly_rollup = get_rollups(lake)
    # Clear the state first: a rollback could restore the recorded version, which the rollups will no longer match.
    _write_refresh_state(
        lake, periods, create_local_dataframe(lake.spark, [], _REFRESH_STATE_SCHEMA)
    )
    daily_rollup.replace(
        repartition_by_month(build_daily_summary(lake.valid_trips(periods))), periods
    )
    changes_df = merge_months(
        monthly_rollup,
        reaggregate(daily_rollup.read(periods), MONTHLY_KEYS),
        periods,
        MONTHLY_KEYS,
    )
    # Write the new state last, so that an interrupted refresh leaves its months stale.
    totals_df = versions_df.join(
        reaggregate(monthly_rollup.read(periods), PERIOD_COLUMNS),
        PERIOD_COLUMNS,
        "left",
    ).fillna(0)
    _write_refresh_state(lake, periods, totals_df)
    return changes_df.groupBy("change").count()


def merge_months(
    table: MonthlyTable,
    source_df: DataFrame,
    periods: Sequence[Period],
    keys: Sequence[str],
) -> DataFrame:
    """Replace the rows in `periods` with `source_df`, and return the change type for every key in the table.

    `change` is 'inserted', 'updated', 'deleted' or 'unchanged', and the other columns hold the new values.
    Only changed months are rewritten, so repeating the same merge modifies no files.
    """
    value_columns = [column for column in source_df.columns if column not in keys]
    table.recover()
    changes_df = materialize(
        _compare_by_key(table.read(periods), source_df, keys, value_columns)
    )
    if changed_periods := collect_distinct_periods(
        changes_df.filter("change != 'unchanged'")
    ):
        table.replace(
            repartition_by_month(
                changes_df.filter("change != 'deleted'").filter(
                    in_periods(changed_periods)
                )
            ),
            changed_periods,
        )
    other_months_df = (
        table.read()
        .filter(~in_periods(periods))
        .withColumn("change", F.lit("unchanged"))
    )
    return changes_df.unionByName(other_months_df)


def _read_refresh_state(lake: Lake) -> DataFrame:
    """Read each month's trip data version and totals as of its last refresh. The state is a single small file."""
    snapshots = FileSystem(lake.spark, lake.folder).glob(
        f"{lake.folder}/{FOLDER}/summarised/[0-9]*"
    )
    if not snapshots:
        return create_local_dataframe(lake.spark, [], _REFRESH_STATE_SCHEMA)
    return lake.spark.read.schema(_REFRESH_STATE_SCHEMA).parquet(max(snapshots).path)


def _write_refresh_state(
    lake: Lake, periods: Sequence[Period], updates_df: DataFrame
) -> None:
    if periods:
        state_df = (
            _read_refresh_state(lake)
            .filter(~in_periods(periods))
            .unionByName(updates_df)
        )
        write_atomically(
            state_df.repartition(1),
            f"{lake.folder}/{FOLDER}/summarised/{generate_unique_name()}",
        )


def _compare_by_key(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Diff old and new rows by key, using a union and aggregation instead of a join so that null keys match."""
    combined_df = old_df.select(
        *keys, F.struct(*value_columns).alias("old")
    ).unionByName(
        new_df.select(*keys, F.struct(*value_columns).alias("new")),
        allowMissingColumns=True,
    )
    paired_df = combined_df.groupBy(*keys).agg(
        F.max("old").alias("old"), F.max("new").alias("new")
    )
    change_type = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "deleted")
        .when(F.col("old") != F.col("new"), "updated")
        .otherwise("unchanged")
    )
    return paired_df.select(*keys, change_type.alias("change"), "new.*")
