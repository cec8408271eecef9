"""Named queries for the analytics reports.

Each query takes a directory containing a lake, raw trip tables or monthly source files, and reports on its
valid trips: those with a pickup in their source file's month that pass all plausibility limits.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farelake.functions.periods import Period, periods_for_year
from farelake.lake.rollups import count_valid_trips
from farelake.plans import demand, estimates, revenue, routes, zones
from farelake.sources.monthly_table import repartition_by_month
from farelake.sources.parquet import write_atomically
from farelake.sources.workspace import generate_output_path
from farelake.trips.datasets import open_trips
from farelake.trips.schema import DISTRICT_FEE_START, FIRST_PERIOD, LAST_PERIOD


def revenue_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count and revenue per year, net of refunds."""
    return revenue.aggregate_revenue_by_year(open_trips(spark, data_dir).valid_trips())


def trips_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per year. If the lake has rollups, only months changed since they were built are scanned."""
    return count_valid_trips(open_trips(spark, data_dir), "year").orderBy("year")


def trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly trip counts as a time series, omitting months with no trips."""
    return count_valid_trips(open_trips(spark, data_dir), "year", "month").orderBy(
        "year", "month"
    )


def trips_in_month(
    spark: SparkSession, data_dir: str, period: Period = Period(2024, 1)
) -> DataFrame:
    """Count trips in one month without scanning other months."""
    return demand.count_trips(open_trips(spark, data_dir).valid_trips([period]))


def trips_by_hour(
    spark: SparkSession, data_dir: str, period: Period = Period(2020, 4)
) -> DataFrame:
    """Count trips per hour of day for one month."""
    return demand.count_trips_by_hour(open_trips(spark, data_dir).valid_trips([period]))


def weekday_hour_heatmap(
    spark: SparkSession, data_dir: str, period: Period = Period(2025, 3)
) -> DataFrame:
    """Count trips per weekday (Sunday = 0) and hour for one month."""
    return demand.count_trips_by_weekday_and_hour(
        open_trips(spark, data_dir).valid_trips([period])
    )


def daily_demand_trend(
    spark: SparkSession,
    data_dir: str,
    first: Period = FIRST_PERIOD,
    last: Period = LAST_PERIOD,
) -> DataFrame:
    """Return daily trip counts with trailing averages, flagging days with a drop in demand or missing data."""
    return demand.compute_daily_trend(
        open_trips(spark, data_dir).valid_trips(), first.first_day, last.last_day
    )


def duration_speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize typical and upper-tail trip durations and traffic speed per year and hour of day."""
    return demand.summarize_duration_and_speed(
        open_trips(spark, data_dir).valid_trips()
    )


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips per day, a lower bound on the required fleet size."""
    return demand.compute_peak_concurrency(open_trips(spark, data_dir).valid_trips())


def same_month_across_years(
    spark: SparkSession,
    data_dir: str,
    month: int = 4,
    years: Sequence[int] = (2019, 2020, 2025),
) -> DataFrame:
    """Compare trip count, mean distance and mean total amount for one calendar month across years."""
    periods = [Period(year, month) for year in years]
    return revenue.compute_trip_means_by_year(
        open_trips(spark, data_dir).valid_trips(periods)
    )


def card_tip_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean tip on card trips per year, as a percentage of each trip's fare."""
    return revenue.compute_tip_rate_by_year(open_trips(spark, data_dir).valid_trips())


def congestion_fee_by_month(
    spark: SparkSession, data_dir: str, year: int = DISTRICT_FEE_START.year
) -> DataFrame:
    """Return trip count and mean central business district (CBD) congestion fee per month of `year`."""
    return revenue.compute_district_fee_by_month(
        open_trips(spark, data_dir).valid_trips(periods_for_year(year))
    )


def revenue_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down revenue into charges, refunds, fares, tips, tolls and fees, with subtotals."""
    source = open_trips(spark, data_dir)
    return revenue.compute_revenue_breakdown(source.valid_trips(), source.code_labels())


def occupancy_by_rate_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean passenger count and fare per mile by year and rate code."""
    source = open_trips(spark, data_dir)
    return revenue.compute_occupancy_by_rate(source.valid_trips(), source.code_labels())


def monthly_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month distribution drift in `total_amount` to detect tariff changes and bad files."""
    return revenue.compute_distribution_drift(open_trips(spark, data_dir).valid_trips())


def top_pickup_zones(
    spark: SparkSession, data_dir: str, period: Period = Period(2024, 1), top: int = 10
) -> DataFrame:
    """Return the zones with the most pickups in one month."""
    source = open_trips(spark, data_dir)
    return zones.get_top_zones(source.valid_trips([period]), source.zones(), top)


def trips_by_borough(
    spark: SparkSession, data_dir: str, period: Period = Period(2024, 1)
) -> DataFrame:
    """Count pickups per borough for one month."""
    source = open_trips(spark, data_dir)
    return zones.count_pickups_by_borough(source.valid_trips([period]), source.zones())


def airport_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickup count and mean total amount per year and airport."""
    source = open_trips(spark, data_dir)
    return zones.summarize_airport_pickups(source.valid_trips(), source.zones())


def zone_recovery_index(
    spark: SparkSession,
    data_dir: str,
    baseline_year: int = FIRST_PERIOD.year,
    last: Period = LAST_PERIOD,
) -> DataFrame:
    """Return each zone's monthly pickups as a percentage of the same month in the baseline year."""
    source = open_trips(spark, data_dir)
    return zones.compute_recovery_index(
        source.valid_trips(), source.zones(), baseline_year, last
    )


def congestion_fee_impact(
    spark: SparkSession, data_dir: str, fee_start: date = DISTRICT_FEE_START
) -> DataFrame:
    """Compare each zone's demand and speed after the CBD congestion fee began with the same dates a year earlier."""
    source = open_trips(spark, data_dir)
    periods = periods_for_year(fee_start.year - 1) + periods_for_year(fee_start.year)
    return zones.compute_fee_impact(
        source.valid_trips(periods), source.zones(), fee_start
    )


def trips_with_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips between known zones, enriched with pickup and drop-off borough and zone names."""
    source = open_trips(spark, data_dir)
    return routes.join_route_zones(source.valid_trips(), source.zones())


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly origin-destination matrix of trips between boroughs."""
    source = open_trips(spark, data_dir)
    return routes.compute_borough_flows(source.valid_trips(), source.zones())


def top_routes_by_year(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the busiest routes per year with their previous-year rank."""
    source = open_trips(spark, data_dir)
    return routes.get_top_routes_by_year(source.valid_trips(), source.zones(), top)


def route_fare_outliers(
    spark: SparkSession, data_dir: str, factor: float = 3.0, min_trips: int = 5
) -> DataFrame:
    """Find trips that pass the fixed limits but whose fare exceeds `factor` times their route's median."""
    return routes.find_fare_outliers(
        open_trips(spark, data_dir).valid_trips(), factor, min_trips
    )


def approx_heavy_routes(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find routes that account for at least `min_share` of all trips with a complete route."""
    return routes.find_heavy_hitter_routes(
        open_trips(spark, data_dir).valid_trips(), min_share
    )


def approx_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of `total_amount` per year and pickup borough."""
    source = open_trips(spark, data_dir)
    return estimates.estimate_total_quantiles(source.valid_trips(), source.zones())


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly HyperLogLog sketches and use them to estimate distinct routes and route days."""
    table = estimates.open_coverage_table(
        spark, generate_output_path(spark, "route-coverage")
    )
    table.replace(
        repartition_by_month(
            estimates.build_coverage_sketches(open_trips(spark, data_dir).valid_trips())
        )
    )
    return estimates.estimate_coverage(table.read())


def sampled_revenue_estimate(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 1
) -> DataFrame:
    """Write a random sample of trips and use it to estimate yearly revenue with a standard error."""
    trips = open_trips(spark, data_dir).valid_trips()
    path = f"{generate_output_path(spark, 'trip-sample')}/trips"
    write_atomically(trips.sample(fraction=fraction, seed=seed), path)
    return estimates.estimate_revenue_from_sample(
        trips, spark.read.schema(trips.schema).parquet(path), fraction
    )
