"""Pickup reports by zone, borough and airport."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.clock import to_calendar_date
from farelake.functions.money import (
    cents,
    exact_sum,
    percent,
    rounded_ratio,
    sum_cents,
    sum_or_zero,
)
from farelake.functions.periods import Period, explode_periods
from farelake.plans.demand import count_trips, speed_mph
from farelake.trips.dimensions import join_zone_labels, filter_zones_by_name
from farelake.trips.rules import has_plausible_duration, add_duration
from farelake.trips.schema import AIRPORTS, PICKUP


def count_pickups_by(trips: DataFrame, zones: DataFrame, **labels: str) -> DataFrame:
    """Count pickups grouped by the given zone lookup columns. Location IDs with the same labels are combined."""
    with_labels = join_zone_labels(
        count_trips(trips, "pu_location_id"), zones, "pu_location_id", **labels
    )
    return with_labels.groupBy(*labels).agg(F.sum("trips").alias("trips"))


def get_top_zones(trips: DataFrame, zones: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` zones by pickups. Ties are broken by borough and zone name for a deterministic result."""
    counts = count_pickups_by(trips, zones, borough="Borough", zone="Zone")
    return counts.orderBy(
        F.desc("trips"), F.asc_nulls_last("borough"), F.asc_nulls_last("zone")
    ).limit(top_n)


def count_pickups_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count pickups per borough, sorted by count descending."""
    return count_pickups_by(trips, zones, borough="Borough").orderBy(
        F.desc("trips"), F.asc_nulls_last("borough")
    )


def summarize_airport_pickups(
    trips: DataFrame, zones: DataFrame, airports: Sequence[str] = AIRPORTS
) -> DataFrame:
    """Compute pickup count and mean total amount per year and airport. Airports are matched by zone name, not ID."""
    totals = trips.groupBy("year", "pu_location_id").agg(
        F.count("*").alias("trips"), sum_cents("total_amount").alias("cents")
    )
    airport_totals = join_zone_labels(
        totals, filter_zones_by_name(zones, airports), "pu_location_id", airport="Zone"
    )
    report = airport_totals.groupBy("year", "airport").agg(
        F.sum("trips").alias("pickups"),
        rounded_ratio(F.sum("cents"), F.sum("trips") * 100, 2).alias("mean_total"),
    )
    return report.orderBy("year", F.desc("pickups"), "airport")


def compute_recovery_index(
    trips: DataFrame, zones: DataFrame, baseline_year: int, last_period: Period
) -> DataFrame:
    """Compute each zone's monthly pickups after `baseline_year` as a percentage of the same month in that year."""
    counts = count_trips(
        trips, F.col("pu_location_id").alias("location_id"), "year", "month"
    )
    calendar = explode_periods(Period(baseline_year, 1).through(last_period))
    zone_months = zones.select(F.col("LocationID").alias("location_id"), calendar)
    dense_counts = zone_months.join(
        counts, ["location_id", "year", "month"], "left"
    ).fillna(0, "trips")
    baseline = F.when(F.col("year") == baseline_year, F.col("trips"))
    return (
        dense_counts.withColumn(
            "baseline_trips",
            F.max(baseline).over(Window.partitionBy("location_id", "month")),
        )
        .filter(F.col("year") > baseline_year)
        .withColumn("recovery_pct", percent(F.col("trips"), F.col("baseline_trips")))
    )


def compute_fee_impact(
    trips: DataFrame, zones: DataFrame, fee_start: date
) -> DataFrame:
    """Compare demand and speed per pickup zone from `fee_start` to year end with the same dates a year earlier."""
    day = to_calendar_date(PICKUP)
    start = F.lit(fee_start)
    end = F.lit(date(fee_start.year, 12, 31))
    in_fee_period = day.between(start, end)
    in_baseline = day.between(F.add_months(start, -12), F.add_months(end, -12))
    comparison_trips = add_duration(
        trips.filter(in_fee_period | in_baseline).withColumn("after", in_fee_period)
    )
    is_after = F.col("after")
    fee = F.col("cbd_congestion_fee")

    def mean_speed(in_period: Column) -> Column:
        usable = in_period & has_plausible_duration()
        return speed_mph(
            sum_or_zero(F.when(usable, cents("trip_distance"))),
            F.sum(F.when(usable, F.col("seconds"))),
        )

    report = comparison_trips.groupBy(F.col("pu_location_id").alias("location_id")).agg(
        F.count_if(~is_after).alias("trips_before"),
        F.count_if(is_after).alias("trips_after"),
        F.try_divide(F.count_if(is_after & (fee > 0)), F.count_if(is_after)).alias(
            "charged_share"
        ),
        exact_sum(F.when(is_after, fee)).alias("fee_revenue"),
        mean_speed(~is_after).alias("speed_before"),
        mean_speed(is_after).alias("speed_after"),
    )
    return join_zone_labels(report, zones, "location_id")
