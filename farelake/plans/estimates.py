"""Approximate aggregations using sketches and samples, trading a small, known error for much lower cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.clock import to_calendar_date
from farelake.functions.money import exact_sum, sum_or_zero
from farelake.functions.periods import PERIOD_COLUMNS
from farelake.operators.subtotals import compute_subtotals
from farelake.operators.summary import DISTINCT_SKETCH_BITS
from farelake.plans.demand import count_trips
from farelake.sources.monthly_table import MonthlyTable
from farelake.trips.dimensions import join_zone_labels
from farelake.trips.rules import filter_complete_routes
from farelake.trips.schema import PICKUP, ROUTE_KEYS

TOTAL_QUANTILE_LEVELS = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
COVERAGE_SCHEMA = "trips bigint, routes binary, route_days binary"


def estimate_total_quantiles(
    trips: DataFrame, zones: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate `total_amount` percentiles per year and pickup borough, with a rank error of at most `rank_error`."""
    percentiles = F.percentile_approx(
        "total_amount", list(TOTAL_QUANTILE_LEVELS.values()), round(1 / rank_error)
    )
    percentile_cols = [
        percentiles[index].alias(name)
        for index, name in enumerate(TOTAL_QUANTILE_LEVELS)
    ]
    labelled_trips = join_zone_labels(trips, zones, "pu_location_id", borough="Borough")
    return labelled_trips.groupBy("year", "borough").agg(
        F.count("*").alias("trips"), *percentile_cols
    )


def open_coverage_table(spark: SparkSession, path: str) -> MonthlyTable:
    """Open the table that stores `build_coverage_sketches` output. Reloading a month overwrites only its row."""
    return MonthlyTable(spark, path, COVERAGE_SCHEMA)


def build_coverage_sketches(trips: DataFrame) -> DataFrame:
    """Build monthly HyperLogLog sketches (at most 16 KB each) of distinct routes and route-date pairs."""
    return (
        filter_complete_routes(trips)
        .groupBy(PERIOD_COLUMNS)
        .agg(
            F.count("*").alias("trips"),
            F.hll_sketch_agg(F.xxhash64(*ROUTE_KEYS), DISTINCT_SKETCH_BITS).alias(
                "routes"
            ),
            F.hll_sketch_agg(
                F.xxhash64(*ROUTE_KEYS, to_calendar_date(PICKUP)), DISTINCT_SKETCH_BITS
            ).alias("route_days"),
        )
    )


def estimate_coverage(sketches: DataFrame) -> DataFrame:
    """Merge the monthly sketches to estimate distinct routes and route days per month, per year and overall."""

    def estimate_distinct(column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(column))

    return compute_subtotals(
        sketches,
        {"month": PERIOD_COLUMNS, "year": ["year"], "all": []},
        trips=sum_or_zero("trips"),
        routes=estimate_distinct("routes"),
        route_days=estimate_distinct("route_days"),
    )


def estimate_revenue_from_sample(
    trips: DataFrame, sample: DataFrame, fraction: float
) -> DataFrame:
    """Estimate yearly revenue and its standard error from a Bernoulli sample with probability `fraction`.

    Uses the Horvitz-Thompson estimator. `trips` only supplies the exact counts reported with the estimate.
    """
    variance = F.sum(F.pow("total_amount", 2)) * ((1 - fraction) / fraction**2)
    estimates = sample.groupBy("year").agg(
        F.count("*").alias("sampled_trips"),
        (exact_sum("total_amount") * (1 / fraction)).alias("estimated_revenue"),
        F.sqrt(variance).alias("standard_error"),
    )
    return count_trips(trips, "year").join(estimates, "year", "left").fillna(0)
