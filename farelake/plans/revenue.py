"""Revenue reports: fares, tips, fees and their trends over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.money import (
    cents,
    exact_sum,
    from_cents,
    exact_mean,
    rounded_ratio,
    sum_cents,
    sum_or_zero,
)
from farelake.functions.periods import month_number
from farelake.operators.subtotals import compute_subtotals
from farelake.plans.demand import count_trips
from farelake.trips.dimensions import join_code_label
from farelake.trips.schema import CARD


def aggregate_trips_and_revenue(trips: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate trip count and revenue (exact to the cent) by `keys`. Refunds are included."""
    return trips.groupBy(*keys).agg(
        F.count("*").alias("trips"), exact_sum("total_amount").alias("revenue")
    )


def aggregate_revenue_by_year(trips: DataFrame) -> DataFrame:
    """Aggregate trip count and revenue per year, also reporting revenue in millions."""
    revenue_cents = sum_cents("total_amount")
    yearly_totals = trips.groupBy("year").agg(
        F.count("*").alias("trips"),
        from_cents(revenue_cents).alias("revenue"),
        rounded_ratio(revenue_cents, 100 * 1_000_000, 1).alias("revenue_millions"),
    )
    return yearly_totals.orderBy("year")


def compute_trip_means_by_year(trips: DataFrame) -> DataFrame:
    """Compute trip count, mean distance and mean total amount per year."""
    yearly_stats = trips.groupBy("year").agg(
        F.count("*").alias("trips"),
        exact_mean("trip_distance").alias("mean_distance"),
        exact_mean("total_amount").alias("mean_total"),
    )
    return yearly_stats.orderBy("year")


def filter_card_trips(trips: DataFrame) -> DataFrame:
    """Filter to card trips with a positive fare for tip analysis, since cash tips are not recorded."""
    return trips.filter(f"payment_type = {CARD} AND fare_amount > 0")


def compute_tip_rate_by_year(trips: DataFrame) -> DataFrame:
    """Compute the unweighted mean tip-to-fare ratio of card trips per year, as a percentage."""
    tip_pct = F.avg(F.try_divide("tip_amount", "fare_amount")) * 100
    # Cast to 10 decimal places to absorb floating-point summation error, so exact halves round correctly.
    rounded_pct = F.round(tip_pct.cast("decimal(38, 10)"), 1).cast("double")
    return (
        filter_card_trips(trips)
        .groupBy("year")
        .agg(rounded_pct.alias("tip_pct"))
        .orderBy("year")
    )


def compute_district_fee_by_month(trips: DataFrame) -> DataFrame:
    """Compute trip count and mean CBD congestion fee per month. The mean ignores null fees."""
    monthly_stats = trips.groupBy("month").agg(
        F.count("*").alias("trips"), exact_mean("cbd_congestion_fee").alias("mean_fee")
    )
    return monthly_stats.orderBy("month")


def compute_revenue_breakdown(trips: DataFrame, code_labels: DataFrame) -> DataFrame:
    """Sum charges, refunds and their components per year and payment type, with yearly and grand totals."""
    components = {
        "charges": sum_cents(F.greatest("total_amount", F.lit(0))),
        "refunds": sum_cents(F.least("total_amount", F.lit(0))),
        "net_revenue": sum_cents("total_amount"),
        "fares": sum_cents("fare_amount"),
        "tips": sum_cents("tip_amount"),
        "tolls": sum_cents("tolls_amount"),
        "fees": sum_cents("congestion_surcharge")
        + sum_cents("airport_fee")
        + sum_cents("cbd_congestion_fee"),
    }
    payment_totals = trips.groupBy("year", "payment_type").agg(
        F.count("*").alias("trips"),
        *(expr.alias(name) for name, expr in components.items()),
    )
    subtotals = compute_subtotals(
        payment_totals,
        {"payment": ["year", "payment_type"], "year": ["year"], "all": []},
        trips=sum_or_zero("trips"),
        **{name: from_cents(sum_or_zero(name)) for name in components},
    )
    with_labels = join_code_label(
        subtotals,
        code_labels,
        "payment_type",
        code="payment_type",
        label="payment_label",
    )
    return with_labels.select(
        "level", "year", "payment_type", "payment_label", "trips", *components
    )


def compute_occupancy_by_rate(trips: DataFrame, code_labels: DataFrame) -> DataFrame:
    """Compute mean passenger count and fare per mile by year and rate code."""
    has_positive_fare = F.col("fare_amount") > 0
    fares, miles = (
        F.sum(F.when(has_positive_fare, cents(column)))
        for column in ("fare_amount", "trip_distance")
    )
    rate_stats = trips.groupBy("year", "ratecode_id").agg(
        F.count("*").alias("trips"),
        F.count("passenger_count").alias("counted_trips"),
        F.avg("passenger_count").alias("mean_passengers"),
        F.try_divide(fares, miles).alias("fare_per_mile"),
    )
    with_labels = join_code_label(
        rate_stats, code_labels, "RatecodeID", code="ratecode_id", label="rate_label"
    )
    return with_labels.select(
        "year",
        "ratecode_id",
        "rate_label",
        "trips",
        "counted_trips",
        "mean_passengers",
        "fare_per_mile",
    )


def compute_distribution_drift(trips: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between the `total_amount` distributions of consecutive months.

    The result is exact and is computed from counts per amount rather than individual trips. Each count is
    emitted twice: for its own month and as the baseline for the next month.
    """
    histogram = count_trips(
        trips, month_number().alias("number"), cents("total_amount").alias("amount")
    )
    exploded_counts = histogram.selectExpr(
        "amount",
        """inline(array(
            named_struct('compared', number, 'now', trips, 'before', 0L),
            named_struct('compared', number + 1, 'now', 0L, 'before', trips)
        ))""",
    )
    # An ordered window defaults to a RANGE frame, which includes all rows tied on amount.
    cumulative_window = Window.partitionBy("compared").orderBy("amount")
    month_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    current_cdf, previous_cdf = (
        F.try_divide(
            F.sum(name).over(cumulative_window), F.sum(name).over(month_window)
        )
        for name in ("now", "before")
    )
    monthly_drift = (
        exploded_counts.withColumn("gap", F.abs(current_cdf - previous_cdf))
        .groupBy("compared")
        .agg(
            F.sum("now").alias("trips"),
            F.sum("before").alias("previous_trips"),
            F.max("gap").alias("largest_gap"),
        )
    )
    return monthly_drift.filter("trips > 0 AND previous_trips > 0").selectExpr(
        "int(compared DIV 12) AS year",
        "compared % 12 + 1 AS month",
        "trips",
        "previous_trips",
        "largest_gap",
    )
