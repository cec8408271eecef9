"""Demand reports: trip counts by period, hour and day, and trip durations."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.clock import to_calendar_date, explode_date_range, day_of_week
from farelake.functions.money import cents, from_cents, sum_or_zero
from farelake.operators.intervals import compute_daily_peak_overlap
from farelake.operators.quantiles import MEDIAN, compute_exact_quantiles
from farelake.trips.rules import filter_plausible_durations
from farelake.trips.schema import DROPOFF, PICKUP

# Lags in days: the trailing week, the same weekday in the previous four weeks, and 52 weeks earlier.
TRAILING_WEEK_LAGS = (0, 1, 2, 3, 4, 5, 6)
BASELINE_LAGS = (7, 14, 21, 28)
PRIOR_YEAR_LAGS = (364,)


def count_trips(trips: DataFrame, *keys: str | Column) -> DataFrame:
    """Count `trips` grouped by `keys`, returning a single row if no keys are given."""
    return trips.groupBy(*keys).agg(F.count("*").alias("trips"))


def count_trips_by_hour(trips: DataFrame) -> DataFrame:
    """Count trips by pickup hour of day."""
    return count_trips(trips, F.hour(PICKUP).alias("hour")).orderBy("hour")


def count_trips_by_weekday_and_hour(trips: DataFrame) -> DataFrame:
    """Count trips by pickup weekday and hour, with Sunday as weekday 0."""
    counts = count_trips(
        trips, day_of_week(PICKUP).alias("weekday"), F.hour(PICKUP).alias("hour")
    )
    return counts.orderBy("weekday", "hour")


def speed_mph(hundredths_of_miles: Column, seconds: Column) -> Column:
    """Compute mph as total distance over total time, which weights long trips more than a mean of speeds would."""
    return F.try_divide(from_cents(hundredths_of_miles) * 3600, seconds)


def summarize_duration_and_speed(trips: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile duration, and the average speed, per year and pickup hour."""
    hourly_stats = compute_exact_quantiles(
        filter_plausible_durations(trips).withColumn("hour", F.hour(PICKUP)),
        keys=["year", "hour"],
        value="seconds",
        levels={"median_seconds": MEDIAN, "p90_seconds": Fraction(9, 10)},
        count_as="trips",
        sums={"distance": cents("trip_distance"), "time": F.col("seconds")},
    )
    return hourly_stats.withColumn(
        "speed_mph", speed_mph(F.col("distance"), F.col("time"))
    ).drop("distance", "time")


def compute_daily_trend(
    trips: DataFrame, start_date: date, end_date: date, slump_share: float = 0.5
) -> DataFrame:
    """Build a gap-filled daily series with rolling metrics, flagging days below `slump_share` of baseline as `slump`.

    Each daily count is exploded to the dates whose lookback includes it, which avoids a global sort.
    A metric is null if its lookback extends before `start_date`.
    """
    daily_counts = count_trips(trips, to_calendar_date(PICKUP).alias("day"))
    date_spine = trips.sparkSession.range(1, numPartitions=1).select(
        explode_date_range(start_date, end_date).alias("day")
    )
    lags = F.explode(F.lit([*TRAILING_WEEK_LAGS, *BASELINE_LAGS, *PRIOR_YEAR_LAGS]))
    lagged_counts = (
        daily_counts.unionByName(date_spine, allowMissingColumns=True)
        .withColumn("lag", lags)
        .withColumn("pickup_date", F.date_add("day", "lag"))
        .filter(F.col("pickup_date").between(start_date, end_date))
    )

    def sum_lagged_trips(lag_days: tuple[int, ...]) -> Column:
        has_full_lookback = F.date_diff("pickup_date", F.lit(start_date)) >= max(
            lag_days
        )
        return F.when(
            has_full_lookback,
            sum_or_zero(F.when(F.col("lag").isin(*lag_days), F.col("trips"))),
        )

    series = lagged_counts.groupBy("pickup_date").agg(
        sum_lagged_trips((0,)).alias("trips"),
        (sum_lagged_trips(TRAILING_WEEK_LAGS) / len(TRAILING_WEEK_LAGS)).alias(
            "mean_7d"
        ),
        sum_lagged_trips(PRIOR_YEAR_LAGS).alias("trips_year_ago"),
        (sum_lagged_trips(BASELINE_LAGS) / len(BASELINE_LAGS)).alias("usual_trips"),
    )
    return series.withColumn(
        "slump",
        F.coalesce(F.col("trips") < F.col("usual_trips") * slump_share, F.lit(False)),
    )


def compute_peak_concurrency(trips: DataFrame, max_hours: int = 24) -> DataFrame:
    """Compute the daily peak of concurrent trips, excluding trips longer than `max_hours` as meter faults."""
    plausible_trips = trips.filter(
        f"{DROPOFF} <= {PICKUP} + INTERVAL {max_hours} HOURS"
    )
    return compute_daily_peak_overlap(plausible_trips, PICKUP, DROPOFF).toDF(
        "service_date", "peak_trips", "peak_at"
    )
