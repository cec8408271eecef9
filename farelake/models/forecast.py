"""Forecast one month of daily pickups for every zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.clock import to_calendar_date, explode_date_range
from farelake.functions.periods import Period
from farelake.plans.demand import count_trips
from farelake.sources.workspace import materialize
from farelake.trips.dimensions import join_zone_labels
from farelake.trips.schema import PICKUP

RECENT_WEEKS = 8
HALF_LIFE_WEEKS = 26

# Trip count at which a zone's own weekly pattern or recent level has the same weight as the citywide prior.
PATTERN_PRIOR_TRIPS = 300
LEVEL_PRIOR_TRIPS = 300

# Trip count at which a year's seasonal ratio has the same weight as the prior of no seasonality.
SEASON_PRIOR_TRIPS = 200


def forecast_month(trips: DataFrame, zones: DataFrame, period: Period) -> DataFrame:
    """Return actual pickups, a naive baseline and a forecast for each zone and day of `period`.

    The baseline is the mean of the same weekday over the last eight weeks, which is noisy for all but the busiest
    zones. The forecast uses only trips before `period` and equals weekly level * weekday share * seasonal factor.
    The fewer trips a zone has, the more its level and shares are shrunk towards the citywide prior.
    """
    counts = count_trips(
        trips,
        F.col("pu_location_id").alias("location_id"),
        to_calendar_date(PICKUP).alias("pickup_date"),
    )
    daily = materialize(join_zone_labels(counts, zones, "location_id"))
    history = daily.filter(F.col("pickup_date") < period.first_day)
    days = explode_date_range(period.first_day, period.last_day).alias("pickup_date")
    grid = zones.select(F.col("LocationID").alias("location_id"), days)
    return (
        grid.withColumn("weekday", F.weekday("pickup_date"))
        .join(
            daily.filter(F.col("pickup_date") >= period.first_day),
            ["location_id", "pickup_date"],
            "left",
        )
        .join(
            _estimate_weekday_levels(history, period.first_day),
            ["location_id", "weekday"],
            "left",
        )
        .select(
            "location_id",
            "pickup_date",
            F.col("trips").alias("actual_trips"),
            "baseline_trips",
            (F.col("level") * _estimate_seasonal_factor(history, period)).alias(
                "forecast_trips"
            ),
        )
        .fillna(0)
    )


def _estimate_weekday_levels(history: DataFrame, start_date: date) -> DataFrame:
    """Estimate the baseline and smoothed daily `level` for each zone and weekday as of `start_date`."""
    weeks_ago = f"(date_diff(DATE '{start_date}', pickup_date) - 1) DIV 7"
    weekday_counts = history.groupBy(
        "location_id", F.weekday("pickup_date").alias("weekday")
    ).agg(
        F.expr(f"sum(if({weeks_ago} < {RECENT_WEEKS}, trips, 0)) AS recent"),
        F.expr(
            f"sum(trips * pow(0.5, ({weeks_ago}) / {HALF_LIFE_WEEKS})) AS remembered"
        ),
    )
    # Include weekdays on which a zone has no trips, so they still get their share of the citywide pattern.
    weekday_grid = weekday_counts.selectExpr(
        "location_id", "explode(sequence(0, 6)) AS weekday"
    ).distinct()
    zone_window = Window.partitionBy("location_id")
    weekday_window = Window.partitionBy("weekday")
    totals = (
        weekday_grid.join(weekday_counts, ["location_id", "weekday"], "left")
        .fillna(0)
        .withColumns(
            {
                f"weekday_{name}": F.sum(name).over(weekday_window)
                for name in ("recent", "remembered")
            }
        )
        .withColumns(
            {
                f"zone_{name}": F.sum(name).over(zone_window)
                for name in ("recent", "remembered")
            }
        )
        .withColumns(
            {
                f"city_{name}": F.sum(f"weekday_{name}").over(zone_window)
                for name in ("recent", "remembered")
            }
        )
    )
    return totals.selectExpr(
        "location_id",
        "weekday",
        f"recent / {RECENT_WEEKS} AS baseline_trips",
        "city_recent * zone_remembered / city_remembered AS expected",
        f"greatest(zone_recent, expected) / (greatest(zone_recent, expected) + {LEVEL_PRIOR_TRIPS}) AS trust",
        f"(trust * zone_recent + (1 - trust) * expected) / {RECENT_WEEKS} AS weekly",
        f"remembered + {PATTERN_PRIOR_TRIPS} * weekday_remembered / city_remembered AS smoothed",
        f"weekly * smoothed / (zone_remembered + {PATTERN_PRIOR_TRIPS}) AS level",
    )


def _estimate_seasonal_factor(history: DataFrame, period: Period) -> float:
    """Return the median ratio of this month's demand to the preceding weeks' across prior years, defaulting to 1."""
    recent_days = 7 * RECENT_WEEKS
    season_year = f"year(add_months(pickup_date, {12 - period.month}))"
    day_offset = f"date_diff(pickup_date, make_date({season_year}, {period.month}, 1))"
    yearly_totals = history.groupBy(F.expr(season_year)).agg(
        F.expr(f"sum(trips) FILTER (WHERE {day_offset} >= 0) AS during"),
        F.expr(
            f"sum(trips) FILTER (WHERE {day_offset} BETWEEN {-recent_days} AND -1) AS before"
        ),
    )
    ratio = f"(during + {SEASON_PRIOR_TRIPS}) / (before * {period.last_day.day} / {recent_days} + {SEASON_PRIOR_TRIPS})"
    return yearly_totals.selectExpr(f"coalesce(median({ratio}), 1D)").first()[0]
