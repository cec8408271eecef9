"""Named queries that run the models on the trips in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.periods import Period, periods_for_year
from farelake.models import anomalies
from farelake.models.clusters import cluster_profiles, build_hourly_profiles
from farelake.models.duration import predict_durations
from farelake.models.forecast import forecast_month
from farelake.models.limits import compute_sigma_clipped_limits
from farelake.models.tariff import fit_tariffs
from farelake.models.tips import predict_tips, label_tip_outcomes
from farelake.trips.datasets import open_trips
from farelake.trips.rules import filter_plausible_durations
from farelake.trips.schema import LAST_PERIOD, PICKUP, ROUTE_KEYS


def data_driven_suspect_limits(
    spark: SparkSession, data_dir: str, deviations: float = 3.0
) -> DataFrame:
    """Derive yearly outlier limits for distance and total amount from all trips, including suspect ones."""
    return compute_sigma_clipped_limits(open_trips(spark, data_dir).trips(), deviations)


def fare_tariff_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each year's base fare, per-mile rate and per-minute rate from its valid trips."""
    return fit_tariffs(open_trips(spark, data_dir).valid_trips())


def trip_duration_model(
    spark: SparkSession, data_dir: str, year: int = LAST_PERIOD.year
) -> DataFrame:
    """Return actual and predicted durations for the valid trips in `year`, training on all earlier years."""
    source = open_trips(spark, data_dir)
    training = filter_plausible_durations(
        source.valid_trips().filter(F.col("year") < year)
    )
    scored = predict_durations(
        training, filter_plausible_durations(source.valid_trips(periods_for_year(year)))
    )
    return scored.selectExpr(
        PICKUP,
        *ROUTE_KEYS,
        "trip_distance",
        "seconds AS actual_seconds",
        "predicted_seconds",
    )


def card_tip_model(
    spark: SparkSession, data_dir: str, year: int = LAST_PERIOD.year
) -> DataFrame:
    """Predict the tip probability for each valid card-paid trip in `year`, training on all earlier years."""
    source = open_trips(spark, data_dir)
    training = label_tip_outcomes(source.valid_trips().filter(F.col("year") < year))
    scored = predict_tips(
        training, label_tip_outcomes(source.valid_trips(periods_for_year(year)))
    )
    return scored.select(
        PICKUP, *ROUTE_KEYS, "fare_amount", "tipped", "tip_probability"
    )


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, period: Period = LAST_PERIOD
) -> DataFrame:
    """Return an out-of-sample forecast of one month's daily pickups per zone, with a naive baseline and actuals."""
    source = open_trips(spark, data_dir)
    return forecast_month(source.valid_trips(), source.zones(), period)


def zone_profile_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4, min_trips: int = 50
) -> DataFrame:
    """Cluster zones by hourly pickup profile, which separates business, residential, nightlife and airport zones."""
    return cluster_profiles(
        build_hourly_profiles(open_trips(spark, data_dir).valid_trips(), min_trips),
        clusters,
    )


def trip_anomaly_scores(
    spark: SparkSession, data_dir: str, threshold: float = 5.0, prior_peers: int = 12
) -> DataFrame:
    """Score every trip by how far its distance, duration, fare and total deviate from its peer group baselines."""
    trips = open_trips(spark, data_dir).trips()
    return anomalies.score_trips(
        trips, anomalies.fit_peer_baselines(trips, prior_peers), threshold
    )
