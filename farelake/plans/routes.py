"""Route reports. A route is an ordered pair of pickup and drop-off zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.money import cents, from_cents, sum_cents
from farelake.operators.joins import broadcast_if_small
from farelake.operators.quantiles import MEDIAN, compute_exact_quantiles
from farelake.operators.subtotals import grand_total
from farelake.plans.demand import count_trips
from farelake.plans.revenue import aggregate_trips_and_revenue
from farelake.trips.dimensions import join_zone_labels
from farelake.trips.rules import filter_complete_routes
from farelake.trips.schema import DROPOFF, PICKUP, ROUTE_KEYS


def join_route_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add pickup and drop-off borough and zone names, dropping trips with an unmatched zone."""
    with_pickup = join_zone_labels(
        trips, zones, "pu_location_id", pickup_borough="Borough", pickup_zone="Zone"
    )
    with_zones = join_zone_labels(
        with_pickup,
        zones,
        "do_location_id",
        dropoff_borough="Borough",
        dropoff_zone="Zone",
    )
    label_cols = ["pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone"]
    return with_zones.select(
        PICKUP, DROPOFF, *ROUTE_KEYS, *label_cols, "trip_distance", "total_amount"
    )


def compute_borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the yearly origin-destination matrix. Shares sum to 1 per year and pickup borough."""
    route_totals = trips.groupBy("year", *ROUTE_KEYS).agg(
        F.count("*").alias("trips"),
        sum_cents("total_amount").alias("total"),
        sum_cents("trip_distance").alias("distance"),
    )
    with_pickup = join_zone_labels(
        route_totals, zones, "pu_location_id", pickup_borough="Borough"
    )
    flows = (
        join_zone_labels(
            with_pickup, zones, "do_location_id", dropoff_borough="Borough"
        )
        .groupBy("year", "pickup_borough", "dropoff_borough")
        .agg(
            *(F.sum(column).alias(column) for column in ("trips", "total", "distance"))
        )
    )
    trip_count = F.col("trips")
    return flows.withColumns(
        {
            "share": trip_count
            / F.sum(trip_count).over(Window.partitionBy("year", "pickup_borough")),
            "mean_total": from_cents("total") / trip_count,
            "mean_distance": from_cents("distance") / trip_count,
        }
    ).drop("total", "distance")


def get_top_routes_by_year(trips: DataFrame, zones: DataFrame, top_n: int) -> DataFrame:
    """Return each year's `top_n` routes by trip count, with their previous-year rank even if outside the top N."""
    route_totals = aggregate_trips_and_revenue(trips, ["year", *ROUTE_KEYS])
    with_pickup = join_zone_labels(
        route_totals, zones, "pu_location_id", pickup_zone="Zone"
    )
    with_zones = join_zone_labels(
        with_pickup, zones, "do_location_id", dropoff_zone="Zone"
    )
    rank_window = Window.partitionBy("year").orderBy(F.desc("trips"), *ROUTE_KEYS)
    previous_year_window = (
        Window.partitionBy(*ROUTE_KEYS).orderBy("year").rangeBetween(-1, -1)
    )
    return (
        with_zones.withColumn("place", F.row_number().over(rank_window))
        .withColumn("previous_place", F.min("place").over(previous_year_window))
        .filter(F.col("place") <= top_n)
        .select(
            "year",
            "place",
            *ROUTE_KEYS,
            "pickup_zone",
            "dropoff_zone",
            "trips",
            "revenue",
            "previous_place",
        )
    )


def find_heavy_hitter_routes(trips: DataFrame, min_share: float) -> DataFrame:
    """Find routes that account for at least `min_share` of all trips with a complete route.

    The counts are exact. Each task has far fewer routes than trips, so partial aggregation shuffles no more
    data than a frequency sketch would, and the partial results merge in parallel.
    """
    route_counts = count_trips(filter_complete_routes(trips), *ROUTE_KEYS)
    total_trips = grand_total(route_counts, "trips").alias("total_trips")
    with_total = route_counts.select(
        *ROUTE_KEYS, F.col("trips").alias("estimated_trips"), total_trips
    )
    return with_total.filter(
        F.col("estimated_trips") / F.col("total_trips") >= min_share
    )


def find_fare_outliers(trips: DataFrame, factor: float, min_trips: int) -> DataFrame:
    """Find trips whose fare exceeds `factor` times the exact route median, on routes with at least `min_trips`."""
    fares = (
        filter_complete_routes(trips)
        .filter("fare_amount > 0")
        .withColumn("fare", cents("fare_amount"))
    )
    route_medians = compute_exact_quantiles(
        fares, ROUTE_KEYS, "fare", {"median": MEDIAN}, count_as="route_trips"
    )
    baselines = broadcast_if_small(
        route_medians.filter(F.col("route_trips") >= min_trips)
    )
    outliers = fares.join(baselines, ROUTE_KEYS).filter(
        F.col("fare") > F.col("median") * factor
    )
    return outliers.select(
        PICKUP,
        *ROUTE_KEYS,
        "fare_amount",
        from_cents("median").alias("median_fare"),
        "route_trips",
    )
