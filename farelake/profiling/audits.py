"""Audit the flags, zones, charges and refunds of lake trips against the data dictionary."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.clock import to_calendar_date
from farelake.functions.money import cents, exact_sum, from_cents, sum_or_zero
from farelake.functions.periods import PERIOD_COLUMNS
from farelake.operators.conform import Field
from farelake.operators.joins import prefilter_by_hash
from farelake.plans.demand import count_trips
from farelake.trips.dimensions import join_zone_labels, filter_zones_by_name
from farelake.trips.rules import DEFAULT_LIMITS, Limits, build_flag_rules
from farelake.trips.schema import (
    CASH,
    DISTRICT_FEE_START,
    DROPOFF,
    FEE_AIRPORTS,
    PICKUP,
    ROUTE_KEYS,
)

# Components of `total_amount` that are not stored in the lake.
MINOR_CHARGES = tuple(
    Field(name, "double", required=False)
    for name in ("extra", "mta_tax", "improvement_surcharge")
)

CHARGE_COLUMNS = (
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
    *(field.name for field in MINOR_CHARGES),
)


def get_top_suspect_trips(
    trips: DataFrame, top_n: int, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return each month's `top_n` suspect trips by distance and total amount, with the first rule each violates.

    Trips are pre-aggregated by distance and amount. Both the ranking and the monthly totals use those counts, so
    trips are scanned once. Spark limits each task to `top_n` rows per month before the final ranking. A trip that
    violates none of `limits` was flagged under earlier limits and needs reflagging.
    """
    value_counts = count_trips(
        trips.filter("is_suspect"), *PERIOD_COLUMNS, "trip_distance", "total_amount"
    )
    rank_window = Window.partitionBy(PERIOD_COLUMNS).orderBy(
        F.desc("trip_distance"), F.desc("total_amount")
    )

    def take_top_n(df: DataFrame) -> DataFrame:
        return df.withColumn("place", F.row_number().over(rank_window)).filter(
            F.col("place") <= top_n
        )

    copy_index = F.explode(F.sequence(F.lit(1), F.least("trips", F.lit(top_n))))
    top_trips = take_top_n(take_top_n(value_counts).withColumn("copy", copy_index))
    monthly_totals = value_counts.groupBy(PERIOD_COLUMNS).agg(
        F.sum("trips").alias("period_suspects")
    )
    violations = (
        F.when(F.expr(rule.condition), rule.name) for rule in build_flag_rules(limits)
    )
    reason = F.coalesce(*violations, F.lit("earlier_limits"))
    return top_trips.join(monthly_totals, PERIOD_COLUMNS).select(
        *PERIOD_COLUMNS,
        "place",
        "trip_distance",
        "total_amount",
        reason.alias("reason"),
        "period_suspects",
    )


def trip_ends(trips: DataFrame) -> DataFrame:
    """Unpivot each trip into two rows, with `side` ('pickup' or 'dropoff') and the matching `location_id`."""
    return trips.selectExpr(
        "*",
        "stack(2, 'pickup', pu_location_id, 'dropoff', do_location_id) AS (side, location_id)",
    )


def count_zone_usage(trips: DataFrame, zones: DataFrame, min_id: int) -> DataFrame:
    """Count pickups and drop-offs for zones with ID >= `min_id`, the range the lookup uses for special zones."""
    matching_trips = trips.filter(
        (F.col("pu_location_id") >= min_id) | (F.col("do_location_id") >= min_id)
    )
    usage = (
        trip_ends(matching_trips)
        .groupBy("location_id")
        .agg(
            F.expr("count_if(side = 'pickup') AS pickups"),
            F.expr("count_if(side = 'dropoff') AS dropoffs"),
        )
    )
    special_zones = zones.filter(F.col("LocationID") >= min_id).selectExpr(
        "LocationID AS location_id",
        "Borough AS borough",
        "Zone AS zone",
        "service_zone",
    )
    return special_zones.join(usage, "location_id", "left").fillna(
        0, ["pickups", "dropoffs"]
    )


def find_unmatched_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Find null or unmatched pickup and drop-off IDs, with the trips and revenue they exclude from zone reports."""
    usage = (
        trip_ends(trips)
        .groupBy("side", "location_id")
        .agg(
            F.count("*").alias("trips"),
            exact_sum("total_amount").alias("revenue"),
            F.min(PICKUP).alias("first_seen"),
            F.max(PICKUP).alias("last_seen"),
        )
    )
    return join_zone_labels(usage, zones, "location_id", how="left_anti").select(
        usage.columns
    )


def summarize_charge_violations(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count trips with an invalid charge and sum the affected amounts per year and rule.

    `trips` must also include the `MINOR_CHARGES` columns.
    """

    def cents_or_zero(column: str) -> Column:
        return F.coalesce(cents(column), F.lit(0))

    violation_cents = {
        "airport_fee_elsewhere": F.when(
            F.col("airport").isNull(), cents_or_zero("airport_fee")
        ),
        "cbd_fee_too_early": F.when(
            to_calendar_date(PICKUP) < DISTRICT_FEE_START,
            cents_or_zero("cbd_congestion_fee"),
        ),
        "cash_tip": F.when(F.col("payment_type") == CASH, cents_or_zero("tip_amount")),
        "total_mismatch": cents("total_amount")
        - reduce(add, map(cents_or_zero, CHARGE_COLUMNS)),
    }
    rule_aggs = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.count_if(F.col(rule) != 0).alias("hits"),
            from_cents(sum_or_zero(rule)).alias("amount"),
        )
        for rule in violation_cents
    ]
    with_airport = join_zone_labels(
        trips,
        filter_zones_by_name(zones, FEE_AIRPORTS),
        "pu_location_id",
        how="left",
        airport="Zone",
    )
    yearly_stats = (
        with_airport.withColumns(violation_cents)
        .groupBy("year")
        .agg(F.array(*rule_aggs).alias("tallies"))
    )
    return yearly_stats.select("year", F.inline("tallies"))


def match_refunds(trips: DataFrame) -> DataFrame:
    """Match refunds (negative totals) to charges with the same timestamps, zones and absolute amount.

    Charges and refunds are counted in one aggregation on the absolute amount, so duplicates cause no join
    fan-out. Charges are prefiltered to those whose key hash matches a refund's.
    """
    match_keys = [
        PICKUP,
        DROPOFF,
        *ROUTE_KEYS,
        F.abs(cents("total_amount")).alias("amount_cents"),
    ]
    refund_hashes = (
        trips.filter("total_amount < 0").select(F.xxhash64(*match_keys)).distinct()
    )
    match_counts = (
        prefilter_by_hash(
            trips.filter("total_amount != 0"), F.xxhash64(*match_keys), refund_hashes
        )
        .groupBy(match_keys)
        .agg(
            F.expr("count_if(total_amount < 0) AS reversals"),
            F.expr("count_if(total_amount > 0) AS charges"),
        )
    )
    return match_counts.filter("reversals > 0").withColumn(
        "unmatched", F.expr("greatest(reversals - charges, 0)")
    )
