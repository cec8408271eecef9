"""Detect meter faults that fixed thresholds miss: values that are plausible individually but not in combination."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.hashing import row_hash
from farelake.operators.conform import union_all
from farelake.operators.joins import broadcast_if_small
from farelake.operators.quantiles import MEDIAN, add_cumulative_counts, quantile
from farelake.sources.workspace import store
from farelake.trips.rules import add_duration
from farelake.trips.schema import PICKUP, ROUTE_KEYS


class Signal(NamedTuple):
    """A feature to score, its peer group columns (most informative first), and a lower bound on its spread."""

    name: str
    peers: Sequence[str]
    min_spread: float


SIGNALS = (
    Signal("distance_for_route", ROUTE_KEYS, 0.2),
    Signal("duration_for_distance", ["distance_band", "part_of_day"], 0.25),
    Signal("fare_for_ride", ["ratecode_id", "distance_band", "year"], 0.15),
    Signal("total_for_charges", ["year", "payment_type"], 0.2),
)

# Signal values are binned at this width to bound the histogram size of each peer group.
LOG_BIN_WIDTH = 0.02

_EXTRA_CHARGE_COLUMNS = (
    "tip_amount",
    "tolls_amount",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
)

# Distance between the 10th and 90th percentiles of a normal distribution, in standard deviations.
_NORMAL_INTERDECILE_RANGE = 2.563
_QUANTILE_LEVELS = (Fraction(1, 10), MEDIAN, Fraction(9, 10))

_MAX_PEER_DEPTH = max(len(signal.peers) for signal in SIGNALS)


def fit_peer_baselines(trips: DataFrame, prior_peers: int) -> DataFrame:
    """Compute the baseline (`typical` value and `spread`) for each signal and peer group in a single scan.

    Groups are hierarchical: a route rolls up to its pickup zone, then to the whole city at `depth` 0. Each is shrunk
    towards its parent's baseline with a weight of `prior_peers` trips, so even a trip without peers has a stable
    baseline. Medians and deciles keep the baselines robust to the anomalies themselves.
    """
    stack_args = [
        column
        for signal_id, signal in enumerate(SIGNALS)
        for column in (
            F.lit(signal_id),
            F.rint(F.col(signal.name) / LOG_BIN_WIDTH).cast("int"),
            *_peer_group_keys(signal),
        )
    ]
    keys = [f"key_{depth}" for depth in range(_MAX_PEER_DEPTH + 1)]
    binned = _add_signal_features(trips).select(
        F.stack(F.lit(len(SIGNALS)), *stack_args).alias("signal", "step", *keys)
    )
    counts = binned.filter("step IS NOT NULL").groupBy(binned.columns).count()
    exploded = counts.select(
        "*", F.posexplode(F.array(*keys)).alias("depth", "peer_key")
    ).filter("peer_key IS NOT NULL")
    group_keys = ["signal", "depth", "peer_key", "outer_key"]
    histogram = exploded.withColumn(
        "outer_key", F.get(F.array(*keys), F.col("depth") - 1)
    ).groupBy(*group_keys, "step")
    cumulative = add_cumulative_counts(
        histogram.agg(F.sum("count").alias("value_rows")), group_keys, "step"
    )
    p10, median, p90 = (
        quantile("step", level) * LOG_BIN_WIDTH for level in _QUANTILE_LEVELS
    )
    agg_exprs = median.alias("typical"), (
        (p90 - p10) / _NORMAL_INTERDECILE_RANGE
    ).alias("spread")
    group_stats = store(
        cumulative.groupBy(group_keys).agg(
            F.sum("value_rows").alias("peers"), *agg_exprs
        )
    )

    levels = [group_stats.filter("depth = 0")]
    # With up to ten trips the deciles are the min and max, outliers included, so only further trips weight the spread.
    sample_sizes = {
        "typical": F.col("peers"),
        "spread": F.greatest(F.col("peers") - 10, F.lit(0)),
    }
    shrunk_stats = {
        name: (size * F.col(name) + prior_peers * F.col(f"outer_{name}"))
        / (size + prior_peers)
        for name, size in sample_sizes.items()
    }
    for depth in range(1, _MAX_PEER_DEPTH + 1):
        parents = levels[-1].selectExpr(
            "signal",
            "peer_key AS outer_key",
            *(f"{key} AS outer_{key}" for key in shrunk_stats),
        )
        children = group_stats.filter(F.col("depth") == depth).join(
            parents, ["signal", "outer_key"]
        )
        levels.append(children.withColumns(shrunk_stats).select(group_stats.columns))
    return store(union_all(levels).drop("outer_key", "peers"))


def score_trips(trips: DataFrame, baselines: DataFrame, threshold: float) -> DataFrame:
    """Add a robust z-score per signal, the largest absolute z-score as `anomaly_score`, and an anomaly flag.

    A z-score is null only when the signal value is missing. Trips whose peer group is not in `baselines` fall back to
    the citywide baseline. `is_anomaly` is true when the score exceeds `threshold`, and `anomaly_reason` then names
    the signal responsible.
    """
    citywide = {
        row.signal: (row.typical, row.spread)
        for row in baselines.filter("depth = 0").collect()
    }
    scored = _add_signal_features(trips)
    for signal_id, signal in enumerate(SIGNALS):
        leaf_baselines = baselines.filter(
            (F.col("signal") == signal_id) & (F.col("depth") == len(signal.peers))
        )
        lookup = broadcast_if_small(leaf_baselines.drop("signal", "depth"))
        fallbacks = zip(("typical", "spread"), citywide.get(signal_id, (None, None)))
        typical, spread = (
            F.coalesce(name, F.lit(fallback)) for name, fallback in fallbacks
        )
        z_score = (F.col(signal.name) - typical) / F.greatest(
            spread, F.lit(signal.min_spread)
        )
        joined = scored.withColumn("peer_key", row_hash(signal.peers)).join(
            lookup, "peer_key", "left"
        )
        scored = joined.withColumn(signal.name, z_score).drop(*lookup.columns)

    names = [signal.name for signal in SIGNALS]
    score = F.col("anomaly_score")
    top_signal = F.coalesce(*(F.when(F.abs(name) == score, name) for name in names))
    return (
        scored.select(
            *trips.columns,
            *names,
            F.greatest(*map(F.abs, names), F.lit(0.0)).alias("anomaly_score"),
        )
        .withColumn("is_anomaly", score > threshold)
        .withColumn("anomaly_reason", F.when(score > threshold, top_signal))
    )


def _peer_group_keys(signal: Signal) -> list[Column]:
    """Return a trip's peer group keys from citywide to most specific, null-padded to one length for all signals."""
    subgroup_keys = [
        row_hash(signal.peers[:depth]) for depth in range(1, len(signal.peers) + 1)
    ]
    return [
        F.lit(0).cast("bigint"),
        *subgroup_keys,
        *[F.lit(None).cast("bigint")] * (_MAX_PEER_DEPTH - len(subgroup_keys)),
    ]


def _add_signal_features(trips: DataFrame) -> DataFrame:
    """Add a log-scaled column named after each signal, plus the bucket columns that define peer groups.

    Duration and fare are normalised per mile so they are comparable across trips of all distances.
    """

    def log_with_offset(column: str, offset: float) -> Column:
        return F.ln(F.when(F.col(column) < 0, 0).otherwise(F.col(column)) + offset)

    # The residual is the part of the total not covered by itemised charges, with its sign flipped for refunds.
    extras_sql = " + ".join(
        f"coalesce({charge}, 0)" for charge in _EXTRA_CHARGE_COLUMNS
    )
    residual = F.expr(
        f"(total_amount - fare_amount - ({extras_sql})) * if(fare_amount < 0, -1, 1)"
    )
    with_signals = add_duration(trips).withColumns(
        {
            "distance_for_route": log_with_offset("trip_distance", 0.2),
            "duration_for_distance": log_with_offset("seconds", 30)
            - log_with_offset("trip_distance", 0.2),
            "fare_for_ride": F.log1p(F.abs("fare_amount"))
            - log_with_offset("trip_distance", 1.5),
            "total_for_charges": F.signum(residual) * F.log1p(F.abs(residual) / 2),
        }
    )
    return with_signals.withColumns(
        {
            "distance_band": F.rint(4 * F.col("distance_for_route")).cast("int"),
            "part_of_day": F.floor(F.hour(PICKUP) / 3),
        }
    )
