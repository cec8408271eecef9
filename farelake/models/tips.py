"""Predict which card trips receive a tip."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.models.additive import fit_additive_model, log_bucket, add_cell_effects
from farelake.plans.revenue import filter_card_trips
from farelake.sources.workspace import materialize
from farelake.trips.schema import PICKUP

CATEGORICAL_FEATURES = ["pu_location_id", "part_of_day", "ratecode_id", "distance_band"]

# Precision (inverse variance) of the prior on each log-odds coefficient.
PRIOR_PRECISION = 4.0


def label_tip_outcomes(trips: DataFrame) -> DataFrame:
    """Return card trips with a non-null tip amount, adding a boolean `tipped` label."""
    return (
        filter_card_trips(trips)
        .filter("tip_amount IS NOT NULL")
        .withColumn("tipped", F.col("tip_amount") > 0)
    )


def predict_tips(training_trips: DataFrame, trips: DataFrame) -> DataFrame:
    """Train on the `tipped` label and add `tip_probability` to `trips`; it is null if there is no training data.

    The model is a logistic regression on pickup zone, time of day, rate code and distance. Tip and total
    amounts are excluded from the features to avoid target leakage.
    """
    grouped = _add_features(training_trips).groupBy(CATEGORICAL_FEATURES)
    cells = materialize(
        grouped.agg(F.count("*").alias("trips"), F.expr("avg(int(tipped)) AS outcome"))
    )
    total_trips, tip_rate = cells.selectExpr(
        "sum(trips)", "sum(trips * outcome) / sum(trips)"
    ).first()
    if tip_rate in (None, 0.0, 1.0):
        return trips.withColumn("tip_probability", F.lit(tip_rate).cast("double"))
    labelled = cells.selectExpr(
        "*", "stack(2, 1D, outcome, 0D, 1 - outcome) AS (label, part)"
    ).filter("part > 0")
    estimator = LogisticRegression(
        regParam=PRIOR_PRECISION / total_trips, standardization=False, tol=1e-4
    )
    model = fit_additive_model(estimator, labelled, CATEGORICAL_FEATURES)
    probability = 1 / (1 + F.exp(-F.col("log_odds")))
    scored_trips, scored_cells = (
        model.with_sum(df, "log_odds").withColumn("chance", probability)
        for df in (_add_features(trips), cells)
    )
    adjusted = add_cell_effects(
        scored_trips, scored_cells, CATEGORICAL_FEATURES, "chance"
    )
    return adjusted.select(*trips.columns, F.col("chance").alias("tip_probability"))


def _add_features(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {
            "part_of_day": F.expr(f"hour({PICKUP}) DIV 3"),
            "distance_band": log_bucket("trip_distance", 0.5),
        }
    )
