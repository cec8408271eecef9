"""Predict trip duration from features known at pickup time."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.models.additive import fit_additive_model, log_bucket, add_cell_effects
from farelake.sources.workspace import materialize
from farelake.trips.rules import PLAUSIBLE_DURATION_SECONDS
from farelake.trips.schema import LAST_PERIOD, PICKUP

CATEGORICAL_FEATURES = ["pu_location_id", "hour_of_week", "distance_band"]

# Prior strength: an effect estimated from this many trips in the latest year is shrunk by half.
PRIOR_TRIPS = 10.0

# Traffic patterns drift, so each year is weighted by this factor relative to the following year.
YEARLY_DECAY = 0.7


def predict_durations(training: DataFrame, trips: DataFrame) -> DataFrame:
    """Fit a model to `seconds` in `training` and add `predicted_seconds` to `trips` (null if `training` is empty).

    Log duration is modelled as a function of distance plus pickup zone and hour effects, with separate hour effects
    for weekends. Fitting on a log scale targets the median, which minimises absolute error.
    """
    weighted = _add_features(training).withColumn(
        "recency", F.pow(YEARLY_DECAY, LAST_PERIOD.year - F.col("year"))
    )
    cells = materialize(
        weighted.groupBy(CATEGORICAL_FEATURES).agg(
            F.expr("sum(recency * ln(seconds)) / sum(recency) AS label"),
            F.expr("sum(recency * log_distance) / sum(recency) AS log_distance"),
            F.sum("recency").alias("recency"),
            F.max("recency").alias("latest"),
        )
    )
    total_weight, max_weight = cells.selectExpr("sum(recency)", "max(latest)").first()
    if total_weight is None:
        return trips.withColumn("predicted_seconds", F.lit(None).cast("double"))
    cells = cells.withColumns(
        {
            "trips": F.col("recency") / max_weight,
            "part": F.lit(1),
            "outcome": F.col("label"),
        }
    )
    ridge = LinearRegression(
        regParam=PRIOR_TRIPS * max_weight / total_weight, standardization=False
    )
    model = fit_additive_model(ridge, cells, CATEGORICAL_FEATURES, ["log_distance"])
    trip_predictions, cell_predictions = (
        model.with_sum(df, "log_seconds") for df in (_add_features(trips), cells)
    )
    scored = add_cell_effects(
        trip_predictions, cell_predictions, CATEGORICAL_FEATURES, "log_seconds"
    )
    min_seconds, max_seconds = map(F.lit, PLAUSIBLE_DURATION_SECONDS)
    predicted = F.least(F.greatest(F.exp("log_seconds"), min_seconds), max_seconds)
    return scored.select(*trips.columns, predicted.alias("predicted_seconds"))


def _add_features(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {
            "hour_of_week": F.expr(
                f"hour({PICKUP}) + if(weekday({PICKUP}) >= 5, 24, 0)"
            ),
            "distance_band": log_bucket("trip_distance", 0.5),
            "log_distance": F.ln("trip_distance"),
        }
    )
