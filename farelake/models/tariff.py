"""Estimate each year's effective tariff by ordinary least squares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.trips.rules import filter_plausible_durations
from farelake.trips.schema import STANDARD_RATE

# A fraction of variance below this is indistinguishable from floating-point error.
_SINGULARITY_TOLERANCE = 1e-13


def fit_tariffs(trips: DataFrame) -> DataFrame:
    """Fit fare = base_fare + per_mile * miles + per_minute * minutes to each year's standard-rate trips.

    A single aggregation computes the means and covariances for all years, and the normal equations are solved in
    closed form. The estimates are null when distance and duration are collinear, since there is no unique solution.
    """
    metered = filter_plausible_durations(trips).filter(
        f"ratecode_id = {STANDARD_RATE} AND fare_amount > 0"
    )
    moments = (
        metered.selectExpr(
            "year",
            "fare_amount AS fare",
            "trip_distance AS miles",
            "seconds / 60 AS minutes",
        )
        .groupBy("year")
        .agg(
            F.count("*").alias("trips"),
            *(F.avg(column).alias(column) for column in ("fare", "miles", "minutes")),
            *(
                F.var_pop(column).alias(f"var_{column}")
                for column in ("fare", "miles", "minutes")
            ),
            F.covar_pop("miles", "minutes").alias("cov_inputs"),
            F.covar_pop("miles", "fare").alias("cov_miles"),
            F.covar_pop("minutes", "fare").alias("cov_minutes"),
        )
    )
    determinant = F.expr("var_miles * var_minutes - pow(cov_inputs, 2)")
    divisor = F.when(
        determinant > F.expr("var_miles * var_minutes") * _SINGULARITY_TOLERANCE,
        determinant,
    )
    fitted = moments.withColumns(
        {
            "per_mile": F.expr("cov_miles * var_minutes - cov_minutes * cov_inputs")
            / divisor,
            "per_minute": F.expr("cov_minutes * var_miles - cov_miles * cov_inputs")
            / divisor,
        }
    )
    residual_var = F.expr("var_fare - per_mile * cov_miles - per_minute * cov_minutes")
    return fitted.select(
        "year",
        "trips",
        F.expr("fare - per_mile * miles - per_minute * minutes AS base_fare"),
        "per_mile",
        "per_minute",
        F.when(residual_var <= F.col("var_fare") * _SINGULARITY_TOLERANCE, 0.0)
        .otherwise(F.sqrt(residual_var))
        .alias("rmse"),
    )
