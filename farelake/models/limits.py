"""Outlier limits derived from the data by sigma clipping, for comparison with the hard-coded thresholds."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from farelake.sources.workspace import create_local_dataframe, cache_working_set

MEASURES = ("trip_distance", "total_amount")
GROUP_KEYS = ["year", "measure"]
LIMIT_SCHEMA = """
    year int, measure string, values_kept bigint, values_removed bigint, lower_limit double, upper_limit double
"""

# Prevents floating-point error from clipping a value that lies exactly on a limit.
_TOLERANCE = 1e-12


def compute_sigma_clipped_limits(
    trips: DataFrame, num_stddevs: float = 3.0, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Compute limits per year and measure by clipping until all log values are within `num_stddevs` of the mean.

    Trips are scanned once to build a histogram of positive values. The retained values always form an interval, so
    each iteration needs only two bounds per group and processes all unconverged groups together.
    """
    spark = trips.sparkSession
    values = trips.unpivot("year", list(measures), "measure", "value").filter(
        "value > 0"
    )
    histogram = (
        values.groupBy(*GROUP_KEYS, "value")
        .count()
        .selectExpr(*GROUP_KEYS, "ln(value) AS log", "count")
    )
    converged = []
    with cache_working_set(
        histogram, min(spark.sparkContext.defaultParallelism, 32)
    ) as log_histogram:
        group_stats = _collect_group_stats(
            log_histogram.withColumn("centre", F.lit(0.0))
        )
        totals = {(row.year, row.measure): row.kept for row in group_stats}
        while group_stats:
            next_bounds = []
            for year, measure, count, min_log, max_log, mean, stddev in group_stats:
                low, high = mean - num_stddevs * stddev, mean + num_stddevs * stddev
                if low - _TOLERANCE <= min_log and max_log <= high + _TOLERANCE:
                    converged.append(
                        (
                            year,
                            measure,
                            count,
                            totals[year, measure] - count,
                            math.exp(low),
                            math.exp(high),
                        )
                    )
                else:
                    next_bounds.append(
                        (
                            year,
                            measure,
                            max(min_log, low - _TOLERANCE),
                            min(max_log, high + _TOLERANCE),
                            mean,
                        )
                    )
            bounds = create_local_dataframe(
                spark,
                next_bounds,
                "year int, measure string, low double, high double, centre double",
            )
            group_stats = (
                _collect_group_stats(
                    log_histogram.join(bounds, GROUP_KEYS).filter(
                        "log BETWEEN low AND high"
                    )
                )
                if next_bounds
                else []
            )
    return create_local_dataframe(spark, converged, LIMIT_SCHEMA)


def _collect_group_stats(log_histogram: DataFrame) -> list[Row]:
    """Collect count, min, max, mean and stddev per group. Shifting by `centre` avoids catastrophic cancellation."""
    mean_offset = "sum(count * (log - centre)) / sum(count)"
    variance = f"sum(count * pow(log - centre, 2)) / sum(count) - pow({mean_offset}, 2)"
    agg_exprs = [
        "sum(count) AS kept",
        "min(log)",
        "max(log)",
        f"max(centre) + {mean_offset}",
        f"if(min(log) = max(log), 0, sqrt(greatest({variance}, 0)))",
    ]
    return log_histogram.groupBy(GROUP_KEYS).agg(*map(F.expr, agg_exprs)).collect()
