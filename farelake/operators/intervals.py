"""Time interval operators: peak concurrency and gaps-and-islands merging."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.clock import to_calendar_date
from farelake.operators.joins import broadcast_if_small


def compute_daily_peak_overlap(
    intervals: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Return, per `day`, the `peak` number of concurrent [start, end) intervals and when it first occurs (`peak_at`).

    Sorting all start and end events would shuffle twice as many rows as the input. Instead, a first pass counts
    them per minute to find the few minutes that could contain the daily peak, and the sweep line runs only on those.
    """
    events = _build_sweep_events(intervals, start_col, end_col)
    candidate_events = events.join(
        broadcast_if_small(_find_candidate_peak_minutes(events)), "minute"
    )
    deltas = candidate_events.groupBy("minute", "open_before", "moment").agg(
        F.sum("step").alias("step")
    )
    open_count = F.col("open_before") + F.sum("step").over(
        Window.partitionBy("minute").orderBy("moment")
    )
    concurrency = deltas.select(
        to_calendar_date("moment").alias("day"),
        open_count.alias("peak"),
        F.col("moment").alias("peak_at"),
    )
    peak_rank = F.row_number().over(
        Window.partitionBy("day").orderBy(F.desc("peak"), "peak_at")
    )
    return (
        concurrency.withColumn("place", peak_rank)
        .filter("place = 1 AND peak > 0")
        .drop("place")
    )


def _build_sweep_events(
    intervals: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Emit a `step` of 1 at each interval start and -1 at each end, with its timestamp (`moment`) and `minute` bucket.

    An interval emits another start event at every midnight it spans, so each day's running count starts from zero.
    """
    valid_intervals = intervals.filter(F.col(start_col) < F.col(end_col)).withColumn(
        "nights", F.date_diff(to_calendar_date(end_col), to_calendar_date(start_col))
    )
    start_expr = f"if(night = 0, `{start_col}`, CAST(date_add(date(`{start_col}`), night) AS TIMESTAMP_NTZ))"
    end_expr = f"if(night = nights, `{end_col}`, NULL)"
    return (
        valid_intervals.withColumn("night", F.explode(F.sequence(F.lit(0), "nights")))
        .selectExpr(f"stack(2, {start_expr}, 1, {end_expr}, -1) AS (moment, step)")
        .filter("moment IS NOT NULL")
        .withColumn("minute", F.window("moment", "1 minute")["start"])
    )


def _find_candidate_peak_minutes(events: DataFrame) -> DataFrame:
    """Return minutes that could reach the day's highest end-of-minute count, with their initial count `open_before`."""
    minute_counts = events.groupBy("minute").agg(
        F.sum("step").alias("net"), F.count_if(F.col("step") > 0).alias("opened")
    )
    day_window = Window.partitionBy("day")
    return (
        minute_counts.withColumn("day", to_calendar_date("minute"))
        .withColumn("open_after", F.sum("net").over(day_window.orderBy("minute")))
        .withColumn("attained", F.max("open_after").over(day_window))
        .withColumn("open_before", F.col("open_after") - F.col("net"))
        .filter("opened > 0 AND open_before + opened >= attained")
        .select("minute", "open_before")
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap_minutes: int,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge each key's [start, end] intervals that overlap or are at most `gap_minutes` apart.

    The output has the same shape as the input, so it can be merged again with later intervals. Each key is sorted
    by a single task: pre-aggregate raw events into buckets of `gap_minutes`, so that the number of intervals per
    key is bounded by the time range rather than the event count.
    """
    key_window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    max_previous_end = F.max(end_col).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    follows_gap = F.col(start_col) > max_previous_end + F.expr(
        f"INTERVAL {gap_minutes} MINUTES"
    )
    with_run_ids = intervals.withColumn("_gap", follows_gap).withColumn(
        "_run", F.count_if("_gap").over(key_window)
    )
    return (
        with_run_ids.groupBy(*keys, "_run")
        .agg(
            F.min(start_col).alias(start_col),
            F.max(end_col).alias(end_col),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
        .drop("_run")
    )
