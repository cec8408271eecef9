"""Reconcile an ingest report against current row counts from the sources and the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.money import exact_sum, percent, sum_or_zero
from farelake.functions.periods import PERIOD_COLUMNS, collect_distinct_periods
from farelake.lake.ingest import LOADED_STATUSES, read_report
from farelake.trips.datasets import Delivery, Lake


def compute_monthly_totals(trips_df: DataFrame) -> DataFrame:
    """Return each month's total, suspect and valid trip counts, and its revenue across all trips."""
    return trips_df.groupBy(PERIOD_COLUMNS).agg(
        F.count("*").alias("trips"),
        F.count_if("is_suspect").alias("suspect_trips"),
        F.count_if(~F.col("is_suspect")).alias("valid_trips"),
        exact_sum("total_amount").alias("revenue"),
    )


def reconcile(lake: Lake, delivery: Delivery) -> DataFrame:
    """Return one row of totals and rates for the periods marked as loaded in the saved ingest report.

    `balanced` is false if the source row count differs from the reported rows read, or the lake's total or
    suspect row count differs from what was reported as written.
    """
    report_df = read_report(lake).filter(F.col("status").isin(*LOADED_STATUSES))
    periods = collect_distinct_periods(report_df)
    reported_counts_df = report_df.selectExpr(
        "1L AS periods_loaded",
        "rows_read",
        "rows_written AS reported_written",
        "rows_suspect AS reported_suspect",
    )
    source_counts_df = delivery.raw_rows(periods).selectExpr("count(*) AS rows_scanned")
    lake_counts_df = lake.trips(periods).selectExpr(
        "count(*) AS rows_written",
        "count_if(is_suspect) AS rows_suspect",
        "count_if(is_suspect IS NULL) AS rows_undecided",
        "count_if(NOT is_suspect) AS rows_valid",
    )
    counts_df = reported_counts_df.unionByName(
        source_counts_df, allowMissingColumns=True
    ).unionByName(lake_counts_df, allowMissingColumns=True)
    totals_df = counts_df.agg(
        *(sum_or_zero(column).alias(column) for column in counts_df.columns)
    )
    rows_discarded = F.col("rows_read") - F.col("rows_written")
    balanced_sql = "rows_read = rows_scanned AND reported_written = rows_written AND reported_suspect = rows_suspect"
    return totals_df.select(
        "periods_loaded",
        "rows_read",
        "rows_scanned",
        "rows_written",
        rows_discarded.alias("rows_discarded"),
        "rows_suspect",
        "rows_undecided",
        "rows_valid",
        percent(rows_discarded, F.col("rows_read")).alias("discarded_pct"),
        percent(F.col("rows_suspect"), F.col("rows_written")).alias("suspect_pct"),
        F.expr(balanced_sql).alias("balanced"),
    )
