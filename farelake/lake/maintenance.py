"""Lake maintenance jobs. Each rewrite is validated against the rows it replaces before it is published."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.hashing import row_hash
from farelake.functions.money import exact_sum
from farelake.functions.periods import (
    PERIOD_COLUMNS,
    Period,
    in_periods,
    collect_distinct_periods,
)
from farelake.lake.waves import waves
from farelake.operators.conform import union_all
from farelake.operators.ordering import count_sort_violations_by_file, file_id
from farelake.plans.revenue import aggregate_trips_and_revenue
from farelake.profiling.layout import summarize_month_layout, read_table_chunks
from farelake.sources.monthly_table import (
    CODEC,
    ROW_GROUP_ROWS,
    PublicationKind,
    MonthlyTable,
    regroup_by_month,
    get_sorting_session,
)
from farelake.sources.workspace import materialize, create_local_dataframe
from farelake.trips.datasets import Lake
from farelake.trips.rules import Limits, flag_label, build_suspect_sql
from farelake.trips.schema import PICKUP

COMPACTION_SCHEMA = """
    year int, month int, trips bigint, revenue double,
    out_of_order_rows bigint, groups_before bigint, groups_after bigint
"""


class RewriteMismatchError(RuntimeError):
    """Raised before publishing when a rewrite would add, drop or modify rows."""


def audit_layout(lake: Lake) -> DataFrame:
    """Summarize each month's file layout, reading only the Parquet footers."""
    layout_df = summarize_month_layout(read_table_chunks(lake.trip_table), PICKUP)
    return layout_df.withColumnsRenamed(
        {"first_time": "first_pickup", "last_time": "last_pickup"}
    )


def find_fragmented_periods(lake: Lake) -> list[Period]:
    """Return the months to compact: those not using `CODEC`, or with over twice the expected number of row groups."""
    expected_row_groups = F.ceil(F.col("num_rows") / ROW_GROUP_ROWS)
    return collect_distinct_periods(
        audit_layout(lake).filter(
            (F.col("row_groups") > 2 * expected_row_groups) | (F.col("codec") != CODEC)
        )
    )


def compact(lake: Lake, periods: Sequence[Period] | None = None) -> DataFrame:
    """Compact months into a few sorted files with large row groups, and return before and after metrics for each.

    A month that is too large for one task is split across several, each of which sorts and writes its own files.
    """
    table = lake.trip_table
    table.recover()
    layout_df = audit_layout(lake)
    before_df = materialize(
        layout_df if periods is None else layout_df.filter(in_periods(periods))
    )
    row_counts = _count_rows_by_period(before_df, "num_rows")
    target_periods = sorted(row_counts)
    if not target_periods:
        return create_local_dataframe(lake.spark, [], COMPACTION_SCHEMA)
    for batch in waves(lake.spark, row_counts):
        rewrite(table, batch, regroup_by_month(table.read(batch)))

    groups_before_df, groups_after_df = (
        df.select(*PERIOD_COLUMNS, F.col("row_groups").alias(name))
        for df, name in (
            (before_df, "groups_before"),
            (audit_layout(lake), "groups_after"),
        )
    )
    audit_df = audit_sort_order(table.read(target_periods))
    return (
        audit_df.join(groups_before_df, PERIOD_COLUMNS)
        .join(groups_after_df, PERIOD_COLUMNS)
        .orderBy(PERIOD_COLUMNS)
    )


def audit_sort_order(stored_trips_df: DataFrame) -> DataFrame:
    """Return monthly trips, revenue and the count of rows with an earlier pickup than the previous row in their file."""
    totals_df = aggregate_trips_and_revenue(
        stored_trips_df.select("*", file_id()), [*PERIOD_COLUMNS, "file"]
    )
    file_stats_df = totals_df.join(
        count_sort_violations_by_file(stored_trips_df, PICKUP), "file"
    )
    return file_stats_df.groupBy(PERIOD_COLUMNS).agg(
        F.sum("trips").alias("trips"),
        exact_sum("revenue").alias("revenue"),
        F.sum("descents").alias("out_of_order_rows"),
    )


def reflag(
    lake: Lake, limits: Limits, periods: Sequence[Period] | None = None
) -> DataFrame:
    """Recompute `is_suspect` with new limits, and return trips and revenue by month and flag transition.

    Only months with a changed flag are rewritten. They are already partitioned by month, so no shuffle is needed.
    Task count, not task size, grows with the lake. The limits are persisted and apply to future loads.
    """
    table = lake.trip_table
    table.recover()
    lake.remember_limits(limits)
    old_flag = F.col("is_suspect")
    new_flag = F.expr(build_suspect_sql(limits))
    states_df = table.read(periods).withColumns(
        {"old_state": flag_label(old_flag), "new_state": flag_label(new_flag)}
    )
    changes_df = materialize(
        aggregate_trips_and_revenue(
            states_df, [*PERIOD_COLUMNS, "old_state", "new_state"]
        )
    )
    in_changed_period = in_periods(
        collect_distinct_periods(changes_df.filter("old_state != new_state"))
    )
    row_counts = _count_rows_by_period(changes_df.filter(in_changed_period), "trips")
    for batch in waves(lake.spark, row_counts):
        session = get_sorting_session(
            lake.spark, sum(row_counts[period] for period in batch)
        )
        trips_df = Lake(session, lake.folder).trips(batch)
        rewrite(
            table,
            batch,
            trips_df.withColumn("is_suspect", new_flag),
            PublicationKind.REFLAG,
            ["is_suspect"],
        )
    return changes_df


def roll_back(lake: Lake, periods: Sequence[Period]) -> list[Period]:
    """Restore each month's previous version, if any, and reflag it with the current limits. Return the restored months."""
    restored_periods = lake.trip_table.roll_back(periods)
    reflag(lake, lake.limits(), restored_periods)
    return restored_periods


def rewrite(
    table: MonthlyTable,
    periods: Sequence[Period],
    rows: DataFrame,
    kind: PublicationKind = PublicationKind.COMPACTION,
    may_change: Sequence[str] = (),
) -> None:
    """Overwrite months with `rows` after verifying that staged and stored rows match, ignoring `may_change` columns."""
    with table.stage(rows) as staged:
        if mismatched_periods := _find_mismatched_periods(
            table.read(periods).drop(*may_change), staged.read().drop(*may_change)
        ):
            raise RewriteMismatchError(
                f"the rewrite changes the rows of {', '.join(map(str, mismatched_periods))}"
            )
        table.publish(staged, periods, kind)


def _count_rows_by_period(summary_df: DataFrame, count: str) -> dict[Period, int]:
    return {
        Period(year, month): row_count
        for year, month, row_count in summary_df.groupBy(PERIOD_COLUMNS)
        .sum(count)
        .collect()
    }


def _find_mismatched_periods(old_df: DataFrame, new_df: DataFrame) -> list[Period]:
    """Return the months whose row count or order-independent checksum differs. Only these aggregates are shuffled."""
    # Truncate each hash to 24 bits so the 64-bit sums do not overflow.
    digest = F.shiftright(row_hash(old_df.columns), 40)
    signed_df = union_all(
        df.select(
            *PERIOD_COLUMNS, F.lit(sign).alias("rows"), (sign * digest).alias("digest")
        )
        for df, sign in ((old_df, -1), (new_df, 1))
    )
    diff_df = signed_df.groupBy(PERIOD_COLUMNS).agg(
        F.expr("sum(rows) != 0 OR sum(digest) != 0 AS differs")
    )
    return collect_distinct_periods(diff_df.filter("differs"))
