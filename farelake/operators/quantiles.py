"""Compute exact quantiles without collecting a group's rows.

Rows are first counted per distinct value, which spreads even a heavily skewed group across all tasks. Only the
resulting histogram is sorted, so values should be discrete, such as cents or seconds.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEDIAN = Fraction(1, 2)


def build_cumulative_histogram(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count `value_rows` per group and non-null value, with running total `rows_up_to` and group total `group_rows`.

    `sums` maps output column names to additional expressions to sum per value in the same pass.
    """
    sum_exprs = [F.sum(expr).alias(name) for name, expr in (sums or {}).items()]
    histogram = (
        df.filter(F.isnotnull(value))
        .groupBy(*keys, value)
        .agg(F.count("*").alias("value_rows"), *sum_exprs)
    )
    return add_cumulative_counts(histogram, keys, value)


def add_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Add `rows_up_to` and `group_rows` to a histogram with a `value_rows` count per group and value."""
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(value)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_count = F.sum("value_rows")
    return histogram.withColumns(
        {
            "rows_up_to": row_count.over(cumulative_window),
            "group_rows": row_count.over(group_window),
        }
    )


def quantile(value: str, level: Fraction) -> Column:
    """Return an aggregate that selects the value at rank ceil(level * n) from `build_cumulative_histogram` output."""
    rank_condition = (
        f"rows_up_to * {level.denominator} >= group_rows * {level.numerator}"
    )
    return F.expr(f"min(`{value}`) FILTER (WHERE {rank_condition})")


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    levels: Mapping[str, Fraction],
    count_as: str,
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute each group's non-null value count, its quantile at each of the `levels`, and any `sums`."""
    grouped = build_cumulative_histogram(df, keys, value, sums).groupBy(*keys)
    return grouped.agg(
        F.sum("value_rows").alias(count_as),
        *(quantile(value, level).alias(name) for name, level in levels.items()),
        *(F.sum(name).alias(name) for name in sums or ()),
    )
