"""Exact arithmetic on amounts that have two decimal places but are stored as doubles.

Floating-point sums depend on row order, so all totals here are computed in integer cents. This makes
results independent of partitioning and keeps the sums in fast 64-bit integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(amount: str | Column) -> Column:
    """Convert an amount to integer cents."""
    column = F.col(amount) if isinstance(amount, str) else amount
    return F.rint(column * 100).cast("bigint")


def from_cents(amount_cents: str | Column) -> Column:
    """Convert integer cents back to an amount, as the nearest double."""
    column = F.col(amount_cents) if isinstance(amount_cents, str) else amount_cents
    return column / 100


def sum_or_zero(value: str | Column) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_cents(amount: str | Column) -> Column:
    """Sum amounts in integer cents, for results that will be re-aggregated."""
    return sum_or_zero(cents(amount))


def exact_sum(amount: str | Column) -> Column:
    """Sum amounts exactly to the cent, treating nulls as 0."""
    return from_cents(sum_cents(amount))


def rounded_ratio(numerator: Column, denominator: Column | int, scale: int) -> Column:
    """Divide two integers and round half away from zero. Return null on division by zero."""
    quotient = F.try_divide(
        numerator.cast("decimal(19, 0)"), F.lit(denominator).cast("decimal(19, 0)")
    )
    return F.round(quotient, scale).cast("double")


def exact_mean(amount: str | Column) -> Column:
    """Return the exact mean of the non-null amounts rounded to the cent, or null if there are none."""
    return rounded_ratio(F.sum(cents(amount)), F.count(amount) * 100, 2)


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null when `total` is 0."""
    return F.try_divide(part * 100.0, total)
