"""Wall-clock arithmetic on `timestamp_ntz` columns.

Spark's `date_format`, `date_trunc` and `timestampdiff` convert these values using the session time zone,
which shifts timestamps near a daylight-saving transition. These expressions avoid that conversion.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_calendar_date(timestamp_col: str) -> Column:
    """Cast a timestamp column to a date."""
    return F.col(timestamp_col).cast("date")


def day_of_week(timestamp_col: str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(timestamp_col) - 1


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the duration from `start_col` to `end_col`, truncated to whole seconds."""
    return F.expr(f"CAST(`{end_col}` - `{start_col}` AS BIGINT)")


def format_timestamp(timestamp_col: str) -> Column:
    """Format a timestamp as 'YYYY-MM-DD HH:MM:SS', adding six-digit microseconds only when non-zero."""
    timestamp_str = F.col(timestamp_col).cast("string")
    return F.when(
        F.length(timestamp_str) > 19, F.rpad(timestamp_str, 26, "0")
    ).otherwise(timestamp_str)


def format_timestamp_micros(timestamp_col: Column) -> Column:
    """Format a timestamp as 'YYYY-MM-DD HH:MM:SS.ffffff', always with six fractional digits."""
    timestamp_str = timestamp_col.cast("string")
    return F.rpad(
        F.when(timestamp_str.contains("."), timestamp_str).otherwise(
            F.concat(timestamp_str, F.lit("."))
        ),
        26,
        "0",
    )


def parse_timestamp_seconds(string_col: str) -> Column:
    """Parse strings that exactly match 'YYYY-MM-DD HH:MM:SS' as timestamps; anything else becomes null."""
    column = F.col(string_col)
    return F.when(
        column.rlike(r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"),
        column.try_cast("timestamp_ntz"),
    )


def explode_date_range(start_date: date | Column, end_date: date | Column) -> Column:
    """Generate one row per day from `start_date` to `end_date`, inclusive."""
    return F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
