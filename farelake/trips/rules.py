"""Data quality rules and the transformation from source rows to lake trips.

A row is dropped only if its pickup is not within the month of its source file. Implausible rows are flagged
and kept, so each analysis can decide how to treat them. Unusual but valid rows, such as refunds, are unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.clock import seconds_between
from farelake.operators.conform import Field, conform_to_schema, union_all
from farelake.trips.schema import (
    DROPOFF,
    FILE_MONTH_SQL,
    FLEXIBLE_FARE,
    PICKUP,
    SPECIAL_ZONE_IDS,
    TRIP_FIELDS,
)

# Evaluates to null for a null pickup, which a filter treats as false.
IN_FILE_MONTH_SQL = f"trunc(CAST({PICKUP} AS DATE), 'MM') = {FILE_MONTH_SQL}"

# Durations outside this range, in seconds, come from meters that were started or stopped by mistake.
PLAUSIBLE_DURATION_SECONDS = (60, 3 * 3600)


@dataclass(frozen=True)
class Limits:
    """Inclusive upper bounds for a plausible trip distance (miles) and total amount (dollars)."""

    max_distance: float = 100.0
    max_total: float = 1000.0


DEFAULT_LIMITS = Limits()


class QualityRule(NamedTuple):
    """A known data quality issue, the action taken at ingestion, and the SQL predicate that matches source rows."""

    name: str
    decision: str
    condition: str


def build_flag_rules(limits: Limits = DEFAULT_LIMITS) -> list[QualityRule]:
    """Return the rules that flag a trip as suspect. They apply to both source rows and lake trips."""
    return [
        QualityRule("no_distance", "flag", "trip_distance <= 0"),
        QualityRule(
            "long_distance",
            "flag",
            f"trip_distance > double('{float(limits.max_distance)}')",
        ),
        QualityRule(
            "high_total", "flag", f"total_amount > double('{float(limits.max_total)}')"
        ),
    ]


def build_quality_rules(limits: Limits = DEFAULT_LIMITS) -> list[QualityRule]:
    """Return all data quality rules for source rows."""
    return [
        QualityRule("out_of_period", "discard", f"({IN_FILE_MONTH_SQL}) IS NOT TRUE"),
        *build_flag_rules(limits),
        QualityRule("zero_passengers", "nullify", "passenger_count = 0"),
        QualityRule("negative_total", "keep", "total_amount < 0"),
        QualityRule("flexible_fare", "keep", f"payment_type = {FLEXIBLE_FARE}"),
        QualityRule(
            "special_zone",
            "keep",
            f"PULocationID IN {SPECIAL_ZONE_IDS} OR DOLocationID IN {SPECIAL_ZONE_IDS}",
        ),
    ]


def build_suspect_sql(limits: Limits = DEFAULT_LIMITS) -> str:
    """Build the SQL for `is_suspect`. It is null (undecided) when no rule matches but distance or total is null."""
    return f"({' OR '.join(rule.condition for rule in build_flag_rules(limits))})"


def flag_label(flag: Column) -> Column:
    """Map a nullable flag to "suspect" (true), "valid" (false) or "undecided" (null)."""
    return F.when(flag, "suspect").when(~flag, "valid").otherwise("undecided")


def to_trips(
    source_dfs: Iterable[DataFrame],
    limits: Limits = DEFAULT_LIMITS,
    extra_fields: Sequence[Field] = (),
) -> DataFrame:
    """Conform and union source DataFrames into lake trips, dropping out-of-period rows and flagging suspect ones.

    `extra_fields` selects additional source columns that the lake does not store.
    """
    fields = (*TRIP_FIELDS, *extra_fields)
    in_period_df = union_all(
        conform_to_schema(df, fields, carry=["source_file"]) for df in source_dfs
    ).filter(IN_FILE_MONTH_SQL)
    return in_period_df.selectExpr(
        "* EXCEPT (source_file)",
        f"{build_suspect_sql(limits)} AS is_suspect",
        f"year({PICKUP}) AS year",
        f"month({PICKUP}) AS month",
    )


def filter_valid_trips(trips_df: DataFrame) -> DataFrame:
    """Keep trips where `is_suspect` is false, excluding both suspect and undecided (null) trips."""
    return trips_df.filter("NOT is_suspect")


def add_duration(trips_df: DataFrame) -> DataFrame:
    """Add a `seconds` column with the time from pickup to drop-off in whole seconds."""
    return trips_df.withColumn("seconds", seconds_between(PICKUP, DROPOFF))


def has_plausible_duration() -> Column:
    """Return a predicate that checks whether `seconds` is within the plausible duration range."""
    return F.col("seconds").between(*PLAUSIBLE_DURATION_SECONDS)


def filter_plausible_durations(trips_df: DataFrame) -> DataFrame:
    """Add the `seconds` column and keep trips with a plausible duration."""
    return add_duration(trips_df).filter(has_plausible_duration())


def filter_complete_routes(trips_df: DataFrame) -> DataFrame:
    """Keep trips with non-null pickup and drop-off location IDs."""
    return trips_df.filter("pu_location_id IS NOT NULL AND do_location_id IS NOT NULL")
