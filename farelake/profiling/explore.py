"""Exploratory profiling of monthly source files: column statistics, schema changes and undocumented codes."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.periods import Period
from farelake.operators.conform import union_all
from farelake.operators.summary import summarize
from farelake.profiling.schemas import classify_column_change
from farelake.sources.workspace import create_local_dataframe
from farelake.trips.datasets import MonthlyFiles
from farelake.trips.schema import CODE_LABELS, format_source_file_name

_COLUMN_SCHEMA = """
    file_name string, column_key string, column_name string, column_type string,
    previous_name string, previous_type string, is_first boolean
"""
_OFFICIAL_CODES = {
    column.lower(): list(labels) for column, labels in CODE_LABELS.items()
}


def schema_changes(
    delivery: MonthlyFiles, periods: Sequence[Period] | None = None
) -> DataFrame:
    """Compare each file's columns with the previous file's by case-insensitive name, reading only the footers.

    `periods` defaults to all readable files. Pass two periods to compare just those two files.
    """
    schemas = _read_schemas(delivery, _chosen(delivery, periods))
    rows = []
    for previous_period, period in pairwise([None, *sorted(schemas)]):
        current, previous, missing = (
            schemas[period],
            schemas.get(previous_period, {}),
            (None, None),
        )
        rows += [
            (
                format_source_file_name(period),
                key,
                *current.get(key, missing),
                *previous.get(key, missing),
                previous_period is None,
            )
            for key in current | previous
        ]
    change = classify_column_change(
        "previous_name", "previous_type", "column_name", "column_type"
    )
    columns_df = create_local_dataframe(delivery.spark, rows, _COLUMN_SCHEMA)
    return columns_df.withColumn(
        "change", F.when(F.col("is_first"), "first").otherwise(change)
    ).drop("is_first")


def explore_files(
    delivery: MonthlyFiles, periods: Sequence[Period] | None = None
) -> DataFrame:
    """Join `schema_changes` with each file's `summarize` statistics, using one scan per schema.

    Statistics are null for a removed column, and counts are 0 for an empty file.
    """
    periods = _chosen(delivery, periods)
    summaries_df = union_all(
        summarize(df, ["source_file"], _OFFICIAL_CODES)
        for df in delivery.sources(periods)
    )
    stats_df = summaries_df.withColumnRenamed("source_file", "file_name").drop(
        "column_type"
    )
    profile_df = schema_changes(delivery, periods).join(
        stats_df, ["file_name", "column_name"], "left"
    )
    is_present = F.isnotnull("column_name")
    is_code_column = F.col("column_key").isin(*_OFFICIAL_CODES)
    zero_fill_conditions = {
        "row_count": is_present,
        "approx_distinct": is_present,
        "unlisted_codes": is_present & is_code_column,
    }
    profile_df = profile_df.withColumns(
        {
            name: F.coalesce(name, F.when(condition, 0))
            for name, condition in zero_fill_conditions.items()
        }
    )
    return profile_df.selectExpr(
        "file_name", "column_key", "* EXCEPT (file_name, column_key)"
    )


def _chosen(delivery: MonthlyFiles, periods: Sequence[Period] | None) -> list[Period]:
    readable_periods = [
        period for period, file in delivery.files.items() if file.error is None
    ]
    if missing_periods := sorted(set(periods or ()) - set(readable_periods)):
        raise FileNotFoundError(
            f"{delivery.folder} has no readable file for {', '.join(map(str, missing_periods))}"
        )
    return sorted(readable_periods if periods is None else set(periods))


def _read_schemas(
    delivery: MonthlyFiles, periods: Sequence[Period]
) -> dict[Period, Mapping[str, tuple[str, str]]]:
    """Return each file's column names and Spark types by lowercase name, opening one file per distinct schema."""
    periods_by_schema, schemas = defaultdict(list), {}
    for period in periods:
        periods_by_schema[
            delivery.files[period].columns, delivery.files[period].types
        ].append(period)
    for group in periods_by_schema.values():
        dtypes = delivery.spark.read.parquet(delivery.files[group[0]].path).dtypes
        schemas |= dict.fromkeys(
            group, {name.lower(): (name, data_type) for name, data_type in dtypes}
        )
    return schemas
