"""Column helpers for operators that pass input columns through to their output."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name
