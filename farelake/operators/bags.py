"""Compare DataFrames as multisets of rows, using null-safe equality and counting duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.joins import join_null_safe


def count_row_occurrences(df: DataFrame) -> DataFrame:
    """Count each distinct row as `copies`. Partial aggregation collapses duplicates before the shuffle."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def compare_multisets(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each distinct row of either input with its `copies_before` and `copies_after`, in a single shuffle."""
    combined = before.withColumn("_after", F.lit(False)).unionByName(
        after.withColumn("_after", F.lit(True))
    )
    return combined.groupBy(*before.columns).agg(
        F.expr("count_if(NOT _after) AS copies_before"),
        F.expr("count_if(_after) AS copies_after"),
    )


def anti_join_rows(df: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the rows of `df` that have no match in `existing`, which may be much larger.

    A semi join first reduces `existing` to the matching rows. If `df` is small enough for Spark to broadcast,
    the large table is only scanned, whereas a plain anti join would shuffle all of it.
    """
    matches = join_null_safe(existing, df, df.columns, "left_semi")
    return join_null_safe(df, matches, df.columns, "left_anti")
