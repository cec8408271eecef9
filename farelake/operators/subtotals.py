"""Subtotals at multiple levels of a hierarchy."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.sources.workspace import create_local_dataframe


def compute_subtotals(
    summary: DataFrame, levels: Mapping[str, Sequence[str]], **measures: Column
) -> DataFrame:
    """Aggregate `summary` for each grouping set in `levels`, with its name in `level` and unused keys set to null.

    Unlike `rollup`, a level without keys yields a row even when the summary is empty: it is seeded with a row
    of nulls, which the `measures` must ignore. Each row is replicated per level, so pass pre-aggregated data.
    """
    level = F.col("level")
    grouping_exprs = [
        F.when(
            level.isin([name for name in levels if key in levels[name]]), F.col(key)
        ).alias(key)
        for key in dict.fromkeys(
            key for level_keys in levels.values() for key in level_keys
        )
    ]
    seed_rows = create_local_dataframe(
        summary.sparkSession,
        [(name,) for name in levels if not levels[name]],
        "level string",
    )
    exploded = summary.withColumn("level", F.explode(F.lit(list(levels)))).unionByName(
        seed_rows, allowMissingColumns=True
    )
    return exploded.groupBy(level, *grouping_exprs).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )


def grand_total(summary: DataFrame, column: str) -> Column:
    """Return the sum of `column` over all of `summary` as a scalar subquery, for use in row-level expressions."""
    return summary.select(F.sum(column)).scalar()
