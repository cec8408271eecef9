"""Dimension joins that add labels for zone ids and codes.

No join hints are used: Spark broadcasts a lookup table if it is small enough and shuffles otherwise. Reports
aggregate trips by id before joining, so a high-volume zone is a single row and causes no skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_zone_labels(
    df: DataFrame, zones: DataFrame, id_column: str, how: str = "inner", **aliases: str
) -> DataFrame:
    """Add zone lookup columns under the given aliases, as in `join_zone_labels(..., borough="Borough")`.

    The default inner join drops rows whose id is null or missing from the lookup table.
    """
    columns = [
        f"{source_column} AS {alias}" for alias, source_column in aliases.items()
    ]
    return df.join(
        zones.selectExpr(f"LocationID AS {id_column}", *columns), id_column, how
    )


def filter_zones_by_name(zones: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the zones whose name exactly matches one of `names`."""
    return zones.filter(F.col("Zone").isin(*names))


def join_code_label(
    df: DataFrame, code_labels: DataFrame, field_name: str, code: str, label: str
) -> DataFrame:
    """Look up the official label for the `code` column and add it as `label`. Unmatched codes get null."""
    lookup_df = code_labels.filter(F.col("field_name") == field_name).selectExpr(
        "code AS _code", f"code_label AS {label}"
    )
    return df.join(lookup_df, F.col(code) == F.col("_code"), "left").drop("_code")
