"""Join helpers for nullable keys and for derived tables whose size Spark cannot estimate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.sources.workspace import materialize

# About 100 MB for the narrow, fixed-width tables that are passed here.
BROADCAST_ROWS = 1_000_000

# About 250 MB for a table containing only 64-bit keys.
BROADCAST_HASHES = 5_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Materialize `df` and add a broadcast hint if it has at most `max_rows` rows.

    Adaptive execution would make the same choice, but only after shuffling the large side. A larger DataFrame
    is returned without a hint and uses a regular shuffle join.
    """
    materialized = materialize(df)
    return (
        F.broadcast(materialized) if materialized.count() <= max_rows else materialized
    )


def prefilter_by_hash(df: DataFrame, row_hash: Column, hashes: DataFrame) -> DataFrame:
    """Return a superset of the rows whose hash is in `hashes`, to reduce the shuffle in a later exact match.

    Up to `BROADCAST_HASHES` hashes are broadcast. Above that, filtering would require the shuffle it is meant to
    avoid, so all rows are returned.
    """
    materialized = materialize(hashes.toDF("_hash"))
    if materialized.count() > BROADCAST_HASHES:
        return df
    return df.join(F.broadcast(materialized), row_hash == F.col("_hash"), "left_semi")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join with null-safe key equality, keeping the join keys from `left`."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )
