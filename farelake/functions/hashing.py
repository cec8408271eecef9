"""Row hashing expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(columns: Iterable[str]) -> Column:
    """Return a null-safe 64-bit hash of the columns. Plain `xxhash64` skips nulls, so (1, null) and (null, 1) collide."""
    return F.expr(
        f"xxhash64({', '.join(f'`{column}`, `{column}` IS NULL' for column in columns)})"
    )
