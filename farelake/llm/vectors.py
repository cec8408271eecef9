"""Helpers for validating embedding columns and converting them to NumPy in Spark tasks."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(column: str) -> Column:
    """Check that a vector is not null, empty or all zeros, and has no null or non-finite components."""
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    all_finite = F.forall(column, lambda component: F.abs(component) < math.inf)
    return F.coalesce(
        all_finite & F.exists(column, lambda component: component != 0), F.lit(False)
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack vectors as the rows of a float64 matrix. Expects one or more valid vectors of equal length."""
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
