"""Exact near-duplicate search over embeddings, using 8-bit quantisation to filter candidate pairs.

Each unit vector u is quantised to 8-bit codes and a scale, and stored with the norm e of its quantisation error. For
quantised vectors u' and v', Cauchy-Schwarz gives u.v <= u'.v' + e(u) + e(v) + e(u) e(v). Tiles multiply only the codes,
and only pairs whose upper bound reaches the threshold are verified against the original vectors. There are no false
negatives.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.linking import link_similar
from farelake.llm.tasks import Columns
from farelake.llm.vectors import is_valid_vector, to_matrix
from farelake.operators.joins import broadcast_if_small

_MAX_QUANTISED_VALUE = 127

# Sketch layout: the scale and error as two doubles, followed by the codes.
_HEADER_BYTES = 16

# Safety margin added to each error, far larger than any double-precision rounding error in the bound.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class QuantisedCosine:
    """Cosine similarity join strategy. Each task compares two blocks of about `block_rows` vectors."""

    threshold: float
    block_rows: int

    def sketch(self, contents: pa.Array) -> Columns:
        sketches = np.full(len(contents), None)
        dims = contents.value_lengths().fill_null(0).to_numpy()
        for dim in set(dims) - {0}:
            row_indices = np.flatnonzero(dims == dim)
            codes, scales, errors = quantise(to_matrix(contents.take(row_indices)))
            packed = np.hstack([np.column_stack([scales, errors]).view(np.int8), codes])
            sketches[row_indices] = np.array(
                [sketch.tobytes() for sketch in packed], object
            )
        return [sketches, np.full(len(contents), 1 / self.block_rows)]

    def visits(self, items: DataFrame) -> DataFrame:
        anchors = broadcast_if_small(
            items.groupBy("scope").agg(F.min("id").alias("anchor"))
        )
        return items.join(anchors, "scope").withColumn("visited", F.col("anchor"))

    def screen(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        (left_codes, left_scales, left_errors), (
            right_codes,
            right_scales,
            right_errors,
        ) = map(_unpack_sketches, (left, right))
        # The bound is u'.v' + (1 + e(u)) (1 + e(v)) - 1. Applying the two factors separately avoids a second matrix.
        bounds = (left_codes @ right_codes.T) * left_scales[:, None]
        bounds *= right_scales
        bounds -= 1 + self.threshold
        bounds /= 1 + right_errors
        return bounds >= -(1 + left_errors[:, None])

    def verify(self, contents: pa.Array, candidates: np.ndarray) -> np.ndarray:
        vectors = _rescale_vectors(to_matrix(contents))
        norms = np.linalg.norm(vectors, axis=1)
        is_linked = np.zeros_like(candidates)
        for row in np.flatnonzero(candidates.any(axis=1)):
            cols = np.flatnonzero(candidates[row])
            is_linked[row, cols] = (
                vectors[cols] @ vectors[row] / (norms[cols] * norms[row])
                >= self.threshold
            )
        return is_linked


def find_embedding_components(
    embeddings: DataFrame,
    threshold: float = 0.93,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
    block_rows: int = 2048,
) -> DataFrame:
    """Cluster near-duplicate embeddings and return each vector's integer id, `n_links`, `component_id` and `kept`.

    Two vectors are linked if they have the same label and dimension, and their double-precision cosine similarity is
    at least `threshold`. Exact duplicates are always linked. `component_id` is the minimum id in the connected
    component, and the vector with that id is marked `kept`. Without a `label_column`, all vectors are compared. The
    number of dot products is quadratic in the number of vectors per label, and is distributed over tiles of
    `block_rows` by `block_rows`.

    A vector has no links if its label is null, if it is null, empty or zero, or if it has a null or non-finite
    element. Rows with the same id are treated as one vector, rows with a null id are dropped, and other columns are
    ignored. Empty input produces an empty result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("the threshold must be a cosine")
    label = F.col(label_column).cast("string") if label_column else F.lit("")
    input_df = embeddings.select(
        F.col(id_column).cast("long").alias("id"),
        F.concat_ws(" ", F.size(vector_column), label).alias("scope"),
        F.when(
            is_valid_vector(vector_column) & label.isNotNull(), F.col(vector_column)
        ).alias("content"),
    )
    return link_similar(input_df, QuantisedCosine(threshold, block_rows)).select(
        F.col("id").alias(id_column),
        "n_links",
        F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
    )


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """L2-normalise and quantise each row, returning its int8 codes, scale and an upper bound on the error norm."""
    vectors = _rescale_vectors(vectors)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scales = np.abs(unit_vectors).max(axis=1, keepdims=True) / _MAX_QUANTISED_VALUE
    codes = np.rint(unit_vectors / scales).astype(np.int8)
    return (
        codes,
        scales.ravel(),
        np.linalg.norm(unit_vectors - codes * scales, axis=1) + _ROUNDING_TOLERANCE,
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to avoid overflow or underflow when squaring. Preserves cosine similarity."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def _unpack_sketches(sketches: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack sketches into codes, scales and errors.

    NumPy has no fast integer matmul, so the codes are cast to the narrowest float type in which every sum is exact.
    """
    scales, errors = sketches[:, :_HEADER_BYTES].copy().view(np.float64).T
    codes = sketches[:, _HEADER_BYTES:].view(np.int8)
    return (
        codes.astype(
            np.float32
            if codes.shape[1] * _MAX_QUANTISED_VALUE**2 < 2**24
            else np.float64
        ),
        scales,
        errors,
    )
