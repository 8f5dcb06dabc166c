"""Helpers for validating embedding columns and converting them to matrices."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(vector_column: str) -> Column:
    """Return whether a vector is non-zero and has no null or non-finite components."""
    is_finite = F.forall(vector_column, lambda x: F.abs(x) < float("inf"))
    return F.coalesce(
        is_finite & F.exists(vector_column, lambda x: x != 0), F.lit(False)
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    return np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)


def l2_normalize(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Scale vectors to unit L2 norm. They must be valid and of equal length."""
    matrix = to_matrix(vectors)
    # Rescale first so that squaring very large or small components does not overflow or underflow.
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def group_indices_by_length(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[np.ndarray]:
    """Yield an array of row indices for each distinct vector length."""
    lengths = np.asarray(pc.list_value_length(vectors))
    return (np.flatnonzero(lengths == length) for length in np.unique(lengths))
