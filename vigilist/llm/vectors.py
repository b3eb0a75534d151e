"""Shared helpers for embedding operators."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_contains, array_max, array_min, greatest, lit

from vigilist.llm.arrays import flat, list_lengths


def is_valid_vector(vector: Column) -> Column:
    """Check that all components are finite and at least one is non-zero. Relies on NaN sorting above infinity."""
    max_abs = greatest(
        array_max(vector).cast("double"), -array_min(vector).cast("double")
    )
    # array_contains acts as a null check: it returns null if the value is absent and the array contains a null.
    return (
        (max_abs > 0)
        & (max_abs < math.inf)
        & ~array_contains(vector, lit(math.inf).cast("float"))
    )


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return flat(lists).reshape(len(lists), -1)


def group_by_dimension(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Group rows by the dimension of their ``vector``."""
    dims = list_lengths(batch["vector"])
    return ((dim, batch.filter(dims == dim)) for dim in np.unique(dims).tolist())


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero rows. Scaling by a power of two first avoids overflow and is exact."""
    scaled = np.ldexp(
        vectors.astype(float), -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
