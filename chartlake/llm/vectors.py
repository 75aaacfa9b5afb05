"""Shared utilities for the vector operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, lit, pmod, xxhash64

from chartlake.llm.arrays import to_contiguous_array

_DISTANCES_PER_CHUNK = 1 << 21


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite components."""
    # Spark orders NaN above infinity.
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return coalesce(all_finite, lit(False))


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype=np.float64
) -> np.ndarray:
    """Convert a list column to a matrix with one row per vector, zero-padded to ``width``."""
    vectors = to_contiguous_array(vectors)
    matrix = np.zeros((len(vectors), width), dtype)
    has_value = np.arange(width) < vectors.value_lengths().to_numpy()[:, None]
    matrix[has_value] = vectors.flatten().to_numpy()
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, avoiding intermediate overflow. Zero rows are left unchanged."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    scaled = matrix / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def squared_distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the pairwise squared Euclidean distances between rows and centres."""
    return (
        (rows**2).sum(axis=1)[:, None] - 2 * rows @ centres.T + (centres**2).sum(axis=1)
    )


def chunk_slices(rows: int, values_per_row: int) -> list[slice]:
    """Split rows into slices small enough to hold ``values_per_row`` values per row in memory."""
    step = max(1, _DISTANCES_PER_CHUNK // max(1, values_per_row))
    return [slice(start, start + step) for start in range(0, max(rows, 1), step)]


def nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each row's nearest centre."""
    chunks = chunk_slices(len(rows), len(centres))
    return np.concatenate(
        [squared_distances(rows[c], centres).argmin(axis=1) for c in chunks]
    )


def sample_by_hash(
    rows: DataFrame, key: Column, total_rows: int, sample_size: int
) -> pa.Table:
    """Sample up to ``sample_size`` of ``total_rows`` rows, chosen and ordered by unique key hash."""
    key_hash = xxhash64(key)
    candidates = rows.where(pmod(key_hash, lit(total_rows)) < 2 * sample_size + 32)
    return candidates.orderBy(key_hash).limit(sample_size).toArrow()
