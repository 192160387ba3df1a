"""Helpers for processing array columns with NumPy on executors."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark import cloudpickle


def pickle_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def as_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix with one row per array."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def compress(values: np.ndarray) -> bytes:
    """Compress an array to size-prefixed zstd bytes, far smaller than with shuffle compression."""
    return values.nbytes.to_bytes(8) + pa.compress(
        values.tobytes(), "zstd", asbytes=True
    )


def decompress(payload: bytes, dtype: DTypeLike) -> np.ndarray:
    """Decompress the output of `compress` into a flat array."""
    return np.frombuffer(
        pa.decompress(payload[8:], int.from_bytes(payload[:8]), "zstd"), dtype
    )


def lengths(vectors: np.ndarray) -> np.ndarray:
    """Return the Euclidean (L2) norm of each row."""
    return np.sqrt((vectors * vectors).sum(axis=1))


def pairwise_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute pairwise Euclidean distances by matrix product (fast, but with rounding error)."""
    squared_distances = lengths(x)[:, None] ** 2 + lengths(y) ** 2 - 2 * x @ y.T
    return np.sqrt(np.maximum(squared_distances, 0))


pickle_module_by_value(__name__)
