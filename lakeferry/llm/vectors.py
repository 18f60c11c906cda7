"""Embedding vectors with whole-number components, and exact sums over them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole numbers up to here are exact as floating-point numbers.
EXACT = 2.0 ** 53


def whole_vector(vector: Column, scale: int) -> Column:
    """``floor(scale * c)`` of every component c, or NULL for a vector that is
    null or holds a null or non-finite component."""
    parts = F.transform(vector, lambda c: c.cast("double"))
    unusable = F.exists(parts, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf"))))
    return F.when(~unusable, F.transform(parts, lambda c: F.floor(F.lit(float(scale)) * c)))


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """One row for each vector; a shorter one ends in zeros."""
    lists = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    out = np.zeros((len(lists), width), np.int64)
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """The columns' vectors, all as wide as the longest."""
    width = max(pc.max(pc.list_value_length(c)).as_py() or 0 for c in columns)
    return [matrix(c, width) for c in columns]


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of ``a`` with those of ``b``.  Products
    beyond 64 bits take the largest or smallest number of 64 bits."""
    x, y = a.astype(float), b.astype(float)
    if np.abs(x).max(initial=0) * np.abs(y).max(initial=0) * a.shape[1] < EXACT:
        return (x @ y.T).astype(np.int64)
    whole = a.astype(object) @ b.astype(object).T
    return np.clip(whole, -(1 << 63), (1 << 63) - 1).astype(np.int64)
