"""Vectors in Arrow columns as numpy matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector holds numbers only: it is not null, and none of its components is null, NaN or infinite."""
    real = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, real), F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray, dtype: type = np.float64) -> np.ndarray:
    """One row per vector; shorter ones are filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    widths = np.diff(column.offsets.to_numpy())
    width = widths.max(initial=0)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False)
    if (widths == width).all():
        return values.reshape(len(widths), width)
    rows = np.zeros((len(widths), width), dtype)
    rows[np.arange(width) < widths[:, None]] = values
    return rows


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """The rows scaled to length 1; none may be zero."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=0)  # squares of very large numbers would overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
