"""Vectors as whole numbers, so that products and distances are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(rows: DataFrame, *more: str) -> DataFrame:
    """vec_id (long), embedding (array of doubles) and the columns ``more`` of
    all rows whose embedding is not null and holds no null and only finite numbers."""
    numbers = F.col("embedding").cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("embedding").isNotNull() & finite).select(F.col("vec_id").cast("long"), numbers.alias("embedding"), *more)


def by_length(lists: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """The rows of each length that a list column has, with their numbers as a matrix."""
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    starts, numbers = np.cumsum(sizes) - sizes, lists.flatten().to_numpy(zero_copy_only=False)
    found = []
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        found.append((rows, numbers[starts[rows][:, None] + np.arange(size)]))
    return found


def whole(numbers: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every number. Vectors whose squared length would
    not fit a 64-bit integer raise an error."""
    scaled = np.floor(scale * numbers)
    if scaled.size and 4 * scaled.shape[-1] * float(np.abs(scaled).max()) ** 2 >= 2 ** 63:
        raise ValueError(f"numbers of up to {np.abs(numbers).max():g} are too large for exact products at scale {scale}")
    return scaled.astype(np.int64)


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact matrix product of whole numbers, in floating point as long as that is exact."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[-1]
    if most < 2 ** 53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b
