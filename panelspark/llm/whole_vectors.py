"""Vectors as whole numbers, so that products and distances between them are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components whose whole number is this large or larger could overflow a squared distance.
LIMIT = 1 << 27
#: The largest product; larger ones, which no 64-bit number holds, count as this one.
LARGEST = (1 << 63) - 1


def whole_vectors(vectors: DataFrame, scale: int, *columns: str, limit: float = LIMIT, kind: str = "int") -> DataFrame:
    """``vec_id``, further ``columns`` and ``numbers``, each component x as floor(scale * x), of type ``kind``.

    Rows are left out if the vector is null, holds a null or a non-finite number, or one that
    reaches ``limit`` when scaled.
    """
    rows = vectors.select("vec_id", *columns, F.col("embedding").cast("array<double>").alias("x"))
    fits = F.forall("x", lambda x: x.isNotNull() & (F.abs(x) < limit / scale))  # NaN is larger than any number
    numbers = F.transform("x", lambda x: F.floor(x * scale).cast(kind)).alias("numbers")
    return rows.filter(F.col("x").isNotNull() & fits).select(F.col("vec_id").cast("long"), *columns, numbers)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The equally long lists of a column as the rows of a matrix of 64-bit integers."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 1), np.int64)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact inner product of each row of ``a`` with each row of ``b``, ``LARGEST`` at most.

    Floating point, which is much faster, is exact as long as no sum can reach 2**53. Rows with
    larger numbers are multiplied again as whole numbers."""
    real_a, real_b = a.astype(float), b.astype(float)
    near = real_a @ real_b.T
    large_a, large_b = (np.abs(x).max(axis=1, initial=0) >= (2**53 / max(a.shape[1], 1)) ** 0.5 for x in (real_a, real_b))
    held = np.abs(near) < 2.0**63 - 2**20
    out = np.where(held, near, 0).astype(np.int64)
    out[large_a] = a[large_a] @ b.T
    out[:, large_b] = a @ b[large_b].T
    return np.where(held, out, np.where(near > 0, LARGEST, -LARGEST))
