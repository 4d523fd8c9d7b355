"""Reading of vector columns: which vectors take part, and their rows as a matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_finite(vector: Column) -> Column:
    """True for vectors that are not null and hold only finite numbers; an empty one holds none others."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def is_usable(vector: Column) -> Column:
    """True for vectors that are not null, empty or all zero and hold only finite numbers."""
    return F.coalesce(all_finite(vector) & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array, kind: type = np.float64) -> np.ndarray:
    """A list column of equally long vectors as a matrix, of doubles by default."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def sample_matrix(vectors: DataFrame, key: str, most: int) -> np.ndarray:
    """About ``most`` rows of the column ``vector`` at most, drawn by a hash of ``key``, in a fixed order.

    What is learned from them thus costs the same for any number of vectors.
    """
    count = vectors.count()
    drawn = vectors.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_000)) < min(1.0, most / max(count, 1)) * 1_000_000)
    rows = matrix(drawn.orderBy(key, "vector").select("vector").toArrow().column(0))
    return rows
