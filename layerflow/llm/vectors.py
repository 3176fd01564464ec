"""Embedding columns as numpy matrices, with equal vectors told apart from near ones."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, vector, code, code2)`` without NULL, empty and zero vectors and those with NULL or non-finite components.

    Equal vectors share both codes.
    """
    value = F.col("vector")
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.select("vec_id", F.col("embedding").cast("array<float>").alias("vector"))
        .where(value.isNotNull() & sound & F.exists(value, lambda x: x != 0))
        .withColumns({"code": F.xxhash64("vector"), "code2": F.xxhash64(F.lit(1), "vector")})
    )


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column as a matrix of doubles; shorter vectors are filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (lengths == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = values
    return out
