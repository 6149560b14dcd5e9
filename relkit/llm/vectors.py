"""Vectors in columns: which of them count, and how to pack them for numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """Whether an array column is neither null nor holds null or non-finite components."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~F.coalesce(odd, F.lit(True))


def finite_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """(vec_id, vector, dims) of the rows whose vector is complete."""
    return (rows.where(is_finite(vector))
            .select("vec_id", F.col(vector).cast("array<double>").alias("vector"), F.size(vector).alias("dims")))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """An array column of equally long vectors as a two-dimensional array."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.empty((0, 0))
