"""Choosing the vectors of a table that can be compared with each other."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(column: str = "embedding") -> Column:
    """Whether a vector is there and holds nothing but finite numbers."""
    return F.expr(f"coalesce(size({column}) > 0 and forall({column}, x -> x is not null and abs(double(x)) < double('infinity')), false)")


def usual_length(vectors: DataFrame, column: str = "embedding") -> int:
    """The most frequent length of a table's vectors, the smaller one of two equally frequent; 0 for an empty table."""
    first = vectors.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), "length").first()
    return first.length if first else 0


def as_matrix(column: pa.Array, length: int) -> np.ndarray:
    """A row per vector; all have the same length."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
