"""Whitening of vectors by shifted CholeskyQR.

Whitened vectors have uncorrelated components of variance 1, so that no
direction dominates a cosine. The needed directions come from the triangular
factor R of the centred table, X = QR, without ever forming Q:

1. A pass over the table sums X'X. Its Cholesky factor R1 makes the rows of
   X R1^-1 nearly orthonormal. A tiny shift of the diagonal keeps the factor
   defined where columns depend on each other.
2. Two more passes do the same with the rows of X R1^-1, solved for on the fly,
   and remove what rounding and shift left over. R is the product of the factors.
3. The singular values and right singular vectors of R are those of X.

Squaring the table once, as the usual covariance does, loses half the digits of
the small components; repeating it on rows that are nearly orthonormal doesn't.
Tasks send one square matrix each, which further tasks add up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.vectors import as_matrix

PASSES = 3
#: So many tasks add up the matrices of all others; the driver adds up theirs.
ADDING_TASKS = 16
#: Directions with a smaller share of the largest standard deviation hold rounding errors only.
LEAST_DEVIATION = 1e-11


@dataclass
class Whitening:
    """What was learned from `rows` vectors.

    `sums` has a total per dimension, exact for whole numbers. `directions` has
    a column per component, by falling variance; `explained` their shares of
    the total variance. `identity_error` is the largest absolute entry of the
    whitened vectors' covariance minus the identity.
    """

    rows: int
    sums: np.ndarray
    directions: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, data: np.ndarray) -> np.ndarray:
        """Vectors less the mean. Its whole part goes first, which is exact for whole numbers."""
        whole = self.sums // self.rows
        return (data - whole) - (self.sums - whole * self.rows) / self.rows

    def apply(self, data: np.ndarray) -> np.ndarray:
        return self.centred(data) @ (self.directions / self.deviations)


def _add_up(vectors: DataFrame, length: int, measure: Callable[[np.ndarray], np.ndarray], kind: type = np.float64) -> np.ndarray:
    """Sum of `measure`, an array of fixed size, over all batches of vectors."""

    def total(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        held = None
        for part in parts:
            held = part if held is None else held + part
        if held is not None:
            yield pa.RecordBatch.from_pydict({"part": [held.astype(kind).tobytes()]})

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return total(measure(as_matrix(batch.column(0), length)) for batch in batches if batch.num_rows)

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return total(np.frombuffer(part.as_buffer(), kind) for batch in batches for part in batch.column(0))

    added = vectors.mapInArrow(within, "part binary").repartition(ADDING_TASKS).mapInArrow(across, "part binary")
    return np.sum([np.frombuffer(row.part, kind) for row in added.collect()], axis=0)


def _triangle(gram: np.ndarray) -> np.ndarray:
    """Upper triangular R with R'R = gram, up to a shift in the size of its rounding errors."""
    shift = 4 * len(gram) * np.finfo(float).eps * np.diag(gram).max()
    return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T


def fit_whitening(vectors: DataFrame, components: int | None = None) -> Whitening | None:
    """Learn to whiten from the only column of `vectors`, whose arrays are finite and of equal length.

    Every row counts; drop repeated ones beforehand if they shall count once.
    The table is read five times, so it should be a written one. Directions
    without variance are left out, and so are those beyond `components`. Returns
    None for a table without rows.
    """
    name = vectors.columns[0]
    first = vectors.select(F.size(name)).first()
    if first is None:
        return None
    length = first[0]
    kind = np.int64 if vectors.schema[name].dataType.elementType.typeName() in ("byte", "short", "integer", "long") else np.float64
    counted = _add_up(vectors, length, lambda data: np.append(data.sum(axis=0, dtype=kind), kind(len(data))), kind)
    model = Whitening(int(counted[-1]), counted[:-1], np.eye(length), np.ones(length), np.ones(length))

    factor = np.eye(length)
    for _ in range(PASSES):
        inverse = np.linalg.inv(factor)

        def gram(data: np.ndarray, inverse: np.ndarray = inverse) -> np.ndarray:
            rows = model.centred(data) @ inverse
            return (rows.T @ rows).ravel()

        squares = _add_up(vectors, length, gram).reshape(length, length)
        if not squares.any():  # all vectors are equal
            model.directions, model.deviations, model.explained = np.empty((length, 0)), np.empty(0), np.empty(0)
            return model
        factor = _triangle(squares) @ factor
    _, spread, turned = np.linalg.svd(factor)
    kept = np.flatnonzero((spread > LEAST_DEVIATION * spread[0]) & (spread > LEAST_DEVIATION))[:components]
    model.directions, model.deviations = turned[kept].T, spread[kept] / np.sqrt(model.rows)
    model.explained = spread[kept] ** 2 / (spread**2).sum()
    if len(kept):
        square = _add_up(vectors, length, lambda data: (lambda rows: (rows.T @ rows).ravel())(model.apply(data)))
        model.identity_error = float(np.abs(square.reshape(len(kept), -1) / model.rows - np.eye(len(kept))).max())
    return model


def whitened(model: Whitening, vector: Column) -> Column:
    """The whitened components of a vector, as an array. Vectors must be finite and as long as those learned from."""

    @F.arrow_udf("array<double>")
    def project(column: pa.Array) -> pa.Array:
        rows = model.apply(as_matrix(column, len(model.sums)))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.ravel()))

    return project(vector)
