"""Whiten vectors: centre them, turn them to their principal directions and scale each direction to variance one.

The directions come from an orthogonal factorisation of the centred rows, found without moving a row: every pass
adds up the products of all pairs of dimensions, a small matrix, whose triangular factor orthogonalises the rows
further.  The first factor is taken of a slightly shifted matrix, so it exists however close to dependent the
dimensions are.  The product of all factors has the rows' own singular values and directions.

Entries count in whole steps of a fixed size, so sums over any number of rows are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Steps in a unit, and the step that zero becomes.
STEPS, ZERO = 64, 1_000_000
#: Entries beyond this size don't count as finite; their steps would not fit a whole number.
LARGEST = 2.0 ** 52

#: Factorisation stops when the rows are this close to orthonormal, and after this many passes.
CLOSE, PASSES = 1e-10, 6
#: Directions with less than this share of the largest variance hold rounding errors only.
NOTHING = 1e-12


@dataclass(frozen=True)
class Whitening:
    """What a whitening needs to know about the vectors that it was fitted on."""

    size: int
    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, steps: np.ndarray) -> np.ndarray:
        return _centred(steps, self.count, self.sums)

    def apply(self, steps: np.ndarray) -> np.ndarray:
        """Whitened rows, one column for each component."""
        return self.centred(steps) @ (self.directions / np.sqrt(self.variances))

    @property
    def explained(self) -> np.ndarray:
        """The share of all variance in each component."""
        return self.variances / self.total_variance


def _off_centre(steps: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """How far each entry lies from the mean, times the number of rows; exact."""
    largest = int(np.abs(steps).max(initial=0)) * count
    if largest < 1 << 62:
        return steps * count - sums.astype(np.int64)
    return steps.astype(object) * count - sums


def _centred(steps: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    return (_off_centre(steps, count, sums) / count).astype(np.float64)


def _steps(column: pa.Array, size: int) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
    return np.floor(flat * STEPS).astype(np.int64) + ZERO


def usable(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> tuple[DataFrame, int]:
    """Rows that take part, as id and ``v``, and their number of dimensions (0 if there are none).

    Vectors that are null, empty or hold an entry that is null or not finite are left out, and so are those of
    another length than most (of equally frequent lengths the smaller counts).
    """
    rows = vectors.select(F.col(id_column), F.col(vector_column).cast("array<double>").alias("v")).filter(
        F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST)) & (F.size("v") > 0))
    common = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = common["size"] if common else 0
    return rows.filter(F.size("v") == size), size


def _summed(rows: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Add up ``part``, an array of one shape made from a batch of rows, over all batches.

    Every task adds up its own batches; what they send is one row for each place in the array, and these meet
    place by place.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(_steps(batch.column(0), size)).ravel()
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "value"])

    places = rows.select("v").mapInArrow(add, f"place long, value {kind}")
    exact = "decimal(38,0)" if kind == "long" else kind
    found = places.groupBy("place").agg(F.sum(F.col("value").cast(exact)).alias("value")).orderBy("place").collect()
    return np.array([int(x["value"]) if kind == "long" else x["value"] for x in found], dtype=object if kind == "long" else np.float64)


def _triangle(gram: np.ndarray, shift: float) -> np.ndarray:
    """The upper triangular factor of a matrix of products, shifted by at least its own rounding error."""
    shift = max(shift, len(gram) * np.finfo(float).eps * float(np.trace(gram)))
    for _ in range(50):
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift *= 2
    raise ValueError("the vectors' products have no triangular factor")


def fit(rows: DataFrame, size: int, components: int | None = None) -> Whitening | None:
    """Find the components of all rows of :func:`usable`, those with most variance first; None without rows.

    There are fewer than ``components`` if the vectors vary in fewer directions, and none if all are equal.
    """
    if not size:
        return None
    # The last place counts the rows.
    sums = _summed(rows, size, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    count, sums = int(sums[-1]), sums[:-1]
    factors: list[np.ndarray] = []
    for done in range(PASSES):
        def products(steps: np.ndarray) -> np.ndarray:
            # Rows times the inverse of every factor so far, by solving one triangular system after the other.
            solved = _centred(steps, count, sums).T
            for factor in factors:
                solved = np.linalg.solve(factor.T, solved)
            return solved @ solved.T

        gram = _summed(rows, size, products, "double").reshape(size, size)
        if not done:
            total = float(np.trace(gram))
            if not total:
                return Whitening(size, count, sums, np.zeros((size, 0)), np.zeros(0), 0.0)
        elif np.abs(gram - np.eye(size)).max() < CLOSE:
            break
        # The shift that covers the rounding errors of the first sum of products.
        shift = 11 * (size * count + size * (size + 1)) * np.finfo(float).eps / count * total if not done else 0.0
        factors.append(_triangle(gram, shift))
    _, values, directions = np.linalg.svd(reduce(lambda done, factor: factor @ done, factors))
    variances = values ** 2 / count
    kept = np.flatnonzero(variances > NOTHING * variances[0])[:components]
    return Whitening(size, count, sums, directions[kept].T, variances[kept], total / count)


def whiten(rows: DataFrame, model: Whitening, id_column: str = "vec_id") -> DataFrame:
    """Each row's id, ``whitened`` (an entry for each component) and ``deviation``.

    The deviation is the sum over all dimensions of the squared distance from the mean, times the number of rows:
    a whole number, exact to 38 digits.
    """
    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = _steps(batch.column(1), model.size)
            off = _off_centre(steps, model.count, model.sums)
            if model.size * int(np.abs(off).max(initial=0)) ** 2 >= 1 << 63:
                off = off.astype(object)
            far = pa.array([str(x) for x in (off * off).sum(axis=1)], pa.string())
            white = np.ascontiguousarray(model.apply(steps))
            ends = pa.array(np.arange(len(white) + 1, dtype=np.int32) * white.shape[1])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, pa.array(white.ravel())), far],
                                             names=[id_column, "whitened", "deviation"])

    kind = rows.schema[id_column].dataType.simpleString()
    found = rows.select(id_column, "v").mapInArrow(change, f"`{id_column}` {kind}, whitened array<double>, deviation string")
    return found.withColumn("deviation", F.col("deviation").cast("decimal(38,0)"))


def identity_error(rows: DataFrame, model: Whitening) -> float:
    """The largest entry by which the covariance of the whitened rows differs from the identity."""
    kept = len(model.variances)
    if not kept:
        return 0.0

    def products(steps: np.ndarray) -> np.ndarray:
        white = model.apply(steps)
        return np.vstack([white.T @ white, white.sum(axis=0)])

    found = _summed(rows, model.size, products, "double").reshape(kept + 1, kept) / model.count
    return float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(kept)).max())
