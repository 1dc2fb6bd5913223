"""Whitening of embeddings on an integer grid, with an exact covariance."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapline.llm.scratch import saved
from snapline.llm.spectrum import characteristic_polynomial, eigenvectors, largest_roots

#: Grid steps in a unit, the grid number of zero, and the largest distance from it; entries further out count as that.
STEPS, ZERO, FARTHEST = 64, 1_000_000, 1 << 62


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: ``(count * x - sums)`` times ``directions`` has unit variance and no covariance.

    ``x`` are grid numbers less ``ZERO``. ``explained`` is each component's share of the variance.
    """

    count: int
    sums: np.ndarray
    directions: np.ndarray
    explained: list[float]


def on_grid(vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """``(row, x)``: the rows whose vector has finite entries only, and these entries' grid numbers less ``ZERO``."""
    finite = F.forall(vector_col, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    step = lambda c: F.floor(F.least(F.greatest(c.cast("double") * STEPS, F.lit(-float(FARTHEST))), F.lit(float(FARTHEST))))
    return vectors.where(F.col(vector_col).isNotNull() & finite).select(F.struct("*").alias("row"), F.transform(vector_col, step).alias("x"))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows; entries that short vectors lack are 0."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy()
    if (lengths == size).all():
        return values.reshape(-1, size)
    rows = np.zeros((len(column), size), values.dtype)
    rows[np.arange(size) < lengths[:, None]] = values
    return rows


def _largest(values: np.ndarray) -> int:
    return max(int(values.max(initial=0)), -int(values.min(initial=0)))


def _sums(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Sums over a partition: number of vectors, sum of each entry, sum of each product of two entries.

    Every sum is cut into digits of 32 bits, so that Spark can add up any number of them as longs.
    """
    first, second = np.triu_indices(size)
    total = np.array([0] * (1 + size + len(first)), object)
    for batch in batches:
        x = _matrix(batch.column(0), size)
        squares = _largest(x) ** 2 * len(x)
        if squares < 1 << 53:
            products = np.rint(x.T.astype(float) @ x.astype(float)).astype(np.int64)  # exact, and much faster
        else:
            x = x.astype(object)
            products = x.T @ x
        total += np.concatenate([[len(x)], x.sum(0), products[first, second]]).astype(object)
    places, digits, values = [], [], []
    for place, value in enumerate(total):
        digit = 0
        while value:
            rest = value if -(1 << 31) <= value < 1 << 31 else value & 0xFFFFFFFF
            places.append(place)
            digits.append(digit)
            values.append(rest)
            value, digit = (value - rest) >> 32, digit + 1
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (places, digits, values)], ["place", "digit", "value"])


def fit(points: DataFrame, components: int = 16) -> Whitening | None:
    """Fits a whitening to the distinct ``x`` of a table; None if it has none.

    The covariance is exact: n times the products' sums less the sums' products is n^2 times it. Only that
    matrix reaches Spark's driver. Directions without variance are left out.
    """
    size = points.select(F.max(F.size("x"))).first()[0] or 0
    if not size:
        return None
    sums = points.select("x").mapInArrow(lambda batches: _sums(batches, size), "place long, digit long, value long")
    total = [0] * (1 + size + size * (size + 1) // 2)
    for place, digit, value in sums.groupBy("place", "digit").agg(F.sum("value")).collect():
        total[place] += value << 32 * digit
    count, means = total[0], np.array(total[1 : size + 1], object)
    scatter = np.zeros((size, size), object)
    scatter[np.triu_indices(size)] = total[size + 1 :]
    scatter = count * (scatter + np.triu(scatter, 1).T) - np.outer(means, means)
    trace = int(np.trace(scatter))
    if not trace:
        return Whitening(count, means, np.zeros((size, 0)), [])
    values = largest_roots(characteristic_polynomial(points.sparkSession, scatter), components)
    directions = eigenvectors(scatter, values).T / np.sqrt(np.array([float(v) for v in values]))
    return Whitening(count, means, directions, [float(v / Fraction(trace)) for v in values])


def _centred(column: pa.Array, fitted: Whitening) -> np.ndarray:
    """``count * x - sums``, as Python integers if a sum of their squares could exceed a long."""
    x = _matrix(column, len(fitted.sums))
    largest = fitted.count * _largest(x) + _largest(fitted.sums)
    kind = np.int64 if largest**2 * len(fitted.sums) < 1 << 63 else object
    return x.astype(kind) * fitted.count - fitted.sums.astype(kind)


def whitened(x: Column, fitted: Whitening) -> Column:
    """``struct<deviation, whitened>`` for a column of grid vectors.

    ``deviation`` is the squared length of ``count * x - sums``, or NULL if that exceeds a long.
    """

    def batch(column: pa.Array) -> pa.Array:
        centred = _centred(column, fitted)
        squares = [int(v) for v in (centred * centred).sum(1)]
        values = centred.astype(float) @ fitted.directions
        return pa.StructArray.from_arrays(
            [pa.array([v if v < 1 << 63 else None for v in squares], pa.int64()), pa.array(list(values), pa.list_(pa.float64()))], ["deviation", "whitened"]
        )

    return F.arrow_udf(batch, "struct<deviation: long, whitened: array<double>>")(x)


def identity_error(points: DataFrame, fitted: Whitening) -> float:
    """The largest difference between the covariance of the whitened ``points`` and the identity."""
    size = fitted.directions.shape[1]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            values = _centred(batch.column(0), fitted).astype(float) @ fitted.directions
            total += values.T @ values
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["place", "value"])

    rows = points.select("x").mapInArrow(sums, "place long, value double").groupBy("place").agg(F.sum("value")).collect()
    covariance = np.zeros(size * size)
    for place, value in rows:
        covariance[place] = value / fitted.count
    return float(np.abs(covariance.reshape(size, size) - np.eye(size)).max(initial=0.0))


def whiten(vectors: DataFrame, components: int = 16, vector_col: str = "embedding") -> tuple[DataFrame, Whitening | None, float]:
    """Whitens ``vectors``: them with ``whitened`` and ``deviation`` (see :func:`whitened`), the fit, and its error.

    Rows whose vector is NULL or holds NULL, NaN or infinity are left out. Of equal vectors on the grid one counts for the
    fit; all get their values. Short vectors count as if they ended in zeros. If all vectors are equal, or there are
    none, ``whitened`` is empty. Existing columns ``whitened`` and ``deviation`` are replaced.
    """
    points = on_grid(vectors.drop("whitened", "deviation"), vector_col)
    distinct = saved(points.select("x").distinct(), "grid-vectors")
    fitted = fit(distinct, components)
    if fitted is None:
        return points.select("row.*", F.array().cast("array<double>").alias("whitened"), F.lit(0).cast("long").alias("deviation")), None, 0.0
    return points.select("row", whitened(F.col("x"), fitted).alias("done")).select("row.*", "done.whitened", "done.deviation"), fitted, identity_error(distinct, fitted)
