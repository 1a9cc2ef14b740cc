"""Whitening of vectors: independent components of equal variance, the largest first.

Spark adds up the covariance; what follows is small.  Its spectrum is cut into
slices of few eigenvalues, counted by the signs of an elimination's pivots.
For each slice, a contour integral around it turns random vectors into ones
that lie in the space of its eigenvectors: quadrature replaces the integral by
a few solves with complex shifts.  Rayleigh-Ritz then extracts the
eigenvectors, and the count tells whether one is missing.  Spark solves the
slices side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.executors import ship_by_value

ship_by_value(__name__)

#: Eigenvalues that a slice holds at most, unless they are all but equal.
SLICE = 8
#: Solves for each contour; the lower half of the circle mirrors the upper one.
NODES = 8
#: Rows handled at once.
ROWS = 4096


class Whitening(NamedTuple):
    """``n`` vectors with their ``sums``; ``values`` and unit ``directions`` (columns) of components."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    directions: np.ndarray
    total: float
    """Variance of all dimensions together."""

    @property
    def projection(self) -> np.ndarray:
        return self.directions / np.sqrt(self.values)


def complete_vectors(rows: DataFrame, vector: str = "vector") -> DataFrame:
    """Rows whose vector has no null and no infinite or undefined entry.

    Shorter vectors are filled up with zeros, so that all have one length.
    """
    whole = rows.where(F.col(vector).isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) != float("inf"))))
    longest = whole.agg(F.max(F.size(vector))).first()[0] or 0
    kind = rows.schema[vector].dataType.simpleString()
    zeros = F.array_repeat(F.lit(0), F.lit(longest) - F.size(vector)).cast(kind)
    return whole.withColumn(vector, F.when(F.size(vector) < longest, F.concat(vector, zeros)).otherwise(F.col(vector)))


def _blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """First row and matrix of consecutive vectors, all of one length."""
    for at in range(0, len(column), ROWS):
        part = column.slice(at, ROWS)
        yield at, part.flatten().to_numpy().reshape(len(part), -1)


def _centred(block: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Distances from the mean.  Those of whole numbers are exact before the division."""
    return (block * n - sums) / n


def covariance(vectors: DataFrame, n: int, sums: np.ndarray, projection: np.ndarray | None = None) -> np.ndarray:
    """Covariance of the column ``vector``, or of its ``projection``, added up by Spark."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            for _, block in _blocks(batch.column(0)):
                moved = _centred(block, n, sums)
                moved = moved if projection is None else moved @ projection
                total = total + moved.T @ moved
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), type=pa.int32()), pa.array(list(total))], names=["i", "line"])
    parts = vectors.select("vector").mapInArrow(run, "i int, line array<double>")
    # One row for each entry of the matrix, whatever the number of vectors.
    entries = parts.select("i", F.posexplode("line").alias("j", "x")).groupBy("i", "j").agg(F.sum("x").alias("x")).toPandas()
    size = len(sums) if projection is None else projection.shape[1]
    found = np.zeros((size, size))
    found[entries["i"], entries["j"]] = entries["x"] / n
    return (found + found.T) / 2


def count_above(matrix: np.ndarray, shift: float) -> int:
    """Number of eigenvalues above ``shift``: as many as positive pivots of the shifted matrix (Sylvester)."""
    scale = np.abs(matrix).max() or 1.0
    while True:
        left = matrix - shift * np.eye(len(matrix))
        positive = 0
        for k in range(len(left)):
            pivot = left[k, k]
            if abs(pivot) < 1e-12 * scale:
                break
            positive += pivot > 0
            left[k + 1:, k + 1:] -= np.outer(left[k + 1:, k], left[k, k + 1:] / pivot)
        else:
            return int(positive)
        shift += 1e-11 * scale  # a pivot next to zero would spoil the others


def slices(matrix: np.ndarray, most: int) -> list[tuple[float, float, int]]:
    """Intervals with the number of eigenvalues in each, from above, that hold the ``most`` largest positive ones."""
    highest = float(np.abs(matrix).sum(axis=1).max()) * (1 + 1e-9)
    lowest = highest * len(matrix) * 1e-14
    found, left = [], [(lowest, highest, count_above(matrix, lowest), 0)]
    while left:
        low, high, above_low, above_high = left.pop()
        if above_low == above_high or above_high >= most:
            continue
        middle = (low + high) / 2
        if above_low - above_high <= SLICE or high - low < 1e-9 * highest:
            found.append((low, high, above_low - above_high))
        else:
            above = count_above(matrix, middle)
            left += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found


def eigenpairs(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high``, and their unit eigenvectors as columns."""
    node, weight = np.polynomial.legendre.leggauss(NODES)
    turn = np.exp(0.5j * np.pi * (node + 1)) * (high - low) / 2
    shifted = ((low + high) / 2 + turn)[:, None, None] * np.eye(len(matrix)) - matrix
    scale, size = np.abs(matrix).max(), min(len(matrix), 2 * count + 4)
    while True:
        trial = np.random.default_rng(size).standard_normal((len(matrix), size))
        for _ in range(30):
            solved = np.linalg.solve(shifted, np.broadcast_to(trial, (NODES, *trial.shape)))
            basis, _ = np.linalg.qr(np.einsum("k,kij->ij", weight * turn, solved).real)
            values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
            trial = basis @ turned
            off = np.linalg.norm(matrix @ trial - trial * values, axis=0)
            inside = (values > low) & (values <= high) & (off < 1e-13 * scale * len(matrix))
            if inside.sum() == count:
                return values[inside], trial[:, inside]
        if size == len(matrix):  # values on the edge of the slice itself
            nearest = np.argsort(np.abs(values - (low + high) / 2))[:count]
            return values[nearest], trial[:, nearest]
        size = min(len(matrix), 2 * size)


def fit_whitening(vectors: DataFrame, most: int = 32) -> Whitening:
    """Up to ``most`` components of the column ``vector`` with the largest variances.

    ``vectors`` comes from ``complete_vectors``; its entries are doubles or
    whole numbers, whose sums are exact.  Directions without variance, as of
    constant dimensions or a single vector, aren't components.
    """
    sums = vectors.select(F.posexplode("vector").alias("i", "x")).groupBy("i").agg(
        F.sum("x").alias("x"), F.count("*").alias("n")).orderBy("i").toPandas()
    if not len(sums):
        return Whitening(vectors.count(), np.zeros(0), np.zeros(0), np.zeros((0, 0)), 0.0)
    n, sums = int(sums["n"][0]), sums["x"].to_numpy()
    matrix = covariance(vectors, n, sums)

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for low, high, count in part.itertuples(index=False):
                values, directions = eigenpairs(matrix, low, high, count)
                yield pd.DataFrame({"value": values, "direction": list(directions.T)})
    cut = slices(matrix, most)
    if not cut:
        return Whitening(n, sums, np.zeros(0), np.zeros((len(sums), 0)), float(np.trace(matrix)))
    tasks = vectors.sparkSession.createDataFrame(cut, "low double, high double, count int").repartition(len(cut))
    found = tasks.mapInPandas(run, "value double, direction array<double>").toPandas().sort_values("value", ascending=False)
    # Eigenvectors on both sides of a cut are orthogonal but for rounding, which this removes.
    directions, upper = np.linalg.qr(np.column_stack(list(found["direction"]))[:, :most])
    return Whitening(n, sums, found["value"].to_numpy()[:most], directions * np.sign(np.diag(upper)), float(np.trace(matrix)))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """A row for every vector and component: all columns but ``vector``, then ``component`` (from 1) and ``whitened``.

    Columns with these two names are replaced.
    """
    keep = [c for c in vectors.columns if c not in ("vector", "component", "whitened")]
    rows = vectors.select("vector", *[f"`{c}`" for c in keep])
    components = np.arange(1, len(model.values) + 1, dtype=np.int32)
    n, sums, projection = model.n, model.sums, model.projection

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if len(components) else ():
            for at, block in _blocks(batch.column(0)):
                places = pa.array(np.repeat(np.arange(at, at + len(block)), len(components)))
                moved = _centred(block, n, sums) @ projection
                yield pa.RecordBatch.from_arrays(
                    [*[c.take(places) for c in batch.columns[1:]], pa.array(np.tile(components, len(block))), pa.array(moved.ravel())],
                    names=[*keep, "component", "whitened"])
    schema = ", ".join([f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep] + ["component int", "whitened double"])
    return rows.mapInArrow(run, schema)
