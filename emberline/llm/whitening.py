"""Whitening of embeddings: uncorrelated directions of equal variance, strongest first.

Vectors are whole numbers, so the corpus-wide sums are exact and every rerun
fits the same model. The scatter around the mean is summed on the executors; only
its matrix, as large as the square of the dimensions, reaches the driver. There a pivoted
Cholesky factor is rotated until its columns are orthogonal (one-sided Jacobi):
their norms give the variances, their directions the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import materialise

COMPONENTS = 8
_EPS = np.finfo(float).eps


def fixed_point(vectors: DataFrame, column: str, scale: int) -> DataFrame:
    """Turn the entries of ``column`` into whole numbers, floor(scale * entry).

    Rows whose vector is null or holds a null, NaN or infinite entry are left out.
    """
    def finite(entry: Column) -> Column:
        return entry.isNotNull() & ~F.isnan(entry) & (F.abs(entry) != float("inf"))

    usable = F.coalesce(F.forall(column, finite), F.lit(False))
    return vectors.where(usable).withColumn(column, F.transform(column, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """Factor L with L L' = matrix, largest remaining variance first; one column per rank.

    Row i of L belongs to dimension i; in the order of the pivots L is triangular.
    """
    size = len(matrix)
    factor, rest = np.zeros((size, size)), np.diag(matrix).astype(float)
    least, open_rows = size * _EPS * rest.max(initial=0.0), np.ones(size, bool)
    for k in range(size):
        pivot = int(np.argmax(np.where(open_rows, rest, -1.0)))
        if rest[pivot] <= least:
            return factor[:, :k]
        column = (matrix[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(rest[pivot])
        factor[:, k] = np.where(open_rows, column, 0.0)
        rest -= factor[:, k] ** 2
        open_rows[pivot] = False
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal; L L' stays the same."""
    columns = factor.copy()
    count = columns.shape[1]
    order = np.arange(count + count % 2)  # an odd count gets one idle place
    rotated = count > 1
    while rotated:
        rotated = False
        # Each round pairs every column with another; after all rounds every pair has met.
        for _ in range(len(order) - 1):
            a, b = order[:len(order) // 2], order[len(order) // 2:][::-1]
            real = (a < count) & (b < count)
            x, y = columns[:, a[real]], columns[:, b[real]]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            turn = np.abs(xy) > len(columns) * _EPS * np.sqrt(xx * yy)
            if turn.any():
                rotated = True
                slope = (yy - xx)[turn] / (2 * xy[turn])
                tangent = np.where(slope < 0, -1.0, 1.0) / (np.abs(slope) + np.sqrt(1 + slope ** 2))
                cosine = 1 / np.sqrt(1 + tangent ** 2)
                sine = cosine * tangent
                x, y = x[:, turn], y[:, turn]
                columns[:, a[real][turn]], columns[:, b[real][turn]] = cosine * x - sine * y, sine * x + cosine * y
            order = np.concatenate([order[:1], np.roll(order[1:], 1)])
    return columns


@dataclass
class Whitening:
    """A fitted transform of vectors with ``len(centre)`` entries.

    ``centre`` is the mean rounded to whole numbers and ``rest`` the sums of what
    the ``count`` fitted vectors differ from it, so the exact mean is centre + rest / count.
    Components are columns, in falling order of variance.
    """

    count: int
    centre: np.ndarray
    rest: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def transform(self, vectors: DataFrame, column: str) -> DataFrame:
        """Add ``whitened``, one entry per component, and ``deviation`` to every vector that fits.

        The deviation is the squared distance from the mean, times the square of
        the count: an exact whole number. Vectors that are null or of another
        length than the fitted ones are left out.
        """
        count, centre, rest = self.count, self.centre, self.rest
        directions = self.components / np.sqrt(self.variances)
        offset = sum(int(r) ** 2 for r in rest)

        @F.arrow_udf("struct<whitened: array<double>, deviation: decimal(38,0)>")
        def whiten(batch: pa.Array) -> pa.Array:
            off = _matrix(batch, len(centre)) - centre
            projected = (off - rest / max(count, 1)) @ directions
            squares, crossed = (off * off).sum(axis=1), off @ rest
            deviations = [Decimal(count * (count * a - 2 * b) + offset) for a, b in zip(squares.tolist(), crossed.tolist())]
            ends = np.arange(len(off) + 1, dtype=np.int32) * directions.shape[1]
            return pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(ends, projected.ravel()), pa.array(deviations, pa.decimal128(38, 0))],
                ["whitened", "deviation"])

        rows = vectors.where(F.size(column) == len(centre)).select(F.struct("*").alias("row"), whiten(F.col(column)).alias("new"))
        return rows.select(*[F.col("row")[c].alias(c) for c in vectors.columns if c not in ("whitened", "deviation")],
                           "new.whitened", "new.deviation")


def fit_whitening(vectors: DataFrame, column: str, components: int = COMPONENTS) -> Whitening:
    """Fit on all vectors of whole numbers that have the most frequent length.

    There are fewer components than asked for where the vectors vary in fewer
    directions; an empty table or equal vectors have none.
    """
    entries = vectors.select(F.size(column).alias("dimensions"), F.posexplode(column).alias("position", "entry"))
    sums = materialise(entries.groupBy("dimensions", "position").agg(F.sum("entry").alias("total"), F.count("*").alias("count")))
    top = sums.where("position = 0").orderBy(F.desc("count"), "dimensions").first()
    if top is None:
        return Whitening(0, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    totals = [r.total for r in sums.where(F.col("dimensions") == top.dimensions).orderBy("position").collect()]
    dimensions, count = top.dimensions, top["count"]
    centre = np.array([(2 * t + count) // (2 * count) for t in totals], np.int64)
    rest = np.array([t - count * int(c) for t, c in zip(totals, centre)], np.int64)

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions, dimensions))
        for batch in batches:
            off = (_matrix(batch.column(0), dimensions) - centre).astype(float)
            total += off.T @ off
        i, j = np.triu_indices(dimensions)
        yield pa.record_batch([i, j, total[i, j]], ["i", "j", "part"])

    parts = vectors.where(F.size(column) == dimensions).select(column).mapInArrow(scatter, "i long, j long, part double")
    around_centre = np.zeros((dimensions, dimensions))
    for r in parts.groupBy("i", "j").agg(F.sum("part").alias("part")).collect():
        around_centre[r.i, r.j] = around_centre[r.j, r.i] = r.part
    # The centre lies within half a unit of the mean, so this correction is small.
    around_mean = around_centre - np.outer(rest, rest / count)
    columns = orthogonal_columns(pivoted_cholesky(around_mean))
    norms = np.sqrt((columns ** 2).sum(axis=0))
    strongest = np.argsort(-norms, kind="stable")[:components]
    return Whitening(count, centre, rest, columns[:, strongest] / norms[strongest], norms[strongest] ** 2 / count,
                     float(np.trace(around_mean)) / count)


def identity_error(whitened: DataFrame, column: str, components: int) -> float | None:
    """Largest difference between the covariance of whitened vectors and the identity."""
    entry = [F.get(column, F.lit(i)) for i in range(components)]
    pairs = [F.abs(F.covar_pop(entry[i], entry[j]) - float(i == j)) for i in range(components) for j in range(i + 1)]
    return whitened.agg(F.array_max(F.array(*pairs))).first()[0] if pairs else None
