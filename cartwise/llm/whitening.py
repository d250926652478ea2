"""Whitening of embeddings: projections with unit variance on the main directions.

Entries are rounded down to a grid, so that equal vectors are equal rows and
sums are exact.  The model is fitted to each distinct vector once, or copies
would pull the directions towards themselves.  Workers reduce their vectors to
a count, exact sums and a centred scatter matrix; only these meet.  The
covariance is factored by Cholesky with pivoting, and one-sided Jacobi
rotations make the columns of the triangular factor orthogonal: their squared
lengths are the eigenvalues, their directions the components.  No product of
the factor with itself is formed, so small eigenvalues keep their digits.
"""

from __future__ import annotations

import functools
import operator
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.joins import stored

GRID = 64
COMPONENTS = 16
LARGEST = float(1 << 50)
MERGED = 16
ROWS = 4096


@dataclass
class Moments:
    """Count, sums per dimension and scatter around the mean of some vectors."""

    n: int
    sums: np.ndarray
    scatter: np.ndarray

    @staticmethod
    def of(rows: np.ndarray) -> Moments:
        centred = rows - rows.mean(axis=0)
        return Moments(len(rows), rows.sum(axis=0), centred.T @ centred)

    def __radd__(self, nothing: None) -> Moments:
        return self

    def __add__(self, other: Moments) -> Moments:
        apart = self.sums / self.n - other.sums / other.n
        between = np.outer(apart, apart) * (self.n * other.n / (self.n + other.n))
        return Moments(self.n + other.n, self.sums + other.sums, self.scatter + other.scatter + between)


@dataclass(frozen=True)
class Whitening:
    """Fitted model: n vectors with ``sums``; unit ``components`` as columns with their ``eigenvalues``."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    total: float

    def deviations(self, grid: np.ndarray) -> np.ndarray:
        """n times the exact distance of each value from the mean."""
        return self.n * grid - self.sums

    def project(self, grid: np.ndarray) -> np.ndarray:
        return self.deviations(grid) / self.n @ (self.components / np.sqrt(self.eigenvalues))


def pivoted_cholesky(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factor and order so that factor @ factor.T is the matrix with rows and columns in that order.

    The largest remaining variance comes first; the factor has as many columns as the matrix has rank.
    """
    rest, order = matrix.astype(float).copy(), np.arange(len(matrix))
    factor = np.zeros_like(rest)
    least = len(matrix) * np.finfo(float).eps * np.diag(rest).max(initial=0.0)
    for k in range(len(matrix)):
        pivot = k + int(np.argmax(np.diag(rest)[k:]))
        if rest[pivot, pivot] <= least:
            return factor[:, :k], order
        swap = [pivot, k]
        rest[[k, pivot]], factor[[k, pivot]], order[[k, pivot]] = rest[swap], factor[swap], order[swap]
        rest[:, [k, pivot]] = rest[:, swap]
        factor[k, k] = np.sqrt(rest[k, k])
        factor[k + 1:, k] = rest[k + 1:, k] / factor[k, k]
        rest[k + 1:, k + 1:] -= np.outer(factor[k + 1:, k], factor[k + 1:, k])
    return factor, order


def orthogonal_columns(factor: np.ndarray, max_sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal to working precision.

    Pairs are taken as in a round-robin tournament, so each round rotates
    disjoint pairs at once.
    """
    columns = factor.copy()
    count = columns.shape[1]
    players = list(range(count)) + [-1] * (count % 2)
    for _ in range(max_sweeps):
        largest = 0.0
        for _ in range(len(players) - 1):
            half = len(players) // 2
            pairs = [(a, b) for a, b in zip(players[:half], players[::-1]) if a >= 0 and b >= 0]
            left, right = np.array(pairs).T
            a, b = columns[:, left], columns[:, right]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            largest = max(largest, float(np.max(np.abs(ab) / np.sqrt(aa * bb))))
            turned = ab != 0
            ratio = np.divide(bb - aa, 2 * ab, out=np.zeros_like(ab), where=turned)
            tangent = np.where(turned, np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio)), 0)
            cosine = 1 / np.hypot(1, tangent)
            columns[:, left] = cosine * (a - tangent * b)
            columns[:, right] = cosine * (tangent * a + b)
            players.insert(1, players.pop())
        if largest < 1e-15 * len(factor):
            break
    return columns


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit components as columns and their eigenvalues, largest first; directions without variance are left out."""
    factor, order = pivoted_cholesky(covariance)
    if factor.shape[1] > 1:
        factor = orthogonal_columns(factor)
    eigenvalues = (factor ** 2).sum(axis=0)
    falling = np.argsort(-eigenvalues, kind="stable")
    components = np.empty_like(factor)
    components[order] = factor / np.sqrt(eigenvalues)
    return components[:, falling], eigenvalues[falling]


def grid_rows(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and 64-bit grid values of vectors of one length whose entries are all finite."""
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        for start in range(0, len(rows), ROWS):
            part = rows[start:start + ROWS]
            values = vectors.take(pa.array(part)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
            values = values.reshape(-1, length)
            finite = np.isfinite(values).all(axis=1)
            grid = np.floor(GRID * values[finite]).clip(-LARGEST, LARGEST).astype(np.int64)
            yield part[finite], grid


def packed(grid: np.ndarray) -> list[bytes]:
    """Rows as bytes in the narrowest integer type that holds the row; the length tells the type."""
    narrow = (np.abs(grid) < 1 << 15).all(axis=1)
    return [b"s" + row.astype(np.int16).tobytes() if short else b"l" + row.tobytes() for row, short in zip(grid, narrow)]


def unpacked(rows: Iterable[bytes]) -> np.ndarray:
    return np.stack([np.frombuffer(row, np.int16 if row[:1] == b"s" else np.int64, offset=1) for row in rows]).astype(np.int64)


def distinct_vectors(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Columns length and grid (bytes): each distinct usable vector once."""

    def round_down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, grid in grid_rows(batch.column(0)):
                rows = list(dict.fromkeys(packed(grid)))
                length = pa.array(np.full(len(rows), grid.shape[1]), pa.int32())
                yield pa.RecordBatch.from_arrays([length, pa.array(rows, pa.binary())], names=["length", "grid"])

    return vectors.select(vector_col).mapInArrow(round_down, "length int, grid binary").distinct()


def moments(fitted: DataFrame, values: Callable[[np.ndarray], np.ndarray]) -> Moments | None:
    """Moments of ``values`` over all grid vectors, summed in a tree with ``MERGED`` branches."""

    def combined(parts: Iterable[Moments]) -> Moments | None:
        return functools.reduce(operator.add, parts, None)

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = combined(
            Moments.of(values(unpacked(batch.column(1).slice(start, ROWS).to_pylist())))
            for batch in batches for start in range(0, batch.num_rows, ROWS)
        )
        if found:
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(found)])], names=["moments"])

    def merge(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        found = combined(map(pickle.loads, frame.sort_values("task")["moments"]))
        return pd.DataFrame({"task": [key[0]], "moments": [pickle.dumps(found)]})

    parts = fitted.mapInArrow(of_task, "moments binary").withColumn("task", F.spark_partition_id().cast("long"))
    tasks = fitted.rdd.getNumPartitions()
    while tasks > MERGED:
        parts = parts.groupBy(F.floor(F.col("task") / MERGED)).applyInPandas(merge, "task long, moments binary")
        tasks = -(-tasks // MERGED)
    return combined(pickle.loads(row.moments) for row in parts.orderBy("task").collect())


def fit(fitted: DataFrame) -> Whitening | None:
    """Model of all vectors of a ``distinct_vectors`` table of one length; None without any."""
    found = moments(fitted, np.asarray)
    if not found:
        return None
    components, eigenvalues = principal_components(found.scatter / found.n)
    return Whitening(found.n, found.sums, components, eigenvalues, float(np.trace(found.scatter) / found.n))


def whiten(
    vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS,
) -> DataFrame:
    """One row per usable vector and component: id, component, n, deviation, whitened, explained, identity_error.

    ``n`` is the number of distinct vectors fitted, ``deviation`` the exact
    sum of (n * value - sum)^2 over the dimensions (null where it exceeds 64
    bits), ``explained`` the component's share of the variance, and
    ``identity_error`` the largest entry in which the covariance of the
    whitened fit differs from the identity.  Vectors that are null, empty or
    hold null or non-finite entries are left out, as are those whose length is
    not the commonest among distinct vectors (the longer of equally common
    ones).  Repeated rows are all returned.  There are fewer components if
    fewer directions vary; without usable vectors, or if all are equal, the
    result is empty.
    """
    schema = (
        f"_id {vectors.schema[id_col].dataType.simpleString()}, component int, n long, deviation long, "
        "whitened double, explained double, identity_error double"
    )
    session = vectors.sparkSession
    distinct = stored(distinct_vectors(vectors, vector_col))
    length = distinct.groupBy("length").count().orderBy(F.desc("count"), F.desc("length")).first()
    model = fit(distinct.where(F.col("length") == length["length"])) if length else None
    if not model or not len(model.eigenvalues):
        return session.createDataFrame([], schema).withColumnRenamed("_id", id_col)
    model = Whitening(
        model.n, model.sums, model.components[:, :components], model.eigenvalues[:components], model.total
    )
    count = len(model.eigenvalues)
    checked = moments(distinct.where(F.col("length") == length["length"]), model.project)
    error = float(np.abs(checked.scatter / checked.n - np.eye(count)).max())
    shared = session.sparkContext.broadcast(model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for rows, grid in grid_rows(batch.column(1)):
                if grid.shape[1] != len(model.sums):
                    continue
                apart = model.deviations(grid)
                fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0 ** 63
                deviation = pa.array((apart ** 2).sum(axis=1), mask=~fits)
                each = np.repeat(np.arange(len(rows)), count)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(rows[each])),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))),
                    pa.array(np.full(len(each), model.n)), deviation.take(pa.array(each)),
                    pa.array(model.project(grid).ravel()),
                    pa.array(np.tile(model.eigenvalues / model.total, len(rows))), pa.array(np.full(len(each), error)),
                ], names=["_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.select(F.col(id_col).alias("_id"), vector_col).mapInArrow(
        project, schema
    ).withColumnRenamed("_id", id_col)
