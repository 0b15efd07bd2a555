"""Whitening of embeddings, with the components found by FEAST contour integration.

The vectors stay distributed: sums, covariance and projections are passes over them, and only a
matrix of the vectors' width reaches the driver. There, shifted solves along a contour around the
wanted eigenvalues filter a few random vectors down to the eigenvectors inside, and a Rayleigh-Ritz
step separates them. The inertia of the shifted matrix tells beforehand how many there must be.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimcraft.llm.tables import read_table

#: Entries are scaled and shifted to whole numbers, so that sums over any number of rows are exact.
SCALE, SHIFT = 1024, 100_000
MOST = 1 << 40


def named_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id`` and ``vector`` in double precision, without NULL vectors."""
    return vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector")).where("vector IS NOT NULL")


def whole_numbers(column: pa.Array, width: int) -> np.ndarray:
    """Vectors of ``width`` entries as whole numbers; entries beyond ``MOST`` count as that."""
    values = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)
    return np.clip(np.floor(SCALE * values), -MOST, MOST).astype(np.int64) + SHIFT


def total(vectors: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray], fan_in: int = 32) -> np.ndarray:
    """The sum of ``measure`` over all vectors, added up in rounds so that no task holds more than ``fan_in`` results."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sum(measure(whole_numbers(batch.column("vector"), width)) for batch in batches if batch.num_rows)
        if isinstance(found, np.ndarray):
            task = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_arrays([pa.array([task], pa.int32()), pa.array([found.dtype.str]), pa.array([found.tobytes()])], ["part", "kind", "data"])

    def add(group: pd.DataFrame) -> pd.DataFrame:
        found = sum(np.frombuffer(data, group["kind"].iloc[0]) for data in group["data"])
        return pd.DataFrame({"part": group["part"].iloc[:1], "kind": group["kind"].iloc[:1], "data": [found.tobytes()]})

    schema = "part int, kind string, data binary"
    parts = vectors.select("vector").mapInArrow(part, schema)
    left = vectors.rdd.getNumPartitions()
    while left > 1:
        parts = parts.withColumn("part", F.floor(F.col("part") / fan_in).cast("int")).groupBy("part").applyInPandas(add, schema)
        left = math.ceil(left / fan_in)
    row = parts.first()
    return np.frombuffer(row["data"], row["kind"])


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues, by Householder reflections."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += math.copysign(np.linalg.norm(v), v[0])
        size = v @ v
        if size:
            own = a[k + 1 :, k + 1 :]
            p = own @ v * (2 / size)
            p -= v * (p @ v / size)
            own -= np.outer(v, p) + np.outer(p, v)
            a[k + 1 :, k] -= v * (2 * (v @ a[k + 1 :, k]) / size)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of the shifted matrix."""
    least = np.finfo(float).tiny ** 0.5
    pivot, above = 1.0, 0
    for d, b in zip(diagonal.tolist(), [0.0, *(beside**2).tolist()]):
        pivot = d - shift - b / pivot
        pivot = pivot if abs(pivot) > least else -least
        above += pivot > 0
    return above


def eigenvalue(diagonal: np.ndarray, beside: np.ndarray, number: int, low: float, high: float) -> float:
    """The eigenvalue with ``number`` - 1 greater ones, by bisection of the inertia counts."""
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if count_above(diagonal, beside, middle) >= number else (low, middle)
    return high


def contour_filter(matrix: np.ndarray, vectors: np.ndarray, low: float, high: float, points: int = 8) -> np.ndarray:
    """``vectors`` projected onto the eigenvectors between ``low`` and ``high``: Gauss-Legendre quadrature on a half circle."""
    centre, radius = (low + high) / 2, (high - low) / 2
    out = np.zeros_like(vectors)
    for x, weight in zip(*np.polynomial.legendre.leggauss(points)):
        step = radius * np.exp(-0.5j * np.pi * (x - 1))
        out += weight / 2 * (step * np.linalg.solve((centre + step) * np.eye(len(matrix)) - matrix, vectors)).real
    return out


def top_components(matrix: np.ndarray, most: int, accuracy: float = 1e-13, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` greatest eigenvalues of a covariance matrix, falling, and their unit eigenvectors as columns.

    Eigenvalues that rounding can't tell from 0 are left out. Raises if the subspace holds fewer
    eigenvectors than the inertia counts say.
    """
    width, size = len(matrix), float(np.trace(matrix))
    if not size > 0:
        return np.zeros(0), np.zeros((width, 0))
    matrix = matrix / size
    t = tridiagonal(matrix)
    most = min(most, count_above(*t, width * 1e-15))
    first, last = (eigenvalue(*t, k, 0.0, 1.1) for k in (1, most))
    room = 0.05 * (first - last) + 1e-9
    low, high = max(last - room, last / 2), first + room
    inside = count_above(*t, low)
    basis = np.random.default_rng(1).standard_normal((width, min(width, max(inside + 8, 3 * inside // 2))))
    for _ in range(rounds):
        basis = np.linalg.qr(contour_filter(matrix, basis, low, high))[0]
        values, turn = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ turn
        own = values > low
        wrong = np.linalg.norm(matrix @ basis[:, own] - basis[:, own] * values[own], axis=0)
        if own.sum() == inside and wrong.max() <= accuracy * width**0.5:
            order = np.argsort(-values)[:most]
            return values[order] * size, basis[:, order]
    raise ArithmeticError(f"{own.sum()} of {inside} components found, residual {wrong.max(initial=0)}")


def exact_deviation(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """For each row the sum of ``(n * x - sums) ** 2`` in whole numbers; None where it exceeds 64 bits."""
    about = ((x * float(n) - sums.astype(float)) ** 2).sum(axis=1)
    if n * float(np.abs(x).max(initial=0)) < 2.0**62 and about.max(initial=0) < 2.0**62:
        return ((n * x - sums) ** 2).sum(axis=1).tolist()
    out: list[int | None] = [None] * len(x)
    for k in np.flatnonzero(about < 2.0**64).tolist():
        exact = sum((n * a - s) ** 2 for a, s in zip(x[k].tolist(), sums.tolist()))
        out[k] = exact if exact < 1 << 63 else None
    return out


def whiten(vectors: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row for each usable vector and component: its coordinate ``whitened`` on the component, scaled to variance one.

    Components are numbered from 1 by falling variance, of which ``explained`` is the share.
    ``deviation`` is the squared distance from the mean, times the squared number ``n`` of vectors, or NULL
    if that exceeds 64 bits. ``identity_error`` is how far the covariance of the coordinates is from
    the identity at most.

    Vectors that are NULL or empty, or hold a NULL or non-finite entry, are left out, and so are
    vectors whose length is not the most frequent one (of equally frequent ones the greatest). Repeated
    rows and ids count again; NULL ids stay. There are fewer components where the vectors have fewer
    dimensions or no variance in them, and no rows if there is none at all.
    """
    v = F.col("vector")
    rows = named_vectors(vectors, id_col, vector_col).where(F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    widths = rows.groupBy(F.size(v).alias("width")).agg(F.count("*").alias("n")).where("width > 0")
    most = widths.orderBy(F.desc("n"), F.desc("width")).first()
    schema = f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if most is None:
        return vectors.sparkSession.createDataFrame([], schema)
    width, n = most
    rows = rows.where(F.size(v) == width)
    sums = total(rows, width, lambda x: x.sum(axis=0))
    mean = sums / n

    def spread(x: np.ndarray) -> np.ndarray:
        x = x - mean
        return x.T @ x

    covariance = total(rows, width, spread).reshape(width, width) / n
    values, directions = top_components(covariance, components)
    turn = directions / np.sqrt(values)

    def squares(x: np.ndarray) -> np.ndarray:
        w = np.column_stack([np.ones(len(x)), (x - mean) @ turn])
        return w.T @ w

    k = len(values)
    if not k:
        return vectors.sparkSession.createDataFrame([], schema)
    moments = total(rows, width, squares).reshape(k + 1, k + 1) / n
    error = float(np.abs(moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) - np.eye(k)).max())
    explained = values / np.trace(covariance)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = whole_numbers(batch.column("vector"), width)
            each = np.repeat(np.arange(len(x)), k)
            deviation = pa.array(exact_deviation(x, n, sums), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(each), n)), deviation.take(pa.array(each)), pa.array(((x - mean) @ turn).ravel()),
                    pa.array(np.tile(explained, len(x))), pa.array(np.full(len(each), error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding on the first eight whitened components."""
    return whiten(read_table(spark, source_dir, "embeddings"))
