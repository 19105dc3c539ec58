"""Whitening of embeddings by spectral divide-and-conquer on their covariance.

The covariance is small (one row per dimension) whatever the number of vectors.
Its polar decomposition, after a shift, is a matrix sign whose two eigenspaces
lie above and below the shift; splitting them again and again ends in single
components. The polar factor comes from dynamically weighted Halley iterations
in their inverse-free form. Workers get the components by broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meshpulse.llm.frames import stored

#: Steps of the fixed-point numbers that vectors are rounded down to, per unit.
STEPS = 256
COMPONENTS = 4
#: Rows that reach the driver when sums of many tasks are added up, at most.
LAST_SUMS = 32


def matrix_sign(a: np.ndarray) -> np.ndarray:
    """The polar factor of a symmetric matrix: eigenvectors kept, eigenvalues replaced by their signs."""
    n, x, low = len(a), a / np.linalg.norm(a), np.finfo(float).eps
    for _ in range(12):
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        h = np.sqrt(1 + d)
        first = h + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * h)) / 2
        second = (first - 1) ** 2 / 4
        third = first + second - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(third) * x, np.eye(n)]))
        previous, x = x, second / third * x + (first - second / third) / np.sqrt(third) * q[:n] @ q[n:].T
        x = (x + x.T) / 2
        low = min(1.0, low * (first + second * square) / (1 + third * square))
        if low > 1 - 1e-15 and np.linalg.norm(x - previous) < 1e-13 * n:
            break
    return x


def _split(a: np.ndarray, tolerance: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the eigenspaces above and below a shift; None if all eigenvalues are equal."""
    n, mean = len(a), np.trace(a) / len(a)
    spread = np.linalg.norm(a - mean * np.eye(n)) / np.sqrt(n)
    if spread <= tolerance:
        return None
    for shift in (0.0, 0.1, -0.1, 0.03, -0.03, 0.3, -0.3):  # another one where an eigenvalue lies on the shift
        projector = (matrix_sign(a - (mean + shift * spread) * np.eye(n)) + np.eye(n)) / 2
        rank = round(np.trace(projector))
        if 0 < rank < n and np.linalg.norm(projector @ projector - projector) < 1e-10 * n:
            basis, _ = np.linalg.qr(projector @ np.random.default_rng(n).normal(size=(n, rank)))
            whole, _ = np.linalg.qr(projector @ basis, mode="complete")
            return whole[:, :rank], whole[:, rank:]
    return None


def principal_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues that are not zero, falling, and their unit eigenvectors as columns."""
    n = len(covariance)
    tolerance = 4 * n * np.finfo(float).eps * np.linalg.norm(covariance)
    waiting, found = [np.eye(n)] if n else [], []
    while waiting and len(found) < count:
        basis = waiting.pop()
        inner = basis.T @ covariance @ basis
        halves = _split((inner + inner.T) / 2, tolerance) if basis.shape[1] > 1 else None
        if halves is None:
            found += list(basis.T)
        else:
            waiting += [basis @ halves[1], basis @ halves[0]]
    vectors = np.array(found[:count]).reshape(len(found[:count]), n).T
    values = np.einsum("ij,ij->j", vectors, covariance @ vectors)
    order = [i for i in np.argsort(-values, kind="stable") if values[i] > tolerance]
    return values[order], vectors[:, order]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _total(vectors: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray | None:
    """The sum of ``measure(x)`` over batches ``x`` of the column ``x``; None for an empty table.

    Each task adds up its own rows, a few tasks add up those sums, and the driver the last ones.
    """
    schema = f"total array<{kind}>"

    def added(measured: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for value in measured:
            total = value if total is None else total + value
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.int64() if kind == "long" else pa.float64()))], names=["total"])

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return added(measure(_matrix(b.column(0), width)).ravel() for b in batches if b.num_rows)

    def several(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return added(row for b in batches if b.num_rows for row in _matrix(b.column(0), len(b.column(0)[0])))

    sums = vectors.select("x").mapInArrow(own, schema).repartition(LAST_SUMS).mapInArrow(several, schema).collect()
    return np.sum([row["total"] for row in sums], axis=0) if sums else None


def fixed_point(embedding: Column) -> Column:
    """``floor(256 * c)`` of each entry; NULL for a vector that is NULL or has a NULL or non-finite entry."""
    finite = F.forall(embedding, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(embedding, lambda c: F.floor(c.cast("double") * STEPS)))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The rows of ``vectors`` (``vec_id, embedding``) on the leading principal components, each of variance 1.

    Vectors are rounded down to steps of 1/256. Each distinct vector counts once
    in the mean and covariance. Returns one row per vector and component:
    ``vec_id, component`` (from 1, by falling variance), ``n`` distinct vectors,
    ``deviation`` (squared distance from the mean times ``n**2``, exact; NULL
    where a long cannot hold it), ``whitened``, ``explained`` (the component's
    share of all variance) and ``identity_error`` (how far the covariance of
    ``whitened`` is from the identity).

    Vectors that are NULL, empty or hold NULL or non-finite entries are left out,
    and so are those of another length than the most common one. Repeated rows
    and NULL ids are kept. Directions without variance are no components, so an
    empty table, or one with a single distinct vector, gives an empty result.
    Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), fixed_point(F.col("embedding")).alias("x")).where("size(x) > 0")
    distinct = stored(rows.select("x").distinct())
    lengths = distinct.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = lengths["width"] if lengths else 0
    fit = distinct.where(F.size("x") == width)
    sums = _total(fit, width, lambda x: np.concatenate([[len(x)], x.sum(axis=0)]), "long")
    n, total = (int(sums[0]), sums[1:]) if sums is not None else (1, np.zeros(0, np.int64))

    def outer(y: np.ndarray) -> np.ndarray:
        return y.T @ y

    spread = _total(fit, width, lambda x: outer((n * x - total) / n), "double")
    covariance = spread.reshape(width, width) / n if spread is not None else np.zeros((0, 0))
    variances, directions = principal_components(covariance, components)
    scaled, found = directions / np.sqrt(variances), len(variances)
    whole = np.trace(covariance)

    error = 0.0
    if found:
        middle = _total(fit, width, lambda x: ((n * x - total) / n @ scaled).sum(axis=0), "double") / n
        error = float(np.abs(_total(fit, width, lambda x: outer((n * x - total) / n @ scaled - middle), "double") / n - np.eye(found).ravel()).max())
    model = rows.sparkSession.sparkContext.broadcast((total, scaled))

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, scaled = model.value
        for batch in batches:
            apart = n * _matrix(batch.column(1), width) - total
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63
            each = lambda values: np.repeat(values, found)
            numbers = np.tile(np.arange(found), batch.num_rows)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(each(np.arange(batch.num_rows)))), pa.array(numbers + 1, pa.int32()), pa.array(np.full(len(numbers), n)),
                pa.array(each((apart**2).sum(axis=1)), mask=~each(fits)), pa.array((apart / n @ scaled).ravel()), pa.array((variances / whole)[numbers]),
                pa.array(np.full(len(numbers), error)),
            ], names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.where(F.size("x") == width if found else F.lit(False)).mapInArrow(
        projected, "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on their four leading components."""
    return whiten(spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet"))
