"""Whiten embeddings: turn them onto the leading axes of their covariance and scale each axis to variance 1.

The covariance matrix is never formed. A Jacobi-Davidson iteration asks for its products with blocks of vectors,
each one pass of Spark over the stored table: corrections to all unfinished axes are solved by inner MINRES steps
that share their passes, and axes are locked, largest first, when their residuals reach double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.components import stored

AXES = 32
# Entries are counted in 64ths, from a million upwards.
SCALE, SHIFT = 64, 1_000_000
# Passes that correct the axes before the search space is extended; most of the gain comes from the first.
INNER_STEPS = 5
# A residual this small beside the largest variance is what rounding leaves.
PRECISION = 5e-14
_MOST_ROUNDS = 200


@dataclass(frozen=True)
class Centred:
    """A stored table ``(id, x)`` of integer vectors with its number of rows and exact sums per dimension."""

    table: DataFrame
    n: int
    sums: np.ndarray

    def product(self, block: np.ndarray) -> np.ndarray:
        """The covariance matrix times the columns of ``block``, in one pass."""
        n, sums = self.n, self.sums

        def part(rows: np.ndarray) -> np.ndarray:
            centred = _centred(rows, n, sums)
            return centred.T @ (centred @ block)

        return self.summed(part, block.shape) / n

    def summed(self, part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
        """The sum of ``part(rows)`` over blocks of rows; tasks add up theirs first, Spark adds those of the tasks."""
        def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape)
            for batch in batches:
                if batch.num_rows:
                    total += part(_matrix(batch["x"]))
            yield pa.RecordBatch.from_pydict({"at": np.arange(total.size), "value": total.ravel()})

        cells = self.table.select("x").mapInArrow(of, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
        found = cells.toPandas().sort_values("at")["value"].to_numpy()
        return found.reshape(shape) if len(found) else np.zeros(shape)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _centred(rows: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Rows less their mean; whole numbers are subtracted, so nothing is lost before the division."""
    return (rows * n - sums) / n


def centred(vectors: DataFrame, folder: str, id_column: str, vector_column: str) -> Centred:
    """Store the usable vectors as integers and add them up.

    Vectors that are null or hold null or non-finite entries are left out, and so are those of another length than
    most have (of equally frequent lengths the longer stays).
    """
    entry = F.col(vector_column).cast("array<double>")
    usable = F.forall(entry, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    x = F.transform(entry, lambda c: F.floor(c * SCALE).cast("long") + SHIFT)
    table = stored(vectors.where(usable & (F.size(entry) > 0)).select(F.col(id_column).alias("id"), x.alias("x")), f"{folder}/vectors")
    lengths = table.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if not lengths:
        return Centred(table, 0, np.zeros(0, np.int64))
    table = table.where(F.size("x") == lengths["size"])
    sums = table.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("sum")).toPandas().sort_values("pos")
    return Centred(table, lengths["count"], sums["sum"].to_numpy(np.int64))


def _orthonormal(block: np.ndarray, against: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``block`` has outside ``against``; twice, as once is not exact."""
    for _ in range(2):
        block = block - against @ (against.T @ block)
        lengths = np.linalg.norm(block, axis=0)
        block = block[:, lengths > 0] / lengths[lengths > 0]
        left, strength, _ = np.linalg.svd(block, full_matrices=False)
        block = left[:, strength > 1e-10]
    return block


def minres(product: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of ``A x = b`` for a symmetric operator and each column ``b``, all in the same passes."""
    x, v_before, w_before, w = (np.zeros_like(right) for _ in range(4))
    beta = np.linalg.norm(right, axis=0)
    v, rest = right / np.where(beta > 0, beta, 1), beta.copy()
    cosine, sine, cosine_before, sine_before = (np.full_like(beta, value) for value in (1, 0, 1, 0))
    beta = np.zeros_like(beta)
    for _ in range(steps):
        image = product(v)
        alpha = (v * image).sum(axis=0)
        image -= alpha * v + beta * v_before
        beta_next = np.linalg.norm(image, axis=0)
        # Rotations turn the tridiagonal matrix of the recurrence into a triangular one.
        far, near = sine_before * beta, cosine * cosine_before * beta + sine * alpha
        corner = cosine * alpha - sine * cosine_before * beta
        diagonal = np.hypot(corner, beta_next)
        safe = np.where(diagonal > 0, diagonal, 1)
        cosine_before, sine_before, cosine, sine = cosine, sine, np.where(diagonal > 0, corner / safe, 1), beta_next / safe
        w_before, w = w, (v - near * w - far * w_before) / safe * (diagonal > 0)
        x += cosine * rest * w
        rest = -sine * rest
        v_before, v, beta = v, image / np.where(beta_next > 0, beta_next, 1), beta_next
    return x


def leading_axes(product: Callable[[np.ndarray], np.ndarray], size: int, wanted: int, seed: int = 7,
                 precision: float = PRECISION, most: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric positive operator, falling, and their unit eigenvectors as columns.

    ``product`` multiplies a block of columns. The search space holds ``most`` columns at most, three times
    ``wanted`` by default, and is then reduced to its best ones.
    """
    wanted = min(wanted, size)
    most = min(size, most or 3 * wanted + 8)
    locked, values = np.zeros((size, 0)), []
    space = _orthonormal(np.random.default_rng(seed).standard_normal((size, min(size, wanted + 8))), locked)
    image = product(space)
    for _ in range(_MOST_ROUNDS):
        # The best approximations that the space holds.
        theta, turn = np.linalg.eigh(space.T @ image)
        theta, turn = theta[::-1], turn[:, ::-1]
        space, image = space @ turn, image @ turn
        largest = max(values[0] if values else theta[0], 0)
        open_axes = min(wanted - len(values), space.shape[1])
        residual = image[:, :open_axes] - space[:, :open_axes] * theta[:open_axes]
        residual -= locked @ (locked.T @ residual)
        done = np.linalg.norm(residual, axis=0) <= precision * largest
        complete = space.shape[1] + len(values) >= size
        first = open_axes if complete or done.all() else int(np.argmin(done))
        locked = np.hstack([locked, space[:, :first]])
        values += theta[:first].tolist()
        if len(values) == wanted:
            return np.array(values), locked
        space, image, theta, residual = space[:, first:], image[:, first:], theta[first:], residual[:, first:]
        axes = space[:, :residual.shape[1]]
        known = np.hstack([locked, axes])

        def projected(block: np.ndarray) -> np.ndarray:
            """The shifted operator outside all axes found so far."""
            block = block - known @ (known.T @ block)
            out = product(block) - block * theta[:block.shape[1]]
            return out - known @ (known.T @ out)

        correction = minres(projected, -residual, INNER_STEPS)
        if space.shape[1] + correction.shape[1] > most:
            keep = max(most - correction.shape[1], residual.shape[1])
            space, image = space[:, :keep], image[:, :keep]
        more = _orthonormal(correction, np.hstack([locked, space]))
        if not more.shape[1]:
            more = _orthonormal(np.random.default_rng(len(values)).standard_normal((size, 1)), np.hstack([locked, space]))
        space, image = np.hstack([space, more]), np.hstack([image, product(more)])
    raise ArithmeticError(f"{wanted - len(values)} axes did not reach double precision")


WHITENED = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(vectors: DataFrame, folder: str, id_column: str = "vec_id", vector_column: str = "embedding", axes: int = AXES) -> DataFrame:
    """One row per usable vector and leading axis: the vector's whitened coordinate there.

    Beside it stand the number of vectors, the axis' share of all variance (``explained``), the vector's exact
    squared distance from the mean times n squared (``deviation``, null beyond a long), and how far the covariance of
    the result is from the identity. Axes without variance have no rows, so equal vectors give an empty result.
    See :func:`centred` for vectors that are left out. Null and repeated IDs are rows of their own.
    """
    kind = vectors.schema[id_column].dataType
    schema = f"{id_column} {kind.simpleString()}, {WHITENED}"
    data = centred(vectors, folder, id_column, vector_column)
    n, sums = data.n, data.sums
    if not n:
        return vectors.sparkSession.createDataFrame([], schema)
    total = float(data.summed(lambda rows: np.square(_centred(rows, n, sums)).sum(axis=0, keepdims=True), (1, len(sums))).sum() / n)
    values, found = leading_axes(data.product, len(sums), axes)
    real = values > max(total, 0) * 1e-12
    values, found = values[real], found[:, real]
    if not len(values):
        return vectors.sparkSession.createDataFrame([], schema)
    turn = found / np.sqrt(values)

    def gram(rows: np.ndarray) -> np.ndarray:
        white = _centred(rows, n, sums) @ turn
        return white.T @ white

    error = float(np.abs(data.summed(gram, (len(values), len(values))) / n - np.eye(len(values))).max())

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                some = batch.slice(start, 4096)
                exact = _matrix(some["x"]) * n - sums
                rough = np.square(exact.astype(float)).sum(axis=1)
                deviation = pa.array(np.square(exact).sum(axis=1), mask=rough > 9.2e18)
                rows = len(exact)
                repeated = pa.array(np.repeat(np.arange(rows), k))
                yield pa.RecordBatch.from_arrays(
                    [some["id"].take(repeated), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)), pa.array(np.full(rows * k, n)),
                     deviation.take(repeated), pa.array((exact / n @ turn).ravel()), pa.array(np.tile(values / total, rows)),
                     pa.array(np.full(rows * k, error))],
                    [id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return data.table.mapInArrow(of, schema)
