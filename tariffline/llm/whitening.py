"""Whitening of embeddings along their strongest principal components.

The components are found without forming the covariance matrix. Every product of it with a few vectors
is one Spark job over the centred rows, and the driver keeps only these vectors. A Jacobi-Davidson
iteration extends a subspace by the corrections that MINRES finds for the best approximations in it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffline.session import new_run_dir

BLOCK_BYTES = 1 << 20
_EPS = np.finfo(float).eps
_SPARE = 2        # approximations improved beside the wanted ones
_INNER_STEPS = 4  # MINRES steps for a correction
_BASIS = 12       # the subspace may hold so many times the vectors improved at once, then it shrinks to a third
_ROUNDS = 300

Product = Callable[[np.ndarray], np.ndarray]


@dataclass
class Components:
    """The fitted rows' number and sums, and per component its direction, variance and share of all variance."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of ``product(x) = right``, all columns in step, for a symmetric product."""
    def ratio(a, b):
        return np.divide(a, b, out=np.zeros_like(b), where=b != 0)

    beta = np.linalg.norm(right, axis=0)
    rest, v, v_old = beta.copy(), ratio(right, beta + 0 * right), 0 * right
    x, w, w_old = 0 * right, 0 * right, 0 * right
    c, c_old, s, s_old = np.ones_like(beta), np.ones_like(beta), 0 * beta, 0 * beta
    for _ in range(steps):
        p = product(v)
        alpha = (v * p).sum(axis=0)
        p -= alpha * v + beta * v_old
        after = np.linalg.norm(p, axis=0)
        delta = c * alpha - c_old * s * beta
        size = np.hypot(delta, after)
        w, w_old = ratio(v - s_old * beta * w_old - (s * alpha + c_old * c * beta) * w, size + 0 * v), w
        c, c_old, s, s_old = ratio(delta, size), c, ratio(after, size), s
        x += c * rest * w
        rest *= -s
        v, v_old, beta = ratio(p, after + 0 * p), v, after
    return x


def largest_eigenpairs(product: Product, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and unit eigenvectors of a symmetric positive matrix.

    Pairs whose residual is as small as double precision allows are locked: they leave the subspace and
    everything later stays orthogonal to them.
    """
    def new_directions(x: np.ndarray, *known: np.ndarray) -> np.ndarray:
        for _ in range(2):
            for q in known:
                x = x - q @ (q.T @ x)
            x = np.linalg.qr(x)[0]
        return x

    wanted = min(wanted, size)
    locked, values, scale = np.zeros((size, 0)), [], 0.0
    basis = new_directions(np.random.default_rng(1).normal(size=(size, min(size, wanted + _SPARE))))
    image = product(basis)
    for _ in range(_ROUNDS):
        ritz, turn = np.linalg.eigh((basis.T @ image + image.T @ basis) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        scale = max(scale, ritz[0])
        complete = len(values) + basis.shape[1] == size
        residuals = image - basis * ritz
        residuals -= locked @ (locked.T @ residuals)
        small = np.linalg.norm(residuals, axis=0) <= 64 * _EPS * scale
        settled = len(ritz) if complete else int(np.argmin(np.append(small, False)))
        settled = min(settled, wanted - len(values))
        locked = np.hstack([locked, basis[:, :settled]])
        values += ritz[:settled].tolist()
        if len(values) == wanted:
            return np.array(values), locked
        basis, image, ritz, residuals = basis[:, settled:], image[:, settled:], ritz[settled:], residuals[:, settled:]
        aims = min(wanted - len(values) + _SPARE, basis.shape[1])
        if basis.shape[1] > _BASIS * aims:
            basis, image = basis[:, :_BASIS * aims // 3], image[:, :_BASIS * aims // 3]
        near, guess = basis[:, :aims], ritz[:aims]

        def outside(x: np.ndarray) -> np.ndarray:
            x = x - locked @ (locked.T @ x)
            return x - near * (near * x).sum(axis=0)

        corrections = minres(lambda x: outside(product(x) - x * guess), -outside(residuals[:, :aims]), _INNER_STEPS)
        room = size - len(values) - basis.shape[1]
        fresh = new_directions(corrections, locked, basis)[:, :room]
        basis, image = np.hstack([basis, fresh]), np.hstack([image, product(fresh)])
    raise ArithmeticError("the principal components did not settle")


def padded(width: int) -> Column:
    """The column ``vector`` with zeros up to ``width`` entries."""
    return F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))).alias("vector")


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """The padded vectors as rows."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _sums(rows: DataFrame, task: Callable[[Iterator[np.ndarray]], np.ndarray], width: int, columns: int) -> np.ndarray:
    """The sum over all tasks of the (width, columns) matrix that ``task`` makes of its blocks."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = task(np.frombuffer(b.as_buffer(), np.float64).reshape(-1, width) for batch in batches for b in batch.column(0))
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), *(pa.array(c) for c in total.T)],
                                         names=["row", *names])

    names = [f"c{i}" for i in range(columns)]
    parts = rows.mapInArrow(run, ", ".join(["row int", *(f"{c} double" for c in names)]))
    out = np.zeros((width, columns))
    for row in parts.groupBy("row").agg(*(F.sum(c) for c in names)).collect():  # one row a dimension
        out[row[0]] = row[1:]
    return out


def fit(vectors: DataFrame, components: int) -> Components | None:
    """Fit on each distinct ``vector`` (whole numbers) once; None without a vector that has entries.

    Components without variance are left out. Shorter vectors go on with zeros.
    """
    width = vectors.agg(F.max(F.size("vector"))).first()[0]
    if not width or width < 0:
        return None
    spark, folder = vectors.sparkSession, new_run_dir(vectors.sparkSession, "whitening")

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), rows := max(1, BLOCK_BYTES // (8 * width))):
                values = matrix(batch.column(0).slice(at, rows), width).astype(np.float64)
                yield pa.RecordBatch.from_arrays([pa.array([values.tobytes()], pa.binary())], names=["block"])

    vectors.select(padded(width)).distinct().mapInArrow(blocks, "block binary").write.parquet(folder)
    rows = spark.read.parquet(folder).persist()
    try:
        first = _sums(rows, lambda parts: sum((np.column_stack([x.sum(axis=0), np.full(width, len(x))]) for x in parts),
                                              np.zeros((width, 2))), width, 2)
        n, sums = int(first[0, 1]), first[:, 0]
        mean = sums / n

        def product(x: np.ndarray) -> np.ndarray:
            def task(parts: Iterator[np.ndarray]) -> np.ndarray:
                total = np.zeros_like(x)
                for part in parts:
                    part = part - mean
                    total += part.T @ (part @ x)
                return total
            return _sums(rows, task, width, x.shape[1]) / n

        total = _sums(rows, lambda parts: sum((((x - mean) ** 2).sum(axis=0)[:, None] for x in parts), np.zeros((width, 1))),
                      width, 1).sum() / n
        values, directions = largest_eigenpairs(product, width, components)
        real = values > 1e-12 * total
        values, directions = values[real], directions[:, real]
        if not len(values):
            return Components(n, sums, directions, values, values, 0.0)
        covariance = directions.T @ product(directions) / np.sqrt(np.outer(values, values))
        return Components(n, sums, directions, values, values / total, float(np.abs(covariance - np.eye(len(values))).max()))
    finally:
        rows.unpersist()


def exact_deviations(vectors: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Per row, the sum of (n * entry - sum of that dimension) squared; None where it exceeds 64 bits."""
    sums = sums.astype(np.int64)
    largest = 2.0 * n * max(1.0, np.abs(vectors.astype(float)).max(), np.abs(sums / n).max())
    if len(sums) * largest ** 2 < 2 ** 62:
        return ((n * vectors - sums) ** 2).sum(axis=1).tolist()
    wide = [int(x) for x in ((n * vectors.astype(object) - sums.astype(object)) ** 2).sum(axis=1)]
    return [x if x < 2 ** 63 else None for x in wide]


def whiten(vectors: DataFrame, fitted: Components | None) -> DataFrame:
    """(id, component, deviation, whitened) for each of the (id, vector) rows and each fitted component.

    ``whitened`` is the centred vector along the component, in units of its standard deviation over the
    fitted rows; ``deviation`` is exact, see ``exact_deviations``. Rows with a null vector are left out,
    equal rows give equal results, and without components there are no rows. Other columns are dropped.
    """
    kind = vectors.schema["id"].dataType.simpleString()
    rows = vectors.where(F.col("vector").isNotNull())
    if fitted is None:
        return rows.limit(0).select("id", *(F.lit(None).cast(k).alias(c) for c, k in
                                            (("component", "int"), ("deviation", "long"), ("whitened", "double"))))
    width, count = fitted.directions.shape
    scaled = fitted.directions / np.sqrt(fitted.variances)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch) or not count:
                continue
            values = matrix(batch.column("vector"), width)
            deviations = pa.array(exact_deviations(values, fitted.n, fitted.sums), pa.int64())
            ids = np.repeat(np.arange(len(batch)), count)
            whitened = (values - fitted.sums / fitted.n) @ scaled
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(ids)), pa.array(np.tile(np.arange(1, count + 1), len(batch)), pa.int32()),
                 deviations.take(pa.array(ids)), pa.array(whitened.ravel())], names=["id", "component", "deviation", "whitened"])

    return rows.select("id", padded(width)).mapInArrow(project, f"id {kind}, component int, deviation long, whitened double")
