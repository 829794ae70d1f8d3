"""Whitening of embeddings, with principal components found by Jacobi-Davidson.

Vectors are put on a grid of whole numbers, so that sums over them are exact, and each
distinct one counts once. Their covariance matrix is never formed: Spark multiplies it
by a few columns at a time, centring every vector first, and adds up the tasks' shares.
On the driver, which holds only such columns, a search space grows by solutions of the
projected correction equations of all open components at once. Inner MINRES steps solve
them, one distributed product per step for all components together. Rayleigh-Ritz in the
search space gives the next approximations, and a component is locked once its residual
has reached double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from borelog.llm.tables import stored

#: Grid points per unit, the number that stands for 0, and the farthest from it.
SCALE, ORIGIN, FAR = 64, 1_000_000, 1 << 40
INNER_STEPS = 12
EPS = np.finfo(float).eps
#: Vectors that a task multiplies at a time.
BLOCK = 4096

Product = Callable[[np.ndarray], np.ndarray]


def _grid(size: int):
    """Vectors of ``size`` finite entries as bytes of 64-bit whole numbers less ``ORIGIN``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["embedding"].flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            fine = np.isfinite(x).all(axis=1)
            points = np.clip(np.floor(SCALE * x[fine]), -FAR, FAR).astype(np.int64)
            yield pa.record_batch([batch["vec_id"].filter(pa.array(fine)), pa.array([p.tobytes() for p in points], pa.binary())], ["vec_id", "x"])

    return run


def _points(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            yield part, np.frombuffer(b"".join(part["x"].to_pylist()), np.int64).reshape(-1, size)


def summed(points: DataFrame, size: int, width: int, share: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over blocks of ``points`` of ``share(block)``, ``width`` columns of doubles.
    Tasks add up their blocks, Spark the tasks; the driver gets one row per matrix row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for _, x in _points(batches, size):
            total = total + share(x)
        if np.ndim(total):
            yield pa.record_batch([pa.array(np.arange(len(total))), *map(pa.array, np.ascontiguousarray(total.T))], ["i", *columns])

    columns = [f"c{k}" for k in range(width)]
    rows = points.mapInArrow(run, "i long, " + ", ".join(f"{c} double" for c in columns)).groupBy("i").agg(*[F.sum(c) for c in columns])
    return np.array(sorted(map(tuple, rows.collect())))[:, 1:]


def exact_sums(points: DataFrame, size: int) -> tuple[int, list[int]]:
    """The number of ``points`` and their sum in each dimension, as whole numbers of any size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, x in _points(batches, size):
            yield pa.record_batch([pa.array(np.arange(size + 1)), pa.array(np.append(x.sum(axis=0), len(x)))], ["i", "total"])

    rows = points.mapInArrow(run, "i long, total long").groupBy("i").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect()
    totals = [int(total) for _, total in sorted(map(tuple, rows))]
    return (totals[-1], totals[:-1]) if totals else (0, [0] * size)


def minres(product: Product, b: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of a symmetric, possibly indefinite system for every column of
    ``b`` at once, each the best in a Krylov space of ``steps`` dimensions."""
    norm = lambda v: np.linalg.norm(v, axis=0)
    over = lambda v, d: np.divide(v, d, out=np.zeros_like(v), where=d > 0)
    beta = norm(b)
    v_old, v = np.zeros_like(b), over(b, beta)
    w_old, w, x = np.zeros_like(b), np.zeros_like(b), np.zeros_like(b)
    floor, left, beta = EPS * beta, beta, np.zeros_like(beta)
    c_old, c, s_old, s = np.ones_like(beta), np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    for _ in range(steps):
        p = product(v) - beta * v_old
        alpha = (v * p).sum(axis=0)
        p -= alpha * v
        beta_new = norm(p)
        # two earlier rotations applied to the new column of the tridiagonal matrix, then one more
        third, rest = s_old * beta, c_old * beta
        second, first = c * rest + s * alpha, c * alpha - s * rest
        size = np.hypot(first, beta_new)
        w_new = over(v - third * w_old - second * w, size)
        c_old, s_old = c, s
        c, s = over(first, size), over(beta_new, size)
        x = x + c * left * w_new
        left = -s * left
        v_old, v, w_old, w, beta = v, over(p, beta_new), w, w_new, beta_new
        if (np.abs(left) <= floor).all():
            break
    return x


def _extended(basis: np.ndarray, more: np.ndarray) -> np.ndarray:
    """Orthonormal columns that ``more`` adds to ``basis``; what it holds already is left out."""
    out = np.zeros((len(more), 0))
    for column in more.T:
        size = np.linalg.norm(column)
        for _ in range(3):
            column = column - basis @ (basis.T @ column) - out @ (out.T @ column)
            rest = np.linalg.norm(column)
            if rest <= 1e-10 * size:
                break
            column = column / rest
            size = 1.0
        else:
            out = np.column_stack([out, column])
    return out


def leading_components(product: Product, size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and unit eigenvectors (columns) of the
    symmetric positive matrix of ``size`` rows that ``product`` multiplies by."""
    count = min(count, size)
    space = _extended(np.zeros((size, 0)), np.random.default_rng(0).normal(size=(size, min(size, 2 * count))))
    image = product(space)
    locked, values = np.zeros((size, 0)), []
    while len(values) < count:
        held = space.T @ image
        theta, turn = np.linalg.eigh((held + held.T) / 2)
        theta, turn = theta[::-1], turn[:, ::-1]
        if space.shape[1] + locked.shape[1] < size and space.shape[1] + count > max(6 * count, 64):  # restart with the best directions
            space, image = space @ turn[:, :3 * count], image @ turn[:, :3 * count]
            theta, turn = theta[:3 * count], np.eye(3 * count)
        n = count - len(values)
        ritz, moved = space @ turn[:, :n], image @ turn[:, :n]
        residual = moved - theta[:n] * ritz
        residual -= locked @ (locked.T @ residual)
        scale = max([*values, theta[0]])
        whole = space.shape[1] + locked.shape[1] >= size  # nothing lies outside the search space
        done = whole | (np.linalg.norm(residual, axis=0) <= 8 * np.sqrt(size) * EPS * scale)
        first = n if done.all() else int(np.argmin(done))
        open_ = np.flatnonzero(~done)
        if first:
            locked = np.column_stack([locked, ritz[:, :first]])
            values += theta[:first].tolist()
            space, image = space @ turn[:, first:], image @ turn[:, first:]
        if not len(open_):
            continue
        fixed = np.column_stack([locked, ritz[:, first:]])
        away = lambda v: v - fixed @ (fixed.T @ v)
        shift = theta[open_]
        correction = minres(lambda v: away(product(v := away(v)) - shift * v), -away(residual[:, open_]), INNER_STEPS)
        new = _extended(np.column_stack([locked, space]), correction)
        if not new.shape[1]:  # the corrections hold rounding errors alone
            new = _extended(np.column_stack([locked, space]), np.random.default_rng(len(values)).normal(size=(size, 1)))
        space, image = np.column_stack([space, new]), np.column_stack([image, product(new)])
    order = np.argsort(values)[::-1]
    return np.array(values)[order], locked[:, order]


def whiten_vectors(vectors: DataFrame, components: int = 16) -> DataFrame:
    """One row for each usable row of ``vectors`` and principal component: ``vec_id, component,
    n, deviation, whitened, explained, identity_error``.

    Entries are placed on the grid ``floor(SCALE * entry) + ORIGIN`` (at most ``FAR`` from it).
    The components are those of the ``n`` distinct grid vectors, numbered from 1 by falling
    variance; ``whitened`` is the centred vector along one, in units of its standard deviation,
    ``explained`` its share of the total variance. ``deviation`` is the squared distance from the
    mean times ``n`` squared, exact, or NULL if it exceeds a long. ``identity_error`` says how far the covariance of
    ``whitened`` is from the identity matrix.

    Rows whose vector is NULL, empty, of another length than most, or holds a NULL or
    non-finite entry are left out, and so are components without variance (all of them if
    there is one distinct vector). Repeated rows and ids stay, a NULL id as NULL. Other
    columns are not used."""
    spark = vectors.sparkSession
    given = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    usable = given.where(F.size("embedding") > 0).where(~F.exists("embedding", lambda v: v.isNull()))
    common = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if common is None:
        return spark.createDataFrame([], schema)
    size = common["n"]
    grid = stored(usable.where(F.size("embedding") == size).mapInArrow(_grid(size), "vec_id long, x binary"), "grid")
    fit = stored(grid.select("x").distinct(), "distinct-vectors")
    n, sums = exact_sums(fit, size)
    # whole and fractional part of the mean, so that centring loses no digits
    whole = np.array([s // max(n, 1) for s in sums], np.int64)
    rest = np.array([s % max(n, 1) for s in sums], np.int64)
    centred = lambda x: (x - whole) - rest / n

    def product(columns: np.ndarray) -> np.ndarray:
        def share(x: np.ndarray) -> np.ndarray:
            y = centred(x)
            return y.T @ (y @ columns)

        return summed(fit, size, columns.shape[1], share) / n

    total = summed(fit, size, 1, lambda x: (centred(x) ** 2).sum(axis=0)[:, None]).sum() / n if n else 0.0
    if not total > 0:
        return spark.createDataFrame([], schema)
    variance, axes = leading_components(product, size, components)
    seen = variance > size * EPS * variance[0]
    variance, axes = variance[seen], axes[:, seen]
    whitened = lambda x: centred(x) @ axes / np.sqrt(variance)
    k = len(variance)

    def moments(x: np.ndarray) -> np.ndarray:
        w = whitened(x)
        return np.vstack([w.sum(axis=0), w.T @ w])

    mean, *second = summed(fit, size, k, moments) / n
    error = float(np.abs(np.array(second) - np.outer(mean, mean) - np.eye(k)).max())
    explained = variance / total

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _points(batches, size):
            rows, far = len(x), (centred(x) ** 2).sum(axis=1) * float(n) ** 2 >= 2.0**62
            off = n * (x - whole) - rest
            yield pa.record_batch([
                part["vec_id"].take(pa.array(np.repeat(np.arange(rows), k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)), pa.array(np.full(rows * k, n)),
                pa.array(np.repeat((off * off).sum(axis=1), k), mask=np.repeat(far, k)), pa.array(whitened(x).ravel()),
                pa.array(np.tile(explained, rows)), pa.array(np.full(rows * k, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return grid.mapInArrow(run, schema)
