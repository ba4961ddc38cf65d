"""Whitens embeddings: turns and scales them so that their dimensions vary alike and alone.

The vectors are put on a grid of whole numbers, so that sums are exact and equal vectors can be
counted once. Each task reduces its centred rows to a triangle R with QR steps, block by block,
and triangles are merged the same way: R'R is the rows' scatter, but never squared, so small
variances keep their digits. What is left is a single small matrix, whatever the table's size.
Householder reflections make it bidiagonal, differential quotient-difference steps with shifts
(dqds) give its singular values to full relative accuracy, and twisted factorisations of the
same matrix give their directions.

Rows whose vector is null or holds null or non-finite entries are left out, as are entries
beyond 2^30 in size, whose sums no 64-bit integer holds, and empty vectors. If vectors differ in length, the
most frequent length counts (of equally frequent ones the longest) and others are left out.
Repeated rows stay but are fitted once. Directions in which nothing varies have no component; a
table with a single distinct vector has none at all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.tables import read_columns, saved

COMPONENTS = 16
SCALE, OFFSET = 64, 1_000_000
EPS = float(np.finfo(float).eps)


class Whitening(NamedTuple):
    """What a fit found: the number of distinct vectors, their sums, the directions (one column
    each, scaled so that projections have variance 1), and each one's share of all variance."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray


def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Householder reflections from both sides: the diagonal and upper diagonal of B, and the
    orthogonal P with r = Q B P'."""
    a, d = r.astype(float), len(r)
    p = np.eye(d)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(v)
        return v / size if size else v

    for k in range(d):
        v = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < d - 2:
            v = reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            p[:, k + 1 :] -= 2 * np.outer(p[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), p


def qd_step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray] | None:
    """One dqds transform of the squared entries; None if the shift was beyond the least value."""
    new_q, new_e, d = np.empty_like(q), np.empty_like(e), q[0] - shift
    for i in range(len(e)):
        if d < 0:
            return None
        new_q[i] = d + e[i]
        if new_q[i] == 0:  # the matrix falls apart here
            new_e[i], d = 0.0, q[i + 1] - shift
            continue
        ratio = q[i + 1] / new_q[i]
        new_e[i] = e[i] * ratio
        d = d * ratio - shift
    new_q[-1] = d
    return None if d < 0 else (new_q, new_e)


def squared_singular_values(q: np.ndarray, e: np.ndarray) -> np.ndarray:
    """The eigenvalues of B'B from the squares of B's positive diagonal and upper diagonal,
    largest first."""
    q, e, found, moved = q.copy(), e.copy(), [], 0.0
    while len(q):
        if len(q) == 1 or e[-1] <= EPS**2 * (moved + q[-1]):
            found.append(moved + q[-1])
            q, e = q[:-1], e[:-1]
            continue
        if 1.5 * q[0] < q[-1]:  # small values belong to the end, where they split off
            q, e = q[::-1].copy(), e[::-1].copy()
        # The lesser eigenvalue of the last two rows bounds the least one from above.
        trace, product = q[-2] + e[-1] + q[-1], q[-2] * q[-1]
        shift = 2 * product / (trace + np.sqrt(max(trace * trace - 4 * product, 0.0)))
        shift *= 1 - np.sqrt(e[-1] / (e[-1] + q[-1])) if e[-1] else 1.0
        while (step := qd_step(q, e, shift)) is None:
            shift = shift / 4 if shift > EPS * q.min() else 0.0
        (q, e), moved = step, moved + shift
    return np.sort(found)[::-1]


def twisted_vector(q: np.ndarray, b: np.ndarray, value: float) -> np.ndarray:
    """The eigenvector of B'B for one eigenvalue: B'B - value is factored from the top and from
    the bottom, and the two are joined where they fit best."""
    d, tiny = len(q), EPS**2 * q.max()

    def safe(x: float) -> float:
        return x if abs(x) > tiny else tiny

    ratio = b / np.sqrt(q[:-1])
    down, up, s, p = np.empty(d - 1), np.empty(d - 1), np.empty(d), np.empty(d)
    s[0], p[-1] = -value, q[-1] - value
    for i in range(d - 1):
        down[i] = q[i] * ratio[i] / safe(s[i] + q[i])
        s[i + 1] = down[i] * ratio[i] * s[i] - value
    for i in range(d - 2, -1, -1):
        part = q[i] / safe(q[i] * ratio[i] ** 2 + p[i + 1])
        up[i] = ratio[i] * part
        p[i] = p[i + 1] * part - value
    k = int(np.argmin(np.abs(s + p + value)))
    z = np.zeros(d)
    z[k] = 1.0
    for i in range(k - 1, -1, -1):
        z[i] = -down[i] * z[i + 1]
    for i in range(k, d - 1):
        z[i + 1] = -up[i] * z[i]
    return z / np.linalg.norm(z)


def principal_directions(r: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eigenvalues of r'r, largest first, and its unit eigenvectors as columns."""
    size = np.linalg.norm(r)
    if size == 0:
        return np.zeros(len(r)), np.eye(len(r))
    diagonal, upper, p = bidiagonalise(r / size)
    # A direction without variance leaves a zero; rounding size keeps the divisions finite.
    diagonal = np.where(np.abs(diagonal) < EPS**2, EPS**2, diagonal)
    cuts = np.flatnonzero(np.abs(upper) <= EPS * (np.abs(diagonal[:-1]) + np.abs(diagonal[1:]))) + 1
    values, vectors = [], []
    for lo, hi in zip([0, *cuts], [*cuts, len(r)], strict=True):
        q, b = diagonal[lo:hi] ** 2, upper[lo : hi - 1] * np.sign(diagonal[lo : hi - 1])
        near: list[np.ndarray] = []
        last = np.inf
        for value in squared_singular_values(q, b**2):
            z = np.zeros(len(r))
            z[lo:hi] = twisted_vector(q, b, value)
            near = near if last - value < 1e-3 * last else []
            for other in near * 2:  # vectors of nearly equal values need care to stay orthogonal
                z -= (other @ z) * other
            z /= np.linalg.norm(z)
            near, last = [*near, z], value
            values.append(value)
            vectors.append(z)
    order = np.argsort(values)[::-1]
    return np.array(values)[order] * size**2, p @ np.array(vectors)[order].T


def _rows(batches: Iterable[pa.RecordBatch], column: str, dtype: type) -> Iterator[np.ndarray]:
    """A column of equally long lists as one matrix per batch."""
    for batch in batches:
        lists = batch.column(column)
        if len(lists):
            yield lists.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(len(lists), -1)


def _reduce(rows: DataFrame, first: Callable, merge: Callable, dtype: str = "double") -> np.ndarray | None:
    """Reduces every partition to one array with ``first(total, block)``, and those arrays with
    ``merge(total, array)``, in two rounds, so that no task and not the driver gets them all."""

    def task(column: str, add: Callable, kind: type) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for block in _rows(batches, column, kind):
                for part in [block] if column == "x" else block:
                    total = add(total, part)
            if total is not None:
                yield pa.RecordBatch.from_pydict({"part": [total.ravel()]})

        return run

    schema, kind = f"part array<{dtype}>", np.int64 if dtype == "long" else np.float64
    parts = rows.select("x").mapInArrow(task("x", first, np.int64), schema)
    for tasks in (32, 1):
        parts = parts.repartition(tasks).mapInArrow(task("part", merge, kind), schema)
    row = parts.first()
    return None if row is None else np.array(row.part, kind)


def on_grid(vectors: DataFrame) -> DataFrame:
    """The usable vectors (vec_id, embedding) as whole numbers, column ``x``."""
    v = F.transform("embedding", lambda c: c.cast("double"))
    usable = (F.size("v") > 0) & F.forall("v", lambda c: F.coalesce(F.abs(c) < 2.0**30, F.lit(False)))
    x = F.transform("v", lambda c: F.floor(c * SCALE) + OFFSET)
    return vectors.select("vec_id", v.alias("v")).where(usable).select("vec_id", x.alias("x"))


def fit(distinct: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fits the whitening of distinct grid vectors (column x, equally long); None without any."""

    def add_sums(total: np.ndarray | None, block: np.ndarray) -> np.ndarray:
        new = np.concatenate(([len(block)], block.sum(axis=0)))
        return new if total is None else total + new

    counted = _reduce(distinct, add_sums, lambda total, part: part if total is None else total + part, "long")
    if counted is None:
        return None
    n, sums = int(counted[0]), counted[1:]
    d = len(sums)

    def add_rows(total: np.ndarray | None, block: np.ndarray) -> np.ndarray:
        centred = (n * block - sums) / n
        # Zero rows below: the triangle is square even if a block has few rows.
        return np.linalg.qr(np.vstack([np.zeros((d, d)) if total is None else total, centred]), mode="r")

    def join(total: np.ndarray | None, part: np.ndarray) -> np.ndarray:
        part = part.reshape(d, d)
        return part if total is None else np.linalg.qr(np.vstack([total, part]), mode="r")

    values, vectors = principal_directions(_reduce(distinct, add_rows, join).reshape(d, d))
    # Below this, a value is nothing but the rounding of the largest.
    kept = np.flatnonzero(values > (EPS * d) ** 2 * values[0])[:components]
    return Whitening(n, sums, vectors[:, kept] / np.sqrt(values[kept] / n), values[kept] / max(values.sum(), 1e-300))


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """How far the fitted vectors are from white: the largest entry by which the covariance of
    their projections differs from the identity."""
    k = model.directions.shape[1]

    def add(total: np.ndarray | None, block: np.ndarray) -> np.ndarray:
        w = (model.n * block - model.sums) / model.n @ model.directions
        return w.T @ w if total is None else total + w.T @ w

    products = _reduce(distinct, add, lambda total, part: part if total is None else total + part)
    return float(np.abs(products.reshape(k, k) / model.n - np.eye(k)).max(initial=0.0)) if k else 0.0


def apply(rows: DataFrame, model: Whitening) -> DataFrame:
    """Grid vectors (vec_id, x) with ``whitened``, their projections, and ``deviation``, the
    exact sum of (n x - sums)^2; null where a 64-bit integer can't hold that."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in _rows([batch], "x", np.int64):
                centred = model.n * x - model.sums
                whitened = centred / model.n @ model.directions
                ends = np.arange(len(x) + 1, dtype=np.int32) * whitened.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("vec_id"),
                        pa.array((centred * centred).sum(axis=1), mask=(centred.astype(float) ** 2).sum(axis=1) >= 2.0**63),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(whitened.ravel())),
                    ],
                    names=["vec_id", "deviation", "whitened"],
                )

    return rows.mapInArrow(run, "vec_id long, deviation long, whitened array<double>")


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitens vectors (vec_id, embedding): vec_id, deviation, whitened (one value for each
    component, the one with most variance first), n, explained (each component's share of the
    variance) and identity_error."""
    rows = on_grid(vectors)
    distinct = saved(rows.select("x").distinct(), "distinct-vectors")
    # One row per length that occurs.
    common = distinct.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    d = common.d if common else 0
    distinct = distinct.where(F.size("x") == d)
    model = fit(distinct, components) or Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0))
    error = identity_error(distinct, model) if model.n else 0.0
    return apply(rows.where(F.size("x") == d), model).withColumns(
        {
            "n": F.lit(model.n).cast("long"),
            "explained": F.lit([float(x) for x in model.explained]).cast("array<double>"),
            "identity_error": F.lit(error),
        }
    )


def whitened_components(spark: SparkSession, tables: str) -> DataFrame:
    """The first 16 whitened components of every usable row of ``embeddings``, one row each."""
    done = whiten(read_columns(spark, tables, "embeddings", vec_id="long", embedding="array<double>"))
    return done.select("*", F.posexplode("whitened").alias("i", "value")).select(
        "vec_id",
        (F.col("i") + 1).alias("component"),
        "n",
        "deviation",
        F.col("value").alias("whitened"),
        F.get("explained", "i").alias("explained"),
        "identity_error",
    )
