"""Whitening of vectors from the singular values of their centred rows.

The covariance matrix is never formed, so small variances keep their digits.  Each
partition reduces its centred rows block by block to a triangular factor with the
same singular values, and these factors are reduced again until one is left, whose
size depends on the number of dimensions alone.  That one is made bidiagonal by
reflections; quotient-difference steps with shifts give its singular values to high
relative accuracy, and twisted factorisations the directions that belong to them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.shared import stored

ROWS = 4096
#: Triangular factors that are left after the partitions' own have been reduced in groups.
FACTORS = 16
EPS = np.finfo(float).eps
WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right-hand rotation of an upper bidiagonal matrix with the singular values of ``r``."""
    a, n = np.array(r, float), r.shape[1]
    right = np.eye(n)

    def reflect(x: np.ndarray) -> np.ndarray:
        """The unit vector whose reflection leaves only the first entry of ``x``."""
        v = x.copy()
        v[0] += math.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(v)
        return v / size if size else v

    for k in range(n):
        v = reflect(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < n - 2:
            v = reflect(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _safe_shift(q: list[float], e: list[float]) -> float:
    """A bound below the smallest eigenvalue, by Laguerre's step from zero; close to it once it stands apart."""
    n, one, two, row, square = len(q), 0.0, 0.0, 0.0, 0.0
    for k in range(n - 1, -1, -1):  # row k of the inverse: its diagonal entry, and the squares from there on
        ratio = e[k] / q[k] if k < n - 1 else 0.0
        row = 1 / q[k] + ratio * row
        square = row * row + ratio * square
        one, two = one + row, two + 2 * square - row * row
    return n / (one + math.sqrt(max(0.0, (n - 1) * (n * two - one * one))))


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of an upper bidiagonal matrix, falling, by differential quotient-difference steps."""
    scale = max(np.abs(diagonal).max(initial=0), np.abs(above).max(initial=0)) or 1.0
    q = np.maximum((diagonal / scale) ** 2, EPS ** 4).tolist()
    e = ((above / scale) ** 2).tolist()
    out, moved = [], 0.0
    while q:
        n = len(q)
        if n == 1 or e[-1] <= EPS ** 2 * (moved + q[-1]):
            out.append(moved + q.pop())
            e = e[:-1]
            continue
        shift = _safe_shift(q, e) * (1 - 8 * n * EPS)
        while True:
            new_q, new_e, d = [], [], q[0] - shift
            for k in range(n - 1):
                total = d + e[k]
                if d < 0 or total <= 0:
                    break
                ratio = q[k + 1] / total
                new_q.append(total)
                new_e.append(e[k] * ratio)
                d = d * ratio - shift
            if len(new_q) == n - 1 and d >= 0:
                break
            shift = shift / 2 if shift > EPS ** 2 * q[-1] else 0.0  # rounding took the shift past the smallest value
        q, e, moved = [*new_q, max(d, EPS ** 4)], new_e, moved + shift
    return np.sort(out)[::-1] * scale ** 2


def twisted_vector(diagonal: np.ndarray, above: np.ndarray, value: float, others: list[np.ndarray]) -> np.ndarray:
    """Unit right-hand singular vector of an upper bidiagonal matrix for the squared singular value ``value``.

    The shifted matrix is factorised from both ends; the two meet where the
    remainder is smallest.  ``others`` are vectors of almost the same value, to
    which the result is made orthogonal.
    """
    n, tiny = len(diagonal), EPS ** 3 * max(value, 1e-280)
    d, low = diagonal ** 2, above / diagonal[:-1]
    guard = lambda x: x if abs(x) > tiny else math.copysign(tiny, x)
    down, up, s, p = np.zeros(n - 1), np.zeros(n - 1), np.full(n, -value), np.full(n, d[-1] - value)
    for k in range(n - 1):
        down[k] = d[k] * low[k] / guard(s[k] + d[k])
        s[k + 1] = down[k] * low[k] * s[k] - value
    for k in range(n - 2, -1, -1):
        ratio = d[k] / guard(d[k] * low[k] ** 2 + p[k + 1])
        up[k] = low[k] * ratio
        p[k] = p[k + 1] * ratio - value
    for twist in np.argsort(np.abs(s + p + value), kind="stable"):
        z = np.zeros(n)
        z[twist] = 1
        for k in range(twist - 1, -1, -1):
            z[k] = -down[k] * z[k + 1]
        for k in range(twist, n - 1):
            z[k + 1] = -up[k] * z[k]
        z /= np.linalg.norm(z)
        rest = z
        for _ in range(2):
            for other in others:
                rest = rest - (other @ rest) * other
        if np.linalg.norm(rest) > 0.1:
            return rest / np.linalg.norm(rest)
    raise ArithmeticError("no direction is left for a repeated singular value")


def principal_directions(r: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values of ``r``, falling, and their right-hand singular vectors as columns."""
    diagonal, above, right = bidiagonal(np.concatenate([r, np.zeros((max(0, r.shape[1] - len(r)), r.shape[1]))]))
    n, least = len(diagonal), EPS ** 2 * max(np.abs(diagonal).max(), np.abs(above).max(initial=0), 1e-140)
    diagonal = np.where(np.abs(diagonal) < least, least, diagonal)  # no division by zero below
    size = np.abs(diagonal) + np.append(np.abs(above), 0)
    cuts = [0, *(k + 1 for k in range(n - 1) if abs(above[k]) <= EPS * min(size[k], size[k + 1])), n]
    values, vectors = [], []
    for a, b in zip(cuts, cuts[1:]):  # parts without a link have vectors of their own
        part, found = (diagonal[a:b], above[a:b - 1]), []
        for value in squared_singular_values(*part):
            close = [v for x, v in found if abs(x - value) <= 1e-6 * x]
            vector = twisted_vector(*part, value, close) if b - a > 1 else np.ones(1)
            found.append((value, vector))
            values.append(value)
            vectors.append(right[:, a:b] @ vector)
    order = np.argsort(-np.array(values), kind="stable")
    return np.array(values)[order], np.array(vectors)[order].T


def _entries(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    column = batch.column("x")
    return (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).flatten().to_numpy().reshape(batch.num_rows, -1)


def _summed(parts: DataFrame, column: str) -> list:
    """Entry by entry sum of arrays of one length, one array per partition."""
    table = parts.select(F.posexplode(column).alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value"))
    return [r["value"] for r in table.orderBy("at").collect()]


def _factor(blocks: Iterator[np.ndarray], dims: int) -> np.ndarray:
    r = np.zeros((0, dims))
    for block in blocks:
        for at in range(0, len(block), ROWS):
            r = np.linalg.qr(np.concatenate([r, block[at:at + ROWS]]), mode="r")
    return r


def whiten(vectors: DataFrame, components: int = 32, steps: float = 64.0) -> DataFrame:
    """Coordinates of every vector along the directions of largest variance, each scaled to variance 1.

    Vectors (``embedding``) are first put on a grid of ``steps`` per unit, as whole
    numbers.  For each of them and each of the first ``components`` directions:
    ``vec_id``, ``component`` (from 1), ``n`` (vectors used), ``deviation`` (squared
    distance from the mean times n squared, exact; null beyond 64 bits),
    ``whitened``, ``explained`` (share of all variance) and ``identity_error``
    (how far the covariance of ``whitened``, measured over all rows, is from the
    identity).

    Left out are null or empty vectors, vectors with null or non-finite entries,
    vectors not of the commonest length (of several, the longest), and directions
    without variance.  Repeated rows count as often as they occur.
    """
    entry = F.col("embedding").cast("array<double>")
    finite = F.forall(entry, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    grid = F.transform(entry, lambda c: F.floor(c * steps).cast("long") + 1_000_000)
    rows = vectors.where(F.col("embedding").isNotNull() & finite & (F.size("embedding") > 0)).select(F.col("vec_id").cast("long"), grid.alias("x"))
    empty = rows.sparkSession.createDataFrame([], WHITENED)
    sizes = rows.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if sizes is None:
        return empty
    dims, n = sizes["dims"], sizes["count"]
    rows = stored(rows.where(F.size("x") == dims), "grid-vectors")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(dims, np.int64)
        for batch in batches:
            total += _entries(batch).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.int64()))], ["sums"])

    sums = np.array(_summed(rows.select("x").mapInArrow(add, "sums array<long>"), "sums"), np.int64)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = _factor(((n * _entries(b) - sums) / n for b in batches), dims)
        yield pa.RecordBatch.from_arrays([pa.array([r.ravel()], pa.list_(pa.float64()))], ["r"])

    def merge(table: pa.Table) -> pa.Table:
        r = _factor((np.array(x.values).reshape(-1, dims) for x in table.column("r")), dims)
        return pa.table({"r": pa.array([r.ravel()], pa.list_(pa.float64()))})

    factors = rows.select("x").mapInArrow(reduce, "r array<double>").withColumn("group", F.spark_partition_id() % FACTORS)
    last = factors.groupBy("group").applyInArrow(merge, "r array<double>").collect()  # at most FACTORS of them
    values, directions = principal_directions(_factor((np.array(x["r"]).reshape(-1, dims) for x in last), dims))
    kept = [k for k in range(min(components, dims)) if values[k] > (EPS * dims) ** 2 * values[0] and values[k] > 0]
    if not kept:
        return empty
    explained, directions = values[kept] / values.sum(), directions[:, kept] / np.sqrt(values[kept] / n)
    width = len(kept)

    def project(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        off = n * _entries(batch) - sums
        return off, (off / n) @ directions

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width))
        for batch in batches:
            white = project(batch)[1]
            total += np.concatenate([white.T @ white, white.sum(0)[None]])
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["sums"])

    moments = np.array(_summed(rows.select("x").mapInArrow(spread, "sums array<double>"), "sums")).reshape(width + 1, width) / n
    error = float(np.abs(moments[:-1] - np.outer(moments[-1], moments[-1]) - np.eye(width)).max())

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            off, white = project(batch)
            far = (off.astype(float) ** 2).sum(1) >= 2.0 ** 63
            row = np.repeat(np.arange(len(white)), width)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(row)), pa.array(np.tile(np.array(kept, np.int32) + 1, len(white))), pa.array(np.full(white.size, n, np.int64)),
                 pa.array((off * off).sum(1)[row], mask=far[row]), pa.array(white.ravel()), pa.array(np.tile(explained, len(white))), pa.array(np.full(white.size, error))],
                [c.split()[0] for c in WHITENED.split(", ")])

    return rows.mapInArrow(emit, WHITENED)
