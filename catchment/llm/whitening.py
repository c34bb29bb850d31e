"""Whitening of embeddings: a rotation and scaling after which their covariance is the identity.

Entries become integers, so that counts, sums and the scatter matrix are exact whatever the order in
which tasks add them up.  Equal vectors count once.  The scatter matrix is factored by a Cholesky
decomposition that takes the largest remaining variance first; one-sided Jacobi rotations then make the
columns of the triangular factor orthogonal.  Their squared norms are the variances along the
components, and the columns divided by their norms are the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from catchment.llm.frames import saved, without
from catchment.sql import q, run

SCALE = 256
LONGS = np.iinfo(np.int64)


@dataclass
class Whitening:
    """A fitted whitening; ``axes`` holds one unit component per column, by falling variance."""

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``n * x - sums`` without rounding: as 64-bit integers where they suffice, else Python's."""
        most = self.n * max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0)))) + max(map(abs, self.sums), default=0)
        kind = np.int64 if most < LONGS.max else object
        return x.astype(kind) * self.n - np.array(self.sums, kind)

    def project(self, centred: np.ndarray) -> np.ndarray:
        return (centred / self.n).astype(np.float64) @ self.axes / np.sqrt(self.variances)


def whole_entries(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and integer entries of the usable vectors, one matrix for each vector length."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = pc.fill_null(pc.list_flatten(column).cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths)
    flaws = np.append(0, np.cumsum(~np.isfinite(flat)))
    usable = (lengths > 0) & (flaws[ends] == flaws[ends - lengths])
    for length in np.unique(lengths[usable]).tolist():
        rows = np.flatnonzero(usable & (lengths == length))
        values = flat[(ends[rows] - length)[:, None] + np.arange(length)]
        # The largest double below 2^63 bounds what a 64-bit integer can take.
        with np.errstate(over="ignore"):
            yield rows, np.clip(np.floor(SCALE * values), -2.0**63, np.nextafter(2.0**63, 0)).astype(np.int64)


def packed(x: np.ndarray) -> list[bytes]:
    """Each row as bytes: 16-bit integers where all of its entries fit, else 64-bit ones."""
    small = (np.abs(x.astype(np.float64)) < 2**15).all(axis=1).tolist()
    narrow, wide = x.astype("<i2").tobytes(), x.astype("<i8").tobytes()
    step = x.shape[1]
    return [narrow[i * step * 2:(i + 1) * step * 2] if s else wide[i * step * 8:(i + 1) * step * 8]
            for i, s in enumerate(small)]


def unpacked(blobs: list[bytes], length: int) -> np.ndarray:
    small = np.array([len(b) == 2 * length for b in blobs], bool)
    out = np.empty((len(blobs), length), np.int64)
    out[small] = np.frombuffer(b"".join(b for b, s in zip(blobs, small) if s), "<i2").reshape(-1, length)
    out[~small] = np.frombuffer(b"".join(b for b, s in zip(blobs, small) if not s), "<i8").reshape(-1, length)
    return out


def distinct_vectors(df: DataFrame, vector: str) -> DataFrame:
    """``length`` and ``entries`` of each distinct usable vector."""
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, x in whole_entries(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(x), x.shape[1]), pa.int32()), pa.array(packed(x), pa.binary())],
                                                 names=["length", "entries"])

    return df.select(q(vector)).mapInArrow(make, "length int, entries binary").distinct()


def scatter(x: np.ndarray) -> np.ndarray:
    """Exact sums of products of all pairs of columns, as Python integers.

    Matrix products of doubles are exact while every sum stays below 2^53."""
    largest = max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0))), 1)
    rows = 2**53 // largest**2
    if not rows:
        x = x.astype(object)
        return x.T @ x
    total = np.zeros((x.shape[1],) * 2, object)
    for part in np.split(x.astype(np.float64), range(rows, len(x), rows)):
        total += (part.T @ part).astype(np.int64).astype(object)
    return total


def moments(vectors: DataFrame, length: int) -> tuple[int, list[int], np.ndarray]:
    """Number of vectors, sums per dimension and sums of products, added up on the executors."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((length + 1, length + 1), object)
        for batch in batches:
            x = unpacked(batch.column(0).to_pylist(), length)
            # A column of ones adds the count and the plain sums to the products.
            total += scatter(np.column_stack([np.ones(len(x), np.int64), x]))
        i, j = np.triu_indices(length + 1)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(map(str, total[i, j]), pa.string())],
                                         names=["i", "j", "total"])

    parts = vectors.select("entries").mapInArrow(add, "i int, j int, total string")
    rows = run("SELECT i, j, sum(CAST(total AS DECIMAL(38, 0))) AS total FROM {p} GROUP BY i, j", p=parts).collect()
    total = np.zeros((length + 1, length + 1), object)
    for r in rows:
        total[r.i, r.j] = total[r.j, r.i] = int(r.total)
    return total[0, 0], total[0, 1:].tolist(), total[1:, 1:]


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor F with F @ F.T equal to the matrix, its columns by falling remaining variance.

    Its rows keep the matrix's order; in the order of the pivots the factor is lower triangular.  Columns end
    where the rest of the matrix is rounding error."""
    left, factor = np.diag(matrix).copy(), []
    least = len(matrix) * np.finfo(np.float64).eps * left.max(initial=0)
    while len(factor) < len(matrix) and left.max() > least:
        pivot = int(np.argmax(left))
        column = matrix[:, pivot] - sum((f * f[pivot] for f in factor), np.zeros(len(matrix)))
        column[left == -np.inf] = 0  # rows of earlier pivots
        column /= np.sqrt(column[pivot])
        factor.append(column)
        left -= column**2
        left[pivot] = -np.inf
    return np.array(factor).reshape(len(factor), len(matrix)).T


def jacobi_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """The factor's columns, rotated in pairs until all are orthogonal.

    In each step of a sweep every column meets one other, so a step rotates all of them at once."""
    a = factor.copy()
    if a.shape[1] < 2:
        return a
    players = list(range(a.shape[1])) + [-1] * (a.shape[1] % 2)
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(len(players) - 1):
            pairs = [(x, y) for x, y in zip(players[:len(players) // 2], players[::-1]) if x >= 0 and y >= 0]
            left, right = map(list, zip(*pairs))
            u, v = a[:, left], a[:, right]
            uu, vv, uv = (u * u).sum(0), (v * v).sum(0), (u * v).sum(0)
            size = np.sqrt(uu * vv)
            worst = max(worst, float(np.max(np.abs(uv) / np.where(size > 0, size, 1))))
            turn = np.abs(uv) > 1e-16 * size
            slope = (vv - uu) / np.where(turn, 2 * uv, 1)
            tangent = np.where(turn, np.where(slope >= 0, 1, -1) / (np.abs(slope) + np.hypot(1, slope)), 0)
            cosine = 1 / np.hypot(1, tangent)
            a[:, left], a[:, right] = cosine * (u - tangent * v), cosine * (v + tangent * u)
            players = [players[0], players[-1], *players[1:-1]]
        if worst < 1e-15 * np.sqrt(len(a)):
            break
    return a


def fit_whitening(df: DataFrame, vector: str = "embedding", components: int = 4) -> Whitening | None:
    """Fit on each distinct vector once; None where the vectors do not vary or there are none.

    Usable vectors hold neither NULL nor non-finite entries.  Where lengths differ, the commonest length
    among distinct vectors counts (the longer of equally common ones)."""
    distinct = saved(distinct_vectors(df, vector), "distinct-vectors")
    common = run("SELECT length FROM {d} GROUP BY length ORDER BY count(1) DESC, length DESC LIMIT 1", d=distinct).collect()
    if not common:
        return None
    length = common[0].length
    vectors = run(f"SELECT entries FROM {{d}} WHERE length = {length}", d=distinct)
    n, sums, products = moments(vectors, length)
    s = np.array(sums, object)
    covariance = ((n * products - np.outer(s, s)) / (n * n)).astype(np.float64)
    rotated = jacobi_columns(pivoted_cholesky(covariance))
    variances = (rotated**2).sum(0)
    best = np.argsort(-variances, kind="stable")[:components]
    if not len(best):
        return None
    variances, axes = variances[best], rotated[:, best] / np.sqrt(variances[best])
    fitted = Whitening(n, sums, axes, variances, variances / np.trace(covariance))
    fitted.identity_error = measured_error(vectors, fitted)
    return fitted


def measured_error(vectors: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of the whitened fit list is from the identity, at its worst entry."""
    length, k = fitted.axes.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k + 1))
        for batch in batches:
            z = fitted.project(fitted.centred(unpacked(batch.column(0).to_pylist(), length)))
            z = np.column_stack([np.ones(len(z)), z])
            total += z.T @ z
        i, j = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total.ravel())], names=["i", "j", "total"])

    total = np.zeros((k + 1, k + 1))
    for r in run("SELECT i, j, sum(total) AS total FROM {p} GROUP BY i, j", p=vectors.mapInArrow(add, "i int, j int, total double")).collect():
        total[r.i, r.j] = r.total
    mean = total[0, 1:] / fitted.n
    return float(np.abs(total[1:, 1:] / fitted.n - np.outer(mean, mean) - np.eye(k)).max())


def whiten(df: DataFrame, vector: str = "embedding", components: int = 4) -> DataFrame:
    """One row per usable vector and component: ``df`` without its vector column, with ``component`` (from 1, by
    falling variance), ``n`` (vectors fitted on), ``deviation`` (squared distance from the mean, times n squared),
    ``whitened``, ``explained`` (the component's share of all variance) and ``identity_error``.

    Vectors that are NULL or empty or hold NULL or non-finite entries are left out, and so are those of another
    length than the fitted ones.  Repeated rows stay.  There are fewer components where the vectors vary in fewer
    directions, and no rows where they do not vary.  A deviation beyond 64 bits is NULL.  Input columns with the
    names above are replaced.
    """
    fitted = fit_whitening(df, vector, components)
    made = [T.StructField("component", T.IntegerType()), T.StructField("n", T.LongType()), T.StructField("deviation", T.LongType()),
            T.StructField("whitened", T.DoubleType()), T.StructField("explained", T.DoubleType()),
            T.StructField("identity_error", T.DoubleType())]
    rest = without(df, [f.name for f in made if f.name != vector.lower()])
    keep = [c for c in rest.columns if c.lower() != vector.lower()]
    schema = T.StructType([*[rest.schema[c] for c in keep], *made])
    if fitted is None:
        return df.sparkSession.createDataFrame([], schema)
    length, k = fitted.axes.shape

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in whole_entries(batch.column(batch.schema.get_field_index(vector))):
                if x.shape[1] != length:
                    continue
                centred = fitted.centred(x)
                exact = centred if float(np.abs(centred).max()) ** 2 * length < 2.0**62 else centred.astype(object)
                deviation = [d if d <= LONGS.max else None for d in (exact * exact).sum(axis=1).tolist()]
                z = fitted.project(centred)
                at = pa.array(np.repeat(rows, k))
                kept = [batch.column(batch.schema.get_field_index(c)).take(at) for c in keep]
                count = len(rows)
                yield pa.RecordBatch.from_arrays(
                    [*kept, pa.array(np.tile(np.arange(1, k + 1), count), pa.int32()), pa.array(np.full(count * k, fitted.n), pa.int64()),
                     pa.array(deviation, pa.int64()).take(pa.array(np.repeat(np.arange(count), k))), pa.array(z.ravel()),
                     pa.array(np.tile(fitted.explained, count)), pa.array(np.full(count * k, fitted.identity_error))], names=schema.names)

    return rest.mapInArrow(make, schema)
