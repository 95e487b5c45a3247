"""Embedding whitening: components without correlation and of variance 1.

The covariance is summed up by Spark in whole numbers, so it is exact and independent of
partitioning.  Its eigenvectors are found in single precision first and then corrected by
Ogita and Aishima's iteration, matrix products in extended precision that double the
number of right digits each time.  Eigenvectors whose eigenvalues lie too close together
for that are told apart by solving the small problem in the space they span."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.llm.expressions import require
from tillage.llm.storage import stored
from tillage.llm.vectors import finite, lists, matrix, summed
from tillage.sources.tables import read_table

#: Components become floor(SCALE * component) + SHIFT.
SCALE, SHIFT = 64, 1_000_000
#: Whole numbers up to this are multiplied exactly in double precision.
EXACT = 1 << 53
STEPS = 30
#: Eigenvalues this close (of a matrix with entries up to 1) are told apart by a problem of their own.
CLOSE = 1e-4
#: Precision of the rough solutions in between.
ROUGH = 1e-14


def _extended(numerators: np.ndarray, divisor: int) -> np.ndarray:
    """Quotients of large whole numbers, to extended precision."""
    out = np.empty(numerators.shape, np.longdouble)
    for place, value in np.ndenumerate(numerators):
        exact = Fraction(int(value), divisor)
        out[place] = np.longdouble(float(exact)) + np.longdouble(float(exact - Fraction(float(exact))))
    return out


def _close(values: np.ndarray) -> Iterator[np.ndarray]:
    """Numbers of falling eigenvalues that lie within CLOSE of their neighbours."""
    for part in np.split(np.arange(len(values)), np.flatnonzero(values[:-1] - values[1:] > CLOSE) + 1):
        if len(part) > 1:
            yield part


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix in extended precision."""
    size = float(np.abs(a).max(initial=0)) or 1.0
    a = a / np.longdouble(size)
    x = np.linalg.eigh(a.astype(np.float32))[1][:, ::-1].astype(np.longdouble)
    one, small = np.eye(len(a), dtype=np.longdouble), 16 * len(a) * np.finfo(np.longdouble).eps

    def within(part: np.ndarray) -> np.ndarray:
        """The matrix on the space of some eigenvectors, less its mean eigenvalue."""
        inner = x[:, part].T @ a @ x[:, part]
        return (inner + inner.T) / 2 - np.trace(inner) / len(part) * one[:len(part), :len(part)]

    for _ in range(STEPS):
        r = one - x.T @ x
        s = x.T @ a @ x
        values = np.diag(s) / (1 - np.diag(r))
        unclear = 2 * (np.sqrt(((s - np.diag(values)) ** 2).sum()) + np.sqrt((r ** 2).sum()))
        between = values[None, :] - values[:, None]
        near = np.abs(between) <= max(CLOSE, unclear)
        change = np.where(near, r / 2, (s + values * r) / np.where(near, 1, between))
        x = x + x @ change
        if np.abs(change).max(initial=0) <= small:
            break
        order = np.argsort(-values, kind="stable")
        x, values = x[:, order], values[order]
        for part in _close(values):  # roughly, so that the spaces settle as fast as single vectors
            inner = within(part)
            if np.abs(inner - np.diag(np.diag(inner))).max() > ROUGH:
                x[:, part] = x[:, part] @ np.linalg.eigh(inner.astype(float))[1][:, ::-1]
    for part in _close(values):  # a small problem of its own, where these eigenvalues are far apart
        inner = within(part)
        if np.abs(inner).max() > small:
            x[:, part] = x[:, part] @ eigenvectors(inner)[1]
    values = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-values, kind="stable")
    x = x[:, order]
    x = x * np.where(x[np.abs(x).argmax(0), np.arange(len(a))] < 0, -1, 1) if len(a) else x
    return values[order] * np.longdouble(size), x


def covariance(rows: DataFrame, size: int) -> tuple[int, np.ndarray, np.ndarray]:
    """(n, S, V): number, exact sums and covariance (divisor n) of arrays of whole numbers (``x``)."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1, size + 1), np.int64)
        for b in batches:
            total[0, :size] += matrix(b.column("x"))[0].sum(0)
            total[0, size] += len(b)
        yield pa.RecordBatch.from_arrays([pa.array([0]), lists(total)], ["row", "values"])

    total = np.zeros(size + 1, object)
    for _, place, value in summed(rows.mapInArrow(sums, "row long, values array<long>"), "row", "values"):
        total[place] = value
    n, s = int(total[size]), total[:size]
    if not n:
        return 0, s, np.zeros((size, size), np.longdouble)
    centre = np.array([v // n for v in s], np.int64)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size), np.int64)
        for b in batches:
            x = (matrix(b.column("x"))[0] - centre).astype(float)
            largest = max(1, int(np.abs(x).max(initial=0)))
            if largest ** 2 > EXACT:
                raise ValueError("vectors are too large for an exact covariance")
            step = EXACT // largest ** 2  # rows whose products add up without rounding
            for first in range(0, len(x), step):
                part = x[first:first + step]
                total += (part.T @ part).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int64()), lists(total)], ["row", "values"])

    q = np.zeros((size, size), object)
    for row, place, value in summed(rows.mapInArrow(products, "row long, values array<long>"), "row", "values"):
        q[row, place] = value
    rest = np.array([v - n * int(c) for v, c in zip(s, centre)], object)
    return n, s, _extended(n * q - np.outer(rest, rest), n * n)


def whitened(vectors: DataFrame, components: int, size: int | None = None, id: str = "vec_id",
             vector: str = "embedding") -> DataFrame:
    """Per vector: its id, ``n``, ``deviation``, ``whitened`` and ``explained`` (arrays with an
    entry per component, by falling variance) and ``identity_error``.

    Vectors count as whole numbers x = floor(64 * component) + 1,000,000.  The covariance is
    that of the ``n`` distinct x, each once.  ``whitened`` is x less their mean, projected on
    unit eigenvectors and divided by the standard deviations there; ``explained`` is each
    component's share of the variance.  ``deviation`` is the sum of (n x - S)^2 with S the
    sums of the distinct x, or NULL where 64 bits can't hold it.  ``identity_error`` is the
    largest difference between the covariance of whitened distinct vectors and the identity.

    Vectors that are NULL, have a NULL or non-finite component, or don't have ``size``
    components (by default the most frequent length) are left out.  Rows that share an id or
    a vector get a row each.  A component without variance has NULL in ``whitened``."""
    require(vectors, id, vector)
    sound = vectors.where(finite(F.col(vector)))
    if size is None:
        usual = sound.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), "size").first()
        size = usual["size"] if usual else 0
    whole = F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE) + SHIFT)
    rows = sound.where(F.size(vector) == size).select(F.col(id).cast("long").alias("id"), whole.alias("x"))
    n, s, v = covariance(stored(rows.select("x").distinct()), size)
    values, axes = eigenvectors(v)
    used = min(components, size)
    values, axes = values[:used], axes[:, :used]
    varied = values > np.finfo(float).eps * size * values.max(initial=0)
    weights = (axes / np.sqrt(np.where(varied, values, 1))).astype(float)
    after = weights.T.astype(np.longdouble) @ v @ weights - np.eye(used)
    error = float(np.abs(after[np.ix_(varied, varied)]).max(initial=0))
    trace = np.trace(v)
    explained = [float(e / trace) if trace else 0.0 for e in values]
    centre = np.array([int(t) // n for t in s] if n else s, np.int64)
    rest = np.array([int(t) - n * int(c) for t, c in zip(s, centre)], np.int64)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            apart = n * (matrix(b.column("x"))[0].reshape(-1, size) - centre) - rest
            fits = (apart.astype(float) ** 2).sum(1) < 2.0 ** 63
            out = (apart / n) @ weights
            values = pa.array(out.ravel(), mask=np.tile(~varied, len(out)))
            places = pa.array(np.arange(len(out) + 1) * used, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [b.column("id"), pa.array((apart ** 2).sum(1), mask=~fits), pa.ListArray.from_arrays(places, values)],
                ["id", "deviation", "whitened"])

    found = rows.mapInArrow(project, "id long, deviation long, whitened array<double>")
    return found.select(F.col("id").alias(id), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                        F.array(*map(F.lit, explained)).cast("array<double>").alias("explained"),
                        F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of ``embeddings``, a row for each vector and component."""
    found = whitened(read_table(spark, folder, "embeddings"), 16)
    return found.select("vec_id", "n", "deviation", "identity_error", "explained",
                        F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "whitened",
        F.get("explained", F.col("place")).alias("explained"), "identity_error")
