"""Whitening of embeddings: unit variance along the main directions of their covariance.

Entries are taken as whole numbers, so all sums over the rows are exact however the rows are dealt to tasks. Only
sums of dimension x dimension numbers reach the driver. There, eigenvectors in single precision are a first guess
that matrix products in extended precision correct (after T. Ogita and K. Aishima), with a small eigenproblem of
its own for each cluster of eigenvalues too close to be told apart in that way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxspark.llm.frames import table

COMPONENTS, SCALE = 8, 1024
FOLDS = 16
"""Tasks that add up the sums of all others before the driver does."""
LIMB = 1 << 40
"""Exact sums travel as two 64-bit numbers, counted in units of LIMB and of one."""


def whole_vectors(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows have `size` finite entries, and these entries in whole steps of 1 / SCALE."""
    column = column.cast(pa.list_(pa.float64()))
    offsets = column.offsets.to_numpy()
    fits = column.is_valid().to_numpy(zero_copy_only=False) & (np.diff(offsets) == size)
    values = column.values.fill_null(np.nan).to_numpy()
    grid = values[offsets[:-1][fits][:, None] + np.arange(size)]
    finite = np.isfinite(grid).all(1)
    fits[fits] = finite
    return fits, np.floor(grid[finite] * SCALE).astype(np.int64)


def exact_product(x: np.ndarray) -> np.ndarray:
    """x transposed times x, as Python integers; fast products of few enough rows to lose no digit."""
    total, top = np.zeros((x.shape[1],) * 2, object), int(np.abs(x).max(initial=1))
    step = (1 << 53) // (top * top)
    if not step:
        return x.T.astype(object) @ x.astype(object)
    for at in range(0, len(x), step):
        part = x[at:at + step].astype(float)
        total += (part.T @ part).astype(np.int64)
    return total


def _pack(total: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array([np.array([total // LIMB, total % LIMB], np.int64).tobytes()], pa.binary())], ["part"])


def _unpack(part: bytes, shape: tuple[int, ...]) -> np.ndarray:
    high, low = np.frombuffer(part, np.int64).reshape(2, *shape).astype(object)
    return high * LIMB + low


def _total(vectors: DataFrame, size: int, shape: tuple[int, ...], partial) -> np.ndarray:
    """partial(whole vectors) summed up over all rows: in each task, then in some tasks over others, then here."""
    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _pack(sum((partial(whole_vectors(b.column(0), size)[1]) for b in batches), np.zeros(shape, object)))

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _pack(sum((_unpack(p, shape) for b in batches for p in b.column(0).to_pylist()), np.zeros(shape, object)))

    parts = vectors.mapInArrow(own, "part binary").repartition(FOLDS).mapInArrow(others, "part binary")
    return sum((_unpack(p[0], shape) for p in parts.toLocalIterator()), np.zeros(shape, object))


def _clusters(values: np.ndarray, close: float) -> Iterator[np.ndarray]:
    """Indices of eigenvalues that form chains with steps of at most `close`."""
    order = np.argsort(values)
    for group in np.split(order, np.flatnonzero(np.diff(values[order]) > close) + 1):
        if len(group) > 1:
            yield group


def refine(a: np.ndarray, x: np.ndarray, turns: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors of the symmetric matrix a, from approximate eigenvectors x.

    Each turn needs matrix products only and about doubles the number of right digits. Within a cluster the
    correction can't tell directions apart; the matrix restricted to it, less its mean eigenvalue, can.
    """
    a, x = a.astype(np.longdouble), x.astype(np.longdouble)
    size = np.linalg.norm(a.astype(float))
    for _ in range(turns):
        loss, product = np.eye(len(a)) - x.T @ x, x.T @ a @ x
        values = product.diagonal() / (1 - loss.diagonal())
        error = np.linalg.norm((product - np.diag(values)).astype(float)) + size * np.linalg.norm(loss.astype(float))
        close = 100 * error  # eigenvalues this near would make the correction too large to be one
        gaps = values - values[:, None]
        apart = np.abs(gaps) > close
        change = np.where(apart, (product + values * loss) / np.where(apart, gaps, 1), loss / 2)
        x = x + x @ change
        for group in _clusters(values, close):
            own = x[:, group].T @ a @ x[:, group]
            own = own - np.eye(len(group)) * own.trace() / len(group)
            x[:, group] = x[:, group] @ np.linalg.eigh(((own + own.T) / 2).astype(float))[1]
        if np.abs(change).max() < 1e-10:
            break
    x = x + x @ (np.eye(len(a)) - x.T @ x) / 2  # turning a cluster leaves its directions slightly askew
    x = x / np.sqrt((x * x).sum(0))
    values = ((a @ x) * x).sum(0)
    order = np.argsort(-values, kind="stable")
    x = x[:, order]
    return values[order].astype(float), (x * np.where(x[np.abs(x).argmax(0), np.arange(len(a))] < 0, -1, 1)).astype(float)


def whiten(rows: DataFrame, id_column: str = "vec_id", column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component, with the vector's coordinate along it in standard deviations.

    Returns vec_id, component (from 1, by falling variance), n (usable vectors), deviation (n squared times the
    squared distance to the mean, in steps of 1 / SCALE; null where 64 bits don't hold it), whitened, explained (share
    of the variance) and identity_error (largest entry by which the whitened coordinates' covariance misses the
    identity). Vectors that are null, hold a null or non-finite entry, or have another length than most are left out;
    of equally frequent lengths the longest counts. Along a component without variance whitened is null. An empty table
    gives no rows; repeated and null ids are kept as they are.
    """
    rows = rows.select(F.col(id_column).cast("long").alias("vec_id"), F.col(column).alias("vector"))
    sizes = rows.where(F.size("vector") > 0).groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size, out = sizes["size"] if sizes else 1, ("vec_id long, component int, n long, deviation long, whitened double, "
                                                "explained double, identity_error double")
    sums = _total(rows.select("vector"), size, (size + 1,), lambda x: np.append(x.sum(0), len(x)).astype(object))
    n, sums = sums[-1], sums[:-1]
    if not n:
        return rows.sparkSession.createDataFrame([], out)
    centre = np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)
    rest = sums - n * centre.astype(object)  # n times the mean's distance from the centre, at most n / 2
    products = _total(rows.select("vector"), size, (size, size), lambda x: exact_product(x - centre))
    covariance = ((n * products - np.outer(rest, rest)) / n ** 2).astype(float)
    values, vectors = refine(covariance, np.linalg.eigh(covariance.astype(np.float32))[1])
    trace, kept = sum(covariance.diagonal()), min(components, size)
    used = values[:kept] > 1e-12 * max(trace, 1e-300)
    turn = vectors[:, :kept] / np.sqrt(np.where(used, values[:kept], np.nan))
    shift = (rest / n).astype(float)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((kept + 1, kept))
        for batch in batches:
            x = ((whole_vectors(batch.column(0), size)[1] - centre) - shift) @ turn
            total += np.vstack([x.T @ x, x.sum(0)])
        yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["part"])

    total = sum(np.frombuffer(p[0]).reshape(kept + 1, kept) for p in rows.select("vector").mapInArrow(spread, "part binary").toLocalIterator()) / n
    miss = np.abs(total[:-1] - np.outer(total[-1], total[-1]) - np.eye(kept))[np.ix_(used, used)].max(initial=0.0)
    square = int((rest * rest).sum())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits, x = whole_vectors(batch.column(1), size)
            x = x - centre
            top = int(np.abs(x).max(initial=0))
            exact = x if top * max(top, n) * size < 1 << 62 else x.astype(object)
            own, cross = (exact * exact).sum(1).tolist(), (exact @ rest.astype(exact.dtype)).tolist()
            far = [d if (d := n * n * a - 2 * n * b + square) < 1 << 63 else None for a, b in zip(own, cross)]
            place = np.repeat(np.arange(len(x)), kept)
            yield pa.record_batch([
                batch.column(0).filter(pa.array(fits)).take(pa.array(place)), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(place), n, np.int64)), pa.array(far, pa.int64()).take(pa.array(place)),
                pa.array(((x - shift) @ turn).ravel(), from_pandas=True), pa.array(np.tile(values[:kept] / trace if trace else np.zeros(kept), len(x))),
                pa.array(np.full(len(place), miss))], [c.split()[0] for c in out.split(", ")])

    return rows.mapInArrow(project, out)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The whitened coordinates of every usable embedding."""
    return whiten(table(spark, root, "embeddings"))
