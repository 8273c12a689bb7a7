"""Whitening embeddings with Golub-Kahan-Lanczos bidiagonalisation.

The rows X, less their mean, are never brought together: every step multiplies them with a
vector and the result with their transpose, X'(Xv), in one pass over the data.  Steps give
orthonormal v_k and u_k with X v_k = a_k u_k + b_k u_(k-1); the SVD of the small
bidiagonal matrix of all a and b yields components and deviations.

The long left vectors are not stored either.  Each is X w for a short w, so it can be made
orthogonal to all earlier ones through the products X'u that are at hand anyway.

Entries are taken in whole steps of ``1 / scale``: sums are exact, and equal vectors count once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.arrow import portable, without
from shoplens.llm.files import stored

BLOCK_BYTES = 4_000_000
PARTIALS = 64                   # sums that the driver adds itself; more are added by tasks
EXACT = 1e-12                   # error of a component, as an angle, at which steps may end
LARGEST = 2.0 ** 62

BLOCK = T.StructType([T.StructField("width", T.IntegerType()), T.StructField("data", T.BinaryType())])
SUMS = T.StructType([T.StructField("sums", T.BinaryType())])


class Whitening(NamedTuple):
    """What was learnt from ``n`` distinct vectors; one row of ``components`` per variance."""
    scale: int
    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float       # greatest error of the whitened vectors' covariance


def on_grid(vectors: pa.Array, size: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows that hold ``size`` finite entries, and these entries in whole steps."""
    rows = np.flatnonzero(pc.fill_null(pc.list_value_length(vectors), -1).to_numpy(zero_copy_only=False) == size)
    flat = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)
    values = flat.astype(np.float64).reshape(len(rows), size)
    fine = np.isfinite(values).all(1)
    return rows[fine], np.floor(values[fine] * scale).clip(-LARGEST, LARGEST).astype(np.int64)


def packed_rows(grid: np.ndarray) -> Iterator[bytes]:
    """Each row in the fewest bytes an entry (1, 2, 4 or 8) that hold all its entries."""
    most = np.maximum(grid.max(1), -1 - grid.min(1))
    widths = 1 << np.searchsorted([2**7, 2**15, 2**31], most, side="right")
    for width in np.unique(widths).tolist():
        data, step = grid[widths == width].astype(f"<i{width}").tobytes(), width * grid.shape[1]
        yield from (data[k:k + step] for k in range(0, len(data), step))


def distinct_blocks(df: DataFrame, vector: str, size: int, scale: int) -> DataFrame:
    """Every distinct usable vector once, many to a block of one entry width."""

    def pack(batches):
        for batch in batches:
            _, grid = on_grid(batch.column(0), size, scale)
            yield pa.RecordBatch.from_arrays([pa.array(packed_rows(grid) if len(grid) else [], pa.binary())],
                                             ["data"])

    def join(batches):
        for batch in batches:
            by_width = {}
            for row in batch.column(0).to_pylist():
                by_width.setdefault(len(row) // size, []).append(row)
            for width, rows in by_width.items():
                step = max(1, BLOCK_BYTES // (width * size))
                data = [b"".join(rows[k:k + step]) for k in range(0, len(rows), step)]
                yield pa.RecordBatch.from_arrays([pa.array([width] * len(data), pa.int32()),
                                                  pa.array(data, pa.binary())], BLOCK.names)

    rows = df.select(vector).mapInArrow(portable(pack), "data binary").distinct()
    return stored(rows.mapInArrow(portable(join), BLOCK), "vector_blocks")


def _sum(blocks: DataFrame, tasks: int, size: int, compute: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``compute`` over all blocks, each a matrix of whole steps."""

    def run(batches):
        total = None
        for batch in batches:
            for width, data in zip(*(c.to_pylist() for c in batch.columns)):
                part = compute(np.frombuffer(data, f"<i{width}").reshape(-1, size))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    kind = compute(np.zeros((0, size), np.int64)).dtype

    def add(batches):
        rows = [np.frombuffer(r, kind) for b in batches for r in b.column(0).to_pylist()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array([sum(rows).tobytes()], pa.binary())], ["sums"])

    partial = blocks.mapInArrow(portable(run), SUMS)
    if tasks > PARTIALS:
        partial = partial.repartition(math.isqrt(tasks)).mapInArrow(portable(add), SUMS)
    return sum(np.frombuffer(r.sums, kind) for r in partial.collect())


def _bidiagonal(product: Callable[[np.ndarray], tuple[float, np.ndarray]], size: int, total: float,
                count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest eigenvalues of X'X and their eigenvectors, as rows.

    ``product`` of v gives the squared length of Xv, and X'(Xv); ``total`` is the sum of all
    eigenvalues.  Steps end when the wanted components are exact and what the steps have
    not seen is too little to hold another one as large; at the latest after ``size``.
    """
    right, left, images = (np.zeros((size, size)) for _ in range(3))    # v_k; w_k with u_k = X w_k; X'u_k
    small, random = np.zeros((size, size)), np.random.default_rng(0)

    def free(v, k):
        for _ in range(2):                          # the second time removes what rounding left
            v = v - right[:k].T @ (right[:k] @ v)
        return v

    step, coupling = free(random.standard_normal(size), 0), 0.0
    for k in range(size):
        right[k] = step / np.linalg.norm(step)
        if coupling:
            small[k - 1, k] = coupling
        w = right[k]
        for _ in range(2):
            w = w - left[:k].T @ (images[:k] @ w)   # Xw is now orthogonal to all earlier u
        squared, image = product(w)
        length = math.sqrt(squared)
        if length > 1e-13 * math.sqrt(total):       # else the data do not vary in this direction
            small[k, k], left[k], images[k] = length, w / length, image / length
        step = free(images[k], k + 1)
        coupling = float(np.linalg.norm(step))
        outer, singular, inner = np.linalg.svd(small[:k + 1, :k + 1])
        if coupling <= 1e-13 * math.sqrt(total):    # a closed subspace: go on outside of it
            coupling = 0.0
            while k + 1 < size and np.linalg.norm(step) < 1e-6:
                step = free(random.standard_normal(size), k + 1)
        found = singular ** 2
        if k + 1 > count and total - found.sum() < found[count - 1]:
            gaps = np.minimum(found[:count] - found[1:count + 1], np.r_[np.inf, -np.diff(found[:count])])
            if (singular[:count] * coupling * np.abs(outer[k, :count]) <= EXACT * gaps).all():
                break
    return found[:count], (inner @ right[:k + 1])[:count]


def fit_whitening(df: DataFrame, vector: str, count: int = 4, scale: int = 256) -> Whitening:
    """Learn the ``count`` components of most variance from all distinct vectors of ``df``.

    Rows whose vector is null, holds a null or non-finite entry, or has another length than
    most rows do not count.  Directions without variance give no component, so there may be
    fewer than ``count``.  If no row counts, ``n`` is 0 and :func:`whiten` returns no rows.
    """
    lengths = df.where(F.size(vector) > 0).groupBy(F.size(vector).alias("size")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    nothing = Whitening(scale, 0, [], np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    if common is None:
        return nothing
    size = common["size"]
    blocks = distinct_blocks(df, vector, size, scale).persist()
    tasks = blocks.rdd.getNumPartitions()

    def halves(x):
        x = x.astype(np.int64)
        return np.concatenate([[len(x)], (x >> 32).sum(0), (x & 0xFFFFFFFF).sum(0)])

    try:
        counted = _sum(blocks, tasks, size, halves)
        if not np.ndim(counted):            # no blocks at all
            return nothing
        n, *rest = map(int, counted)
        sums = [(high << 32) + low for high, low in zip(rest[:size], rest[size:])]
        mean = np.array([s / n for s in sums])
        total = float(_sum(blocks, tasks, size, lambda x: np.array([((x - mean) ** 2).sum()]))[0])

        def product(v):
            def both(x):
                centred = x - mean
                u = centred @ v
                return np.concatenate([[u @ u], u @ centred])

            sums_ = _sum(blocks, tasks, size, both)
            return float(sums_[0]), sums_[1:]

        values, components = _bidiagonal(product, size, total, min(count, size)) if total \
            else (np.zeros(0), np.zeros((0, size)))
        varied = values > 1e-12 * total
        values, components = values[varied] / n, components[varied]
        unit = components / np.sqrt(values)[:, None]

        def covariance(x):
            white = (x - mean) @ unit.T
            return (white.T @ white).ravel()

        error = 0.0
        if len(unit):
            error = float(np.abs(_sum(blocks, tasks, size, covariance).reshape(len(unit), -1) / n
                                 - np.eye(len(unit))).max())
    finally:
        blocks.unpersist()
    return Whitening(scale, n, sums, components, values, total / n, error)


def _squared_distance(n: int, grid: np.ndarray, sums: list[int]) -> list[int | None]:
    """Sums over entries of (n * x - S)^2, exact; null where 64 bits cannot hold one."""
    widest = max(map(abs, sums), default=0) + n * float(np.abs(grid).max(initial=0))
    if widest ** 2 * grid.shape[1] < LARGEST:
        return ((n * grid - np.array(sums, np.int64)) ** 2).sum(1).tolist()
    exact = ((grid.astype(object) * n - np.array(sums, object)) ** 2).sum(1)
    return [v if v < 2 ** 63 else None for v in exact]


def whiten(df: DataFrame, vector: str, model: Whitening) -> DataFrame:
    """``df`` without ``vector``, but with ``whitened``, its values on the model's components at
    unit variance, and ``deviation``, the squared distance from the mean times n squared.

    Rows whose vector cannot be used (see :func:`fit_whitening`) are left out; repeated
    rows stay.  ``deviation`` is null where it exceeds 64 bits.
    """
    added = T.StructType([T.StructField("deviation", T.LongType()),
                          T.StructField("whitened", T.ArrayType(T.DoubleType()))])
    kept = without(df, [vector, *added.names])
    names = [*kept.columns, *added.names]
    mean = np.array([s / model.n for s in model.sums])
    unit = model.components / np.sqrt(model.variances)[:, None]

    def run(batches):
        for batch in batches:
            if not model.n:
                return
            rows, grid = on_grid(batch.column(0), len(mean), model.scale)
            others = batch.take(pa.array(rows)).columns[1:]
            white = ((grid - mean) @ unit.T).tolist()
            yield pa.RecordBatch.from_arrays(
                [*others, pa.array(_squared_distance(model.n, grid, model.sums), pa.int64()),
                 pa.array(white, pa.list_(pa.float64()))], names)

    return df.select(vector, *kept.columns).mapInArrow(portable(run), T.StructType([*kept.schema, *added]))
