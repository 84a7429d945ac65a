"""Whitening vectors: projecting them on their strongest components, each scaled to variance 1.

The components are found by subspace iteration.  Each step multiplies a few
vectors by the covariance in one pass over the centred data, a Chebyshev
polynomial of such products damps the directions outside the wanted ones, and
QR and a Rayleigh-Ritz step turn the result into new components.  It ends when
the residuals certify them.  Only matrices of ``dimensions x block`` leave the
tasks; the covariance itself is never formed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtide.llm.common import written

COMPONENTS = 16
MAX_DEGREE = 24
# A filter may favour the first component over the last by so much; beyond it, rounding would hide the last.
MAX_FAVOUR = 1e7
TOLERANCE = 1e-13
MAX_STEPS = 60
# Components with less of the first one's variance have none but rounding errors.
NO_VARIANCE = 1e-11
SEED = 11


@dataclass
class Whitening:
    """``n`` fitted vectors with sums ``totals``, unit ``components`` in columns, and their ``variances``."""

    n: int
    totals: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    trace: float
    identity_error: float | None = None

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x - totals / n``: the subtraction is exact, so large offsets cost no digits."""
        return (self.n * x - self.totals) / self.n

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Centred ``x`` on each component, divided by its deviation; NaN for components without variance."""
        real = self.variances > NO_VARIANCE * self.variances.max(initial=0.0)
        scale = np.where(real, np.sqrt(np.where(real, self.variances, 1.0)), np.nan)
        return self.centred(x) @ self.components / scale


def quantised(vector: Column, steps: int = 64, offset: int = 1_000_000) -> Column:
    """``floor(steps * c) + offset`` of each entry ``c``; NULL if the vector or an entry is missing or not finite."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    entries = F.transform(vector, lambda c: c.cast("double"))
    return F.when(F.forall(entries, finite), F.transform(entries, lambda c: F.floor(c * steps).cast("long") + offset))


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of the distinct values of ``vectors.x``, arrays of equal length (None without any)."""
    distinct = written(vectors.select("x").dropDuplicates(), "distinct-vectors")
    sums = distinct.mapInArrow(_sums, "at int, total long, n long").groupBy("at").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n")).orderBy("at").collect()
    if not sums:
        return None
    totals = np.array([r["total"] for r in sums], np.int64)
    size = len(totals)
    found = Whitening(sums[0]["n"], totals, np.zeros((size, 0)), np.zeros(0), 0.0)
    found.trace = float(_summed(distinct, lambda x: (found.centred(x) ** 2).sum(keepdims=True), (1, 1))[0, 0]) / found.n

    def product(block: np.ndarray) -> np.ndarray:
        """The covariance times ``block``, in one pass over the vectors."""
        return _summed(distinct, lambda x: (c := found.centred(x)).T @ (c @ block), block.shape) / found.n

    found.variances, found.components = strongest(product, size, min(components, size))
    real = found.variances > NO_VARIANCE * found.variances.max(initial=0.0)

    def moments(x: np.ndarray) -> np.ndarray:
        z = found.apply(x)[:, real]
        return np.vstack([z.sum(axis=0), z.T @ z])

    if real.any():
        sums = _summed(distinct, moments, (real.sum() + 1, real.sum())) / found.n
        covariance = sums[1:] - np.outer(sums[0], sums[0])
        found.identity_error = float(np.abs(covariance - np.eye(len(covariance))).max())
    return found


def strongest(product: Callable[[np.ndarray], np.ndarray], size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and unit eigenvectors of a positive ``size x size`` matrix.

    ``product`` multiplies the matrix by a block of columns.  Twice as many
    columns as wanted are carried, which speeds up close eigenvalues.
    """
    block, _ = np.linalg.qr(np.random.default_rng(SEED).standard_normal((size, min(size, 2 * count))))
    best = np.inf
    for step in range(MAX_STEPS):
        image = product(block)
        small = block.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = np.maximum(values[::-1], 0.0), turn[:, ::-1]
        block, image = block @ turn, image @ turn
        residual = np.linalg.norm(image - block * values, axis=0)[:count].max()
        certified = residual <= TOLERANCE * values[0]
        # Residuals that no longer fall have reached the rounding errors of the sums.
        stalled = step > 3 and residual <= 1e-10 * values[0] and residual > best / 2
        if certified or stalled or block.shape[1] == size:
            return values[:count], block[:, :count]
        best = min(best, residual)
        block = _filtered(product, block, image, values, count)
    raise ArithmeticError(f"the components did not settle: residual {residual:g} of {values[0]:g}")


def _filtered(product: Callable[[np.ndarray], np.ndarray], block: np.ndarray, image: np.ndarray, values: np.ndarray,
              count: int) -> np.ndarray:
    """An orthonormal basis of ``T(covariance) block``, ``T`` small between 0 and the block's smallest eigenvalue."""
    half = max(values[-1], 1e-12 * values[0]) / 2
    growth = np.arccosh(np.maximum(values[[0, count - 1]] / half - 1, 1.0))
    degree = int(np.clip(np.log(MAX_FAVOUR) / max(growth[0] - growth[1], 1e-9), 1, MAX_DEGREE))
    before, now = block, image / half - block
    for _ in range(degree - 1):
        before, now = now, 2 * (product(now) / half - now) - before
    return np.linalg.qr(now)[0]


def whiten(rows: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vec_id, n, deviation, whitened, explained, identity_error`` of each row of ``rows(vec_id, x)``.

    ``x`` is an array of longs.  Rows without it, empty ones, and rows of
    another length than most are left out.  Equal vectors count once in the
    fit but each row is returned.  ``whitened`` and ``explained`` (the share of
    all variance) have one entry per component, strongest first; components
    without variance have NULL.  ``deviation`` is the squared distance from the
    mean times ``n * n``, NULL beyond 64 bits.  ``identity_error`` is how far
    the covariance of the whitened vectors is from the identity.
    """
    named = rows.where(F.size("x") > 0).select("vec_id", "x")
    length = named.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    same = written(named.where(F.size("x") == (length["size"] if length else 0)), "vectors")
    model = fit(same, components)
    schema = ("vec_id long, n long, deviation long, whitened array<double>, explained array<double>, "
              "identity_error double")
    if model is None:
        return rows.sparkSession.createDataFrame([], schema)
    share = list(model.variances / model.trace) if model.trace > 0 else [None] * len(model.variances)

    def projected(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = np.stack(batch["x"])
                whitened = model.apply(x).astype(object)
                whitened[whitened != whitened] = None
                yield pd.DataFrame({"vec_id": batch["vec_id"], "deviation": _deviation(model.n * x - model.totals),
                                    "whitened": list(whitened)})

    placed = same.select(F.col("vec_id").cast("long"), "x").mapInPandas(
        projected, "vec_id long, deviation long, whitened array<double>")
    return placed.select("vec_id", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                         F.array(*[F.lit(None if s is None else float(s)).cast("double") for s in share]).alias("explained"),
                         F.lit(model.identity_error).cast("double").alias("identity_error"))


def _deviation(apart: np.ndarray) -> pd.Series:
    """The exact sum of squares per row."""
    if float(np.abs(apart).max()) ** 2 * apart.shape[1] < 2**62:
        return pd.Series((apart * apart).sum(axis=1), dtype="Int64")
    exact = (apart.astype(object) ** 2).sum(axis=1)
    return pd.Series([int(v) if v < 2**63 else None for v in exact], dtype="Int64")


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, n = 0, 0
    for batch in batches:
        if batch.num_rows:
            total, n = total + _vectors(batch).sum(axis=0), n + batch.num_rows
    if n:
        yield pa.RecordBatch.from_pydict({"at": pa.array(range(len(total)), pa.int32()), "total": total,
                                          "n": np.full(len(total), n)})


def _summed(distinct: DataFrame, part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """The sum over all vectors of the matrices ``part(x)``: one per task, added up by the cluster."""
    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            if batch.num_rows:
                total += part(_vectors(batch))
        yield pa.RecordBatch.from_pydict({"at": np.arange(total.size, dtype=np.int32), "value": total.ravel()})

    rows = distinct.mapInArrow(of_task, "at int, value double").groupBy("at").agg(F.sum("value").alias("value"))
    found = rows.toPandas()
    out = np.zeros(shape).ravel()
    out[found["at"]] = found["value"]
    return out.reshape(shape)
