"""Whitening of embeddings: their largest principal components, each with unit variance.

The components are eigenvectors of the covariance of all different vectors.
The covariance matrix is never formed: the eigenvalue solver asks for its
products with a few columns at a time, and each product is one distributed pass
over the centred vectors.

Vectors hold whole numbers, so counts, sums and deviations are exact.  Repeated
vectors count once in the fit and are all whitened.  Null vectors drop out; a
short one ends in zeros.  Components without variance are left out, so one
different vector, or none, gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeferry.deploy import ship_package
from lakeferry.llm.eigen import largest_eigenpairs
from lakeferry.llm.tables import store
from lakeferry.llm.vectors import matrix

# Variance below this share of the largest is rounding.
LEAST_VARIANCE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """``n`` different vectors with exact ``sums`` per dimension; ``components``
    (columns) with their ``variances``, out of ``total`` variance; ``error`` is the
    largest difference between the whitened vectors' covariance and the identity."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total: float
    error: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ self.components / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Exact sum over dimensions of ``(n * x - sum) ** 2``; None beyond 64 bits."""
        sums = np.array(self.sums, object)
        largest = self.n * np.abs(vectors.astype(float)).max(initial=0) + max(map(abs, self.sums))
        kind = np.int64 if len(sums) * largest ** 2 < 2.0 ** 62 else object
        apart = self.n * vectors.astype(kind) - sums.astype(kind)
        return [int(d) if d < 1 << 63 else None for d in (apart * apart).sum(axis=1)]


def _summed(vectors: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``part`` over all batches of ``vectors``, added up on the executors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(matrix(b.column("vector"), width)).ravel() for b in batches)
        yield pa.record_batch([pa.array([np.atleast_1d(total)], pa.list_(pa.float64()))], names=["part"])

    parts = vectors.mapInArrow(run, "part array<double>").select(F.posexplode("part").alias("at", "value"))
    rows = parts.groupBy("at").agg(F.sum("value").alias("value")).collect()  # as many as ``part`` has entries
    return np.array([r["value"] for r in sorted(rows)])


def fit_whitening(vectors: DataFrame, vector: str = "vector", components: int = 4) -> Whitening | None:
    """Fit on the different vectors of an array<long> column; None without any variance."""
    ship_package(vectors.sparkSession)
    fit = store(vectors.select(F.col(vector).alias("vector")).where("vector is not null").distinct(), "different-vectors")
    n = fit.count()
    places = fit.select(F.posexplode("vector").alias("at", "value")).groupBy("at")
    sums = [int(r["s"]) for r in places.agg(F.sum(F.col("value").cast("decimal(20,0)")).alias("s")).orderBy("at").collect()]
    if n < 2 or not sums:
        return None
    width, mean = len(sums), np.array([s / n for s in sums])

    def covariance(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            apart = x - mean
            return apart.T @ (apart @ block)

        return _summed(fit, width, part).reshape(block.shape) / n

    total = float(_summed(fit, width, lambda x: np.square(x - mean).sum())[0]) / n
    variances, axes = largest_eigenpairs(covariance, width, components)
    real = variances > LEAST_VARIANCE * variances[0]
    found = Whitening(n, sums, axes[:, real], variances[real], total, 0.0)

    def moments(x: np.ndarray) -> np.ndarray:
        z = found.project(x)
        return np.vstack([z.sum(axis=0), z.T @ z])

    seen = _summed(fit, width, moments).reshape(-1, real.sum()) / n
    error = np.abs(seen[1:] - np.outer(seen[0], seen[0]) - np.eye(real.sum())).max()
    return Whitening(n, sums, found.components, found.variances, total, float(error))


def whiten(rows: DataFrame, model: Whitening | None, vector: str = "vector", keep: Sequence[str] = ("*",)) -> DataFrame:
    """``doc`` (the row's columns named in ``keep``), its exact ``deviation`` from
    the mean, and ``whitened``, one value for each component."""
    ship_package(rows.sparkSession)
    packed = rows.where(F.col(vector).isNotNull()).select(F.struct(*keep).alias("doc"), F.col(vector).alias("vector"))
    schema = T.StructType([packed.schema["doc"]]).add("deviation", "long").add("whitened", T.ArrayType(T.DoubleType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = matrix(b.column("vector"), len(model.sums))
            values = pa.array(list(model.project(x)), pa.list_(pa.float64()))
            yield pa.record_batch([b.column("doc"), pa.array(model.deviations(x), pa.int64()), values], names=schema.names)

    return packed.mapInArrow(run, schema) if model else packed.sparkSession.createDataFrame([], schema)
