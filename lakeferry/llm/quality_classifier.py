"""Document quality by regularised quadratic discriminant analysis.

Each text becomes a short vector of transformed statistics.  Each class is a
Gaussian over that vector, its covariance shrunk towards the pooled diagonal.
The score is the difference of the two log densities, from Mahalanobis
distances through the inverse Cholesky factors that the model keeps, put on a
0 to 1 scale by a logistic fit.

Null and empty texts have the statistics of a text without words and get that
score.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeferry.deploy import ship_package

# Labelled documents that a model is fitted on, at most.
MAX_TRAINING_ROWS = 20_000

_UPPER = slice(ord("A"), ord("Z") + 1)
_LOWER = slice(ord("a"), ord("z") + 1)
_DIGIT = slice(ord("0"), ord("9") + 1)
_STOPS = [ord(c) for c in ".,;:?'\"-()"]
_SPACES = [ord(c) for c in " \t\n\x0b\f\r"]


def text_statistics(text: str | None) -> list[float]:
    """Transformed statistics of one text.  Square roots of shares are close to
    normal; the added constants pull short texts towards the middle."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    n = len(words)
    seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    upper, lower, digits = int(seen[_UPPER].sum()), int(seen[_LOWER].sum()), int(seen[_DIGIT].sum())
    letters = upper + lower + int(seen[128:].sum())
    stops, spaces = int(seen[_STOPS].sum()), int(seen[_SPACES].sum())
    signs = len(data) - letters - digits - stops - spaces
    repeats = sum(map(eq, words, words[1:]))
    lines = [line for line in data.split(b"\n") if line.strip()]
    return [
        float(np.log1p(n)),
        ((upper + 1) / (letters + 30)) ** 0.5,
        ((signs + 0.2) / (len(data) + 60)) ** 0.5,
        ((stops + 2) / (len(data) + 60)) ** 0.5,
        ((digits + 0.2) / (len(data) + 60)) ** 0.5,
        ((repeats + 0.2) / (n + 10)) ** 0.5,
        float(np.log(len(set(words)) + 10) / np.log(n + 10)),
        float(np.log((len(data) - spaces + 50) / (n + 10))),
        ((len(lines) - len(set(lines)) + 0.1) / (len(lines) + 3)) ** 0.5,
    ]


@dataclass(frozen=True)
class QualityModel:
    """Means, inverse Cholesky factors and log determinants of both classes,
    and the logistic scale of the log-density difference."""

    means: np.ndarray
    factors: np.ndarray
    log_dets: np.ndarray
    slope: float
    offset: float

    def difference(self, x: np.ndarray) -> np.ndarray:
        """Log density of class 1 less that of class 0, per row."""
        logs = []
        for c in (0, 1):
            z = (x - self.means[c]) @ self.factors[c].T
            logs.append(-0.5 * (z * z).sum(axis=1) - 0.5 * self.log_dets[c])
        return logs[1] - logs[0]

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * _squash(self.difference(x)) + self.offset, -30, 30)))


def _squash(d: np.ndarray) -> np.ndarray:
    """Signed logarithm: keeps the order and tames far outliers."""
    return np.sign(d) * np.log1p(np.abs(d))


def fit_quality(x: np.ndarray, y: np.ndarray, shrinkage: float = 0.2) -> QualityModel:
    """Fit on statistics ``x`` and 0/1 labels ``y``.  A class without rows
    takes the moments of all rows; without any rows every score is 0.5."""
    if len(x) == 0:
        k = len(text_statistics(""))
        eye = np.stack([np.eye(k)] * 2)
        return QualityModel(np.zeros((2, k)), eye, np.zeros(2), 0.0, 0.0)
    pooled = np.diag(x.var(axis=0) + 1e-4)
    means, factors, dets = [], [], []
    for c in (0, 1):
        own = x[y == c] if (y == c).any() else x
        spread = np.cov(own, rowvar=False, bias=True) if len(own) > 1 else pooled
        lower = np.linalg.cholesky((1 - shrinkage) * spread + shrinkage * pooled)
        means.append(own.mean(axis=0))
        factors.append(np.linalg.inv(lower))
        dets.append(2 * np.log(np.diag(lower)).sum())
    model = QualityModel(np.stack(means), np.stack(factors), np.array(dets), 1.0, 0.0)
    d = np.stack([_squash(model.difference(x)), np.ones(len(x))], axis=1)
    w = np.array([1.0, 0.0])
    goal = np.where(y == 1, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(d @ w, -30, 30)))
        hessian = (d * (p * (1 - p))[:, None]).T @ d + 1e-3 * np.eye(2)
        w = w - np.linalg.solve(hessian, d.T @ (p - goal) + 1e-3 * w)
    return QualityModel(model.means, model.factors, model.log_dets, float(max(w[0], 0.0)), float(w[1]))


def _statistics(texts: pa.Array) -> np.ndarray:
    return np.array([text_statistics(t) for t in texts.to_pylist()], dtype=float).reshape(len(texts), -1)


def train_quality(
    docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
) -> QualityModel:
    """Fit on at most ``max_rows`` labelled documents, chosen by hash."""
    ship_package(docs.sparkSession)
    chosen = (
        labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("id"), F.col(label).cast("int").alias("y"))
        .orderBy(F.xxhash64("id"), "id", "y").limit(max_rows)
    )
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = _statistics(b.column("text"))
            yield pa.record_batch([b.column("y"), pa.array(x.tolist(), pa.list_(pa.float64()))], names=["y", "x"])

    # At most max_rows labels are broadcast and come back.
    rows = texts.join(F.broadcast(chosen), "id").select("y", "text").mapInArrow(run, "y int, x array<double>")
    got = rows.limit(max_rows).collect()
    return fit_quality(np.array([r["x"] for r in got], dtype=float), np.array([r["y"] for r in got], dtype=int))


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text", keep: Sequence[str] = ("*",), least: float | None = None
) -> DataFrame:
    """``doc`` (the row's columns named in ``keep``) and its ``score``; with
    ``least``, only the documents that reach it."""
    ship_package(docs.sparkSession)
    packed = docs.select(F.struct(*keep).alias("doc"), F.col(text).alias("text"))
    schema = T.StructType([packed.schema["doc"], T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            score = model.score(_statistics(b.column("text"))) if b.num_rows else np.zeros(0)
            out = pa.record_batch([b.column("doc"), pa.array(score, pa.float64())], names=["doc", "score"])
            yield out if least is None else out.filter(pa.array(score >= least))

    return packed.mapInArrow(run, schema)
