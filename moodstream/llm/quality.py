"""Quality classifier: a support vector machine on Naive Bayes features.

A text's features are the three-byte runs it contains (hashed to 65,536 numbers),
present or not.  Each is scaled by the log-ratio of its frequencies in the
two classes, and a linear hinge-loss model is fitted on them by dual
coordinate descent.

The model is fitted on a bounded sample of labelled rows, as described at
``fit_quality_model``.  Scoring goes over every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodstream.llm.arrow_text import PIECE, utf8

FEATURES = 1 << 16


def _present(text: np.ndarray) -> np.ndarray:
    """Numbers of the three-byte runs that occur in a text, rising."""
    flags = np.zeros(FEATURES, bool)
    for a in range(0, len(text) - 2, PIECE):
        t = text[a:a + PIECE + 2].astype(np.uint32)
        flags[((t[:-2] * 0x9E3779B1 + t[1:-1] * 0x85EBCA6B + t[2:] * 0xC2B2AE35) >> 13) & (FEATURES - 1)] = True
    return np.flatnonzero(flags)


def _texts(column: pa.Array) -> Iterator[np.ndarray]:
    data, offsets = utf8(column)
    for a, b in zip(offsets[:-1], offsets[1:]):
        yield data[a:b]


@dataclass(frozen=True)
class QualityModel:
    """``scale``: class log-ratio of each feature; ``weights``: of the scaled features; ``bias``."""

    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> float:
        x = self.scale[features]
        margin = self.bias + float(x @ self.weights[features]) / max(float(np.sqrt(x @ x)), 1e-9)
        return float(1 / (1 + np.exp(-4 * np.clip(margin, -100, 100))))


def fit(rows: list[np.ndarray], labels: np.ndarray, cost: float = 10.0, epochs: int = 15) -> QualityModel:
    """Fit on feature lists with labels 0 and 1; rows of the rarer class weigh more.

    With a single class the score is constant; with no rows it is 0.5.
    """
    labels = np.asarray(labels, int)
    n = np.bincount(labels, minlength=2)
    zeros = np.zeros(FEATURES)
    if not n.all():
        return QualityModel(zeros, zeros, float(np.sign(n[1] - n[0])))
    counts = [1 + np.bincount(np.concatenate([r for r, y in zip(rows, labels) if y == k]), minlength=FEATURES)
              for k in (0, 1)]
    scale = np.log(counts[1] / (n[1] + 2)) - np.log(counts[0] / (n[0] + 2))
    values = [scale[r] / max(np.linalg.norm(scale[r]), 1e-9) for r in rows]
    # Squared hinge loss: alpha has no upper bound, and its square counts by 1 / (2 C).
    damping = n[labels] / (n.max() * cost)
    w, bias, alpha, signs = np.zeros(FEATURES), 0.0, np.zeros(len(rows)), 2 * labels - 1
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            r, x, y = rows[i], values[i], signs[i]
            gradient = y * (w[r] @ x + bias) - 1 + damping[i] * alpha[i]
            step = max(alpha[i] - gradient / (2 + damping[i]), 0.0) - alpha[i]
            if step:
                alpha[i] += step
                w[r] += step * y * x
                bias += step * y
    return QualityModel(scale, w, float(bias))


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = 6_000) -> QualityModel:
    """Fit on the texts of at most ``max_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; other values are ignored).
    The documents are those whose id has the smallest hash, so the choice does not
    depend on the order of rows.  The driver receives their features: 128 KB a row
    at most, a few KB as a rule.
    """
    chosen = (labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_present(t).astype(np.uint16).tobytes() for t in _texts(batch.column("text"))]
            yield pa.record_batch([batch.column("quality"), pa.array(found, pa.binary())], ["quality", "features"])

    # The chosen labels are max_rows rows of two numbers, so they can be sent to every executor.
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")
            .mapInArrow(features, "quality int, features binary").limit(max_rows).toPandas())
    return fit([np.frombuffer(f, np.uint16) for f in rows["features"]], rows["quality"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with a ``score`` from 0 (bad) to 1 (good) from the text alone.

    A column of that name is replaced, other columns and repeated rows stay.  Texts
    under three bytes, and null, have no features and get the model's bias.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(_present(t)) for t in _texts(text)], pa.float64())

    return docs.withColumn("score", score("text"))
