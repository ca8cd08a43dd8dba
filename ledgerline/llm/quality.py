"""Text quality from positive and unlabelled examples.

Known good documents are the positives, any web text is unlabelled.  A logistic
model over shape features of the text minimises the non-negative unbiased risk:
the loss of positives, plus the loss of unlabelled text as negatives less the
share of it that positives must account for, which is never allowed below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import lowest_hashes
from ledgerline.session import ship_package

FEATURES = ["log_words", "word_bytes", "distinct_words", "repeated_pairs", "symbols", "bars",
            "exclamations", "digits", "capitals", "plain_stops", "distinct_lines", "short_lines"]


def features(text: str) -> list[float]:
    """The values of :data:`FEATURES`, mostly shares between 0 and 1; all 0 for an empty text."""
    data = text.encode()
    words = data.split()
    n = len(words)
    if not n:
        return [0.0] * len(FEATURES)
    count = lambda chars: len(data) - len(data.translate(None, chars))
    lines = [line for line in data.split(b"\n") if line.strip()]
    letters = sum(map(len, words))
    return [np.log(n), letters / n / 10, len(set(words)) / n ** 0.9,
            sum(map(bytes.__eq__, words, words[1:])) / n,
            count(b"#*$%&<>^~=_") / letters, data.count(b"|") / n, data.count(b"!") / n,
            count(b"0123456789") / letters, count(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ") / letters,
            min(count(b".?") / n, 1), len(set(lines)) / len(lines),
            sum(len(line) < 30 for line in lines) / len(lines)]


def text_features(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, features`` of every row; a null text is empty."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [features(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.list_(pa.float64()))],
                                             ["doc_id", "features"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"doc_id {kind}, features array<double>")


@dataclass
class QualityModel:
    """Cut points that turn each feature into steps, and the weight of each step."""

    cuts: np.ndarray
    weights: np.ndarray
    offset: float

    def score(self, values: np.ndarray) -> np.ndarray:
        return _sigmoid(_steps(values, self.cuts) @ self.weights + self.offset)


def _steps(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    return (values[:, :, None] > cuts).reshape(len(values), -1).astype(float)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600,
        rate: float = 0.05) -> QualityModel:
    """Minimise the non-negative risk for the class prior ``prior`` with Adam.

    While the estimated loss on negatives is below zero, the model has begun to
    learn the unlabelled examples by heart; it then steps back from that part.
    """
    every = np.concatenate([positive, unlabelled])
    tail = np.array([0.002, 0.005, 0.01, 0.02, 0.04])
    cuts = np.quantile(every, np.r_[tail, np.linspace(0.08, 0.92, 12), 1 - tail], axis=0).T
    p, u = _steps(positive, cuts), _steps(unlabelled, cuts)
    p, u = np.c_[p, np.ones(len(p))], np.c_[u, np.ones(len(u))]
    weights = np.zeros(p.shape[1])
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    loss = lambda z: np.logaddexp(0, z).mean()
    for t in range(1, steps + 1):
        zp, zu = p @ weights, u @ weights
        as_negative = u.T @ _sigmoid(zu) / len(u) - prior * (p.T @ _sigmoid(zp)) / len(p)
        if loss(zu) - prior * loss(zp) < 0:
            gradient = -as_negative
        else:
            gradient = as_negative - prior * (p.T @ _sigmoid(-zp)) / len(p)
        gradient = gradient + 1e-4 * weights
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient ** 2
        weights -= rate * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.999 ** t)) + 1e-8)
    return QualityModel(cuts, weights[:-1], float(weights[-1]))


def learn_quality(described: DataFrame, labels: DataFrame, sample_docs: int = 10_000) -> QualityModel | None:
    """Fit a model on up to ``sample_docs`` positives and as many unlabelled documents.

    ``described`` comes from :func:`text_features`; ``labels`` has ``doc_id``
    and ``quality`` for the rows that may be learned from.  The class prior is
    the share of good documents among those.  Examples are those with the lowest
    hash of their id.  None without positives.
    """
    known = labels.where("quality IS NOT NULL").select("doc_id", "quality").distinct()
    prior = known.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    if not prior:
        return None

    def sample(rows: DataFrame, of: int) -> np.ndarray:
        lowest = lowest_hashes(rows, "doc_id", sample_docs, of)
        return np.array([r.features for r in lowest.select("features").collect()]).reshape(-1, len(FEATURES))

    good = known.where("quality = 1")
    positive = sample(described.join(good, "doc_id"), good.count())
    return fit(positive, sample(described, described.count()), min(prior, 0.99)) if len(positive) else None


def score_quality(described: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id, score`` for every row of :func:`text_features`; 0.5 without a model."""
    if model is None:
        return described.select("doc_id", F.lit(0.5).alias("score"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                values = np.array(part.column(1).to_pylist()).reshape(-1, len(FEATURES))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(model.score(values))],
                                                 ["doc_id", "score"])

    kind = described.schema["doc_id"].dataType.simpleString()
    return described.select("doc_id", "features").mapInArrow(run, f"doc_id {kind}, score double")
