"""Quality scores from a linear support vector model on naive-Bayes-scaled n-gram indicators.

Features say which byte pairs, byte triples and runs of repeated words a text
has at all. Each indicator is scaled by the log ratio of its frequency among
good and bad texts, and a linear model with hinge loss is fitted to the scaled
indicators by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradescreen.llm.text import string_buffers, word_hashes

SAMPLE_ROWS = 4000
"""Labelled documents the model is fitted to."""
BUCKETS = 1 << 16
REPEATS = 8
FEATURES = 2 * BUCKETS + REPEATS


@dataclass
class QualityModel:
    """Weights per indicator, and the logistic curve that turns margins into scores."""

    weights: np.ndarray
    slope: float
    offset: float

    def score(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -500, 500)))


def indicators(texts: pa.Array) -> Iterator[np.ndarray]:
    """Numbers of the n-grams each text has; none for null and empty texts."""
    data, offsets = string_buffers(texts)
    words, bounds = word_hashes(texts)
    marks = np.zeros(FEATURES, bool)
    for i in range(len(texts)):
        own = data[offsets[i]:offsets[i + 1]].astype(np.uint32)
        marks[own[:-1] << 8 | own[1:]] = True
        triples = own[:-2] << 16 | own[1:-1] << 8 | own[2:]
        marks[BUCKETS + (triples * np.uint32(0x9E3779B1) >> np.uint32(16))] = True
        spoken = words[bounds[i]:bounds[i + 1]]
        same = spoken[1:] == spoken[:-1]
        for length in range(REPEATS):  # a word said length + 2 times in a row
            if not same.any():
                break
            marks[2 * BUCKETS + length] = True
            same = same[1:] & same[:-1]
        found = np.flatnonzero(marks)
        marks[found] = False
        yield found


def fit_hinge_model(rows: list[np.ndarray], signs: np.ndarray, scales: np.ndarray, cost: float = 1.0,
                    passes: int = 10) -> np.ndarray:
    """Dual coordinate descent for a linear model with hinge loss; returns weights of the plain indicators."""
    weights, duals = np.zeros(len(scales)), np.zeros(len(rows))
    norms = np.array([np.square(scales[row]).sum() for row in rows]) + 1e-9
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            own = scales[rows[i]]
            gradient = signs[i] * (weights[rows[i]] @ own) - 1
            dual = min(max(duals[i] - gradient / norms[i], 0.0), cost)
            weights[rows[i]] += (dual - duals[i]) * signs[i] * own
            duals[i] = dual
    return weights * scales


def _fit_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through held-back margins, by Newton steps."""
    inputs, curve = np.stack([margins, np.ones(len(margins))], axis=1), np.array([1.0, 0.0])
    for _ in range(30):
        score = 1 / (1 + np.exp(-np.clip(inputs @ curve, -30, 30)))
        slope = inputs.T @ (good - score) - 1e-2 * curve
        bend = (inputs * (score * (1 - score))[:, None]).T @ inputs + 1e-2 * np.eye(2)
        curve = curve + np.linalg.solve(bend, slope)
    return float(max(curve[0], 1e-3)), float(curve[1])


def train_quality_model(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit a model to at most ``rows`` labelled documents, picked by a hash of the id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; rows with null are
    left out). A fifth of the sample is held back to fit the curve. Without
    labels of both kinds the model gives every text the share of good labels.
    """
    known = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality").dropDuplicates(["doc_id"])
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [row.astype(np.int32).tobytes() for row in indicators(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(found, pa.binary())],
                                             ["doc_id", "quality", "found"])

    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .select(F.col("doc_id").cast("long"), "text", F.col("quality").cast("int"))
              .mapInArrow(describe, "doc_id long, quality int, found binary").toPandas().sort_values("doc_id"))
    features = [np.frombuffer(row, np.int32) for row in sample.found]
    good = sample.quality.to_numpy() == 1
    if not good.any() or good.all():
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(FEATURES), 1.0, float(np.log(share / (1 - share))))
    counts = np.ones((2, FEATURES))
    for row, kind in zip(features, good.astype(int)):
        counts[kind, row] += 1
    scales = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    signs = np.where(good, 1.0, -1.0)
    fitted = np.arange(len(good)) % 5 > 0
    weights = fit_hinge_model([f for f, own in zip(features, fitted) if own], signs[fitted], scales)
    margins = np.array([weights[f].sum() for f, own in zip(features, fitted) if not own])
    slope, offset = _fit_curve(margins, good[~fitted])
    return QualityModel(weights, slope, offset)


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` on) per row.

    Needs ``doc_id`` and ``text``; other columns are ignored. Whole texts are
    scored. Null and empty texts have no n-grams and get the score of the
    model's offset alone.
    """
    sent = docs.sparkSession.sparkContext.broadcast((model.weights, model.slope, model.offset))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = QualityModel(*sent.value)
        for batch in batches:
            scores = own.score(np.array([own.weights[found].sum() for found in indicators(batch.column(1))]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array((scores >= threshold).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, score double, predicted int")
