"""Quality of documents by a linear-chain conditional random field over their lines.

Every line is good or bad. How its characters and words look, and how those
of the lines before and after look, speak for either; a line also tends to
be what its neighbour is. Forward-backward passes give each line's
probability of being good, and their mean, weighted by length, becomes the
document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.common import labelled_sample, texts

_CLASSES = np.zeros(256, np.uint8)
for _class, _bytes in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\n", b".,;:'\"()?-"), start=1):
    _CLASSES[list(_bytes)] = _class
_CLASSES[[b for b in range(33, 127) if not chr(b).isalnum() and not _CLASSES[b]]] = 5


@dataclass
class Lines:
    """The lines of some documents: features, how many each document has, and their lengths in bytes."""

    features: np.ndarray
    per_doc: np.ndarray
    length: np.ndarray


def line_features(documents: list[str]) -> Lines:
    blob = np.frombuffer(("\n".join(documents) + "\n").encode(), np.uint8)
    ends = np.flatnonzero(blob == 10)
    starts = np.r_[0, ends[:-1] + 1]
    kinds = _CLASSES[blob]
    upper, digit, space, stop, sign = (np.add.reduceat(kinds == k, starts, dtype=np.int64) for k in range(1, 6))
    length = ends - starts + 1
    words, distinct, again, per_doc = [], [], [], np.array([t.count("\n") + 1 for t in documents])
    for text in documents:
        seen: set[str] = set()
        for line in text.split("\n"):
            parts = line.split()
            words.append(len(parts))
            distinct.append(len(set(parts)))
            again.append(line in seen)
            seen.add(line)
    words = np.maximum(np.array(words), 1)
    visible = np.maximum(length - space, 1)
    own = np.column_stack(
        [
            np.log1p(length) / 5,
            upper / visible,
            digit / visible,
            stop / visible,
            sign / visible,
            visible / words / 10,
            (1 - np.array(distinct) / words) * np.minimum(words / 10, 1),
            np.array(again, float),
        ]
    )
    first = np.cumsum(per_doc) - per_doc
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first] = 0
    after[first + per_doc - 1] = 0
    return Lines(np.column_stack([own, before, after, np.ones(len(own))]), per_doc, length)


def forward_backward(emission: np.ndarray, transition: np.ndarray, per_doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and the expected transitions (2 x 2) over all documents.

    ``emission`` is a line's log-odds of good by its features alone. All
    documents advance together, one line a step.
    """
    potential = np.column_stack([np.ones(len(emission)), np.exp(np.clip(emission, -30, 30))])
    move = np.exp(transition)
    order = np.argsort(-per_doc, kind="stable")
    first = (np.cumsum(per_doc) - per_doc)[order]
    active = [int(k) for k in np.searchsorted(-per_doc[order], -np.arange(per_doc.max(initial=0)), "left")]
    forward, backward = potential.copy(), np.ones_like(potential)
    forward /= forward.sum(1, keepdims=True)
    for t in range(1, len(active)):
        at = first[: active[t]] + t
        f = (forward[at - 1] @ move) * potential[at]
        forward[at] = f / f.sum(1, keepdims=True)
    expected = np.zeros((2, 2))
    for t in range(len(active) - 1, 0, -1):
        at = first[: active[t]] + t
        ahead = potential[at] * backward[at]
        b = ahead @ move.T
        backward[at - 1] = b / b.sum(1, keepdims=True)
        pair = forward[at - 1][:, :, None] * move * ahead[:, None, :]
        expected += (pair / pair.sum((1, 2), keepdims=True)).sum(0)
    both = forward * backward
    return both[:, 1] / both.sum(1), expected


@dataclass
class QualityModel:
    """Weights of the field, and how a document's mean turns into a score."""

    weights: np.ndarray
    transition: np.ndarray
    slope: float = 1.0
    bias: float = 0.0

    def log_odds(self, lines: Lines) -> np.ndarray:
        """Log-odds of each document's length-weighted mean probability."""
        good, _ = forward_backward(lines.features @ self.weights, self.transition, lines.per_doc)
        first = np.cumsum(lines.per_doc) - lines.per_doc
        mean = np.add.reduceat(good * lines.length, first) / np.add.reduceat(lines.length, first)
        mean = np.clip(mean, 1e-4, 1 - 1e-4)
        return np.log(mean / (1 - mean))

    def score(self, documents: list[str]) -> np.ndarray:
        if not documents:
            return np.zeros(0)
        return 1 / (1 + np.exp(-(self.slope * self.log_odds(line_features(documents)) + self.bias)))


def _fit_field(lines: Lines, labels: np.ndarray, model: QualityModel, steps: int) -> None:
    """Raise the likelihood of the line labels by Adam."""
    inside = np.ones(len(labels), bool)
    inside[np.cumsum(lines.per_doc) - lines.per_doc] = False
    at = np.flatnonzero(inside)
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[at - 1].astype(int), labels[at].astype(int)), 1)
    theta = np.r_[model.weights, model.transition.ravel()]
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        good, expected = forward_backward(lines.features @ theta[:-4], theta[-4:].reshape(2, 2), lines.per_doc)
        gradient = np.r_[lines.features.T @ (labels - good), (seen - expected).ravel()] / len(labels) - 1e-4 * theta
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        theta = theta + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    model.weights, model.transition = theta[:-4], theta[-4:].reshape(2, 2)


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 4_000, steps: int = 120) -> QualityModel:
    """Fit on at most ``sample`` labelled documents outside the held-out third.

    Only documents are labelled. Lines first take the label of their
    document; then lines of bad documents that the field finds good are
    relabelled, and it is fitted again. With one label or none among the
    documents, every score is that label's share.
    """

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lines = line_features(batch["text"].tolist()) if len(batch) else None
            if lines:
                cuts = np.cumsum(lines.per_doc)[:-1]
                rows = [x.ravel().tolist() for x in np.split(lines.features, cuts)]
                yield pd.DataFrame({"y": batch["y"], "features": rows, "length": [x.tolist() for x in np.split(lines.length, cuts)]})

    rows = labelled_sample(docs, labels, "quality", sample).select("text", "y")
    fit = rows.mapInPandas(features, "y double, features array<double>, length array<long>").toPandas()
    y = fit["y"].to_numpy()
    width = line_features([""]).features.shape[1]
    model = QualityModel(np.zeros(width), np.zeros((2, 2)))
    if len(set(y)) < 2:
        share = (y.sum() + 1) / (len(y) + 2)
        model.slope, model.bias = 0.0, float(np.log(share / (1 - share)))
        return model
    lines = Lines(np.concatenate(fit["features"]).reshape(-1, width), fit["length"].map(len).to_numpy(), np.concatenate(fit["length"]))
    own = np.repeat(y, lines.per_doc)
    _fit_field(lines, own, model, steps)
    good, _ = forward_backward(lines.features @ model.weights, model.transition, lines.per_doc)
    _fit_field(lines, np.where((own == 0) & (good > 0.8), 1.0, own), model, steps)
    x = model.log_odds(lines)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(model.slope * x + model.bias, -30, 30)))
        w = p * (1 - p)
        gradient = np.array([((p - y) * x).sum() + 0.1 * model.slope, (p - y).sum() + 0.1 * model.bias])
        curve = np.array([[(w * x * x).sum() + 0.1, (w * x).sum()], [(w * x).sum(), w.sum() + 0.1]])
        step = np.clip(np.linalg.solve(curve, gradient), -2, 2)
        model.slope, model.bias = float(model.slope - step[0]), float(model.bias - step[1])
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and ``predicted`` for every whole document.

    Null and empty texts are one empty line and are scored like any other;
    repeated rows are scored each; further columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit_quality(docs, labels))
    score = F.pandas_udf(lambda t: pd.Series(shared.value.score(t.tolist())), "double")
    scored = texts(docs).select("doc_id", score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
