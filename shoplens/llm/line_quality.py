"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad; its features and those of the lines beside it speak
for one or the other, and neighbouring lines tend to agree.  The forward-backward
algorithm gives each line's probability of being good.  Weighted by line length,
these make up the document's quality, which a logistic curve turns into the
probability of a positive label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import NEWLINE, find_words, repeated, slices

#: The model is fitted on at most this many labelled documents, chosen by a hash of their id.
TRAINING_DOCUMENTS = 4000
#: While fitting, longer documents are cut into chains of this many lines; scoring always uses whole documents.
TRAINING_CHAIN = 64
STEPS, RATE, DECAY = 250, 0.08, 1e-3

_CLASSES = [np.isin(np.arange(256), list(c)) for c in (
    b"#*$%&|<>", b"!?", b"0123456789", b".,;:", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"{}[]()=_/\\@~^+\"'")]


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and lengths of all lines that are not empty, and where each text's lines begin."""
    lines, words = find_words(data, offsets, NEWLINE), find_words(data, offsets)
    size = lines.end - lines.start
    columns = []
    for flags in _CLASSES:
        sums = np.concatenate([[0], np.cumsum(flags[data])])
        columns.append((sums[lines.end] - sums[lines.start]) / np.maximum(size, 1))
    bounds = np.searchsorted(words.start, np.append(lines.start, len(data)))
    n = np.diff(bounds)
    again = np.concatenate([[0], np.cumsum(repeated(words.hashes(), bounds)[1])])
    columns += [np.diff(again[bounds]) / np.maximum(n, 1), np.log1p(n), size / np.maximum(n, 1) / 8, repeated(lines.hashes(), lines.first)[1]]
    own = np.stack(columns, 1).astype(np.float64) if len(size) else np.zeros((0, len(columns)))
    inner = np.ones(len(size) + 1, bool)
    inner[lines.first] = False  # no neighbour across texts
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before *= inner[:-1, None]
    after *= inner[1:, None]
    return np.concatenate([own, before, after, inner[:-1, None], inner[1:, None]], 1), size, lines.first


def marginals(scores: np.ndarray, bounds: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and the expected number of each transition.

    ``scores`` speak for good over bad, chain after chain; all chains advance together.
    """
    size = np.diff(bounds)
    order = np.argsort(-size, kind="stable")
    start, size = bounds[:-1][order], size[order]
    longest = int(size[0]) if len(size) else 0
    active = np.searchsorted(-size, -np.arange(longest), "left")  # chains with more than t lines
    weight = np.stack([np.ones(len(scores)), np.exp(np.clip(scores, -30, 30))], 1)
    step = np.exp(transitions)
    ahead, back, moves = np.empty((len(scores), 2)), np.ones((len(scores), 2)), np.zeros((2, 2))
    for t in range(longest):
        at = start[:active[t]] + t
        now = weight[at] * (ahead[at - 1] @ step if t else 1.0)
        ahead[at] = now / now.sum(1, keepdims=True)
    for t in range(longest - 2, -1, -1):
        at = start[:active[t + 1]] + t
        later = weight[at + 1] * back[at + 1]
        pair = ahead[at][:, :, None] * step * later[:, None, :]
        moves += (pair / pair.sum((1, 2), keepdims=True)).sum(0)
        now = later @ step.T
        back[at] = now / now.sum(1, keepdims=True)
    both = ahead * back
    return both[:, 1] / both.sum(1), moves


@dataclass
class LineModel:
    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray
    curve: tuple[float, float] = (1.0, 0.0)

    def quality(self, features: np.ndarray, length: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Length-weighted share of good lines of each text; 0 without lines."""
        if not len(features):
            return np.zeros(len(first) - 1)
        scores = np.append((features - self.center) / self.scale, np.ones((len(features), 1)), 1) @ self.weights
        good, _ = marginals(scores, first, self.transitions)
        sums = np.concatenate([[[0, 0]], np.cumsum(np.stack([good * length, length], 1), 0)])
        total = np.diff(sums[first], axis=0)
        return total[:, 0] / np.maximum(total[:, 1], 1)

    def score(self, features: np.ndarray, length: np.ndarray, first: np.ndarray) -> np.ndarray:
        slope, shift = self.curve
        return 1 / (1 + np.exp(-(slope * self.quality(features, length, first) + shift)))


def fit(features: np.ndarray, length: np.ndarray, first: np.ndarray, labels: np.ndarray) -> LineModel:
    """Maximum likelihood with each line labelled as its document, then the curve from quality to label."""
    center, scale = features.mean(0), features.std(0) + 1e-6
    x = np.append((features - center) / scale, np.ones((len(features), 1)), 1)
    y = np.repeat(labels, np.diff(first)).astype(np.float64)
    chains = np.unique(np.concatenate([first, *(np.arange(a, b, TRAINING_CHAIN) for a, b in zip(first, first[1:]))]))
    inner = np.ones(len(y), bool)
    inner[chains[:-1]] = False
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[:-1][inner[1:]].astype(int), y[1:][inner[1:]].astype(int)), 1)
    theta = np.zeros(x.shape[1] + 4)
    slope, square = np.zeros_like(theta), np.zeros_like(theta)
    for k in range(1, STEPS + 1):
        good, moves = marginals(x @ theta[:-4], chains, theta[-4:].reshape(2, 2))
        gradient = np.concatenate([x.T @ (y - good), (seen - moves).ravel()]) / len(y) - DECAY * theta
        slope, square = 0.9 * slope + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        theta += RATE * (slope / (1 - 0.9 ** k)) / (np.sqrt(square / (1 - 0.99 ** k)) + 1e-8)
    model = LineModel(center, scale, theta[:-4], theta[-4:].reshape(2, 2))
    q = np.stack([model.quality(features, length, first), np.ones(len(labels))], 1)
    curve = np.zeros(2)
    for _ in range(50):  # Newton steps of a ridge logistic regression
        p = 1 / (1 + np.exp(-q @ curve))
        curve += np.linalg.solve((q.T * (p * (1 - p))) @ q + 1e-2 * np.eye(2), q.T @ (labels - p) - 1e-2 * curve)
    model.curve = float(curve[0]), float(curve[1])
    return model


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", usable: Column | None = None) -> LineModel:
    """Fit the model on up to ``TRAINING_DOCUMENTS`` labelled documents for which ``usable`` holds.

    Rows without id or label are ignored; of several labels for one document the largest counts.
    """
    rows = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).where(F.lit(True) if usable is None else usable)
    sample = (rows.groupBy(F.col("doc_id").alias("labelled")).agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("labelled"), "labelled").limit(TRAINING_DOCUMENTS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slices(batch, "text"):
                x, length, first = line_features(data, offsets)
                cut = lambda a: [a[i:j].ravel() for i, j in zip(first, first[1:])]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("label"), pa.array(cut(x), pa.list_(pa.float64())), pa.array(cut(length), pa.list_(pa.int64()))],
                                                 ["doc_id", "label", "features", "length"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(sample), F.col("doc_id") == F.col("labelled"))
    found = (texts.select("doc_id", "label", "text").mapInArrow(run, "doc_id long, label int, features array<double>, length array<long>")
             .toPandas().sort_values("doc_id", kind="stable"))
    found = found[found["length"].str.len() > 0]
    if found["label"].nunique() < 2:
        raise ValueError("fitting needs documents with lines of both labels")
    length = np.concatenate(found["length"].to_list())
    first = np.concatenate([[0], np.cumsum(found["length"].str.len())])
    return fit(np.concatenate(found["features"].to_list()).reshape(len(length), -1), length, first, found["label"].to_numpy())


def score(docs: DataFrame, model: LineModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely good) of every document, over its whole text.

    Null and empty texts have no good line and get the lowest score.  Only the text is looked at.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(shipped.value.score(*line_features(data, offsets)))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")
