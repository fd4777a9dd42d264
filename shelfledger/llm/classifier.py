"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its features and those of the lines next to it speak
for either, and neighbouring lines tend to agree. The forward-backward marginals
of all lines, weighted by length, give the bad share of a document, and a
logistic curve turns it into the probability that a rater marks it good.

Only documents carry labels, so all lines of a document start with its label.
After a first fit, lines of bad documents that look good get the label good, and
the field is fitted again: bad documents often open with ordinary text.

The fit runs on at most ``FIT_DOCUMENTS`` labelled documents of at most
``FIT_LINES`` lines; scoring covers all documents as a whole.

Defined results: texts without words get the base rate of good documents; rows
with a null label or id aren't learned from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bounds of the labelled sample that the model is fitted on.
FIT_DOCUMENTS, FIT_LINES = 1500, 60
SYMBOLS = "#*$%&|<>!{}~^=_\\"


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features of each line with a word, and the lines' lengths."""
    rows, lengths = [], []
    for line in (text or "").split("\n"):
        words = line.split()
        if not words:
            continue
        n = len(words)
        symbols = sum(map(line.count, SYMBOLS))
        rows.append((
            1.0,
            min(symbols / n, 3.0),
            line.count("|") / n,
            float(line.isupper()),
            len(set(words)) / n,
            sum(map(str.__eq__, words, words[1:])) / n,
            min(len(line) / n, 20.0) / 10,
            min(n, 50) / 50,
            sum(w.islower() for w in words) / n,
        ))
        lengths.append(len(line))
    return np.array(rows, dtype=np.float64).reshape(-1, 9), np.array(lengths, dtype=np.float64)


def with_neighbours(features: np.ndarray) -> np.ndarray:
    """Each line's features, then those of the line before and after."""
    none = np.zeros((1, features.shape[1]))
    return np.hstack([features, np.vstack([none, features[:-1]]), np.vstack([features[1:], none])])


def marginals(scores: np.ndarray, agree: float) -> np.ndarray:
    """Probability of good for each line (last axis) by forward-backward.

    ``scores`` is the log odds of good from the features, ``agree`` what two
    neighbours with the same label add. Messages are log odds as well.
    """
    def passed(odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(odds + agree, 0.0) - np.logaddexp(odds, agree)

    forward, backward = np.zeros_like(scores), np.zeros_like(scores)
    for t in range(1, scores.shape[-1]):
        forward[..., t] = passed(forward[..., t - 1] + scores[..., t - 1])
        backward[..., -t - 1] = passed(backward[..., -t] + scores[..., -t])
    return 1 / (1 + np.exp(-np.clip(forward + scores + backward, -50, 50)))


@dataclass(frozen=True)
class Model:
    """Weights of the line features, of agreement, and of the logistic curve."""

    weights: np.ndarray
    agree: float
    intercept: float
    slope: float
    base_rate: float

    def score(self, text: str | None) -> float:
        features, lengths = line_features(text)
        if not len(lengths):
            return self.base_rate
        good = marginals(with_neighbours(features) @ self.weights, self.agree)
        return float(1 / (1 + np.exp(-self.intercept + self.slope * (1 - good) @ lengths / lengths.sum())))


def _fit_field(x: np.ndarray, labels: np.ndarray, real: np.ndarray, rounds: int = 150) -> tuple[np.ndarray, float]:
    """Gradient ascent (Adam) on the likelihood. ``x``: document, line, feature.

    The gradient is what the labels show less what the field expects, of the
    features of good lines and of agreeing neighbours.
    """
    theta, mean, square = np.zeros(x.shape[2] + 1), 0.0, 0.0
    both = real[:, 1:] & real[:, :-1]
    shown = ((labels[:, 1:] == labels[:, :-1]) & both).sum()
    for step in range(1, rounds + 1):
        weights, agree = theta[:-1], theta[-1]
        scores = np.where(real, x @ weights, 0.0)
        good = marginals(scores, agree)
        # Expected agreement by the derivative of the neighbours' joint odds.
        a, b = good[:, :-1], good[:, 1:]
        expected = ((a * b + (1 - a) * (1 - b)) * both).sum()
        slope = np.append(np.einsum("dl,dlf->f", (labels - good) * real, x), 0.2 * (shown - expected)) / real.sum() - 1e-4 * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        theta = theta + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        theta[-1] = np.clip(theta[-1], 0.0, 4.0)
    return theta[:-1], float(theta[-1])


def fit(documents: list[tuple[str | None, int]]) -> Model:
    """Fit on texts with label 1 (good) or 0 (bad)."""
    read = [(*line_features(text), label) for text, label in documents]
    read = [r for r in read if 0 < len(r[1]) <= FIT_LINES]
    if len({r[2] for r in read}) < 2:
        rate = float(np.mean([label for _, label in documents])) if documents else 0.5
        return Model(np.zeros(27), 0.0, 0.0, 0.0, rate)
    longest = max(len(r[1]) for r in read)
    x = np.zeros((len(read), longest, 27))
    lengths, truth = np.zeros((len(read), longest)), np.array([r[2] for r in read], dtype=np.float64)
    for i, (features, sizes, _) in enumerate(read):
        x[i, : len(sizes)], lengths[i, : len(sizes)] = with_neighbours(features), sizes
    real = lengths > 0
    labels = np.repeat(truth[:, None], longest, axis=1)
    for _ in range(2):
        weights, agree = _fit_field(x, labels, real)
        good = marginals(np.where(real, x @ weights, 0.0), agree)
        labels = np.where((truth[:, None] == 0) & (good > 0.5), 1.0, truth[:, None])
    bad_share = ((1 - good) * lengths).sum(axis=1) / lengths.sum(axis=1)
    curve = np.array([2.0, 5.0])
    for _ in range(3000):
        p = 1 / (1 + np.exp(-np.clip(curve[0] - curve[1] * bad_share, -50, 50)))
        curve += 2.0 * np.array([(truth - p).mean(), -((truth - p) * bad_share).mean()])
    return Model(weights, agree, float(curve[0]), float(curve[1]), float(truth.mean()))


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int = FIT_DOCUMENTS) -> list[tuple[str | None, int]]:
    """Up to ``size`` documents with their label, chosen by a digest of their id.

    One id in five is held out for measuring: those whose crc32 is divisible by 5.
    """
    usable = labels.filter("doc_id is not null and quality is not null").filter(~held_out(F.col("doc_id")))
    chosen = usable.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(size)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").limit(2 * size)
    return [(row["text"], int(row["quality"])) for row in rows.select("text", "quality").toLocalIterator()]


def held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % 5 == 0


def with_quality(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``score``, the probability that the text is good, which replaces one of that name."""
    docs = docs.drop("score")
    columns = docs.columns

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([model.score(text.as_py()) for text in batch.column("text")], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*columns, "score"])

    return docs.mapInArrow(scored, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))
