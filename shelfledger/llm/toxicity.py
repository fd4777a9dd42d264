"""Toxicity from a factorization machine over hashed terms.

A text's terms are its distinct words and their beginnings, lower-cased and
hashed into buckets. Every bucket has a weight, and a few factors whose products
give each pair of terms a weight too. So an insult can count for more beside the
mention of a group than either does alone, which weights of single terms miss.

The machine is fitted on at most ``FIT_PER_CLASS`` labelled documents of each
label with at most ``FIT_TERMS`` terms; only their bucket numbers reach the
driver. Scoring reads every text as a whole.

Defined results: null and empty texts, and texts without letters, score the share
of toxic documents; labels that are null or aren't 0 or 1 are left out; repeated
rows score alike. ``score`` replaces a column of that name.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bounds of the labelled sample that the machine is fitted on.
FIT_PER_CLASS, FIT_TERMS = 6000, 4000
BUCKETS, FACTORS = 1 << 17, 4
#: Characters of a word's beginning that count as a term of their own.
BEGINNING = (5, 7)

_LETTERS = re.compile(r"[^\W\d_]+")


def term_buckets(text: str | None) -> np.ndarray:
    """Buckets of the distinct terms of a text, ascending."""
    words = set(_LETTERS.findall((text or "").lower()))
    words |= {word[:n] + "*" for word in words for n in BEGINNING if len(word) > n}
    found = {zlib.crc32(word.encode("utf-8", "replace")) % BUCKETS for word in words}
    return np.array(sorted(found), dtype=np.int32)


@dataclass(frozen=True)
class Machine:
    """Intercept, a weight per bucket, and factors per bucket."""

    intercept: float
    weights: np.ndarray
    factors: np.ndarray
    base_rate: float

    def odds(self, terms: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Log odds of being toxic of documents whose terms begin at ``starts``."""
        sums, squares = self._pairs(terms, starts)
        return self.intercept + np.add.reduceat(self.weights[terms], starts) + 0.5 * (sums**2 - squares).sum(axis=1)

    def _pairs(self, terms: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        factors = self.factors[terms]
        return np.add.reduceat(factors, starts), np.add.reduceat(factors**2, starts)

    def score(self, text: str | None) -> float:
        terms = term_buckets(text)
        return float(_logistic(self.odds(terms, np.zeros(1, dtype=np.int64)))[0]) if len(terms) else self.base_rate


def _logistic(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def slopes(machine: Machine, terms: np.ndarray, starts: np.ndarray, toxic: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Derivatives of the log loss by intercept, weights and factors."""
    sizes = np.diff(np.append(starts, len(terms)))
    excess = _logistic(machine.odds(terms, starts)) - toxic
    each = np.repeat(excess, sizes)
    others = np.repeat(machine._pairs(terms, starts)[0], sizes, axis=0) - machine.factors[terms]
    by_factor = [np.bincount(terms, each * others[:, f], BUCKETS) for f in range(machine.factors.shape[1])]
    return float(excess.sum()), np.bincount(terms, each, BUCKETS), np.stack(by_factor, axis=1)


def telling_terms(documents: list[np.ndarray], toxic: np.ndarray, deviation: float = 4.0) -> np.ndarray:
    """Whether each bucket is commoner or rarer among toxic documents than chance explains."""
    total = np.bincount(np.concatenate(documents), minlength=BUCKETS)
    among = np.bincount(np.concatenate([terms for terms, label in zip(documents, toxic, strict=True) if label]), minlength=BUCKETS)
    expected = total * toxic.mean()
    return np.abs(among - expected) > deviation * np.sqrt(expected * (1 - toxic.mean()) + 1)


def fit(documents: list[np.ndarray], toxic: np.ndarray, base_rate: float, rounds: int = 30, batch: int = 250, decay: float = 1e-3) -> Machine:
    """Fit by stochastic gradient descent, with steps that shrink per value (AdaGrad).

    Only telling terms take part, so that chance finds in a small sample don't.
    ``base_rate`` is the share of toxic documents at large; the sample may hold
    another, for which the intercept is corrected.
    """
    values = (0.0, np.zeros(BUCKETS), np.zeros((BUCKETS, FACTORS)))
    if len(set(toxic.tolist())) < 2:
        return Machine(float(np.log(base_rate / (1 - base_rate))), *values[1:], base_rate)
    random, share = np.random.default_rng(7), toxic.mean()
    telling = telling_terms(documents, toxic)
    documents = [terms[telling[terms]] for terms in documents]
    some = np.array([len(terms) > 0 for terms in documents])
    documents, toxic = [terms for terms in documents if len(terms)], toxic[some]
    values[2][telling] = random.normal(0, 0.01, (int(telling.sum()), FACTORS))
    seen = tuple(np.zeros_like(value) + 1e-5 for value in values)
    for _ in range(rounds):
        order = random.permutation(len(documents))
        for chosen in np.array_split(order, max(1, len(order) // batch)) if len(order) else ():
            parts = [documents[i] for i in chosen]
            starts = np.cumsum([0, *map(len, parts[:-1])])
            slope = slopes(Machine(*values, base_rate), np.concatenate(parts), starts, toxic[chosen])
            slope = tuple(s / len(parts) + decay * value for s, value in zip(slope, values, strict=True))
            seen = tuple(total + s**2 for total, s in zip(seen, slope, strict=True))
            values = tuple(value - rate * s / np.sqrt(total) for value, s, total, rate in zip(values, slope, seen, (0.1, 0.1, 0.02), strict=True))
    shift = np.log(base_rate / (1 - base_rate)) - np.log(share / (1 - share))
    return Machine(float(values[0] + shift), *values[1:], base_rate)


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> Machine:
    """Fit on ``docs`` (``doc_id, text``) that have a row in ``labels`` (``doc_id, toxic``).

    Documents are chosen by a digest of their id, each label's apart.
    """
    usable = labels.filter("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counts = {row["toxic"]: row["count"] for row in usable.groupBy("toxic").count().collect()}
    base_rate = (counts.get(1, 0) + 0.5) / (sum(counts.values()) + 1)
    parts = [usable.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_PER_CLASS) for label in (0, 1)]
    chosen = F.broadcast(parts[0].union(parts[1]))
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("toxic", "text")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [term_buckets(text.as_py()) for text in batch.column("text")]
            fits = [0 < len(found) <= FIT_TERMS for found in terms]
            names = {"toxic": batch.column("toxic"), "terms": pa.array(terms, pa.list_(pa.int32()))}
            yield pa.RecordBatch.from_pydict(names).filter(pa.array(fits, pa.bool_()))

    sample = rows.mapInArrow(read, "toxic int, terms array<int>").toArrow()
    documents = [terms.values.to_numpy() for terms in sample.column("terms")]
    return fit(documents, sample.column("toxic").to_numpy().astype(np.float64), base_rate)


def with_toxicity(docs: DataFrame, machine: Machine) -> DataFrame:
    """``docs`` with ``score``, the probability that the text is toxic."""
    docs = docs.drop("score")
    model = docs.sparkSession.sparkContext.broadcast(machine)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([model.value.score(text.as_py()) for text in batch.column("text")], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, "score"])

    return docs.mapInArrow(scored, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))
