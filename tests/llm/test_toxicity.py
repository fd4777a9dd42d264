"""The factorization machine: its derivatives, held-out accuracy, and odd rows.
All texts, insults included, are made up for these tests."""

from __future__ import annotations

import random

import numpy as np

from shelfledger.llm.toxicity import BUCKETS, FACTORS, Machine, _logistic, fit_on_labels, slopes, term_buckets, with_toxicity

PLAIN = [f"plain{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(200)]


def test_slopes_are_the_derivatives_of_the_loss():
    random_ = np.random.default_rng(3)
    documents = [np.array([1, 4, 9]), np.array([4]), np.array([2, 9])]
    terms, starts, toxic = np.concatenate(documents), np.array([0, 3, 4]), np.array([1.0, 0.0, 1.0])
    weights, factors = random_.normal(size=BUCKETS), random_.normal(size=(BUCKETS, FACTORS))

    def loss(intercept, weights, factors):
        p = _logistic(Machine(intercept, weights, factors, 0.5).odds(terms, starts))
        return -(toxic * np.log(p) + (1 - toxic) * np.log(1 - p)).sum()

    by_intercept, by_weights, by_factors = slopes(Machine(0.2, weights, factors, 0.5), terms, starts, toxic)
    step = 1e-5
    assert abs((loss(0.2 + step, weights, factors) - loss(0.2, weights, factors)) / step - by_intercept) < 1e-3
    moved = weights.copy()
    moved[9] += step
    assert abs((loss(0.2, moved, factors) - loss(0.2, weights, factors)) / step - by_weights[9]) < 1e-3
    moved = factors.copy()
    moved[4, 1] += step
    assert abs((loss(0.2, weights, moved) - loss(0.2, weights, factors)) / step - by_factors[4, 1]) < 1e-3


def test_a_pair_of_terms_can_count_where_neither_does_alone(spark):
    random_ = random.Random(4)
    rows = []
    for i in range(1600):
        insult, group = i % 2, i // 2 % 2
        words = random_.sample(PLAIN, 8) + ["dunce"] * insult + ["neighbours"] * group
        rows.append((i, " ".join(words), insult * group))
    texts = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    machine = fit_on_labels(texts.select("doc_id", "text"), texts.filter("doc_id < 1200").select("doc_id", "toxic"))
    scored = with_toxicity(texts.filter("doc_id >= 1200"), machine).collect()
    assert sum((row["score"] >= 0.5) == bool(row["toxic"]) for row in scored) >= 0.97 * len(scored)


def test_odd_rows_get_the_base_rate(spark):
    rows = [(1, None, 0.5, "a"), (2, "", 0.5, "a"), (3, "123 ...", 0.5, "a"), (3, "123 ...", 0.5, "a"), (4, "word " * 300_000, 0.5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double, toxic string")
    labels = spark.createDataFrame([(1, None), (None, 1), (4, 7)], "doc_id long, toxic int")
    scored = with_toxicity(docs, fit_on_labels(docs, labels))
    assert scored.columns == ["doc_id", "text", "toxic", "score"]
    assert {row["score"] for row in scored.filter("doc_id < 4").collect()} == {0.5} and scored.count() == 5
    assert with_toxicity(docs.limit(0), fit_on_labels(docs.limit(0), labels.limit(0))).count() == 0
    assert len(term_buckets("Word word WORD")) == 1
