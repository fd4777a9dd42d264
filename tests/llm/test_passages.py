"""Repeated passages against a brute-force search over all windows; the texts are made up."""

from __future__ import annotations

import random
import re

from shelfledger.llm.substrings import WINDOW, remove_repeated_passages


def expected_words(texts: dict[int, str | None]) -> dict[int, list[str]]:
    words = {doc: re.findall(r"[^\x20\x09-\x0D]+", text or "") for doc, text in texts.items()}
    seen, kept = set(), {}
    for doc in sorted(words):
        starts = range(len(words[doc]) - WINDOW + 1)
        windows = [tuple(words[doc][i : i + WINDOW]) for i in starts]
        gone = {i + k for i, window in enumerate(windows) if window in seen for k in range(WINDOW)}
        kept[doc] = [word for i, word in enumerate(words[doc]) if i not in gone]
        seen.update(windows)
    return kept


def test_kept_words_equal_brute_force(spark):
    rng = random.Random(7)

    def some(n, vocabulary=400):
        return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]

    passages = [some(n) for n in (49, 50, 51, 90, 300)]
    texts = {0: None, 1: "", 2: " \n\t", 3: "one", 90: " ".join(["again"] * 180), 91: " ".join(["again"] * 70)}
    for doc in range(4, 64):
        parts = [some(rng.randrange(60))]
        for passage in rng.sample(passages, rng.randrange(4)):
            start = rng.choice([0, 0, rng.randrange(len(passage))])
            parts += [passage[start:], some(rng.choice([0, 1, 30]))]
        texts[doc] = rng.choice([" ", "\n", " \t "]).join(word for part in parts for word in part)
    texts[70] = texts[71] = texts[63]
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    found = {r["doc_id"]: r for r in remove_repeated_passages(docs).collect()}
    expected = expected_words(texts)
    assert {doc: row["text"].split() for doc, row in found.items()} == expected
    assert sum(row["n_removed"] for row in found.values()) > 1000
    assert all(row["n_words"] - row["n_removed"] == len(expected[doc]) for doc, row in found.items())
