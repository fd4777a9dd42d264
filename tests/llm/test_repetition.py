"""Runs and Lyndon words against their definitions, on small made-up sequences."""

from __future__ import annotations

import random

from shelfledger.llm.repetition import LEAST_PERIODS, LEAST_WORDS, collapse_runs, lyndon_lengths


def longest_lyndon(ids: list[int], start: int) -> int:
    words = [ids[start:end] for end in range(start + 1, len(ids) + 1)]
    return max(len(w) for w in words if all(w < w[k:] for k in range(1, len(w))))


def runs_by_definition(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // LEAST_PERIODS + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(LEAST_WORDS, LEAST_PERIODS * period):
                    found.setdefault((start, end - start), period)  # the smallest period comes first
                start = end - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_groups_give_the_longest_lyndon_words():
    random_ = random.Random(1)
    for _ in range(400):
        ids = random_.choices(range(3), k=random_.randrange(1, 12))
        ids = [sorted(set(ids)).index(i) for i in ids]
        assert lyndon_lengths(ids).tolist() == [longest_lyndon(ids, i) for i in range(len(ids))]


def test_runs_are_found_and_cut_to_one_period(spark):
    random_, texts = random.Random(2), {}
    for i in range(120):
        words = random_.choices("abcdefgh", k=5)
        while len(words) < 90:
            root = random_.choices("ab" if i % 2 else "abcdefgh", k=random_.randrange(1, 12))
            words += (root * 12)[: random_.randrange(1, 60)]
        texts[i] = words
    rows = [(i, "  ".join(words) + "\n", "x") for i, words in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    for row in collapse_runs(docs).collect():
        words = texts[row["doc_id"]]
        runs = runs_by_definition(words)
        assert [tuple(run) for run in row["runs"]] == runs
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row["text"] == " ".join(w for i, w in enumerate(words) if i not in gone) and row["n_words"] == len(words)


def test_odd_texts(spark):
    long = "one two three " * 100_000
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "a\u00a0b c"), (5, long), (5, long)]
    got = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r["text"], r["n_words"]) for r in got[:4]] == [("", 0), ("", 0), ("", 0), ("a\u00a0b c", 2)]
    assert [(r["text"], [tuple(run) for run in r["runs"]]) for r in got[4:]] == [("one two three", [(0, 300_000, 3)])] * 2
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
