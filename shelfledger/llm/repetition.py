"""Stretches of a text that repeat themselves with a fixed period.

A run is a stretch of words in which every word equals the one a period before it,
that no neighbouring word continues. Every run holds a Lyndon word of its period's
length, one that is smaller than all of its own endings, under one of two opposite
orders of the vocabulary. So the longest Lyndon words starting at each place, under
both orders, are the candidates (Bannai et al., The "Runs" Theorem), and common
extensions to both sides give the borders.

The longest Lyndon words come from grouping alone, the first phase of a linear
suffix sorter (Baier, Linear-time Suffix Sorting): places start in one group per
word; from the largest group down, each group's word is appended to the place before
it that is in a smaller group, which moves that place to a new group.

Only stretches in which all windows of a few words repeat can hold a run. They are
found for whole batches of texts with digests, and most texts have none.

Defined results: null and empty texts have no words and no runs; repeated rows are
treated alike; columns named ``n_words`` or ``runs`` are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shelfledger.llm.hashing import hashed_words, mix, slices

#: A run has this many words at least, and this many periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Words of a window. Inside a run, each window of a third of the least length comes twice.
WINDOW = LEAST_WORDS // 3


def lyndon_lengths(ids: list[int]) -> np.ndarray:
    """Length of the longest Lyndon word starting at each place; ``ids`` are 0, 1, ... in the words' order."""
    left, right = list(range(-1, len(ids) - 1)), list(range(1, len(ids) + 1))
    group_of, n = list(ids), len(ids)
    members: list[list[int]] = [[] for _ in range(max(ids, default=-1) + 1)]
    for place, group in enumerate(ids):
        members[group].append(place)
    length, below, above = [1] * len(members), list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    group = len(members) - 1
    while group >= 0:
        before = []
        for place in members[group]:
            if group_of[place] == group:  # take it out; what is left around it is in smaller groups
                previous, following = left[place], right[place]
                if following < n:
                    left[following] = previous
                if previous >= 0:
                    right[previous] = following
                    before.append(previous)
        grown: dict[tuple[int, int], list[int]] = {}
        for place, times in groupby(before):
            grown.setdefault((sum(1 for _ in times), group_of[place]), []).append(place)
        for times, old in sorted(grown, reverse=True):
            new, higher = len(members), above[old]
            members.append(grown[times, old])
            length.append(length[old] + times * length[group])
            below.append(old)
            above.append(higher)
            below[higher], above[old] = new, new
            for place in members[new]:
                group_of[place] = new
        group = below[group]
    return np.array(length, dtype=np.int64)[group_of]


class Extensions:
    """How far two places of a sequence agree, to the right and to the left."""

    def __init__(self, ids: np.ndarray):
        #: For each power of two, a number per stretch of that length; equal stretches share it.
        self.names = [ids.astype(np.int64)]
        while (size := 1 << len(self.names)) <= len(ids):
            last = self.names[-1]
            pairs = last[: -size // 2] * (len(ids) + 1) + last[size // 2 :]
            self.names.append(np.unique(pairs, return_inverse=True)[1].astype(np.int64))

    def right(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Words from ``a`` and from ``b`` (``a < b``) on that agree."""
        return self._agreeing(a, b, 1)

    def left(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Words before ``a`` and before ``b`` (``a < b``) that agree."""
        return self._agreeing(a, b, -1)

    def _agreeing(self, a: np.ndarray, b: np.ndarray, way: int) -> np.ndarray:
        done = np.zeros_like(a)
        for power in reversed(range(len(self.names))):
            names, size = self.names[power], 1 << power
            x, y = (a + done, b + done) if way > 0 else (a - done - size, b - done - size)
            inside = (x >= 0) & (y < len(names))
            same = inside.copy()
            same[inside] = names[x[inside]] == names[y[inside]]
            done += size * same
        return done


def find_runs(words: list) -> np.ndarray:
    """Rows ``start, length, period`` of all runs, by start, then period."""
    numbers = {word: i for i, word in enumerate(dict.fromkeys(words))}
    ids = [numbers[word] for word in words]
    extensions, start, found = Extensions(np.array(ids)), np.arange(len(ids)), []
    for order in (ids, [len(numbers) - 1 - i for i in ids]):
        period = lyndon_lengths(order)
        before = extensions.left(start, start + period)
        length = before + period + extensions.right(start, start + period)
        runs = np.stack([start - before, length, period], axis=1)
        found.append(runs[length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)])
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repeating_stretches(texts: pa.Array) -> dict[int, list[tuple[int, int]]]:
    """By number of the text: the word ranges in which each window comes again in the text."""
    words = hashed_words(texts)
    total = len(words.digests) - WINDOW + 1
    if total <= 0:
        return {}
    start = np.arange(total)
    text = np.searchsorted(words.bounds, start, side="right") - 1
    inside = start + WINDOW <= words.bounds[text + 1]
    keys = mix(words.windows()(start, start + WINDOW) + text.astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(total + 2, dtype=np.int8)
    again[order[1:][same] + 1] = again[order[:-1][same] + 1] = 1
    again[1:-1] &= inside
    change = np.diff(again)
    found: dict[int, list[tuple[int, int]]] = {}
    for first, end in zip(np.flatnonzero(change == 1), np.flatnonzero(change == -1), strict=True):
        if end - first + WINDOW - 1 >= LEAST_WORDS:
            number = int(text[first])
            offset = int(words.bounds[number])
            found.setdefault(number, []).append((int(first) - offset, int(end) + WINDOW - 1 - offset))
    return found


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with the words of ``text`` joined by single spaces, each run cut to its
    first period, plus ``n_words`` and ``runs`` (``start, length, period``; words count from 0)."""
    docs = docs.drop("n_words", "runs")
    columns = docs.columns

    def collapsed(text: str | None, stretches: list[tuple[int, int]]) -> tuple[str, int, list]:
        words = (text or "").encode().split()  # bytes split at the six white space characters only
        runs = [find_runs(words[first:end]) + [first, 0, 0] for first, end in stretches]
        runs = np.concatenate(runs).tolist() if runs else []
        gone = np.zeros(len(words) + 1, dtype=np.int64)
        for start, length, period in runs:
            gone[start + period] += 1
            gone[start + length] -= 1
        kept = [word for word, covered in zip(words, np.cumsum(gone).tolist()) if not covered] if runs else words
        return b" ".join(kept).decode(), len(words), [dict(zip(("start", "length", "period"), run, strict=True)) for run in runs]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            stretches = repeating_stretches(batch.column("text"))
            rows = [collapsed(text.as_py(), stretches.get(i, [])) for i, text in enumerate(batch.column("text"))]
            texts, sizes, runs = zip(*rows, strict=True)
            new = {"text": pa.array(texts, pa.string()), "n_words": pa.array(sizes, pa.int64()), "runs": pa.array(runs, run_type)}
            arrays = [new["text"] if name == "text" else batch.column(name) for name in columns]
            yield pa.RecordBatch.from_arrays([*arrays, new["n_words"], new["runs"]], names=[*columns, "n_words", "runs"])

    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    run = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
    added = [T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(run))]
    return docs.mapInArrow(read, T.StructType([*docs.schema.fields, *added]))
