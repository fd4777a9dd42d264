"""Removing long passages that earlier documents hold, over a De Bruijn graph.

A passage is a window of ``WINDOW`` words. Its k-mers of ``KMER`` words are the
edges of a De Bruijn graph of the corpus. Each window is represented by its
k-mer with the smallest digest, so about one k-mer in twenty enters the joins
and equal windows are always represented by equal k-mers.

Around such a k-mer stands the stretch of all windows that it represents. Where
a k-mer has one stretch throughout the corpus, the path through it doesn't
branch and the whole stretch is compacted into one row: later documents lose
it. Where a k-mer has several stretches, the path branches, and one document of
each stretch is unrolled into single windows, which are compared by themselves.
The source coordinates (document and word position) lead back to the texts.

Defined results: windows inside one document don't count against each other;
null texts have no words; rows without an id lose nothing; rows that repeat an
id are judged each by its own text and never against each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shelfledger.llm.hashing import hashed_words, slices
from shelfledger.llm.text import row_key
from shelfledger.operators.joins import has_at_most
from shelfledger.sources.tables import materialize, scratch_folder

WINDOW = 50
KMER = 10
#: Stretches (two numbers each) up to which they are broadcast to the texts.
BROADCAST_ROWS = 2_000_000


def least_positions(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the first least value in every ``width`` neighbouring values."""
    at, span = np.arange(len(values)), 1
    while span < width:
        step = min(span, width - span)
        left, right = at[:-step], at[step:]
        at = np.where(values[left] <= values[right], left, right)
        span += step
    return at


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per k-mer that represents windows, with all of their stretch."""
    for batch in batches:
        for part in slices(batch):
            words = hashed_words(part.column("text"))
            if len(words.digests) < WINDOW:
                continue
            window = words.windows()
            kmers = np.arange(len(words.digests) - KMER + 1)
            place = least_positions(window(kmers, kmers + KMER), WINDOW - KMER + 1)
            start = np.arange(len(place))
            doc = np.searchsorted(words.bounds, start, side="right") - 1
            place[start + WINDOW > words.bounds[doc + 1]] = -1  # a window doesn't reach into the next text
            first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
            last = np.concatenate([first[1:], [len(place)]]) - 1
            inside = place[first] >= 0
            first, last = first[inside], last[inside]
            doc, place = doc[first], place[first]
            kmer, stretch = window(place, place + KMER), window(first, last + WINDOW)
            begin = words.bounds[doc]
            rows = part.select(["doc_id", "text_key"]).take(pa.array(doc))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, *(pa.array(x.view(np.int64)) for x in (kmer, stretch)),
                 *(pa.array((x - begin).astype(np.int32)) for x in (first, last))],
                names=["doc_id", "text_key", "kmer", "stretch", "first", "last"],
            )


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every single window of the given stretches."""
    for batch in batches:
        for part in slices(batch):
            words = hashed_words(part.column("text"))
            starts, doc = [], []
            for i, ranges in enumerate(part.column("ranges").to_pylist()):
                for r in ranges:
                    starts.append(np.arange(r["first"], r["last"] + 1))
                    doc.append(np.full(len(starts[-1]), i))
            starts, doc = np.concatenate(starts), np.concatenate(doc)
            begin = starts + words.bounds[doc]
            rows = part.select(["doc_id", "text_key"]).take(pa.array(doc))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(words.windows()(begin, begin + WINDOW).view(np.int64)), pa.array(starts.astype(np.int32))],
                names=["doc_id", "text_key", "window", "first"],
            )


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the given stretches out of each text."""
    for batch in batches:
        totals, removed, texts = [], [], []
        for text, ranges in zip(batch.column("text"), batch.column("ranges"), strict=True):
            words = (text.as_py() or "").encode().split()
            totals.append(len(words))
            if ranges.is_valid:
                gone = np.zeros(len(words) + 1, dtype=np.int64)
                for r in ranges.as_py():
                    gone[r["first"]] += 1
                    gone[r["last"] + WINDOW] -= 1
                words = [word for word, n in zip(words, np.cumsum(gone), strict=False) if not n]
            removed.append(totals[-1] - len(words))
            texts.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
            names=["doc_id", "n_words", "n_removed", "text"],
        )


def _with_ranges(docs: DataFrame, ranges: DataFrame, how: str) -> DataFrame:
    """Join texts with ``ranges`` (``doc_id, text_key, first, last``), gathered per text."""
    each = ranges.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    if has_at_most(ranges, BROADCAST_ROWS):
        each = F.broadcast(each)
    return docs.join(each, ["doc_id", "text_key"], how)


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Windows that an earlier document holds: ``doc_id, text_key, first, last``,
    the first words of the first and last window of a stretch. ``docs`` needs
    ``doc_id, text_key, text``."""
    spark = docs.sparkSession
    schema = "doc_id long, text_key long, kmer long, stretch long, first int, last int"
    found = docs.filter("doc_id is not null and text is not null").mapInArrow(_stretches, schema)
    found = materialize(found, scratch_folder(spark, "passage-kmers"))
    stretches = found.groupBy("kmer", "stretch").agg(F.min("doc_id").alias("stretch_doc"), F.max("doc_id").alias("last_doc"))
    shared = stretches.groupBy("kmer").agg(
        F.min("stretch_doc").alias("first_doc"), F.max("last_doc").alias("last_doc"), (F.count("*") > 1).alias("branches")
    )
    shared = stretches.drop("last_doc").join(shared.filter("first_doc < last_doc").select("kmer", "branches"), "kmer")
    # Written out first, so that the join reads both sides from plain shuffles and Spark can split a frequent k-mer.
    shared = materialize(shared, scratch_folder(spark, "repeated-stretches"))
    found = materialize(found.join(shared, ["kmer", "stretch"]), scratch_folder(spark, "shared-kmers"))
    copies = found.filter("doc_id > stretch_doc").select("doc_id", "text_key", "first", "last")
    heads = found.filter("branches and doc_id = stretch_doc").select("doc_id", "text_key", "first", "last")
    windows = _with_ranges(docs, heads, "inner").select("doc_id", "text_key", "text", "ranges")
    windows = windows.mapInArrow(_windows, "doc_id long, text_key long, window long, first int")
    windows = materialize(windows, scratch_folder(spark, "passage-windows"))
    held = windows.groupBy("window").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    single = windows.join(held.filter("first_doc < last_doc"), "window").filter("doc_id > first_doc")
    # Neighbouring windows become one range: along a run, position less rank stays the same.
    rank = F.dense_rank().over(W.partitionBy("doc_id", "text_key").orderBy("first"))
    runs = single.withColumn("run", F.col("first") - rank).groupBy("doc_id", "text_key", "run")
    runs = runs.agg(F.min("first").alias("first"), F.max("first").alias("last")).drop("run")
    ranges = copies.union(runs)
    return materialize(ranges, scratch_folder(spark, "passage-ranges"))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` per row of ``docs`` (``doc_id, text``);
    the kept words are joined by single spaces."""
    docs = docs.select(F.col("doc_id").cast("long"), row_key(F.col("text")).alias("text_key"), "text")
    cut = _with_ranges(docs, repeated_ranges(docs), "left").select("doc_id", "text", "ranges")
    return cut.mapInArrow(_without, "doc_id long, n_words long, n_removed long, text string")
