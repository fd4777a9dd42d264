"""Packing documents into padded batches with optimal length buckets.

A batch pads its sequences to the upper length of their bucket. The bucket
bounds come from dynamic programming over the histogram of all lengths, which
finds the bounds with the least padding for a given number of buckets.
Batches then form inside each bucket up to a token budget.

Lengths are rounded up to steps, so the histogram has at most
``max_length / step`` bins however large the corpus is; only this histogram
reaches the driver. Documents longer than ``max_length`` are cut into pieces of
that length and a rest, so no word is lost. Every piece carries its text, so
the packed rows are all that a batch needs.

Defined results: white space before the first word is dropped; a null or empty text has no tokens and no batch; repeated rows
are packed like different ones; an empty table gives no batches.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shelfledger.llm.text import GAP, WORD

#: Tokens of the pieces that one task numbers; larger buckets are numbered in several parts.
SHARD_TOKENS = 10_000_000


def best_bounds(lengths: Sequence[int], counts: Sequence[int], n_buckets: int) -> list[int]:
    """Upper bounds of at most ``n_buckets`` buckets with the least total padding.

    ``lengths`` ascend; every bound is one of them. ``cost[i]`` is the least
    padding of the first ``i`` lengths with the buckets so far.
    """
    if not len(lengths):
        return []
    size = np.asarray(lengths, dtype=np.float64)
    rows = np.concatenate([[0.0], np.cumsum(counts, dtype=np.float64)])
    tokens = np.concatenate([[0.0], np.cumsum(size * np.asarray(counts, dtype=np.float64))])
    n = len(size)
    # padding[j, i]: lengths j..i-1 in one bucket
    padding = (rows[None, 1:] - rows[:-1, None]) * size[None, :] - (tokens[None, 1:] - tokens[:-1, None])
    padding[np.tril_indices(n, -1)] = np.inf
    cost = np.concatenate([[0.0], np.full(n, np.inf)])
    starts = []
    for _ in range(min(n_buckets, n)):
        through = cost[:-1, None] + padding
        starts.append(through.argmin(axis=0))
        cost = np.concatenate([[0.0], through.min(axis=0)])
    bounds, end = [], n
    for start in reversed(starts):
        if end == 0:
            break
        bounds.append(int(lengths[end - 1]))
        end = int(start[end - 1])
    return bounds[::-1]


def spaced_words(text: Column) -> Column:
    """The words of a text in order, each with the white space that follows it."""
    return F.regexp_extract_all(text, F.lit(f"{WORD}(?:{GAP})?"), F.lit(0))


def pieces(docs: DataFrame, tokens: Column, max_length: int) -> DataFrame:
    """One row per piece of at most ``max_length`` tokens: ``doc_id, piece, n_tokens, text``."""
    each = docs.select("doc_id", tokens.alias("tokens")).filter(F.size("tokens") > 0)
    starts = F.sequence(F.lit(0), F.floor((F.size("tokens") - 1) / max_length).cast("int"))
    parts = F.transform(starts, lambda nth: F.slice("tokens", nth * max_length + 1, F.lit(max_length)))
    return each.select("doc_id", F.posexplode(parts).alias("piece", "part")).select(
        "doc_id", F.col("piece").cast("long").alias("piece"), F.size("part").cast("long").alias("n_tokens"), F.array_join("part", "").alias("text")
    )


def pack_documents(
    docs: DataFrame,
    tokens: Column | None = None,
    max_length: int = 4096,
    step: int = 16,
    n_buckets: int = 16,
    batch_tokens: int = 65_536,
) -> DataFrame:
    """Where each piece of a document goes, and its text: ``doc_id, piece,
    n_tokens, bucket_length, batch_id, slot, text``.

    A batch holds ``batch_tokens // bucket_length`` sequences. ``tokens`` is an
    array of strings that make up the text when joined; it defaults to the words
    with the white space after them. A large bucket is numbered in parts of about
    ``SHARD_TOKENS`` tokens, each of which can leave one batch unfilled.

    ``docs`` is read twice, for the lengths and for the texts, so that texts
    move only once, to their batch.
    """
    cut = pieces(docs, spaced_words(F.col("text")) if tokens is None else tokens, max_length)
    cut = cut.withColumn("rounded", (F.ceil(F.col("n_tokens") / step) * step).cast("int"))
    histogram = sorted((row["rounded"], row["count"]) for row in cut.groupBy("rounded").count().collect())
    bounds = best_bounds([length for length, _ in histogram], [count for _, count in histogram], n_buckets)
    if not bounds:
        bounds = [max_length]
    held = {bound: sum(c * length for length, c in histogram if low < length <= bound) for low, bound in zip([0, *bounds], bounds, strict=False)}
    bucket, shards = F.lit(bounds[-1]), F.lit(1)
    for bound in reversed(bounds):
        fits = F.col("rounded") <= bound
        bucket = F.when(fits, F.lit(bound)).otherwise(bucket)
        shards = F.when(fits, F.lit(held[bound] // SHARD_TOKENS + 1)).otherwise(shards)
    placed = cut.withColumn("bucket_length", bucket).withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece"), shards))
    per_batch = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("bucket_length")))
    nth = F.row_number().over(W.partitionBy("bucket_length", "shard").orderBy("doc_id", "piece", "n_tokens")) - 1
    return (
        placed.withColumn("nth", nth)
        .withColumn("batch_id", F.concat_ws("-", "bucket_length", "shard", F.floor(F.col("nth") / per_batch)))
        .select("doc_id", "piece", "n_tokens", "bucket_length", "batch_id", (F.col("nth") % per_batch).cast("int").alias("slot"), "text")
    )
