"""Near-duplicate documents by word n-gram Jaccard similarity.

Two documents link when their sets of five-word shingles have a similarity of
0.75 or more; linked documents form classes.

Every document keeps its ``SKETCH`` smallest shingle digests. Of two linked
documents at least a third of these coincide, except with a chance below one
in ten million, so linked documents share a digest even without their most
frequent ones; these are left out, which keeps passages that many documents
quote from bringing them all together. Candidates come in three steps:

1. Each document is compared with the earlier one that heads most of its
   digests. This already joins most copies to their class.
2. Documents that share a digest but are still in different classes meet in
   signature trees. A node holds the combined bitmap of its documents' sketches
   and their range of sizes, and two trees are walked together, skipping pairs
   of nodes whose largest possible overlap is too small. Of the pairs found in
   a crowded tree, the closest ones that connect its classes are enough.
3. Where such a pair turned out not to link, the trees are walked again for all
   pairs between the classes that are still apart.

All candidates are verified on their whole shingle sets. Documents with the
same set are merged first, and pairs inside a class are never searched again,
so a large group of copies costs in proportion to its size.

Defined results: shorter texts form one shingle of all their words; texts
without words, and null texts, link with nothing; rows repeating an id share
a class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shelfledger.llm.components import components
from shelfledger.llm.hashing import Words, hashed_words, slices
from shelfledger.operators.joins import sized_broadcast
from shelfledger.sources.tables import materialize, scratch_folder

SHINGLE = 5
SKETCH = 32
#: Bits onto which the whole shingle set is mapped, to bound how many shingles two sets can share.
SET_BITS = 2048
#: Similarity from which documents link, in hundredths.
PERCENT = 75
#: Documents that one tree takes; larger groups are split, and every two parts meet.
TREE_ROWS = 4096
#: Documents sharing a digest up to which all pairs are formed by a join.
FEW = 32
#: Document ids up to which a set of them is broadcast.
BROADCAST_ROWS = 2_000_000
#: Pairs that a tree search holds before it reduces them to the connecting ones.
HELD_PAIRS = 1_000_000


def shingle_sets(words: Words) -> list[np.ndarray]:
    """Sorted distinct shingle digests of each text."""
    window, sets = words.windows(), []
    for begin, end in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        start = np.arange(begin, max(end - SHINGLE + 1, begin + (end > begin)))
        sets.append(np.unique(window(start, np.minimum(start + SHINGLE, end))))
    return sets


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            sets = shingle_sets(hashed_words(part.column("text"), lower=True))
            total = np.array([int(np.bitwise_xor.reduce(s * (s | np.uint64(1)))) if len(s) else 0 for s in sets], dtype=np.uint64)
            sketches = [s[:SKETCH].view(np.int64) for s in sets]
            bits = np.zeros((len(sets), SET_BITS), dtype=bool)
            for row, s in zip(bits, sets, strict=True):
                row[(s % np.uint64(SET_BITS)).astype(np.int64)] = True
            bounds = np.concatenate([[0], np.cumsum([len(s) for s in sketches])]).astype(np.int32)
            flat = np.concatenate([*sketches, np.zeros(0, dtype=np.int64)])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(total.view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat)), pa.array([x.tobytes() for x in np.packbits(bits, axis=1)], pa.binary())],
                names=["doc_id", "n_shingles", "digest", "sketch", "bitmap"],
            )


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose whole sets are similar enough."""
    for batch in batches:
        for part in slices(batch, "x_text"):
            left = shingle_sets(hashed_words(part.column("x_text"), lower=True))
            right = shingle_sets(hashed_words(part.column("y_text"), lower=True))
            keep = []
            for a, b in zip(left, right, strict=True):
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * common >= PERCENT * (len(a) + len(b) - common) and common > 0)
            yield part.select(["x", "y"]).filter(pa.array(keep, pa.bool_()))


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``x, y`` of document ids that really link."""
    x = texts.select(F.col("doc_id").alias("x"), F.col("text").alias("x_text"))
    y = texts.select(F.col("doc_id").alias("y"), F.col("text").alias("y_text"))
    links = pairs.join(x, "x").join(y, "y").select("x", "y", "x_text", "y_text").mapInArrow(_similar, "x long, y long")
    return materialize(links, scratch_folder(pairs.sparkSession, "links"))


class SignatureTree:
    """Documents in order of size, halved down to leaves; every node knows the
    combined bitmap of its sketches and its smallest and largest size."""

    LEAF, BITS = 64, 1024

    def __init__(self, sizes: np.ndarray, sketches: list[np.ndarray]):
        self.order = np.argsort(sizes, kind="stable")
        self.sizes = sizes[self.order]
        bitmaps = np.zeros((len(sizes), self.BITS), dtype=bool)
        for row, i in enumerate(self.order):
            bitmaps[row, sketches[i] % self.BITS] = True
        self.levels = []
        low, high = self.sizes, self.sizes
        groups = np.arange(0, len(sizes), self.LEAF)
        while True:
            bitmaps = np.logical_or.reduceat(bitmaps, groups, axis=0)
            low, high = np.minimum.reduceat(low, groups), np.maximum.reduceat(high, groups)
            self.levels.append((np.packbits(bitmaps, axis=1), low, high))
            if len(groups) == 1:
                break
            groups = np.arange(0, len(low), 2)

    def near_leaves(self, other: SignatureTree) -> Iterator[tuple[slice, slice]]:
        """Pairs of leaves that may hold linked documents, from both roots down.

        Linked documents share a third of the smaller sketch. Digests can fall on
        the same bit, so half as many common bits are asked for.
        """
        depth = max(len(self.levels), len(other.levels)) - 1
        pairs = np.zeros((1, 2), dtype=np.int64)
        for level in range(depth, -1, -1):
            a_level, b_level = min(level, len(self.levels) - 1), min(level, len(other.levels) - 1)
            (a_bits, a_low, a_high), (b_bits, b_low, b_high) = self.levels[a_level], other.levels[b_level]
            if level < depth:
                a_next = pairs[:, :1] * 2 + [0, 0, 1, 1] if level < len(self.levels) - 1 else pairs[:, :1] + [0, 0, 0, 0]
                b_next = pairs[:, 1:] * 2 + [0, 1, 0, 1] if level < len(other.levels) - 1 else pairs[:, 1:] + [0, 0, 0, 0]
                pairs = np.unique(np.stack([a_next.ravel(), b_next.ravel()], axis=1), axis=0)
                pairs = pairs[(pairs[:, 0] < len(a_low)) & (pairs[:, 1] < len(b_low))]
            a, b = pairs[:, 0], pairs[:, 1]
            sizes_fit = (100 * a_high[a] >= PERCENT * b_low[b]) & (100 * b_high[b] >= PERCENT * a_low[a])
            pairs = pairs[sizes_fit]
            overlap = np.bitwise_count(a_bits[pairs[:, 0]] & b_bits[pairs[:, 1]]).sum(axis=1)
            smallest = np.minimum(np.minimum(a_low[pairs[:, 0]], b_low[pairs[:, 1]]), SKETCH)
            pairs = pairs[overlap >= np.maximum(smallest // 6, 1)]
        for a, b in pairs:
            yield slice(a * self.LEAF, (a + 1) * self.LEAF), slice(b * self.LEAF, (b + 1) * self.LEAF)


def connecting(pairs: pd.DataFrame) -> pd.DataFrame:
    """The pairs with the fewest differing bits that connect all classes which
    ``pairs`` connects (a minimum spanning forest, by Boruvka's rounds)."""
    pairs = pairs.sort_values(["differing", "x", "y"], ignore_index=True)
    names, ends = np.unique(pairs[["x_class", "y_class"]].to_numpy(), return_inverse=True)
    ends = ends.reshape(-1, 2)
    tree, row, kept = np.arange(len(names)), np.arange(len(pairs)), []
    while True:
        joined = tree[ends[row]]
        row, joined = row[joined[:, 0] != joined[:, 1]], joined[joined[:, 0] != joined[:, 1]]
        if not len(row):
            return pairs.iloc[np.unique(np.concatenate([*kept, row]))]
        nearest = np.full(len(names), len(row))
        np.minimum.at(nearest, joined.ravel(), np.repeat(np.arange(len(row)), 2))
        moving = np.flatnonzero(nearest < len(row))
        kept.append(row[nearest[moving]])
        towards = np.arange(len(names))
        towards[moving] = joined[nearest[moving]].sum(axis=1) - moving
        mutual = (towards[towards] == np.arange(len(names))) & (np.arange(len(names)) < towards)
        towards[mutual] = np.flatnonzero(mutual)
        while (towards != towards[towards]).any():
            towards = towards[towards]
        tree = towards[tree]


def apart_but_close(group: pd.DataFrame, every: bool) -> pd.DataFrame:
    """Candidate pairs between different classes of one group: ``every`` one, or
    those that are enough to connect the classes.

    With two parts in the group only pairs between the parts are wanted. Every
    bit that only one of two sets has stands for a shingle that they don't
    share, and linked sets differ in a seventh of their sizes at most.
    """
    parts = sorted(group["part"].unique())
    sides = [group[group["part"] == part].reset_index(drop=True) for part in parts]
    trees = [SignatureTree(side["n_shingles"].to_numpy(), [np.asarray(s) for s in side["sketch"]]) for side in sides]
    columns = []
    for side in (sides[0], sides[-1]):
        bits = np.frombuffer(b"".join(side["bitmap"]), dtype=np.uint64).reshape(len(side), -1)
        columns.append((side["doc_id"].to_numpy(), side["component"].to_numpy(), side["n_shingles"].to_numpy(), bits))
    (a_id, a_class, a_size, a_bits), (b_id, b_class, b_size, b_bits) = columns
    found, held = [pd.DataFrame({name: np.zeros(0, dtype=np.int64) for name in ("x", "y", "x_class", "y_class", "differing")})], 0
    for left, right in trees[0].near_leaves(trees[-1]):
        i, j = trees[0].order[left][:, None], trees[-1].order[right][None, :]
        differing = np.bitwise_count(a_bits[i] ^ b_bits[j]).sum(axis=2, dtype=np.int64)
        close = (7 * differing <= a_size[i] + b_size[j]) & (a_class[i] != b_class[j])
        at = np.nonzero(close & (a_id[i] < b_id[j]) if len(sides) == 1 else close)
        x, y = i[at[0], 0], j[0, at[1]]
        found.append(pd.DataFrame({"x": a_id[x], "y": b_id[y], "x_class": a_class[x], "y_class": b_class[y], "differing": differing[at]}))
        held += len(x)
        if held > HELD_PAIRS and not every:
            found = [connecting(pd.concat(found))]
            held = len(found[0])
    pairs = pd.concat(found)
    return (pairs if every else connecting(pairs))[["x", "y"]]


def shared_digests(sketches: DataFrame) -> DataFrame:
    """Digests that bring documents together: ``digest_key, doc_id, head, n``.

    ``head`` is the smallest document id with that digest. The most frequent
    quarter of a document's digests, less one, is left out.
    """
    each = sketches.select("doc_id", F.size("sketch").alias("size"), F.explode("sketch").alias("digest_key"))
    heads = each.groupBy("digest_key").agg(F.min("doc_id").alias("head"), F.count("*").alias("n")).filter("n > 1")
    common_first = W.partitionBy("doc_id").orderBy(F.desc("n"), "digest_key")
    return (
        each.join(heads, "digest_key")
        .withColumn("nth", F.row_number().over(common_first))
        .filter(F.col("nth") >= F.floor(F.col("size") / 3))
        .select("digest_key", "doc_id", "head", "n")
    )


def _pairs_of_few(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """Candidate pairs of digests that few documents share."""
    members = members.filter(F.col("n") <= FEW)
    x = members.select("digest_key", F.col("doc_id").alias("x"), F.col("component").alias("x_class"))
    y = members.select("digest_key", F.col("doc_id").alias("y"), F.col("component").alias("y_class"))
    pairs = x.join(y, "digest_key").filter("x < y and x_class != y_class").select("x", "y").distinct()
    for side in ("x", "y"):
        pairs = pairs.join(sketches.selectExpr(f"doc_id as {side}", f"n_shingles as {side}_n", f"sketch as {side}_s"), side)
    alike = F.size(F.array_intersect("x_s", "y_s")) >= F.floor(F.least(F.size("x_s"), F.size("y_s")) / 3)
    sizes_fit = 100 * F.least("x_n", "y_n") >= PERCENT * F.greatest("x_n", "y_n")
    return pairs.filter(sizes_fit & alike).select("x", "y")


def apart_members(shared: DataFrame, classes: DataFrame) -> DataFrame:
    """Documents of the digests that different classes share:
    ``digest_key, n, doc_id, component``."""
    component = F.coalesce("component", "doc_id").alias("component")
    placed = shared.join(classes, "doc_id", "left").select("digest_key", "doc_id", component)
    mixed = placed.groupBy("digest_key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
    members = placed.join(mixed.filter("low < high").select("digest_key", "n"), "digest_key")
    return materialize(members, scratch_folder(shared.sparkSession, "mixed-digests"))


def _pairs_of_many(members: DataFrame, sketches: DataFrame, every: bool) -> DataFrame:
    """Candidate pairs of digests that many documents share, from signature trees."""
    many = members.filter(F.col("n") > FEW).join(sketches.select("doc_id", "n_shingles", "sketch", "bitmap"), "doc_id")
    n_parts = F.ceil(F.col("n") / TREE_ROWS)
    many = many.withColumn("part", F.pmod(F.xxhash64("doc_id"), n_parts))
    many = many.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), n_parts - 1)))
    groups = many.withColumn("one", F.least("part", "other")).withColumn("two", F.greatest("part", "other"))
    return groups.groupBy("digest_key", "one", "two").applyInPandas(lambda group: apart_but_close(group, every), "x long, y long")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest id reachable by links.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, n_shingles long, digest long, sketch array<long>, bitmap binary"
    sketches = materialize(docs.mapInArrow(_sketches, schema), scratch_folder(spark, "sketches"))
    same_set = ["n_shingles", "digest", "sketch"]
    heads = sketches.filter("n_shingles > 0").groupBy(*same_set, "bitmap").agg(F.min("doc_id").alias("doc_id"))
    heads = materialize(heads, scratch_folder(spark, "distinct-sets"))
    shared = materialize(shared_digests(heads), scratch_folder(spark, "shared-digests"))
    wanted = materialize(shared.select("doc_id").distinct(), scratch_folder(spark, "candidate-ids"))
    texts = docs.join(sized_broadcast(wanted, BROADCAST_ROWS), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    texts = materialize(texts, scratch_folder(spark, "candidate-texts"))

    votes = shared.filter("head < doc_id").groupBy("doc_id", "head").count()
    best = votes.groupBy("doc_id").agg(F.max(F.struct("count", -F.col("head"))).alias("best"))
    links = verified(best.select(F.col("doc_id").alias("x"), (-F.col("best")["col2"]).alias("y")), texts)
    members = apart_members(shared, components(links))
    pairs = _pairs_of_few(members, heads).union(_pairs_of_many(members, heads, every=False))
    links = links.union(verified(pairs.distinct(), texts))
    members = apart_members(shared, components(links))
    links = links.union(verified(_pairs_of_many(members, heads, every=True).distinct(), texts))
    classes = components(links)

    merged = heads.join(classes, "doc_id", "left").select(*same_set, F.coalesce("component", "doc_id").alias("component"))
    return sketches.join(merged, same_set, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
