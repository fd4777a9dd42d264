"""Approximate nearest neighbours by cosine with a hierarchical k-means tree.

The tree is fitted on a bounded sample and then takes in every vector. A query
walks it best bin first: a priority queue always opens the node whose centre is
nearest, until enough leaves are visited. How many are enough is measured:
neighbours of calibration queries are found by brute force over all vectors, and
visits widen until the target share of them lies in the visited leaves.

Leaves with many vectors are split over tasks. Of equal vectors only as many as
can be among the results are searched, and equal queries are searched once.

Defined results: vectors that are null, zero, of another length than most, or
hold null or non-finite components take no part; equal scores go by smaller id.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shelfledger.sources.tables import materialize, scratch_folder

#: Vectors on which the tree is fitted, and queries on which visits are calibrated.
FIT_SAMPLE, CALIBRATION = 20_000, 200
BRANCHES, LEAF_SAMPLE = 8, 64
#: Share of true neighbours that the visited leaves must hold.
TARGET_RECALL = 0.97
#: Vectors of a leaf that one task searches.
CHUNK = 20_000
#: Queries that are scored at once, and sent at once with all the leaves they visit.
BLOCK, SENT = 200, 20


def _matrix(column: pa.Array | pd.Series) -> np.ndarray:
    """Vectors as rows in double precision."""
    rows = column.to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) else column.to_numpy()
    return np.stack(rows).astype(np.float64) if len(rows) else np.zeros((0, 1))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class KMeansTree:
    """``centres[i]`` of node i, its ``children`` (none: a leaf)."""

    def __init__(self, sample: np.ndarray, seed: int = 7):
        self.centres, self.children = [sample.mean(axis=0) if len(sample) else np.zeros(1)], [[]]
        random, waiting = np.random.default_rng(seed), [(0, sample)]
        while waiting:
            node, members = waiting.pop()
            if len(members) <= LEAF_SAMPLE:
                continue
            centres = members[random.choice(len(members), BRANCHES, replace=False)]
            for _ in range(10):
                nearest = (members @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
                centres = np.stack([members[nearest == i].mean(axis=0) if (nearest == i).any() else centres[i] for i in range(BRANCHES)])
            nearest = (members @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
            used = np.unique(nearest)
            if len(used) == 1:
                continue
            for i in used:
                self.children[node].append(len(self.centres))
                waiting.append((len(self.centres), members[nearest == i]))
                self.centres.append(centres[i])
                self.children.append([])
        self.centres = np.stack(self.centres)

    def leaves(self, vector: np.ndarray, visits: int) -> list[int]:
        """The first ``visits`` leaves, best bin first."""
        far = ((self.centres - vector) ** 2).sum(axis=1)
        queue, found = [(0.0, 0)], []
        while queue and len(found) < visits:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                found.append(node)
            for child in self.children[node]:
                heapq.heappush(queue, (far[child], child))
        return found

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: always down to the nearest child."""
        node = np.zeros(len(vectors), dtype=np.int64)
        waiting = [0]
        while waiting:
            parent = waiting.pop()
            children, here = self.children[parent], np.flatnonzero(node == parent)
            if children:
                waiting += children
                centres = self.centres[children]
                node[here] = np.array(children)[(vectors[here] @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)]
        return node


def _best(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest of the given vectors for each query."""
    if not len(queries) or not len(vectors):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    vectors = vectors.sort_values("vec_id")
    unit, ids, found = _unit(_matrix(vectors["embedding"])), vectors["vec_id"].to_numpy(), []
    for start in range(0, len(queries), BLOCK):
        part = queries.iloc[start : start + BLOCK]
        scores = np.round(_unit(_matrix(part["embedding"])) @ unit.T, 15)
        least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(part), -np.inf)
        query, vector = np.nonzero(scores >= least[:, None])
        near = scores[query, vector]
        order = np.lexsort((vector, -near, query))  # vectors are in order of their ids
        query, vector, near = query[order], vector[order], near[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < k
        found.append(pd.DataFrame({"query_id": part["query_id"].to_numpy()[query[best]], "vec_id": ids[vector[best]], "score": near[best]}))
    return pd.concat(found)


def _with_visits(tree: KMeansTree, visits: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each query once per leaf to visit, few queries at a time so that no piece outgrows memory."""
    for batch in batches:
        for start in range(0, len(batch), SENT):
            part = batch.iloc[start : start + SENT]
            leaves = [tree.leaves(v, visits) for v in _unit(_matrix(part["embedding"]))]
            yield part.assign(leaf=leaves).explode("leaf").astype({"leaf": "int64"})


def usable(vectors: DataFrame) -> DataFrame:
    """Rows of ``vec_id, embedding`` that have a direction."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter("embedding is not null and size(embedding) > 0").filter(finite)
    rows = rows.filter(F.exists("embedding", lambda x: x != 0))
    width = rows.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    return rows.filter(F.size("embedding") == (width["width"] if width else 0))


def calibrated_visits(tree: KMeansTree, vectors: DataFrame, k: int, recall: float) -> int:
    """Leaves to visit so that ``recall`` of the true neighbours lie in them."""
    sample = vectors.orderBy(F.xxhash64("vec_id", F.lit(1))).limit(CALIBRATION).select(F.col("vec_id").alias("query_id"), "embedding").toPandas()

    def exact(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _best(sample, batch, k + 1).merge(batch[["vec_id", "leaf"]], on="vec_id")

    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    near = vectors.mapInPandas(exact, "query_id long, vec_id long, score double, leaf long").filter("query_id != vec_id")
    near = near.withColumn("rank", rank).filter(F.col("rank") <= k).toPandas()
    order = {q: {leaf: i + 1 for i, leaf in enumerate(tree.leaves(v, len(tree.centres)))}
             for q, v in zip(sample["query_id"], _unit(_matrix(sample["embedding"])), strict=True)} if len(sample) else {}
    needed = sorted(order[q][leaf] for q, leaf in zip(near["query_id"], near["leaf"], strict=True))
    return needed[min(len(needed) - 1, int(recall * len(needed)))] if needed else 1


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, recall: float = TARGET_RECALL) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found for each row of
    ``queries``, other than itself. Both need ``vec_id, embedding``."""
    spark = vectors.sparkSession
    vectors, queries = usable(vectors.select("vec_id", "embedding")), usable(queries.select("vec_id", "embedding"))
    nth_copy = F.row_number().over(W.partitionBy("embedding").orderBy("vec_id"))
    vectors = vectors.withColumn("copy", nth_copy).filter(F.col("copy") <= k + 1).drop("copy")
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(FIT_SAMPLE).select("embedding").toPandas()
    tree = KMeansTree(_unit(_matrix(sample["embedding"])) if len(sample) else np.zeros((0, 1)))

    def with_home(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(leaf=tree.home(_unit(_matrix(batch["embedding"]))) if len(batch) else [])

    schema = "vec_id long, embedding array<float>, leaf long"
    vectors = materialize(vectors.mapInPandas(with_home, schema), scratch_folder(spark, "tree-leaves"))
    visits = calibrated_visits(tree, vectors, k, recall)

    asked = queries.groupBy("embedding").agg(F.min("vec_id").alias("query_id"))
    chunks = vectors.groupBy("leaf").agg(F.ceil(F.count("*") / CHUNK).alias("n_chunks"))
    visited = asked.select("query_id", "embedding").mapInPandas(partial(_with_visits, tree, visits), "query_id long, embedding array<float>, leaf long").join(chunks, "leaf")
    visited = visited.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_chunks") - 1))).drop("n_chunks")
    placed = vectors.join(chunks, "leaf").withColumn("chunk", F.pmod(F.xxhash64("vec_id"), F.col("n_chunks"))).drop("n_chunks")
    near = visited.groupBy("leaf", "chunk").cogroup(placed.groupBy("leaf", "chunk")).applyInPandas(
        lambda q, v: _best(q, v, k + 1), "query_id long, vec_id long, score double"
    )
    found = near.withColumn("rank", F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    found = found.filter(F.col("rank") <= k + 1).withColumnRenamed("query_id", "asked_id").drop("rank")
    same = queries.join(asked.withColumnRenamed("query_id", "asked_id"), "embedding").select(F.col("vec_id").alias("query_id"), "asked_id")
    result = same.join(found, "asked_id").filter("query_id != vec_id")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return result.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
