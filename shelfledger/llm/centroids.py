"""Centroid clustering with Orchard's search for the nearest centroid.

Every centroid has a list of all others, nearest first. A vector starts at some
centroid and walks its list; as soon as a closer centroid turns up, the walk goes
on in that one's list. Centroids seen before are skipped. Once a centroid in the
list is more than twice as far from the current one as the vector is, neither it
nor any after it can be closer, so most distances are never computed.

Vectors are turned into integers first, so that distances, sums and centroids are
exact and the order in which tasks finish changes nothing. Each round sends the
centroids out and brings one sum per cluster and component back.

Defined results: vectors that are null, of another length, or hold a component
that is null, not finite or beyond ``LARGEST`` after scaling take no part; with
fewer vectors than ``k`` there are as many centroids as vectors; repeated rows
count each time; further columns are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfledger.sources.tables import materialize, scratch_folder

#: Largest size of a component for which squared distances of 64 fit into a long.
LARGEST = 1 << 27


def whole_vectors(vectors: DataFrame, length: int, scale: int) -> DataFrame:
    """``vec_id, point``: usable vectors (``vec_id, embedding``), each component x as floor(scale * x)."""
    point = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    return vectors.filter((F.size("embedding") == length) & fits).select("vec_id", point.alias("point"))


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each point's nearest centroid (ties: smaller number) and its squared distance.

    All points walk their lists at once; each step looks at one centroid per point.
    """
    apart = ((centroids[:, None] - centroids[None]) ** 2).sum(axis=2)
    lists = np.argsort(apart, axis=1, kind="stable")
    current = np.zeros(len(points), dtype=np.int64)
    distance = ((points - centroids[0]) ** 2).sum(axis=1)
    visited = np.zeros((len(points), len(centroids)), dtype=bool)
    visited[:, 0] = True
    place, walking = np.zeros(len(points), dtype=np.int64), np.arange(len(points))
    while len(walking):
        other = lists[current[walking], place[walking]]
        near = apart[current[walking], other] <= 4 * distance[walking]
        walking, other = walking[near], other[near]
        place[walking] += 1
        new = ~visited[walking, other]
        fresh, other = walking[new], other[new]
        visited[fresh, other] = True
        found = ((points[fresh] - centroids[other]) ** 2).sum(axis=1)
        closer = (found < distance[fresh]) | ((found == distance[fresh]) & (other < current[fresh]))
        moved = fresh[closer]
        current[moved], distance[moved], place[moved] = other[closer], found[closer], 0
        walking = walking[place[walking] < len(centroids)]
    return current, distance


def _points(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("point")
    return column.flatten().to_numpy().reshape(len(column), -1)


def _moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids after a round: the floor of each cluster's mean. Empty clusters keep theirs."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(centroids), dtype=np.int64), np.zeros_like(centroids)
        for batch in batches:
            if batch.num_rows:
                values = _points(batch)
                cluster, _ = nearest_centroids(values, centroids)
                count += np.bincount(cluster, minlength=len(centroids))
                np.add.at(total, cluster, values)
        rows = [(int(c), int(count[c]), total[c]) for c in np.flatnonzero(count)]
        columns = {"cluster": [r[0] for r in rows], "vectors": [r[1] for r in rows], "total": [r[2] for r in rows]}
        yield pa.RecordBatch.from_pydict(columns, pa.schema({"cluster": pa.int32(), "vectors": pa.int64(), "total": pa.list_(pa.int64())}))

    parts = points.mapInArrow(sums, "cluster int, vectors long, total array<long>")
    each = parts.select("cluster", "vectors", F.posexplode("total").alias("component", "part"))
    means = each.groupBy("cluster", "component").agg(F.sum("part").alias("total"), F.sum("vectors").alias("vectors"))
    centroids = centroids.copy()
    for row in means.collect():
        centroids[row["cluster"], row["component"]] = row["total"] // row["vectors"]
    return centroids


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, length: int = 64, scale: int = 1024, seed: int = 3) -> tuple[DataFrame, DataFrame]:
    """Cluster ``vectors`` (``vec_id, embedding``) around ``k`` centroids.

    The centroids start as the vectors with the smallest digest of ``seed`` and id.
    Returns two tables: ``vec_id, cluster, distance`` (squared), and per cluster that
    has vectors ``cluster, cluster_inertia, inertia, centroid``, where inertia is the
    distance summed over the cluster and over all.
    """
    spark = vectors.sparkSession
    points = materialize(whole_vectors(vectors, length, scale), scratch_folder(spark, "points"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.filter("vec_id is not null").orderBy(digest, "point").limit(k).collect()
    centroids = np.array([row["point"] for row in first], dtype=np.int64).reshape(-1, length)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(points, centroids)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and len(centroids):
                cluster, distance = nearest_centroids(_points(batch), centroids)
                columns = [batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "cluster", "distance"])

    found = points.mapInArrow(assigned, "vec_id long, cluster int, distance long")
    found = materialize(found, scratch_folder(spark, "clusters"))
    inertia = {row["cluster"]: row["inertia"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(c, total, sum(inertia.values()), centroids[c].tolist()) for c, total in inertia.items()]
    return found, spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
