"""Centroid clustering against a search over all centroids, on made-up vectors."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from shelfledger.llm.centroids import cluster_vectors, nearest_centroids


def test_walk_finds_the_nearest_centroid_and_the_smaller_number_in_ties():
    random_ = np.random.default_rng(1)
    for k in (1, 2, 7, 30):
        points, centroids = random_.integers(-4, 5, (500, 3)), random_.integers(-4, 5, (k, 3))
        all_distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
        found, distance = nearest_centroids(points, centroids)
        assert (found == all_distances.argmin(axis=1)).all() and (distance == all_distances.min(axis=1)).all()


def test_rounds_equal_plain_k_means(spark):
    random_ = np.random.default_rng(2)
    rows = [(i, random_.normal(i % 3, 0.4, 4).tolist()) for i in range(300)]
    rows += [(299, rows[0][1])]
    odd = [(900, None), (901, [1.0]), (902, [None, 1.0, 1.0, 1.0]), (903, [math.nan, 1.0, 1.0, 1.0]), (904, [math.inf, 1.0, 1.0, 1.0]), (905, [])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(3)
    found, clusters = cluster_vectors(vectors, k=5, rounds=4, length=4)
    points = [(i, np.floor(np.array(x) * 1024).astype(np.int64)) for i, x in rows]
    first = sorted(points, key=lambda p: (hashlib.sha256(f"3:{p[0]}".encode()).hexdigest(), p[1].tolist()))[:5]
    centroids, values = np.array([p[1] for p in first]), np.array([p[1] for p in points])
    for step in range(5):
        distances = ((values[:, None] - centroids[None]) ** 2).sum(axis=2)
        own = distances.argmin(axis=1)
        if step < 4:
            centroids = np.array([values[own == c].sum(axis=0) // max(1, (own == c).sum()) if (own == c).any() else centroids[c] for c in range(5)])
    expected = sorted((i, int(c), int(d)) for (i, _), c, d in zip(points, own, distances.min(axis=1), strict=True))
    assert sorted((r["vec_id"], r["cluster"], r["distance"]) for r in found.collect()) == expected
    about = {r["cluster"]: r for r in clusters.collect()}
    assert all(about[c]["centroid"] == centroids[c].tolist() for c in about)
    assert {r["inertia"] for r in about.values()} == {int(distances.min(axis=1).sum())} == {sum(r["cluster_inertia"] for r in about.values())}


def test_empty_and_few_vectors(spark):
    one = spark.createDataFrame([(1, [0.5, 0.5])], "vec_id long, embedding array<float>")
    found, clusters = cluster_vectors(one, length=2)
    assert [tuple(r) for r in found.collect()] == [(1, 0, 0)] and clusters.count() == 1
    found, clusters = cluster_vectors(one.limit(0), length=2)
    assert found.count() == clusters.count() == 0
