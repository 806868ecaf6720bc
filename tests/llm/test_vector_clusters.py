"""Clustering of vectors against plain integer k-means."""

import hashlib
import math
import random

import numpy as np

from riskscope.llm import vector_clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance int"


def plain_clusters(rows, clusters, rounds):
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) by comparing all."""
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for _, v in kept]
    for _ in range(rounds):
        found = assign()
        for k in range(len(centroids)):
            own = [v for (_, v), (_, c) in zip(kept, found) if c == k]
            if own:
                centroids[k] = [sum(x) // len(own) for x in zip(*own)]
    found = assign()
    inertia = [sum(d for d, c in found if c == k) for k in range(len(centroids))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, inertia[c], sum(inertia), digest[c]) for (i, _), (d, c) in zip(kept, found))


def test_clusters_equal_plain_ones_with_odd_rows(spark):
    rng = random.Random(3)
    centers = [[rng.gauss(0, 0.3) for _ in range(64)] for _ in range(9)]
    rows = [(i, [float(np.float32(x + rng.gauss(0, 0.1))) for x in rng.choice(centers)]) for i in range(400)]
    rows += [(1000 + i, rows[7][1]) for i in range(300)]  # a hot vector
    rows += [rows[3], (3, rows[9][1]), (2000, [0.0] * 64), (2001, [1e4] * 64)]  # repeated row and id
    odd = [(3000, None), (3001, []), (3002, [0.5] * 63), (3003, [None] + [0.5] * 63),
           (3004, [float("nan")] + [0.5] * 63), (3005, [float("-inf")] + [0.5] * 63)]
    table = spark.createDataFrame([(i, v, "own", 1) for i, v in rows + odd], SCHEMA).repartition(7)
    for clusters, rounds in ((16, 3), (5, 2)):
        got = vector_clusters.cluster_vectors(table, clusters, rounds)
        assert sorted(tuple(r) for r in got.collect()) == plain_clusters(rows + odd, clusters, rounds)


def test_few_equal_and_no_vectors(spark):
    same = [(i, [0.25] * 64) for i in range(5)]
    table = spark.createDataFrame([(i, v, "own", 1) for i, v in same], SCHEMA)
    got = vector_clusters.cluster_vectors(table)
    assert sorted(tuple(r) for r in got.collect()) == plain_clusters(same, 16, 3)
    empty = vector_clusters.cluster_vectors(table.limit(0))
    assert empty.columns == got.columns and empty.count() == 0


def test_bounds_hold_and_spare_comparisons():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-40, 40, (16, 64))
    rows = centroids[rng.integers(0, 16, 2000)] + rng.integers(-6, 7, (2000, 64))
    simplex = vector_clusters.Simplex.over(centroids, 8)
    to_pivots = vector_clusters.squared_distances(rows, simplex.pivots)
    cluster, distance, measured = vector_clusters.nearest(rows, to_pivots, simplex, centroids)
    every = vector_clusters.squared_distances(rows, centroids)
    assert (cluster == every.argmin(1)).all() and (distance == every.min(1)).all()
    assert measured < every.size / 2
    at = simplex.apexes(to_pivots)
    around = simplex.apexes(vector_clusters.squared_distances(centroids, simplex.pivots))
    low = ((at[:, None] - around[None]) ** 2).sum(2)
    high = low + 4 * np.outer(at[:, -1], around[:, -1])
    assert (low <= every * (1 + 1e-9) + 1e-6).all() and (every <= high * (1 + 1e-9) + 1e-6).all()
