"""Clusters against a plain version in Python's whole numbers."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from pollwise.llm.clusters import cluster_vectors, nearest, squared_distances

SCHEMA = "vec_id long, embedding array<float>"


def plain_version(rows, k, rounds, width):
    kept = []
    for vec_id, vector in rows:
        if vector is not None and len(vector) == width and all(x is not None and math.isfinite(x) for x in vector):
            kept.append((vec_id, [math.floor(1024 * float(np.float32(x))) for x in vector]))
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), i) for i, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        near = assign()
        for i in range(len(centroids)):
            own = [v for (_, v), (_, cluster) in zip(kept, near, strict=True) if cluster == i]
            if own:
                centroids[i] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    near = assign()
    inertia = [sum(d for d, cluster in near if cluster == i) for i in range(len(centroids))]
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted(repr((vec_id, i, d, inertia[i], sum(inertia), names[i])) for (vec_id, _), (d, i) in zip(kept, near, strict=True))


@pytest.mark.parametrize("rounds", [0, 1, 10])
def test_equals_the_plain_version(spark, rounds):
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(12, 6))
    rows = [(i, (middles[i % 12] + rng.normal(size=6) / 4).tolist()) for i in range(400)] + [(1000 + i, [0.5] * 6) for i in range(150)]
    found = cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), k=8, rounds=rounds, width=6)
    assert sorted(repr(tuple(r)) for r in found.collect()) == plain_version(rows, 8, rounds, 6)


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (1, [-1.0, 2.0]), (2, None), (3, []), (4, [1.0]), (5, [1.0, None]), (6, [float("nan"), 1.0]), (7, [float("inf"), 1.0]), (None, [0.0, -0.0001])]
    docs = spark.createDataFrame([(*r, "x", 9) for r in rows], SCHEMA + ", cluster string, vector int")
    found = cluster_vectors(docs, width=2)
    assert sorted(repr(tuple(r)) for r in found.collect()) == plain_version(rows, 8, 10, 2)
    assert cluster_vectors(docs.limit(0), width=2).collect() == []
    assert cluster_vectors(spark.createDataFrame([(1, [2e5, 1.0])], SCHEMA), width=2).collect() == []


def test_bounds_never_rule_out_the_nearest():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-50, 50, (3000, 3))
    centroids, pivots = rng.integers(-50, 50, (40, 3)), rng.integers(-50, 50, (5, 3))
    centroids[7] = centroids[3]
    to_pivots = np.sqrt(np.stack([squared_distances(vectors, p) for p in pivots], axis=1).astype(float))
    cluster, distance = nearest(vectors, to_pivots, centroids, pivots)
    exact = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (cluster == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()
