"""Clusters against a plain computation with Python's whole numbers."""

from __future__ import annotations

import math
import random
from hashlib import sha256

import numpy as np

from starmart.llm import walsh_clusters

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_clusters(vectors: dict[int, list[int]], clusters: int, rounds: int) -> dict[int, tuple[int, int, str]]:
    order = sorted(vectors, key=lambda i: sha256(f"2:{i}".encode()).hexdigest())
    centroids = [vectors[i] for i in order[:clusters]]

    def find(v: list[int]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        held: dict[int, list[list[int]]] = {}
        for v in vectors.values():
            held.setdefault(find(v)[1], []).append(v)
        for i, members in held.items():
            centroids[i] = [sum(column) // len(members) for column in zip(*members, strict=True)]
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {i: (*find(v), digests[find(v)[1]]) for i, v in vectors.items()}


def test_clusters_equal_a_plain_computation(spark, tmp_path):
    draw = random.Random(4)
    rows = [(i, [float(np.float32(draw.gauss(i % 7, 1))) for _ in range(64)], 0) for i in range(300)]
    rows += [(300 + i, rows[5][1], None) for i in range(60)]  # one vector many times
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = walsh_clusters.vector_clusters(spark, str(tmp_path)).collect()

    whole = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows}
    expected = plain_clusters(whole, 40, 5)
    assert {r.vec_id: (r.distance, r.cluster, r.centroid_sha256) for r in found} == expected
    assert {r.inertia for r in found} == {sum(d for d, _, _ in expected.values())}
    for r in found:
        assert r.cluster_inertia == sum(d for d, c, _ in expected.values() if c == r.cluster)


def test_search_finds_the_first_of_equally_near_centroids():
    draw = np.random.default_rng(1)
    points = draw.integers(-3, 3, (500, 64))
    centroids = np.concatenate([draw.integers(-3, 3, (20, 64)), points[:10], points[:10]])
    found, distance = walsh_clusters.nearest(points @ walsh_clusters.WALSH.T, centroids @ walsh_clusters.WALSH.T)
    all_distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (found == all_distances.argmin(axis=1)).all()
    assert (distance == all_distances.min(axis=1)).all()


def test_odd_vectors(spark):
    one, large = [0.5] * 64, [65_535.99] * 64
    rows = [(1, one, 0), (1, one, 0), (None, one, 0), (2, None, 0), (3, [], 0), (4, [0.5] * 63, 0), (5, [*one[1:], None], 0)]
    rows += [(6, [*one[1:], math.nan], 0), (7, [*one[1:], math.inf], 0), (8, [*one[1:], 65_536.0], 0), (9, large, 0), (10, [-x for x in large], 0)]
    vectors = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as cluster", "2 as coefficients", "3 as vector", "4 as distance")
    found, centroids = walsh_clusters.cluster_vectors(vectors)
    assert sorted((r.vec_id or 0, r.distance) for r in found.collect()) == [(0, 0), (1, 0), (1, 0), (9, 0), (10, 0)]
    assert len(centroids) == 5
    found, centroids = walsh_clusters.cluster_vectors(vectors, clusters=1, rounds=0)
    far = {r.vec_id: r.distance for r in found.where("vec_id > 1").collect()}
    assert len(centroids) == 1 and all(d > 2**53 for d in far.values())
    found, centroids = walsh_clusters.cluster_vectors(spark.createDataFrame([], SCHEMA))
    assert found.columns == ["vec_id", "cluster", "distance"] and found.count() == 0 and len(centroids) == 0
