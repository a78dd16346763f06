"""Clusters of vectors against plain k-means in whole numbers, on vectors made up for the tests."""

import hashlib

import numpy as np
import pytest

from logspark.llm import clusters

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def plain_clusters(rows: list[tuple], width: int, k: int, rounds: int) -> list[tuple]:
    kept = [(i, [int(np.floor(256 * x)) for x in v]) for i, v, _ in rows
            if v is not None and len(v) == width and all(x is not None and np.isfinite(x) for x in v)]
    name = lambda r: (hashlib.sha256(f"2:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1])
    centroids = [v for _, v in sorted(kept, key=name)[:k]]
    for step in range(rounds + 1):
        far = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids] for _, v in kept]
        nearest = [f.index(min(f)) for f in far]
        if step < rounds:
            for c in set(nearest):
                members = [v for (_, v), n in zip(kept, nearest) if n == c]
                centroids[c] = [sum(x) // len(members) for x in zip(*members)]
    total = {c: sum(min(f) for f, n in zip(far, nearest) if n == c) for c in nearest}
    return [(i, n, min(f), total[n], sum(total.values()), centroids[n]) for (i, _), f, n in zip(kept, far, nearest)]


@pytest.mark.parametrize("scale", [1, 2**26 / 256])
def test_cluster_vectors(spark, scale):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(5, 4))[rng.integers(5, size=300)] + rng.normal(size=(300, 4)) * 0.1
    points /= np.abs(points).max()
    rows = [(i, (p * scale).tolist(), "mine") for i, p in enumerate(points)]
    rows += rows[:5] + [(900, rows[0][1], "mine"), (None, rows[9][1], "mine"), (901, None, None), (902, [1.0], None),
                        (903, [1.0, None, 1.0, 1.0], None), (904, [1.0, float("nan"), 1.0, 1.0], None), (905, [0.0] * 4, None)]
    found = clusters.cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), width=4, n_clusters=12)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain_clusters(rows, 4, 12, 5), key=str)


def test_fewer_vectors_than_clusters(spark):
    rows = [(1, [0.5, 0.5], None), (2, [0.5, 0.5], None)]
    found = clusters.cluster_vectors(spark.createDataFrame(rows, SCHEMA), width=2)
    assert [r.cluster for r in found.collect()] == [0, 0]
    assert clusters.cluster_vectors(spark.createDataFrame([], SCHEMA), width=2).collect() == []


def test_centroids_come_no_nearer_than_the_bound():
    rng = np.random.default_rng(3)
    tightened = 0
    for _ in range(300):
        old = rng.normal(size=(4, 3))
        new = old + rng.normal(size=(4, 3)) * rng.choice([0.01, 0.3, 2])
        radii = rng.uniform(0, 2, 4)
        bound = clusters.approach(old, new, radii)
        moved = np.linalg.norm(new - old, axis=1)
        for i in range(4):
            inside = rng.normal(size=(400, 3))
            inside *= (radii[i] * rng.uniform(size=(400, 1)) ** 0.2) / np.linalg.norm(inside, axis=1, keepdims=True)
            points = old[i] + inside
            nearer = [np.linalg.norm(points - old[j], axis=1) - np.linalg.norm(points - new[j], axis=1)
                      for j in range(4) if j != i]
            assert np.max(nearer) <= bound[i] + 1e-9
            tightened += bound[i] < 0.9 * max(moved[j] for j in range(4) if j != i)
    assert tightened > 300
