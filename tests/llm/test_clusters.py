"""K-means with box bounds against a plain version, on vectors made up for the tests."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from playlens.llm import clusters


def plain_k_means(rows: list[tuple[int, list[int]]], k: int, rounds: int) -> dict[int, tuple]:
    first = sorted(rows, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())[:k]
    centroids = [list(v) for _, v in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        owner = [nearest(v)[1] for _, v in rows]
        for c in range(len(centroids)):
            members = [v for (_, v), o in zip(rows, owner) if o == c]
            if members:
                centroids[c] = [sum(x) // len(members) for x in zip(*members)]
    found = {i: nearest(v) for i, v in rows}
    inertia = [sum(d for d, o in (found[i] for i, _ in rows) if o == c) for c in range(len(centroids))]
    return {i: (c, d, inertia[c], sum(inertia), centroids[c]) for i, (d, c) in found.items()}


@pytest.mark.parametrize("largest", [1.0, 1e5])
def test_clusters_match_a_plain_version(spark, largest):
    rng = np.random.default_rng(3)
    middles = rng.normal(0, largest, (9, 4))
    rows = [(i, (middles[i % 9] + rng.normal(0, largest / 8, 4)).tolist()) for i in range(400)]
    rows += [(1000 + i, [0.5] * 4) for i in range(300)]
    odd = [(1, None), (2, [1.0] * 3), (3, [1.0, None, 1.0, 1.0]), (4, [float("nan")] * 4), (5, [float("inf")] * 4), (None, [1.0] * 4), (6, [])]
    table = spark.createDataFrame([(*r, "clash") for r in rows + odd], "vec_id long, embedding array<double>, cluster string").repartition(5)
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in rows]
    got = clusters.cluster_vectors(table, clusters=7, rounds=3, width=4).collect()
    assert {r["vec_id"]: tuple(r)[1:] for r in got} == plain_k_means(whole, 7, 3) and len(got) == len(rows)


def test_few_equal_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [1e300, 0.0])], "vec_id long, embedding array<double>")
    got = clusters.cluster_vectors(table, width=2).collect()
    assert len(got) == 3 and {r["distance"] for r in got} == {0}
    assert clusters.cluster_vectors(table.limit(0), width=2).count() == 0


def test_curve_visits_neighbours():
    for axes, bits in ((2, 4), (3, 3), (5, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes), -1).reshape(-1, axes)
        index = clusters.hilbert_index(cells, bits)
        assert sorted(index.tolist()) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(1) == 1).all()


def test_boxes_spare_most_comparisons():
    """On vectors that do form clusters, a block is compared with few centroids."""
    rng = np.random.default_rng(5)
    middles = rng.integers(-1000, 1000, (40, 16))
    x = np.concatenate([m + rng.integers(-40, 40, (256, 16)) for m in middles])
    best, distance, compared = clusters.nearest_centroids(x, middles)
    every = ((x[:, None] - middles) ** 2).sum(-1)
    assert (best == every.argmin(1)).all() and (distance == every.min(1)).all()
    assert compared < 0.1 * every.size
