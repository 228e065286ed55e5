"""Pruning of the top-k search on clustered vectors."""

from __future__ import annotations

import numpy as np

from playlens.llm import neighbours


def test_groups_get_few_rows_of_clustered_data(spark, monkeypatch):
    rng = np.random.default_rng(11)
    centres = rng.normal(0, 1, (60, 16))
    centres /= np.linalg.norm(centres, axis=1)[:, None]
    vectors = centres[np.arange(6000) % 60] + rng.normal(0, 0.01, (6000, 16))
    data = spark.createDataFrame([*enumerate(vectors.tolist())], "vec_id long, embedding array<double>")
    compared = spark.sparkContext.accumulator(0)
    best = neighbours._best

    def counted(at, *rest):
        compared.add(len(at))
        return best(at, *rest)

    monkeypatch.setattr(neighbours, "_best", counted)
    monkeypatch.setattr(neighbours, "QUERIES_PER_GROUP", 4)
    got = {tuple(r) for r in neighbours.top_k(data, data.where("vec_id % 50 = 0")).collect()}
    whole = np.floor(vectors * 1024).astype(np.int64)
    expected = set()
    for q in range(0, 6000, 50):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(6000), -scores)) if i != q][:10]
        expected |= {(q, rank, int(i), int(scores[i])) for rank, i in enumerate(order, 1)}
    assert got == expected
    assert compared.value < 0.25 * 120 * 6000
