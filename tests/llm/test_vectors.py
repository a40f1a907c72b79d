"""Nearest-neighbour search on made-up vectors."""

from __future__ import annotations

import numpy as np

from winback.llm import nearest


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(300, 8)).round(2))]
    rows += [(300 + i, rows[0][1]) for i in range(40)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] + [1.0] * 7), (903, []), (904, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found: dict = {}
    for r in nearest.search(vectors, vectors.filter("vec_id % 10 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    x = np.array([v for _, v in rows], np.float32).astype(float)
    for q in range(0, 340, 10):
        score = np.round(x @ x[q], 9)
        score[q] = -np.inf
        want = np.lexsort((np.arange(len(x)), -score))[:20]
        assert found[q] == want.tolist()
    assert set(found) == set(range(0, 340, 10))
    assert nearest.search(vectors.limit(0), vectors).count() == 0


def test_recall_where_only_some_cells_are_visited(spark, monkeypatch):
    monkeypatch.setattr(nearest, "LEAST", 1)
    x = np.random.default_rng(3).normal(size=(1500, 16)).astype(np.float32)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    found = {(r["query_id"], r["vec_id"]) for r in nearest.search(vectors, vectors.filter("vec_id % 15 = 0")).collect()}
    score = x[::15] @ x.T
    score[np.arange(100), np.arange(0, 1500, 15)] = -np.inf
    best = {(15 * q, int(v)) for q, row in enumerate(score) for v in np.argsort(-row)[:nearest.NEIGHBOURS]}
    assert 0.9 * len(best) <= len(best & found) < len(best)
