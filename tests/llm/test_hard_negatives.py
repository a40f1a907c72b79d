"""Hard negatives against brute force, on vectors made up for these tests."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from winback.llm import hard_negatives


def brute_force(rows, is_anchor):
    """(anchor, positive, rank, negative, scores) over all pairs of ``rows`` (id, label, vector)."""
    rows = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows}
    score = lambda a, b: sum(x * y for x, y in zip(rows[a][1], rows[b][1]))
    out = set()
    for a in filter(is_anchor, rows):
        ranked = sorted((-score(a, b), b) for b in rows if b != a)
        same = [(-s, b) for s, b in ranked if rows[b][0] == rows[a][0]][:5]
        other = [(-s, b) for s, b in ranked if rows[b][0] != rows[a][0]]
        for p, positive in same:
            fit = [(n, b) for n, b in other if 80 * p <= 100 * n <= 100 * p][:5]
            out |= {(a, positive, rank, b, p, n) for rank, (n, b) in enumerate(fit, 1)}
    return out


def test_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 16)
    monkeypatch.setattr(hard_negatives, "BLOCK", 100)
    rng = np.random.default_rng(8)
    points = rng.normal(size=(6, 5))[rng.integers(0, 6, 500)] + rng.normal(size=(500, 5)) / 3
    points = points.astype(np.float32)
    rows = [(i, i % 4, v.tolist()) for i, v in enumerate(points)]
    rows += [(500 + i, i % 4, rows[0][2]) for i in range(60)]  # equal vectors
    odd = [(900, None, [1.0] * 5), (901, 1, None), (902, 1, [1.0, None, 1.0, 1.0, 1.0]), (903, 1, []),
           (904, 1, [float("nan")] * 5), (905, 1, [float("inf")] * 5), (906, 1, [9.0]), (None, 1, [9.0] * 5)]
    schema = "vec_id long, label int, embedding array<float>, score string"
    vectors = spark.createDataFrame([(*r, "clash") for r in [*rows, *rows[:3], *odd]], schema)
    anchors = F.col("vec_id") % 10 == 0
    found = [tuple(r) for r in hard_negatives.mine_negatives(vectors, anchors).collect()]
    want = brute_force(rows, lambda i: i % 10 == 0)
    assert len(found) == len(want) > 500 and set(found) == want
    assert hard_negatives.mine_negatives(vectors.limit(0), anchors).count() == 0
    assert hard_negatives.mine_negatives(vectors, F.lit(False)).count() == 0


def test_large_components_stay_exact(spark):
    rows = [(0, 0, [2.0**20, 1.0]), (1, 0, [2.0**20, 3.0]), (2, 1, [2.0**20, 2.0]), (3, 1, [2.0**20, 2.5])]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    found = {tuple(r) for r in hard_negatives.mine_negatives(vectors, F.col("vec_id") == 0).collect()}
    assert found == brute_force(rows, lambda i: i == 0) and len(found) == 2
