"""Suggestions: a featured product, in every cart, doesn't bring all products into every cart's scoring."""

from __future__ import annotations

from winback.operators import suggestions


def test_few_products_are_scored_for_a_cart_with_a_featured_one(spark):
    # Product 1 goes with 400 others, ever more weakly; product 2 with three of them.
    pairs = [(1, p, 1 / (p - 1)) for p in range(2, 402)] + [(2, p, 0.5) for p in (1, 10, 11)]
    places = {1: 0, 2: 0}
    rows = [(own, p, w, places.__setitem__(own, places[own] + 1) or places[own]) for own, p, w in pairs]
    weights = spark.createDataFrame(rows, "own long, id_product long, weight double, place int")
    weights = weights.withColumn("level", suggestions.level(weights["weight"]))
    held = spark.createDataFrame([(7, 1), (7, 2), (8, 1), (9, 2)], "id_cart long, id_product long")
    found = {}
    for row in suggestions.promising(held, weights, 3).collect():
        found.setdefault(row.id_cart, set()).add(row.id_product)
    assert found == {7: {3, 4, 5, 6, 7, 8, 9, 10, 11}, 8: {2, 3, 4}, 9: {1, 10, 11}}
