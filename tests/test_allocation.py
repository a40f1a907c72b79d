"""Running totals, the voucher budget and linked accounts against plain Python."""

from __future__ import annotations

import os
import random
from decimal import Decimal

from pyspark.sql import functions as F

from winback.operators.components import components
from winback.operators.running import running_total
from winback.plans import allocation, jobs


def test_running_totals_of_a_large_group(spark):
    rng = random.Random(5)
    rows = [(i, "large" if i % 3 else "small", rng.randint(0, 9)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id int, name string, n int").repartition(7)
    want, sums = {}, {}
    for i, name, n in rows:
        want[i] = sums[name] = sums.get(name, 0) + n
    found = running_total(df, F.col("n"), [F.col("id")], by=("name",)).collect()
    assert {r["id"]: r["total"] for r in found} == want
    whole = running_total(df, F.col("n"), [F.desc("id")])
    assert max(r["total"] for r in whole.collect()) == sum(n for *_, n in rows)


def test_budget_goes_to_the_greatest_difference(spark):
    rng = random.Random(6)
    rows = [(i, Decimal(rng.randint(0, 900)) / 100, rng.choice([0.1, 0.2, 0.3, 0.4]), 0.2) for i in range(500)]
    priced = spark.createDataFrame(rows, "id_cart long, discount decimal(38,2), p_voucher double, p_plain double")
    left, want = Decimal("700.00"), set()
    for i, cost, *_ in sorted((r for r in rows if r[2] > r[3]), key=lambda r: (r[3] - r[2], r[0])):
        left -= cost
        if left < 0:
            break
        want.add(i)
    found = {r["id_cart"] for r in allocation.spend(priced, Decimal("700.00")).filter("gets_voucher").collect()}
    assert found == want and 0 < len(want) < 250


def test_allocation_reports_its_fit(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    rows = jobs.voucher_allocation(spark, root, report_path=f"{scratch}/fit").collect()
    assert {r["id_cart"] for r in rows} == {r["id_cart"] for r in jobs.sendable_carts(spark, root).collect()}
    assert all(0 <= r["p_voucher"] <= 1 and 0 <= r["p_plain"] <= 1 for r in rows)
    assert 2 * sum(r["discount"] for r in rows if r["gets_voucher"]) <= sum(r["discount"] for r in rows)
    fit = spark.read.parquet(f"{scratch}/fit").collect()
    assert {r["with_voucher"] for r in fit} == {0.0, 1.0} and all(r["n"] > 0 for r in fit)


def test_components_match_union_find(spark):
    rng = random.Random(7)
    edges = [(i, i + 1) for i in range(0, 60)] + [(500, i) for i in range(400, 460)]  # a chain and a star
    edges += [(rng.randint(1000, 1400), rng.randint(1000, 1400)) for _ in range(250)]
    root = {i: i for edge in edges for i in edge}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: find(i) for i in root if find(i) != i}
