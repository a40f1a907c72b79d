"""What reminders earn, against SQL and a plain bootstrap."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from oracle import assert_same, duck_connection
from winback.plans import jobs, returns


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_means_match_sql(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    assert_same(jobs.campaign_return(spark, root).drop("low", "high"), duck_connection(root), returns.MEAN_RETURN_SQL)


def test_limits_match_a_plain_bootstrap(spark):
    rng = random.Random(3)
    rows = []
    for i in range(1200):  # made-up carts: customers with several, and few large payments
        shop, customer = (1, rng.randint(1, 400)) if i % 8 else (2, rng.randint(1, 60))
        reminded = rng.random() < 0.6
        rows.append((i, shop, customer, reminded, rng.choice([20, 50, 300]) if rng.random() < 0.3 + 0.2 * reminded else 0))
    carts = spark.createDataFrame(rows, "id_cart long, id_shop long, id_customer long, reminded boolean, paid int")
    found = {r["id_shop"]: r for r in returns.gains(carts).collect()}
    assert found[2]["gain"] is not None and found[2]["low"] is None and found[2]["high"] is None

    sums = {}
    for _, shop, customer, reminded, paid in rows:
        if shop == 1:
            s = sums.setdefault(customer, [0, 0, 0, 0])
            s[0 if reminded else 1] += 1
            s[2 if reminded else 3] += paid
    table, draw = np.array(list(sums.values())), np.random.default_rng(4)
    n_r, n_l, s_r, s_l = np.array([table[draw.integers(0, len(table), len(table))].sum(0) for _ in range(8000)]).T
    low, high = np.quantile(s_r / n_r - s_l / n_l, [0.025, 0.975])
    assert abs(found[1]["low"] - low) < 0.1 * (high - low) and abs(found[1]["high"] - high) < 0.1 * (high - low)


def test_no_carts(spark):
    carts = spark.createDataFrame([], "id_cart long, id_shop long, id_customer long, reminded boolean, paid int")
    assert returns.gains(carts).collect() == []
