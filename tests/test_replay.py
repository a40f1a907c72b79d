"""Replays of past campaign days where carts pass from one customer to another."""

from __future__ import annotations

import datetime as dt

from shop import customer, product, tables, ts
from winback.plans.campaign import replay_campaign_days, replay_campaign_days_stepwise

# Made-up versions: (id_cart, id_customer, created, changed).
VERSIONS = [
    (1, 1, "2024-11-20 10:00:00", "2024-11-20 10:00:00"),
    (1, 2, "2024-11-20 10:00:00", "2024-11-22 10:00:00"),  # sent to customer 1 before
    (2, 2, "2024-11-21 10:00:00", "2024-11-21 10:00:00"),
    (3, 2, "2024-11-19 10:00:00", "2024-11-19 10:00:00"),
    (4, 3, "2024-11-20 11:00:00", "2024-11-20 11:00:00"),
    (4, 1, "2024-11-20 11:00:00", "2024-11-21 11:00:00"),
    (5, 0, "2024-11-20 12:00:00", "2024-11-20 12:00:00"),
    (5, 3, "2024-11-20 12:00:00", "2024-11-21 12:00:00"),
    (6, 4, "2024-11-21 12:00:00", "2024-11-21 12:00:00"),
]


def test_a_cart_that_changes_customer_is_sent_once(spark, scratch):
    shop = tables(
        spark, products=[product(1)], shop_customers=[customer(i) for i in range(1, 5)],
        carts=[dict(id_cart=c, id_shop=1, id_lang=1, id_customer=who, date_add=ts(made), date_upd=ts(changed))
               for c, who, made, changed in VERSIONS],
        cart_lines=[dict(id_cart=c, id_product=1, id_product_attribute=0, id_shop=1, quantity=1,
                         date_add=ts("2024-11-19 10:00:00")) for c in range(1, 7)])
    days = dt.date(2024, 11, 20), dt.date(2024, 11, 27)
    once = [tuple(r) for r in replay_campaign_days(shop, *days).collect()]
    assert once == [tuple(r) for r in replay_campaign_days_stepwise(shop, f"{scratch}/replay", *days).collect()]
    assert sum(n_sent for _, _, n_sent, _ in once) == 6
