"""The recovery model learns a planted signal and scores the audience.

All carts, sends and orders here are made up for the test: carts with more
products recover after a reminder, others do not.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from shop import customer, product, tables, ts
from winback.model import Campaign
from winback.plans import propensity


def _shop(spark, n=240):
    rng = random.Random(7)
    carts, lines, log, orders = [], [], [], []
    start = dt.datetime(2024, 9, 1, tzinfo=dt.timezone.utc)
    for i in range(1, n + 1):
        created = start + dt.timedelta(hours=6 * i)
        n_products = rng.randint(1, 6)
        carts.append(dict(id_cart=i, id_shop=1, id_lang=1, id_customer=i, date_add=created,
                          date_upd=created + dt.timedelta(hours=1)))
        for k in range(n_products):
            lines.append(dict(id_cart=i, id_product=k + 1, id_product_attribute=0, id_shop=1,
                              quantity=1, date_add=created))
        sent = created + dt.timedelta(hours=6)
        log.append(dict(id_log_email=i, id_email_type=1, id_cart_rule=0, id_customer=i,
                        id_cart=i, date_add=sent))
        recovers = n_products >= 4 if rng.random() > 0.1 else n_products < 4
        if recovers:
            orders.append(dict(id_order=i, reference="ABCDEFGHI", id_cart=i, id_customer=i,
                               id_shop=1, valid=True, current_state=2,
                               total_paid_real=Decimal("20"),
                               date_add=sent + dt.timedelta(days=1)))
    # Two fresh abandoned carts to score at the end of the period.
    end = start + dt.timedelta(hours=6 * n + 48)
    for j, n_products in ((n + 1, 6), (n + 2, 1)):
        carts.append(dict(id_cart=j, id_shop=1, id_lang=1, id_customer=j,
                          date_add=end - dt.timedelta(hours=10),
                          date_upd=end - dt.timedelta(hours=8)))
        for k in range(n_products):
            lines.append(dict(id_cart=j, id_product=k + 1, id_product_attribute=0, id_shop=1,
                              quantity=1, date_add=end - dt.timedelta(hours=10)))
    people = [customer(i) for i in range(1, n + 3)]
    return tables(spark, carts=carts, cart_lines=lines, reminder_log=log, shop_orders=orders,
                  shop_customers=people, products=[product(k) for k in range(1, 7)]), end


def test_holdout_auc_finds_the_signal(spark):
    shop, end = _shop(spark)
    split = ts("2024-10-01 00:00:00").replace(tzinfo=None)
    auc, base = propensity.holdout_auc(shop, split)
    assert 0.0 < base < 1.0
    assert auc > 0.8


def test_scores_rank_the_audience(spark):
    shop, end = _shop(spark)
    campaign = Campaign(as_of=end.replace(tzinfo=None).isoformat(sep=" "))
    scores = {r.id_cart: r.score for r in propensity.recovery_propensity(shop, campaign).collect()}
    assert set(scores) == {241, 242}
    assert all(0.0 <= s <= 1.0 for s in scores.values())
    assert scores[241] > scores[242]


def test_features_ignore_what_happens_after_the_send(spark):
    cart = dict(id_cart=1, id_shop=1, id_lang=1, id_customer=1, date_add=ts("2024-10-01 08:00:00"),
                date_upd=ts("2024-10-01 09:00:00"))
    line = dict(id_cart=1, id_product=1, id_product_attribute=0, id_shop=1, quantity=2,
                date_add=ts("2024-10-01 08:00:00"))
    send = dict(id_log_email=1, id_email_type=1, id_cart_rule=0, id_customer=1, id_cart=1,
                date_add=ts("2024-10-01 18:00:00"))
    order = dict(id_order=1, reference="ABCDEFGHI", id_cart=7, id_customer=1, id_shop=1, valid=True,
                 current_state=2, total_paid_real=Decimal("20"), date_add=ts("2024-09-01 00:00:00"))
    later = ts("2024-10-20 00:00:00")
    fixed = dict(shop_customers=[customer(1)], products=[product(1), product(2)])
    before = tables(spark, carts=[cart], cart_lines=[line], reminder_log=[send], shop_orders=[order],
                    **fixed)
    after = tables(spark, carts=[cart, cart | dict(date_upd=later)],
                   cart_lines=[line, line | dict(id_product=2, date_add=later)],
                   reminder_log=[send, send | dict(id_log_email=2, date_add=later)],
                   shop_orders=[order, order | dict(id_order=2, date_add=later)], **fixed)
    rows = [propensity.training_set(shop).filter("id_log_email = 1").select(*propensity.FEATURES).first()
            for shop in (before, after)]
    assert rows[0] == rows[1]
    assert (rows[0].idle_hours, rows[0].units, rows[0].past_orders) == (9, 2, 1)
