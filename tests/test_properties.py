"""Properties of the audience and the snapshot over generated carts."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shop import customer, product, tables
from winback.model import Campaign
from winback.operators import audience, carts

AS_OF = dt.datetime(2024, 1, 31, 12, 0, tzinfo=dt.timezone.utc)

version = st.tuples(
    st.integers(1, 12),          # id_cart
    st.integers(0, 5),           # id_customer (0: guest)
    st.integers(0, 10 * 24),     # hours before as_of of creation
    st.integers(0, 48),          # hours after creation of the change
)


def _shop(spark, versions, orders, logged, empty):
    rows = []
    seen = {}
    versions_seen = set()
    for id_cart, cust, back, later in versions:
        added = AS_OF - dt.timedelta(hours=back)
        first = seen.setdefault(id_cart, (cust, added))
        if (id_cart, later) in versions_seen:
            continue  # rows sharing a cart and a change time are copies
        versions_seen.add((id_cart, later))
        rows.append(dict(id_cart=id_cart, id_shop=1, id_lang=1, id_customer=cust,
                         date_add=first[1], date_upd=first[1] + dt.timedelta(hours=later)))
    lines = [dict(id_cart=c, id_product=1, id_product_attribute=0, id_shop=1, quantity=1,
                  date_add=AS_OF) for c in seen if c not in empty]
    from decimal import Decimal
    order_rows = [dict(id_order=c, reference="ABCDEFGHI", id_cart=c, id_customer=1, id_shop=1,
                       valid=c % 2 == 0, current_state=1, total_paid_real=Decimal("1"),
                       date_add=AS_OF) for c in orders]
    log = [dict(id_log_email=c, id_email_type=1, id_cart_rule=0, id_customer=1, id_cart=c,
                date_add=AS_OF) for c in logged]
    return tables(spark, carts=rows, cart_lines=lines, shop_orders=order_rows, reminder_log=log,
                  shop_customers=[customer(i) for i in range(1, 6)], products=[product(1)])


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(versions=st.lists(version, min_size=1, max_size=25),
       orders=st.sets(st.integers(1, 12), max_size=4),
       logged=st.sets(st.integers(1, 12), max_size=4),
       empty=st.sets(st.integers(1, 12), max_size=4))
def test_audience_properties(spark, versions, orders, logged, empty):
    shop = _shop(spark, versions, orders, logged, empty)
    campaign = Campaign(as_of="2024-01-31 12:00:00")
    picked = audience.abandoned_carts(shop, campaign).collect()
    customers = [r.id_customer for r in picked]
    assert len(customers) == len(set(customers))
    assert 0 not in customers
    assert not {r.id_cart for r in picked} & (set(orders) | set(logged))
    sendable = audience.sendable_carts(shop, campaign).collect()
    assert {r.id_cart for r in sendable} <= {r.id_cart for r in picked}
    assert audience.pending_count(shop, campaign).first().n == len(picked)
    before = audience.sendable_carts_before_pick(shop, campaign).collect()
    assert len(before) >= len(sendable)
    # Repartitioning the input changes nothing.
    shuffled = shop.with_table("carts", shop.carts.repartition(7))
    again = audience.abandoned_carts(shuffled, campaign).collect()
    assert sorted(again) == sorted(picked)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(versions=st.lists(version, min_size=1, max_size=30), split=st.integers(0, 30))
def test_snapshot_merge_in_pieces_equals_whole(spark, versions, split):
    shop = _shop(spark, versions, set(), set(), set())
    whole = sorted(carts.current_carts(shop.carts).collect())
    rows = shop.carts.collect()
    first = spark.createDataFrame(rows[:split], shop.carts.schema)
    second = spark.createDataFrame(rows[split:], shop.carts.schema)
    merged = carts.merge_carts(carts.current_carts(second), first)
    assert sorted(merged.collect()) == whole
    twice = carts.merge_carts(merged, first)
    assert sorted(twice.collect()) == whole
