"""Audience selection on hand-made carts that pin every boundary and tie."""

from __future__ import annotations

from decimal import Decimal

import pytest

from shop import customer, product, tables, ts
from winback.model import Campaign
from winback.operators import audience, carts
from winback.plans.campaign import CampaignRun, CampaignStore, drain_backlog

AS_OF = "2024-01-31 12:00:00"

# (id_cart, id_customer, date_add, date_upd, order, logged type, lines)
CARTS = [
    (1, 1, "2024-01-30 10:00:00", "2024-01-30 10:00:00", None, None, 2),
    (2, 2, "2024-01-24 00:00:00", "2024-01-24 00:00:00", None, None, 1),
    (3, 3, "2024-01-23 23:59:59", "2024-01-30 10:00:00", None, None, 1),
    (4, 4, "2024-01-31 07:00:00", "2024-01-31 08:00:00", None, None, 1),
    (5, 5, "2024-01-31 07:00:00", "2024-01-31 08:00:01", None, None, 1),
    (6, 6, "2024-01-30 10:00:00", "2024-01-30 10:00:00", True, None, 1),
    (7, 7, "2024-01-30 10:00:00", "2024-01-30 10:00:00", False, None, 1),
    (8, 0, "2024-01-30 10:00:00", "2024-01-30 10:00:00", None, None, 1),
    (9, 9, "2024-01-30 10:00:00", "2024-01-30 10:00:00", None, 1, 1),
    (10, 10, "2024-01-30 10:00:00", "2024-01-30 10:00:00", None, 2, 1),
    (11, 11, "2024-01-28 10:00:00", "2024-01-28 10:00:00", None, None, 1),
    (12, 11, "2024-01-29 10:00:00", "2024-01-29 10:00:00", None, None, 1),
    (13, 13, "2024-01-30 10:00:00", "2024-01-30 10:00:00", None, None, 0),
    (14, 14, "2024-01-28 10:00:00", "2024-01-28 10:00:00", None, None, 1),
    (15, 14, "2024-01-29 10:00:00", "2024-01-29 10:00:00", None, None, 0),
    (16, 16, "2024-01-30 10:00:00", "2024-01-30 10:00:00", None, None, 1),
    (17, 16, "2024-01-30 10:00:00", "2024-01-30 10:00:00", None, None, 1),
    (18, 9, "2024-01-29 10:00:00", "2024-01-29 10:00:00", None, None, 1),
]


@pytest.fixture(scope="module")
def shop(spark):
    cart_rows, lines, orders, log = [], [], [], []
    for id_cart, cust, added, upd, order, logged, n_lines in CARTS:
        cart_rows.append(dict(id_cart=id_cart, id_shop=1, id_lang=1, id_customer=cust,
                              date_add=ts(added), date_upd=ts(upd)))
        for k in range(n_lines):
            lines.append(dict(id_cart=id_cart, id_product=k + 1, id_product_attribute=0,
                              id_shop=1, quantity=1, date_add=ts(added)))
        if order is not None:
            orders.append(dict(id_order=100 + id_cart, reference="ABCDEFGHI", id_cart=id_cart,
                               id_customer=cust, id_shop=1, valid=order, current_state=1,
                               total_paid_real=Decimal("0"), date_add=ts(upd)))
        if logged is not None:
            log.append(dict(id_log_email=len(log) + 1, id_email_type=logged, id_cart_rule=0,
                            id_customer=cust, id_cart=id_cart, date_add=ts("2024-01-30 12:00:00")))
    # A type-1 log row without a cart suppresses nothing.
    log.append(dict(id_log_email=99, id_email_type=1, id_cart_rule=0, id_customer=None,
                    id_cart=None, date_add=ts("2024-01-30 12:00:00")))
    # An older version of cart 2 and an exact repeat of cart 1 are absorbed.
    cart_rows.append(dict(cart_rows[1], date_upd=ts("2024-01-20 00:00:00")))
    cart_rows.append(dict(cart_rows[0]))
    customers = [customer(i) for i in sorted({c[1] for c in CARTS} - {0})]
    return tables(spark, carts=cart_rows, cart_lines=lines, shop_orders=orders,
                  reminder_log=log, shop_customers=customers,
                  products=[product(1), product(2)])


def ids(df, col="id_cart"):
    return sorted(r[col] for r in df.select(col).collect())


def test_current_carts_keep_latest_version(shop):
    cur = carts.current_carts(shop.carts)
    assert cur.count() == len(CARTS)
    row = cur.filter("id_cart = 2").first()
    assert row.date_upd == ts("2024-01-24 00:00:00").replace(tzinfo=None)


def test_preview_and_audience(shop):
    campaign = Campaign(as_of=AS_OF)
    assert audience.pending_count(shop, campaign).first().n == 9
    assert ids(audience.abandoned_carts(shop, campaign)) == [1, 2, 4, 10, 12, 13, 15, 17, 18]


def test_sendable_after_and_before_pick(shop):
    campaign = Campaign(as_of=AS_OF)
    assert ids(audience.sendable_carts(shop, campaign)) == [1, 2, 4, 10, 12, 17, 18]
    before = audience.sendable_carts_before_pick(shop, campaign)
    assert ids(before) == [1, 2, 4, 10, 12, 14, 17, 18]
    counts = {r.id_cart: r.n_products for r in before.collect()}
    assert counts[1] == 2 and counts[14] == 1


def test_filters_are_inclusive(shop):
    cur = carts.current_carts(shop.carts)
    assert 2 in ids(carts.created_within(cur, AS_OF, 7))
    assert 3 not in ids(carts.created_within(cur, AS_OF, 7))
    assert 4 in ids(carts.idle_for(cur, AS_OF, 4))
    assert 5 not in ids(carts.idle_for(cur, AS_OF, 4))


def test_in_shops_follows_shop_group(spark, shop):
    cur = carts.current_carts(shop.carts)
    assert carts.in_shops(cur, shop.shops, 2).count() == len(CARTS)
    assert carts.in_shops(cur, shop.shops, 3).count() == 0
    assert carts.in_shops(cur, shop.shops, 42).count() == 0


def test_successive_runs_drain_the_backlog(spark, shop, scratch):
    store = CampaignStore.create(spark, f"{scratch}/store", shop)
    campaign = Campaign(as_of=AS_OF)
    first = CampaignRun(shop, store, campaign, "r1").run()
    assert ids(first) == [1, 2, 4, 10, 12, 17, 18]
    second = CampaignRun(shop, store, campaign, "r2").run()
    assert ids(second) == [11, 16]
    third = CampaignRun(shop, store, campaign, "r3").run()
    assert third.count() == 0
    log = store.log_table()
    assert log.filter("run_id = 'r1'").count() == 7
    assert log.select("id_log_email").distinct().count() == log.count()


def test_rounds_of_a_drain_read_only_the_backlog(spark, shop, scratch, monkeypatch):
    seen, find = [], audience.eligible_carts
    monkeypatch.setattr(audience, "eligible_carts", lambda t, c: seen.append(t) or find(t, c))
    store = CampaignStore.create(spark, f"{scratch}/store", shop)
    rounds = drain_backlog(shop, store, Campaign(as_of=AS_OF)).orderBy("round").collect()
    assert [(r.n_selected, r.n_sent) for r in rounds] == [(9, 7), (4, 2), (2, 0)]
    assert len(seen) > 3 and all(t.carts.count() == 12 for t in seen[1:])


def test_retry_changes_nothing(spark, shop, scratch):
    store = CampaignStore.create(spark, f"{scratch}/store", shop)
    campaign = Campaign(as_of=AS_OF, with_voucher=True)
    first = sorted(CampaignRun(shop, store, campaign, "r1").run().collect())
    again = sorted(CampaignRun(shop, store, campaign, "r1").run().collect())
    assert first == again
    assert store.log().count() == len(shop.reminder_log.collect()) + 7
    assert store.read("vouchers").filter("run_id = 'r1'").count() == 7


def test_restart_after_any_step_matches_uninterrupted_run(spark, shop, scratch):
    campaign = Campaign(as_of=AS_OF, with_voucher=True)
    whole = CampaignStore.create(spark, f"{scratch}/whole", shop)
    expected = sorted(CampaignRun(shop, whole, campaign, "r1").run().collect())
    for stop_after in ("store_audience", "store_vouchers", "store_outbox"):
        store = CampaignStore.create(spark, f"{scratch}/{stop_after}", shop)
        stopped = CampaignRun(shop, store, campaign, "r1")
        for step in ("store_audience", "store_vouchers", "store_outbox"):
            getattr(stopped, step)()
            if step == stop_after:
                break
        finished = sorted(CampaignRun(shop, store, campaign, "r1").run().collect())
        assert finished == expected
        assert store.read("outbox").count() == 7


@pytest.mark.parametrize("run_id", ["scheduled__2024-12-02T00:00:00+00:00", "2024-12-02", 20241202])
def test_any_run_id_sends_the_same(spark, shop, scratch, run_id):
    store = CampaignStore.create(spark, f"{scratch}/store", shop)
    run = CampaignRun(shop, store, Campaign(as_of=AS_OF, with_voucher=True, purge=True), run_id)
    assert ids(run.run()) == [1, 2, 4, 10, 12, 17, 18]
    assert {r.run_id for r in run.store_outbox().collect()} == {str(run_id)}
    store.write_run("outbox", run.store_outbox().limit(0), str(run_id))
    assert store.read("outbox").count() == 0


def test_restart_between_a_write_and_its_marker(spark, shop, scratch, monkeypatch):
    class Stopped(Exception):
        """The run ended here."""

    campaign = Campaign(as_of=AS_OF, with_voucher=True, purge=True)
    whole = CampaignStore.create(spark, f"{scratch}/whole", shop)
    expected = sorted(CampaignRun(shop, whole, campaign, "r1").run().collect())
    survivors = sorted(r.id_cart_rule for r in whole.live_vouchers().collect())
    store = CampaignStore.create(spark, f"{scratch}/store", shop)
    mark = CampaignStore.mark_done
    for stop_at in ("audience", "vouchers", "outbox", "log", "purge"):
        def stop(self, run_id, step):
            if step == stop_at:
                raise Stopped
            mark(self, run_id, step)

        monkeypatch.setattr(CampaignStore, "mark_done", stop)
        with pytest.raises(Stopped):
            CampaignRun(shop, store, campaign, "r1").run()
    monkeypatch.setattr(CampaignStore, "mark_done", mark)
    assert sorted(CampaignRun(shop, store, campaign, "r1").run().collect()) == expected
    assert sorted(r.id_cart_rule for r in store.live_vouchers().collect()) == survivors


@pytest.mark.parametrize("extract", ["sf0.001", "odd"])
def test_one_pass_replay_equals_day_by_day_replay(spark, data_dir, scratch, extract):
    import datetime as dt
    import os

    from winback.plans.campaign import replay_campaign_days, replay_campaign_days_stepwise
    from winback.sources.tables import open_tables
    shop_tables = open_tables(spark, os.path.join(data_dir, extract))
    start, end = dt.date(2024, 11, 20), dt.date(2024, 12, 1)
    fast = [tuple(r) for r in replay_campaign_days(shop_tables, start, end).collect()]
    slow = [tuple(r) for r in replay_campaign_days_stepwise(
        shop_tables, f"{scratch}/replay", start, end).collect()]
    assert fast == slow
    assert len(fast) == 12


def test_store_reseeds_after_an_unfinished_seed(spark, shop, scratch):
    import os
    # What a seed stopped midway leaves behind: a folder, no committed files.
    os.makedirs(f"{scratch}/store/log/run_id=history/_temporary/0")
    store = CampaignStore.create(spark, f"{scratch}/store", shop)
    assert store.log().count() == shop.reminder_log.count()
    assert store.read("vouchers").count() == shop.vouchers.count()
