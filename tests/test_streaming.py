"""Streaming jobs on small made-up feeds, checked against their batch definitions."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pandas as pd

from shop import frame, ts
from winback.model import SCHEMAS
from winback.streaming import idle, jobs


def _event(eid, at, cart, kind="touch", customer=5, shop=1):
    return dict(event_id=eid, ts=ts(at), id_cart=cart, id_customer=customer, id_shop=shop,
                kind=kind, id_product=None, quantity=None)


FEED = [
    [_event(1, "2024-11-01 10:00:00", 1), _event(2, "2024-11-01 10:00:00", 2),
     _event(3, "2024-11-01 10:00:00", 3), _event(4, "2024-11-01 10:00:00", 4, customer=0)],
    [_event(5, "2024-11-01 11:00:00", 2, kind="order"), _event(6, "2024-11-01 13:00:00", 3),
     _event(6, "2024-11-01 13:00:00", 3), _event(7, "2024-11-01 14:00:00", 4, customer=9)],
    [_event(8, "2024-11-01 18:00:00", 4, customer=0), _event(9, "2024-11-03 00:00:00", 10)],
]


def _send(i, at, rule=0, kind=1):
    return dict(id_log_email=i, id_email_type=kind, id_cart_rule=rule, id_customer=i,
                id_cart=i, date_add=ts(at))


def test_schemas_cover_stream_tables():
    assert "ts" in SCHEMAS["cart_events"].fieldNames()


def _start_twice(start, folder, first, later, table):
    """Run ``start`` on the rows ``first``, then again, from its checkpoint, on ``later`` as well."""
    _stage_rows(folder, first, table)
    start()
    _stage_rows(folder, later, table)
    start()


def _stage_rows(folder, df, table):
    df.select(*SCHEMAS[table].fieldNames()).coalesce(1).write.mode("append").parquet(folder)


def test_reminders_pass_once_and_follow_the_current_log(spark, scratch):
    idle_row = "id_cart long, id_customer long, created_at timestamp, last_touch timestamp, fire_at timestamp"
    fired = lambda *rows: spark.createDataFrame([(i, i, ts(at), ts(at), ts(at)) for i, at in rows], idle_row)
    idle_sink, shop = f"{scratch}/idle", f"{scratch}/shop"
    start = lambda: jobs.start_remind_once(spark, idle_sink, shop, f"{scratch}/out", f"{scratch}/ck")
    frame(spark, "reminder_log", [_send(9, "2024-10-01 03:00:00")]).write.parquet(f"{shop}/reminder_log.parquet")
    fired((1, "2024-11-01 10:00:00"), (9, "2024-11-01 10:00:00")).write.parquet(idle_sink)
    start()
    frame(spark, "reminder_log", [_send(2, "2024-11-02 03:00:00")]).write.mode("append").parquet(
        f"{shop}/reminder_log.parquet")
    fired((1, "2024-11-30 10:00:00"), (2, "2024-11-30 10:00:00"), (3, "2024-11-30 10:00:00")).write.mode(
        "append").parquet(idle_sink)
    start()
    assert sorted(r.id_cart for r in idle.read_reminded(spark, f"{scratch}/out").collect()) == [1, 3]


def _order(i, cart, at, valid=True):
    return dict(id_order=i, reference="ABCDEFGHI", id_cart=cart, id_customer=1, id_shop=1, valid=valid,
                current_state=2, total_paid_real=Decimal("10"), date_add=ts(at))


def test_recovered_orders_meet_across_batches_and_restarts(spark, scratch):
    sent, ordered, out = f"{scratch}/log", f"{scratch}/orders", f"{scratch}/out"
    start = lambda: jobs.start_recovered_orders(spark, sent, ordered, out, f"{scratch}/ck", files_per_batch=1)
    log = lambda *rows: _stage_rows(sent, frame(spark, "reminder_log", rows), "reminder_log")
    orders = lambda *rows: _stage_rows(ordered, frame(spark, "shop_orders", rows), "shop_orders")
    # Orders run far ahead of the log, so they wait for their sends.
    orders(_order(1, 1, "2024-11-02 03:00:00"), _order(2, 1, "2024-11-08 03:00:00"), _order(3, 1, "2024-11-08 03:00:01"))
    orders(_order(4, 2, "2024-11-20 03:00:00", valid=False), _order(5, 2, "2024-11-20 03:00:00"))
    log(_send(3, "2024-10-20 03:00:00"))
    start()
    log(_send(1, "2024-11-01 03:00:00"))
    log(_send(2, "2024-11-20 02:59:59"), _send(7, "2024-11-20 03:00:00", kind=2))
    start()
    # Exactly one day behind the newest send of its stream, and still in time.
    log({**_send(8, "2024-11-19 02:59:59"), "id_cart": 2})
    start()
    start()
    pairs = sorted((r.id_log_email, r.id_order) for r in spark.read.parquet(out).collect())
    assert pairs == [(1, 1), (1, 2), (2, 5), (8, 5)]


class BlockState:
    """The state of one block of carts, as Spark hands it to the state function."""

    exists, get, woken_at = False, None, None

    def __init__(self, watermark_ms):
        self.watermark_ms = watermark_ms

    def getCurrentWatermarkMs(self):
        return self.watermark_ms

    def update(self, value):
        self.exists, self.get = True, value

    def remove(self):
        self.exists, self.get = False, None

    def setTimeoutTimestamp(self, at):
        self.woken_at = at


def test_neighbouring_carts_share_one_state_call():
    hour, state = 3_600_000_000, BlockState(watermark_ms=0)
    step = idle._idle_state_fn(4, 7, 365)
    columns = ["id_cart", "event_id", "ts_us", "is_order", "id_customer"]
    batch = lambda *rows: iter([pd.DataFrame(rows, columns=columns)])
    # Cart 1 rests after two events at 2 h, cart 2 orders, cart 3 comes back before four hours have passed.
    first = batch((1, 1, hour, False, 7), (1, 3, 2 * hour, False, 7), (1, 2, 2 * hour, False, 7),
                  (2, 4, hour, False, 8), (2, 5, 3 * hour, True, 8), (3, 6, 2 * hour, False, 9))
    assert list(step((0,), first, state)) == []
    assert state.woken_at == 6 * 3_600_000 - 1
    state.watermark_ms = 6 * 3_600_000
    fired = pd.concat(step((0,), batch((3, 7, 6 * hour, False, 9)), state))
    assert fired.values.tolist() == [[1, 7, hour, 2 * hour, 6 * hour]]
    state.watermark_ms = 10 * 3_600_000
    fired = pd.concat(step((0,), iter([]), state))
    assert fired.values.tolist() == [[3, 9, 2 * hour, 6 * hour, 10 * hour]]
    state.watermark_ms = 400 * 24 * 3_600_000
    assert list(step((0,), iter([]), state)) == [] and not state.exists
