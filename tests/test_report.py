"""Conversion report, purge and rate rounding on hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shop import frame, ts
from winback.functions.text import rate_2dp
from winback.operators import report, vouchers

AS_OF = "2024-01-31 12:00:00"

# (id_log_email, id_email_type, id_cart_rule, date_add, valid orders, invalid orders)
SENDS = [
    (1, 1, 101, "2024-01-30 06:00:00", 1, 0),
    (2, 1, 102, "2024-01-30 06:00:01", 1, 0),
    (3, 1, 103, "2024-01-30 06:00:01", 0, 1),
    (4, 1, 104, "2024-01-29 06:00:00", 2, 0),
    (5, 1, 0, "2024-01-01 00:00:00", 0, 0),
    (6, 1, 106, "2023-12-31 23:59:59", 1, 0),
    (7, 2, 107, "2024-01-30 06:00:00", 1, 0),
]


def _tables(spark):
    log, orders, uses = [], [], []
    for id_log, kind, rule, sent, n_valid, n_invalid in SENDS:
        log.append(dict(id_log_email=id_log, id_email_type=kind, id_cart_rule=rule,
                        id_customer=id_log, id_cart=id_log, date_add=ts(sent)))
        for k, valid in enumerate([True] * n_valid + [False] * n_invalid):
            id_order = id_log * 10 + k
            orders.append(dict(id_order=id_order, reference="ABCDEFGHI", id_cart=id_log,
                               id_customer=id_log, id_shop=1, valid=valid, current_state=1,
                               total_paid_real=Decimal("50"), date_add=ts("2024-01-31 00:00:00")))
            uses.append(dict(id_order_cart_rule=id_order, id_order=id_order, id_cart_rule=rule,
                             value=Decimal("5")))
    return (frame(spark, "reminder_log", log), frame(spark, "order_vouchers", uses),
            frame(spark, "shop_orders", orders))


def test_conversion_report_counts_per_send_day(spark):
    log, uses, orders = _tables(spark)
    rows = report.conversion_report(log, uses, orders, AS_OF).collect()
    got = [(r.date_stat, r.nb, r.nb_used, r.rate) for r in rows]
    assert got == [(dt.date(2024, 1, 1), 1, 0, Decimal("0.00")),
                   (dt.date(2024, 1, 29), 1, 2, Decimal("200.00")),
                   (dt.date(2024, 1, 30), 3, 2, Decimal("66.67"))]


def test_used_by_send_time_sums_to_the_report(spark):
    log, uses, orders = _tables(spark)
    per_second = report.used_by_send_time(log, uses, orders).filter("id_email_type = 1")
    jan30 = per_second.filter(F.to_date("date_add") == F.lit("2024-01-30")).agg(
        F.sum("nb_used")).first()[0]
    assert jan30 == 2


def test_type_grid_zero_fills_types(spark):
    log, uses, orders = _tables(spark)
    rows = {r.date_stat: r for r in report.type_grid(log, uses, orders, AS_OF).collect()}
    jan30 = rows[dt.date(2024, 1, 30)]
    assert (jan30.nb_1, jan30.nb_used_1, jan30.rate_1) == (3, 2, Decimal("66.67"))
    assert (jan30.nb_2, jan30.nb_used_2, jan30.rate_2) == (1, 1, Decimal("100.00"))
    assert (jan30.nb_3, jan30.rate_3) == (0, Decimal("0.00"))


def test_rate_rounds_half_up(spark):
    df = spark.createDataFrame([(1, 32), (0, 5), (2, 3), (1, 8)], "u long, n long")
    rates = [r[0] for r in df.select(rate_2dp(F.col("u"), F.col("n"))).collect()]
    assert rates == [Decimal("3.13"), Decimal("0.00"), Decimal("66.67"), Decimal("12.50")]


def test_purge_marks_only_expired_campaign_codes(spark):
    rows = [("FLW-1-AAAAAAAAAA", "2024-01-31 11:59:59", True),
            ("FLW-1-BBBBBBBBBB", "2024-01-31 12:00:00", False),
            ("FLW-2-CCCCCCCCCC", "2024-01-01 00:00:00", False),
            ("flw-1-dddddddddd", "2024-01-01 00:00:00", False),
            ("FLW-1-EEEEEEEEEE", None, False)]
    data = [dict(id_cart_rule=i + 1, id_customer=1, code=code, date_from=ts("2023-12-01 00:00:00"),
                 date_to=ts(end) if end else None, reduction_percent=Decimal("10.00"), quantity=1,
                 quantity_per_user=1, cart_rule_restriction=True,
                 minimum_amount=Decimal("0.000000"), active=True, name=[])
            for i, (code, end, _) in enumerate(rows)]
    table = frame(spark, "vouchers", data)
    flags = {r.code: r.deleted for r in vouchers.purge_vouchers(table, AS_OF, "FLW-1-").collect()}
    assert flags == {code: deleted for code, _, deleted in rows}
    survivors = vouchers.surviving_vouchers(table, AS_OF, "FLW-1-")
    assert survivors.count() == 4


def test_coerce_turns_junk_into_zero(spark):
    from winback.functions.text import coerce
    df = spark.createDataFrame([("12",), ("12abc",), (None,), ("7.5",)], "v string")
    assert [r[0] for r in df.select(coerce("v", "int")).collect()] == [12, 0, 0, 0]
    assert [r[0] for r in df.select(coerce("v", "double")).collect()] == [12.0, 0.0, 0.0, 7.5]


def test_delete_vouchers_ignores_missing_ids(spark):
    data = [dict(id_cart_rule=i, id_customer=1, code=f"C{i}", date_from=ts("2024-01-01 00:00:00"),
                 date_to=None, reduction_percent=Decimal("10.00"), quantity=1,
                 quantity_per_user=1, cart_rule_restriction=True,
                 minimum_amount=Decimal("0.000000"), active=True, name=[]) for i in (1, 2, 3)]
    table = frame(spark, "vouchers", data)
    ids = spark.createDataFrame([(2,), (9,)], "id_cart_rule long")
    kept = sorted(r.id_cart_rule for r in vouchers.delete_vouchers(table, ids).collect())
    assert kept == [1, 3]
