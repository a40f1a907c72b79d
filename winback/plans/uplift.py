"""What reminders really add: carts reminded when they first qualified against those left out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from winback.model import Campaign
from winback.operators.audience import reminded_log
from winback.operators.report import valid_orders
from winback.plans.campaign import daily_candidates
from winback.sources.tables import ShopTables


def run_time(run_hour: int) -> Column:
    """The instant of the run on ``run_date``."""
    return F.timestamp_seconds(F.unix_date("run_date").cast("long") * 86400 + run_hour * 3600)


def first_qualified(shop: ShopTables, campaign: Campaign, run_hour: int, window_days: int) -> DataFrame:
    """Each cart at the first run that would have sent it a message, and whether one went out within a day.

    Only runs whose ``window_days`` days have passed by ``as_of`` count.
    Rows: ``id_cart, run_date, id_shop, id_customer, reminded``.
    """
    end = (campaign.as_of_dt - dt.timedelta(days=window_days, hours=run_hour)).date()
    newest = Window.partitionBy("id_customer", "run_date").orderBy(F.desc("date_upd"), F.desc("id_cart"))
    carts = (daily_candidates(shop, None, end, run_hour, campaign, shop.reminder_log)
             .withColumn("_rank", F.row_number().over(newest))
             .filter((F.col("_rank") == 1) & F.col("has_products"))
             .groupBy("id_cart").agg(F.min("run_date").alias("run_date"),
                                     *(F.min_by(c, "run_date").alias(c) for c in ("id_shop", "id_customer"))))
    sent, run, day = F.col("sent_at"), run_time(run_hour), F.make_dt_interval(days=F.lit(1))
    sends = reminded_log(shop.reminder_log).select("id_cart", F.col("date_add").alias("sent_at"))
    return (carts.join(sends, "id_cart", "left").groupBy(*carts.columns)
            .agg(F.coalesce(F.max((sent >= run) & (sent < run + day)), F.lit(False)).alias("reminded")))


def ordered_in_time(run_hour: int, window_days: int) -> Column:
    """Whether ``ordered_at`` is after the run and at most ``window_days`` days later."""
    run, ordered = run_time(run_hour), F.col("ordered_at")
    return (ordered > run) & (ordered <= run + F.make_dt_interval(days=F.lit(window_days)))


def reminder_uplift(shop: ShopTables, campaign: Campaign, run_hour: int = 3,
                    window_days: int = 7) -> DataFrame:
    """Per day, how many newly qualified carts were reminded or left out, and how many of each recovered.

    A cart is reminded if a message went out within a day of the run at
    ``run_hour``, and recovered if a valid order followed within ``window_days``
    days; only days whose window has closed by ``as_of`` count.  ``uplift`` is
    the difference of the recovered shares, null if either group is empty.
    """
    orders = valid_orders(shop.shop_orders).select("id_cart", F.col("date_add").alias("ordered_at"))
    carts = (first_qualified(shop, campaign, run_hour, window_days)
             .join(orders, "id_cart", "left").groupBy("id_cart", "run_date", "reminded")
             .agg(F.coalesce(F.max(ordered_in_time(run_hour, window_days)), F.lit(False)).alias("recovered")))
    reminded, recovered = F.col("reminded"), F.col("recovered")
    return (carts.groupBy("run_date").agg(
        F.count_if(reminded).alias("n_reminded"),
        F.count_if(reminded & recovered).alias("reminded_recovered"),
        F.count_if(~reminded).alias("n_left_out"),
        F.count_if(~reminded & recovered).alias("left_out_recovered"))
        .withColumn("uplift", F.try_divide("reminded_recovered", "n_reminded")
                    - F.try_divide("left_out_recovered", "n_left_out")))


FIRST_QUALIFIED_CTES_SQL = """
v AS (
  SELECT *, lead(date_upd) OVER (PARTITION BY id_cart ORDER BY date_upd) AS next_upd
  FROM (SELECT DISTINCT id_cart, id_customer, id_shop, date_add, date_upd FROM carts)),
runs AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2024-08-25 03:00:00+00',
                                TIMESTAMPTZ '2024-11-24 03:00:00+00', INTERVAL 1 DAY)) AS t),
cand AS (
  SELECT r.t, v.* FROM runs r JOIN v ON v.date_upd <= r.t - INTERVAL 4 HOUR
    AND (v.next_upd IS NULL OR v.next_upd > r.t)
    AND v.date_add >= date_trunc('day', r.t) - INTERVAL 7 DAY
  WHERE v.id_customer IN (SELECT id_customer FROM shop_customers)
    AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.id_cart = v.id_cart AND o.date_add <= r.t)
    AND NOT EXISTS (SELECT 1 FROM reminder_log l WHERE l.id_email_type = 1
                    AND l.id_cart = v.id_cart AND l.date_add < r.t)),
picked AS (
  SELECT * FROM cand
  QUALIFY row_number() OVER (PARTITION BY t, id_customer ORDER BY date_upd DESC, id_cart DESC) = 1),
firsts AS (
  SELECT id_cart, min(t) AS t FROM picked WHERE id_cart IN (
    SELECT id_cart FROM cart_lines WHERE quantity > 0 AND id_product IN (SELECT id_product FROM products))
  GROUP BY id_cart)"""

REMINDER_UPLIFT_SQL = "WITH " + FIRST_QUALIFIED_CTES_SQL + """,
counted AS (
  SELECT t,
    EXISTS (SELECT 1 FROM reminder_log l WHERE l.id_email_type = 1 AND l.id_cart = f.id_cart
            AND l.date_add >= f.t AND l.date_add < f.t + INTERVAL 1 DAY) AS reminded,
    EXISTS (SELECT 1 FROM shop_orders o WHERE o.valid AND o.id_cart = f.id_cart
            AND o.date_add > f.t AND o.date_add <= f.t + INTERVAL 7 DAY) AS recovered
  FROM firsts f),
n AS (
  SELECT CAST(t AS DATE) AS run_date, count(*) FILTER (reminded) AS n_reminded,
         count(*) FILTER (reminded AND recovered) AS reminded_recovered,
         count(*) FILTER (NOT reminded) AS n_left_out,
         count(*) FILTER (NOT reminded AND recovered) AS left_out_recovered
  FROM counted GROUP BY t)
SELECT *, reminded_recovered / nullif(n_reminded, 0) - left_out_recovered / nullif(n_left_out, 0) AS uplift
FROM n
"""
