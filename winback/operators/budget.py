"""What the next run's vouchers will cost, before any is issued."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winback.functions.time import as_of_lit, ts_lit
from winback.model import NO_VOUCHER, Campaign
from winback.operators.audience import AUDIENCE_CTES_SQL
from winback.operators.carts import current_carts
from winback.operators.contents import cart_contents
from winback.operators.report import valid_uses


def past_vouchers(tables, campaign: Campaign) -> DataFrame:
    """Vouchers of past messages that had their time: ``id_cart_rule, id_cart, redeemed``."""
    settled = ts_lit(campaign.as_of_dt - dt.timedelta(days=campaign.valid_days))
    sent = (tables.reminder_log
            .filter((F.col("id_email_type") == campaign.email_type)
                    & (F.col("id_cart_rule") > NO_VOUCHER) & (F.col("date_add") <= settled))
            .select("id_cart_rule", "id_cart").distinct())
    orders = tables.shop_orders.filter(F.col("date_add") <= as_of_lit(campaign.as_of))
    used = (valid_uses(tables.order_vouchers, orders).select("id_cart_rule").distinct()
            .withColumn("used", F.lit(1.0)))
    return (sent.join(used, "id_cart_rule", "left")
            .select("id_cart_rule", "id_cart", F.coalesce("used", F.lit(0.0)).alias("redeemed")))


def voucher_budget_forecast(audience: DataFrame, tables, campaign: Campaign) -> DataFrame:
    """Per shop, the vouchers of the next run, their largest and their expected discount.

    ``audience`` holds the carts about to get a message.  The expected discount
    takes the share of the shop's past vouchers that were redeemed, or the share
    of all past vouchers for a shop without any.
    """
    past = past_vouchers(tables, campaign)
    overall = past.select("id_cart_rule", "redeemed").distinct().agg(F.avg("redeemed"))
    logged = past.filter(F.col("id_cart").isNotNull())
    shops = current_carts(tables.carts.join(logged.select("id_cart"), "id_cart", "left_semi"))
    rates = (logged.join(shops.select("id_cart", "id_shop"), "id_cart")
             .select("id_shop", "id_cart_rule", "redeemed").distinct()
             .groupBy("id_shop").agg(F.avg("redeemed").alias("shop_rate")))
    lines = tables.cart_lines.join(audience.select("id_cart"), "id_cart", "left_semi")
    value = cart_contents(lines, tables.products).select("id_cart", "value")
    planned = (audience.select("id_cart", "id_shop").join(value, "id_cart").groupBy("id_shop")
               .agg(F.count(F.lit(1)).alias("n_vouchers"),
                    F.sum("value").cast("decimal(38,6)").alias("cart_value")))
    share = float(campaign.percent) / 100
    return (planned.join(rates, "id_shop", "left")
            .withColumn("max_discount", F.col("cart_value").cast("double") * share)
            .withColumn("redemption_rate", F.coalesce("shop_rate", overall.scalar()))
            .select("id_shop", "n_vouchers", "cart_value", "max_discount", "redemption_rate",
                    (F.col("max_discount") * F.col("redemption_rate")).alias("expected_discount")))


VOUCHER_BUDGET_FORECAST_SQL = "WITH " + AUDIENCE_CTES_SQL + """,
picked AS (
  SELECT * FROM elig
  QUALIFY row_number() OVER (PARTITION BY id_customer ORDER BY date_upd DESC, id_cart DESC) = 1),
entries AS (
  SELECT id_cart, id_product, id_product_attribute, max(quantity) AS quantity
  FROM cart_lines WHERE quantity > 0 GROUP BY id_cart, id_product, id_product_attribute),
planned AS (
  SELECT k.id_shop, count(DISTINCT k.id_cart) AS n_vouchers, sum(e.quantity * p.price) AS cart_value
  FROM picked k JOIN entries e ON e.id_cart = k.id_cart JOIN products p ON p.id_product = e.id_product
  WHERE k.id_customer IN (SELECT id_customer FROM shop_customers)
  GROUP BY k.id_shop),
past AS (
  SELECT DISTINCT l.id_cart_rule, c.id_shop, (l.id_cart_rule IN (
    SELECT v.id_cart_rule FROM order_vouchers v JOIN shop_orders o ON o.id_order = v.id_order
    WHERE o.valid AND o.date_add <= TIMESTAMPTZ '2024-12-02 00:00:00+00'))::INT AS redeemed
  FROM reminder_log l LEFT JOIN cur c ON c.id_cart = l.id_cart
  WHERE l.id_email_type = 1 AND l.id_cart_rule > 0
    AND l.date_add <= TIMESTAMPTZ '2024-11-22 00:00:00+00'),
rates AS (
  SELECT n.*, coalesce((SELECT avg(redeemed) FROM past WHERE past.id_shop = n.id_shop),
    (SELECT avg(redeemed) FROM (SELECT DISTINCT id_cart_rule, redeemed FROM past))) AS rate
  FROM planned n)
SELECT id_shop, n_vouchers, CAST(cart_value AS DECIMAL(38,6)) AS cart_value,
       CAST(cart_value AS DOUBLE) * 0.1 AS max_discount, rate AS redemption_rate,
       CAST(cart_value AS DOUBLE) * 0.1 * rate AS expected_discount
FROM rates
"""
