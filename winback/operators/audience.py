"""The follow-up audience: which customers to remind now, about which cart.

Plan shape of ``abandoned_carts``: the cart snapshot (hash aggregate on
``id_cart``) is filtered by the two time predicates, then anti-joined with
orders and with the reminded carts on ``id_cart`` -- both reuse the snapshot's
partitioning -- before guests are dropped, one cart is picked per customer and
recipient details are joined.  The suppression list is an anti-join, never a
literal list, so it scales with the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winback.model import ABANDONED_CART_EMAIL, Campaign
from winback.operators.carts import (
    carts_without_order, created_within, current_carts, idle_for, in_shops, latest_per_customer,
    registered, without_keys,
)
from winback.operators.contents import usable_lines

RECIPIENT_COLUMNS = ("id_cart", "id_lang", "id_customer", "id_shop", "firstname", "lastname",
                     "email")


def reminded_log(log: DataFrame, email_type: int = ABANDONED_CART_EMAIL) -> DataFrame:
    """Log rows of ``email_type`` that name a cart."""
    return log.filter((F.col("id_email_type") == F.lit(email_type)) & F.col("id_cart").isNotNull())


def reminded_carts(log: DataFrame, email_type: int = ABANDONED_CART_EMAIL) -> DataFrame:
    """Every cart ever followed up, with its number of sends and first send time."""
    return reminded_log(log, email_type).groupBy("id_cart").agg(
        F.count(F.lit(1)).alias("n_sends"), F.min("date_add").alias("first_sent"))


def not_yet_reminded(carts: DataFrame, log: DataFrame,
                     email_type: int = ABANDONED_CART_EMAIL) -> DataFrame:
    """Carts never followed up.  Suppression is per cart; null log ids suppress nothing."""
    return without_keys(carts, reminded_log(log, email_type), "id_cart")


def eligible_carts(tables, campaign: Campaign) -> DataFrame:
    """Current carts passing every audience rule except the per-customer pick.

    Only carts with a version created in the lookback can pass, so all others
    are left out before the versions are grouped.
    """
    recent = created_within(tables.carts, campaign.as_of, campaign.lookback_days).select("id_cart")
    carts = current_carts(tables.carts.join(recent, "id_cart", "left_semi"))
    carts = created_within(carts, campaign.as_of, campaign.lookback_days)
    carts = idle_for(carts, campaign.as_of, campaign.idle_hours)
    carts = in_shops(carts, tables.shops, campaign.id_shop)
    carts = carts_without_order(carts, tables.shop_orders)
    carts = not_yet_reminded(carts, tables.reminder_log, campaign.email_type)
    return registered(carts)


def with_recipient(picked: DataFrame, customers: DataFrame) -> DataFrame:
    """Join recipient details; carts of unknown customers drop out."""
    people = customers.select("id_customer", "firstname", "lastname", "email")
    return picked.join(people, "id_customer").select(*RECIPIENT_COLUMNS)


def abandoned_carts(tables, campaign: Campaign) -> DataFrame:
    """One abandoned, never-reminded cart per registered customer, with recipient details.

    Empty carts stay in (see ``sendable_carts``).
    """
    return with_recipient(latest_per_customer(eligible_carts(tables, campaign)),
                          tables.shop_customers)


def pending_count(tables, campaign: Campaign) -> DataFrame:
    """Dry run: the size of the next audience, as one row ``n``."""
    return abandoned_carts(tables, campaign).agg(F.count(F.lit(1)).cast("long").alias("n"))


def cart_product_counts(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per cart, the number of distinct usable (product, attribute) lines."""
    return (usable_lines(lines, products)
            .select("id_cart", "id_product", "id_product_attribute").distinct()
            .groupBy("id_cart").agg(F.count(F.lit(1)).cast("long").alias("n_products")))


def with_product_counts(carts: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """``carts`` that hold a usable line, with ``n_products``.

    The carts are few beside the lines, so they are hashed and the lines
    stream by unsorted.  The carts' columns ride along as grouping keys, so
    their own plan is evaluated once.
    """
    filled = (lines.filter(F.col("quantity") > 0)
              .select("id_cart", "id_product", "id_product_attribute"))
    keys = carts.columns
    return (carts.hint("shuffle_hash").join(filled, "id_cart")
            .join(products.select("id_product"), "id_product", "left_semi")
            .dropDuplicates([*keys, "id_product", "id_product_attribute"])
            .groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("n_products")))


def sendable_carts(tables, campaign: Campaign) -> DataFrame:
    """The audience minus carts without a usable product: the carts a run messages.

    By default one cart is picked per customer first, so an empty picked cart
    hides the customer's other carts until a later run; ``skip_empty =
    'before_pick'`` drops empty carts before the pick instead.
    """
    eligible = eligible_carts(tables, campaign)
    if campaign.skip_empty == "before_pick":
        picked = latest_per_customer(
            with_product_counts(eligible, tables.cart_lines, tables.products))
    else:
        picked = with_product_counts(latest_per_customer(eligible), tables.cart_lines,
                                     tables.products)
    people = tables.shop_customers.select("id_customer", "firstname", "lastname", "email")
    return picked.join(people, "id_customer").select(*RECIPIENT_COLUMNS, "n_products")


def sendable_carts_before_pick(tables, campaign: Campaign) -> DataFrame:
    """``sendable_carts`` with empty carts dropped before the per-customer pick."""
    return sendable_carts(tables, campaign.replace(skip_empty="before_pick"))


AUDIENCE_CTES_SQL = """
cur AS (
  SELECT * FROM carts
  QUALIFY row_number() OVER (PARTITION BY id_cart ORDER BY date_upd DESC) = 1),
elig AS (
  SELECT c.* FROM cur c
  WHERE c.date_add >= TIMESTAMPTZ '2024-11-25 00:00:00+00'
    AND c.date_upd <= TIMESTAMPTZ '2024-12-01 20:00:00+00'
    AND c.id_customer <> 0
    AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.id_cart = c.id_cart)
    AND NOT EXISTS (SELECT 1 FROM reminder_log l
                    WHERE l.id_email_type = 1 AND l.id_cart = c.id_cart)),
usable AS (
  SELECT id_cart, CAST(count(DISTINCT (id_product, id_product_attribute)) AS BIGINT) AS n_products
  FROM cart_lines l
  WHERE quantity > 0 AND id_product IN (SELECT id_product FROM products)
  GROUP BY id_cart)
"""

ABANDONED_CARTS_SQL = "WITH " + AUDIENCE_CTES_SQL + """,
picked AS (
  SELECT * FROM elig
  QUALIFY row_number() OVER (PARTITION BY id_customer ORDER BY date_upd DESC, id_cart DESC) = 1)
SELECT p.id_cart, p.id_lang, p.id_customer, p.id_shop, s.firstname, s.lastname, s.email
FROM picked p JOIN shop_customers s ON s.id_customer = p.id_customer
"""

PENDING_COUNT_SQL = "WITH " + AUDIENCE_CTES_SQL + """,
picked AS (
  SELECT * FROM elig
  QUALIFY row_number() OVER (PARTITION BY id_customer ORDER BY date_upd DESC, id_cart DESC) = 1)
SELECT CAST(count(*) AS BIGINT) AS n
FROM picked p JOIN shop_customers s ON s.id_customer = p.id_customer
"""

SENDABLE_CARTS_SQL = "WITH " + AUDIENCE_CTES_SQL + """,
picked AS (
  SELECT * FROM elig
  QUALIFY row_number() OVER (PARTITION BY id_customer ORDER BY date_upd DESC, id_cart DESC) = 1)
SELECT p.id_cart, p.id_lang, p.id_customer, p.id_shop, s.firstname, s.lastname, s.email,
       u.n_products
FROM picked p JOIN shop_customers s ON s.id_customer = p.id_customer
JOIN usable u ON u.id_cart = p.id_cart
"""

SENDABLE_CARTS_BEFORE_PICK_SQL = "WITH " + AUDIENCE_CTES_SQL + """,
picked AS (
  SELECT e.*, u.n_products FROM elig e JOIN usable u ON u.id_cart = e.id_cart
  QUALIFY row_number() OVER (PARTITION BY e.id_customer
                             ORDER BY e.date_upd DESC, e.id_cart DESC) = 1)
SELECT p.id_cart, p.id_lang, p.id_customer, p.id_shop, s.firstname, s.lastname, s.email,
       p.n_products
FROM picked p JOIN shop_customers s ON s.id_customer = p.id_customer
"""

REMINDED_CARTS_SQL = """
SELECT id_cart, CAST(count(*) AS BIGINT) AS n_sends, min(date_add) AS first_sent
FROM reminder_log WHERE id_email_type = 1 AND id_cart IS NOT NULL
GROUP BY id_cart
"""

NOT_YET_REMINDED_SQL = """
WITH cur AS (
  SELECT * FROM carts
  QUALIFY row_number() OVER (PARTITION BY id_cart ORDER BY date_upd DESC) = 1)
SELECT id_cart, id_customer FROM cur c
WHERE NOT EXISTS (SELECT 1 FROM reminder_log l WHERE l.id_email_type = 1 AND l.id_cart = c.id_cart)
"""
