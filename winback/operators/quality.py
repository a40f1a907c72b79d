"""Data-quality checks on the shop tables: broken references, bad addresses, duplicates.

Reference checks count child values first (map-side partial aggregation, so a
hot value such as a popular product collapses to one row per partition) and
only then anti-join the parent ids.  Guest carts, which all share one
customer id, join on a salted key so that they never pile into one task.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winback.model import GUEST_CUSTOMER

# Guest carts are spread over this many salted join keys.
GUEST_SALT = 1024
# Leading and trailing white space of an e-mail address.
_PADDING = r"^\s+|\s+$"
# A deliverable address: one '@', a non-empty local part, and a domain with a
# dot that is neither its first nor its last character, without white space.
VALID_EMAIL = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"

# (relation name, child table, child column, parent table); the parent's id
# column has the same name as the child column.
RELATIONS = (
    ("carts.id_customer->shop_customers", "carts", "id_customer", "shop_customers"),
    ("shop_orders.id_cart->carts", "shop_orders", "id_cart", "carts"),
    ("cart_lines.id_cart->carts", "cart_lines", "id_cart", "carts"),
    ("cart_lines.id_product->products", "cart_lines", "id_product", "products"),
    ("reminder_log.id_cart->carts", "reminder_log", "id_cart", "carts"),
    ("reminder_log.id_cart_rule->vouchers", "reminder_log", "id_cart_rule", "vouchers"),
    ("order_vouchers.id_order->shop_orders", "order_vouchers", "id_order", "shop_orders"),
    ("order_vouchers.id_cart_rule->vouchers", "order_vouchers", "id_cart_rule", "vouchers"),
    ("cart_events.id_cart->carts", "cart_events", "id_cart", "carts"),
)


def trimmed_email(col="email"):
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _PADDING, "")


def email_is_valid(col="email"):
    return trimmed_email(col).rlike(VALID_EMAIL)


def invalid_customer_emails(customers: DataFrame) -> DataFrame:
    """Customers whose trimmed address cannot receive a message."""
    return (customers.filter(~email_is_valid("email"))
            .select("id_customer", "email", trimmed_email("email").alias("trimmed")))


def eligible_recipients(customers: DataFrame) -> DataFrame:
    """Active, not deleted customers with a usable address (trimmed, case kept).

    Consent flags are passed through for callers to apply.
    """
    return (customers.filter(F.col("active") & ~F.col("deleted") & email_is_valid("email"))
            .select("id_customer", "id_shop", "id_lang", trimmed_email("email").alias("email"),
                    "newsletter", "optin"))


def duplicate_customer_emails(customers: DataFrame) -> DataFrame:
    """Normalised addresses (trimmed, lower case) carried by several accounts."""
    norm = F.lower(trimmed_email("email"))
    return (customers.groupBy(norm.alias("email_norm"))
            .agg(F.count(F.lit(1)).cast("long").alias("n"),
                 F.array_sort(F.collect_list("id_customer")).alias("ids"),
                 F.count_distinct("id_shop").cast("long").alias("n_shops"))
            .filter(F.col("n") >= 2))


def quarantine_carts(current: DataFrame, shops: DataFrame, languages: DataFrame,
                     customers: DataFrame) -> DataFrame:
    """Current carts failing a rule, with the first failed rule as ``reason``.

    Rules in order: unknown shop, unknown language (active or not), unknown
    registered customer, last change before creation.  Guests pass the
    customer rule; their join key is a negative salt, which matches no
    customer and spreads the shared guest id over many partitions.
    """
    known_shop = shops.select("id_shop", F.lit(True).alias("_shop"))
    known_lang = languages.select("id_lang", F.lit(True).alias("_lang"))
    known_cust = customers.select(F.col("id_customer").alias("_key"),
                                  F.lit(True).alias("_cust")).distinct()
    guest = F.col("id_customer") == GUEST_CUSTOMER
    salted = F.when(guest, -1 - F.pmod(F.xxhash64("id_cart"), F.lit(GUEST_SALT))) \
        .otherwise(F.col("id_customer"))
    checked = (current.withColumn("_key", salted)
               .join(known_cust, "_key", "left")
               .join(known_shop, "id_shop", "left").join(known_lang, "id_lang", "left"))
    reason = (F.when(F.col("_shop").isNull(), "shop")
              .when(F.col("_lang").isNull(), "language")
              .when(~guest & F.col("_cust").isNull(), "customer")
              .when(F.col("date_upd") < F.col("date_add"), "clock"))
    return (checked.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("id_cart", "reason"))


def orphan_references(tables) -> DataFrame:
    """Per reference between shop tables: child rows and distinct values without a parent.

    Nulls and 0 are not references.  All relations appear, with zero counts
    when nothing is broken.
    """
    parts = []
    for name, child, column, parent in RELATIONS:
        values = (tables.table(child).select(F.col(column).alias("v"))
                  .filter(F.col("v").isNotNull() & (F.col("v") != 0))
                  .groupBy("v").agg(F.count(F.lit(1)).alias("n")))
        parent_ids = tables.table(parent).select(F.col(column).alias("v"))
        missing = values.join(parent_ids, "v", "left_anti")
        parts.append(missing.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows"),
            F.count(F.lit(1)).cast("long").alias("n_ids"))
            .select(F.lit(name).alias("relation"), "n_rows", "n_ids"))
    return functools.reduce(DataFrame.unionByName, parts)


INVALID_CUSTOMER_EMAILS_SQL = r"""
SELECT id_customer, email, regexp_replace(email, '^\s+|\s+$', '', 'g') AS trimmed
FROM shop_customers
WHERE NOT regexp_matches(regexp_replace(email, '^\s+|\s+$', '', 'g'), '^[^@\s]+@[^@\s]+\.[^@\s]+$')
"""

ELIGIBLE_RECIPIENTS_SQL = r"""
SELECT id_customer, id_shop, id_lang, regexp_replace(email, '^\s+|\s+$', '', 'g') AS email,
       newsletter, optin
FROM shop_customers
WHERE active AND NOT deleted
  AND regexp_matches(regexp_replace(email, '^\s+|\s+$', '', 'g'), '^[^@\s]+@[^@\s]+\.[^@\s]+$')
"""

DUPLICATE_CUSTOMER_EMAILS_SQL = r"""
SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_norm,
       CAST(count(*) AS BIGINT) AS n, list(id_customer ORDER BY id_customer) AS ids,
       CAST(count(DISTINCT id_shop) AS BIGINT) AS n_shops
FROM shop_customers GROUP BY 1 HAVING count(*) >= 2
"""

QUARANTINE_CARTS_SQL = """
WITH cur AS (
  SELECT * FROM carts
  QUALIFY row_number() OVER (PARTITION BY id_cart ORDER BY date_upd DESC) = 1),
r AS (
  SELECT c.id_cart,
    CASE WHEN c.id_shop NOT IN (SELECT id_shop FROM shops) THEN 'shop'
         WHEN c.id_lang NOT IN (SELECT id_lang FROM languages) THEN 'language'
         WHEN c.id_customer <> 0
              AND c.id_customer NOT IN (SELECT id_customer FROM shop_customers) THEN 'customer'
         WHEN c.date_upd < c.date_add THEN 'clock' END AS reason
  FROM cur c)
SELECT id_cart, reason FROM r WHERE reason IS NOT NULL
"""

ORPHAN_REFERENCES_SQL = """
SELECT 'carts.id_customer->shop_customers' AS relation, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT id_customer) AS BIGINT) AS n_ids
FROM carts WHERE id_customer <> 0 AND id_customer NOT IN (SELECT id_customer FROM shop_customers)
UNION ALL
SELECT 'shop_orders.id_cart->carts', count(*), count(DISTINCT id_cart)
FROM shop_orders WHERE id_cart <> 0 AND id_cart NOT IN (SELECT id_cart FROM carts)
UNION ALL
SELECT 'cart_lines.id_cart->carts', count(*), count(DISTINCT id_cart)
FROM cart_lines WHERE id_cart <> 0 AND id_cart NOT IN (SELECT id_cart FROM carts)
UNION ALL
SELECT 'cart_lines.id_product->products', count(*), count(DISTINCT id_product)
FROM cart_lines WHERE id_product <> 0 AND id_product NOT IN (SELECT id_product FROM products)
UNION ALL
SELECT 'reminder_log.id_cart->carts', count(*), count(DISTINCT id_cart)
FROM reminder_log WHERE id_cart IS NOT NULL AND id_cart <> 0
  AND id_cart NOT IN (SELECT id_cart FROM carts)
UNION ALL
SELECT 'reminder_log.id_cart_rule->vouchers', count(*), count(DISTINCT id_cart_rule)
FROM reminder_log WHERE id_cart_rule <> 0
  AND id_cart_rule NOT IN (SELECT id_cart_rule FROM vouchers)
UNION ALL
SELECT 'order_vouchers.id_order->shop_orders', count(*), count(DISTINCT id_order)
FROM order_vouchers WHERE id_order <> 0 AND id_order NOT IN (SELECT id_order FROM shop_orders)
UNION ALL
SELECT 'order_vouchers.id_cart_rule->vouchers', count(*), count(DISTINCT id_cart_rule)
FROM order_vouchers WHERE id_cart_rule <> 0
  AND id_cart_rule NOT IN (SELECT id_cart_rule FROM vouchers)
UNION ALL
SELECT 'cart_events.id_cart->carts', count(*), count(DISTINCT id_cart)
FROM cart_events WHERE id_cart <> 0 AND id_cart NOT IN (SELECT id_cart FROM carts)
"""
