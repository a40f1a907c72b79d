"""Cart snapshot and cart filters.

The cart table is a change extract: one row per cart version.  Every job works
on the current snapshot, the latest version of each cart, which one hash
aggregation on ``id_cart`` produces (map-side partial aggregation absorbs
repeats before the shuffle).  The later anti-joins on ``id_cart`` reuse that
hash partitioning, so only their small sides are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from winback.functions.time import day_cutoff, hour_cutoff, ts_lit
from winback.model import GUEST_CUSTOMER

CART_COLUMNS = ("id_cart", "id_shop", "id_lang", "id_customer", "date_add", "date_upd")


def current_carts(carts: DataFrame) -> DataFrame:
    """One row per ``id_cart``: the version with the greatest ``date_upd``.

    Versions sharing ``id_cart`` and ``date_upd`` are identical copies, so the
    per-column ``max_by`` picks one consistent row.  The result does not depend
    on row order, and merging extracts in any order gives the same snapshot.
    """
    return carts.groupBy("id_cart").agg(
        *[F.max_by(c, "date_upd").alias(c) for c in ("id_shop", "id_lang", "id_customer",
                                                      "date_add")],
        F.max("date_upd").alias("date_upd"),
    ).select(*CART_COLUMNS)


def merge_carts(snapshot: DataFrame, extract: DataFrame) -> DataFrame:
    """Upsert an extract into a snapshot: per cart, the greater ``date_upd`` wins."""
    return current_carts(snapshot.select(*CART_COLUMNS).unionByName(extract.select(*CART_COLUMNS)))


def created_within(carts: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Carts created on or after midnight of ``as_of``'s date minus ``days``."""
    return carts.filter(F.col("date_add") >= ts_lit(day_cutoff(as_of, days)))


def idle_for(carts: DataFrame, as_of, hours: int = 4) -> DataFrame:
    """Carts last changed at least ``hours`` hours before ``as_of`` (inclusive)."""
    return carts.filter(F.col("date_upd") <= ts_lit(hour_cutoff(as_of, hours)))


def shops_sharing_customers(shops: DataFrame, id_shop: int) -> DataFrame:
    """``id_shop`` of every shop in the same shop group as ``id_shop``."""
    group = shops.filter(F.col("id_shop") == F.lit(id_shop)).select("id_shop_group")
    return shops.join(group, "id_shop_group", "left_semi").select("id_shop")


def in_shops(carts: DataFrame, shops: DataFrame, id_shop: int | None) -> DataFrame:
    """Carts of the shops sharing customers with ``id_shop``; all carts for None."""
    if id_shop is None:
        return carts
    return carts.join(shops_sharing_customers(shops, id_shop), "id_shop", "left_semi")


def without_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not among ``keys``.

    Only the key column of ``keys`` is read; it is broadcast by Spark's size
    check when small and otherwise shuffled once against ``df``, whose hash
    partitioning on ``key`` (from the cart snapshot) is reused.
    """
    return df.join(keys.select(key), key, "left_anti")


def carts_without_order(carts: DataFrame, orders: DataFrame) -> DataFrame:
    """Carts with no order at all, valid or not."""
    return without_keys(carts, orders, "id_cart")


def registered(carts: DataFrame) -> DataFrame:
    """Carts of registered customers.

    Guest carts share one customer id; dropping them before any shuffle on
    ``id_customer`` keeps that hot key out of the exchange.
    """
    return carts.filter(F.col("id_customer") != F.lit(GUEST_CUSTOMER))


def latest_per_customer(carts: DataFrame) -> DataFrame:
    """Per customer, the cart with the latest ``date_upd``, then the highest ``id_cart``.

    Planned as a top-1 window: Spark inserts a partial group limit before the
    shuffle, so a customer with many carts sends one row per input partition.
    """
    order = Window.partitionBy("id_customer").orderBy(F.desc("date_upd"), F.desc("id_cart"))
    return (carts.withColumn("_rank", F.row_number().over(order))
            .filter(F.col("_rank") == 1).drop("_rank"))


def one_cart_per_customer(carts: DataFrame) -> DataFrame:
    """For each registered customer, the most recently changed current cart.

    One aggregation per customer: the count and the greatest (``date_upd``,
    ``id_cart``) pair, combined map-side, so a customer with very many carts
    sends one partial row per partition.
    """
    current = registered(current_carts(carts))
    return (current.groupBy("id_customer")
            .agg(F.count(F.lit(1)).cast("long").alias("n_carts"),
                 F.max(F.struct("date_upd", "id_cart")).alias("_latest"))
            .select("id_customer", F.col("_latest.id_cart").alias("id_cart"),
                    F.col("_latest.date_upd").alias("date_upd"), "n_carts"))


CURRENT_CARTS_SQL = """
SELECT id_cart, id_shop, id_lang, id_customer, date_add, date_upd
FROM carts
QUALIFY row_number() OVER (PARTITION BY id_cart ORDER BY date_upd DESC) = 1
"""

CREATED_WITHIN_SQL = """
WITH cur AS (
  SELECT * FROM carts
  QUALIFY row_number() OVER (PARTITION BY id_cart ORDER BY date_upd DESC) = 1)
SELECT id_cart, id_customer, date_add, date_upd FROM cur
WHERE date_add >= TIMESTAMPTZ '2024-11-25 00:00:00+00'
"""

IDLE_FOR_SQL = """
WITH cur AS (
  SELECT * FROM carts
  QUALIFY row_number() OVER (PARTITION BY id_cart ORDER BY date_upd DESC) = 1)
SELECT id_cart, id_customer, date_add, date_upd FROM cur
WHERE date_upd <= TIMESTAMPTZ '2024-12-01 20:00:00+00'
"""

IN_SHOPS_SQL = """
SELECT id_cart, id_shop FROM carts
QUALIFY row_number() OVER (PARTITION BY id_cart ORDER BY date_upd DESC) = 1
"""

CARTS_WITHOUT_ORDER_SQL = """
WITH cur AS (
  SELECT * FROM carts
  QUALIFY row_number() OVER (PARTITION BY id_cart ORDER BY date_upd DESC) = 1)
SELECT id_cart, id_customer, date_upd FROM cur c
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.id_cart = c.id_cart)
"""

ONE_CART_PER_CUSTOMER_SQL = """
WITH cur AS (
  SELECT * FROM carts
  QUALIFY row_number() OVER (PARTITION BY id_cart ORDER BY date_upd DESC) = 1),
reg AS (SELECT * FROM cur WHERE id_customer <> 0)
SELECT id_customer, id_cart, date_upd,
       CAST(count(*) OVER (PARTITION BY id_customer) AS BIGINT) AS n_carts
FROM reg
QUALIFY row_number() OVER (PARTITION BY id_customer ORDER BY date_upd DESC, id_cart DESC) = 1
"""
