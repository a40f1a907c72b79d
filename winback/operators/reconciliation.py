"""Where the activity feed and the shop extract disagree on a cart.

Reminders from the stream follow the feed, those of the daily run follow the
extract; the carts listed here may be treated differently by the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winback.operators.carts import current_carts
from winback.operators.events import cart_state_from_events


def feed_reconciliation(events: DataFrame, carts: DataFrame, orders: DataFrame) -> DataFrame:
    """Carts with a difference between feed and extract, and the differences of each in a fixed order.

    Feed times are cut to the second, as the extract has them.  A cart that one
    side lacks has no other difference.
    """
    second = lambda column: F.date_trunc("second", column)
    feed = cart_state_from_events(events).select(
        "id_cart", F.struct("id_shop", "id_customer", second("created_at").alias("created_at"),
                            second("last_touch").alias("last_touch"), "ordered").alias("feed"))
    extract = current_carts(carts).select(
        "id_cart", F.struct("id_shop", "id_customer", "date_add", "date_upd").alias("extract"))
    ordered = orders.select("id_cart").distinct().withColumn("has_order", F.lit(True))
    both = F.col("feed").isNotNull() & F.col("extract").isNotNull()
    has_order = F.coalesce("has_order", F.lit(False))
    touched, updated = F.col("feed.last_touch"), F.col("extract.date_upd")
    rules = {
        "not_in_feed": F.col("feed").isNull(),
        "not_in_extract": F.col("extract").isNull(),
        "shop": both & (F.col("feed.id_shop") != F.col("extract.id_shop")),
        "customer": both & (F.col("feed.id_customer") != F.col("extract.id_customer")),
        "created": both & (F.col("feed.created_at") != F.col("extract.date_add")),
        "feed_behind": both & (touched.isNull() | (touched < updated)),
        "extract_behind": both & (touched > updated),
        "order_not_in_feed": both & has_order & ~F.col("feed.ordered"),
        "order_not_in_extract": both & ~has_order & F.col("feed.ordered"),
    }
    return (feed.join(extract, "id_cart", "full").join(ordered, "id_cart", "left")
            .select("id_cart", F.coalesce("extract.id_shop", "feed.id_shop").alias("id_shop"),
                    F.array_compact(F.array(*(F.when(broken, name) for name, broken in rules.items())))
                    .alias("differences"))
            .filter(F.size("differences") > 0))


FEED_RECONCILIATION_SQL = """
WITH ev AS (SELECT DISTINCT * FROM cart_events),
f AS (
  SELECT id_cart, coalesce(arg_max(id_customer, (ts, event_id)) FILTER (WHERE id_customer <> 0), 0) AS id_customer,
         arg_min(id_shop, (ts, event_id)) AS id_shop, date_trunc('second', min(ts)) AS created_at,
         date_trunc('second', max(ts) FILTER (WHERE kind <> 'order')) AS last_touch,
         bool_or(kind = 'order') AS ordered
  FROM ev GROUP BY id_cart),
c AS (
  SELECT *, id_cart IN (SELECT id_cart FROM shop_orders) AS ordered FROM carts
  QUALIFY row_number() OVER (PARTITION BY id_cart ORDER BY date_upd DESC) = 1),
d AS (
  SELECT coalesce(c.id_cart, f.id_cart) AS id_cart, coalesce(c.id_shop, f.id_shop) AS id_shop,
    CASE WHEN f.id_cart IS NULL THEN ['not_in_feed'] WHEN c.id_cart IS NULL THEN ['not_in_extract']
    ELSE list_filter([
      CASE WHEN f.id_shop <> c.id_shop THEN 'shop' END,
      CASE WHEN f.id_customer <> c.id_customer THEN 'customer' END,
      CASE WHEN f.created_at <> c.date_add THEN 'created' END,
      CASE WHEN f.last_touch IS NULL OR f.last_touch < c.date_upd THEN 'feed_behind' END,
      CASE WHEN f.last_touch > c.date_upd THEN 'extract_behind' END,
      CASE WHEN c.ordered AND NOT f.ordered THEN 'order_not_in_feed' END,
      CASE WHEN f.ordered AND NOT c.ordered THEN 'order_not_in_extract' END],
      lambda x: x IS NOT NULL) END AS differences
  FROM f FULL JOIN c ON c.id_cart = f.id_cart)
SELECT * FROM d WHERE len(differences) > 0
"""
