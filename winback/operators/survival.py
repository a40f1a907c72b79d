"""How long carts take to be ordered when nobody reminds their owner.

Most carts are never ordered, or are reminded first.  Leaving them out would
make orders look quicker than they are, so each cart counts as not ordered for
as long as it was watched (the Kaplan-Meier estimate).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from winback.functions.time import as_of_lit, hours_between
from winback.operators.audience import reminded_log
from winback.operators.carts import current_carts, registered


def watched_carts(carts: DataFrame, orders: DataFrame, log: DataFrame, as_of) -> DataFrame:
    """(id_shop, hours, ordered): whole hours from each registered cart's last change to its end.

    The end is the cart's first order, its first reminder or ``as_of``, whichever comes first.
    """
    end_of = lambda rows, name: rows.groupBy("id_cart").agg(F.min("date_add").alias(name))
    watched = (registered(current_carts(carts)).filter(F.col("date_upd") <= as_of_lit(as_of))
               .join(end_of(orders, "first_order"), "id_cart", "left")
               .join(end_of(reminded_log(log), "first_reminder"), "id_cart", "left"))
    end = F.least("first_order", "first_reminder", as_of_lit(as_of))  # skips nulls
    return watched.select("id_shop", F.greatest(F.floor(hours_between(end, F.col("date_upd"))), F.lit(0))
                          .cast("long").alias("hours"),
                          F.coalesce(F.col("first_order") == end, F.lit(False)).alias("ordered"))


def time_to_order_survival(carts: DataFrame, orders: DataFrame, log: DataFrame, as_of) -> DataFrame:
    """Per shop and hour with an order: carts still watched, carts ordered, and the share not ordered until then.

    Carts are counted per hour first, so the running sums only see one row per shop and hour.
    """
    hourly = (watched_carts(carts, orders, log, as_of).groupBy("id_shop", "hours")
              .agg(F.count("*").alias("n_ended"), F.count_if("ordered").alias("n_ordered")))
    later = Window.partitionBy("id_shop").orderBy(F.desc("hours"))
    until = Window.partitionBy("id_shop").orderBy("hours")
    return (hourly.withColumn("n_at_risk", F.sum("n_ended").over(later))
            .withColumn("survival", F.product(1 - F.col("n_ordered") / F.col("n_at_risk")).over(until))
            .filter("n_ordered > 0").select("id_shop", "hours", "n_at_risk", "n_ordered", "survival"))


TIME_TO_ORDER_SURVIVAL_SQL = """
WITH cur AS (
  SELECT * FROM carts
  QUALIFY row_number() OVER (PARTITION BY id_cart ORDER BY date_upd DESC) = 1),
w AS (
  SELECT c.id_shop, c.date_upd, TIMESTAMPTZ '2024-12-02 00:00:00+00' AS as_of,
         (SELECT min(o.date_add) FROM shop_orders o WHERE o.id_cart = c.id_cart) AS ordered_at,
         (SELECT min(l.date_add) FROM reminder_log l
          WHERE l.id_cart = c.id_cart AND l.id_email_type = 1) AS reminded_at
  FROM cur c WHERE c.id_customer <> 0),
h AS (
  SELECT id_shop, coalesce(ordered_at = least(ordered_at, reminded_at, as_of), false) AS ordered,
         greatest(0, floor((epoch(least(ordered_at, reminded_at, as_of)) - epoch(date_upd)) / 3600)) AS hours
  FROM w WHERE date_upd <= as_of),
n AS (SELECT id_shop, hours, count(*) AS ended, count(*) FILTER (WHERE ordered) AS ordered FROM h GROUP BY 1, 2),
r AS (SELECT *, sum(ended) OVER (PARTITION BY id_shop ORDER BY hours DESC) AS at_risk FROM n)
SELECT id_shop, CAST(hours AS BIGINT) AS hours, CAST(at_risk AS BIGINT) AS n_at_risk, ordered AS n_ordered,
       (SELECT product(1 - e.ordered / e.at_risk) FROM r e
        WHERE e.id_shop = r.id_shop AND e.hours <= r.hours) AS survival
FROM r WHERE ordered > 0
"""
