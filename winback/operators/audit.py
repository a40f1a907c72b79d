"""Audit of past sends against the campaign's selection rules as they stood at each send."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from winback.functions.time import utc_date
from winback.model import ABANDONED_CART_EMAIL, GUEST_CUSTOMER


def audit_past_sends(log: DataFrame, carts: DataFrame, orders: DataFrame, customers: DataFrame,
                     lookback_days: int = 7, idle_hours: int = 4) -> DataFrame:
    """Abandoned-cart messages that broke a selection rule when they were sent.

    ``breaches`` lists the broken rules in this order: ``cart`` (no cart known
    by then), ``customer`` (not registered), ``age`` (created before the
    lookback), ``idle`` (changed too recently), ``ordered`` (already ordered)
    and ``repeat`` (already followed up).

    Cart versions, orders and sends are laid on one time line per cart and read
    by running windows, so nothing is paired up and one shuffle serves all rules.
    """
    sends = log.filter(F.col("id_email_type") == ABANDONED_CART_EMAIL).select(
        "id_cart", F.col("date_add").alias("at"), "id_log_email")
    named = F.col("id_cart").isNotNull()
    version = carts.select("id_cart", F.col("date_upd").alias("at"),
                           F.struct("id_customer", "date_add", "date_upd").alias("version"))
    order = orders.filter(named).groupBy("id_cart").agg(F.min("date_add").alias("at")).withColumn(
        "ordered", F.lit(True))
    line = (sends.filter(named).unionByName(version, allowMissingColumns=True)
            .unionByName(order, allowMissingColumns=True))
    known = (Window.partitionBy("id_cart").orderBy("at", F.col("id_log_email").asc_nulls_first())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    sent = F.when(F.col("id_log_email").isNotNull(), F.struct("at", "id_log_email"))
    seen = (line.select("id_cart", "at", "id_log_email",
                        F.last("version", ignorenulls=True).over(known).alias("version"),
                        F.max("ordered").over(known).alias("ordered"),
                        (F.min(sent).over(known) < sent).alias("repeat"))
            .filter(F.col("id_log_email").isNotNull())
            .unionByName(sends.filter(~named), allowMissingColumns=True))
    # Guests share one id and carts without a version have none; neither takes part in the join.
    who = F.when(F.col("version.id_customer") != GUEST_CUSTOMER, F.col("version.id_customer"))
    person = F.coalesce(who, -1 - F.pmod(F.xxhash64("id_log_email"), F.lit(1 << 62)))
    people = customers.select(F.col("id_customer").alias("person")).distinct().withColumn(
        "registered", F.lit(True))
    checked = seen.withColumn("person", person).join(people, "person", "left")
    at, known_cart = F.col("at"), F.col("version").isNotNull()
    oldest = F.date_sub(utc_date("at"), lookback_days)
    idle_since = at - F.make_dt_interval(hours=F.lit(idle_hours))
    rules = {
        "cart": ~known_cart,
        "customer": known_cart & F.col("registered").isNull(),
        "age": utc_date("version.date_add") < oldest,
        "idle": F.col("version.date_upd") > idle_since,
        "ordered": F.col("ordered"),
        "repeat": F.col("repeat"),
    }
    broken = F.array_compact(F.array(*[F.when(rule, name) for name, rule in rules.items()]))
    return (checked.select("id_log_email", "id_cart", at.alias("sent_at"), broken.alias("breaches"))
            .filter(F.size("breaches") > 0))


AUDIT_PAST_SENDS_SQL = """
WITH sends AS (SELECT * FROM reminder_log WHERE id_email_type = 1),
seen AS (
  SELECT l.id_log_email, l.id_cart, l.date_add AS t, c.id_customer, c.date_add, c.date_upd
  FROM sends l LEFT JOIN carts c ON c.id_cart = l.id_cart AND c.date_upd <= l.date_add
  QUALIFY row_number() OVER (PARTITION BY l.id_log_email ORDER BY c.date_upd DESC NULLS LAST) = 1),
checked AS (
  SELECT id_log_email, id_cart, t AS sent_at, list_filter([
    CASE WHEN date_upd IS NULL THEN 'cart' END,
    CASE WHEN date_upd IS NOT NULL AND (id_customer = 0 OR id_customer NOT IN
      (SELECT id_customer FROM shop_customers)) THEN 'customer' END,
    CASE WHEN date_add < date_trunc('day', t) - INTERVAL 7 DAY THEN 'age' END,
    CASE WHEN date_upd > t - INTERVAL 4 HOUR THEN 'idle' END,
    CASE WHEN EXISTS (SELECT 1 FROM shop_orders o WHERE o.id_cart = s.id_cart AND o.date_add <= s.t)
      THEN 'ordered' END,
    CASE WHEN EXISTS (SELECT 1 FROM sends e WHERE e.id_cart = s.id_cart
      AND (e.date_add < s.t OR e.date_add = s.t AND e.id_log_email < s.id_log_email))
      THEN 'repeat' END], lambda x: x IS NOT NULL) AS breaches
  FROM seen s)
SELECT * FROM checked WHERE len(breaches) > 0
"""
