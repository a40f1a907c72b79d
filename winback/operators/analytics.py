"""Abandonment and win-back analytics over the cart snapshot and the send log.

Orders are first reduced to one row of flags per cart (a partial aggregation
on ``id_cart``), which then joins the cart snapshot on the same key, so the
snapshot's partitioning is reused and a cart with many orders never fans out.
Approximate variants use Spark's HyperLogLog++ and quantile sketches, which
merge map-side and ship a fixed-size state per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from winback.functions.time import (
    as_of_lit, day_cutoff, hour_cutoff, hours_between, iso_weekday, seconds_between, ts_lit,
    utc_date, utc_hour,
)
from winback.model import ABANDONED_CART_EMAIL, GUEST_CUSTOMER, NO_VOUCHER
from winback.operators.audience import reminded_carts, reminded_log
from winback.operators.report import valid_orders, valid_uses, voucher_key


def order_flags(orders: DataFrame) -> DataFrame:
    """Per cart: any order, any valid order, and the first and last valid order times."""
    return orders.groupBy("id_cart").agg(
        F.lit(True).alias("has_order"),
        F.bool_or("valid").alias("has_valid"),
        F.min(F.when(F.col("valid"), F.col("date_add"))).alias("first_valid_at"),
        F.max(F.when(F.col("valid"), F.col("date_add"))).alias("last_valid_at"),
        F.min("date_add").alias("first_order_at"))


def with_order_flags(current: DataFrame, orders: DataFrame) -> DataFrame:
    """Current carts with boolean ``has_order`` and ``has_valid`` (false without orders)."""
    return (current.join(order_flags(orders), "id_cart", "left")
            .withColumn("has_order", F.coalesce("has_order", F.lit(False)))
            .withColumn("has_valid", F.coalesce("has_valid", F.lit(False))))


def abandoned_flag(as_of, idle_hours: int):
    """A cart without any order and idle for ``idle_hours`` hours at ``as_of``."""
    return ~F.col("has_order") & (F.col("date_upd") <= ts_lit(hour_cutoff(as_of, idle_hours)))


def abandoned_carts_at(current: DataFrame, orders: DataFrame, as_of,
                       idle_hours: int = 4) -> DataFrame:
    """Current carts (guests included) abandoned at ``as_of``."""
    return (with_order_flags(current, orders).filter(abandoned_flag(as_of, idle_hours))
            .drop("has_order", "has_valid", "first_valid_at", "last_valid_at", "first_order_at"))


def abandonment_daily(current: DataFrame, orders: DataFrame, as_of,
                      idle_hours: int = 4) -> DataFrame:
    """Carts created, ordered and abandoned per UTC creation day and shop."""
    flagged = with_order_flags(current, orders)
    return (flagged.groupBy(utc_date("date_add").alias("day"), "id_shop")
            .agg(F.count(F.lit(1)).cast("long").alias("n_carts"),
                 F.count_if("has_order").cast("long").alias("n_ordered"),
                 F.count_if("has_valid").cast("long").alias("n_valid"),
                 F.count_if(abandoned_flag(as_of, idle_hours)).cast("long").alias("n_abandoned"),
                 F.count_if(F.col("id_customer") == GUEST_CUSTOMER).cast("long").alias("n_guest"))
            .withColumn("abandon_rate", F.col("n_abandoned") / F.col("n_carts")))


def _usable(lines: DataFrame, products: DataFrame) -> DataFrame:
    return (lines.filter(F.col("quantity") > 0)
            .join(products.select("id_product"), "id_product", "left_semi")
            .select("id_cart", "id_product", "id_product_attribute", "quantity"))


def abandoned_value_daily(current: DataFrame, orders: DataFrame, lines: DataFrame,
                          products: DataFrame, as_of, idle_hours: int = 4) -> DataFrame:
    """Value left in abandoned carts per UTC day of last change and shop.

    Abandoned carts are joined to their lines once (a left join, so empty
    carts count with value 0) and their columns are carried as grouping keys.
    """
    abandoned = abandoned_carts_at(current, orders, as_of, idle_hours).select(
        "id_cart", "id_shop", "date_upd")
    keys = ["id_cart", "id_shop", "date_upd"]
    entries = (abandoned.join(_usable(lines, products), "id_cart", "left")
               .groupBy(*keys, "id_product", "id_product_attribute")
               .agg(F.max("quantity").alias("quantity"))
               .join(products.select("id_product", "price"), "id_product", "left"))
    per_cart = entries.groupBy(*keys).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
        F.coalesce(F.sum(F.col("quantity").cast("decimal(10,0)") * F.col("price")),
                   F.lit(0)).cast("decimal(38,6)").alias("value"))
    return (per_cart.groupBy(utc_date("date_upd").alias("day"), "id_shop")
            .agg(F.count(F.lit(1)).cast("long").alias("n_carts"),
                 F.sum("units").cast("long").alias("units"),
                 F.sum("value").cast("decimal(38,6)").alias("value"),
                 F.max("value").cast("decimal(38,6)").alias("max_value")))


def top_abandoned_products(current: DataFrame, orders: DataFrame, lines: DataFrame,
                           products: DataFrame, as_of, idle_hours: int = 4,
                           k: int = 10) -> DataFrame:
    """Per shop, the ``k`` products most often left in abandoned carts.

    One grouping-sets aggregation gives both the carts per (shop, product) and
    the carts with usable lines per shop, so the abandoned carts are evaluated
    once; the ranking window then holds at most one row per catalogue product
    and shop.
    """
    abandoned = abandoned_carts_at(current, orders, as_of, idle_hours).select("id_cart", "id_shop")
    held = (abandoned.join(_usable(lines, products).select("id_cart", "id_product"), "id_cart")
            .distinct())
    counts = held.groupingSets([["id_shop", "id_product"], ["id_shop"]], "id_shop",
                               "id_product").agg(
        F.count_distinct("id_cart").cast("long").alias("n_carts"),
        F.grouping_id().alias("_set"))
    shop = Window.partitionBy("id_shop")
    rank = Window.partitionBy("id_shop").orderBy(F.desc("n_carts"), F.asc("id_product"))
    per_product = (counts
                   .withColumn("_shop_carts",
                               F.max(F.when(F.col("_set") == 1, F.col("n_carts"))).over(shop))
                   .filter(F.col("_set") == 0))
    return (per_product.withColumn("rank", F.row_number().over(rank).cast("int"))
            .filter(F.col("rank") <= k)
            .join(products.select("id_product", "name"), "id_product")
            .select("id_shop", "rank", "id_product", "name", "n_carts",
                    (F.col("n_carts") / F.col("_shop_carts")).alias("share")))


def hourly_abandonment_profile(current: DataFrame, orders: DataFrame, as_of,
                               idle_hours: int = 4) -> DataFrame:
    """Abandoned carts by UTC weekday (1 = Monday) and hour of their last change."""
    abandoned = abandoned_carts_at(current, orders, as_of, idle_hours)
    return (abandoned.groupBy(iso_weekday(utc_date("date_upd")).alias("weekday"),
                              utc_hour("date_upd").alias("hour"))
            .agg(F.count(F.lit(1)).cast("long").alias("n_carts"),
                 F.count_if(F.col("id_customer") == GUEST_CUSTOMER).cast("long")
                 .alias("n_guest")))


def repeat_abandoners(current: DataFrame, orders: DataFrame, customers: DataFrame, as_of,
                      idle_hours: int = 4, min_carts: int = 3) -> DataFrame:
    """Registered customers with at least ``min_carts`` abandoned carts."""
    known = (current.filter(F.col("id_customer") != GUEST_CUSTOMER)
             .join(customers.select("id_customer"), "id_customer", "left_semi"))
    flagged = with_order_flags(known, orders).withColumn(
        "_abandoned", abandoned_flag(as_of, idle_hours))
    return (flagged.groupBy("id_customer")
            .agg(F.count_if("_abandoned").cast("long").alias("n_abandoned"),
                 F.count_if("has_order").cast("long").alias("n_ordered"),
                 F.max(F.when(F.col("_abandoned"), F.col("date_upd"))).alias("last_abandoned"))
            .filter(F.col("n_abandoned") >= min_carts))


def reminder_attribution(log: DataFrame, orders: DataFrame, order_vouchers: DataFrame,
                         window_days: int = 7) -> DataFrame:
    """Per abandoned-cart message: recovered by a valid order soon after, and via its voucher."""
    sends = reminded_log(log).select("id_log_email", "id_cart", "id_cart_rule",
                                     F.col("date_add").alias("sent_at"))
    valid = valid_orders(orders).select("id_cart", F.col("date_add").alias("ordered_at"))
    hit = (sends.join(valid, "id_cart")
           .filter((F.col("ordered_at") > F.col("sent_at"))
                   & (F.col("ordered_at") <= F.col("sent_at")
                      + F.make_dt_interval(days=F.lit(window_days))))
           .groupBy("id_log_email").agg(F.min("ordered_at").alias("first_order_at")))
    used = (valid_uses(order_vouchers.filter(F.col("id_cart_rule") > NO_VOUCHER), orders)
            .select(F.col("id_cart_rule").alias("_voucher")).distinct()
            .withColumn("_used", F.lit(True)))
    return (sends.withColumn("_voucher", voucher_key())
            .join(hit, "id_log_email", "left").join(used, "_voucher", "left")
            .select("id_log_email", "id_cart", "sent_at",
                    F.col("first_order_at").isNotNull().alias("recovered"),
                    "first_order_at",
                    hours_between(F.col("first_order_at"), F.col("sent_at"))
                    .alias("hours_to_order"),
                    F.col("_used").isNotNull().alias("via_voucher")))


def recovered_revenue_daily(log: DataFrame, order_vouchers: DataFrame,
                            orders: DataFrame) -> DataFrame:
    """Revenue of valid orders that used an abandoned-cart voucher, by send date.

    Each (send date, voucher use) pair is counted once; the discount is summed
    per order first, then orders are counted once per date.
    """
    sent = (log.filter((F.col("id_email_type") == ABANDONED_CART_EMAIL)
                       & (F.col("id_cart_rule") > NO_VOUCHER))
            .select(utc_date("date_add").alias("date_stat"), "id_cart_rule").distinct())
    uses = order_vouchers.join(
        valid_orders(orders).select("id_order", "total_paid_real"), "id_order")
    per_order = (sent.join(uses, "id_cart_rule")
                 .groupBy("date_stat", "id_order", "total_paid_real")
                 .agg(F.sum("value").alias("_discount")))
    return per_order.groupBy("date_stat").agg(
        F.count(F.lit(1)).cast("long").alias("n_orders"),
        F.sum("total_paid_real").cast("decimal(38,6)").alias("revenue"),
        F.sum("_discount").cast("decimal(38,6)").alias("discount"))


def double_sends(log: DataFrame) -> DataFrame:
    """Carts sent the abandoned-cart message more than once."""
    return (reminded_log(log).groupBy("id_cart")
            .agg(F.count(F.lit(1)).cast("long").alias("n_sends"),
                 F.min("date_add").alias("first_sent"), F.max("date_add").alias("last_sent"),
                 F.count_distinct(F.when(F.col("id_cart_rule") != NO_VOUCHER,
                                         F.col("id_cart_rule"))).cast("long").alias("n_vouchers"))
            .filter(F.col("n_sends") >= 2)
            .withColumn("gap_seconds", seconds_between(F.col("last_sent"), F.col("first_sent"))))


def customer_winback_summary(current: DataFrame, orders: DataFrame, log: DataFrame,
                             customers: DataFrame) -> DataFrame:
    """Per registered customer: carts, orders, reminders and carts won back."""
    known = (current.filter(F.col("id_customer") != GUEST_CUSTOMER)
             .join(customers.select("id_customer"), "id_customer", "left_semi"))
    reminded = reminded_carts(log).select("id_cart", "first_sent")
    flagged = (with_order_flags(known, orders).join(reminded, "id_cart", "left")
               .withColumn("_recovered", F.col("first_sent").isNotNull()
                           & (F.col("last_valid_at") > F.col("first_sent"))))
    per_customer = flagged.groupBy("id_customer").agg(
        F.count(F.lit(1)).cast("long").alias("n_carts"),
        F.count_if("has_valid").cast("long").alias("n_ordered"),
        F.count_if(F.col("first_sent").isNotNull()).cast("long").alias("n_reminded"),
        F.count_if(F.coalesce("_recovered", F.lit(False))).cast("long").alias("n_recovered"),
        F.min("date_add").alias("first_cart"), F.max("date_add").alias("last_cart"))
    sends = (log.filter((F.col("id_email_type") == ABANDONED_CART_EMAIL)
                        & F.col("id_customer").isNotNull())
             .groupBy("id_customer").agg(F.count(F.lit(1)).alias("n_sends")))
    return (per_customer.join(sends, "id_customer", "left")
            .select("id_customer", "n_carts", "n_ordered", "n_reminded", "n_recovered",
                    F.coalesce("n_sends", F.lit(0)).cast("long").alias("n_sends"),
                    "first_cart", "last_cart"))


def reminder_fatigue(log: DataFrame, as_of, days: int = 30, min_sends: int = 3) -> DataFrame:
    """Customers sent at least ``min_sends`` abandoned-cart messages in the last ``days`` days."""
    recent = log.filter(
        (F.col("id_email_type") == ABANDONED_CART_EMAIL) & F.col("id_customer").isNotNull()
        & (F.col("date_add") >= ts_lit(day_cutoff(as_of, days)))
        & (F.col("date_add") <= as_of_lit(as_of)))
    return (recent.groupBy("id_customer")
            .agg(F.count(F.lit(1)).cast("long").alias("n_sends"),
                 F.count_distinct("id_cart").cast("long").alias("n_carts"),
                 F.count_distinct(utc_date("date_add")).cast("long").alias("n_days"),
                 F.max("date_add").alias("last_sent"))
            .filter(F.col("n_sends") >= min_sends))


def reminded_cohorts(log: DataFrame, orders: DataFrame, days: int = 30) -> DataFrame:
    """Weekly cohorts by first abandoned-cart message and their 30-day conversion."""
    firsts = (log.filter((F.col("id_email_type") == ABANDONED_CART_EMAIL)
                         & F.col("id_customer").isNotNull())
              .groupBy("id_customer").agg(F.min("date_add").alias("first_sent")))
    valid = valid_orders(orders).select(F.col("id_customer").alias("_buyer"),
                                        F.col("date_add").alias("_ordered_at"))
    window_hit = ((F.col("_buyer") == F.col("id_customer"))
                  & (F.col("_ordered_at") > F.col("first_sent"))
                  & (F.col("_ordered_at") <= F.col("first_sent")
                     + F.make_dt_interval(days=F.lit(days))))
    per_customer = (firsts.join(valid, window_hit, "left")
                    .groupBy("id_customer", "first_sent")
                    .agg(F.count("_buyer").alias("_hits")))
    day = utc_date("first_sent")
    return (per_customer
            .groupBy(F.date_sub(day, iso_weekday(day) - 1).alias("cohort_week"))
            .agg(F.count(F.lit(1)).cast("long").alias("n_customers"),
                 F.count_if(F.col("_hits") > 0).cast("long").alias("n_converted"))
            .withColumn("conversion", F.col("n_converted") / F.col("n_customers")))


def voucher_lift_daily(log: DataFrame, orders: DataFrame, order_vouchers: DataFrame,
                       window_days: int = 7) -> DataFrame:
    """Per UTC send date: recovery of abandoned-cart messages with and without a voucher.

    A send is recovered as in ``reminder_attribution``.  ``lift`` is the
    recovery rate with a voucher minus the rate without, null when either
    group is empty that day.
    """
    sends = reminder_attribution(log, orders, order_vouchers, window_days).join(
        reminded_log(log).select("id_log_email", "id_cart_rule"), "id_log_email")
    voucher = F.col("id_cart_rule") > NO_VOUCHER
    daily = (sends.groupBy(utc_date("sent_at").alias("date_stat"))
             .agg(F.count_if(voucher).cast("long").alias("n_voucher"),
                  F.count_if(voucher & F.col("recovered")).cast("long").alias("n_voucher_recovered"),
                  F.count_if(~voucher).cast("long").alias("n_plain"),
                  F.count_if(~voucher & F.col("recovered")).cast("long")
                  .alias("n_plain_recovered")))
    return daily.withColumn(
        "lift", F.when((F.col("n_voucher") > 0) & (F.col("n_plain") > 0),
                       F.col("n_voucher_recovered") / F.col("n_voucher")
                       - F.col("n_plain_recovered") / F.col("n_plain")))


def send_hour_effect(log: DataFrame, orders: DataFrame, order_vouchers: DataFrame,
                     window_days: int = 7) -> DataFrame:
    """Recovery rate of abandoned-cart messages by the UTC hour they were sent.

    A send is recovered as in ``reminder_attribution``; use it to choose when
    the daily run goes out.
    """
    sends = reminder_attribution(log, orders, order_vouchers, window_days)
    return (sends.groupBy(utc_hour("sent_at").alias("send_hour"))
            .agg(F.count(F.lit(1)).cast("long").alias("n_sends"),
                 F.count_if("recovered").cast("long").alias("n_recovered"))
            .withColumn("recovery_rate", F.col("n_recovered") / F.col("n_sends")))


# Lower bounds, in hours, of the idle-time buckets of ``reminder_timing_effect``.
IDLE_BUCKETS = (0, 4, 8, 12, 24, 48, 96)


def reminder_timing_effect(log: DataFrame, orders: DataFrame, order_vouchers: DataFrame,
                           events: DataFrame, window_days: int = 7) -> DataFrame:
    """Recovery rate of abandoned-cart messages by how long the cart had been idle.

    Idle time is the hours from the cart's last non-order activity-feed event
    at or before the send to the send.  The feed is joined per cart, so the
    join is bounded by each cart's own events.  Sends whose cart has no such
    event fall in bucket -1.  A send is recovered as in
    ``reminder_attribution``.
    """
    attributed = reminder_attribution(log, orders, order_vouchers, window_days).select(
        "id_log_email", "id_cart", "sent_at", "recovered")
    touches = events.filter(F.col("kind") != F.lit("order")).select("id_cart", "ts")
    last_touch = (attributed.join(touches, "id_cart")
                  .filter(F.col("ts") <= F.col("sent_at"))
                  .groupBy("id_log_email").agg(F.max("ts").alias("last_touch")))
    idle = hours_between(F.col("sent_at"), F.col("last_touch"))
    bucket = F.lit(-1)
    for lower in IDLE_BUCKETS:
        bucket = F.when(idle >= lower, F.lit(lower)).otherwise(bucket)
    return (attributed.join(last_touch, "id_log_email", "left")
            .withColumn("idle_from_hours", F.when(F.col("last_touch").isNull(), F.lit(-1))
                        .otherwise(bucket).cast("int"))
            .groupBy("idle_from_hours")
            .agg(F.count(F.lit(1)).cast("long").alias("n_sends"),
                 F.count_if("recovered").cast("long").alias("n_recovered"))
            .withColumn("recovery_rate", F.col("n_recovered") / F.col("n_sends")))


def approx_distinct_reminded(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers and carts reminded per UTC day (HyperLogLog++)."""
    sends = log.filter(F.col("id_email_type") == ABANDONED_CART_EMAIL)
    return (sends.groupBy(utc_date("date_add").alias("date_stat"))
            .agg(F.approx_count_distinct("id_customer", rsd).cast("double").alias("customers"),
                 F.approx_count_distinct("id_cart", rsd).cast("double").alias("carts"),
                 F.count(F.lit(1)).cast("long").alias("n_rows")))


def approx_time_to_order_quantiles(current: DataFrame, orders: DataFrame,
                                   accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of hours from cart creation to first order, per shop."""
    firsts = orders.groupBy("id_cart").agg(F.min("date_add").alias("first_order_at"))
    hours = current.join(firsts, "id_cart").select(
        "id_shop", hours_between(F.col("first_order_at"), F.col("date_add")).alias("h"))
    q = F.percentile_approx("h", [0.5, 0.9, 0.99], accuracy)
    return (hours.groupBy("id_shop")
            .agg(F.count(F.lit(1)).cast("long").alias("n_carts"), q.alias("_q"))
            .select("id_shop", "n_carts", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


SEND_HOUR_EFFECT_SQL = """
WITH s AS (
  SELECT id_log_email, id_cart, date_add AS sent_at
  FROM reminder_log WHERE id_email_type = 1 AND id_cart IS NOT NULL),
rec AS (
  SELECT DISTINCT s.id_log_email FROM s JOIN shop_orders o ON o.id_cart = s.id_cart AND o.valid
   AND o.date_add > s.sent_at AND o.date_add <= s.sent_at + INTERVAL 7 DAY)
SELECT CAST(hour(timezone('UTC', s.sent_at)) AS INTEGER) AS send_hour,
       CAST(count(*) AS BIGINT) AS n_sends,
       CAST(count(rec.id_log_email) AS BIGINT) AS n_recovered,
       count(rec.id_log_email) / count(*) AS recovery_rate
FROM s LEFT JOIN rec ON rec.id_log_email = s.id_log_email GROUP BY 1
"""

VOUCHER_LIFT_DAILY_SQL = """
WITH s AS (
  SELECT id_log_email, id_cart, id_cart_rule, date_add AS sent_at
  FROM reminder_log WHERE id_email_type = 1 AND id_cart IS NOT NULL),
rec AS (
  SELECT DISTINCT s.id_log_email FROM s JOIN shop_orders o ON o.id_cart = s.id_cart AND o.valid
   AND o.date_add > s.sent_at AND o.date_add <= s.sent_at + INTERVAL 7 DAY),
d AS (
  SELECT CAST(timezone('UTC', s.sent_at) AS DATE) AS date_stat,
         CAST(count(*) FILTER (WHERE s.id_cart_rule > 0) AS BIGINT) AS n_voucher,
         CAST(count(*) FILTER (WHERE s.id_cart_rule > 0 AND rec.id_log_email IS NOT NULL)
              AS BIGINT) AS n_voucher_recovered,
         CAST(count(*) FILTER (WHERE s.id_cart_rule <= 0) AS BIGINT) AS n_plain,
         CAST(count(*) FILTER (WHERE s.id_cart_rule <= 0 AND rec.id_log_email IS NOT NULL)
              AS BIGINT) AS n_plain_recovered
  FROM s LEFT JOIN rec ON rec.id_log_email = s.id_log_email GROUP BY 1)
SELECT *, CASE WHEN n_voucher > 0 AND n_plain > 0
               THEN n_voucher_recovered / n_voucher - n_plain_recovered / n_plain END AS lift
FROM d
"""

REMINDER_TIMING_EFFECT_SQL = """
WITH s AS (
  SELECT id_log_email, id_cart, date_add AS sent_at
  FROM reminder_log WHERE id_email_type = 1 AND id_cart IS NOT NULL),
rec AS (
  SELECT DISTINCT s.id_log_email FROM s JOIN shop_orders o ON o.id_cart = s.id_cart AND o.valid
   AND o.date_add > s.sent_at AND o.date_add <= s.sent_at + INTERVAL 7 DAY),
ev AS (SELECT DISTINCT event_id, id_cart, ts FROM cart_events WHERE kind <> 'order'),
lt AS (
  SELECT s.id_log_email, max(ev.ts) AS last_touch
  FROM s JOIN ev ON ev.id_cart = s.id_cart AND ev.ts <= s.sent_at GROUP BY 1),
b AS (
  SELECT s.id_log_email, rec.id_log_email IS NOT NULL AS recovered,
         (epoch_us(s.sent_at) - epoch_us(lt.last_touch)) / 3600000000.0 AS h
  FROM s LEFT JOIN lt ON lt.id_log_email = s.id_log_email
  LEFT JOIN rec ON rec.id_log_email = s.id_log_email)
SELECT CAST(CASE WHEN h IS NULL THEN -1 WHEN h >= 96 THEN 96 WHEN h >= 48 THEN 48
                 WHEN h >= 24 THEN 24 WHEN h >= 12 THEN 12 WHEN h >= 8 THEN 8
                 WHEN h >= 4 THEN 4 WHEN h >= 0 THEN 0 ELSE -1 END AS INTEGER) AS idle_from_hours,
       CAST(count(*) AS BIGINT) AS n_sends,
       CAST(count(*) FILTER (WHERE recovered) AS BIGINT) AS n_recovered,
       count(*) FILTER (WHERE recovered) / count(*) AS recovery_rate
FROM b GROUP BY 1
"""

_CUR = """cur AS (
  SELECT * FROM carts
  QUALIFY row_number() OVER (PARTITION BY id_cart ORDER BY date_upd DESC) = 1),
flags AS (
  SELECT id_cart, true AS has_order, bool_or(valid) AS has_valid,
         max(CASE WHEN valid THEN date_add END) AS last_valid_at
  FROM shop_orders GROUP BY id_cart),
fc AS (
  SELECT c.*, coalesce(f.has_order, false) AS has_order, coalesce(f.has_valid, false) AS has_valid,
         f.last_valid_at,
         (f.has_order IS NULL AND c.date_upd <= TIMESTAMPTZ '2024-12-01 20:00:00+00') AS abandoned
  FROM cur c LEFT JOIN flags f ON f.id_cart = c.id_cart)"""

ABANDONMENT_DAILY_SQL = "WITH " + _CUR + """
SELECT CAST(timezone('UTC', date_add) AS DATE) AS day, id_shop,
       CAST(count(*) AS BIGINT) AS n_carts,
       CAST(count(*) FILTER (WHERE has_order) AS BIGINT) AS n_ordered,
       CAST(count(*) FILTER (WHERE has_valid) AS BIGINT) AS n_valid,
       CAST(count(*) FILTER (WHERE abandoned) AS BIGINT) AS n_abandoned,
       CAST(count(*) FILTER (WHERE id_customer = 0) AS BIGINT) AS n_guest,
       count(*) FILTER (WHERE abandoned) / count(*) AS abandon_rate
FROM fc GROUP BY 1, 2
"""

ABANDONED_VALUE_DAILY_SQL = "WITH " + _CUR + """,
u AS (
  SELECT DISTINCT * FROM cart_lines
  WHERE quantity > 0 AND id_product IN (SELECT id_product FROM products)),
e AS (
  SELECT id_cart, id_product, id_product_attribute, max(quantity) AS quantity
  FROM u GROUP BY 1, 2, 3),
v AS (
  SELECT e.id_cart, sum(e.quantity) AS units, sum(e.quantity * p.price) AS value
  FROM e JOIN products p ON p.id_product = e.id_product GROUP BY 1)
SELECT CAST(timezone('UTC', c.date_upd) AS DATE) AS day, c.id_shop,
       CAST(count(*) AS BIGINT) AS n_carts,
       CAST(coalesce(sum(v.units), 0) AS BIGINT) AS units,
       CAST(sum(coalesce(v.value, 0)) AS DECIMAL(38,6)) AS value,
       CAST(max(coalesce(v.value, 0)) AS DECIMAL(38,6)) AS max_value
FROM fc c LEFT JOIN v ON v.id_cart = c.id_cart
WHERE c.abandoned
GROUP BY 1, 2
"""

TOP_ABANDONED_PRODUCTS_SQL = "WITH " + _CUR + """,
held AS (
  SELECT DISTINCT l.id_cart, l.id_product, c.id_shop
  FROM cart_lines l JOIN fc c ON c.id_cart = l.id_cart AND c.abandoned
  WHERE l.quantity > 0 AND l.id_product IN (SELECT id_product FROM products)),
pp AS (SELECT id_shop, id_product, count(*) AS n_carts FROM held GROUP BY 1, 2),
sc AS (SELECT id_shop, count(DISTINCT id_cart) AS n FROM held GROUP BY 1),
r AS (
  SELECT pp.*, row_number() OVER (PARTITION BY id_shop ORDER BY n_carts DESC, id_product) AS rank
  FROM pp)
SELECT r.id_shop, CAST(r.rank AS INTEGER) AS rank, r.id_product, p.name,
       CAST(r.n_carts AS BIGINT) AS n_carts, r.n_carts / sc.n AS share
FROM r JOIN sc ON sc.id_shop = r.id_shop JOIN products p ON p.id_product = r.id_product
WHERE r.rank <= 10
"""

HOURLY_ABANDONMENT_PROFILE_SQL = "WITH " + _CUR + """
SELECT CAST(isodow(timezone('UTC', date_upd)) AS INTEGER) AS weekday,
       CAST(hour(timezone('UTC', date_upd)) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS n_carts,
       CAST(count(*) FILTER (WHERE id_customer = 0) AS BIGINT) AS n_guest
FROM fc WHERE abandoned GROUP BY 1, 2
"""

REPEAT_ABANDONERS_SQL = "WITH " + _CUR + """
SELECT id_customer, CAST(count(*) FILTER (WHERE abandoned) AS BIGINT) AS n_abandoned,
       CAST(count(*) FILTER (WHERE has_order) AS BIGINT) AS n_ordered,
       max(date_upd) FILTER (WHERE abandoned) AS last_abandoned
FROM fc
WHERE id_customer <> 0 AND id_customer IN (SELECT id_customer FROM shop_customers)
GROUP BY id_customer
HAVING count(*) FILTER (WHERE abandoned) >= 3
"""

REMINDER_ATTRIBUTION_SQL = """
WITH s AS (
  SELECT id_log_email, id_cart, id_cart_rule, date_add AS sent_at
  FROM reminder_log WHERE id_email_type = 1 AND id_cart IS NOT NULL),
h AS (
  SELECT s.id_log_email, min(o.date_add) AS first_order_at
  FROM s JOIN shop_orders o ON o.id_cart = s.id_cart AND o.valid
   AND o.date_add > s.sent_at AND o.date_add <= s.sent_at + INTERVAL 7 DAY
  GROUP BY 1),
used AS (
  SELECT DISTINCT ov.id_cart_rule FROM order_vouchers ov
  JOIN shop_orders o ON o.id_order = ov.id_order AND o.valid)
SELECT s.id_log_email, s.id_cart, s.sent_at, h.first_order_at IS NOT NULL AS recovered,
       h.first_order_at,
       (epoch_us(h.first_order_at) - epoch_us(s.sent_at)) / 3600000000.0 AS hours_to_order,
       (s.id_cart_rule > 0 AND used.id_cart_rule IS NOT NULL) AS via_voucher
FROM s LEFT JOIN h ON h.id_log_email = s.id_log_email
LEFT JOIN used ON used.id_cart_rule = s.id_cart_rule
"""

RECOVERED_REVENUE_DAILY_SQL = """
WITH s AS (
  SELECT DISTINCT CAST(timezone('UTC', date_add) AS DATE) AS date_stat, id_cart_rule
  FROM reminder_log WHERE id_email_type = 1 AND id_cart_rule > 0),
l AS (
  SELECT s.date_stat, ov.id_order_cart_rule, ov.value, o.id_order, o.total_paid_real
  FROM s JOIN order_vouchers ov ON ov.id_cart_rule = s.id_cart_rule
  JOIN shop_orders o ON o.id_order = ov.id_order AND o.valid),
r AS (
  SELECT date_stat, count(*) AS n_orders, sum(total_paid_real) AS revenue
  FROM (SELECT DISTINCT date_stat, id_order, total_paid_real FROM l) GROUP BY 1),
d AS (SELECT date_stat, sum(value) AS discount FROM l GROUP BY 1)
SELECT r.date_stat, CAST(r.n_orders AS BIGINT) AS n_orders,
       CAST(r.revenue AS DECIMAL(38,6)) AS revenue, CAST(d.discount AS DECIMAL(38,6)) AS discount
FROM r JOIN d ON d.date_stat = r.date_stat
"""

DOUBLE_SENDS_SQL = """
SELECT id_cart, CAST(count(*) AS BIGINT) AS n_sends, min(date_add) AS first_sent,
       max(date_add) AS last_sent,
       CAST(count(DISTINCT CASE WHEN id_cart_rule <> 0 THEN id_cart_rule END) AS BIGINT)
         AS n_vouchers,
       CAST(floor((epoch_us(max(date_add)) - epoch_us(min(date_add))) / 1000000) AS BIGINT)
         AS gap_seconds
FROM reminder_log WHERE id_email_type = 1 AND id_cart IS NOT NULL
GROUP BY id_cart HAVING count(*) >= 2
"""

CUSTOMER_WINBACK_SUMMARY_SQL = "WITH " + _CUR + """,
rc AS (
  SELECT id_cart, min(date_add) AS first_sent FROM reminder_log
  WHERE id_email_type = 1 AND id_cart IS NOT NULL GROUP BY 1),
ns AS (
  SELECT id_customer, count(*) AS n FROM reminder_log
  WHERE id_email_type = 1 AND id_customer IS NOT NULL GROUP BY 1),
per AS (
  SELECT c.id_customer, count(*) AS n_carts,
         count(*) FILTER (WHERE c.has_valid) AS n_ordered,
         count(*) FILTER (WHERE rc.first_sent IS NOT NULL) AS n_reminded,
         count(*) FILTER (WHERE rc.first_sent IS NOT NULL AND c.last_valid_at > rc.first_sent)
           AS n_recovered,
         min(c.date_add) AS first_cart, max(c.date_add) AS last_cart
  FROM fc c LEFT JOIN rc ON rc.id_cart = c.id_cart
  WHERE c.id_customer IN (SELECT id_customer FROM shop_customers)
  GROUP BY 1)
SELECT per.id_customer, CAST(n_carts AS BIGINT) AS n_carts, CAST(n_ordered AS BIGINT) AS n_ordered,
       CAST(n_reminded AS BIGINT) AS n_reminded, CAST(n_recovered AS BIGINT) AS n_recovered,
       CAST(coalesce(ns.n, 0) AS BIGINT) AS n_sends, first_cart, last_cart
FROM per LEFT JOIN ns ON ns.id_customer = per.id_customer
"""

REMINDER_FATIGUE_SQL = """
SELECT id_customer, CAST(count(*) AS BIGINT) AS n_sends,
       CAST(count(DISTINCT id_cart) AS BIGINT) AS n_carts,
       CAST(count(DISTINCT CAST(timezone('UTC', date_add) AS DATE)) AS BIGINT) AS n_days,
       max(date_add) AS last_sent
FROM reminder_log
WHERE id_email_type = 1 AND id_customer IS NOT NULL
  AND date_add >= TIMESTAMPTZ '2024-11-02 00:00:00+00'
  AND date_add <= TIMESTAMPTZ '2024-12-02 00:00:00+00'
GROUP BY id_customer HAVING count(*) >= 3
"""

REMINDED_COHORTS_SQL = """
WITH f AS (
  SELECT id_customer, min(date_add) AS first_sent FROM reminder_log
  WHERE id_email_type = 1 AND id_customer IS NOT NULL GROUP BY 1),
c AS (
  SELECT DISTINCT f.id_customer FROM f JOIN shop_orders o
    ON o.id_customer = f.id_customer AND o.valid
   AND o.date_add > f.first_sent AND o.date_add <= f.first_sent + INTERVAL 30 DAY)
SELECT CAST(date_trunc('week', CAST(timezone('UTC', f.first_sent) AS DATE)) AS DATE) AS cohort_week,
       CAST(count(*) AS BIGINT) AS n_customers,
       CAST(count(c.id_customer) AS BIGINT) AS n_converted,
       count(c.id_customer) / count(*) AS conversion
FROM f LEFT JOIN c ON c.id_customer = f.id_customer
GROUP BY 1
"""
