"""The cart activity feed: de-duplication, sessions, rebuilt cart state, lateness.

Redelivered events are exact copies sharing ``event_id``; a hash aggregation
removes them with map-side partial de-duplication.  Per-cart work
groups by ``id_cart``; counts that span many carts are aggregated in two steps
(per cart, then per group) instead of using several DISTINCT aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from winback.functions.time import seconds_between, utc_date
from winback.model import GUEST_CUSTOMER

EVENT_COLUMNS = ("event_id", "ts", "id_cart", "id_customer", "id_shop", "kind", "id_product",
                 "quantity")
ORDER_KIND = "order"
ADD_KIND = "add"
# Width, in event ids, of the arrival blocks used by ``late_cart_events``.
ARRIVAL_BLOCK = 1 << 20


def dedupe_cart_events(events: DataFrame) -> DataFrame:
    """One row per event; copies are identical, so equal rows are one event."""
    return events.select(*EVENT_COLUMNS).distinct()


def cart_sessions(events: DataFrame, gap_hours: int = 4) -> DataFrame:
    """Per cart, sessions of activity separated by more than ``gap_hours`` idle hours.

    Events are first rolled up per cart and time bucket of ``gap_hours``
    width (a partial aggregation, so even a cart with a huge share of the feed
    is combined map-side).  Two events in one bucket are less than the gap
    apart, so a session can only break between consecutive non-empty buckets;
    the per-cart window then runs over buckets, not events.
    """
    gap_us = int(gap_hours) * 3_600_000_000
    ev = dedupe_cart_events(events)
    buckets = (ev.groupBy("id_cart", F.floor(F.unix_micros("ts") / F.lit(gap_us)).alias("_b"))
               .agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"),
                    F.count(F.lit(1)).alias("_n"),
                    F.bool_or(F.col("kind") == ORDER_KIND).alias("_ordered"),
                    F.max("id_customer").alias("_customer")))
    order = Window.partitionBy("id_cart").orderBy("_b")
    prev_last = F.lag("_last").over(order)
    starts = buckets.withColumn(
        "_start", F.when(prev_last.isNull()
                         | (F.unix_micros("_first") - F.unix_micros(prev_last) > gap_us), 1)
        .otherwise(0))
    numbered = starts.withColumn(
        "session_no", F.sum("_start").over(order.rowsBetween(Window.unboundedPreceding, 0))
        .cast("int"))
    return (numbered.groupBy("id_cart", "session_no")
            .agg(F.min("_first").alias("started_at"), F.max("_last").alias("ended_at"),
                 F.sum("_n").cast("long").alias("n_events"),
                 F.bool_or("_ordered").alias("ordered"),
                 F.max("_customer").alias("id_customer")))


def cart_state_from_events(events: DataFrame) -> DataFrame:
    """Current state of every cart rebuilt from its events, independent of arrival order."""
    ev = dedupe_cart_events(events)
    return aggregate_cart_state(ev)


def cart_state_parts(ev: DataFrame) -> DataFrame:
    """Mergeable per-cart summary of a set of distinct events.

    Two summaries of disjoint event sets merge with ``merge_cart_state``; this
    is what the streaming upsert keeps per cart.
    """
    order_time = F.when(F.col("kind") == ORDER_KIND, F.col("ts"))
    named = F.col("id_customer") != GUEST_CUSTOMER
    return ev.groupBy("id_cart").agg(
        F.min("ts").alias("created_at"),
        F.max(F.when(F.col("kind") != ORDER_KIND, F.col("ts"))).alias("last_touch"),
        F.min(order_time).alias("first_order_at"),
        F.max(F.when(named, F.struct("ts", "event_id", "id_customer"))).alias("_last_named"),
        F.min(F.struct("ts", "event_id", "id_shop")).alias("_first"),
        F.count(F.lit(1)).cast("long").alias("n_events"))


def merge_cart_state(parts: DataFrame) -> DataFrame:
    """Combine several summaries per cart (from ``cart_state_parts``) into one."""
    return parts.groupBy("id_cart").agg(
        F.min("created_at").alias("created_at"), F.max("last_touch").alias("last_touch"),
        F.min("first_order_at").alias("first_order_at"),
        F.max("_last_named").alias("_last_named"), F.min("_first").alias("_first"),
        F.sum("n_events").cast("long").alias("n_events"))


def finish_cart_state(parts: DataFrame) -> DataFrame:
    """The public columns of a per-cart summary."""
    return parts.select(
        "id_cart",
        F.coalesce(F.col("_last_named.id_customer"), F.lit(GUEST_CUSTOMER)).alias("id_customer"),
        F.col("_first.id_shop").alias("id_shop"),
        "created_at", "last_touch",
        F.col("first_order_at").isNotNull().alias("ordered"),
        "first_order_at", "n_events")


def aggregate_cart_state(ev: DataFrame) -> DataFrame:
    return finish_cart_state(cart_state_parts(ev))


def late_cart_events(events: DataFrame, delay: dt.timedelta = dt.timedelta(hours=1),
                     block: int = ARRIVAL_BLOCK) -> DataFrame:
    """Events that arrived more than ``delay`` behind the newest event time already seen.

    The running maximum of ``ts`` in arrival (``event_id``) order is computed
    in blocks of ``block`` ids: a window inside each block, plus the maximum of
    all earlier blocks from a small per-block table.  No task ever holds more
    than one block, whatever the size of the feed.
    """
    def block_of(df):
        return df.withColumn("_block", F.floor(F.col("event_id") / F.lit(block)).cast("long"))

    ev = block_of(dedupe_cart_events(events).select("event_id", "id_cart", "ts"))
    # Copies share their original's time, so block maxima need no de-duplication.
    block_max = block_of(events.select("event_id", "ts")).groupBy("_block").agg(
        F.max("ts").alias("_bmax"))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = block_max.select("_block", F.max("_bmax").over(earlier).alias("_before"))
    inner = Window.partitionBy("_block").orderBy("event_id").rowsBetween(
        Window.unboundedPreceding, -1)
    seen = (ev.withColumn("_inside", F.max("ts").over(inner))
            .join(prefix, "_block", "left")
            .withColumn("max_seen", F.greatest("_inside", "_before")))
    lag_us = F.unix_micros("max_seen") - F.unix_micros("ts")
    return (seen.filter(lag_us > F.lit(int(delay.total_seconds() * 1_000_000)))
            .select("event_id", "id_cart", "ts", "max_seen",
                    seconds_between(F.col("max_seen"), F.col("ts")).alias("lag_seconds")))


def event_funnel_daily(events: DataFrame) -> DataFrame:
    """Per UTC day and shop: events, active carts, carts adding, ordering, guest carts."""
    ev = dedupe_cart_events(events)
    per_cart = (ev.groupBy(utc_date("ts").alias("day"), "id_shop", "id_cart")
                .agg(F.count(F.lit(1)).alias("_n"),
                     F.bool_or(F.col("kind") == ADD_KIND).alias("_add"),
                     F.bool_or(F.col("kind") == ORDER_KIND).alias("_order"),
                     F.bool_or(F.col("id_customer") == GUEST_CUSTOMER).alias("_guest")))
    return (per_cart.groupBy("day", "id_shop")
            .agg(F.sum("_n").cast("long").alias("n_events"),
                 F.count(F.lit(1)).cast("long").alias("n_carts"),
                 F.count_if("_add").cast("long").alias("n_add"),
                 F.count_if("_order").cast("long").alias("n_order"),
                 F.count_if("_guest").cast("long").alias("n_guest_carts")))


DEDUPE_CART_EVENTS_SQL = """
SELECT DISTINCT event_id, ts, id_cart, id_customer, id_shop, kind, id_product, quantity
FROM cart_events
"""

CART_SESSIONS_SQL = """
WITH ev AS (SELECT DISTINCT * FROM cart_events),
g AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts > lag(ts) OVER w + INTERVAL 4 HOUR
            THEN 1 ELSE 0 END AS s
  FROM ev WINDOW w AS (PARTITION BY id_cart ORDER BY ts, event_id)),
n AS (
  SELECT *, sum(s) OVER (PARTITION BY id_cart ORDER BY ts, event_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM g)
SELECT id_cart, CAST(session_no AS INTEGER) AS session_no, min(ts) AS started_at,
       max(ts) AS ended_at, CAST(count(*) AS BIGINT) AS n_events,
       bool_or(kind = 'order') AS ordered, max(id_customer) AS id_customer
FROM n GROUP BY id_cart, session_no
"""

CART_STATE_FROM_EVENTS_SQL = """
WITH ev AS (SELECT DISTINCT * FROM cart_events)
SELECT id_cart,
       coalesce(arg_max(id_customer, (ts, event_id)) FILTER (WHERE id_customer <> 0), 0)
         AS id_customer,
       arg_min(id_shop, (ts, event_id)) AS id_shop,
       min(ts) AS created_at,
       max(ts) FILTER (WHERE kind <> 'order') AS last_touch,
       bool_or(kind = 'order') AS ordered,
       min(ts) FILTER (WHERE kind = 'order') AS first_order_at,
       CAST(count(*) AS BIGINT) AS n_events
FROM ev GROUP BY id_cart
"""

LATE_CART_EVENTS_SQL = """
WITH ev AS (SELECT DISTINCT event_id, id_cart, ts FROM cart_events),
m AS (
  SELECT *, max(ts) OVER (ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         AS max_seen
  FROM ev)
SELECT event_id, id_cart, ts, max_seen,
       CAST(floor((epoch_us(max_seen) - epoch_us(ts)) / 1000000) AS BIGINT) AS lag_seconds
FROM m WHERE epoch_us(max_seen) - epoch_us(ts) > 3600000000
"""

EVENT_FUNNEL_DAILY_SQL = """
WITH ev AS (SELECT DISTINCT * FROM cart_events)
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, id_shop,
       CAST(count(*) AS BIGINT) AS n_events,
       CAST(count(DISTINCT id_cart) AS BIGINT) AS n_carts,
       CAST(count(DISTINCT id_cart) FILTER (WHERE kind = 'add') AS BIGINT) AS n_add,
       CAST(count(DISTINCT id_cart) FILTER (WHERE kind = 'order') AS BIGINT) AS n_order,
       CAST(count(DISTINCT id_cart) FILTER (WHERE id_customer = 0) AS BIGINT) AS n_guest_carts
FROM ev GROUP BY 1, 2
"""
