"""When to send each message of a run.

Recipients get their message at the hour at which they are usually active, and
no mail provider gets more messages a minute than it accepts.  A domain's queue
is a row of slots, ``per_minute`` of them a minute.  All messages wanted at the
same hour take consecutive slots, so only the first slot of each hour depends
on the queue before it; that takes one row per domain and hour.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from winback.functions.time import as_of_lit, ts_lit, utc_hour
from winback.model import parse_as_of
from winback.operators.audience import AUDIENCE_CTES_SQL
from winback.operators.quality import email_is_valid, trimmed_email
from winback.operators.running import running_total


def usual_hours(events: DataFrame, customers: DataFrame, as_of) -> DataFrame:
    """(id_customer, hour): the UTC hour of day with most events of each of ``customers``; the smallest wins ties."""
    known = (events.filter(F.col("ts") <= as_of_lit(as_of)).join(customers, "id_customer", "left_semi")
             .select("event_id", "id_customer", utc_hour("ts").alias("hour")).distinct())
    return (known.groupBy("id_customer", "hour").agg(F.count("*").alias("n"))
            .groupBy("id_customer").agg(F.max(F.struct("n", (-F.col("hour")).alias("h"))).alias("most"))
            .select("id_customer", (-F.col("most.h")).alias("hour")))


def delivery_schedule(recipients: DataFrame, events: DataFrame, as_of, per_minute: int = 5) -> DataFrame:
    """``wanted_at`` and ``send_at`` of each of ``recipients`` (id_cart, id_customer, email) with a usable address.

    A message is wanted at the first full hour from ``as_of`` on that is its
    recipient's usual one, or at the first full hour if the recipient has no
    events.  Within a domain messages queue by that time, then by id_cart.
    """
    now = parse_as_of(as_of)
    start = now.replace(minute=0, second=0, microsecond=0)
    start += dt.timedelta(hours=int(start < now))
    reachable = recipients.filter(email_is_valid("email")).select(
        "id_cart", "id_customer", F.substring_index(F.lower(trimmed_email("email")), "@", -1).alias("domain"))
    hours = usual_hours(events, reachable.select("id_customer").distinct(), as_of)
    wait = F.coalesce(F.pmod(F.col("hour") - start.hour, F.lit(24)), F.lit(0)).cast("long")
    placed = running_total(reachable.join(hours, "id_customer", "left").withColumn("wait", wait),
                           F.lit(1), [F.col("id_cart")], by=("domain", "wait"))

    queue = Window.partitionBy("domain").orderBy("wait")
    ahead = F.coalesce(F.sum("n").over(queue.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    first_slots = (placed.groupBy("domain", "wait").agg(F.count("*").alias("n")).withColumn("ahead", ahead)
                   .withColumn("first", F.col("ahead") + F.max(F.col("wait") * 60 * per_minute - F.col("ahead"))
                               .over(queue)))
    slot = F.col("first") + F.col("total") - 1
    at = lambda seconds: F.timestamp_seconds(F.unix_seconds(ts_lit(start)) + seconds)
    return placed.join(first_slots.select("domain", "wait", "first"), ["domain", "wait"]).select(
        "id_cart", "id_customer", "domain", at(F.col("wait") * 3600).alias("wanted_at"),
        at(F.floor(slot / per_minute) * 60).alias("send_at"))


DELIVERY_SCHEDULE_SQL = r"WITH " + AUDIENCE_CTES_SQL + r""",
picked AS (
  SELECT * FROM elig
  QUALIFY row_number() OVER (PARTITION BY id_customer ORDER BY date_upd DESC, id_cart DESC) = 1),
sent AS (
  SELECT p.id_cart, p.id_customer, lower(regexp_replace(s.email, '^\s+|\s+$', '', 'g')) AS address
  FROM picked p JOIN shop_customers s ON s.id_customer = p.id_customer
  WHERE p.id_cart IN (SELECT id_cart FROM usable)),
hours AS (
  SELECT id_customer, h FROM (
    SELECT id_customer, hour(timezone('UTC', ts)) AS h, count(DISTINCT event_id) AS n FROM cart_events
    WHERE ts <= TIMESTAMPTZ '2024-12-02 00:00:00+00' GROUP BY 1, 2)
  QUALIFY row_number() OVER (PARTITION BY id_customer ORDER BY n DESC, h) = 1),
q AS (
  SELECT id_cart, s.id_customer, split_part(address, '@', 2) AS domain, coalesce(h, 0) AS h,
         row_number() OVER (PARTITION BY split_part(address, '@', 2) ORDER BY coalesce(h, 0), id_cart) AS i
  FROM sent s LEFT JOIN hours USING (id_customer)
  WHERE regexp_matches(address, '^[^@\s]+@[^@\s]+\.[^@\s]+$')),
slots AS (SELECT *, i + max(h * 60 * 5 - i) OVER (PARTITION BY domain ORDER BY i) AS slot FROM q)
SELECT id_cart, id_customer, domain,
       TIMESTAMPTZ '2024-12-02 00:00:00+00' + to_hours(CAST(h AS INTEGER)) AS wanted_at,
       TIMESTAMPTZ '2024-12-02 00:00:00+00' + to_minutes(CAST(slot // 5 AS INTEGER)) AS send_at
FROM slots
"""
