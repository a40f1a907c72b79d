"""Streaming jobs over the send log, and the campaign driven by scheduler ticks.

* ``daily_sent`` counts sends per UTC day and e-mail type in tumbling one-day
  event-time windows (epoch-aligned, hence UTC days), appending each day once
  the watermark has passed it.
* ``upsert_conversion`` counts the sends of each batch per day and voucher and
  stores them beside those of earlier batches.  A repeated batch replaces its
  own counts, so a restart changes nothing.  ``read_conversion`` adds them up and
  joins the voucher uses on valid orders, as they are when it is called.
* ``campaign_on_ticks`` runs the daily campaign for every tick that arrives;
  each tick's run id is derived from the tick, so a replayed tick resumes or
  skips its run instead of sending again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winback.functions.text import rate_2dp
from winback.functions.time import utc_date
from winback.model import ABANDONED_CART_EMAIL, NO_VOUCHER, Campaign
from winback.operators.report import uses_per_voucher
from winback.sources import sinks


def daily_sent(log: DataFrame, delay: str = "1 day") -> DataFrame:
    """Sends per one-day window and e-mail type, appended when the day closes."""
    return (log.withWatermark("date_add", delay)
            .groupBy(F.window("date_add", "1 day").alias("w"), "id_email_type")
            .agg(F.count(F.lit(1)).cast("long").alias("nb"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "id_email_type", "nb"))


SENDS_SCHEMA = "date_stat date, id_email_type long, id_cart_rule long, nb long"


def merge_sends(counts: DataFrame) -> DataFrame:
    """Sends of several batches as one row per day, e-mail type and voucher."""
    return counts.groupBy("date_stat", "id_email_type", "id_cart_rule").agg(
        F.sum("nb").cast("long").alias("nb"))


def apply_conversion_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Add one batch of log rows to the table of sends at ``path``."""
    sends = batch.filter(F.col("id_email_type") == ABANDONED_CART_EMAIL).select(
        utc_date("date_add").alias("date_stat"), "id_email_type", "id_cart_rule", F.lit(1).alias("nb"))
    sinks.write_batch(merge_sends(sends), path, batch_id, merge_sends)


def read_conversion(spark: SparkSession, path: str, order_vouchers: DataFrame,
                    orders: DataFrame) -> DataFrame:
    """Sends, voucher uses and rate per day, with the uses known now.

    A voucher is mostly used after its send was processed, so uses are joined
    when the table is read.
    """
    uses = uses_per_voucher(order_vouchers.filter(F.col("id_cart_rule") > NO_VOUCHER), orders)
    return (merge_sends(sinks.read_batches(spark, path, SENDS_SCHEMA))
            .join(uses, "id_cart_rule", "left").groupBy("date_stat", "id_email_type")
            .agg(F.sum("nb").cast("long").alias("nb"),
                 F.sum(F.col("nb") * F.coalesce("n_uses", F.lit(0))).cast("long").alias("nb_used"))
            .withColumn("rate", rate_2dp(F.col("nb_used"), F.col("nb"))))


def upsert_conversion(log: DataFrame, path: str):
    """A ``foreachBatch`` writer keeping the table of sends at ``path`` current."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_conversion_batch(batch, batch_id, path)

    return log.writeStream.foreachBatch(apply)


def campaign_on_ticks(ticks: DataFrame, open_shop, store, campaign: Campaign,
                      results_path: str):
    """A ``foreachBatch`` writer that runs the campaign once per tick ``as_of``.

    ``open_shop`` opens the shop tables anew for every batch, so a run sees the
    carts and orders that arrived since the start.

    Each tick's log rows are appended to ``results_path`` under its run id.
    Ticks are handled in time order; the loop is over the batch's ticks (a
    handful per trigger), and every run inside it is a distributed job.
    """
    from winback.plans.campaign import CampaignRun

    def apply(batch: DataFrame, batch_id: int) -> None:
        shop = open_shop()
        ticks_in_batch = (batch.select(F.unix_seconds("as_of").alias("s")).distinct()
                          .orderBy("s").toLocalIterator())
        for row in ticks_in_batch:
            as_of = dt.datetime.fromtimestamp(row["s"], tz=dt.timezone.utc).replace(tzinfo=None)
            run_id = "tick-" + as_of.strftime("%Y%m%dT%H%M%S")
            run = CampaignRun(shop, store, campaign.replace(as_of=as_of.isoformat(sep=" ")),
                              run_id)
            rows = run.run()
            (rows.withColumn("run_id", F.lit(run_id)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("run_id")
             .parquet(results_path))

    return ticks.writeStream.foreachBatch(apply)


STREAM_DAILY_SENT_SQL = """
SELECT CAST(CAST(timezone('UTC', date_add) AS DATE) AS TIMESTAMP) AT TIME ZONE 'UTC' AS window_start,
       (CAST(CAST(timezone('UTC', date_add) AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY)
         AT TIME ZONE 'UTC' AS window_end,
       id_email_type, CAST(count(*) AS BIGINT) AS nb
FROM reminder_log GROUP BY 1, 2, 3
"""

STREAM_CONVERSION_REPORT_SQL = """
WITH uses AS (
  SELECT ov.id_cart_rule, count(*) AS n_uses
  FROM order_vouchers ov JOIN shop_orders o ON o.id_order = ov.id_order AND o.valid
  GROUP BY ov.id_cart_rule),
logu AS (
  SELECT l.*, CASE WHEN l.id_cart_rule > 0 THEN coalesce(u.n_uses, 0) ELSE 0 END AS n_used
  FROM reminder_log l LEFT JOIN uses u ON u.id_cart_rule = l.id_cart_rule
  WHERE l.id_email_type = 1)
SELECT CAST(timezone('UTC', date_add) AS DATE) AS date_stat, id_email_type,
       CAST(count(*) AS BIGINT) AS nb, CAST(sum(n_used) AS BIGINT) AS nb_used,
       CAST(CASE WHEN count(*) > 0
                 THEN CAST((20000 * sum(n_used) + count(*)) // (2 * count(*)) AS DECIMAL(20,0)) / 100
                 ELSE 0 END AS DECIMAL(12,2)) AS rate
FROM logu GROUP BY 1, 2
"""
