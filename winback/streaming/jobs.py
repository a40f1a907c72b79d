"""Starters for the streaming jobs, reading landing folders and writing sinks.

Each starter reads a folder where files of a shop table arrive, runs the
streaming query with a checkpoint and returns the ``StreamingQuery``.  With
``once=True`` (the default) it processes what is available and stops, which
is how a scheduler runs them; with ``once=False`` it keeps running, checking
for new files every ``every``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from winback.model import Campaign
from winback.plans.campaign import CampaignStore
from winback.sources.tables import open_tables
from winback.streaming import feed, idle, recovered, sends
from winback.streaming.sources import read_stream


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
#: Keeps state on local disk with copies in the checkpoint, so it may outgrow memory.
DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(writer: DataStreamWriter, checkpoint: str, once: bool, every: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=every)
    conf = SparkSession.active().conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, DISK_STATE)
    try:
        query = writer.start()  # keeps the settings of this moment
    finally:
        conf.set(STATE_STORE, before)
    if once:
        query.awaitTermination()
    return query


def _to_parquet(df: DataFrame, sink: str) -> DataStreamWriter:
    return df.writeStream.format("parquet").option("path", sink).outputMode("append")


def start_dedupe_events(spark: SparkSession, feed_folder: str, sink: str, checkpoint: str,
                        files_per_batch: int | None = None, once: bool = True,
                        every: str = "1 minute") -> StreamingQuery:
    """Append each activity-feed event once to ``sink``."""
    events = read_stream(spark, feed_folder, "cart_events", files_per_batch)
    return _start(_to_parquet(feed.dedupe_events(events), sink), checkpoint, once, every)


def start_idle_carts(spark: SparkSession, feed_folder: str, sink: str, checkpoint: str,
                     idle_hours: int = 4, lookback_days: int = 7, delay: str = "1 hour",
                     files_per_batch: int | None = None, once: bool = True,
                     every: str = "1 minute") -> StreamingQuery:
    """Append each cart once to ``sink`` when it has been idle without an order."""
    events = read_stream(spark, feed_folder, "cart_events", files_per_batch)
    fired = idle.idle_carts(events, idle_hours, lookback_days, delay)
    return _start(_to_parquet(fired, sink), checkpoint, once, every)


def start_remind_once(spark: SparkSession, idle_sink: str, shop_root: str, sink: str,
                      checkpoint: str, once: bool = True, every: str = "1 minute") -> StreamingQuery:
    """Pass idle carts from ``idle_sink`` on to the table ``sink`` if never reminded, once each."""
    schema = spark.read.parquet(idle_sink).schema
    fired = spark.readStream.schema(schema).parquet(idle_sink)
    open_log = lambda: open_tables(spark, shop_root).reminder_log
    return _start(idle.remind_once(fired, open_log, sink), checkpoint, once, every)


def start_hourly_activity(spark: SparkSession, feed_folder: str, sink: str, checkpoint: str,
                          delay: str = "1 hour", files_per_batch: int | None = None,
                          once: bool = True, every: str = "1 minute") -> StreamingQuery:
    """Append closed hourly activity counts per shop and event kind to ``sink``."""
    events = read_stream(spark, feed_folder, "cart_events", files_per_batch)
    return _start(_to_parquet(feed.hourly_activity(events, delay), sink), checkpoint, once,
                  every)


def start_cart_state(spark: SparkSession, feed_folder: str, table: str, checkpoint: str,
                     files_per_batch: int | None = None, once: bool = True,
                     every: str = "1 minute") -> StreamingQuery:
    """Keep the cart-state table at ``table`` current from the feed."""
    events = read_stream(spark, feed_folder, "cart_events", files_per_batch)
    return _start(feed.upsert_cart_state(events, table), checkpoint, once, every)


def start_daily_sent(spark: SparkSession, log_folder: str, sink: str, checkpoint: str,
                     delay: str = "1 day", files_per_batch: int | None = None,
                     once: bool = True, every: str = "1 minute") -> StreamingQuery:
    """Append closed daily send counts per e-mail type to ``sink``."""
    log = read_stream(spark, log_folder, "reminder_log", files_per_batch)
    return _start(_to_parquet(sends.daily_sent(log, delay), sink), checkpoint, once, every)


def start_recovered_orders(spark: SparkSession, log_folder: str, orders_folder: str, sink: str,
                           checkpoint: str, window_days: int = 7, delay: str = "1 day",
                           files_per_batch: int | None = None, once: bool = True,
                           every: str = "1 minute") -> StreamingQuery:
    """Append each order won back after a reminder to ``sink`` as it comes in."""
    log = read_stream(spark, log_folder, "reminder_log", files_per_batch)
    orders = read_stream(spark, orders_folder, "shop_orders", files_per_batch)
    pairs = recovered.recovered_orders(log, orders, window_days, delay)
    return _start(_to_parquet(pairs, sink), checkpoint, once, every)


def start_conversion(spark: SparkSession, log_folder: str, table: str, checkpoint: str,
                     files_per_batch: int | None = None, once: bool = True,
                     every: str = "1 minute") -> StreamingQuery:
    """Keep the table of sends at ``table`` current; ``sends.read_conversion`` reads the report from it."""
    log = read_stream(spark, log_folder, "reminder_log", files_per_batch)
    return _start(sends.upsert_conversion(log, table), checkpoint, once, every)


def start_campaign(spark: SparkSession, ticks_folder: str, shop_root: str, store_path: str,
                   results: str, checkpoint: str, campaign: Campaign | None = None,
                   once: bool = True, every: str = "1 hour") -> StreamingQuery:
    """Run the campaign once per scheduler tick (``as_of`` timestamps) arriving in files."""
    open_shop = lambda: open_tables(spark, shop_root)
    store = CampaignStore.create(spark, store_path, open_shop())
    ticks = (spark.readStream.schema("as_of timestamp").option("maxFilesPerTrigger", 1)
             .parquet(ticks_folder))
    writer = sends.campaign_on_ticks(ticks, open_shop, store, campaign or Campaign(), results)
    return _start(writer, checkpoint, once, every)
