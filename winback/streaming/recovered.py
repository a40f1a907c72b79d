"""Orders won back after a reminder, from the send log and the orders as two live streams.

Both streams are joined on the cart, with the order in a window after the send.
The streams may run apart by any time: Spark takes the slower one's watermark,
keeps sends until no order can follow in their window and orders until no
earlier send can arrive, and then forgets them.  Pairs are appended as soon as
both sides are there, and the checkpoint keeps a restart from repeating them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winback.operators.audience import reminded_log
from winback.operators.report import valid_orders


def recovered_orders(log: DataFrame, orders: DataFrame, window_days: int = 7,
                     delay: str = "1 day") -> DataFrame:
    """One row per abandoned-cart message and valid order of its cart up to ``window_days`` later.

    Rows may come up to ``delay`` behind the newest of their stream.  Spark drops
    rows exactly on the watermark too, so it stands one second further back.
    """
    delay = f"{delay} 1 second"
    sends = (reminded_log(log).select("id_log_email", "id_cart", F.col("date_add").alias("sent_at"))
             .withWatermark("sent_at", delay))
    bought = (valid_orders(orders).filter(F.col("id_cart").isNotNull())
              .select(F.col("id_cart").alias("ordered_cart"), "id_order",
                      F.col("date_add").alias("ordered_at"), "total_paid_real")
              .withWatermark("ordered_at", delay))
    in_window = F.expr(f"id_cart = ordered_cart AND ordered_at > sent_at "
                       f"AND ordered_at <= sent_at + INTERVAL {int(window_days)} DAYS")
    return sends.join(bought, in_window).select(
        "id_log_email", "id_cart", "id_order", "sent_at", "ordered_at", "total_paid_real")


STREAM_RECOVERED_ORDERS_SQL = """
SELECT l.id_log_email, l.id_cart, o.id_order, l.date_add AS sent_at, o.date_add AS ordered_at, o.total_paid_real
FROM reminder_log l JOIN shop_orders o ON o.id_cart = l.id_cart AND o.valid
  AND o.date_add > l.date_add AND o.date_add <= l.date_add + INTERVAL 7 DAY
WHERE l.id_email_type = 1
"""
