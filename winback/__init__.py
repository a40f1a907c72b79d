"""Cart-abandonment analytics and win-back campaigns on Spark.

From shop tables (carts, orders, customers, send log, vouchers, the cart
activity feed) the package finds shoppers who left without buying, issues
single-use vouchers, renders localised follow-up messages into an outbox,
keeps the send log that stops a cart from being followed up twice, reports
daily conversion and purges expired vouchers -- as DataFrame operators, batch
jobs and Structured Streaming queries.
"""

from winback.model import Campaign, SCHEMAS

__all__ = ["Campaign", "SCHEMAS"]
