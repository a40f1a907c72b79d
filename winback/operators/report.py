"""Send statistics and conversion reporting.

Sends and redemptions are aggregated separately and joined afterwards, so a
voucher used on several orders never inflates the send count.  Voucher uses on
valid orders are first counted per voucher (a partial aggregation that also
tames frequently used manual codes), then joined to the log on
``id_cart_rule``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winback.functions.text import rate_2dp
from winback.functions.time import as_of_lit, day_cutoff, ts_lit, utc_date
from winback.model import ABANDONED_CART_EMAIL, NO_VOUCHER

REPORT_TYPES = (1, 2, 3, 4)


def valid_orders(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("valid"))


def valid_uses(order_vouchers: DataFrame, orders: DataFrame) -> DataFrame:
    """Voucher uses (``order_vouchers`` rows) whose order is valid."""
    return order_vouchers.join(valid_orders(orders).select("id_order"), "id_order", "left_semi")


def uses_per_voucher(order_vouchers: DataFrame, orders: DataFrame) -> DataFrame:
    """Number of valid uses per voucher."""
    return valid_uses(order_vouchers, orders).groupBy("id_cart_rule").agg(
        F.count(F.lit(1)).alias("n_uses"))


def recent_log(log: DataFrame, as_of, days: int = 30,
               types: tuple[int, ...] = (ABANDONED_CART_EMAIL,)) -> DataFrame:
    """Log rows of ``types`` sent from midnight ``days`` days before ``as_of`` up to ``as_of``."""
    return log.filter(
        F.col("id_email_type").isin(list(types))
        & (F.col("date_add") >= ts_lit(day_cutoff(as_of, days)))
        & (F.col("date_add") <= as_of_lit(as_of)))


def spread_key(key: str, usable: Column) -> Column:
    """``key`` of a log row where ``usable``, else a negative number that matches no id.

    Most sends carry no voucher, and some name no cart.  In a left join on the
    plain key all of them would land in one task.
    """
    return F.when(usable, F.col(key)).otherwise(
        -1 - F.pmod(F.xxhash64("id_log_email"), F.lit(1 << 62)))


def voucher_key() -> Column:
    """Join key of a log row for its voucher."""
    return spread_key("id_cart_rule", F.col("id_cart_rule") > NO_VOUCHER)


def with_uses(log: DataFrame, order_vouchers: DataFrame, orders: DataFrame) -> DataFrame:
    """Log rows with ``n_used``: valid uses of their voucher (0 without one)."""
    uses = (uses_per_voucher(order_vouchers.filter(F.col("id_cart_rule") > NO_VOUCHER), orders)
            .withColumnRenamed("id_cart_rule", "_voucher"))
    return (log.withColumn("_voucher", voucher_key()).join(uses, "_voucher", "left")
            .withColumn("n_used", F.coalesce("n_uses", F.lit(0)))
            .drop("_voucher", "n_uses"))


def daily_conversion(log: DataFrame, order_vouchers: DataFrame, orders: DataFrame,
                     keys: tuple[str, ...] = ("id_email_type",)) -> DataFrame:
    """``nb``, ``nb_used`` and ``rate`` per UTC send date and ``keys``."""
    counted = with_uses(log, order_vouchers, orders).withColumn("date_stat", utc_date("date_add"))
    return (counted.groupBy("date_stat", *keys)
            .agg(F.count(F.lit(1)).cast("long").alias("nb"),
                 F.sum("n_used").cast("long").alias("nb_used"))
            .withColumn("rate", rate_2dp(F.col("nb_used"), F.col("nb"))))


def conversion_report(log: DataFrame, order_vouchers: DataFrame, orders: DataFrame, as_of,
                      days: int = 30) -> DataFrame:
    """Daily abandoned-cart conversion over the last ``days`` days, sorted by date."""
    recent = recent_log(log, as_of, days)
    return (daily_conversion(recent, order_vouchers, orders)
            .select("date_stat", "id_email_type", "nb", "nb_used", "rate")
            .orderBy("date_stat", "id_email_type"))


def daily_sent(log: DataFrame) -> DataFrame:
    """Messages per UTC day and e-mail type, split by with and without voucher."""
    return (log.groupBy(utc_date("date_add").alias("date_stat"), "id_email_type")
            .agg(F.count(F.lit(1)).cast("long").alias("nb"),
                 F.count_if(F.col("id_cart_rule") > NO_VOUCHER).cast("long").alias("nb_voucher"),
                 F.count_if(F.col("id_cart_rule") == NO_VOUCHER).cast("long").alias("nb_plain")))


def valid_redemptions(log: DataFrame, order_vouchers: DataFrame,
                      orders: DataFrame) -> DataFrame:
    """Every (log row, use on a valid order) pair of a logged voucher."""
    sent = log.filter(F.col("id_cart_rule") > NO_VOUCHER).select(
        "id_log_email", "id_email_type", "id_cart_rule", F.col("date_add").alias("sent_at"))
    uses = order_vouchers.select("id_order", "id_cart_rule").join(
        valid_orders(orders).select("id_order", F.col("date_add").alias("ordered_at"),
                                    "total_paid_real"), "id_order")
    return sent.join(uses, "id_cart_rule").select(
        "id_log_email", "id_email_type", "id_cart_rule", "sent_at", "id_order", "ordered_at",
        "total_paid_real")


def used_by_send_time(log: DataFrame, order_vouchers: DataFrame,
                      orders: DataFrame) -> DataFrame:
    """Sends and valid redemptions per e-mail type and exact send second."""
    return (with_uses(log, order_vouchers, orders)
            .groupBy("id_email_type", "date_add")
            .agg(F.count(F.lit(1)).cast("long").alias("nb"),
                 F.sum("n_used").cast("long").alias("nb_used")))


def type_grid(log: DataFrame, order_vouchers: DataFrame, orders: DataFrame, as_of,
              days: int = 30, types: tuple[int, ...] = REPORT_TYPES) -> DataFrame:
    """The report as one row per date with sends, uses and rate of each type."""
    recent = recent_log(log, as_of, days, types)
    counted = with_uses(recent, order_vouchers, orders).withColumn(
        "date_stat", utc_date("date_add"))
    grid = counted.groupBy("date_stat").pivot("id_email_type", list(types)).agg(
        F.count(F.lit(1)).alias("nb"), F.sum("n_used").alias("nb_used"))
    cols = ["date_stat"]
    for k in types:
        nb = F.coalesce(F.col(f"{k}_nb"), F.lit(0)).cast("long")
        used = F.coalesce(F.col(f"{k}_nb_used"), F.lit(0)).cast("long")
        cols += [nb.alias(f"nb_{k}"), used.alias(f"nb_used_{k}"),
                 rate_2dp(used, nb).alias(f"rate_{k}")]
    return grid.select(*cols).orderBy("date_stat")


def conversion_by_shop(log: DataFrame, order_vouchers: DataFrame, orders: DataFrame,
                       current: DataFrame) -> DataFrame:
    """Abandoned-cart conversion per send date and shop of the reminded cart."""
    sends = log.filter(F.col("id_email_type") == ABANDONED_CART_EMAIL)
    shops = current.select(F.col("id_cart").alias("_cart"), "id_shop")
    with_shop = (sends.withColumn("_cart", spread_key("id_cart", F.col("id_cart").isNotNull()))
                 .join(shops, "_cart", "left"))
    return daily_conversion(with_shop, order_vouchers, orders, keys=("id_shop",)).select(
        "date_stat", "id_shop", "nb", "nb_used", "rate")


def _rate_sql(used: str, nb: str) -> str:
    return (f"CAST(CASE WHEN {nb} > 0 THEN CAST((20000 * {used} + {nb}) // (2 * {nb}) AS DECIMAL(20,0))"
            f" / 100 ELSE 0 END AS DECIMAL(12,2))")


_USES_CTE = """
uses AS (
  SELECT ov.id_cart_rule, count(*) AS n_uses
  FROM order_vouchers ov JOIN shop_orders o ON o.id_order = ov.id_order AND o.valid
  GROUP BY ov.id_cart_rule),
logu AS (
  SELECT l.*, CASE WHEN l.id_cart_rule > 0 THEN coalesce(u.n_uses, 0) ELSE 0 END AS n_used
  FROM reminder_log l LEFT JOIN uses u ON u.id_cart_rule = l.id_cart_rule)
"""

CONVERSION_REPORT_SQL = "WITH " + _USES_CTE + """
SELECT CAST(timezone('UTC', date_add) AS DATE) AS date_stat, id_email_type,
       CAST(count(*) AS BIGINT) AS nb, CAST(sum(n_used) AS BIGINT) AS nb_used,
       """ + _rate_sql("sum(n_used)", "count(*)") + """ AS rate
FROM logu
WHERE id_email_type = 1
  AND date_add >= TIMESTAMPTZ '2024-11-02 00:00:00+00'
  AND date_add <= TIMESTAMPTZ '2024-12-02 00:00:00+00'
GROUP BY 1, 2
"""

DAILY_SENT_SQL = """
SELECT CAST(timezone('UTC', date_add) AS DATE) AS date_stat, id_email_type,
       CAST(count(*) AS BIGINT) AS nb,
       CAST(count(*) FILTER (WHERE id_cart_rule > 0) AS BIGINT) AS nb_voucher,
       CAST(count(*) FILTER (WHERE id_cart_rule = 0) AS BIGINT) AS nb_plain
FROM reminder_log GROUP BY 1, 2
"""

VALID_REDEMPTIONS_SQL = """
SELECT l.id_log_email, l.id_email_type, l.id_cart_rule, l.date_add AS sent_at,
       o.id_order, o.date_add AS ordered_at, o.total_paid_real
FROM reminder_log l
JOIN order_vouchers ov ON ov.id_cart_rule = l.id_cart_rule
JOIN shop_orders o ON o.id_order = ov.id_order AND o.valid
WHERE l.id_cart_rule > 0
"""

USED_BY_SEND_TIME_SQL = "WITH " + _USES_CTE + """
SELECT id_email_type, date_add, CAST(count(*) AS BIGINT) AS nb,
       CAST(sum(n_used) AS BIGINT) AS nb_used
FROM logu GROUP BY 1, 2
"""

TYPE_GRID_SQL = "WITH " + _USES_CTE + """,
w AS (
  SELECT CAST(timezone('UTC', date_add) AS DATE) AS date_stat, id_email_type, n_used
  FROM logu
  WHERE id_email_type IN (1, 2, 3, 4)
    AND date_add >= TIMESTAMPTZ '2024-11-02 00:00:00+00'
    AND date_add <= TIMESTAMPTZ '2024-12-02 00:00:00+00'),
g AS (
  SELECT date_stat,
    count(*) FILTER (WHERE id_email_type = 1) AS nb_1,
    coalesce(sum(n_used) FILTER (WHERE id_email_type = 1), 0) AS nb_used_1,
    count(*) FILTER (WHERE id_email_type = 2) AS nb_2,
    coalesce(sum(n_used) FILTER (WHERE id_email_type = 2), 0) AS nb_used_2,
    count(*) FILTER (WHERE id_email_type = 3) AS nb_3,
    coalesce(sum(n_used) FILTER (WHERE id_email_type = 3), 0) AS nb_used_3,
    count(*) FILTER (WHERE id_email_type = 4) AS nb_4,
    coalesce(sum(n_used) FILTER (WHERE id_email_type = 4), 0) AS nb_used_4
  FROM w GROUP BY date_stat)
SELECT date_stat,
  CAST(nb_1 AS BIGINT) AS nb_1, CAST(nb_used_1 AS BIGINT) AS nb_used_1,
  """ + _rate_sql("nb_used_1", "nb_1") + """ AS rate_1,
  CAST(nb_2 AS BIGINT) AS nb_2, CAST(nb_used_2 AS BIGINT) AS nb_used_2,
  """ + _rate_sql("nb_used_2", "nb_2") + """ AS rate_2,
  CAST(nb_3 AS BIGINT) AS nb_3, CAST(nb_used_3 AS BIGINT) AS nb_used_3,
  """ + _rate_sql("nb_used_3", "nb_3") + """ AS rate_3,
  CAST(nb_4 AS BIGINT) AS nb_4, CAST(nb_used_4 AS BIGINT) AS nb_used_4,
  """ + _rate_sql("nb_used_4", "nb_4") + """ AS rate_4
FROM g
"""

CONVERSION_BY_SHOP_SQL = "WITH " + _USES_CTE + """,
cur AS (
  SELECT * FROM carts
  QUALIFY row_number() OVER (PARTITION BY id_cart ORDER BY date_upd DESC) = 1)
SELECT CAST(timezone('UTC', l.date_add) AS DATE) AS date_stat, c.id_shop,
       CAST(count(*) AS BIGINT) AS nb, CAST(sum(l.n_used) AS BIGINT) AS nb_used,
       """ + _rate_sql("sum(l.n_used)", "count(*)") + """ AS rate
FROM logu l LEFT JOIN cur c ON c.id_cart = l.id_cart
WHERE l.id_email_type = 1
GROUP BY 1, 2
"""
