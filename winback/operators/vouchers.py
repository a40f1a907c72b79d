"""Campaign vouchers: issuing, purging and auditing.

Issued ids and codes are hashes of the cart id, so a retried run reproduces
them.  Before they are returned they are checked against each other and
against every stored voucher; a colliding row takes the next attempt number
and is checked again.  Each round is one distributed join and one count, and
only colliding rows change, so the loop ends after a round or two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from winback.functions.codes import surrogate_id, voucher_code
from winback.functions.time import as_of_lit, ts_lit, utc_date, hours_between, voucher_expiry
from winback.model import CAMPAIGN_CODE_PATTERN, Campaign
from winback.operators.report import valid_orders, valid_uses

VOUCHER_COLUMNS = ("id_cart_rule", "id_customer", "code", "date_from", "date_to",
                   "reduction_percent", "quantity", "quantity_per_user", "cart_rule_restriction",
                   "minimum_amount", "active", "name")
MAX_ATTEMPTS = 16


class CodeSpaceExhausted(RuntimeError):
    """New codes kept colliding; the code space is too small for the stored vouchers."""


def voucher_names(languages: DataFrame, text: str):
    """``[{id_lang, name}]`` over the active languages, by ``id_lang``.

    A scalar subquery over the language dimension, evaluated once per job.
    """
    return languages.filter("active").agg(F.array_sort(F.collect_list(F.struct(
        F.col("id_lang").cast("long").alias("id_lang"),
        F.lit(text).alias("name"))))).scalar()


def taken(stored: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Distinct values of ``key`` in ``stored`` that ``new`` also holds.

    The stored table is streamed against the few new keys, never shuffled whole.
    """
    return stored.select(key).join(new.select(key), key, "left_semi").distinct()


def _keys(df: DataFrame, secret: str, prefix: str) -> DataFrame:
    return df.withColumn("code", voucher_code(F.col("id_cart"), F.col("_attempt"), secret, prefix)) \
             .withColumn("id_cart_rule", surrogate_id("voucher", F.col("id_cart"),
                                                      F.col("_attempt")))


def unique_voucher_keys(carts: DataFrame, stored: DataFrame, secret: str,
                        prefix: str) -> DataFrame:
    """``carts`` (with ``id_cart``) plus an ``id_cart_rule`` and ``code`` that are
    unique among themselves and against ``stored``.

    Within the new rows the smallest ``id_cart`` keeps a contested key.  Codes
    are compared case-sensitively.
    """
    current = carts.withColumn("_attempt", F.lit(0))
    for _ in range(MAX_ATTEMPTS):
        keyed = _keys(current, secret, prefix)
        taken_codes = taken(stored, keyed, "code").withColumn("_code_taken", F.lit(True))
        taken_ids = taken(stored, keyed, "id_cart_rule").withColumn("_id_taken", F.lit(True))
        by_code = Window.partitionBy("code").orderBy("id_cart")
        by_id = Window.partitionBy("id_cart_rule").orderBy("id_cart")
        flagged = (keyed.join(taken_codes, "code", "left").join(taken_ids, "id_cart_rule", "left")
                   .withColumn("_clash", F.col("_code_taken").isNotNull()
                               | F.col("_id_taken").isNotNull()
                               | (F.row_number().over(by_code) > 1)
                               | (F.row_number().over(by_id) > 1))
                   .drop("_code_taken", "_id_taken"))
        if flagged.filter("_clash").isEmpty():
            return keyed.drop("_attempt")
        current = flagged.withColumn(
            "_attempt", F.col("_attempt") + F.when(F.col("_clash"), 1).otherwise(0)
        ).drop("_clash", "code", "id_cart_rule")
    raise CodeSpaceExhausted("could not find unique voucher codes")


def issue_vouchers(audience: DataFrame, languages: DataFrame, stored: DataFrame,
                   campaign: Campaign) -> DataFrame:
    """One single-use percentage voucher per audience cart, bound to its customer."""
    keyed = unique_voucher_keys(audience.select("id_cart", "id_customer"), stored,
                                campaign.code_secret, campaign.code_prefix)
    return keyed.select(
        "id_cart_rule", "id_cart", "id_customer", "code",
        as_of_lit(campaign.as_of).alias("date_from"),
        ts_lit(voucher_expiry(campaign.as_of, campaign.valid_days)).alias("date_to"),
        F.lit(campaign.percent).cast("decimal(5,2)").alias("reduction_percent"),
        F.lit(1).cast("int").alias("quantity"),
        F.lit(1).cast("int").alias("quantity_per_user"),
        F.lit(True).alias("cart_rule_restriction"),
        F.lit(0).cast("decimal(20,6)").alias("minimum_amount"),
        F.lit(True).alias("active"),
        voucher_names(languages, campaign.name_text).alias("name"))


def expired_condition(as_of, prefix: str):
    """Expired campaign vouchers: ``date_to`` strictly before ``as_of``, code with ``prefix``.

    A null ``date_to`` never matches; the prefix is compared case-sensitively.
    """
    return (F.col("date_to") < as_of_lit(as_of)) & F.col("code").startswith(F.lit(prefix))


def purge_vouchers(vouchers: DataFrame, as_of, prefix: str) -> DataFrame:
    """Every voucher with a ``deleted`` flag; deleted and kept rows are the input."""
    return vouchers.select(
        "id_cart_rule", "code", "date_to",
        F.coalesce(expired_condition(as_of, prefix), F.lit(False)).alias("deleted"))


def delete_vouchers(vouchers: DataFrame, ids: DataFrame) -> DataFrame:
    """``vouchers`` without the rows whose ``id_cart_rule`` is in ``ids``.

    Ids that no longer exist are simply ignored.  The result is meant to be
    written as a new snapshot, never over the table it was read from.
    """
    return vouchers.join(ids.select("id_cart_rule").distinct(), "id_cart_rule", "left_anti")


def surviving_vouchers(vouchers: DataFrame, as_of, prefix: str) -> DataFrame:
    """Vouchers minus the expired campaign ones (by id, so null expiries stay)."""
    expired = vouchers.filter(expired_condition(as_of, prefix)).select("id_cart_rule")
    return delete_vouchers(vouchers, expired)


def campaign_code(prefix: str | None = None):
    """Codes of the abandoned-cart campaign (``prefix``) or of any follow-up campaign."""
    if prefix is None:
        return F.col("code").rlike(CAMPAIGN_CODE_PATTERN)
    return F.col("code").startswith(F.lit(prefix))


def outstanding_vouchers(vouchers: DataFrame, order_vouchers: DataFrame, orders: DataFrame,
                         as_of, prefix: str) -> DataFrame:
    """Open liability: active, unexpired, unused campaign vouchers, by expiry date."""
    now = as_of_lit(as_of)
    open_ = vouchers.filter(
        campaign_code(prefix) & F.col("active") & (F.col("quantity") > 0)
        & (F.col("date_from") <= now) & (F.col("date_to").isNull() | (F.col("date_to") >= now)))
    unused = open_.join(valid_uses(order_vouchers, orders).select("id_cart_rule"),
                        "id_cart_rule", "left_anti")
    return unused.groupBy(utc_date("date_to").alias("expiry_date")).agg(
        F.count(F.lit(1)).cast("long").alias("n_vouchers"),
        F.count_distinct(F.when(F.col("id_customer") != 0, F.col("id_customer")))
        .cast("long").alias("n_customers"),
        F.avg(F.col("reduction_percent").cast("double")).alias("avg_percent"))


def duplicate_voucher_codes(vouchers: DataFrame) -> DataFrame:
    """Codes held by two or more vouchers, exact comparison."""
    return (vouchers.groupBy("code")
            .agg(F.count(F.lit(1)).cast("long").alias("n"),
                 F.array_sort(F.collect_list("id_cart_rule")).alias("ids"))
            .filter(F.col("n") >= 2)
            .select("code", "n", "ids", campaign_code().alias("campaign")))


def voucher_reconciliation(vouchers: DataFrame, order_vouchers: DataFrame,
                           orders: DataFrame) -> DataFrame:
    """Campaign vouchers whose remaining quantity disagrees with their valid uses."""
    uses = valid_uses(order_vouchers, orders).groupBy("id_cart_rule").agg(
        F.count(F.lit(1)).alias("n_valid_uses"))
    v = (vouchers.filter(campaign_code())
         .join(uses, "id_cart_rule", "left")
         .withColumn("n_valid_uses", F.coalesce("n_valid_uses", F.lit(0)).cast("long")))
    issue = (F.when(F.col("n_valid_uses") > F.col("quantity_per_user"), "over_used")
             .when((F.col("quantity") > 0) & (F.col("n_valid_uses") > 0), "used_but_open")
             .when((F.col("quantity") == 0) & (F.col("n_valid_uses") == 0), "closed_unused"))
    return (v.withColumn("issue", issue).filter(F.col("issue").isNotNull())
            .select("id_cart_rule", "code", "quantity", "n_valid_uses", "issue"))


def voucher_redemption_latency(vouchers: DataFrame, order_vouchers: DataFrame,
                               orders: DataFrame, prefix: str) -> DataFrame:
    """Hours from issue to first valid use, per used campaign voucher."""
    uses = (order_vouchers.select("id_order", "id_cart_rule")
            .join(valid_orders(orders).select("id_order", "date_add"), "id_order")
            .groupBy("id_cart_rule")
            .agg(F.min("date_add").alias("first_order_at"),
                 F.count_distinct("id_order").cast("long").alias("n_orders")))
    v = vouchers.filter(campaign_code(prefix)).join(uses, "id_cart_rule")
    return v.select(
        "id_cart_rule", "id_customer", "first_order_at",
        hours_between(F.col("first_order_at"), F.col("date_from")).alias("hours"),
        "n_orders",
        (F.col("date_to").isNotNull() & (F.col("first_order_at") >= F.col("date_to")))
        .alias("after_expiry"))


PURGE_VOUCHERS_SQL = """
SELECT id_cart_rule, code, date_to,
       coalesce(date_to < TIMESTAMPTZ '2024-12-02 00:00:00+00' AND starts_with(code, 'FLW-1-'),
                false) AS deleted
FROM vouchers
"""

OUTSTANDING_VOUCHERS_SQL = """
WITH open_v AS (
  SELECT * FROM vouchers v
  WHERE starts_with(code, 'FLW-1-') AND active AND quantity > 0
    AND date_from <= TIMESTAMPTZ '2024-12-02 00:00:00+00'
    AND (date_to IS NULL OR date_to >= TIMESTAMPTZ '2024-12-02 00:00:00+00')
    AND NOT EXISTS (SELECT 1 FROM order_vouchers ov JOIN shop_orders o
                    ON o.id_order = ov.id_order AND o.valid
                    WHERE ov.id_cart_rule = v.id_cart_rule))
SELECT CAST(timezone('UTC', date_to) AS DATE) AS expiry_date,
       CAST(count(*) AS BIGINT) AS n_vouchers,
       CAST(count(DISTINCT CASE WHEN id_customer <> 0 THEN id_customer END) AS BIGINT)
         AS n_customers,
       avg(CAST(reduction_percent AS DOUBLE)) AS avg_percent
FROM open_v GROUP BY 1
"""

DUPLICATE_VOUCHER_CODES_SQL = """
SELECT code, CAST(count(*) AS BIGINT) AS n, list(id_cart_rule ORDER BY id_cart_rule) AS ids,
       regexp_matches(code, '^FLW-[0-9]-') AS campaign
FROM vouchers GROUP BY code HAVING count(*) >= 2
"""

VOUCHER_RECONCILIATION_SQL = """
WITH u AS (
  SELECT ov.id_cart_rule, count(*) AS n
  FROM order_vouchers ov JOIN shop_orders o ON o.id_order = ov.id_order AND o.valid
  GROUP BY 1),
v AS (
  SELECT v.id_cart_rule, v.code, v.quantity, v.quantity_per_user,
         CAST(coalesce(u.n, 0) AS BIGINT) AS n_valid_uses
  FROM vouchers v LEFT JOIN u ON u.id_cart_rule = v.id_cart_rule
  WHERE regexp_matches(v.code, '^FLW-[0-9]-')),
i AS (
  SELECT *, CASE WHEN n_valid_uses > quantity_per_user THEN 'over_used'
                 WHEN quantity > 0 AND n_valid_uses > 0 THEN 'used_but_open'
                 WHEN quantity = 0 AND n_valid_uses = 0 THEN 'closed_unused' END AS issue
  FROM v)
SELECT id_cart_rule, code, quantity, n_valid_uses, issue FROM i WHERE issue IS NOT NULL
"""

VOUCHER_REDEMPTION_LATENCY_SQL = """
WITH u AS (
  SELECT ov.id_cart_rule, min(o.date_add) AS first_order_at,
         CAST(count(DISTINCT o.id_order) AS BIGINT) AS n_orders
  FROM order_vouchers ov JOIN shop_orders o ON o.id_order = ov.id_order AND o.valid
  GROUP BY 1)
SELECT v.id_cart_rule, v.id_customer, u.first_order_at,
       (epoch_us(u.first_order_at) - epoch_us(v.date_from)) / 3600000000.0 AS hours,
       u.n_orders,
       (v.date_to IS NOT NULL AND u.first_order_at >= v.date_to) AS after_expiry
FROM vouchers v JOIN u ON u.id_cart_rule = v.id_cart_rule
WHERE starts_with(v.code, 'FLW-1-')
"""
