"""Erasing deleted customers from every table that names them.

Every table is written anew under a target folder; the tables being read stay
as they are until the caller switches to the new ones.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winback.model import GUEST_CUSTOMER
from winback.plans.campaign import STORE_SCHEMAS, CampaignStore
from winback.sources.sinks import copy_folder, write_snapshot
from winback.sources.tables import table_path

#: Tables that lose the rows of an erased customer.  A voucher kept under id 0 would be open to anyone.
REMOVED_FROM = ("shop_customers", "vouchers")
#: Tables that keep their rows, with the id that takes the customer's place.
REPLACED_IN = {"carts": GUEST_CUSTOMER, "shop_orders": GUEST_CUSTOMER, "reminder_log": None,
               "cart_events": GUEST_CUSTOMER}
#: Tables of a campaign store, all split by run.
STORE_TABLES = (*STORE_SCHEMAS, "voucher_snapshots")


def erased_customers(customers: DataFrame) -> DataFrame:
    """Ids of the customers marked as deleted."""
    return customers.filter(F.col("deleted") & (F.col("id_customer") != GUEST_CUSTOMER)).select(
        "id_customer").distinct()


def flag_erased(rows: DataFrame, erased: DataFrame) -> DataFrame:
    """``rows`` with ``_erased``: whether the row names an erased customer.

    Guests share one id; their rows get join keys of their own, made from the
    first column, so that they don't meet in one task.
    """
    named = F.col("id_customer").isNotNull() & (F.col("id_customer") != GUEST_CUSTOMER)
    own = -1 - F.pmod(F.xxhash64(rows.columns[0]), F.lit(1 << 62))
    keys = erased.select(F.col("id_customer").alias("_person"), F.lit(True).alias("_hit"))
    return (rows.withColumn("_person", F.when(named, F.col("id_customer")).otherwise(own))
            .join(keys, "_person", "left")
            .select(*rows.columns, F.coalesce("_hit", F.lit(False)).alias("_erased")))


def erase_from_store(store: CampaignStore, erased: DataFrame, target: str) -> None:
    """Write all tables of ``store`` to the new store ``target`` without the ``erased`` customers.

    Their messages, vouchers and places in an audience go, with names and
    addresses; log rows stay, without a customer.  Finished steps stay finished.
    """
    for name in STORE_TABLES:
        rows = store.read(name)
        if rows is None:
            continue
        if "id_customer" in rows.columns:
            rows = flag_erased(rows, erased)
            if name == "log":
                rows = rows.withColumn("id_customer", F.when(~F.col("_erased"), F.col("id_customer")))
            else:
                rows = rows.filter(~F.col("_erased"))
            rows = rows.drop("_erased")
        parts = ["run_id", "log_date"] if name == "log" else ["run_id"]
        rows.write.mode("errorifexists").partitionBy(*parts).parquet(f"{target}/{name}")
    copy_folder(store.spark, store.table_path("progress"), f"{target}/progress")


def erase_customers(spark: SparkSession, root: str, target: str,
                    store: CampaignStore | None = None) -> DataFrame:
    """Write the tables of ``root`` that name customers to ``target`` without the deleted ones.

    The tables of a campaign ``store`` are written to ``target/store``.  Returns
    per table of ``root`` the rows read, changed and removed.  Running again on
    the written tables changes nothing.
    """
    erased = erased_customers(spark.read.parquet(table_path(root, "shop_customers")))
    counts = []
    for name in (*REMOVED_FROM, *REPLACED_IN):
        rows = flag_erased(spark.read.parquet(table_path(root, name)), erased)
        if name in REMOVED_FROM:
            kept = rows.filter(~F.col("_erased"))
        else:
            kept = rows.withColumn("id_customer", F.when(
                F.col("_erased"), F.lit(REPLACED_IN[name]).cast("long")).otherwise(F.col("id_customer")))
        write_snapshot(kept.drop("_erased"), table_path(target, name))
        hits, none = F.count_if("_erased"), F.lit(0).cast("long")
        counts.append(rows.agg(
            F.count(F.lit(1)).alias("rows_read"),
            (none if name in REMOVED_FROM else hits).alias("rows_changed"),
            (hits if name in REMOVED_FROM else none).alias("rows_removed"))
            .select(F.lit(name).alias("table_name"), "*"))
    if store is not None:
        erase_from_store(store, erased, f"{target}/store")
    return functools.reduce(DataFrame.unionByName, counts)


ERASE_CUSTOMERS_SQL = """
WITH gone AS (SELECT id_customer FROM shop_customers WHERE deleted AND id_customer <> 0),
named AS (
  SELECT 'shop_customers' AS table_name, id_customer, true AS removed FROM shop_customers
  UNION ALL SELECT 'vouchers', id_customer, true FROM vouchers
  UNION ALL SELECT 'carts', id_customer, false FROM carts
  UNION ALL SELECT 'shop_orders', id_customer, false FROM shop_orders
  UNION ALL SELECT 'reminder_log', id_customer, false FROM reminder_log
  UNION ALL SELECT 'cart_events', id_customer, false FROM cart_events)
SELECT table_name, count(*) AS rows_read,
       count(*) FILTER (NOT removed AND id_customer IN (SELECT id_customer FROM gone)) AS rows_changed,
       count(*) FILTER (removed AND id_customer IN (SELECT id_customer FROM gone)) AS rows_removed
FROM named GROUP BY table_name
"""
