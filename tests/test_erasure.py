"""Erasing deleted customers from the shop tables and the outbox."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from oracle import spark_rows
from winback.plans import jobs
from winback.plans.campaign import CampaignStore
from winback.plans.erasure import REMOVED_FROM, REPLACED_IN, erase_customers, erased_customers
from winback.sources.tables import open_tables, table_path


def test_erased_customers_are_gone_and_reports_stay(spark, data_dir, scratch):
    root, first, second = os.path.join(data_dir, "odd"), f"{scratch}/first", f"{scratch}/second"
    gone = [r[0] for r in erased_customers(open_tables(spark, root).shop_customers).collect()]
    assert gone
    store = CampaignStore.create(spark, f"{scratch}/store", open_tables(spark, root))
    # A made-up run that wrote to one deleted customer and to two others.
    people = spark.createDataFrame([(1, gone[0]), (2, 0), (3, -5)], "id_cart long, id_customer long")
    run = people.selectExpr("id_cart", "id_customer", "'Ann' AS firstname")
    for name in ("audience", "outbox"):
        store.write_run(name, run, "a")
    store.mark_done("a", "audience")
    erase_customers(spark, root, first, store)
    for name in (*REMOVED_FROM, *REPLACED_IN):
        table = spark.read.parquet(table_path(first, name))
        assert table.filter(table.id_customer.isin(gone)).isEmpty()
        assert table.columns == spark.read.parquet(table_path(root, name)).columns
    cleaned = CampaignStore(spark, f"{first}/store")
    for name in ("log", "vouchers", "audience", "outbox"):
        assert cleaned.read(name).filter(F.col("id_customer").isin(gone)).isEmpty()
    assert sorted(r.id_customer for r in cleaned.read("outbox").collect()) == [-5, 0]
    assert cleaned.log().count() == store.log().count()
    assert cleaned.done("history", "log") and cleaned.done("a", "audience") and not cleaned.done("a", "outbox")
    again = jobs.erase_customers(spark, first, second).collect()
    assert len(again) == 6 and not any(r.rows_changed or r.rows_removed for r in again)
    before = jobs.reminded_carts(spark, root)
    after = jobs.reminded_carts(spark, first)
    assert spark_rows(before) == spark_rows(after)
