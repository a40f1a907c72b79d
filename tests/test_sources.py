"""Reading and conforming tables, and the per-run sinks.

Rows with nulls in required columns below are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shop import frame, ts
from winback.model import SCHEMAS
from winback.sources import sinks, tables


def _log_rows(spark, ids, when):
    return frame(spark, "reminder_log", [
        dict(id_log_email=i, id_email_type=1, id_cart_rule=0, id_customer=i, id_cart=i,
             date_add=ts(when)) for i in ids])


def test_append_log_retry_replaces_only_its_run(spark, scratch):
    path = f"{scratch}/log"
    sinks.seed_log(_log_rows(spark, [1, 2], "2024-11-01 03:00:00"), path)
    sinks.append_log(_log_rows(spark, [10, 11], "2024-11-02 03:00:00"), path, "r1")
    sinks.append_log(_log_rows(spark, [20], "2024-11-02 03:00:00"), path, "r2")
    # The retry of r1 lands on another date and has other rows.
    sinks.append_log(_log_rows(spark, [12], "2024-11-03 03:00:00"), path, "r1")
    rows = spark.read.parquet(path).collect()
    by_run = {}
    for r in rows:
        by_run.setdefault(r.run_id, set()).add(r.id_log_email)
    assert by_run == {"history": {1, 2}, "r1": {12}, "r2": {20}}
    dates = {r.id_log_email: r.log_date.isoformat() for r in rows}
    assert dates[12] == "2024-11-03"


def test_empty_log_table_reads_empty(spark, scratch):
    path = f"{scratch}/log"
    sinks.create_log_table(spark, path)
    from pyspark.sql import types as T
    schema = T.StructType(list(SCHEMAS["reminder_log"].fields)
                          + [T.StructField("log_date", T.DateType()),
                             T.StructField("run_id", T.StringType())])
    assert sinks.read_partitioned(spark, path, schema).count() == 0


def test_run_partition_retry_is_exact(spark, scratch):
    path = f"{scratch}/outbox"
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id_cart long, text string")
    sinks.write_run_partition(df, path, "r1")
    sinks.write_run_partition(df.filter("id_cart = 2"), path, "r2")
    sinks.write_run_partition(df.filter("id_cart = 1"), path, "r1")
    got = sorted((r.run_id, r.id_cart) for r in spark.read.parquet(path).collect())
    assert got == [("r1", 1), ("r2", 2)]


def test_conform_checks_columns_and_types(spark, scratch):
    raw = spark.createDataFrame([(1, 2, "x", "u", "l", True, "extra")],
                                "id_shop int, id_shop_group int, shop_name string, "
                                "shop_url string, shop_logo string, active boolean, more string")
    shops = tables.conform(raw, "shops")
    assert shops.schema == SCHEMAS["shops"]
    with pytest.raises(tables.MissingColumnError):
        tables.conform(raw.drop("shop_url"), "shops")


def _copy_extract(spark, source, target, carts=None):
    import os
    for name in SCHEMAS:
        df = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
        if name == "carts" and carts is not None:
            df = carts
        df.write.parquet(f"{target}/{name}.parquet")


def test_load_shop_tables_sets_rejects_aside(spark, scratch, data_dir):
    import os
    source = os.path.join(data_dir, "sf0.001")
    carts = spark.read.parquet(os.path.join(source, "carts.parquet"))
    _copy_extract(spark, source, f"{scratch}/clean")
    counts = {r.table_name: r for r in tables.load_shop_tables(
        spark, f"{scratch}/clean", f"{scratch}/rejected").collect()}
    assert set(counts) == set(SCHEMAS)
    assert counts["carts"].rows_read == carts.count()
    assert counts["carts"].rows_rejected == 0
    # Made-up broken rows: two carts without a shop, next to all the good ones.
    broken = carts.limit(2).withColumn("id_shop", F.lit(None).cast("long"))
    _copy_extract(spark, source, f"{scratch}/broken", carts.unionByName(broken))
    counts = {r.table_name: r for r in tables.load_shop_tables(
        spark, f"{scratch}/broken", f"{scratch}/rejected2").collect()}
    assert counts["carts"].rows_rejected == 2
    assert counts["carts"].rows_kept == carts.count()
    assert spark.read.parquet(f"{scratch}/rejected2/carts").count() == 2
