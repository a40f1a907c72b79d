"""Reading shop tables.

Each table is read from Parquet with its declared schema: the file must carry
every declared column, extra columns are dropped, and values are cast to the
declared types.  ``load_shop_tables`` also validates required columns and sets
rejected rows aside.  Reads are lazy, so Catalyst still prunes columns and
pushes filters into the Parquet scan.
"""

from __future__ import annotations

import functools
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winback.model import REQUIRED, SCHEMAS, TABLE_NAMES


class MissingColumnError(ValueError):
    """A source table lacks a declared column."""


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root}/{name}.parquet"


def conform(raw: DataFrame, name: str) -> DataFrame:
    """Project ``raw`` onto the declared schema of table ``name``."""
    schema = SCHEMAS[name]
    present = {f.name for f in raw.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"{name}: missing column(s) {', '.join(missing)}")
    return raw.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def rejected_condition(name: str):
    """True for rows of table ``name`` with a null required column."""
    cond = F.lit(False)
    for column in REQUIRED[name]:
        cond = cond | F.col(column).isNull()
    return cond


def read_conformed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All rows of table ``name`` under ``root``, conformed, rejects included."""
    return conform(spark.read.parquet(table_path(root, name)), name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name``, conformed to its declared schema.

    Required columns are not re-checked here: a filter on every required
    column would force the scan to read all of them and defeat column
    pruning.  ``load_shop_tables`` is the validating load that sets rejected
    rows aside.
    """
    return read_conformed(spark, root, name)


def read_catalog_table(spark: SparkSession, name: str, prefix: str = "") -> DataFrame:
    """Table ``name`` from the session catalog, stored under ``prefix + name``."""
    return conform(spark.table(f"{prefix}{name}"), name)


def read_jdbc_table(spark: SparkSession, url: str, name: str, prefix: str = "",
                    properties: dict | None = None, partition_column: str | None = None,
                    lower_bound: int | None = None, upper_bound: int | None = None,
                    num_partitions: int | None = None) -> DataFrame:
    """Table ``name`` read from a shop database over JDBC, then conformed.

    With ``partition_column`` and its bounds the read is split into
    ``num_partitions`` range queries that run in parallel on the executors.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"{prefix}{name}")
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    return conform(reader.load(), name)


class ShopTables:
    """The shop tables of one extract, read lazily on first use.

    Attributes are named after the tables (``tables.carts`` ...).  Any table
    can be replaced with ``with_table`` to run the jobs on derived inputs,
    for example a log that already holds earlier runs' rows.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def table(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(name)
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"table {name} was not given")
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def with_table(self, name: str, df: DataFrame) -> "ShopTables":
        frames = dict(self._frames)
        frames[name] = df
        return ShopTables(self.spark, self.root, frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)


def open_tables(spark: SparkSession, root: str) -> ShopTables:
    """The shop tables stored as ``<root>/<name>.parquet``."""
    return ShopTables(spark, root)


def load_shop_tables(spark: SparkSession, root: str,
                     quarantine_path: str | None = None) -> DataFrame:
    """Conform every shop table and count rows read, kept and rejected.

    With ``quarantine_path``, rejected rows of each table are written to
    ``<quarantine_path>/<table>`` so that none is dropped silently.
    """
    parts = []
    for name in TABLE_NAMES:
        df = read_conformed(spark, root, name).withColumn("_rejected", rejected_condition(name))
        if quarantine_path is not None:
            (df.filter("_rejected").drop("_rejected")
             .write.mode("overwrite").parquet(f"{quarantine_path}/{name}"))
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("rows_read"),
                F.count_if(F.col("_rejected")).alias("rows_rejected"),
            ).select(F.lit(name).alias("table_name"), "rows_read", "rows_rejected")
        )
    counts = functools.reduce(DataFrame.unionByName, parts)
    return counts.select(
        "table_name",
        F.col("rows_read").cast("long").alias("rows_read"),
        (F.col("rows_read") - F.col("rows_rejected")).cast("long").alias("rows_kept"),
        F.col("rows_rejected").cast("long").alias("rows_rejected"),
    )
