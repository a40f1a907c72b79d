"""Running sums over groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from winback.sources.sinks import materialize


def running_total(rows: DataFrame, value: Column, order: list[Column], by: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` with ``total``, the sum of ``value`` over the rows of the same ``by`` up to this one.

    ``order`` tells all rows of a group apart.  Rows are dealt out by ranges of
    it; each range sums its own rows and adds the sums of the ranges before, so
    no group has to fit into one task.
    """
    ranges = materialize(rows.withColumn("_value", value).repartitionByRange(*by, *order)
                         .withColumn("_range", F.spark_partition_id()))
    sums = ranges.groupBy(*by, "_range").agg(F.sum("_value").alias("_sum"))
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*by, "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*by, "_range").orderBy(*order)
    return (ranges.join(before, [*by, "_range"])
            .withColumn("total", F.sum("_value").over(within) + F.col("_before"))
            .drop("_value", "_range", "_before"))
