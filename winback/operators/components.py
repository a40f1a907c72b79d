"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winback.sources.sinks import materialize


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for each node of ``edges`` (a, b) but the roots; root is the smallest id it reaches.

    Alternates two steps until nothing changes: link the larger neighbours of
    every node to its smallest one, then its smaller neighbours.  Each step is
    an aggregation and a join, so no node's neighbours are gathered in one row.
    """
    links = materialize(edges.filter("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    before, now = None, _checksum(links)
    while now != before and now[0]:
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        links = (both.join(least, "node").filter(F.col("root") > F.col("node"))
                 .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        least = links.groupBy("node").agg(F.min("root").alias("least"))
        links = materialize(
            links.join(least, "node").filter(F.col("root") > F.col("least"))
            .select(F.col("root").alias("node"), F.col("least").alias("root"))
            .unionByName(least.withColumnRenamed("least", "root")).distinct())
        before, now = now, _checksum(links)
    return links
