"""Benchmark passages in training documents.

A benchmark item is cut into windows of ``WINDOW`` consecutive words (a shorter
item is one window).  A document is contaminated when it holds any window word
for word.  The search is a prefix-filtered set join: a window can only occur
where all of its word shingles occur, so it is enough to look it up by its
rarest one.  Shingles are ranked by their frequency in the documents, each
window is keyed by its rarest shingle, a document position with that shingle
fixes where the window would start, and the window is then compared word for
word.  All steps are SQL functions.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winback.llm.words import shingle, word_positions, words
from winback.sources.sinks import materialize
from winback.sources.tables import table_path

WINDOW = 10
SHINGLE = 3
#: Most windows that are broadcast at once; a larger benchmark is searched in several passes.
BROADCAST_WINDOWS = 500_000


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows (win, size, items) of the benchmark's ``item_id`` and ``text``.

    Items without words have no window, and rows without an id are left out.
    """
    items = (benchmark.filter(F.col("item_id").isNotNull())
             .select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("w"))
             .filter(F.size("w") > 0))
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - window + 1, F.lit(1)))
    return (items.select("item", "w", F.explode(starts).alias("s"))
            .select("item", F.slice("w", F.col("s"), window).alias("win"))
            .groupBy("win").agg(F.collect_set("item").alias("items"))
            .withColumn("size", F.size("win")))


def _blocks(table: DataFrame, key: str, limit: int) -> list[DataFrame]:
    """``table`` in parts of about ``limit`` rows at most, each small enough to broadcast."""
    n = -(-table.count() // limit)
    return [table.filter(F.pmod(F.xxhash64(key), F.lit(n)) == i) for i in range(n)]


def rarest_shingles(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """``windows`` with the hash, width and offset of the shingle rarest in ``docs``."""
    width = F.least(F.col("size"), F.lit(SHINGLE))
    offsets = (windows.withColumn("width", width)
               .withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("size") - F.col("width")))))
    keyed = materialize(offsets.withColumn(
        "key", F.when(F.col("width") == 1, shingle("win", "offset", 1))
        .when(F.col("width") == 2, shingle("win", "offset", 2))
        .otherwise(shingle("win", "offset", SHINGLE))))
    positions = word_positions(docs)
    counts = []
    for n in range(1, SHINGLE + 1):
        for part in _blocks(keyed.filter(F.col("width") == n).select("key").distinct(), "key",
                            BROADCAST_WINDOWS):
            counts.append(positions.select(shingle("tokens", "position", n).alias("key"))
                          .join(F.broadcast(part), "key").groupBy("key").count()
                          .withColumn("width", F.lit(n)))
    if not counts:
        return keyed
    frequency = functools.reduce(DataFrame.unionByName, counts)
    return (keyed.join(frequency, ["key", "width"], "left")
            .groupBy("win").agg(
                F.min_by(F.struct("key", "width", "offset", "size", "items"),
                         F.struct(F.coalesce("count", F.lit(0)), "key", "offset")).alias("best"))
            .select("win", "best.*"))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Benchmark overlap of each document: one row per ``doc_id``.

    Returns doc_id, n_words, n_hit (words inside any occurring window), spans
    (start and size of each occurrence, in words) and items (ids of the items
    found, sorted as strings).  Null or empty texts have no words and no hits,
    rows that repeat a doc_id count as one document, and rows without a doc_id
    are left out.  Other columns of either table are ignored.
    """
    docs = docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull())
    prefixes = materialize(rarest_shingles(docs, benchmark_windows(benchmark, window)))
    # An empty window, which occurs once in every document, before its first word.
    everywhere = docs.sparkSession.createDataFrame(
        [([], 0, -1, 0)], "win array<string>, key long, offset int, size int")
    positions = word_positions(docs)
    found = []
    for width in range(1, SHINGLE + 1):
        for part in _blocks(prefixes.filter(F.col("width") == width), "key", BROADCAST_WINDOWS):
            found.append((width, part))
    found = found or [(SHINGLE, prefixes)]
    found[0] = (found[0][0], found[0][1].unionByName(everywhere, allowMissingColumns=True))
    start = F.col("position") - F.col("offset")
    found = [
        positions.withColumn("key", F.when(F.col("position") >= 0,
                                           shingle("tokens", "position", width)).otherwise(F.lit(0)))
        .join(F.broadcast(part), "key")
        .filter((start >= 0) & (start + F.col("size") <= F.col("n_words"))
                & (F.slice("tokens", start + 1, F.col("size")) == F.col("win")))
        .select("doc_id", "n_words", start.alias("start"), "size", "items")
        for width, part in found]
    spans = F.array_distinct(F.collect_list(F.when(F.col("size") > 0, F.struct("start", "size"))))
    covered = F.array_distinct(F.flatten(F.transform(
        "spans", lambda s: F.sequence(s["start"], s["start"] + s["size"] - 1))))
    return (functools.reduce(DataFrame.unionByName, found)
            .groupBy("doc_id").agg(
                F.max("n_words").alias("n_words"), spans.alias("spans"),
                F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
            .select("doc_id", "n_words", F.size(covered).cast("long").alias("n_hit"), "spans", "items"))


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """Contamination of every document of ``root`` by its benchmark table."""
    found = contamination(spark.read.parquet(table_path(root, "documents")),
                          spark.read.parquet(table_path(root, "benchmark")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; columns unchanged."""
    hit = contamination(docs, benchmark).filter("n_hit > 0").select("doc_id")
    return docs.join(hit, "doc_id", "left_anti").select(docs.columns)
