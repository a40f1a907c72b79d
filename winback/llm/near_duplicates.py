"""Near-duplicate documents by MinHash with tensored banding.

A document is its set of distinct three-word shingles.  Two small collections
of ``HALVES`` short MinHash bands are computed; every pair of one band from
each collection forms a table key, so 2 * 8 bands give 64 tables.  Documents
that share a table key meet in the group of the smallest id seen with that key,
where their full sets are compared.  Equal sets are folded into one before the
search, and large groups are compared in blocks, each with the group's first text.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from winback.operators.components import components
from winback.llm.hashing import mix, sequence_hashes, word_hashes
from winback.llm.spans import map_texts
from winback.sources.sinks import materialize
from winback.sources.tables import table_path

SHINGLE = 3
#: Linked documents share at least so many percent of the shingles that either has.
SIMILARITY = 85
#: Bands in each of the two collections, and MinHashes in a band.  A pair at the least
#: similarity is missed once in a thousand, and rarer the more similar it is.
HALVES, ROWS = 8, 3
#: Documents of a group that are compared at once.
BLOCK = 256
#: Shingles for which a document takes up one place of a block; longer ones take several.
PLACE = 8192
#: Parts in which the members of a large group meet what is known of the group.
SPREAD = 256
#: Shingles compared at once; bounds the working memory of a comparison.
COLUMNS = 8192
#: Most document ids that are broadcast to pick texts; more are joined by shuffling.
BROADCAST_IDS = 2_000_000


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    hashes, counts = word_hashes(texts, lower=True)
    ends = np.cumsum(counts)
    return [np.unique(sequence_hashes(hashes[end - n:end], min(n, SHINGLE))) if n
            else np.zeros(0, np.uint64) for end, n in zip(ends.tolist(), counts.tolist())]


def bands(sets: list[np.ndarray]) -> np.ndarray:
    """The 2 * ``HALVES`` band hashes of each non-empty set."""
    joined = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.zeros((len(sets), 2 * HALVES), np.uint64)
    for band in range(2 * HALVES):
        for row in range(ROWS):
            least = np.minimum.reduceat(mix(joined, band * ROWS + row), starts)
            out[:, band] = mix(out[:, band] ^ least, band)
    return out


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, content (a digest of the set) and bands of each document."""
    def rows(texts: list[str]) -> dict:
        out: dict = {"n_shingles": [], "content": [], "bands": []}
        sets = shingle_sets(texts)
        full = [s for s in sets if len(s)]
        made = iter(bands(full).view(np.int64)) if full else iter(())
        for s in sets:
            out["n_shingles"].append(len(s))
            out["content"].append(hashlib.blake2b(s.tobytes(), digest_size=16).digest())
            out["bands"].append(next(made) if len(s) else [])
        return out

    return map_texts(docs, "n_shingles long, content binary, bands array<long>", rows)


def candidate_groups(documents: DataFrame) -> DataFrame:
    """(doc_id, places, hub): documents that share a table key, under the smallest id with that key.

    A band that only one document has cannot match, so table keys are formed
    from the shared bands alone.
    """
    places = F.ceil(F.col("n_shingles") / PLACE).alias("places")
    each = documents.select("doc_id", places, F.posexplode("bands").alias("band", "hash"))
    shared = (each.groupBy("hash").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
              .filter("a < b").select("hash"))
    left = F.col("band") < HALVES
    keys = (each.join(shared, "hash").groupBy("doc_id", "places")
            .agg(F.collect_list(F.when(left, F.col("hash"))).alias("left"),
                 F.collect_list(F.when(~left, F.col("hash"))).alias("right"))
            .select("doc_id", "places", "right", F.explode("left").alias("l"))
            .select("doc_id", "places", "l", F.explode("right").alias("r"))
            .select("doc_id", "places", F.xxhash64("l", "r").alias("key")))
    hubs = (keys.groupBy("key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last"))
            .filter("hub < last").select("key", "hub"))
    return keys.join(hubs, "key").select("doc_id", "places", "hub").distinct()


def compare_sets(group: pd.DataFrame) -> pd.DataFrame:
    """Links (a, b) that connect the similar documents of ``group`` (doc_id, shingles)."""
    group = group.sort_values("doc_id")
    ids = group["doc_id"].to_numpy()
    sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
    sizes = np.array([len(s) for s in sets])
    distinct, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)))
    for first in range(0, len(distinct), COLUMNS):
        a, b = np.searchsorted(column, (first, first + COLUMNS))
        part = np.zeros((len(sets), min(COLUMNS, len(distinct) - first)), np.float32)
        part[row[a:b], column[a:b] - first] = 1
        common += part @ part.T
    similar = 100 * common >= SIMILARITY * (sizes[:, None] + sizes - common)
    reached, before = np.arange(len(sets)), None
    while before is None or (before != reached).any():
        before = reached
        reached = np.where(similar, before, len(sets)).min(axis=1)
        reached = reached[reached]
    joined = reached < np.arange(len(sets))
    return pd.DataFrame({"a": ids[joined], "b": ids[reached[joined]]})


def with_group(members: DataFrame, groups: DataFrame, how: str = "inner") -> DataFrame:
    """``members`` with the columns of their group; a large group's members meet them in parts."""
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(SPREAD)).cast("int")
    parts = groups.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return members.withColumn("part", part).join(parts, ["hub", "part"], how).drop("part")


def count_blocks(members: DataFrame, name: str) -> DataFrame:
    """(hub, ``name``): the number of blocks that the members of each group fill."""
    return members.groupBy("hub").agg(F.ceil(F.sum("places") / BLOCK).cast("int").alias(name))


def block_of(count: str) -> Column:
    """The block, from 0 to ``count`` - 1, that a document belongs to."""
    return F.pmod(F.xxhash64("doc_id"), F.col(count)).cast("int")


def every_block(count: str) -> Column:
    return F.sequence(F.lit(0), F.col(count) - 1)


def compare_blocks(docs: DataFrame, placed: DataFrame) -> DataFrame:
    """Links between documents that ``placed`` (doc_id, hub, i, j) puts into the same block."""
    def sets(texts: list[str]) -> dict:
        return {"shingles": [s.tobytes() for s in shingle_sets(texts)]}

    ids = materialize(placed.select("doc_id").distinct())
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    shingles = map_texts(docs.select("doc_id", "text").join(ids, "doc_id", "left_semi"),
                         "shingles binary", sets)
    return (placed.join(shingles, "doc_id").groupBy("hub", "i", "j")
            .applyInPandas(compare_sets, "a long, b long"))


def similar_documents(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Links that connect the documents of each group whose full shingle sets are similar.

    Each block of a group is compared together with the group's first document.
    Documents that this connects to the first one need no comparison with each
    other; only the rest are compared with all other blocks.
    """
    blocks = count_blocks(groups, "blocks").filter("blocks > 1")
    members = materialize(with_group(groups, blocks, "left")
                          .select("doc_id", "places", "hub", F.coalesce("blocks", F.lit(1)).alias("blocks")))
    own = F.when(F.col("doc_id") == F.col("hub"), every_block("blocks")).otherwise(F.array(block_of("blocks")))
    links = materialize(compare_blocks(
        docs, members.select("doc_id", "hub", F.explode(own).alias("i"), F.lit(0).alias("j"))))
    rest = materialize(members.filter("blocks > 1 and doc_id != hub")
                       .join(links.toDF("doc_id", "hub"), ["doc_id", "hub"], "left_anti"))
    if rest.isEmpty():
        return links
    rest_blocks = count_blocks(rest, "rest_blocks")
    placed = (with_group(rest, rest_blocks)
              .select("doc_id", "hub", block_of("rest_blocks").alias("i"), F.explode(every_block("blocks")).alias("j"))
              .unionByName(with_group(members, rest_blocks).select(
                  "doc_id", "hub", F.explode(every_block("rest_blocks")).alias("i"), block_of("blocks").alias("j")))
              .distinct())
    return links.unionByName(compare_blocks(docs, placed))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The group of near-duplicates of each document: one row per ``doc_id``.

    Returns doc_id (an integer), n_shingles and component_id, the smallest
    doc_id that similar documents lead to.  Texts without words are similar to
    nothing, not even to each other.  Rows that repeat a doc_id should repeat its text;
    they count as one document.  Rows without a doc_id are left out, and so are
    other columns.
    """
    docs = docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull())
    signed = materialize(signatures(docs).dropDuplicates(["doc_id"]))
    classes = materialize(signed.filter("n_shingles > 0").groupBy("content")
                          .agg(F.min("doc_id").alias("first_id")))
    firsts = signed.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    groups = materialize(candidate_groups(firsts))
    roots = components(similar_documents(docs, groups))
    classes = classes.join(roots.withColumnRenamed("node", "first_id"), "first_id", "left")
    return (signed.join(classes, "content", "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("root", "first_id", "doc_id").alias("component_id")))


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the documents of ``root``; the first of each group is kept."""
    found = near_duplicates(spark.read.parquet(table_path(root, "documents")))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group; columns unchanged.

    Of rows that repeat a doc_id one stays.  Rows without a doc_id all stay.
    """
    copies = near_duplicates(docs).filter("doc_id != component_id").select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    named = docs.filter(F.col("doc_id").isNotNull())
    if named.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return kept
    return (kept.filter(F.col("doc_id").isNotNull()).dropDuplicates(["doc_id"])
            .unionByName(kept.filter(F.col("doc_id").isNull())))
