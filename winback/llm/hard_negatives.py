"""Hard negatives: rows of another label that score nearly as high as a true match.

Components are made integers, so scores (inner products) are exact.  The rows
are dealt out in blocks by their first component, and each block becomes an
R-tree packed by sort-tile-recursion: rows are sorted by one component and cut
into slabs, each slab by the next component, down to leaves.  The bounding box
of a node limits the score of every row below it.  A search takes boxes from
the highest limit on, skips those outside the wanted scores, and stops once the
next box lies strictly below the last place.

Blocks meet the anchors in slices of bounded size, so neither many rows nor
many anchors, nor any number of equal vectors, gather in one task.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from winback.sources.sinks import materialize

#: Positives of each anchor, and negatives of each positive.
POSITIVES = 5
NEGATIVES = 5
#: Least score of a negative, in percent of the positive's.
LEAST_PERCENT = 80
#: Components are multiplied by this and rounded down.
SCALE = 256

#: Rows of a block and anchors of a slice at most, on average; blocks of small tables hold fewer, to use all cores.
BLOCK, LEAST_BLOCK = 65_536, 4_096
LEAF_ROWS = 256
NODE_CHILDREN = 8
LOWEST, HIGHEST = -2**63, 2**63 - 1


def pack_leaves(points: np.ndarray, rows: np.ndarray, axes: np.ndarray) -> list[np.ndarray]:
    """``rows`` of ``points`` in leaves, by sort-tile-recursion over the components ``axes``."""
    pages = -(-len(rows) // LEAF_ROWS)
    if pages <= 1:
        return [rows]
    if not len(axes):
        return np.array_split(rows, pages)
    slabs = int(np.ceil(pages ** (1 / len(axes))))
    rows = rows[np.argsort(points[rows, axes[0]], kind="stable")]
    size = LEAF_ROWS * -(-pages // slabs)
    return [leaf for i in range(0, len(rows), size) for leaf in pack_leaves(points, rows[i:i + size], axes[1:])]


class BoxTree:
    """An R-tree over the rows of ``points``; leaves are its first nodes, the root is its last."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray):
        spread = points.max(axis=0) - points.min(axis=0)
        leaves = pack_leaves(points, np.arange(len(points)), np.argsort(-spread, kind="stable"))
        order = np.concatenate(leaves)
        self.ids, self.labels, self.points = ids[order], labels[order], points[order]
        ends = np.cumsum([len(leaf) for leaf in leaves])
        self.leaves = len(leaves)
        self.below = list(zip([0, *ends[:-1].tolist()], ends.tolist()))  # rows of a leaf, nodes of other nodes
        low = [self.points[a:b].min(axis=0) for a, b in self.below]
        high = [self.points[a:b].max(axis=0) for a, b in self.below]
        level = range(self.leaves)
        while len(level) > 1:
            for a in level[::NODE_CHILDREN]:
                b = min(a + NODE_CHILDREN, level.stop)
                self.below.append((a, b))
                low.append(np.min(low[a:b], axis=0)), high.append(np.max(high[a:b], axis=0))
            level = range(level.stop, len(low))
        self.low, self.high = np.array(low), np.array(high)

    def limits(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest score that each query can have in each node's box."""
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        return up @ self.low.T + down @ self.high.T, up @ self.high.T + down @ self.low.T

    def best(self, query: np.ndarray, allowed: np.ndarray, least: np.ndarray, greatest: np.ndarray,
             window: tuple[int, int], wanted: int, scores: dict[int, np.ndarray]) -> list[tuple[int, int]]:
        """(-score, id) of the ``wanted`` first ``allowed`` rows with a score in ``window``.

        ``least`` and ``greatest`` are the query's limits; ``scores`` keeps the
        scores of leaves for its next search.
        """
        low, high = window
        found: list[tuple[int, int]] = []
        root = len(self.below) - 1
        queue = [(-greatest[root], root)]
        while queue:
            limit, node = heapq.heappop(queue)
            if len(found) == wanted:
                low = max(low, -found[-1][0])
            if -limit < low:
                break
            a, b = self.below[node]
            if node >= self.leaves:
                for child in range(a, b):
                    if greatest[child] >= low and least[child] <= high:
                        heapq.heappush(queue, (-greatest[child], child))
                continue
            if node not in scores:
                scores[node] = self.points[a:b] @ query
            score = scores[node]
            hit = np.flatnonzero((score >= low) & (score <= high) & allowed[a:b])
            if len(hit):
                found += zip((-score[hit]).astype(np.int64).tolist(), self.ids[a:b][hit].tolist())
                found = heapq.nsmallest(wanted, found)
        return found


def usable_rows(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, label, vector) of the rows that take part, with integer components.

    Left out are rows without a vec_id or label and those whose vector is null
    or empty, has null or non-finite components, or is of another length than
    most.  Of rows that repeat a vec_id, the one with the least label and vector counts.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = (vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull()
                           & (F.size("embedding") > 0) & F.forall("embedding", finite))
            .select(F.col("vec_id").cast("long"), F.struct(
                "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
                .alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.label", "row.vector"))
    rows = materialize(rows)
    size = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size("vector") == (size["n"] if size else 0))


def _search(blocks: DataFrame, asked: DataFrame, wanted: int, same_label: bool) -> DataFrame:
    """(anchor_id, high, vec_id, score): the ``wanted`` first rows in each window of each anchor.

    ``asked`` holds anchor_id, own (its label), query (its vector) and windows, an array of (low, high).
    Rows of the anchor's own label are searched, or those of all others.
    """
    n_blocks = blocks.agg(F.max("block")).first()[0]
    slices = max(1, -(-asked.count() // BLOCK))
    dealt = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count)))

    def search(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(rows) and len(anchors):
            points, queries = np.vstack(rows["vector"]), np.vstack(anchors["query"])
            bound = int(np.abs(points).max()) * int(np.abs(queries).max()) * points.shape[1]
            kind = np.float64 if bound < 2**53 else np.int64  # floats are faster, and exact up to here
            tree = BoxTree(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), points.astype(kind))
            for i, (anchor, label, query, windows) in enumerate(zip(
                    anchors["anchor_id"], anchors["own"], queries.astype(kind), anchors["windows"])):
                if i % 1024 == 0:
                    least, greatest = tree.limits(queries[i:i + 1024].astype(kind))
                allowed = (tree.labels == label) & (tree.ids != anchor) if same_label else tree.labels != label
                scores: dict[int, np.ndarray] = {}
                for window in windows:
                    found = tree.best(query, allowed, least[i % 1024], greatest[i % 1024],
                                      (window["low"], window["high"]), wanted, scores)
                    out += [(anchor, window["high"], vec_id, -score) for score, vec_id in found]
        return pd.DataFrame(out, columns=["anchor_id", "high", "vec_id", "score"])

    found = (blocks.withColumn("slice", dealt(slices - 1)).groupBy("block", "slice")
             .cogroup(asked.withColumn("slice", F.pmod(F.xxhash64("anchor_id"), F.lit(slices)).cast("int"))
                      .withColumn("block", dealt(n_blocks)).groupBy("block", "slice"))
             .applyInPandas(search, "anchor_id long, high long, vec_id long, score long"))
    return found.withColumn("rank", _rank("anchor_id", "high")).filter(F.col("rank") <= wanted)


def _rank(*keys: str) -> Column:
    return F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id"))


def mine_negatives(vectors: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Hard negatives for the ``vectors`` that the condition ``anchors`` selects.

    ``vectors`` holds vec_id, label and embedding; see ``usable_rows`` for those
    that take part.  An anchor's positives are the highest-scoring other rows of
    its label.  The negatives of a positive are the highest-scoring rows of other
    labels whose score is at most the positive's and at least ``least_percent``
    of it, so a positive below 0 has none.  Equal scores go to the smaller vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score.
    """
    rows = usable_rows(vectors)
    count = rows.count()
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(1, -(-count // BLOCK), min(cores, -(-count // LEAST_BLOCK)))
    blocks = materialize(rows.repartitionByRange(n_blocks, F.get("vector", F.lit(0)), "vec_id")
                         .withColumn("block", F.spark_partition_id()))
    if not count:
        return blocks.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                                       "positive_score long, negative_score long")
    asked = rows.filter(anchors).select(F.col("vec_id").alias("anchor_id"), F.col("label").alias("own"),
                                        F.col("vector").alias("query"))
    window = lambda low, high: F.struct(low.cast("long").alias("low"), high.cast("long").alias("high"))
    matches = materialize(
        _search(blocks, asked.withColumn("windows", F.array(window(F.lit(LOWEST), F.lit(HIGHEST)))), positives, True)
        .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    least = F.expr(f"({least_percent} * positive_score + 99) div 100")  # rounded up
    windows = (matches.filter("positive_score >= 0").groupBy("anchor_id")
               .agg(F.collect_set(window(least, F.col("positive_score"))).alias("windows")))
    found = _search(blocks, asked.join(windows, "anchor_id"), negatives, False).select(
        "anchor_id", F.col("high").alias("positive_score"), "rank",
        F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return matches.join(found, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
