"""Approximate nearest neighbours by largest inner product, with an inverted multi-index.

Each vector is cut into two halves, and each half is quantised to its own
codebook, so a few centroids span many cells.  For a query, the cells are
visited from the nearest centroid pair on, with a heap over the summed
distances of both halves, until they hold enough entries; those entries are
then ranked by the exact inner product of the original vectors.

Equal vectors have equal neighbours: of each distinct vector only the smallest
ids that can reach a result enter the index, and each distinct query vector is
searched once.  Entries and queries of a cell are packed into blocks of bounded
size that are joined on the cell, so a popular cell is spread over many tasks.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from winback.sources.sinks import materialize
from winback.sources.tables import table_path

NEIGHBOURS = 20
#: Vectors on which the codebooks are fitted at most; every vector is indexed.
SAMPLE = 20_000
#: Share of all entries that the visited cells of a query hold at least.  Vectors without clear
#: clusters need a large share for a recall of 0.9; clustered ones reach it with far less.
SHARE = 0.65
#: And their number at least, which makes small tables exact.
LEAST = 5_000
#: Vectors in one packed block at most, on average.
BLOCK = 512


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of vectors that can be ranked.

    Vectors that are null, empty, all zero or hold null or non-finite components are
    left out, as are those whose length is not the most frequent one.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    good = (vectors.select("vec_id", "embedding")
            .filter(F.col("vec_id").isNotNull() & F.forall("embedding", finite)
                    & F.exists("embedding", lambda x: x != 0)))
    size = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.filter(F.size("embedding") == (size["n"] if size else 0))


def fit_codebook(points: np.ndarray, centroids: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """``centroids`` k-means centres of ``points``."""
    rng = np.random.default_rng(seed)
    centres = points[rng.choice(len(points), centroids, replace=False)].copy()
    for _ in range(rounds):
        nearest = assign(points, centres)
        total = np.zeros_like(centres)
        np.add.at(total, nearest, points)
        count = np.bincount(nearest, minlength=centroids)
        centres[count > 0] = total[count > 0] / count[count > 0, None]
    return centres


def assign(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Number of the nearest centre of each point."""
    return ((centres ** 2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def visit_cells(left: np.ndarray, right: np.ndarray, entries: np.ndarray, wanted: int) -> list[int]:
    """Cells by summed distance of their halves until they hold ``wanted`` entries.

    ``left`` and ``right`` are the distances to the centroids of each half, and
    ``entries`` counts the vectors of each cell (left number * size + right number).
    """
    a, b = left.argsort(kind="stable"), right.argsort(kind="stable")
    heap, seen, cells, held = [(left[a[0]] + right[b[0]], 0, 0)], {(0, 0)}, [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(a[i]) * len(right) + int(b[j])
        if entries[cell]:
            cells.append(cell)
            held += int(entries[cell])
        for i, j in ((i + 1, j), (i, j + 1)):
            if i < len(a) and j < len(b) and (i, j) not in seen:
                seen.add((i, j))
                heapq.heappush(heap, (left[a[i]] + right[b[j]], i, j))
    return cells


def packed(rows: DataFrame, name: str) -> DataFrame:
    """(cell, ``name``): the records of each cell in lists of about ``BLOCK``."""
    blocks = rows.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    return (rows.join(blocks, "cell")
            .groupBy("cell", F.pmod(F.xxhash64("record"), "blocks").alias("block"))
            .agg(F.collect_list("record").alias(name)).drop("block"))


def search(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS,
           share: float = SHARE) -> DataFrame:
    """The nearest ``vectors`` of each of ``queries``, other than the query itself.

    Both tables hold vec_id and embedding.  Returns query_id, rank (from 1),
    vec_id and score, the inner product in double precision; equal scores go to
    the smaller vec_id.  Repeated rows of an id count once.  See
    ``usable_vectors`` for vectors that take no part.
    """
    spark = vectors.sparkSession
    keep = neighbours + 1  # a query may find itself
    same = Window.partitionBy("embedding").orderBy("vec_id")
    entries = materialize(usable_vectors(vectors).dropDuplicates(["vec_id"])
                          .withColumn("copy", F.row_number().over(same))
                          .filter(F.col("copy") <= keep).drop("copy"))
    asked = materialize(usable_vectors(queries).dropDuplicates(["vec_id"]))
    total = entries.count()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    kind = np.dtype("f8" if "double" in dict(entries.dtypes)["embedding"] else "f4")
    sample = np.array([r[0] for r in entries.orderBy(F.xxhash64("vec_id")).limit(SAMPLE)
                       .select("embedding").collect()], np.float64)
    record = np.dtype([("id", "i8"), ("vector", kind, sample.shape[1])])
    half = (sample.shape[1] + 1) // 2
    size = int(min(256, max(1, round(len(sample) ** 0.5 / 8)), len(sample)))
    books = [fit_codebook(part, size) for part in (sample[:, :half], sample[:, half:])]

    def pack(ids: pd.Series, matrix: np.ndarray) -> list[bytes]:
        rows = np.zeros(len(ids), record)
        rows["id"], rows["vector"] = ids, matrix
        return [r.tobytes() for r in rows]

    def index(frames):
        for frame in frames:
            if len(frame):
                x = np.vstack(frame["embedding"])
                cell = assign(x[:, :half], books[0]) * size + assign(x[:, half:], books[1])
                yield pd.DataFrame({"cell": cell, "record": pack(frame["vec_id"], x)})

    indexed = materialize(entries.mapInPandas(index, "cell int, record binary"))
    wanted = max(LEAST, int(np.ceil(share * total)))
    held = np.zeros(size * size, np.int64)  # at most 65,536 cells
    for cell, count in indexed.groupBy("cell").count().collect():
        held[cell] = count

    def probe(frames):
        for frame in frames:
            if len(frame):
                x = np.vstack(frame["embedding"]).astype(np.float64)
                cells = [visit_cells(l, r, held, wanted)
                         for l, r in zip(-x[:, :half] @ books[0].T, -x[:, half:] @ books[1].T)]
                yield pd.DataFrame({"cells": cells, "record": pack(frame["vec_id"], x)})

    def rank(frames):
        for frame in frames:
            for ours, theirs in zip(frame["asked"], frame["entries"]):
                q, e = (np.frombuffer(b"".join(r), record) for r in (ours, theirs))
                score = q["vector"].astype(np.float64) @ e["vector"].astype(np.float64).T
                least = np.partition(score, -min(keep, len(e)), axis=1)[:, -min(keep, len(e)), None]
                i, j = np.nonzero(score >= least)  # ties with the last place included
                yield pd.DataFrame({"searched": q["id"][i], "vec_id": e["id"][j], "score": score[i, j]})

    distinct = asked.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"))
    probes = materialize(distinct.mapInPandas(probe, "cells array<int>, record binary")
                         .select(F.explode("cells").alias("cell"), "record"))
    nearest_first = lambda key: Window.partitionBy(key).orderBy(F.desc("score"), "vec_id")
    found = (packed(probes, "asked").join(packed(indexed, "entries"), "cell")
             .mapInPandas(rank, "searched long, vec_id long, score double")
             .withColumn("place", F.row_number().over(nearest_first("searched")))
             .filter(F.col("place") <= keep).drop("place"))
    twins = asked.join(distinct.withColumnRenamed("vec_id", "searched"), "embedding").select(
        F.col("vec_id").cast("long").alias("query_id"), "searched")
    return (twins.join(found, "searched").filter(F.col("vec_id") != F.col("query_id"))
            .withColumn("rank", F.row_number().over(nearest_first("query_id")))
            .filter(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score"))


def nearest_report(spark: SparkSession, root: str, every: int = 20) -> DataFrame:
    """Neighbours of each embedding of ``root`` whose id is divisible by ``every``."""
    vectors = spark.read.parquet(table_path(root, "embeddings"))
    return search(vectors, vectors.filter(F.col("vec_id") % every == 0))
