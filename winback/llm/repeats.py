"""Removal of long passages that an earlier document already holds.

A window is ``WINDOW`` consecutive words.  Every word covered by a window that
also occurs in a document with a smaller id is removed.  A repeated window
repeats its smallest word run too, so the smallest run of each window is
counted first; only windows whose smallest run occurs in several documents are
then looked up by their own hash.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from winback.llm.hashing import sequence_hashes, word_hashes
from winback.llm.spans import map_texts, portions
from winback.sources.sinks import materialize
from winback.sources.tables import table_path

WINDOW = 50
#: Words of the runs whose smallest stands for a window.
RUN = 8
#: Bits of the filter of repeated runs.  When it fills up, more windows are looked up in vain,
#: but the result stays the same.
FILTER_BITS = 27
#: Bits of the filter that are set in one row.
PAGE_BITS = 18


def windows_and_runs(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text, the hash of every window and of the smallest run in it."""
    hashes, counts = word_hashes(texts, lower=False)
    windows, runs = sequence_hashes(hashes, WINDOW), sequence_hashes(hashes, RUN)
    width, wanted = 1, WINDOW - RUN + 1
    while width < wanted:  # smallest of twice as many runs each time
        step = min(width, wanted - width)
        runs = np.minimum(runs[:-step], runs[step:])
        width += step
    ends = np.cumsum(counts)
    return [(windows[end - n:max(end - n, end - WINDOW + 1)], runs[end - n:max(end - n, end - WINDOW + 1)])
            for end, n in zip(ends.tolist(), counts.tolist())]


def repeated_runs(docs: DataFrame) -> np.ndarray:
    """Bit filter of the smallest runs that occur in more than one document."""
    def smallest(texts: list[str]) -> dict:
        return {"runs": [np.unique(runs).view(np.int64) for _, runs in windows_and_runs(texts)]}

    page = 1 << PAGE_BITS

    def fill(slots: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(page, bool)
        bits[slots["slot"].to_numpy() % page] = True
        return pd.DataFrame({"page": [slots["slot"].iloc[0] // page], "bits": [np.packbits(bits).tobytes()]})

    slots = (map_texts(docs, "runs array<long>", smallest)
             .select("doc_id", F.explode("runs").alias("run"))
             .groupBy("run").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
             .filter("a < b")
             .select(F.shiftrightunsigned("run", 64 - FILTER_BITS).alias("slot")).distinct())
    pages = slots.groupBy(F.shiftright("slot", PAGE_BITS)).applyInPandas(fill, "page long, bits binary")
    table = np.zeros((1 << (FILTER_BITS - PAGE_BITS), page // 8), np.uint8)
    for number, bits in pages.collect():  # the filter's size is fixed, whatever the input
        table[number] = np.frombuffer(bits, np.uint8)
    return table.ravel()


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each document without the passages that occur in one with a smaller ``doc_id``.

    Returns one row per row of ``docs``: doc_id (an integer), n_words,
    n_removed and kept_sha256 (over the kept words, joined by spaces).  Null
    texts have no words.  Rows that repeat a doc_id count as one document for
    the comparison.  Rows without a doc_id are left out, and so are other columns.
    """
    docs = docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull())
    seen = docs.sparkSession.sparkContext.broadcast(repeated_runs(docs))

    def candidates(texts: list[str]) -> dict:
        out = []
        for windows, runs in windows_and_runs(texts):
            slot = (runs >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
            hit = seen.value[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1
            out.append(np.unique(windows[hit == 1]).view(np.int64))
        return {"windows": out}

    each = (materialize(map_texts(docs, "windows array<long>", candidates).filter(F.size("windows") > 0))
            .select("doc_id", F.explode("windows").alias("window")))
    # One shuffle deals out the windows; each then meets the first document that has it.
    by_window = Window.partitionBy("window").orderBy("doc_id")
    repeated = (each.withColumn("first", F.first("doc_id").over(by_window)).filter("doc_id > first")
                .groupBy("doc_id").agg(F.collect_set("window").alias("windows")))

    def cut(frames):
        for part in (part for frame in frames for part in portions(frame)):
            texts, out = part["text"].tolist(), []
            for text, (windows, _), known in zip(texts, windows_and_runs(texts), part["windows"]):
                words, removed = text.encode().split(), 0
                if known is not None:
                    starts = np.flatnonzero(np.isin(windows.view(np.int64), known))
                    edge = np.zeros(len(words) + 1, int)
                    np.add.at(edge, starts, 1)
                    np.add.at(edge, starts + WINDOW, -1)
                    gone = np.cumsum(edge[:-1]) > 0
                    removed = int(gone.sum())
                    words = [w for w, g in zip(words, gone.tolist()) if not g]
                out.append((len(words) + removed, removed, hashlib.sha256(b" ".join(words)).hexdigest()))
            yield pd.DataFrame({"doc_id": part["doc_id"].array, **dict(zip(
                ("n_words", "n_removed", "kept_sha256"), zip(*out)))})

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.join(repeated, "doc_id", "left").select("doc_id", "text", "windows").mapInPandas(
        cut, f"doc_id {key}, n_words long, n_removed long, kept_sha256 string")


def repeat_report(spark: SparkSession, root: str) -> DataFrame:
    """Passages of the documents of ``root`` that earlier documents already hold."""
    return remove_repeats(spark.read.parquet(table_path(root, "documents")))
