"""Bounded samples of labelled documents for fitting text classifiers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winback.llm.byte_cnn import WINDOW, sample_windows

#: Labelled documents that a classifier is fitted on at most.
SAMPLE_DOCUMENTS = 6_000
#: Windows taken from each of them, spread over the whole text.
SAMPLE_WINDOWS = 6


def fold(doc_id: str, folds: int):
    """Number of the fold, from 0, that a document falls in."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def labelled_windows(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Byte windows of up to ``SAMPLE_DOCUMENTS`` labelled texts, and the label of each.

    ``labels`` holds doc_id and label; the documents are chosen by a hash of
    doc_id, the same ones on every run.  Of rows that repeat a doc_id, the least
    label and text count, so the bound holds for any table.
    """
    chosen = (labels.filter(F.col("label").isNotNull()).groupBy("doc_id").agg(F.min("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS))

    @F.pandas_udf("binary")
    def windows(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sample_windows(t, SAMPLE_WINDOWS).tobytes())

    rows = (docs.select("doc_id", "text").filter(F.length("text") > 0)
            .join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "label", windows("text").alias("windows"))
            .groupBy("doc_id", "label").agg(F.min("windows").alias("windows"))
            .orderBy("doc_id").toPandas())
    if rows.empty:
        return np.zeros((0, WINDOW), np.uint8), np.zeros(0, object)
    bytes_ = np.frombuffer(b"".join(rows["windows"]), np.uint8).reshape(-1, WINDOW)
    return bytes_, np.repeat(rows["label"].to_numpy(), SAMPLE_WINDOWS)
