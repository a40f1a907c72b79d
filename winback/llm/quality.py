"""Text quality scores from a byte-level convolutional network.

The network reads overlapping chunks that cover the whole document; each
chunk's filter responses are max-pooled, and the chunks are combined into one
probability that the text is of good quality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winback.llm.byte_cnn import WINDOW, ByteCNN, train
from winback.llm.spans import map_texts
from winback.llm.training import fold, labelled_windows
from winback.sources.tables import table_path

#: Bytes from one chunk to the next; less than a chunk, so chunks overlap.
STRIDE = WINDOW - 32
#: Every fifth document is held out of training.
FOLDS = 5
#: Least score of a document that is predicted to be good.
GOOD = 0.3


def fit_quality(docs: DataFrame, labels: DataFrame) -> ByteCNN | None:
    """The network fitted to ``labels`` (doc_id, quality 0 or 1); None if a class is missing."""
    windows, quality = labelled_windows(docs, labels.select("doc_id", F.col("quality").alias("label")))
    if len(set(quality)) < 2:
        return None
    return train(windows, quality.astype(int), classes=2)


def score_quality(docs: DataFrame, model: ByteCNN | None) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) for each row of ``docs``.

    Null texts are scored as empty ones.  Without a model every score is 0.5.
    """
    def rows(texts: list[str]) -> dict:
        if model is None:
            return {"score": 0.5}
        tables = model.pair_tables()
        return {"score": model.text_probabilities(texts, tables, STRIDE)[:, 1].astype(float)}

    return map_texts(docs, "score double", rows)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document of ``root``, learned from its labels outside the held-out fold."""
    docs = spark.read.parquet(table_path(root, "documents"))
    labels = spark.read.parquet(table_path(root, "labels"))
    model = fit_quality(docs, labels.filter(fold("doc_id", FOLDS) != 0))
    return score_quality(docs, model).select(
        "doc_id", (fold("doc_id", FOLDS) == 0).alias("held_out"), "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"))
