"""Language identification with a byte-level convolutional network.

Filters of several widths read fixed-length byte windows that cover the whole
text; their max-pooled responses feed a softmax over the languages of the
labelled documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winback.llm.byte_cnn import ByteCNN, train
from winback.llm.spans import map_texts, portions
from winback.llm.training import fold, labelled_windows
from winback.sources.tables import table_path

#: Documents are split into so many folds, of which ``HELD_OUT`` is kept from training.
FOLDS = 4
HELD_OUT = 2
#: Language of texts without any letter.
UNDETERMINED = "und"


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def fit_languages(docs: DataFrame) -> tuple[list[str], ByteCNN | None]:
    """The languages in column ``lang`` of ``docs`` and the network that tells them apart."""
    windows, lang = labelled_windows(docs, docs.select("doc_id", F.col("lang").alias("label")))
    names = sorted(set(lang))
    if not names:
        return [], None
    return names, train(windows, np.searchsorted(names, lang.astype(str)), classes=len(names))


def predict(texts: list[str], names: list[str], model: ByteCNN | None) -> dict:
    """lang_pred and score of each text."""
    lang, score = [UNDETERMINED] * len(texts), np.zeros(len(texts))
    known = [i for i, t in enumerate(texts) if has_letter(t)] if names else []
    if known:
        p = model.text_probabilities([texts[i] for i in known], model.pair_tables())
        for i, best, row in zip(known, p.argmax(axis=1), p):
            lang[i], score[i] = names[best], row[best]
    return {"lang_pred": lang, "score": score}


def identify(docs: DataFrame, names: list[str], model: ByteCNN | None) -> DataFrame:
    """doc_id, lang_pred and score (its probability) for each row of ``docs``.

    Null texts, texts without a letter and, when nothing was learned, all texts
    are ``und`` with score 0.
    """
    return map_texts(docs, "lang_pred string, score double", lambda texts: predict(texts, names, model))


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents whose language cannot be told; columns unchanged.

    The languages are learned from the documents' own ``lang``; where no document has one,
    none can be told apart and all documents with text are kept.
    """
    names, model = fit_languages(docs.filter(fold("doc_id", FOLDS) != HELD_OUT))

    @F.pandas_udf("boolean")
    def told(texts: pd.Series) -> pd.Series:
        if not names:
            return texts.fillna("").map(has_letter)
        lang = [x for part in portions(texts.to_frame("text"))
                for x in predict(part["text"].tolist(), names, model)["lang_pred"]]
        return pd.Series(lang, dtype=object) != UNDETERMINED

    return docs.filter(told("text"))


def language_report(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document of ``root``."""
    docs = spark.read.parquet(table_path(root, "documents"))
    learned = fit_languages(docs.filter(fold("doc_id", FOLDS) != HELD_OUT))
    return identify(docs, *learned).select(
        "doc_id", (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"), "lang_pred", "score")
