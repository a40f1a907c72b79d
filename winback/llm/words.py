"""Word positions as Spark rows, built with SQL functions only.

A word is a run of letters, digits and non-ASCII characters after lower-casing
A-Z; every other ASCII character separates words.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of ``text`` in order; none for null."""
    lower = F.translate(F.coalesce(text.cast("string"), F.lit("")),
                        string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, SEPARATORS), "")


def shingle(tokens: str, position: str, width: int) -> Column:
    """Hash of the ``width`` words of array column ``tokens`` from ``position`` (from 0)."""
    at = [F.get(F.col(tokens), F.col(position) + i) for i in range(width)]
    return F.xxhash64(*at)


def word_positions(docs: DataFrame) -> DataFrame:
    """(doc_id, tokens, n_words, position) with one row per word of each document.

    Each document also has one row at position -1, so documents without words
    stay visible.  The exploded rows only refer to ``tokens``; they do not copy it
    unless a later step shuffles them, so drop it before any shuffle.
    """
    tokens = docs.select("doc_id", words(F.col("text")).alias("tokens"))
    return tokens.select(
        "doc_id", "tokens", F.size("tokens").cast("long").alias("n_words"),
        F.explode(F.sequence(F.lit(-1), F.size("tokens") - 1)).alias("position"))
