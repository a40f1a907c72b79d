"""Helpers for text spans found in Arrow batches of documents."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

#: A found piece of text: kind, first character and end (exclusive), in code points.
Span = tuple[str, int, int]

SPANS = "array<struct<kind: string, start: int, end: int>>"


def spans_text(spans: list[Span]) -> str:
    """``spans`` as kind:start:end, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def sha256(text: str) -> str:
    """Lower-case hex SHA-256 of ``text`` in UTF-8."""
    return hashlib.sha256(text.encode()).hexdigest()


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with every span replaced by its kind in angle brackets.

    Overlapping spans are replaced once, under the kind of the first.
    """
    out, end = [], 0
    for kind, start, stop in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= end:
            out += [text[end:start], f"<{kind}>"]
        end = max(end, stop)
    return "".join([*out, text[end:]])


def portions(frame: pd.DataFrame, characters: int = 1_000_000) -> Iterator[pd.DataFrame]:
    """``frame`` in parts of about ``characters`` characters of ``text``, so that working memory stays bounded.

    Null texts become empty strings.
    """
    frame = frame.assign(text=frame["text"].fillna(""))
    size = frame["text"].str.len().cumsum()
    for _, part in frame.groupby((size - 1) // characters, sort=False):
        yield part


def map_texts(docs: DataFrame, schema: str, rows: Callable[[list[str]], dict]) -> DataFrame:
    """``doc_id`` with the columns that ``rows`` makes of each batch of texts.

    Batches hold a bounded number of characters, or one longer text.  Null texts
    reach ``rows`` as empty strings.  Other columns are left out.
    """
    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in portions(frame):
                made = rows(part["text"].tolist())
                yield pd.DataFrame({"doc_id": part["doc_id"].array, **made})

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(batches, f"doc_id {key}, {schema}")
