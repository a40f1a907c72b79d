"""Credentials in documents.

Assigned secrets, access key ids and long hexadecimal keys are reported
wherever they stand.  Weak candidates (key-like strings, ids of other kinds
and endpoint addresses) are common in clean text, so they are reported only
when the parts that complete a credential stand within the same scope: an
interval join links identifiers, secrets and endpoints whose distance is at
most ``SCOPE`` characters.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winback.llm.spans import Span, map_texts, redact, sha256, spans_text
from winback.sources.tables import table_path

#: Characters between two parts of one credential at most.
SCOPE = 200

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE)
#: One of these stands in every assignment, in lower case.
ASSIGN_HINTS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex")

WEAK_ID = re.compile(r"(?<![A-Za-z0-9])(?:ASIA|AIDA|AROA)[A-Z0-9]{12,}(?![A-Za-z0-9])")
WEAK_SECRET = re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])")
#: Keys of any other length; embedded files and checksums look alike.
WEAK_KEY = re.compile(r"(?<![A-Za-z0-9+/_-])(?<!base64,)(?!sha(?:256|384|512)-)"
                      r"[A-Za-z0-9+/_-]{20,}+={0,2}+(?![A-Za-z0-9+/_=-])")
#: Words in names and file paths; random keys hold few.
NAME_PART = re.compile(r"[A-Z]?[a-z]{4,}[/_-]?|(?<![A-Za-z0-9])[A-Za-z][a-z]+[/_-]")
UUID = re.compile(r"(?<![A-Za-z0-9-])[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}(?![A-Za-z0-9-])")
OWNERS = ("account", "client", "tenant", "user", "project", "subscription", "application")
NAMED_ID = re.compile(rf"""(?:{"|".join(OWNERS)})[\x20_-]?(?:id|name)["']?\x20*[:=]\x20*["']?"""
                      r"([A-Za-z0-9][A-Za-z0-9._@-]{2,})", re.ASCII | re.IGNORECASE)
#: An address up to its query: what stands in its path names a page.
ADDRESS = re.compile(r"""https?://[^\s"'<>?#;,]+""")
ENDPOINT = re.compile(r"https?://[A-Za-z0-9.-]+(?::[0-9]+)?")


def certain_secrets(text: str) -> list[Span]:
    """Assignments, access key ids and hexadecimal keys, by start, then kind."""
    found = []
    lower = text.lower()
    if any(hint in lower for hint in ASSIGN_HINTS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def near(spans: list[Span], others: list[Span], scope: int) -> np.ndarray:
    """For each of ``spans``, whether one of ``others`` lies within ``scope`` characters.

    An interval join by binary search: both are read as intervals on one line.
    """
    if not spans or not others:
        return np.zeros(len(spans), bool)
    starts = np.array([s[1] for s in spans]) - scope
    ends = np.array([s[2] for s in spans]) + scope
    first = np.sort([s[1] for s in others])
    last = np.sort([s[2] for s in others])
    # Intervals that begin before this one ends, less those that ended before it begins.
    return np.searchsorted(first, ends, "right") > np.searchsorted(last, starts, "left")


def apart(spans: list[Span], others: list[Span]) -> list[Span]:
    """Those of ``spans`` that overlap none of ``others``."""
    return [s for s, overlaps in zip(spans, near(spans, others, -1)) if not overlaps]


def mixed(key: str) -> bool:
    """Whether ``key`` has digits, upper and lower case, as random keys do."""
    return all(re.search(kind, key) for kind in ("[0-9]", "[A-Z]", "[a-z]"))


def like_a_name(key: str) -> bool:
    """Whether words make up most of ``key``, as in names and file paths."""
    return sum(len(m[0]) for m in NAME_PART.finditer(key)) > 0.6 * len(key)


def weak_ids(text: str) -> list[Span]:
    """Ids of accounts, clients and the like, by their form or by the name before them."""
    found = [("identifier", *m.span()) for m in WEAK_ID.finditer(text)]
    if text.count("-") >= 4:
        found += [("identifier", *m.span()) for m in UUID.finditer(text)]
    lower = text.lower()
    if any(owner in lower for owner in OWNERS):
        found += apart([("identifier", *m.span(1)) for m in NAMED_ID.finditer(text)], found)
    return found


def linked_secrets(text: str, certain: list[Span], scope: int = SCOPE) -> list[Span]:
    """Weak candidates whose complementary parts stand within ``scope``."""
    ids = weak_ids(text)
    known = [s for s in certain if s[0] == "access"]
    endpoints = [("endpoint", *m.span()) for m in ENDPOINT.finditer(text)] if "://" in text else []
    if not ids and not known and not endpoints:
        return []
    keys = apart([("secret", *m.span()) for m in WEAK_SECRET.finditer(text) if mixed(m[0])], certain)
    ids = apart(ids, certain + keys)
    paths = [("address", *m.span()) for m in ADDRESS.finditer(text)] if endpoints else []
    keys += apart([("secret", *m.span()) for m in WEAK_KEY.finditer(text) if mixed(m[0]) and not like_a_name(m[0])],
                  certain + keys + ids + paths)
    secrets = keys + [s for s in certain if s[0] != "access"]
    ids_near, keys_near = near(ids, secrets, scope), near(keys, ids + known + endpoints, scope)
    ends_near = near(endpoints, ids + known, scope) & near(endpoints, secrets, scope)
    return [s for spans, keep in ((ids, ids_near), (keys, keys_near), (endpoints, ends_near))
            for s, ok in zip(spans, keep) if ok]


def find_secrets(text: str) -> tuple[list[Span], list[Span]]:
    """The certain secrets of ``text``, and all of its secrets by start."""
    certain = certain_secrets(text)
    return certain, sorted(certain + linked_secrets(text, certain), key=lambda s: s[1:])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of each document: one row per row of ``docs``.

    Returns doc_id, the number of certain secrets by kind, base_sha256 (over
    the certain spans) and spans (all, as kind:start:end).  Null or empty texts
    have none.
    """
    def rows(texts: list[str]) -> dict:
        found = [find_secrets(t) for t in texts]
        counts = {f"n_{k}": [sum(s[0] == k for s in certain) for certain, _ in found] for k in KINDS}
        return {**counts, "base_sha256": [sha256(spans_text(certain)) for certain, _ in found],
                "spans": [spans_text(spans) for _, spans in found]}

    return map_texts(docs, "n_assign long, n_access long, n_hex long, base_sha256 string, "
                           "spans string", rows)


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by its kind; null texts stay null."""
    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: redact(t, find_secrets(t)[1]), na_action="ignore")

    return docs.withColumn("text", clean("text"))


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document of ``root``."""
    return scan_secrets(spark.read.parquet(table_path(root, "documents")))
