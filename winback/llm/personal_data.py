"""Personal data in documents, and the words that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by their
form.  Removing them is not enough where another word identifies the same
person: how much a word reveals an entity is estimated from how often the two
occur together in the corpus.  Its pointwise mutual information with the
entity, as a share of the entity's own information content, is 1 when the word
never stands without it.  Words above ``REMOVE`` are removed, those above
``GENERALISE`` are replaced by a general term, wherever they stand in a document
that holds the entity.
"""

from __future__ import annotations

import re
import string

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winback.llm.spans import Span, map_texts, redact, sha256, spans_text
from winback.llm.words import word_positions, words
from winback.sources.sinks import materialize
from winback.sources.tables import table_path

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

#: Characters on either side of an entity, and words on either side of a word, that tell copies of a passage.
CONTEXT, CONTEXT_WORDS = 60, 5
#: Least share of an entity's information that a word must reveal.
GENERALISE, REMOVE = 0.7, 0.9
#: Most words that are broadcast to count their documents; more are joined by shuffling.
BROADCAST_WORDS = 500_000


def emails(text: str) -> list[Span]:
    """E-mail addresses, found from each @ outwards so that long runs cost one pass."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append(("email", start, domain.end()))
            free = domain.end()
        at = text.find("@", max(at + 1, free))
    return found


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def entities(text: str) -> list[Span]:
    """E-mail and IP addresses, card and phone numbers of ``text``, by kind, then start."""
    found = emails(text)
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(map(small, m[0].split(".")))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text)
              if 8 <= sum(c in string.digits for c in m[0]) <= 15]
    return found


def may_reveal(word: str) -> bool:
    return len(word) > 1 and not word.isdigit()


def surroundings(text: str, start: int, end: int) -> tuple[int, int, str]:
    """Start, end and lower-case text of the context of an entity, which is blanked out."""
    low, high = max(0, start - CONTEXT), min(len(text), end + CONTEXT)
    return low, high, (text[low:start] + "\0" * (end - start) + text[end:high]).translate(LOWER)


def held_entities(text: str, found: list[Span]) -> list[dict]:
    """Each different entity with the first and last of its contexts in alphabetical order."""
    contexts = {}
    for _, start, end in found:
        contexts.setdefault(text[start:end], []).append(surroundings(text, start, end)[2])
    return [{"entity": e, "a": min(c), "b": max(c)} for e, c in contexts.items()]


def nearby_words(text: str, found: list[Span]) -> list[dict]:
    """The words around each entity with the first and last context, once per entity and word."""
    contexts = {}
    taken = bytearray(len(text))
    for _, start, end in found:
        taken[start:end] = b"\1" * (end - start)
    for _, start, end in found:
        low, high, around = surroundings(text, start, end)
        for m in WORD.finditer(around):
            whole = (m.start() > 0 or low == 0) and (m.end() < len(around) or high == len(text))
            a, b = low + m.start(), low + m.end()
            if whole and may_reveal(m[0]) and not any(taken[a:b]):
                contexts.setdefault((text[start:end], m[0]), []).append(around)
    return [{"entity": e, "term": t, "a": min(c), "b": max(c)} for (e, t), c in contexts.items()]


def found_data(docs: DataFrame) -> DataFrame:
    """Entities of each document by kind, with their spans, contexts and the words around them."""
    def rows(texts: list[str]) -> dict:
        found = [entities(t) for t in texts]
        counts = {f"n_{k}": [sum(s[0] == k for s in spans) for spans in found] for k in KINDS}
        return {**counts, "base": [spans_text(s) for s in found],
                "base_sha256": [sha256(spans_text(s)) for s in found],
                "held": [held_entities(t, s) for t, s in zip(texts, found)],
                "near": [nearby_words(t, s) for t, s in zip(texts, found)]}

    return map_texts(docs, "n_email long, n_ip long, n_card long, n_phone long, base string, "
                           "base_sha256 string, held array<struct<entity: string, a: string, b: string>>, "
                           "near array<struct<entity: string, term: string, a: string, b: string>>", rows)


def few(df: DataFrame) -> DataFrame:
    """``df``, broadcast if it is small."""
    return F.broadcast(df) if df.count() <= BROADCAST_WORDS else df


def document_words(docs: DataFrame) -> DataFrame:
    """(doc_id, term, c, d): the different words of each document, with the least and greatest hash of a context."""
    at = F.col("position")
    around = F.slice("tokens", F.greatest(at - CONTEXT_WORDS, F.lit(0)) + 1, 2 * CONTEXT_WORDS + 1)
    return (word_positions(docs).filter(at >= 0)
            .select("doc_id", F.get("tokens", at).alias("term"), F.xxhash64(around).alias("context"))
            .filter((F.length("term") > 1) & ~F.col("term").rlike("^[0-9]+$"))
            .groupBy("doc_id", "term").agg(F.min("context").alias("c"), F.max("context").alias("d")))


def disclosing_terms(docs: DataFrame, held: DataFrame, near: DataFrame) -> DataFrame:
    """(doc_id, term, disclosure) for words that reveal an entity of their document.

    ``held`` has the entities of each document, ``near`` the words around them.
    Copies of one passage say nothing new: a word must stand near the entity in
    two different contexts, or share two documents with it in which the contexts
    of both differ.
    """
    total = docs.count()
    known = materialize(held.groupBy("entity").agg(
        F.count("*").alias("with_entity"), F.min("a").alias("least"), F.max("b").alias("most")))
    again = known.filter("with_entity > 1 and least < most").select("entity", "with_entity")
    holders = materialize(held.join(few(again), "entity"))
    spoken = materialize(document_words(docs.join(few(holders.select("doc_id").distinct()), "doc_id", "left_semi")))
    near_pairs = materialize(near.groupBy("entity", "term").agg(
        F.count("*").alias("both"), F.min("a").alias("a"), F.max("b").alias("b"))
        .filter("a < b").select("entity", "term", "both"))
    terms = materialize(spoken.groupBy("term").count().filter("count > 1").select("term")
                        .union(near_pairs.select("term")).distinct())
    with_term = materialize(
        docs.select(F.explode(F.array_distinct(words(F.col("text")))).alias("term"))
        .join(few(terms), "term").groupBy("term").agg(F.count("*").alias("with_term")))
    # No word in more documents than this can reveal enough, even if it stands in all that hold the entity.
    rare = (F.log(F.lit(total) / F.col("with_term")) + 1e-9
            >= GENERALISE * F.log(F.lit(total) / F.col("with_entity")))
    most = known.agg(F.max("with_entity").alias("with_entity"))
    together = materialize(
        spoken.join(few(with_term.join(F.broadcast(most), rare).select("term", "with_term")), "term")
        .join(holders, "doc_id").filter(rare).select("doc_id", "entity", "term", "a", "b", "c", "d"))
    pairs = (together.groupBy("entity", "term").agg(
        F.count("*").alias("both"), *(F.min(k).alias(k) for k in "ac"), *(F.max(k).alias(k) for k in "bd"))
        .filter("both > 1 and a < b and c < d").select("entity", "term", "both")
        .union(near_pairs).groupBy("entity", "term").agg(F.max("both").alias("both")))
    information = F.log(F.lit(total) / F.col("with_entity"))
    shared = F.log(F.lit(total) * F.col("both") / F.col("with_entity") / F.col("with_term"))
    revealing = materialize(
        pairs.join(with_term, "term").join(known, "entity")
        .select("entity", "term", F.when(information > 0, shared / information).otherwise(0.0).alias("disclosure"))
        .filter(F.col("disclosure") >= GENERALISE))
    return (together.select("doc_id", "entity", "term").union(near.select("doc_id", "entity", "term"))
            .join(few(revealing), ["entity", "term"])
            .groupBy("doc_id", "term").agg(F.max("disclosure").alias("disclosure")))


def marked_terms(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(doc_id, listed): every place of the ``terms`` of a document outside its entities, as kind:start:end."""
    @F.pandas_udf("string")
    def places(texts: pd.Series, removed: pd.Series, generalised: pd.Series) -> pd.Series:
        out = []
        for text, *kinds in zip(texts, removed, generalised):
            kind = {t: k for k, ts in zip(("remove", "generalise"), kinds) for t in ts}
            hidden = list(text.translate(LOWER))
            for _, start, end in entities(text):
                hidden[start:end] = "\0" * (end - start)
            cut = "".join(hidden)
            out.append(spans_text(sorted(
                (kind[m[0]], *m.span()) for m in WORD.finditer(text.translate(LOWER))
                if m[0] in kind and cut[m.start():m.end()] == m[0])))
        return pd.Series(out)

    remove = F.col("disclosure") >= REMOVE
    by_doc = terms.groupBy("doc_id").agg(F.collect_list(F.when(remove, F.col("term"))).alias("removed"),
                                         F.collect_list(F.when(~remove, F.col("term"))).alias("generalised"))
    listed = places("text", "removed", "generalised")
    return (docs.join(by_doc, "doc_id").select("doc_id", listed.alias("listed"))
            .filter("listed != ''").dropDuplicates(["doc_id"]))


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of each document: one row per ``doc_id``.

    Returns doc_id, the number of entities by kind, base_sha256 (over the
    entities' spans) and spans (as kind:start:end: entities, then words to
    generalise and words to remove).  Null or empty texts have none.  Rows that
    repeat a doc_id should repeat its text and count as one document.  Rows
    without a doc_id are left out, and so are other columns.
    """
    docs = docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull())
    found = materialize(found_data(docs).dropDuplicates(["doc_id"]))
    terms = disclosing_terms(docs, *(found.select("doc_id", F.inline(c)) for c in ("held", "near")))
    base = F.when(F.col("base") != "", F.col("base"))
    return found.join(marked_terms(docs, terms), "doc_id", "left").select(
        "doc_id", *(f"n_{k}" for k in KINDS), "base_sha256",
        F.concat_ws(",", base, "listed").alias("spans"))


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data and revealing words in ``text`` replaced by their kind."""
    @F.pandas_udf("string")
    def clean(texts: pd.Series, spans: pd.Series) -> pd.Series:
        parsed = ([(k, int(a), int(b)) for k, a, b in (s.split(":") for s in (t or "").split(",") if s)]
                  for t in spans)
        return pd.Series([None if t is None else redact(t, s) for t, s in zip(texts, parsed)])

    name = "spans of " + "".join(docs.columns)  # no column of docs
    spans = personal_data(docs).select("doc_id", F.col("spans").alias(name))
    return docs.join(spans, "doc_id", "left").withColumn("text", clean("text", name)).select(docs.columns)


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document of ``root``."""
    return personal_data(spark.read.parquet(table_path(root, "documents")))
