"""Corpora as files of raw token ids, with keyed access to every document.

A shard holds the ids of its documents in ascending order of doc_id, each
document followed by the end id, as little-endian unsigned integers: 2 bytes
each where the vocabulary allows it, else 4.  A trainer can map the file and
read ids from its first byte on.  Behind the ids stand the document keys, a
minimal perfect hash index over them and a footer:

* ``keys``: doc_id of each document, in file order;
* ``slots``: for each key, at its hash number, a fingerprint, the position of
  its first id and the count of its ids;
* the bits of the hash (see ``KeyIndex``).

Finding a document takes one hash lookup in its shard, however many it holds.
The table ``shards`` beside the files says which doc_ids a shard covers and how
many ids stand before it.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from winback.llm.hashing import mix
from winback.llm.spans import portions
from winback.sources.sinks import fresh_folder, write_snapshot
from winback.sources.tables import table_path

TOKENIZER = "byte_bpe_50k.json"
#: Bytes of text that go to one shard on average.
SHARD_BYTES = 32_000_000
#: Chunks of text whose ids a Python worker remembers before it forgets the longer half.
REMEMBERED = 600_000
#: Characters encoded at once; their chunks should fit into a core's cache.
PORTION = 200_000

SLOT = np.dtype([("fingerprint", "<u4"), ("start", "<u8"), ("count", "<u8")])
FOOTER = np.dtype([(name, "<i8") for name in ("width", "ids", "documents", "words", "levels", "first_id", "last_id")])
#: Bytes behind the footer: padding and the end id that closes every record of the file.
TAIL = 4

#: A space that white space surrounds: the one place where a chunk may not begin.
SURROUNDED = re.compile(r"\s (?:\s|$)")
CHUNK_START = re.compile(r"(?<=\S)(?= )|(?= \S)")
#: A word of Latin letters with the space before it, if no other letter can follow.
FIRST_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]++(?=[\x00-\x7F]|\Z)")
#: How byte-level vocabularies write bytes: printable ones as they are, the others as letters from U+0100 on.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_LETTERS = {byte: 0x100 + i for i, byte in enumerate(b for b in range(256) if b not in PRINTABLE)}
SPACE = chr(BYTE_LETTERS[0x20])


def chunks(text: str) -> list[str]:
    """``text`` cut before spaces, only where byte-level tokenizers always begin a new piece."""
    if "\0" in text or SURROUNDED.search(text):
        return CHUNK_START.split(text)
    return text.replace(" ", "\0 ").split("\0")


class ChunkEncoder:
    """Encodes texts to raw ids with the tokenizers library, each distinct chunk once.

    The strings of special tokens count as ordinary text.  Texts are cut into
    chunks for byte-level tokenizers only; others get every text whole.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        self.merges = self.tokenizer.model
        self.kind = "H" if id_bytes(tokenizer) == 2 else "I"
        splits = json.loads(tokenizer).get("pre_tokenizer") or {}
        self.by_piece = splits.get("type") == "ByteLevel" and splits["use_regex"] and not splits["add_prefix_space"]
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_piece:
            return [self._whole(text) for text in texts]
        if len(self.known) > REMEMBERED:  # short chunks recur most
            self.known = {c: self.known[c] for c in sorted(self.known, key=len)[:REMEMBERED // 2]}
        split = list(map(chunks, texts))
        parts = list(chain.from_iterable(split))
        found = list(map(self.known.get, parts))
        missing = [i for i, ids in enumerate(found) if ids is None]
        self._learn({parts[i] for i in missing})
        for i in missing:
            found[i] = self.known[parts[i]]
        ids = iter(found)
        return [b"".join(islice(ids, len(own))) for own in split]

    def _whole(self, text: str) -> bytes:
        return array(self.kind, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _learn(self, new: set[str]) -> None:
        """Encode the chunks ``new``; their first words, pieces of their own, go straight to the tokenizer's merges."""
        known = self.known
        first = {chunk: word.end() if (word := FIRST_WORD.match(chunk)) else 0 for chunk in new}
        words = list({chunk[:end] for chunk, end in first.items() if end}.difference(known))
        for word in words:
            letters = (word.replace(" ", SPACE) if word.isascii()
                       else word.encode().decode("latin-1").translate(BYTE_LETTERS))
            known[word] = array(self.kind, [token.id for token in self.merges.tokenize(letters)]).tobytes()
        for chunk, end in first.items():
            if chunk not in known:
                rest = chunk[end:]
                if rest not in known:
                    known[rest] = self._whole(rest)
                if end:
                    known[chunk] = known[chunk[:end]] + known[rest]


@lru_cache(maxsize=1)
def shared_encoder(tokenizer: str) -> ChunkEncoder:
    """One encoder for each Python worker, which keeps the chunks of its earlier tasks."""
    return ChunkEncoder(tokenizer)


def id_bytes(tokenizer: str) -> int:
    """Bytes that one id of a tokenizer file takes."""
    parts = json.loads(tokenizer)
    ids = [*dict(parts["model"]["vocab"]).values(), *(t["id"] for t in parts.get("added_tokens", []))]
    return 2 if max(ids, default=0) < 2**16 else 4


@dataclass
class KeyIndex:
    """A minimal perfect hash: gives each of n distinct keys a number below n of its own.

    Each level hashes the keys that are left to twice as many bits.  A bit that
    exactly one key hits belongs to that key, and the others go to the next
    level.  A key's number is the count of set bits before its own.
    """

    bits: np.ndarray
    levels: np.ndarray  # words of each level

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyIndex:
        left, levels = keys.astype(np.uint64), []
        while len(left):
            words = -(-2 * len(left) // 64)
            slot = cls._slot(left, len(levels), words)
            hits = np.bincount(slot, minlength=64 * words)
            levels.append(np.packbits(hits == 1, bitorder="little").view("<u8"))
            left = left[hits[slot] > 1]
        return cls(np.concatenate([np.zeros(0, "<u8"), *levels]), np.array([len(x) for x in levels], "<u8"))

    @staticmethod
    def _slot(keys: np.ndarray, level: int, words: int) -> np.ndarray:
        return (mix(keys, level + 1) % np.uint64(64 * words)).astype(np.int64)

    def __post_init__(self):
        self.before = np.cumsum(np.bitwise_count(self.bits), dtype=np.int64) - np.bitwise_count(self.bits)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 or that of another key for keys that were never added."""
        keys, start = keys.astype(np.uint64), 0
        out = np.full(len(keys), -1)
        for level, words in enumerate(self.levels.tolist()):
            slot = self._slot(keys, level, words)
            word, bit = self.bits[start + (slot >> 6)], (slot & 63).astype(np.uint64)
            ours = (out < 0) & (word >> bit & np.uint64(1) == 1)
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[ours] = (self.before[start + (slot >> 6)] + below)[ours]
            start += words
        return out


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.astype(np.uint64)) >> np.uint64(32)).astype("<u4")


def shard_trailer(keys: list[int], counts: list[int], width: int) -> bytes:
    """What stands behind the ids of a shard; ``counts`` are the ids of each document, end ids included."""
    key, count = np.array(keys, "<i8"), np.array(counts, "<u8")
    index = KeyIndex.build(key)
    slots = np.zeros(len(key), SLOT)
    at = index.numbers(key)
    slots["fingerprint"][at], slots["start"][at], slots["count"][at] = (
        fingerprints(key), np.cumsum(count) - count, count)
    footer = np.array([(width, count.sum(), len(key), len(index.bits), len(index.levels), key[0], key[-1])], FOOTER)
    return b"".join([*(part.tobytes() for part in (key, slots, index.bits, index.levels, footer)),
                     bytes(TAIL - width)])


class TokenShard:
    """One shard file, given as bytes or as a memory map."""

    def __init__(self, raw):
        footer = np.frombuffer(raw, FOOTER, 1, len(raw) - TAIL - FOOTER.itemsize)[0]
        self.ids = np.frombuffer(raw, f"<u{footer['width']}", footer["ids"])
        parts, at = [], self.ids.nbytes
        for kind, count in (("<i8", footer["documents"]), (SLOT, footer["documents"]),
                            ("<u8", footer["words"]), ("<u8", footer["levels"])):
            parts.append(np.frombuffer(raw, kind, count, at))
            at += parts[-1].nbytes
        self.keys, self.slots, bits, levels = parts
        self.index = KeyIndex(bits, levels)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position of the first id and number of ids of each document; number 0 for unknown keys."""
        if not len(self.slots):
            return np.zeros(len(keys), int), np.zeros(len(keys), int)
        number = self.index.numbers(keys)
        slot = self.slots[number]
        known = (number >= 0) & (slot["fingerprint"] == fingerprints(keys))
        return np.where(known, slot["start"], 0).astype(int), np.where(known, slot["count"], 0).astype(int)

    def document(self, key: int) -> np.ndarray:
        """Ids of one document with its end id; none if the shard lacks it."""
        (start,), (count,) = self.find(np.array([key]))
        return self.ids[start:start + count]


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int,
                      shard_bytes: int = SHARD_BYTES) -> None:
    """Encode the texts of ``docs`` and store them under the new folder ``folder``.

    ``docs`` holds doc_id (an integer) and text; other columns are left out.
    Null and empty texts have the end id only.  Rows without a doc_id can't be
    looked up and are left out; of rows that repeat one, the smallest text is
    stored.  Without rows there are no shards.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as lines:
        tokenizer = spark.sparkContext.broadcast(lines.read())
    width = id_bytes(tokenizer.value)
    end = end_id.to_bytes(width, "little")

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = shared_encoder(tokenizer.value)
        keys: list[int] = []
        counts: list[int] = []
        for part in (part for frame in frames for part in portions(frame, PORTION)):
            part = part[~part["doc_id"].duplicated() & ~part["doc_id"].isin(keys[-1:])]
            encoded = coder.encode(part["text"].tolist())
            keys += part["doc_id"].tolist()
            counts += [len(ids) // width + 1 for ids in encoded]
            yield pd.DataFrame({"value": encoded})
        if keys:
            yield pd.DataFrame({"value": [shard_trailer(keys, counts, width)]})

    texts = docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id is not null")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # The writer closes each record with the separator: the end id.
    (texts.repartitionByRange(1 + size // shard_bytes, "doc_id")
     .sortWithinPartitions("doc_id", F.asc_nulls_last("text"))
     .mapInPandas(encode, "value binary").select(F.col("value").cast("string"))
     .write.options(lineSep=end.decode("latin-1"), encoding="ISO-8859-1", compression="none",
                    maxRecordsPerFile=0).text(f"{folder}/ids"))
    write_snapshot(_shard_table(spark, folder), f"{folder}/shards")


def _files(spark: SparkSession, folder: str) -> DataFrame:
    """(shard, content) of each file of ``folder``; shards are numbered in order of doc_id."""
    return (spark.read.format("binaryFile").load(f"{folder}/ids").filter("length > 0")
            .select(F.regexp_extract("path", r"part-(\d+)[^/]*$", 1).cast("long").alias("shard"), "content"))


def _shard_table(spark: SparkSession, folder: str) -> DataFrame:
    """(shard, first_id, last_id, n_tokens, start); start is the number of ids in all shards before."""
    def describe(frames):
        for frame in frames:
            footers = np.frombuffer(b"".join(frame["footer"]), FOOTER)
            yield pd.DataFrame({"shard": frame["shard"], "first_id": footers["first_id"],
                                "last_id": footers["last_id"], "n_tokens": footers["ids"]})

    size = FOOTER.itemsize
    footer = F.expr(f"substring(content, -{TAIL + size}, {size})")
    sizes = (_files(spark, folder).select("shard", footer.alias("footer"))
             .mapInPandas(describe, "shard long, first_id long, last_id long, n_tokens long"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row a shard
    return sizes.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What the files under ``folder`` hold of each document, looked up by its key.

    Returns doc_id, start (ids of all documents before it), n_tokens (with the
    end id) and ids_crc32 (over the ids as little-endian 32-bit integers).
    """
    def look_up(frames):
        for frame in frames:
            for number, raw in zip(frame["shard"], frame["content"]):
                shard = TokenShard(raw)
                start, count = shard.find(shard.keys)
                yield pd.DataFrame({
                    "shard": number, "doc_id": shard.keys, "offset": start, "n_tokens": count,
                    "ids_crc32": [zlib.crc32(shard.ids[a:a + n].astype("<u4").tobytes())
                                  for a, n in zip(start.tolist(), count.tolist())]})

    found = _files(spark, folder).mapInPandas(
        look_up, "shard long, doc_id long, offset long, n_tokens long, ids_crc32 long")
    shards = spark.read.parquet(f"{folder}/shards").select("shard", "start")
    return found.join(shards, "shard").select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def fetch_documents(spark: SparkSession, folder: str, keys: list[int]) -> DataFrame:
    """(doc_id, ids) of the documents ``keys``, end ids included; reads only the shards that may hold them."""
    wanted = sorted(set(keys))
    shards = spark.read.parquet(f"{folder}/shards")
    covers = F.exists(F.array(*map(F.lit, wanted)), lambda k: k.between(F.col("first_id"), F.col("last_id")))
    numbers = [row["shard"] for row in shards.filter(covers).select("shard").collect()] if wanted else []

    def pick(frames):
        for frame in frames:
            for raw in frame["content"]:
                found = [(k, ids) for k in wanted if len(ids := TokenShard(raw).document(k))]
                yield pd.DataFrame(found, columns=["doc_id", "ids"])

    return _files(spark, folder).filter(F.col("shard").isin(numbers)).mapInPandas(pick, "doc_id long, ids array<long>")


def token_file_report(spark: SparkSession, root: str, tokenizer_file: str | None = None,
                      end_id: int = 2) -> DataFrame:
    """Store the documents of ``root`` as token files and return what the files hold of each.

    ``tokenizer_file`` defaults to the byte-level one in the folder ``TOKENIZER_DIR``.
    """
    folder = fresh_folder(spark, "token-files")
    write_token_files(spark.read.parquet(table_path(root, "documents")),
                      tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), folder, end_id)
    return stored_documents(spark, folder)
