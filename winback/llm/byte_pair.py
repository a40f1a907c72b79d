"""Byte-level BPE encoding and decoding.

A text is split into pieces by the vocabulary's pattern and each piece is
merged on its own.  The distinct pieces of a batch are grouped by length into
padded matrices of token ids, one piece a row.  In each round every row merges
its leftmost pair of lowest rank: pair ranks come from a hash table held in
arrays, merged rows close up, and finished rows leave the matrix.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from dataclasses import dataclass
from itertools import chain

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession

from winback.llm.spans import map_texts, sha256
from winback.sources.tables import table_path

#: How texts are split before merging, for the byte-level rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: Rank of a pair that cannot be merged.
NEVER = np.int32(2**31 - 1)
#: Bytes of the longest piece that is merged in a matrix; a matrix round costs a whole row, so
#: longer pieces (junk without spaces) are merged one by one with a heap.
LONGEST_ROW = 256
#: Pieces whose ids a task remembers before it starts afresh.
REMEMBERED = 150_000


@dataclass
class Vocabulary:
    """Token bytes by id, ids of single bytes, and the hash table of mergeable pairs."""

    tokens: list[bytes]
    byte_ids: np.ndarray
    keys: np.ndarray
    merged: np.ndarray
    probes: int

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id of the token that each pair merges into, or ``NEVER``; the id is also the rank."""
        key = (left.astype(np.int64) << 32) | right
        slot = _slot(key, len(self.keys))
        out = np.full(key.shape, NEVER, np.int32)
        for _ in range(self.probes):
            hit = self.keys[slot] == key
            out[hit] = self.merged[slot[hit]]
            slot = (slot + 1) & (len(self.keys) - 1)
        return out


def _slot(key: np.ndarray, size: int) -> np.ndarray:
    mixed = key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - size.bit_length() + 1)).astype(np.int64)


def read_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    tokens = [b""] * (max(ranks.values()) + 1)
    left, right, merged = [], [], []
    for token, rank in ranks.items():
        tokens[rank] = token
        for cut in range(1, len(token)):
            a, b = ranks.get(token[:cut]), ranks.get(token[cut:])
            if a is not None and b is not None:
                left.append(a), right.append(b), merged.append(rank)
    key = (np.array(left, np.int64) << 32) | np.array(right, np.int64)
    size = 1 << (4 * len(key)).bit_length()
    table, values = np.full(size, -1, np.int64), np.zeros(size, np.int32)
    slot, todo, probes = _slot(key, size), np.arange(len(key)), 0
    while len(todo):  # one probe a turn: the first pair to claim a free slot gets it
        free = todo[table[slot[todo]] == -1]
        _, first = np.unique(slot[free], return_index=True)
        placed = free[first]
        table[slot[placed]], values[slot[placed]] = key[placed], np.array(merged, np.int32)[placed]
        todo = np.setdiff1d(todo, placed)
        slot[todo] = (slot[todo] + 1) & (size - 1)
        probes += 1
    byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
    return Vocabulary(tokens, byte_ids, table, values, probes)


def merge_rows(ids: np.ndarray, vocabulary: Vocabulary) -> list[tuple[int, ...]]:
    """Merge every row of ``ids`` (token ids of equal length) to its final ids.

    Each open row loses one id a round, so all open rows stay equally long.
    """
    done: list[tuple[int, ...]] = [()] * len(ids)
    row = np.arange(len(ids))
    rank = vocabulary.ranks(ids[:, :-1], ids[:, 1:])
    while len(row):
        best = rank.argmin(axis=1) if rank.shape[1] else np.zeros(len(row), int)
        merges = rank[np.arange(len(row)), best] != NEVER if rank.shape[1] else best > 0
        for i, final in zip(row[~merges].tolist(), ids[~merges].tolist()):
            done[i] = tuple(final)
        row, ids, rank, best = row[merges], ids[merges], rank[merges], best[merges]
        at = np.arange(len(row))
        ids[at, best] = rank[at, best]
        # Close the gap that the merged pair leaves, then rank the pairs on both sides anew.
        column = np.arange(ids.shape[1] - 1)
        ids = np.take_along_axis(ids, column + (column > best[:, None]), axis=1)
        rank = np.take_along_axis(rank, column[:-1] + (column[:-1] >= best[:, None]), axis=1)
        for pair, valid in ((best - 1, best > 0), (best, best < rank.shape[1])):
            a, p = at[valid], pair[valid]
            rank[a, p] = vocabulary.ranks(ids[a, p], ids[a, p + 1])
    return done


def merge_long(piece: bytes, vocabulary: Vocabulary) -> tuple[int, ...]:
    """Final ids of one long piece, merged through a heap of ranked pairs."""
    ids = vocabulary.byte_ids[np.frombuffer(piece, np.uint8)].astype(np.int64)
    rank = vocabulary.ranks(ids[:-1], ids[1:])
    ids, before, after = ids.tolist(), list(range(-1, len(ids) - 1)), list(range(1, len(ids) + 1))
    heap = [(int(r), i, ids[i], ids[i + 1]) for i, r in enumerate(rank) if r != NEVER]
    heapq.heapify(heap)
    end = len(ids)
    while heap:
        merged, i, a, b = heapq.heappop(heap)
        j = after[i]
        if ids[i] != a or j >= end or ids[j] != b:
            continue  # one of the two was merged meanwhile
        ids[i], ids[j] = merged, -1
        after[i] = after[j]
        if after[i] < end:
            before[after[i]] = i
        for k in (before[i], i):
            if k >= 0 and after[k] < end:
                pair = ids[k], ids[after[k]]
                r = int(vocabulary.ranks(np.array(pair[:1]), np.array(pair[1:]))[0])
                if r != NEVER:
                    heapq.heappush(heap, (r, k, *pair))
    return tuple(i for i in ids if i >= 0)


class Encoder:
    """Encodes and decodes texts, remembering the pieces seen so far."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = PATTERN):
        self.vocabulary = vocabulary
        self.pieces = regex.compile(pattern)
        self.whole = {token: (i,) for i, token in enumerate(vocabulary.tokens)}
        self.known: dict[str, tuple[int, ...]] = {}

    def learn(self, pieces: set[str]) -> None:
        """Encode new ``pieces`` and remember them."""
        by_length: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            raw = piece.encode()
            if raw in self.whole:
                self.known[piece] = self.whole[raw]
            elif len(raw) > LONGEST_ROW:
                self.known[piece] = merge_long(raw, self.vocabulary)
            else:
                by_length.setdefault(len(raw), []).append((piece, raw))
        for length, group in by_length.items():
            raw = np.frombuffer(b"".join(r for _, r in group), np.uint8).reshape(-1, length)
            merged = merge_rows(self.vocabulary.byte_ids[raw], self.vocabulary)
            self.known.update(zip([piece for piece, _ in group], merged))

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text; the new pieces of all texts are merged together."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        split = [self.pieces.findall(t) for t in texts]
        self.learn(set(chain.from_iterable(split)).difference(self.known))
        return [list(chain.from_iterable(map(self.known.__getitem__, pieces))) for pieces in split]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(map(self.vocabulary.tokens.__getitem__, ids))


def encode_texts(docs: DataFrame, rank_file: str, with_ids: bool = False) -> DataFrame:
    """Encode each text of ``docs`` by ``rank_file`` and decode it again.

    Returns one row per row of ``docs``: doc_id, n_tokens, ids_sha256 (over the
    decimal ids joined by commas) and decoded_sha256 (over the decoded bytes);
    with ``with_ids`` also ids, the tokens themselves.  Null and empty texts
    have no tokens.  The rank file is read once here and sent to the tasks.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(rank_file))
    decimal = [str(i) for i in range(len(vocabulary.value.tokens))]

    def rows(texts: list[str]) -> dict:
        coder = encoders.setdefault("coder", None) or Encoder(vocabulary.value)
        encoders["coder"] = coder  # kept for the next batch of the task
        out: dict = {"n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
        if with_ids:
            out["ids"] = []
        for ids in coder.encode(texts):
            out["n_tokens"].append(len(ids))
            out["ids_sha256"].append(sha256(",".join(map(decimal.__getitem__, ids))))
            out["decoded_sha256"].append(hashlib.sha256(coder.decode(ids)).hexdigest())
            if with_ids:
                out["ids"].append(np.array(ids, np.int32))
        return out

    encoders: dict = {}
    return map_texts(docs, "n_tokens long, ids_sha256 string, decoded_sha256 string"
                           + ", ids array<int>" * with_ids, rows)


def encode_report(spark: SparkSession, root: str, rank_file: str | None = None) -> DataFrame:
    """Token counts and digests of every document of ``root``.

    ``rank_file`` defaults to the multilingual ranks in the folder ``TOKENIZER_DIR``.
    """
    return encode_texts(spark.read.parquet(table_path(root, "documents")), rank_file or default_ranks())


def default_ranks() -> str:
    """The multilingual rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
