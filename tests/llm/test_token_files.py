"""Token files against the tokenizer itself, on texts made up for these tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from winback.llm import token_files

tokenizers = pytest.importorskip("tokenizers")
END = 2


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)


@pytest.fixture(scope="module")
def known(tokenizer_file):
    known = tokenizers.Tokenizer.from_file(tokenizer_file)
    known.encode_special_tokens = True
    return lambda text: known.encode(text, add_special_tokens=False).ids


def odd_texts(count: int) -> list[str]:
    rng = random.Random(11)
    parts = [" ", "  ", "\n", "\t", " ", "\x1c", "a", "É", "1", "'s", "!", "<|endoftext|>", "\0", "中", "🙂", "\r"]
    return ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(count)]


def test_chunks_are_encoded_like_whole_texts(tokenizer_file, known):
    with open(tokenizer_file, encoding="utf-8") as lines:
        encoder = token_files.ChunkEncoder(lines.read())
    texts = odd_texts(3000)
    assert [np.frombuffer(ids, "<u2").tolist() for ids in encoder.encode(texts)] == [known(t) for t in texts]


def test_index_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(1).integers(-2**63, 2**63 - 1, 20_000))
    index = token_files.KeyIndex.build(keys)
    assert sorted(index.numbers(keys).tolist()) == list(range(len(keys)))
    assert len(token_files.KeyIndex.build(keys[:0]).bits) == 0


def test_files_return_what_was_stored(spark, scratch, tokenizer_file, known):
    texts = [*odd_texts(300), None, "", "long text " * 30_000, "copy", "copy"]
    rows = [(7 * i - 100, t, "clash") for i, t in enumerate(texts)]
    stored = {i: [*known(t or ""), END] for i, t, _ in rows}
    repeated = [(rows[3][0], None, "x"), (rows[-1][0], "later text", "x"), (None, "no key", "x")]
    docs = spark.createDataFrame(rows + repeated, "doc_id long, text string, start string")
    token_files.write_token_files(docs, tokenizer_file, f"{scratch}/ids", END, shard_bytes=20_000)
    found = token_files.stored_documents(spark, f"{scratch}/ids").orderBy("doc_id").collect()
    assert [r["doc_id"] for r in found] == sorted(stored)
    start = 0
    for r in found:
        ids = stored[r["doc_id"]]
        assert (r["start"], r["n_tokens"]) == (start, len(ids))
        assert r["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert spark.read.parquet(f"{scratch}/ids/shards").count() > 1
    wanted = [rows[0][0], rows[150][0], rows[-3][0], 10**9]
    fetched = {r["doc_id"]: r["ids"] for r in token_files.fetch_documents(spark, f"{scratch}/ids", wanted).collect()}
    assert fetched == {k: stored[k] for k in wanted[:3]}


def test_no_documents(spark, scratch, tokenizer_file):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, tokenizer_file, f"{scratch}/none", END)
    assert token_files.stored_documents(spark, f"{scratch}/none").count() == 0
    assert token_files.fetch_documents(spark, f"{scratch}/none", [1]).count() == 0
    assert token_files.fetch_documents(spark, f"{scratch}/none", []).count() == 0
