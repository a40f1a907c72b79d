"""All stages of the corpus pipeline on a small corpus made up for this test."""

from __future__ import annotations

import random

import corpus_pipeline
from winback.llm import byte_pair


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_pipeline_keeps_clean_documents(spark, scratch):
    rng = random.Random(12)
    words = {"en": "the rain and shop went over paper when people bought some".split(),
             "de": "der regen und laden ging auf papier wenn leute etwas kauften".split()}
    prose = lambda lang, n: " ".join(rng.choice(words[lang]) + str(rng.randint(0, 99)) * (i % 5 == 0) for i in range(n))
    clean = {i: (prose(lang, 80), lang) for i, lang in enumerate(["en", "de"] * 15)}
    clean[30] = (prose("en", 60_000), "en")
    item = "a question about rivers that no training text should ever hold word for word"
    # A made-up key.
    odd = {100: (None, "en"), 101: ("", "en"), 102: ("12 ½ !!", None), 103: (clean[0][0], "en"),
           104: (f"{clean[1][0]} {item} {prose('de', 30)}", "de"), 105: (f"{prose('en', 50)} AKIA{'Q7' * 8} end", None)}
    rows = [(i, text, lang, "web", 1) for i, (text, lang) in (clean | odd).items()]
    write(spark, scratch, "documents", rows + rows[:3] + [rows[30]], "doc_id long, text string, lang string, source string, n_chars long")
    write(spark, scratch, "benchmark", [(1, item), (2, None), (3, "")], "item_id long, text string")
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert sorted(found) == [*range(31), 105]
    coder = byte_pair.Encoder(byte_pair.read_vocabulary(byte_pair.default_ranks()))
    assert all(coder.decode(found[i]["ids"]).decode() == text for i, (text, _) in clean.items())
    assert coder.decode(found[105]["ids"]).decode().endswith(" <access> end")


def test_pipeline_without_documents(spark, scratch):
    write(spark, scratch, "documents", [], "doc_id long, text string, lang string, source string, n_chars long")
    write(spark, scratch, "benchmark", [(1, "an item")], "item_id long, text string")
    assert corpus_pipeline.run(spark, scratch).count() == 0
