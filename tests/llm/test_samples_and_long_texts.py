"""Bounded training samples, texts without letters, and very long texts; all rows are made up."""

from __future__ import annotations

import re
import time

from winback.llm import language, personal_data, training


def test_repeated_documents_do_not_enlarge_the_sample(spark, monkeypatch):
    monkeypatch.setattr(training, "SAMPLE_DOCUMENTS", 20)
    rows = [(1, "the same text", "en")] * 10_000 + [(i, f"text {i}", "en") for i in range(2, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    windows, labels = training.labelled_windows(docs, docs.selectExpr("doc_id", "lang AS label"))
    assert len(windows) == len(labels) == 20 * training.SAMPLE_WINDOWS


def test_signs_and_numbers_are_no_letters():
    texts = ["½ ²", "①", "42 _ !", "", "a", "中", "é"]
    assert [language.has_letter(t) for t in texts] == [False] * 4 + [True] * 3


def test_many_addresses_in_one_text():
    text = " ".join(f"host{i} 10.{i % 250}.7.{i % 199} wrote to user{i}@made.up" for i in range(20_000))
    began = time.process_time()
    found = personal_data.entities(text)
    near = personal_data.nearby_words(text, found)
    assert time.process_time() - began < 30
    assert len(found) == 40_000 and {"wrote", "to"} <= {n["term"] for n in near}


def test_base_spans_match_the_plain_patterns(spark):
    texts = [None, "", "mail a.b@c.d.e, 1.2.3.4 and 1.2.3.999; +49 (30) 123-4567 " * 3, "4111 1111 1111 1111 x",
             "@@ a@b a@b.c@d.e 0.0.0.0.0.0.0.0"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = {r["doc_id"]: r for r in personal_data.personal_data(docs.union(docs)).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        mails = re.findall(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", text)
        addresses = [m for m in re.findall(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", text)
                     if all(int(p) <= 255 for p in m.split("."))]
        phones = [m for m in re.findall(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(re.sub(r"\D", "", m)) <= 15]
        assert (found[i]["n_email"], found[i]["n_ip"], found[i]["n_phone"]) == (
            len(mails), len(addresses), len(phones)), text
    assert found[3]["n_card"] == 1
