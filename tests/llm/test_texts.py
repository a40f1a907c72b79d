"""Text jobs on small tables made up for these tests, against plain Python."""

from __future__ import annotations

import hashlib
import os
import random
import re
import string

import pytest

from winback.llm import (
    byte_pair, credentials, decontamination, language, licenses, near_duplicates, personal_data,
    quality, repeats,
)

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TOKEN = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    """Random words with copies, near copies, shared passages, and null, empty and odd texts."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdeÉß1", k=rng.randint(1, 6))) for _ in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 150))) for _ in range(40)]
    long = rng.choices(vocabulary, k=120)
    for i in range(8):
        edited = list(long)
        edited[10 * i] = "changed"
        texts.append(" ".join(edited))
    passage = " ".join(rng.choices(vocabulary, k=60))
    texts += [f"{t}\n{passage} {t.upper()}" for t in texts[:6]]
    return [*texts, texts[0], texts[1], None, "", " \t\n", "é", "one", "one two", "a b " * 200]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_encoding_matches_a_reference_tokenizer(docs, empty):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = byte_pair.default_ranks()
    tokens = byte_pair.read_vocabulary(ranks).tokens
    known = tiktoken.Encoding("test", pat_str=byte_pair.PATTERN, special_tokens={},
                              mergeable_ranks={t: i for i, t in enumerate(tokens)})
    found = by_id(byte_pair.encode_texts(docs, ranks, with_ids=True))
    for i, text in enumerate(made_up_texts()):
        assert list(found[i]["ids"]) == known.encode_ordinary(text or "")
        assert found[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    assert byte_pair.encode_texts(empty, ranks).count() == 0


def test_long_pieces_are_merged_like_short_ones():
    vocabulary = byte_pair.read_vocabulary(byte_pair.default_ranks())
    rng = random.Random(1)
    for _ in range(50):
        piece = "".join(rng.choices("etaoin", k=40)).encode()
        ids = vocabulary.byte_ids[list(piece)][None]
        assert byte_pair.merge_long(piece, vocabulary) == byte_pair.merge_rows(ids, vocabulary)[0]


def test_contaminated_words(spark, docs, empty):
    items = [(1, " ".join(made_up_texts()[3].split()[:25])), (2, "ONE two"), (3, None), (4, ""), (None, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = set()
    for item, text in items:
        words = WORD.findall((text or "").translate(LOWER)) if item else []
        windows |= {tuple(words[i:i + 10]) for i in range(max(1, len(words) - 9)) if words}
    found = by_id(decontamination.contamination(docs, benchmark))
    for i, text in enumerate(made_up_texts()):
        words = WORD.findall((text or "").translate(LOWER))
        hit = {p for w in windows for s in range(len(words) - len(w) + 1)
               if tuple(words[s:s + len(w)]) == w for p in range(s, s + len(w))}
        assert (found[i]["n_words"], found[i]["n_hit"]) == (len(words), len(hit))
    assert any(r["n_hit"] for r in found.values())
    assert decontamination.contamination(empty, benchmark).count() == 0
    assert decontamination.contamination(docs, benchmark.limit(0)).filter("n_hit > 0").count() == 0
    assert decontamination.drop_contaminated(docs, benchmark).columns == docs.columns


def test_near_duplicates(docs, empty):
    sets = {}
    for i, text in enumerate(made_up_texts()):
        words = TOKEN.findall((text or "").translate(LOWER))
        sets[i] = {tuple(words[j:j + 3]) for j in range(max(1, len(words) - 2))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            root[i] = min([root[i], *(root[j] for j in sets if sets[i] and
                           100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]))])
    found = by_id(near_duplicates.near_duplicates(docs.union(docs.limit(3))))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {
        i: (len(sets[i]), root[i]) for i in sets}
    assert near_duplicates.near_duplicates(empty).count() == 0
    kept = near_duplicates.drop_near_duplicates(docs.union(docs.limit(3)))
    assert kept.columns == docs.columns and kept.count() == len(set(root.values()))


def test_near_duplicates_in_groups_larger_than_a_block(spark, monkeypatch):
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(words[:50 + i % 10] + [f"end{i}"]) for i in range(40)] + ["something else entirely"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole = sorted(map(tuple, near_duplicates.near_duplicates(docs).collect()))
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    assert sorted(map(tuple, near_duplicates.near_duplicates(docs).collect())) == whole
    assert {row[2] for row in whole} == {0, 40}
    monkeypatch.setattr(near_duplicates, "BLOCK", 40)
    monkeypatch.setattr(near_duplicates, "PLACE", 8)  # each text now takes seven places
    assert sorted(map(tuple, near_duplicates.near_duplicates(docs).collect())) == whole


def test_repeated_passages(docs, empty):
    first, found = {}, by_id(repeats.remove_repeats(docs))
    for i, text in enumerate(made_up_texts()):
        words = TOKEN.findall(text or "")
        gone = set()
        for s in range(len(words) - 49):
            if first.setdefault(tuple(words[s:s + 50]), i) < i:
                gone |= set(range(s, s + 50))
        kept = " ".join(w for p, w in enumerate(words) if p not in gone)
        assert (found[i]["n_words"], found[i]["n_removed"]) == (len(words), len(gone))
        assert found[i]["kept_sha256"] == hashlib.sha256(kept.encode()).hexdigest()
    assert repeats.remove_repeats(empty).count() == 0


def test_licenses(spark, empty):
    texts = [(1, "Released under the MIT License. Under the MIT license!"), (2, "CC BY-NC"), (3, None), (4, ""),
             (5, "Permission is hereby granted, free of charge, to every single person obtaining a copy of "
                 "this software and associated documentation files"), (6, "mit license")]
    found = by_id(licenses.license_scan(spark.createDataFrame(texts, "doc_id long, text string")))
    assert (found[1]["places"], found[1]["labels"], found[1]["score"]) == ([1, 5], ["mit"], 1.0)
    assert found[2]["phrase_labels"] == ["cc-by-nc"]
    assert (found[5]["phrase_labels"], found[5]["labels"]) == ([], ["mit"])
    assert all(found[i]["labels"] == [] and found[i]["score"] == 0 for i in (3, 4, 6))
    assert licenses.license_scan(empty).count() == 0


def test_notices_of_related_licenses_are_told_apart(spark):
    cc, free = "licensed under a Creative Commons Attribution{} 4.0 International License", (
        "This program is free software: you can redistribute it and/or modify it under the terms of the {}")
    texts = {
        cc.format(""): "cc-by", cc.format("-NonCommercial"): "cc-by-nc", cc.format("-ShareAlike"): "cc-by-sa",
        cc.format("-NoDerivatives"): "cc-by-nd", cc.format("-NonCommercial-ShareAlike"): "cc-by-nc-sa",
        cc.format("-NonCommercial-NoDerivatives"): "cc-by-nc-nd",
        "licensed under the GNU General Public License version 3": "gpl-3",
        "licensed under the GNU General Public License, version 2, or later": "gpl-2",
        "licensed under the GNU General Public License. See version 3 of it": "gpl",
        "licensed under the GNU Lesser General Public License version 3": "lgpl-3",
        "licensed under the GNU Lesser General Public License version 2.1": "lgpl-2.1",
        "licensed under the GNU Affero General Public License version 3": "agpl-3",
        free.format("GNU General Public License"): "gpl", free.format("GNU Lesser General Public License"): "lgpl",
        free.format("Artistic License"): None,
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(licenses.license_scan(rows))
    assert [found[i]["labels"] for i in range(len(texts))] == [[v] if v else [] for v in texts.values()]
    both = " and ".join(t for t, v in texts.items() if v in ("gpl-2", "lgpl-3", "cc-by-sa"))
    found = licenses.license_scan(spark.createDataFrame([(1, both)], "doc_id long, text string")).first()
    assert found["labels"] == ["cc-by-sa", "gpl-2", "lgpl-3"]


def test_weak_credentials_need_their_counterpart(spark):
    # Made-up credentials.
    key, user = "wJa1" * 10, "ASIA" + "Q7" * 8
    assert credentials.find_secrets(f"{key} alone")[1] == []
    assert [s[0] for s in credentials.find_secrets(f"{user} and {key}")[1]] == ["identifier", "secret"]
    assert credentials.find_secrets(f"{user} {'x ' * 200} {key}")[1] == []
    assert [s[0] for s in credentials.find_secrets("Api_Key = 'abcdefgh' token: short")[0]] == ["assign"]
    rows = spark.createDataFrame([(1, f"id AKIA{'Z' * 16}."), (2, None), (3, "")], "doc_id long, text string")
    assert [r["text"] for r in credentials.redact_secrets(rows).orderBy("doc_id").collect()] == [
        "id <access>.", None, ""]
    assert by_id(credentials.scan_secrets(rows))[2]["spans"] == ""


def test_keys_of_any_length_are_linked():
    # Made-up credentials.
    rng = random.Random(9)
    key = lambda n, more="": "aB3" + "".join(rng.choices(string.ascii_letters + string.digits + more, k=n - 3))
    storage, maps, short = key(86, "+/") + "==", "AIza" + key(35, "_-"), key(20)
    host, client = "https://shop.made.up", "0a1b2c3d-1111-2222-3333-444455556666"
    for text, secret in ((f"BlobEndpoint={host}/;AccountKey={storage}", storage), (f"{host} uses {maps}.", maps),
                         (f"{host}/js?key={maps}&v=1", maps), (f"AccountName=madeup;AccountKey={storage};", storage),
                         (f"client {client} with {short}", short)):
        assert secret in [text[a:b] for kind, a, b in credentials.find_secrets(text)[1] if kind == "secret"]
        assert credentials.find_secrets(text.replace(secret, "it"))[1] == []
        assert credentials.find_secrets(secret)[1] == []
    for clean in (f"{host}/d/{maps}/edit", f"{host} has src/main/java/Cart2Order and AbstractCart2OrderFactory",
                  f"client_id={short}", f"{host} integrity='sha384-{key(64)}'"):
        assert credentials.find_secrets(clean)[1] == []


def test_words_that_reveal_a_person(spark, empty):
    # Made-up people and addresses.
    texts = [f"{w} from {w} wrote to zorblatt at z@made.up about {w}" for w in ("tea", "rain", "snow", "wind")]
    texts += [f"people wrote about {w} and went home from work at nine" for w in ("tea", "rain", "snow")] * 9
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None, ""])], "doc_id long, text string")
    found = by_id(personal_data.personal_data(rows))
    start = texts[0].index("zorblatt")
    assert f"remove:{start}:{start + 8}" in found[0]["spans"] and found[0]["n_email"] == 1
    assert all(found[i]["spans"] == "" for i in range(4, len(found)))
    assert "zorblatt" not in personal_data.sanitise(rows).filter("doc_id = 0").first()["text"]
    assert personal_data.personal_data(empty).count() == 0


def test_revealing_words_are_marked_wherever_they_stand(spark):
    # Made-up people and addresses.
    fill = "people wrote about the weather and went home from work at nine "
    texts = [f"{w} zorblatt {w} and {w} 王芳 {w}. {fill * 2} {w} z@made.up {w}. {fill * 2} {w} Zorblatt"
             for w in ("tea", "rain", "snow", "wind")]
    texts += [f"{fill} {w}" for w in ("tea", "rain", "snow", "wind")] * 9
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cleaned = [r["text"] for r in personal_data.sanitise(rows).orderBy("doc_id").collect()]
    assert not any(name in text for text in cleaned for name in ("zorblatt", "Zorblatt", "王芳", "z@made.up"))
    assert cleaned[4:] == texts[4:] and all("weather" in text for text in cleaned)


def test_classifiers_on_held_out_texts(spark, data_dir, empty):
    root = os.path.join(data_dir, "sf0.01")
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    found = language.language_report(spark, root).filter("held_out").join(documents, "doc_id")
    assert found.filter("lang = lang_pred").count() >= 0.97 * found.count()
    labels = spark.read.parquet(f"{root}/labels.parquet")
    found = quality.quality_report(spark, root).filter("held_out").join(labels, "doc_id")
    assert found.filter("quality = predicted").count() >= 0.93 * found.count()
    unlearned = spark.createDataFrame([(1, "text"), (2, None)], "doc_id long, text string")
    assert {r["lang_pred"] for r in language.identify(unlearned, [], None).collect()} == {"und"}
    assert {r["score"] for r in quality.score_quality(unlearned, None).collect()} == {0.5}
