"""License notices in documents.

Every run of ``GRAM`` words of a document is looked up among the runs of the
license templates.  A match votes for the diagonal (document position minus
template position) on which the template would lie.  A diagonal that holds all
runs of a phrase is a place of that phrase.  For longer notices, neighbouring
diagonals are merged, so inserted or missing words do not break a match, and
the merged span must cover most of the template.  Notices of related licenses
share most of their words, so the label comes from the name that stands in the
span; a span that names no license of its template's family does not count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from winback.llm.words import shingle, word_positions, words
from winback.sources.tables import table_path

GRAM = 3
#: Words by which neighbouring diagonals of one notice may differ.
SLACK = 5
#: Share of a notice's runs that must occur.
COVERAGE = 0.6

#: Phrases that name a license, with its label.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

FREE_SOFTWARE = "this program is free software you can redistribute it and or modify it under the terms of the "

#: Opening sentences of license notices, with the family of licenses that use them.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this "
            "software and associated documentation files"),
    ("apache", "licensed under the apache license version 2 0 you may not use this file except "
               "in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are "
            "permitted provided that the following conditions are met"),
    *(("gnu", f"licensed under the gnu {name} version {version}") for name, version in (
        ("general public license", "3"), ("general public license", "2"),
        ("lesser general public license", "3"), ("lesser general public license", "2 1"),
        ("affero general public license", "3"))),
    *(("gnu", f"{FREE_SOFTWARE}gnu {name}general public license") for name in ("", "lesser ", "affero ")),
    *(("cc", f"licensed under a creative commons attribution {terms}4 0 international license") for terms in (
        "", "noncommercial ", "sharealike ", "noderivatives ", "noncommercial sharealike ",
        "noncommercial noderivatives ")),
)

GNU = "general public licen[cs]e"
VERSION = "(version |v)"
NC, SA, ND = " non ?commercial", " share ?alike", " no ?deriv"
#: Where the name of a license begins in a notice.
NAME = f"((affero |lesser |library )?{GNU}|attribution|apache licen[cs]e|copy of).*"
#: Labels of each family with the words with which the name begins; the first that fits counts.
NAMES = (
    ("mit", "ofl", "copy of the font software"),
    ("mit", "mit", ""),
    ("bsd", "bsd", ""),
    ("apache", "apache-1.1", rf"apache licen[cs]e {VERSION}?1 1\b"),
    ("apache", "apache-1", rf"apache licen[cs]e {VERSION}?1\b"),
    ("apache", "apache-2", "apache licen[cs]e"),
    ("gnu", "agpl-3", rf"affero {GNU} {VERSION}3\b"),
    ("gnu", "agpl", f"affero {GNU}"),
    ("gnu", "lgpl-3", rf"lesser {GNU} {VERSION}3\b"),
    ("gnu", "lgpl-2.1", rf"lesser {GNU} {VERSION}2 1\b"),
    ("gnu", "lgpl-2", rf"(lesser|library) {GNU} {VERSION}2\b"),
    ("gnu", "lgpl", f"(lesser|library) {GNU}"),
    ("gnu", "gpl-3", rf"{GNU} {VERSION}3\b"),
    ("gnu", "gpl-2", rf"{GNU} {VERSION}2\b"),
    ("gnu", "gpl", GNU),
    ("cc", "cc-by-nc-sa", f"attribution{NC}{SA}"),
    ("cc", "cc-by-nc-nd", f"attribution{NC}{ND}"),
    ("cc", "cc-by-nc", f"attribution{NC}"),
    ("cc", "cc-by-sa", f"attribution{SA}"),
    ("cc", "cc-by-nd", f"attribution{ND}"),
    ("cc", "cc-by", "attribution"),
)


def template_grams(spark: SparkSession) -> DataFrame:
    """(key, template, label, phrase, grams, at, gram) for each run of words of each template."""
    rows = [(i, label, i < len(PHRASES), text) for i, (label, text) in enumerate(PHRASES + NOTICES)]
    table = spark.createDataFrame(rows, "template int, label string, phrase boolean, text string")
    return (table.withColumn("w", words(F.col("text")))
            .withColumn("grams", F.size("w") - GRAM + 1)
            .withColumn("at", F.explode(F.sequence(F.lit(0), F.col("grams") - 1)))
            .select(shingle("w", "at", GRAM).alias("key"), "template", "label", "phrase", "grams",
                    "at", F.slice("w", F.col("at") + 1, GRAM).alias("gram")))


def named_license(family: Column, text: Column) -> Column:
    """Label of the license of ``family`` that ``text`` names; null if it names none."""
    found = F.regexp_extract(text, NAME, 0)
    return F.coalesce(*(F.when((family == kin) & found.rlike(f"^{name}"), F.lit(label)) for kin, label, name in NAMES))


def license_votes(docs: DataFrame) -> DataFrame:
    """Votes per document, template and diagonal; one row without template for each document."""
    every_doc = docs.sparkSession.createDataFrame([(0, [])], "key long, gram array<string>")
    grams = template_grams(docs.sparkSession).unionByName(every_doc, allowMissingColumns=True)
    in_text = F.col("position") >= 0
    return (word_positions(docs)
            .withColumn("key", F.when(in_text, shingle("tokens", "position", GRAM)).otherwise(F.lit(0)))
            .join(F.broadcast(grams), "key")
            .filter(F.when(in_text, F.slice("tokens", F.col("position") + 1, GRAM) == F.col("gram"))
                    .otherwise(F.size("gram") == 0))
            .groupBy("doc_id", "template", (F.col("position") - F.col("at")).alias("diagonal"))
            .agg(F.max("n_words").alias("n_words"), F.first("label").alias("label"),
                 F.first("phrase").alias("phrase"), F.first("grams").alias("grams"),
                 F.collect_set("at").alias("at"),
                 F.min(F.struct("position", F.slice("tokens", F.col("position") + 1, 2 * (F.col("grams") + GRAM))
                                .alias("words"))).alias("start")))


def license_scan(docs: DataFrame) -> DataFrame:
    """Licenses named in each document: one row per ``doc_id``.

    Returns doc_id, n_words, places (starting words of license phrases, in
    order), phrase_labels, labels (those of notices too) and score (the best
    template coverage, 0 to 1).  Null or empty texts have no words and no
    labels; rows that repeat a doc_id count as one document.  Other columns are
    ignored.
    """
    votes = license_votes(docs)
    order = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > SLACK, F.lit(True))
    merged = (votes.withColumn("apart", apart.cast("int"))
              .withColumn("span", F.sum("apart").over(order))
              .groupBy("doc_id", "template", "span")
              .agg(F.max("n_words").alias("n_words"), F.first("label").alias("label"),
                   F.first("phrase").alias("phrase"), F.array_join(F.min("start")["words"], " ").alias("text"),
                   F.collect_list(F.when(F.size("at") == F.col("grams"), F.col("diagonal"))).alias("whole"),
                   (F.size(F.array_distinct(F.flatten(F.collect_list("at"))))
                    / F.first("grams")).alias("coverage"))
              .withColumn("label", F.when(F.col("phrase"), F.col("label"))
                          .otherwise(named_license(F.col("label"), F.col("text")))))
    named = F.col("phrase") & (F.size("whole") > 0)
    noticed = ~F.col("phrase") & (F.col("coverage") >= COVERAGE) & F.col("label").isNotNull()
    sorted_set = lambda c: F.array_sort(F.collect_set(c))
    return (merged.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list(F.when(named, F.col("whole"))))).alias("places"),
        sorted_set(F.when(named, F.col("label"))).alias("phrase_labels"),
        sorted_set(F.when(named | noticed, F.col("label"))).alias("labels"),
        F.coalesce(F.max(F.when(named, F.lit(1.0)).when(noticed, F.col("coverage"))),
                   F.lit(0.0)).alias("score")))


def license_report(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in every document of ``root``."""
    found = license_scan(spark.read.parquet(table_path(root, "documents")))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"),
        F.concat_ws(",", "phrase_labels").alias("base_labels"),
        F.concat_ws(",", "labels").alias("labels"), "score")
