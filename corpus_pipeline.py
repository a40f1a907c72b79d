"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes the documents that its predecessor kept.  All but the last
return documents with their columns unchanged; the last returns their tokens.

Null and empty texts and texts without a letter leave at the first stage, and
rows that repeat a document at the second.  Very long texts pass whole.  An empty
table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from winback.llm.byte_pair import default_ranks, encode_texts
from winback.llm.credentials import redact_secrets
from winback.llm.decontamination import drop_contaminated
from winback.llm.language import keep_identified
from winback.llm.near_duplicates import drop_near_duplicates
from winback.sources.sinks import fresh_folder
from winback.sources.tables import table_path


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: those with a null text or without a letter."""
    return keep_identified(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one row of each document."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark table in ``sf_dir``; null items have none."""
    return drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by their kind; every document stays."""
    return redact_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts as token ids, one row for each document."""
    return encode_texts(docs, default_ranks(), with_ids=True)


STAGES = [
    ("language", identify_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("credentials", redact_credentials),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage's result is written and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = fresh_folder(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
