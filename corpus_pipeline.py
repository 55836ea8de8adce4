"""Turns raw documents into token ids for training: rules, near-duplicates, benchmark leaks, personal data, encoding."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitlake.llm import decontamination, isolation_rules, lexicon_bpe, near_duplicates, personal_data
from orbitlake.llm.tables import stored


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without those whose doc_id is in ``dropped``; a document without an id stays.

    The ids are written first: Spark then knows their size, and shuffles the texts only if it can't broadcast the ids.
    """
    ids = stored(dropped.select("doc_id").distinct(), "corpus-pipeline")
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the fixed limits or the isolation forest."""
    judged = isolation_rules.judge(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return _without(docs, judged.where("not kept"))


def near_deduplication(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group whose 5-word shingles overlap by 80 % or more."""
    return _without(docs, near_duplicates.near_duplicates(docs, percent=80).where("not kept"))


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return _without(docs, decontamination.find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def personal_data_removal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data and secrets by their kind, and count the characters anew."""
    clean = personal_data.find_personal_data(docs).withColumn("text", personal_data.redact(F.col("text"), F.col("spans")))
    return clean.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def encoding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the packed token ids of each text and their number."""
    encoded = lexicon_bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("bigint"))


STAGES = [
    ("quality rules", quality_rules),
    ("near-deduplication", near_deduplication),
    ("benchmark decontamination", benchmark_decontamination),
    ("personal data", personal_data_removal),
    ("encoding", encoding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each stage's result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "corpus-pipeline")
    return docs
