"""Jobs over the text tables of a data folder: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitlake.llm import decontamination, html_content, isolation_rules, lexicon_bpe, near_duplicates, personal_data, quality_discriminant, repeated_passages, window_packing


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Count and digest the token ids of each document, and digest the text that they decode to."""
    file = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids = lexicon_bpe.encode(_table(spark, data_dir, "documents").select("doc_id", "text"), file).drop("text")
    return lexicon_bpe.decode(ids, file).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics of each document and whether it is kept."""
    return isolation_rules.judge(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")).drop("anomaly")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of each document; a third of the documents, picked by a checksum of the id, is held out from learning."""
    def held_out(doc_id: str):
        return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1

    scores = quality_discriminant.score_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), ~held_out("id"))
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that each document holds."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each kind of personal data in each document, with a digest of the pattern matches and all spans."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.BASE))
    return found.select("doc_id", *map(count, personal_data.BASE), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages that occur more than once."""
    return repeated_passages.remove_repeats(_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each page."""
    texts = html_content.extract_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def packed_sequences(spark: SparkSession, data_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its token ids."""
    file = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = window_packing.pack(_table(spark, data_dir, "documents"), file)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
