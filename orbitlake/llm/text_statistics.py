"""Counts and shares of every whole text, from which quality rules and classifiers judge documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitlake.llm.words import WordHashes, windows

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Shares and means that don't depend on a text's length: symbols, capitals, digits, "!" and "|" by character,
#: sentence marks and distinct words by word, repeated words by word, repeated lines by line, mean and spread of word lengths.
SHARES = ["symbols", "capitals", "digits", "shouts", "bars", "stops", "distinct", "repeats", "dup_lines", "word_length", "word_spread"]

_SPACES = [32, 9, 10, 11, 12, 13]
_SYMBOLS = list(b"#*$%&|<>")


def covered(starts: np.ndarray, width: int, size: int) -> int:
    """How many of ``size`` places lie in a window of ``width`` that begins at one of ``starts``."""
    edges = np.zeros(size + 1, np.int64)
    edges[starts] += 1
    edges[starts + width] -= 1
    return int(np.count_nonzero(np.cumsum(edges)[:size]))


def describe(text: str | None, hashes: WordHashes) -> list[float]:
    """COUNTS, then SHARES, of one text; all are 0 for a null text or one without words."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        symbols = sum(data.count(bytes([b])) for b in _SYMBOLS)
        return [0, 0, symbols, 0, 0, *[0.0] * len(SHARES)]
    by_byte = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    chars = int(by_byte.sum() - by_byte[128:192].sum() - by_byte[_SPACES].sum())
    symbols = int(by_byte[_SYMBOLS].sum())
    lines = [x for x in data.split(b"\n") if x.strip()]
    dup_lines = len(lines) - len(set(lines))
    found = hashes.of(words)
    runs = windows(found, 8)
    _, group, times = np.unique(runs, return_inverse=True, return_counts=True)
    repeats = covered(np.flatnonzero(times[group] > 1), 8, len(words)) if len(runs) else 0
    lengths = np.fromiter(map(len, words), np.float64, len(words))
    return [len(words), chars, symbols, dup_lines, repeats,
            symbols / chars, by_byte[65:91].sum() / chars, by_byte[48:58].sum() / chars, by_byte[33] / chars, by_byte[124] / chars,
            by_byte[[46, 63]].sum() / len(words), len(np.unique(found)) / len(words), repeats / len(words), dup_lines / len(lines),
            lengths.mean(), lengths.std()]


def text_statistics(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The id of each row, COUNTS (long) and ``shares`` (an array in the order of SHARES) of its whole text.

    Words stand between ASCII white space. n_dup_lines counts lines with a word that equal an earlier line;
    n_repeat_words counts words inside any 8-word window that occurs twice or more, its first occurrence included.
    """
    def fn(batches):
        hashes = WordHashes()
        for batch in batches:
            rows = np.array([describe(x, hashes) for x in batch.column(1).to_pylist()]).reshape(-1, len(COUNTS) + len(SHARES))
            counts = [pa.array(c, pa.int64()) for c in rows[:, :len(COUNTS)].T.astype(np.int64)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts, pa.array(list(rows[:, len(COUNTS):]), pa.list_(pa.float64()))],
                                             names=["id", *COUNTS, "shares"])

    return docs.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text")).mapInArrow(
        fn, f"id long, {', '.join(f'{c} long' for c in COUNTS)}, shares array<double>")


def labelled_rows(statistics: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """The shares and label (0 or 1) of every labelled row with words; labels that are null or neither 0 nor 1 teach nothing."""
    known = labels.select(F.col("doc_id").cast("bigint").alias("id"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    return statistics.where("n_words > 0").join(known, "id").select("shares", "label")


def labelled_sample(statistics: DataFrame, labels: DataFrame, label: str, rows: int, condition=None) -> tuple[np.ndarray, np.ndarray]:
    """At most ``rows`` labelled rows, the same ones in every run: a matrix of their shares and their labels (0 or 1).

    Rows without words, and labels that are null or neither 0 nor 1, teach nothing and are left out.
    """
    known = labels.select(F.col("doc_id").cast("bigint").alias("id"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    if condition is not None:
        known = known.where(condition)
    # Rows are picked by the smallest hashes. Of more labels than needed, only the share that can be among them is sorted and sent.
    share = min(1.0, 1.2 * (rows + 1000) / max(known.count(), 1))
    known = known.withColumn("order", F.xxhash64("id")).where(F.col("order") <= min(round(share * 2.0 ** 64) - 2 ** 63, 2 ** 63 - 1))
    picked = (statistics.where("n_words > 0").join(known, "id").select("shares", "label", "order", "id")
              .orderBy("order", "id", "label").limit(rows).collect())
    return np.array([r.shares for r in picked]).reshape(-1, len(SHARES)), np.array([r.label for r in picked], np.int64)
