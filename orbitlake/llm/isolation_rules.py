"""Quality rules: fixed limits on counts, then an isolation forest over the shares of a text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitlake.llm.tables import stored
from orbitlake.llm.text_statistics import COUNTS, SHARES, labelled_rows, text_statistics

TREES, LEVELS = 100, 12
#: Good rows that a part of a tree is worth when all of them are in it. Parts worth one row or less aren't divided further.
WORTH = 256
#: Steps between scores 0 and 1 at which the limit can lie.
STEPS = 1 << 16
#: Losing a good document counts as much as keeping so many bad ones.
LOSS = 5
MIN_WORDS, MAX_REPEAT_PERCENT = 20, 30


def expected_depth(rows: np.ndarray) -> np.ndarray:
    """Mean depth at which a random search tree of so many rows ends."""
    n = np.maximum(rows, 2)
    return np.where(rows > 1, 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n, 0)


class IsolationForest:
    """Scores how easily a row is told apart from good rows: near 1 for anomalies, below 0.5 for ordinary rows.

    Trees are cut at random between ``low`` and ``high``, the range of all labelled rows. So a value that no good row has
    is cut off early, even where all good rows are alike. ``weigh`` then takes the number of good rows in every leaf.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray, seed: int = 7):
        chance = np.random.default_rng(seed)
        low, high = (np.repeat(edge[None], TREES, axis=0)[:, None] for edge in (low, high))
        self.features, self.values = [], []
        for _ in range(LEVELS):
            feature = np.argmax(chance.random(low.shape) * (high > low), axis=2)[..., None]
            left, right = (np.take_along_axis(edge, feature, 2) for edge in (low, high))
            value = chance.uniform(left, right)
            self.features.append(feature[..., 0].astype(np.int8)), self.values.append(value[..., 0])
            low, high = np.repeat(low, 2, axis=1), np.repeat(high, 2, axis=1)
            np.put_along_axis(high[:, ::2], feature, value, 2), np.put_along_axis(low[:, 1::2], feature, value, 2)

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of every row (second axis) in each tree."""
        trees, every = np.arange(TREES)[:, None], np.arange(len(rows))
        at = np.zeros((TREES, len(rows)), np.int64)
        for feature, value in zip(self.features, self.values):
            at = 2 * at + (rows[every, feature[trees, at]] >= value[trees, at])
        return at

    def weigh(self, good: np.ndarray) -> None:
        worth = good * (WORTH / good[0].sum())
        self.depth = LEVELS + expected_depth(worth)
        for level in reversed(range(LEVELS)):
            part = worth.reshape(TREES, 1 << level, -1).sum(axis=2)
            self.depth = np.where(np.repeat(part <= 1, 1 << LEVELS - level, axis=1), level, self.depth)

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 2.0 ** (-self.depth[np.arange(TREES)[:, None], self.leaves(rows)].mean(axis=0) / float(expected_depth(np.array(WORTH))))


def calibrate(steps: np.ndarray, good: np.ndarray, bad: np.ndarray, loss: float = LOSS) -> float:
    """The highest score to keep: half-way in the gap where the labelled rows, counted by step, give the least weighted error."""
    order = np.argsort(steps)
    steps, good, bad = steps[order], good[order], bad[order]
    errors = np.append(loss * good.sum(), loss * (good.sum() - np.cumsum(good)) + np.cumsum(bad))
    best = int(np.argmin(errors))
    below, above = np.append(0, steps + 1), np.append(steps, STEPS)
    return float(below[best] + above[best]) / 2 / STEPS


def grow(labelled: DataFrame) -> tuple[IsolationForest | None, float]:
    """The forest and the highest score to keep, from every labelled row; none without good rows."""
    edges = labelled.agg(F.count_if(F.col("label") == 1), *(f(F.get("shares", F.lit(k))) for f in (F.min, F.max) for k in range(len(SHARES)))).first()
    if not edges[0]:
        return None, 1.0
    forest = IsolationForest(*np.array(edges[1:], float).reshape(2, -1))

    def count(batches):
        held = np.zeros(TREES << LEVELS, np.int64)
        for batch in batches:
            if len(batch):
                places = forest.leaves(np.array(batch.column(0).to_pylist())) + (np.arange(TREES)[:, None] << LEVELS)
                held += np.bincount(places.ravel(), minlength=len(held))
        found = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(held[found])], names=["leaf", "n"])

    leaves = labelled.where("label = 1").select("shares").mapInArrow(count, "leaf long, n long").groupBy("leaf").agg(F.sum("n").alias("n")).toArrow()
    good = np.zeros(TREES << LEVELS)
    good[leaves["leaf"].to_numpy()] = leaves["n"].to_numpy()
    forest.weigh(good.reshape(TREES, -1))

    def place(batches):
        for batch in batches:
            if len(batch):
                step = np.minimum(forest.score(np.array(batch.column(0).to_pylist())) * STEPS, STEPS - 1).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(step), batch.column(1)], names=["step", "label"])

    steps = labelled.select("shares", "label").mapInArrow(place, "step long, label int").groupBy("step").agg(
        F.count_if(F.col("label") == 1).alias("good"), F.count_if(F.col("label") == 0).alias("bad")).toArrow()
    return forest, calibrate(*(steps[c].to_numpy() for c in ("step", "good", "bad")))


def judge(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Judge every document by the statistics of its whole text.

    Returns one row per input row: the id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed (under 20 words,
    or over 30 % of the words in repeated 8-word windows), kept and anomaly (the forest's score). All labelled rows
    weigh the forest and set the highest score that is kept.

    Null or blank text has no words and fails. Without good labelled rows, everything that passes the fixed limits
    is kept. Labels are ``labels.quality`` by doc_id; a label that is null counts as none. Other columns are ignored.
    """
    statistics = stored(text_statistics(docs, doc_id, text), "quality-rules")
    forest, limit = grow(labelled_rows(statistics, labels, "quality"))
    names = [doc_id, *COUNTS, "base_failed", "kept", "anomaly"]

    def fn(batches):
        for batch in batches:
            counts = {c: batch.column(c).to_numpy() for c in COUNTS}
            failed = (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"])
            score = np.zeros(len(batch))
            if forest and len(batch):
                score = forest.score(np.array(batch.column("shares").to_pylist()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(failed), pa.array(~failed & (score <= limit)), pa.array(score)], names=names)

    return statistics.mapInArrow(fn, f"`{doc_id}` long, {', '.join(f'{c} long' for c in COUNTS)}, base_failed boolean, kept boolean, anomaly double")
