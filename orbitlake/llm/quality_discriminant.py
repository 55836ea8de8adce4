"""Quality classifier: regularised quadratic discriminant analysis over the shares of a text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitlake.llm.text_statistics import labelled_sample, text_statistics
from orbitlake.llm.tables import stored

#: Labelled rows to learn from, at most.
LABELLED_ROWS = 50_000
#: Weight of the common covariance, and of its mean variance, in each class's own covariance.
POOLED, SPHERICAL = 0.1, 0.01
#: Variance that every direction has at least, even if all labelled rows of a class are copies.
LEAST_VARIANCE = 1e-6


class Discriminant:
    """Two Gaussian classes; a score is the share of class 1 in the densities at a row."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        self.centre, self.spread = rows.mean(axis=0), rows.std(axis=0) + 1e-9
        x = self.transform(rows)
        common = sum((labels == c).mean() * np.cov(x[labels == c], rowvar=False) for c in (0, 1))
        self.classes = []
        for c in (0, 1):
            own = np.cov(x[labels == c], rowvar=False)
            mixed = (1 - POOLED) * own + POOLED * common
            mixed = (1 - SPHERICAL) * mixed + (SPHERICAL * np.trace(mixed) / len(mixed) + LEAST_VARIANCE) * np.eye(len(mixed))
            factor = np.linalg.cholesky(mixed)
            prior = np.log((labels == c).mean()) - np.log(np.diag(factor)).sum()
            self.classes.append((x[labels == c].mean(axis=0), np.linalg.inv(factor), prior))

    def transform(self, rows: np.ndarray) -> np.ndarray:
        """Standardised shares, with far-off values drawn in."""
        return np.arcsinh((rows - self.centre) / self.spread)

    def score(self, rows: np.ndarray) -> np.ndarray:
        x = self.transform(rows)
        bad, good = (prior - 0.5 * (((x - mean) @ whiten.T) ** 2).sum(axis=1) for mean, whiten, prior in self.classes)
        return 1 / (1 + np.exp(np.clip(bad - good, -500, 500)))


def score_quality(docs: DataFrame, labels: DataFrame, learn_from=None, doc_id: str = "doc_id", text: str = "text", labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """Score how likely each whole text is to be labelled good (``labels.quality`` = 1).

    ``learn_from`` is a condition on ``id`` that picks the labelled rows to learn from; at most ``labelled_rows`` of them are
    used. Returns one row per input row: the id, score (0 to 1) and predicted (1 if score >= 0.5, else 0).

    A null or blank text scores 0, having nothing to learn from. If either class has fewer than two labelled rows,
    every other text scores 0.5. Other columns are ignored.
    """
    statistics = stored(text_statistics(docs, doc_id, text).select("id", "n_words", "shares"), "quality-scores")
    shares, known = labelled_sample(statistics, labels, "quality", labelled_rows, learn_from)
    model = Discriminant(shares, known) if min((known == 0).sum(), (known == 1).sum()) > 1 else None

    def fn(batches):
        for batch in batches:
            score = np.full(len(batch), 0.5)
            if model and len(batch):
                score = model.score(np.array(batch.column("shares").to_pylist()))
            score[batch.column("n_words").to_numpy() == 0] = 0.0
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(score)], names=[doc_id, "score"])

    return statistics.mapInArrow(fn, f"`{doc_id}` long, score double").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
