"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives are."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orbitlake.llm.tables import stored

#: Reference directions, and the rows (about) among which they are picked.
DIRECTIONS, SAMPLED = 16, 1024
#: Rows of one slice and anchors of one group at most (about); a task meets one of each.
SLICE, GROUP = 1 << 16, 1 << 12
#: Pairs whose bounds a task holds at once.
HELD_PAIRS = 1 << 20
#: More than angles can be off by rounding, as a share of the product of the norms.
ROUNDING = 1e-6
EXACT = 2.0 ** 53

SCORED = "anchor_id bigint, positive_id bigint, vec_id bigint, positive_score bigint, score bigint"


def _matrix(column: pa.ChunkedArray | pa.Array, kind=np.float64) -> np.ndarray:
    """Lists as rows of a matrix; shorter ones are filled up with zeros."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(sizes), sizes.max(initial=0)), kind)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _aligned(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))


def spread_directions(rows: np.ndarray, count: int = DIRECTIONS) -> np.ndarray:
    """Up to ``count`` unit vectors among ``rows``, each as far as possible from those before."""
    norms = np.linalg.norm(rows, axis=1)
    units = rows[norms > 0] / norms[norms > 0, None]
    picked: list[int] = []
    nearest = np.full(len(units), -2.0)
    while len(picked) < min(count, len(units)):
        picked.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, units @ units[picked[-1]])
    return units[picked]


def with_angles(vectors: DataFrame, directions: np.ndarray) -> DataFrame:
    """Add each vector's norm and its angles to the directions."""
    def fn(batches):
        for batch in batches:
            rows, towards = _aligned(_matrix(batch.column("vector")), directions)
            norms = np.linalg.norm(rows, axis=1)
            angles = np.arccos(np.clip(rows @ towards.T / np.maximum(norms, 1e-300)[:, None], -1, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(norms), pa.array(list(angles), pa.list_(pa.float64()))], names=[*batch.schema.names, "norm", "angles"])

    return vectors.mapInArrow(fn, "vec_id bigint, label bigint, vector array<bigint>, norm double, angles array<double>")


class Rows:
    """The columns of a table of vectors as arrays, ordered by vec_id; of rows with the same vec_id the first counts."""

    def __init__(self, table: pa.Table):
        self.ids, first = np.unique(table["vec_id"].to_numpy(), return_index=True)
        table = table.take(first)
        self.table, self.labels, self.norms = table, table["label"].to_numpy(), table["norm"].to_numpy()
        self.vectors, angles = _matrix(table["vector"], np.int64), _matrix(table["angles"])
        self.cos, self.sin = np.cos(angles), np.sin(angles)


def score_bounds(a: Rows, part: slice, b: Rows) -> tuple[np.ndarray, np.ndarray]:
    """Integers between which the score of each pair must lie.

    If two vectors are at angles x and y to a direction, the angle between them is at least |x - y| and at most x + y (or what
    is left of a full turn). So each direction gives an interval of their cosine; the narrowest limits of all count.
    """
    low, high = np.full((len(a.ids[part]), len(b.ids)), -1.0), np.ones((len(a.ids[part]), len(b.ids)))
    for k in range(a.cos.shape[1]):
        cos, sin = np.outer(a.cos[part, k], b.cos[:, k]), np.outer(a.sin[part, k], b.sin[:, k])
        np.maximum(low, cos - sin, out=low)
        np.minimum(high, cos + sin, out=high)
    norms = np.outer(a.norms[part], b.norms)
    return np.floor((low - ROUNDING) * norms), np.ceil((high + ROUNDING) * norms)


def _scores(a: np.ndarray, b: np.ndarray, exact: bool) -> np.ndarray:
    """Inner products of integer rows; doubles hold them exactly as long as no product of norms reaches 2 to the power of 53."""
    a, b = _aligned(a, b)
    return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64) if exact else a @ b.T


def _first(scores: np.ndarray, among: np.ndarray, count: int) -> np.ndarray:
    """The places in ``among`` (ascending) with the highest scores; the smaller place wins a tie."""
    if len(among) > count:
        found = scores[among]
        among = among[found >= np.partition(found, -count)[-count]]
    return among[np.argsort(-scores[among], kind="stable")][:count]


def _parts(anchors: Rows, rows: Rows) -> Iterator[slice]:
    step = max(1, HELD_PAIRS // max(1, len(rows.ids)))
    return (slice(k, k + step) for k in range(0, len(anchors.ids), step))


def _nearest(anchors: Rows, rows: Rows, count: int) -> Iterator[tuple]:
    """Each anchor's ``count`` best rows of its own label: only rows are scored that may pass the lower limits of ``count`` others."""
    exact = anchors.norms.max() * rows.norms.max() < EXACT
    for part in _parts(anchors, rows):
        low, high = score_bounds(anchors, part, rows)
        other = (anchors.labels[part, None] != rows.labels) | (anchors.ids[part, None] == rows.ids)
        low[other], high[other] = -np.inf, -np.inf
        if len(rows.ids) > count:
            open_pairs = ~other & (high >= np.partition(low, -count, axis=1)[:, -count, None])
        else:
            open_pairs = ~other
        scored = np.flatnonzero(open_pairs.any(axis=0))
        scores = _scores(anchors.vectors[part], rows.vectors[scored], exact)
        for k, anchor in enumerate(anchors.ids[part]):
            for i in _first(scores[k], np.flatnonzero(open_pairs[k, scored]), count):
                yield anchor, None, rows.ids[scored[i]], None, scores[k, i]


def _negatives(anchors: Rows, rows: Rows, count: int, least: int, most: int) -> Iterator[tuple]:
    """For each anchor and positive, the ``count`` best rows of other labels within ``least`` to ``most`` percent of the positive's score."""
    exact = anchors.norms.max() * rows.norms.max() < EXACT
    positives = [[(p["vec_id"], p["score"], -(-least * p["score"] // 100), most * p["score"] // 100) for p in x] for x in anchors.table["positives"].to_pylist()]
    lowest, highest = (np.array([f((p[k] for p in x), default=d) for x in positives], np.float64) for f, k, d in ((min, 2, np.inf), (max, 3, -np.inf)))
    for part in _parts(anchors, rows):
        low, high = score_bounds(anchors, part, rows)
        open_pairs = (anchors.labels[part, None] != rows.labels) & (high >= lowest[part, None]) & (low <= highest[part, None])
        scored = np.flatnonzero(open_pairs.any(axis=0))
        scores = _scores(anchors.vectors[part], rows.vectors[scored], exact)
        other = anchors.labels[part, None] != rows.labels[scored]
        for k, anchor in enumerate(anchors.ids[part]):
            for positive, score, smallest, largest in positives[part][k]:
                within = np.flatnonzero(other[k] & (scores[k] >= smallest) & (scores[k] <= largest))
                for i in _first(scores[k], within, count):
                    yield anchor, positive, rows.ids[scored[i]], score, scores[k, i]


def _meet(anchors: DataFrame, rows: DataFrame, groups: int, slices: int, search, *limits: int) -> DataFrame:
    """``search`` over every group of anchors and slice of rows."""
    kinds = pa.schema([(c.split()[0], pa.int64()) for c in SCORED.split(", ")])

    def fn(left: pa.Table, right: pa.Table) -> pa.Table:
        found = search(Rows(left), Rows(right), *limits) if len(left) and len(right) else ()
        columns = list(zip(*found)) or [[]] * len(kinds)
        return pa.table([pa.array(c, pa.int64()) for c in columns], schema=kinds)

    def dealt(df: DataFrame, own: str, own_count: int, other: str, other_count: int):
        keyed = df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_count)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_count - 1))))
        return keyed.repartition(groups * slices, "group", "slice").groupBy("group", "slice")

    return dealt(anchors, "group", groups, "slice", slices).cogroup(dealt(rows, "slice", slices, "group", groups)).applyInArrow(fn, SCORED)


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   least: int = 30, most: int = 90, scale: int = 256) -> DataFrame:
    """For each anchor and each of its nearest ``positives``, the best ``negatives`` whose score is ``least`` to ``most`` percent of the positive's.

    Takes vec_id, label and embedding. Rows with a null id, label, vector or component, or one that isn't finite, take no part. A component x
    becomes floor(scale * x); a row's score is its inner product with the anchor, an exact integer, whose absolute value must fit a long. Higher
    scores come first, then smaller ids. Positives have the anchor's label, negatives another one. If fewer rows fit, all are returned;
    an anchor without positives gives none. Vectors of unequal length are compared as if zeros followed; repeated ids count once. Other columns are ignored.

    Every row's angles to a few reference directions are stored. They bound the score of each pair, and only rows whose
    bounds meet what an anchor looks for are scored. The result doesn't depend on the directions. All anchors meet
    all rows in blocks of bounded size; tasks return their best rows only.
    """
    spark = vectors.sparkSession
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & usable).select(
        F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
    total, asking = whole.agg(F.count(F.lit(1)), F.count(F.when(is_anchor, 1))).first()
    sample = whole.where(F.pmod(F.xxhash64("vec_id"), F.lit(-(-total // SAMPLED) or 1)) == 0).select("vec_id", "vector").toArrow().sort_by("vec_id")
    rows = stored(with_angles(whole, spread_directions(_matrix(sample["vector"]))), "hard-negatives")
    groups, slices = max(1, -(-asking // GROUP)), max(2 * spark.sparkContext.defaultParallelism, -(-total // SLICE))
    # Columns of their own: a cogroup drops those that both of its sides share.
    anchors = rows.where(is_anchor).select(*(F.col(c).alias(c) for c in rows.columns))

    near = _meet(anchors, rows, groups, slices, _nearest, positives)
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    near = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives)
    wanted = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    asked = stored(anchors.join(wanted, "vec_id"), "hard-negatives")

    hard = _meet(asked, rows, groups, slices, _negatives, negatives, least, most)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return hard.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
