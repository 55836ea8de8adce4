"""Near-duplicate documents by banded MinHash, verified with odd sketches and then on the full shingle sets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitlake.llm.tables import row_groups, stored
from orbitlake.llm.words import MIX, WordHashes, mix, shingles, split_words
from orbitlake.operators.components import connected_components

SAMPLES = 192
#: Highest probability that two sets which are just similar enough share no band.
MISSED = 1e-6
SKETCH_BITS = 512
#: Members of one bucket that a task compares with each other; larger buckets are compared block by block.
BLOCK = 2000

_FACTORS = np.random.default_rng(11).integers(0, 2**31, SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SLOTS = np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)
_POPCOUNT = np.array([bin(x).count("1") for x in range(65536)], dtype=np.uint8)


def minhash(values: np.ndarray) -> np.ndarray:
    """SAMPLES minima of the shingle hashes, each under a multiplication of its own."""
    low = mix(values).astype(np.uint32)
    best = np.full(SAMPLES, 2**32 - 1, np.uint32)
    for k in range(0, len(low), 4096):
        np.minimum(best, np.multiply.outer(_FACTORS, low[k:k + 4096]).min(axis=1), out=best)
    return best


def odd_sketch(samples: np.ndarray) -> bytes:
    """A bitmap with the parity of how many samples fall on each bit."""
    places = (mix(_SLOTS | samples) % np.uint64(SKETCH_BITS)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=SKETCH_BITS) & 1).tobytes()


def estimated_similarity(differing_bits: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the population count of the XOR of two sketches."""
    left = np.maximum(1 - 2 * differing_bits / SKETCH_BITS, 1e-9)
    return 1 + SKETCH_BITS / (4 * SAMPLES) * np.log(left)


def margin(similarity: float) -> float:
    """5.4 standard deviations of the sketch's estimate for two sets of this similarity: those of the samples and of the bits they fall on."""
    differing = 2 * SAMPLES * (1 - similarity)
    left = np.exp(-2 * differing / SKETCH_BITS)
    bits = SKETCH_BITS / 4 * (1 - left ** 2) - differing * left ** 2
    return float(5.4 * np.sqrt(similarity * (1 - similarity) / SAMPLES + bits / (2 * SAMPLES * left) ** 2))


def band_rows(similarity: float) -> int:
    """The most samples a band can have if sets of this similarity are to miss each other no more often than MISSED."""
    return max((r for r in range(1, 13) if (1 - similarity ** r) ** (SAMPLES // r) <= MISSED), default=1)


def band_keys(samples: np.ndarray, rows: int) -> np.ndarray:
    bands = len(samples) // rows
    keys = np.arange(bands, dtype=np.uint64) + np.uint64(1)
    for column in samples[:bands * rows].astype(np.uint64).reshape(bands, rows).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def signatures(docs: DataFrame, doc_id: str, text: str, rows: int) -> DataFrame:
    """Per row: id, n_shingles, a 128-bit digest of the shingle set, keys of bands of ``rows`` samples and the odd sketch."""
    def fn(batches):
        cache = WordHashes()
        for batch in batches:
            out = []
            for key, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = shingles(cache.of(split_words(body, lower=True)))
                if len(found) == 0:
                    own = mix(np.array([key or 0], np.int64).view(np.uint64)).view(np.int64)[0]
                    out.append((key, 0, own, 0, [], b""))
                    continue
                digest = [np.bitwise_xor.reduce(found), np.add.reduce(mix(found))]
                samples = minhash(found)
                out.append((key, len(found), *np.array(digest, np.uint64).view(np.int64), band_keys(samples, rows), odd_sketch(samples)))
            cols = list(zip(*out)) if out else [[]] * 6
            kinds = [pa.int64()] * 4 + [pa.list_(pa.int64()), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(cols, kinds)],
                                             names=["id", "n_shingles", "d1", "d2", "bands", "sketch"])

    return docs.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text")).mapInArrow(
        fn, "id long, n_shingles long, d1 long, d2 long, bands array<long>, sketch binary")


def _in_blocks(members: DataFrame) -> DataFrame:
    """Give each (bucket, id) a ``block`` to be compared in.

    A bucket of more than BLOCK members is dealt into parts, and each pair of parts is a block: all
    members still meet each other, while no task holds more than about two parts.
    """
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / BLOCK)
    own = F.pmod(F.xxhash64("id"), "parts")
    meets = F.explode(F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1),
                                  lambda other: F.xxhash64("bucket", F.least(own, other), F.greatest(own, other))))
    return members.join(sizes, "bucket").withColumn("parts", parts).select(meets.alias("block"), *[c for c in members.columns if c != "bucket"])


def _likely(similarity: float):
    """Keep the members of a block whose sketch comes close to that of another member.

    The block is renamed after those members: the same few documents, which mostly meet in many bands, are then one block.
    """
    limit = similarity - margin(similarity)

    def fn(batches):
        for rows in row_groups(batches, "block"):
            if len(rows) < 2:
                continue
            bits = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint16).reshape(len(rows), -1)
            near = np.zeros(len(rows), bool)
            for k in range(len(rows) - 1):
                apart = _POPCOUNT[bits[k + 1:] ^ bits[k]].sum(axis=1, dtype=np.int64)
                close = estimated_similarity(apart) >= limit
                if close.any():
                    near[k] = True
                    near[k + 1:] |= close
            if near.any():
                ids = np.sort(rows["id"].to_numpy()[near])
                group = np.full(len(ids), np.bitwise_xor.reduce(mix(ids.view(np.uint64) + MIX)) ^ np.uint64(len(ids))).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(group), pa.array(ids)], names=["block", "id"])
    return fn


def _root(parents: list[int], node: int) -> int:
    while parents[node] != node:
        parents[node] = parents[parents[node]]
        node = parents[node]
    return node


def linked(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Confirmed links between sets, enough to connect all that are connected.

    Two sets link if 100 * intersection >= percent * union. Each set is held against all later ones that
    it isn't connected with yet.
    """
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    mark = np.zeros(codes.max() + 1, np.int64)
    parents, links = list(range(len(sets))), []
    for k in range(len(sets) - 1):
        mine = codes[starts[k]:starts[k + 1]]
        mark[mine] = 1
        common = np.add.reduceat(mark[codes[starts[k + 1]:]], starts[k + 1:-1] - starts[k + 1])
        mark[mine] = 0
        for other in (100 * common >= percent * (sizes[k] + sizes[k + 1:] - common)).nonzero()[0] + k + 1:
            a, b = _root(parents, k), _root(parents, int(other))
            if a != b:
                parents[max(a, b)] = min(a, b)
                links.append((k, int(other)))
    return links


def _confirmed(percent: int):
    def fn(batches):
        for rows in row_groups(batches, "block"):
            if len(rows) < 2:
                continue
            ids = rows["id"].to_pylist()
            found = linked([np.frombuffer(s, np.uint64) for s in rows["found"].to_pylist()], percent)
            yield pa.RecordBatch.from_arrays([pa.array([ids[a] for a, _ in found], pa.int64()), pa.array([ids[b] for _, b in found], pa.int64())], names=["u", "v"])
    return fn


def _shingle_sets(docs: DataFrame) -> DataFrame:
    def fn(batches):
        cache = WordHashes()
        for batch in batches:
            found = [shingles(cache.of(split_words(x, lower=True))).tobytes() for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["id", "found"])
    return docs.mapInArrow(fn, "id long, found binary")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 85) -> DataFrame:
    """Group documents whose sets of 5-word shingles (A-Z lower-cased) overlap by ``percent`` or more.

    Returns one row per input row: the id, n_shingles, component_id (smallest id reachable over links) and kept
    (the id is that smallest one). Documents with equal sets are first folded into one, so
    copies cost one row however many there are. The others meet in MinHash bands; the odd sketches
    drop chance meetings, and what is left is confirmed on the full sets. The bands are as wide as ``percent`` allows:
    a link of exactly 85 or 80 % meets in none of them with a probability of about 3 in 10 million.

    Null or blank text has no shingles and is linked with nothing. A text of fewer than 5 words is one shingle.
    A row without an id is never linked: its component_id is null and it is kept. Rows that share an id share its
    component. Other columns are ignored.
    """
    rows = stored(signatures(docs, doc_id, text, band_rows(percent / 100)), "near-duplicates")
    sets = rows.where("n_shingles > 0 and id is not null").groupBy("n_shingles", "d1", "d2").agg(
        F.min_by(F.struct("id", "bands", "sketch"), "id").alias("one"))
    members = sets.select(F.explode("one.bands").alias("bucket"), F.col("one.id").alias("id"))
    blocks = stored(_in_blocks(members), "near-duplicates").join(sets.select("one.id", "one.sketch"), "id")
    likely = stored(blocks.repartition("block").sortWithinPartitions("block").mapInArrow(
        _likely(percent / 100), "block long, id long").distinct(), "near-duplicates")
    texts = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text"))
    # Written first, so that Spark knows how small the table is and needn't shuffle the texts if it can be broadcast.
    wanted = stored(likely.select("id").distinct(), "near-duplicates")
    full = _shingle_sets(texts.join(wanted, "id", "left_semi")).dropDuplicates(["id"])
    links = likely.join(full, "id").repartition("block").sortWithinPartitions("block").mapInArrow(_confirmed(percent), "u long, v long")
    groups = connected_components(links)
    classes = (sets.select("n_shingles", "d1", "d2", F.col("one.id").alias("node")).join(groups, "node", "left")
               .select("n_shingles", "d1", "d2", F.coalesce("component", "node").alias("component_id")))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return (rows.select("id", "n_shingles", "d1", "d2").join(classes, ["n_shingles", "d1", "d2"], "left")
            .select(F.col("id").alias(doc_id), "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")))
