"""URL filters: exact membership in lists of hosts and path prefixes by a cascade of Bloom filters."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitlake.llm.tables import stored

#: Share of foreign keys that a level lets through, which the next level then encodes.
FALSE_POSITIVES = 0.02
HASHES = math.ceil(-math.log2(FALSE_POSITIVES))
#: A cascade is broadcast: lists of more keys, or about 130 MB of filters, are refused. Split such a list and judge by its parts.
MAX_KEYS = 100_000_000


@dataclass
class Level:
    """A Bloom filter of 64-bit keys. The two halves of a key make all of its hashes."""

    size: int
    words: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame, count: int, depth: int) -> Level:
        # Each level has a size of its own, so that two keys that share all bits in one level are told apart in another.
        size = max(64, math.ceil(-count * math.log(FALSE_POSITIVES) / math.log(2) ** 2)) + 37 * depth
        bits = F.explode(F.array(*[F.expr(f"((key & 2147483647) + {k} * (shiftright(key, 31) & 2147483647)) % {size}") for k in range(HASHES)]))
        found = keys.select(bits.alias("bit")).groupBy(F.expr("bit div 32").alias("word")).agg(
            F.expr("bit_or(shiftleft(1L, cast(bit % 32 as int)))").alias("value")).toArrow()
        words = np.zeros(size // 32 + 1, np.int64)
        words[found["word"].to_numpy()] = found["value"].to_numpy()
        return cls(size, words)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        found = np.ones(len(keys), bool)
        for k in range(HASHES):
            bit = ((keys & 2147483647) + k * ((keys >> 31) & 2147483647)) % self.size
            found &= (self.words[bit // 32] >> (bit % 32)) & 1 == 1
        return found


def members(levels: list[Level], keys: np.ndarray) -> np.ndarray:
    """Which keys are listed: a key is decided by the first level that doesn't hold it, or by the last one."""
    listed, open_keys = np.zeros(len(keys), bool), np.arange(len(keys))
    for depth, level in enumerate(levels):
        held = level.holds(keys[open_keys])
        listed[open_keys[~held]] = depth % 2 == 1
        open_keys = open_keys[held]
    listed[open_keys] = len(levels) % 2 == 1
    return listed


def build_cascade(universe: DataFrame, listed: DataFrame) -> list[Level]:
    """Encode ``listed`` exactly with respect to ``universe``; both are tables of distinct 64-bit ``key``s.

    The first level holds the listed keys, the second those foreign keys that pass the first, the third those listed keys that
    pass the second, and so on until none passes. Foreign keys are only read, not moved.
    """
    def passing(keys: DataFrame, level: Level) -> DataFrame:
        def fn(batches):
            for batch in batches:
                yield batch.filter(pa.array(level.holds(batch.column("key").to_numpy())))
        return stored(keys.mapInArrow(fn, "key long"), "filter-cascade")

    levels: list[Level] = []
    inside, outside = listed, universe.join(listed, "key", "left_anti")
    while count := inside.count():
        if count > MAX_KEYS:
            raise ValueError(f"{count} listed keys are more than a cascade takes ({MAX_KEYS})")
        levels.append(Level.of(inside, count, len(levels)))
        inside, outside = passing(outside, levels[-1]), inside
    return levels


def host_of(url: Column) -> Column:
    """What follows the first "://", up to "/", "?", "#" or the end, with A-Z lower-cased; empty if the url is null or has no "://"."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to "?", "#" or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _labels(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def judge_urls(pages: DataFrame, rules: DataFrame, blocked_hosts: DataFrame, page_id: str = "page_id", url: str = "url") -> DataFrame:
    """Allow or block every url by ``rules`` (host, path, verdict) and, where none fits, by ``blocked_hosts`` (host).

    A rule fits its host and all subdomains of it if the url's path starts with the rule's path; the longest rule wins, and on a tie block. A
    blocked host blocks its subdomains too. Each url is cut into the keys that could be listed: one for each pair of label count and
    path length that any rule has. The distinct keys of all urls are the universe for which the cascades are exact, so urls are
    judged without joining them with the lists.

    Returns page_id, host, path, rule (host and path; null if none fits) and verdict, one row per input row. A null url, or one
    without "://", has an empty host and path and is allowed. Empty lists allow everything.
    """
    lists = (rules.select("host", "path", "verdict").union(blocked_hosts.select("host", F.lit("").alias("path"), F.lit("listed").alias("verdict")))
             .where("host <> '' and path is not null").withColumns({"labels": _labels(F.col("host")), "chars": F.length("path")}).distinct())
    key = F.xxhash64("host", "path")
    # Distinct lengths, not rules: a few hundred at most, as labels and path lengths are bounded by what a url can hold.
    shapes = sorted(tuple(r) for r in lists.select("labels", "chars").distinct().collect())
    parsed = pages.select(F.col(page_id).alias("page_id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    if not shapes:
        return parsed.select(F.col("page_id").alias(page_id), "host", "path", F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict"))

    def candidate(labels: int, chars: int) -> Column:
        host, path = F.substring_index("host", ".", -labels), F.substring("path", 1, chars)
        return F.when((_labels(F.col("host")) >= labels) & (F.length("path") >= chars), F.struct(
            F.xxhash64(host, path).alias("key"), F.concat(host, path).alias("name")))

    asked = parsed.withColumn("candidates", F.filter(F.array(*[candidate(*s) for s in shapes]), lambda c: c.isNotNull()))
    universe = stored(asked.select(F.explode("candidates.key").alias("key")).distinct(), "filter-cascade")
    cascades = {v: build_cascade(universe, stored(lists.where(F.col("verdict") == v).select(key.alias("key")).distinct(), "filter-cascade")) for v in ("allow", "block", "listed")}
    shared = pages.sparkSession.sparkContext.broadcast(cascades)

    def fn(batches):
        for batch in batches:
            found = batch.column("candidates")
            flat, owner = found.flatten(), np.repeat(np.arange(len(batch)), found.value_lengths().fill_null(0).to_numpy())
            keys, names = flat.field("key").to_numpy(), flat.field("name").to_pylist()
            held = {v: members(levels, keys) for v, levels in shared.value.items()}
            best: dict[int, tuple] = {}
            for k in np.flatnonzero(held["allow"] | held["block"]).tolist():
                best[owner[k]] = max(best.get(owner[k], (0,)), (len(names[k]), bool(held["block"][k]), names[k]))
            banned = set(owner[held["listed"]].tolist())
            rule = [best[k][2] if k in best else None for k in range(len(batch))]
            verdict = ["block" if (best[k][1] if k in best else k in banned) else "allow" for k in range(len(batch))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(rule, pa.string()), pa.array(verdict, pa.string())], names=[page_id, "host", "path", "rule", "verdict"])

    kind = parsed.schema["page_id"].dataType.simpleString()
    return asked.mapInArrow(fn, f"`{page_id}` {kind}, host string, path string, rule string, verdict string")
