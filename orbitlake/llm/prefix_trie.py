"""Conversation prefix trie: every distinct beginning of the conversations, with what caching it would save."""

from __future__ import annotations

import hashlib
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orbitlake.llm.tables import stored

#: Turns that one row holds side by side; longer conversations go on in further rows.
WIDTH = 8
TURNS = [f"turn_{k}" for k in range(WIDTH)]
#: Conversation ids that are joined to text at once: those of one range of so many numbers.
ID_RANGE = 512


def _xor(a: Column, b: Column) -> Column:
    """Combines the keys of turns; their order doesn't matter, as each key covers the turn's place."""
    return F.struct(a["x"].bitwiseXOR(b["x"]).alias("x"), a["y"].bitwiseXOR(b["y"]).alias("y"))


def _key(place: Column, turn: Column) -> Column:
    """128 bits for a turn at its place, 0 for none; those of a conversation's first turns combine to their node's key."""
    def half(seed):
        return F.when(turn.isNull(), 0).otherwise(F.xxhash64(F.lit(seed), place.cast("bigint"), turn["a"], turn["b"]))

    return F.struct(half(1).alias("x"), half(2).alias("y"))


def _positional(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """A row per conversation and WIDTH turns: the turns' ids in columns, ``above`` (block and key of all turns before) and ``whole`` (key up to its end)."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.lit(1).alias("real"))
    if conversations is not None:
        said = said.unionByName(conversations.select("conv_id").distinct().withColumn("real", F.lit(0)), allowMissingColumns=True)
    in_order = Window.partitionBy("conv_id").orderBy("real", F.asc_nulls_first("turn"), "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    turn = F.struct(F.length("text").alias("chars"), F.xxhash64(F.lit("a"), "role", "text").alias("a"), F.xxhash64(F.lit("b"), "role", "text").alias("b"))
    placed = said.where("conv_id is not null").select("conv_id", (F.sum("real").over(in_order) - 1).alias("place"), F.when(F.col("real") == 1, turn).alias("turn"))
    block = F.floor(F.greatest("place", F.lit(0)) / WIDTH).cast("int")
    rows = placed.groupBy("conv_id", block.alias("block")).agg(
        *(F.max(F.when(F.col("place") % WIDTH == k, F.col("turn"))).alias(name) for k, name in enumerate(TURNS)))
    own = reduce(_xor, (_key(F.col("block") * WIDTH + k, F.col(name)) for k, name in enumerate(TURNS)))
    so_far = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, 0)
    whole = F.struct(*(F.bit_xor(F.col("own")[c]).over(so_far).alias(c) for c in "xy"))
    return rows.withColumn("own", own).withColumn("whole", whole).select(
        "conv_id", F.struct("block", _xor(F.col("whole"), F.col("own")).alias("key")).alias("above"), *TURNS, "whole")


def _prefixes(rows: DataFrame, *measures: Column) -> DataFrame:
    """``measures`` over the members of every node, for all depths together; with the node's key, its parent's, its depth and its last turn's length."""
    levels = rows.rollup("above", *TURNS).agg(F.bit_count(F.grouping_id()).alias("left_out"), *measures)
    names = [c for c in levels.columns if c not in {"above", "left_out", *TURNS}]
    held = WIDTH - F.col("left_out")
    said = reduce(lambda a, b: a + b, (F.col(t).isNotNull().cast("int") for t in TURNS))
    # A row's missing turns make no nodes. The node above a later block is the last one of the block before.
    nodes = levels.where((held >= 0) & (said == held) & ((held > 0) | (F.col("above.block") == 0)))
    first = F.col("above.block") * WIDTH
    last = F.coalesce(*(F.col(t) for t in reversed(TURNS)))
    node = reduce(_xor, (_key(first + k, F.col(t)) for k, t in enumerate(TURNS)), F.col("above.key"))
    nodes = nodes.select(node.alias("node"), (first + held).cast("bigint").alias("depth"), last.alias("last"), *names)
    parent = F.when(F.col("depth") > 0, _xor(F.col("node"), _key(F.col("depth") - 1, F.col("last"))))
    return nodes.select("node", parent.alias("parent"), "depth", F.coalesce("last.chars", F.lit(0)).alias("chars"), *names)


def _ends(rows: DataFrame) -> DataFrame:
    """For each node where conversations end, the SHA-256 of their ids, ascending and joined by commas.

    Ids are joined to text in ranges first. So even if most conversations end at one node, many tasks share the
    work, and the last one only feeds bounded pieces of text to the digest.
    """
    ends = rows.groupBy("conv_id").agg(F.max_by("whole", "above.block").alias("node"))
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    parts = ends.groupBy("node", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(ids.alias("ids"))

    def fn(batches):
        node, digest = None, None
        for batch in batches:
            done = []
            for x, y, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (x, y) != node:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (x, y), hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(("x", "y", "ends_sha256"), d)) for d in done], schema)
        if node:
            yield pa.RecordBatch.from_pylist([dict(zip(("x", "y", "ends_sha256"), (*node, digest.hexdigest())))], schema)

    schema = pa.schema([("x", pa.int64()), ("y", pa.int64()), ("ends_sha256", pa.string())])
    in_order = parts.repartition("node").sortWithinPartitions("node", "range").select("node.x", "node.y", "ids")
    return in_order.mapInArrow(fn, "x bigint, y bigint, ends_sha256 string").select(F.struct("x", "y").alias("node"), "ends_sha256")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all conversations: a node for each distinct sequence of first turns (role, text), from the empty one at depth 0.

    Takes rows of (conv_id, turn, role, text). Turns follow by number, null first, then by role and text; a null role
    or text counts as empty; repeated rows are turns of their own; rows without a conv_id are left out. ``conversations``
    may add ids of conversations without turns. Without any conversation there are no nodes. Other columns are ignored.

    Returns conv_id (smallest member, which with depth names the node), depth, parent_conv_id, n_convs (members: the
    conversations that begin so), n_children, n_leaves (childless nodes in its subtree, itself included), saved_tokens (what its subtree saves if
    each node's last text is processed once, in characters) and ends_sha256 (digest of the ids of members that end there).

    Turns stand side by side in columns, over which ROLLUP counts the prefixes of all lengths at once. Sums over subtrees
    need no walk through the levels: each node's share is booked on its smallest member, which runs through all nodes above it,
    and a second ROLLUP adds up the members' shares.
    """
    rows = stored(_positional(turns, conversations), "prefix-trie")
    nodes = _prefixes(rows, F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"))
    nodes = stored(nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("chars")), "prefix-trie")
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    # A member's own nodes are the last ones on its way: all below a node of its own are in that node's subtree.
    earlier = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    linked = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    linked = stored(linked.withColumn("above_saved", F.coalesce(F.sum("saved").over(earlier), F.lit(0))), "prefix-trie")
    shares = linked.groupBy("conv_id").agg(F.sum("saved").alias("share"), F.sum((F.col("n_children") == 0).cast("int")).alias("leaves"))
    subtrees = _prefixes(rows.join(shares, "conv_id"), F.sum("share").alias("shares"), F.sum("leaves").alias("n_leaves"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (linked.join(subtrees.select("node", "shares", "n_leaves"), "node").join(parents, "parent", "left").join(_ends(rows), "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    (F.col("shares") - F.col("above_saved")).alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
