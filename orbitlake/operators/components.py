"""Connected components of an edge table in a logarithmic number of rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitlake.session import shared_dir


def _neighbour_minimum(edges: DataFrame) -> DataFrame:
    """The smallest node next to each ``u``, or ``u`` itself where that is smaller."""
    return edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (u, v) with the smallest node of its component.

    Alternates two star operations until the edges no longer change: every node hands its
    larger neighbours, then its smaller ones, to the smallest node it knows. The edges turn
    into one star per component within a number of rounds that grows with the logarithm of the
    longest chain. Each round groups and joins narrow rows only and is checkpointed to the shared folder,
    so a lost executor costs at most one round. Nulls and loops link nothing; an
    empty table gives an empty result. Returns (node, component) for nodes that have an edge.
    """
    shared_dir(edges.sparkSession)
    edges = edges.select("u", "v").where("u <> v")
    links = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    state = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.join(_neighbour_minimum(both), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct())
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        links = (large.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(lowest.select("u", F.col("m").alias("v"))).where("u <> v").distinct().checkpoint())
        new_state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if new_state == state:
            break
        state = new_state
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
