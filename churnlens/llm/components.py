"""Connected components of a table of links, found with joins and aggregates alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.storage import stored


def _marked(edges: DataFrame) -> tuple[int, int]:
    """Size and an order-free fingerprint of the links."""
    row = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
    return row[0], row[1] or 0


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node``, ``root`` for every node of ``links``: root is the least node it can reach.

    Each step hangs the neighbours of every node on the least of them, first the greater
    ones, then the smaller ones, until all nodes of a component hang on its least node.
    The number of steps grows with the logarithm of the longest chain. Steps are written to
    the shared folder, so a lost executor repeats at most one. Links of a node to itself and
    NULL ends are ignored; no links give no rows.
    """
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(f"`{a}` IS NOT NULL AND `{b}` IS NOT NULL").where("a != b").distinct()
    edges, seen = stored(edges, "links"), None
    while (now := _marked(edges)) != seen:
        seen = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        wide = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        least = wide.groupBy("a").agg(F.min("b").alias("m"))
        hung = wide.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
        edges = stored(hung.where("a != b").distinct(), "links")
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
