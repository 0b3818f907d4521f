"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.session import cut_lineage


def _distinct(edges: DataFrame, a, b) -> DataFrame:
    return edges.select(a.alias("a"), b.alias("b")).where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of ``links`` (``a``, ``b``).

    Each round hangs every node's neighbours on the smallest of them, first the
    larger neighbours, then the smaller ones, until only stars are left.  That
    takes a few rounds even for long chains.  Minima are combined before the
    shuffle, so a node with very many links needs no task of its own.
    """
    edges = cut_lineage(_distinct(links, F.greatest("a", "b"), F.least("a", "b")))
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = _distinct(both.where("b > a").join(least, "a"), F.col("b"), F.col("m"))
        # Every link now leads from a node to a smaller one.
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        moved = larger.join(least, "a")
        edges = cut_lineage(_distinct(
            moved.select(F.explode(F.array("a", "b")).alias("n"), "m"), F.col("n"), F.col("m")))
        state = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
