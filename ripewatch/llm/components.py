"""Distributed union-find: connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripewatch.llm.columns import cut


def _edges(df: DataFrame, a: Column, b: Column) -> DataFrame:
    return df.select(a.alias("a"), b.alias("b")).where("a != b").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    larger = both.where("b > a").join(least, "a")
    return _edges(larger, F.col("b"), F.least("a", "m"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a")
    return _edges(moved.select("b", "m").union(least.select("a", "m")), F.col("b"), F.col("m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges``; a component is its smallest node.

    ``edges`` has two columns of one orderable type; direction, repeats and loops don't
    matter, nodes with no edge to another node are left out, and no edges give no rows.
    Alternating star steps turn every component into a star around its smallest node in about
    log(n) rounds.  Neighbourhoods are only ever reduced to their minimum and joined back, so
    no task holds one.  Each round is written to the shared checkpoint folder.
    """
    a, b = edges.columns
    edges = cut(_edges(edges, F.col(a), F.col(b)))
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        seen = state
        edges = cut(_small_star(_large_star(edges)))
