"""Graphs kept as tables of edges: connected components and shortest paths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.session import cut_lineage


def components(edges: DataFrame) -> DataFrame:
    """node, component (the smallest node reachable) for every node of ``edges``
    (a, b; both longs).

    Edges are kept from the larger node to the smaller.  By turns, each node's
    larger neighbours and its smaller ones are hung on the smallest of them, until
    every component is a star around its smallest node.  Loops count for nothing.
    """
    edges = _downwards(edges)
    state = None
    while True:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = around.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        larger = edges.select(F.col("b").alias("a"), F.col("a").alias("other")).join(smallest, "a")
        edges = _downwards(larger.select(F.col("other").alias("a"), F.col("low").alias("b")))
        smallest = edges.groupBy("a").agg(F.min("b").alias("low"))
        smaller = edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = _downwards(smaller.unionByName(smallest.select("a", F.col("low").alias("b"))))
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
        state = now


def _downwards(edges: DataFrame) -> DataFrame:
    """Each edge once, from the larger node to the smaller, saved."""
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return cut_lineage(edges.filter("a > b").distinct())


def fewest_steps(starts: DataFrame, edges: DataFrame, max_steps: int | None = None) -> DataFrame:
    """node and steps, the fewest edges (source, target) from any of ``starts``
    (column node), for every node reached within ``max_steps`` (default: any number).

    Each turn joins only the nodes reached in the last one, so cycles end by
    themselves.
    """
    reached = frontier = cut_lineage(starts.select("node").distinct().withColumn("steps", F.lit(0)))
    steps = 0
    while steps != max_steps:
        steps += 1
        ahead = frontier.join(edges, F.col("node") == F.col("source")).select(F.col("target").alias("node")).distinct()
        frontier = cut_lineage(ahead.join(reached, "node", "left_anti").withColumn("steps", F.lit(steps)))
        if frontier.isEmpty():
            break
        reached = cut_lineage(reached.unionByName(frontier))
    return reached
