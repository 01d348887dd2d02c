"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.llm.storage import saved


def components(edges: DataFrame) -> DataFrame:
    """node, component for every node of ``edges`` (two long columns a, b).

    ``component`` is the smallest node reachable.  Each turn hangs every node
    under its smallest neighbour, shortens the resulting chains to their roots,
    and replaces the graph by the graph of the roots, so that at least half of
    the remaining nodes go with each turn.  Loops (a = b) give no rows.
    """
    edges = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    edges = saved(edges.filter("a < b").distinct(), "edges")
    found = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("b"))
        roots = _to_roots(
            saved(smallest.select(F.col("a").alias("node"), F.least("a", "b").alias("root")), "parents")
        )
        ends = edges
        for end in ("a", "b"):
            to = roots.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root"))
            ends = ends.join(to, end)
        left = ends.select(
            F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b")
        )
        edges = saved(left.filter("a < b").distinct(), "edges")
        if found is None:
            found = roots
        else:
            above = roots.select(F.col("node").alias("root"), F.col("root").alias("above"))
            found = found.join(above, "root", "left").select(
                "node", F.coalesce("above", "root").alias("root")
            )
    if found is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.withColumnRenamed("root", "component")


def _to_roots(parents: DataFrame) -> DataFrame:
    """Follow node -> root until no root has another root above it."""
    while True:
        above = parents.select(F.col("node").alias("root"), F.col("root").alias("above"))
        higher = saved(
            parents.join(above, "root").select("node", F.col("above").alias("root"), (F.col("above") < F.col("root")).alias("moved")),
            "parents",
        )
        parents = higher.drop("moved")
        if higher.filter("moved").isEmpty():
            return parents
