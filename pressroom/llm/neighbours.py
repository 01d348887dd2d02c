"""Nearest neighbours by cosine, with vantage-point trees.

Vectors are dealt to shards of bounded size.  Each shard's unit vectors form a
vantage-point tree: a node's vectors are split at the median distance from one of
them.  A query skips a side of a node when the triangle inequality shows that
nothing there can be nearer than its worst result so far.  ``factor`` relaxes
that test: at 1 the search is exact, above 1 it skips sides that might hold a
slightly nearer vector.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pressroom.llm.storage import saved, table

NEIGHBOURS = 5
FACTOR = 1.0
SHARD_VECTORS = 8192
QUERY_BLOCK = 4096
LEAF_VECTORS = 256
QUERY_STEP = 50
# Cosines that agree to so many decimals are ties: vectors of one direction but
# different lengths differ by rounding errors only.
TIE_DECIMALS = 12
# More than the distance of two unit vectors whose cosines to a third one tie.
_SLACK = 2e-6
# A shard's vectors are numbered with so many bits.
_POINT_BITS = 22
_NONE = np.iinfo(np.int64).max


@dataclass
class _Node:
    members: np.ndarray | None = None  # a leaf's vectors
    vantage: np.ndarray | None = None
    radius: float = 0.0
    inside: _Node | None = field(default=None, repr=False)
    outside: _Node | None = field(default=None, repr=False)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Between unit vectors: each of ``a`` to each of ``b``."""
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * (a @ b.T)))


def build_tree(units: np.ndarray, members: np.ndarray | None = None) -> _Node:
    """A tree over the rows ``members`` of distinct unit vectors."""
    members = np.arange(len(units)) if members is None else members
    if len(members) <= LEAF_VECTORS:
        return _Node(members=members)
    vantage = units[members[len(members) // 2]]
    away = _distances(units[members], vantage[None, :])[:, 0]
    order = np.argsort(away, kind="stable")
    half = len(order) // 2
    return _Node(
        vantage=vantage,
        radius=float(away[order[half]]),
        inside=build_tree(units, members[order[:half]]),
        outside=build_tree(units, members[order[half:]]),
    )


class _Search:
    """The nearest vectors of many queries at once, in one tree.

    ``best`` holds, for each query, 1 - cosine in steps of a tie and the number of
    the vector, in one integer: the smallest are the nearest, and of ties those
    with the smallest numbers.
    """

    def __init__(self, units: np.ndarray, queries: np.ndarray, count: int, factor: float):
        self.units, self.queries, self.factor = units, queries, factor
        self.best = np.full((len(queries), count), _NONE)

    def reach(self, asked: np.ndarray) -> np.ndarray:
        """The distance of each query's worst result so far."""
        worst = self.best[asked].max(axis=1)
        away = np.sqrt(2.0 * (worst >> _POINT_BITS) / 10.0**TIE_DECIMALS)
        return np.where(worst == _NONE, np.inf, away)

    def visit(self, node: _Node, asked: np.ndarray) -> None:
        if not len(asked):
            return
        if node.members is not None:
            away = 1.0 - self.queries[asked] @ self.units[node.members].T
            steps = np.rint(np.maximum(0.0, away) * 10.0**TIE_DECIMALS).astype(np.int64)
            known = np.hstack([self.best[asked], (steps << _POINT_BITS) | node.members])
            count = self.best.shape[1]
            self.best[asked] = np.partition(known, count - 1, axis=1)[:, :count]
            return
        away = _distances(self.queries[asked], node.vantage[None, :])[:, 0]
        within = away < node.radius
        self.visit(node.inside, asked[within])
        self.visit(node.outside, asked[~within])
        # The other side is at least as far as its border.
        border = np.abs(away - node.radius) * self.factor - _SLACK
        open_ = border <= self.reach(asked)
        self.visit(node.outside, asked[within & open_])
        self.visit(node.inside, asked[~within & open_])


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row; equal vectors give equal results, whatever stands beside them."""
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def _directions(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]


def search_shard(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, count: int, factor: float
) -> pd.DataFrame:
    """query_id, vec_id, score of each query's ``count`` nearest in the shard.

    Vectors of one direction are one point of the tree, which stands for the
    smallest ids that a query can still need; points are numbered by their
    smallest id.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    units, asked = (_directions(x) for x in (vectors, queries))
    _, first_seen, point = np.unique(np.round(units, 14) + 0.0, axis=0, return_index=True, return_inverse=True)
    point = np.argsort(np.argsort(first_seen))[point.ravel()]
    units = units[np.sort(first_seen)]
    by_point = np.argsort(point, kind="stable")
    first = np.searchsorted(point[by_point], np.arange(len(units) + 1))
    # One more point than asked for, as the query itself may be among them.
    search = _Search(units, asked, min(count + 1, len(units)), factor)
    search.visit(build_tree(units), np.arange(len(asked)))
    rows = np.repeat(np.arange(len(asked)), search.best.shape[1])
    points = search.best.ravel() & ((1 << _POINT_BITS) - 1)
    found = []
    for nth in range(count + 1):
        place = first[points] + nth
        there = place < first[points + 1]
        found.append((rows[there], by_point[place[there]]))
    rows, places = (np.concatenate(x) for x in zip(*found))
    rows, places = (x[query_ids[rows] != ids[places]] for x in (rows, places))
    out = pd.DataFrame(
        {"query_id": query_ids[rows], "vec_id": ids[places], "score": _cosines(queries[rows], vectors[places])}
    )
    out["_near"] = out["score"].round(TIE_DECIMALS)
    out = out.sort_values(["query_id", "_near", "vec_id"], ascending=[True, False, True]).drop(columns="_near")
    return out.groupby("query_id").head(count)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or zero, all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, count: int = NEIGHBOURS, factor: float = FACTOR) -> DataFrame:
    """query_id, rank, vec_id, score for the ``count`` nearest of every query.

    ``vectors`` has vec_id and embedding; ``is_query`` selects the queries among
    its rows.  A query's own row is no candidate; ties (cosines
    that agree to TIE_DECIMALS) go to the smaller vec_id.
    Vectors without a direction take no part, and vectors of different lengths
    are not compared.  Every block of queries meets every shard in a task of its
    own, of at most about SHARD_VECTORS vectors and QUERY_BLOCK queries.
    """
    rows = vectors.filter(usable(F.col("embedding"))).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("vector"), F.size("embedding").alias("size"), is_query.alias("asked")
    )
    rows = saved(rows, "vectors")
    total = rows.agg(F.count("*"), F.count_if("asked")).first()
    shards, blocks = (max(1, -(-n // size)) for n, size in zip(total, (SHARD_VECTORS, QUERY_BLOCK)))
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards))
    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks))
    held = rows.select(
        "size", shard.alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")).alias("block"), "vec_id", "vector"
    )
    # All columns renamed: a cogroup of two tables that share columns can lose some.
    asked = rows.filter("asked").select(
        F.col("size").alias("query_size"),
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")).alias("query_shard"),
        block.alias("query_block"),
        F.col("vec_id").alias("query_id"),
        F.col("vector").alias("query"),
    )

    def search(mine: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if mine.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        held_vectors, asked_vectors = np.stack(mine["vector"]), np.stack(queries["query"])
        return search_shard(mine["vec_id"].to_numpy(), held_vectors, queries["query_id"].to_numpy(), asked_vectors, count, factor)

    meeting = held.groupBy("size", "shard", "block").cogroup(asked.groupBy("query_size", "query_shard", "query_block"))
    found = meeting.applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", TIE_DECIMALS)), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The nearest vectors of every QUERY_STEP-th one."""
    vectors = table(spark, base, "embeddings", "vec_id", "embedding")
    return nearest(vectors, F.col("vec_id") % QUERY_STEP == 0)
