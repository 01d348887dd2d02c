"""Stories against comparing all pairs of made-up articles, and components and
paths against simple searches."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from pressroom.operators import graph, stories
from pressroom.operators.sketches import shingle_hashes
from tests.test_sketches import shingles


def reachable(edges):
    """node -> smallest node reachable."""
    names = {}
    for a, b in edges:
        x, y = names.get(a, a), names.get(b, b)
        for n in {*names, a, b}:
            if names.get(n, n) in (x, y):
                names[n] = min(x, y)
    return names


def all_pairs(docs, threshold=0.8):
    sets = {d: shingles(c) for d, c in docs.items()}
    links = [(d, d) for d in docs]
    for a, b in itertools.combinations(docs, 2):
        shared = len(sets[a] & sets[b])
        if shared >= threshold * len(sets[a] | sets[b]):
            links.append((a, b))
    return reachable(links)


def found(spark, docs):
    rows = spark.createDataFrame(list(docs.items()), "page_id long, content string")
    return {r["page_id"]: (r["story_id"], r["articles"]) for r in stories.story_clusters(rows).collect()}


def with_sizes(names):
    names_list = list(names.values())
    return {d: (s, names_list.count(s)) for d, s in names.items()}


def test_stories_equal_comparing_all_pairs(spark):
    rnd = random.Random(5)
    vocab, header = [f"w{i}" for i in range(400)], [f"menu{i}" for i in range(30)]
    docs = {}
    for story in range(12):
        words = [rnd.choice(vocab) for _ in range(rnd.randrange(20, 160))]
        for _ in range(12):
            words = list(words)  # each copy edits the one before, so stories are chains
            words[rnd.randrange(len(words))] = rnd.choice(vocab)
            docs[rnd.randrange(10**6)] = " ".join((header if story % 2 else []) + words)
    docs |= {1_000_001: "", 1_000_002: "", 1_000_003: "one", 1_000_004: " one ", 1_000_005: "a b c d e f"}
    want = with_sizes(all_pairs(docs))
    assert len({s for s, _ in want.values()}) > 12
    assert found(spark, docs) == want


def test_four_of_five_shared_shingles_link(spark):
    # Sets of 9 shingles, 8 of them shared: 8 of 10.  With 7 shared it is 7 of 11.
    words = [f"w{i}" for i in range(13)]
    docs = {1: " ".join(words), 2: " ".join(words[:-1] + ["x"]), 3: " ".join(words[:-2] + ["y", "z"])}
    assert found(spark, docs) == with_sizes(all_pairs(docs)) == {1: (1, 2), 2: (1, 2), 3: (3, 1)}


@pytest.mark.parametrize("seed", range(3))
def test_components(spark, seed):
    rnd = random.Random(seed)
    edges = [(rnd.randrange(200), rnd.randrange(200)) for _ in range(120)]
    edges += [(i, i + 1) for i in range(1000, 1060)] + [(2000, i) for i in range(2001, 2100)]
    got = graph.components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len({r["node"] for r in got}) == len(got)
    loops = {a for a, b in edges if a == b}
    want = {n: c for n, c in reachable(edges).items() if n not in loops or any(n in e and e[0] != e[1] for e in edges)}
    assert {r["node"]: r["component"] for r in got} == want


def test_fewest_steps_ends_in_cycles(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("x", "d"), ("d", "d")], "source string, target string")
    starts = spark.createDataFrame([("a",), ("a",), ("lone",)], "node string")
    steps = {r["node"]: r["steps"] for r in graph.fewest_steps(starts, edges).collect()}
    assert steps == {"a": 0, "lone": 0, "b": 1, "c": 2, "d": 3}
    assert graph.fewest_steps(starts, edges, 1).count() == 3


def test_articles_meet_only_at_rare_shingles(spark):
    # A sentence that all articles share, among far more shingles of their own than
    # a sketch of frequent ones tells apart.
    rnd = random.Random(3)
    shared = [f"menu{i}" for i in range(12)]
    rows = [(i, " ".join(shared + [str(rnd.random()) for _ in range(40)])) for i in range(3000)]
    words = spark.createDataFrame(rows, "node long, content string").withColumn("words", F.split("content", " "))
    nodes = words.select("node", F.array_sort(shingle_hashes(F.col("words"))).alias("shingles")).persist()
    assert len(stories.frequent_shingles(nodes)) == 8
    met = nodes.select(F.explode(stories._prefix(nodes, 0.8)(F.col("shingles"))).alias("shingle"))
    assert met.groupBy("shingle").count().agg(F.max("count")).first()[0] == 1
    nodes.unpersist()


def test_only_shingles_where_articles_meet_are_kept(spark):
    sets = {1: [10, 20, 30], 2: [10, 20, 30, 40], 3: [50, 60, 70]}
    rows = [(node, [shingle << 32 for shingle in shingles]) for node, shingles in sets.items()]
    met = stories.meetings(spark.createDataFrame(rows, "node long, shingles array<long>"), 0.6).collect()
    assert {r["node"] for r in met} == {1, 2} and {r["first"] for r in met} == {1}
