import random

from pressroom.llm.components import components


def smallest_reachable(edges):
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for node in sorted(near):
        todo = [node]
        while todo:
            one = todo.pop()
            if one not in found:
                found[one] = node
                todo.extend(near[one])
    return found


def test_matches_a_graph_search(spark):
    rnd = random.Random(5)
    edges = [(rnd.randrange(-200, 400), rnd.randrange(400)) for _ in range(260)]
    edges += [(1000 + i, 1001 + i) for i in range(60)]  # a chain
    edges += [(2000, 2000 + i) for i in range(1, 100)]  # a star
    edges += edges[:20]
    edges = [(a, b) for a, b in edges if a != b]
    got = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in got} == smallest_reachable(edges)
    assert len(got) == len({r["node"] for r in got})


def test_loops_and_no_edges_give_no_rows(spark):
    assert components(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
