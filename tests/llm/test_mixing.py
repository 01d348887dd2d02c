import pytest
from pyspark.sql import functions as F

from pressroom.llm import mixing


def slow_targets(sizes):
    """Shares all words by weight, taking the excess of full sources away until
    none is over."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [s for s in sizes if s is None]
    weight = {s: mixing.WEIGHTS[i % 3] for i, s in enumerate(order)}
    total, capped = sum(sizes.values()), set()
    while True:
        left = total - sum(3 * sizes[s] for s in capped)
        each = left / (sum(weight[s] for s in order if s not in capped) or 1)
        over = {s for s in order if s not in capped and weight[s] * each > 3 * sizes[s]}
        if not over:
            return {s: 3 * sizes[s] if s in capped else weight[s] * each for s in order}
        capped |= over


def check(docs):
    rows = mixing.mix(docs).collect()
    sizes, taken = {}, {}
    for r in rows:
        assert r["size"] == len((r["text"] or "").split()) and 0 <= r["taken"] <= 3 * r["size"]
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
    targets = slow_targets(sizes)
    for r in rows:
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(targets[r["source"]])
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
    return rows


def test_every_source_meets_its_target(documents):
    rows = [(i, "w " * (i % 40), None, f"s{i % 7}") for i in range(400)]
    rows += [(1000 + i, "one huge source " * 300, None, "big") for i in range(30)]
    rows += [(2000, None, None, "empty"), (2001, "", None, "empty"), (2002, "few", None, "tiny"), (2003, "\t a\x0bb\n", None, None), (2004, "é x", None, "Ä")]
    docs = documents(rows).withColumn("target", F.lit("clash"))
    first = check(docs)
    again = mixing.mix(docs.repartition(5)).collect()
    assert sorted((r["doc_id"], r["taken"]) for r in first) == sorted((r["doc_id"], r["taken"]) for r in again)


def test_repeated_rows_share_what_is_left(documents):
    rows = [(1, "a b c d", None, "x")] * 6 + [(2, "a b c d e f g", None, "y")] * 3
    taken = {r["source"]: set() for r in mixing.mix(documents(rows)).collect()}
    for r in mixing.mix(documents(rows)).collect():
        taken[r["source"]].add(r["taken"])
    assert all(len(v) == 1 for v in taken.values())


def test_no_rows_and_no_words(documents):
    assert mixing.mix(documents([])).count() == 0
    assert [r["taken"] for r in mixing.mix(documents([(1, None), (2, " ")])).collect()] == [0, 0]
