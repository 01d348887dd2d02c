import random
import re
import time

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from pressroom.llm import passages


def prose(rnd, words):
    """Made-up sentences of 5 to 15 words."""
    out = []
    while len(out) < words:
        out += ["".join(rnd.choices("aeioulnrst", k=rnd.randrange(3, 9))) for _ in range(rnd.randrange(5, 16))]
        out[-1] += "."
    return " ".join(out)


def test_finds_planted_passages_and_leaves_clean_documents(spark, documents):
    rnd = random.Random(8)
    passage, edited = prose(rnd, 70), prose(rnd, 200)
    rows = [(i, prose(rnd, 150)) for i in range(40)]
    for i in range(0, 12):  # inside a line, at the end, and as a line of its own
        rows[i] = (i, [f"{rows[i][1]} {passage} {prose(rnd, 60)}", f"{rows[i][1]} {passage}", f"{rows[i][1]}\n{passage}\nend"][i % 3])
    rows[20], rows[21] = (20, edited), (21, edited.replace(edited.split()[90], "changed"))
    rows += [(50, None), (51, ""), (52, "Short line. Repeated."), (53, "Short line. Repeated."), (54, "word"), (0, rows[0][1])]
    docs = documents(rows).withColumn("node", F.lit("clash"))
    found = passages.repeated_passages(docs).collect()
    assert {r["doc_id"] for r in found} == {*range(12), 20, 21}
    assert {r["first_doc_id"] for r in found if r["doc_id"] < 12} == {0}
    texts = dict(rows)
    assert all(texts[r["doc_id"]][r["start"] : r["end"]].strip() in texts[r["doc_id"]] for r in found)
    assert passages.repeated_passages(docs.limit(0)).count() == 0


def test_blocks_join_what_one_group_joins(spark, monkeypatch):
    rnd = random.Random(9)
    base = prose(rnd, 60).split()
    texts = {i: " ".join("x" if k == i % 60 else w for k, w in enumerate(base)) for i in range(60)}
    monkeypatch.setattr(passages, "cuts", lambda hashes: np.array([0, len(hashes)]))
    docs = spark.createDataFrame([(i, t.replace(".", "")) for i, t in texts.items()], "doc_id long, text string")
    units = pd.concat(passages._cut(iter([docs.toPandas()])))
    df = spark.createDataFrame([[[int(b) for b in x] if isinstance(x, np.ndarray) else int(x) for x in r] for r in units.itertuples(index=False)], passages._UNIT)
    whole = passages.components(passages.similar_paragraphs(df, docs)).collect()
    monkeypatch.setattr(passages, "BLOCK", 7)
    split = passages.components(passages.similar_paragraphs(df, docs)).collect()
    assert sorted(whole) == sorted(split) and len({r["component"] for r in whole}) == 1


def test_unlike_paragraphs_that_share_a_phrase_are_not_compared_pairwise():
    rnd = random.Random(4)
    phrase = frozenset(range(3))
    group = [(i, phrase | {rnd.randrange(10, 2**60) for _ in range(3)}) for i in range(20_000)]
    started = time.process_time()
    assert passages._trees([*group, (-1, group[0][1])]) in ([(0, -1)], [(-1, 0)])
    assert time.process_time() - started < 10


def test_finds_passages_of_short_sentences_inside_lines(spark, documents):
    rnd = random.Random(5)
    rows = []
    for case in range(30):
        passage = re.sub(r"(\S+ \S+ \S+)", r"\1.", prose(rnd, 60)) if case % 2 else prose(rnd, 60).replace(".", "")
        rows += [(2 * case + i, f"{prose(rnd, 40)[:-1]} {passage} {prose(rnd, 40)}") for i in range(2)]
    found = {r["doc_id"] for r in passages.repeated_passages(documents(rows)).collect()}
    assert len(found) >= 58


def test_word_places_follow_split():
    text = "\u3000a\u00a0bc \U0001f600\x1cd\n"
    assert [text[a:b] for a, b in zip(*passages.word_places(text))] == text.split()


def test_collisions_across_batches():
    rows = pd.DataFrame({"band": [1, 2, 2, 2, 2, 2, 3, 4, 4], "node": [1, 1, 1, 2, 3, 4, 1, 5, 6]})
    for size in (1, 2, 3, 9):
        out = pd.concat(passages._colliding(iter([rows.iloc[i : i + size] for i in range(0, 9, size)])))
        assert sorted(zip(out["band"], out["node"])) == [(2, 1), (2, 2), (2, 3), (2, 4), (4, 5), (4, 6)], size


def test_finds_whole_passages_also_with_a_changed_word(spark, documents):
    rnd = random.Random(6)
    rows, held = [], {}
    for case in range(60):
        passage = prose(rnd, 80).split()[: 52 + case % 20]
        for copy in range(2):
            before, after = prose(rnd, 40), prose(rnd, 40)
            if copy and case % 2:
                passage[len(passage) // 2] = "changed"
            rows.append((2 * case + copy, f"{before} {' '.join(passage)} {after}"))
            held[2 * case + copy] = (len(before) + 1, len(before) + 1 + len(" ".join(passage)))
    found = {r["doc_id"]: (r["start"], r["end"]) for r in passages.repeated_passages(documents(rows)).collect()}
    assert len(found) >= 118
    assert sum(found[i] == held[i] for i in found) >= 116


def test_each_part_stays_where_it_is_first_seen(spark, documents):
    rnd = random.Random(7)
    header, body = prose(rnd, 60), prose(rnd, 100)
    rows = [(1, f"{header} {prose(rnd, 80)}"), (2, f"{header} {body}"), (3, f"{header} {body}")]
    found = passages.repeated_passages(documents(rows)).orderBy("doc_id", "start").collect()
    assert [(r["doc_id"], r["first_doc_id"], r["removed"]) for r in found] == [
        (1, 1, False), (2, 1, True), (2, 2, False), (3, 1, True), (3, 2, True),
    ]
    kept = rows[1][1][found[2]["start"] : found[2]["end"]]
    assert len(kept.split()) >= len(body.split()) - 10


def test_paragraph_hashes_tell_orders_apart():
    a, b, c = np.random.default_rng(1).integers(0, 2**64, 3, dtype=np.uint64)
    orders = [(a, b, b, a), (b, a, a, b), (a, b, a, b), (a, a, b, b), (a, b, c), (a, b, c)]
    edges = np.cumsum([0, *map(len, orders)])
    hashes = passages.paragraph_hashes(np.concatenate(orders), edges).tolist()
    assert len(set(hashes)) == 5 and hashes[4] == hashes[5]


def test_stretches_are_compared_as_word_by_word():
    rnd = random.Random(3)
    for _ in range(2000):
        a, b = (rnd.choices("ab", k=rnd.randrange(40)) for _ in range(2))
        a[:0] = b[:0] = common = rnd.choices("abc", k=rnd.randrange(200))
        i = rnd.randrange(len(common) + 1)
        same = next((n for n, (x, y) in enumerate(zip(a[i:], b[i:])) if x != y), min(len(a), len(b)) - i)
        assert passages._equal_words(a, b, i, i) == same
        x, y = i + same, i + same
        edits = [
            (p, q) for p in range(9) for q in range(9)
            if len(a[x + p : x + p + 5]) == 5 and a[x + p : x + p + 5] == b[y + q : y + q + 5]
        ]
        assert passages._smallest_edit(a, b, x, y) == min(edits, key=sum, default=None)
