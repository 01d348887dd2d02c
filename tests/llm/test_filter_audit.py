import os
import re
from collections import defaultdict
from itertools import permutations

import pandas as pd
import pytest

from pressroom.llm import filter_audit

COUNTS = "kept removed redundant unique_fails good_lost toxic_lost shapley".split()


def failures(docs):
    """doc_id -> letters of the filters it fails, straight from their wording."""
    firsts, found = {}, {}
    for doc_id, text in sorted((d, t or "") for d, t in docs):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = "A" * (len(words) < 200) + "B" * (100 * len(set(words)) < 50 * len(words))
        fails += "C" * (100 * len(re.findall("[A-Z]", text)) > 2 * len(text))
        fails += "D" * bool(re.search(r"[#$%&*|]", text))
        found[doc_id] = fails + "E" * (firsts.setdefault(text, doc_id) < doc_id)
    return found


def replay(docs, labels):
    """Runs every order over every document."""
    fails = failures([(d, t) for d, t, _ in docs])
    rows, total = defaultdict(lambda: dict.fromkeys(COUNTS, 0)), defaultdict(int)
    for doc_id, _, source in docs:
        quality, toxic = labels.get(doc_id, (None, None))
        for order in permutations("ABCDE"):
            gone = False
            for step, letter in enumerate(order, 1):
                row = rows[source or "", "".join(order), step]
                now = letter in fails[doc_id] and not gone
                row["redundant"] += letter in fails[doc_id] and gone
                row["unique_fails"] += fails[doc_id] == letter
                row["removed"] += now
                row["good_lost"] += now and quality == 1
                row["toxic_lost"] += now and toxic == 1
                gone |= now
                row["kept"] += not gone
                total[source or "", letter] += now
    for (part, order, step), row in rows.items():
        row["shapley"] = total[part, order[step - 1]]
    return {k: tuple(v[c] for c in COUNTS) for k, v in rows.items()}


def as_dict(df):
    rows = df.collect()
    found = {(r["part"], r["filter_order"], r["step"]): tuple(r[c] for c in COUNTS) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_order_matches_a_replay(spark, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    docs = pd.read_parquet(f"{base}/documents.parquet")
    labels = pd.read_parquet(f"{base}/labels.parquet").astype(object)
    docs = docs.astype(object).where(docs.notna(), None)
    want = replay(
        list(zip(docs.doc_id, docs.text, docs.source)),
        {d: (q, t) for d, q, t in zip(labels.doc_id, labels.quality, labels.toxic)},
    )
    assert as_dict(filter_audit.filter_interactions(spark, base)) == want


def test_odd_rows(spark, documents):
    varied = " ".join(f"w{i}" for i in range(250))
    rows = [
        (1, None, None, None),
        (2, "", None, "web"),
        (3, varied, None, "web"),
        (4, varied, None, "news"),
        (5, "Big $ " * 100_000, None, "news"),
        (6, "no\x0bcapitals # here", None, ""),
    ]
    labels = spark.createDataFrame([(4, 1, 0), (5, None, 1), (99, 1, 1)], "doc_id long, quality int, toxic int")
    counts = filter_audit.verdicts(documents(rows), labels)
    want = replay([(d, t, s) for d, t, _, s in rows], {4: (1, 0), 5: (None, 1)})
    assert as_dict(filter_audit.interactions(counts)) == want
    # A repeated row is no smaller document's copy, so it fails no more than the first.
    repeated = filter_audit.verdicts(documents([(3, varied), (3, varied)]), labels)
    assert [(r["fails"], r["n"]) for r in repeated.collect()] == [(0, 2)]
    empty = filter_audit.verdicts(documents(rows).limit(0), labels)
    assert filter_audit.interactions(empty).count() == 0
