import random
import re

import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from pressroom.llm import simhash
from tests.llm.test_components import smallest_reachable


def slow_fingerprint(text, size=4):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    runs = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


ODD_TEXTS = [None, "", " \t\n", "One", "a b c d", "A B\x0bc  d\re", "É é ÀB x y z", "x " * 70_000, "0 1 2 3 4 5 6 7 8 9"]


@pytest.mark.parametrize("text", ODD_TEXTS)
def test_fingerprint_matches_its_definition(text):
    got = simhash.fingerprint(None if text is None else text.encode())
    assert got % 2**64 == slow_fingerprint(text)


def test_every_close_pair_meets_under_some_mask():
    rnd = random.Random(1)
    for radius in (1, 3, 4):
        masks = simhash.covering_masks(radius)
        assert len(masks) == 2 ** (radius + 1) - 1
        for _ in range(2000):
            flips = sum(1 << b for b in rnd.sample(range(64), radius))
            assert any(flips & m % 2**64 == 0 for m in masks)


def components_by_comparing_all(values, radius):
    pairs = [(a, b) for i, a in enumerate(values) for b in values[:i] if ((a ^ b) % 2**64).bit_count() <= radius]
    return smallest_reachable(pairs)


@pytest.mark.parametrize("limit", [16, 20_000])
def test_links_join_what_comparing_all_pairs_joins(spark, limit):
    rnd = random.Random(2)
    values = {0, -1, 1 << 62}
    for _ in range(30):
        centre = rnd.getrandbits(64)
        for _ in range(25):
            flips = sum(1 << b for b in rnd.sample(range(64), rnd.randrange(0, 6)))
            values.add(((centre ^ flips) + 2**63) % 2**64 - 2**63)
    centre = rnd.getrandbits(60)
    values |= {centre ^ rnd.getrandbits(12) for _ in range(600)}  # one crowded neighbourhood
    rows = spark.createDataFrame([(v,) for v in sorted(values)], "fingerprint long")
    links = simhash.near_links(rows, 4, limit).collect()
    assert smallest_reachable([(r["a"], r["b"]) for r in links]) == components_by_comparing_all(sorted(values), 4)
    assert len(links) < 31 * len(values) * (1 if limit > 600 else 40)


def test_near_duplicates_of_odd_rows(spark, documents):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(9, base), (4, base + " end"), (7, base.upper()), (5, None), (6, ""), (3, "other text of a few words"), (3, "other text of a few words")]
    docs = documents(rows).withColumn("fingerprint", F.lit("clash"))
    got = sorted((r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs).collect())
    assert got == [(3, 3), (3, 3), (4, 4), (5, 5), (6, 5), (7, 4), (9, 4)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_bucket_that_spans_batches():
    rows = pd.DataFrame({"a": range(0, 40), "table": 0, "key": [0] * 30 + [1] * 10, "free": 63})
    batches = [rows.iloc[i : i + 7] for i in range(0, 40, 7)]
    out = pd.concat(simhash._bucket_links(6, 64)(iter(batches)))
    assert len(out) == 29 + 9
