"""Near-duplicate pairs against brute-force Jaccard on made-up articles."""

import itertools
import random

from pressroom.operators import sketches


def shingles(content):
    words = content.strip().split(" ")
    if len(words) <= sketches.SHINGLE_TOKENS:
        return {" ".join(words)}
    return {" ".join(words[i : i + sketches.SHINGLE_TOKENS]) for i in range(len(words) - sketches.SHINGLE_TOKENS + 1)}


def test_near_duplicates_bounds(spark):
    rng = random.Random(3)
    vocab = [f"w{i}" for i in range(300)]
    base = [rng.choice(vocab) for _ in range(400)]
    docs = {1: " ".join(base), 2: " ".join(base), 3: " ".join(base[:-4] + ["x1", "x2", "x3", "x4"])}
    near = list(base)
    for i in range(0, 400, 50):
        near[i] = "changed"
    docs[4] = " ".join(near)
    docs[5] = " ".join(rng.choice(vocab) for _ in range(400))
    docs[6] = "short text"
    docs[7] = "short text"
    df = spark.createDataFrame(list(docs.items()), "page_id long, content string")
    got = {(r.page_a, r.page_b) for r in sketches.near_duplicate_articles(df).collect()}
    for a, b in itertools.combinations(sorted(docs), 2):
        sa, sb = shingles(docs[a]), shingles(docs[b])
        sim = len(sa & sb) / len(sa | sb)
        if sim >= 0.9:
            assert (a, b) in got, (a, b, sim)
        if sim < 0.7:
            assert (a, b) not in got, (a, b, sim)
    assert (1, 2) in got and (6, 7) in got
