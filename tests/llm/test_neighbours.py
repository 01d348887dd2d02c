import numpy as np
import pytest
from pyspark.sql import functions as F

from pressroom.llm import neighbours


def brute_force(rows, asked, count=5):
    out = []
    ok = {i: np.array(v, dtype=np.float64) for i, v in rows if v and None not in v and np.isfinite(v).all() and np.any(v)}
    for q in sorted(i for i in ok if asked(i)):
        scores = [
            (-float((ok[q] * v).sum() / (np.sqrt((ok[q] ** 2).sum()) * np.sqrt((v**2).sum()))), i)
            for i, v in ok.items()
            if i != q and len(v) == len(ok[q])
        ]
        out += [(q, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:count])]
    return out


def collected(df):
    return sorted((r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in df.collect())


def assert_same(got, expected):
    assert [r[:3] for r in got] == [r[:3] for r in expected]
    assert [r[3] for r in got] == pytest.approx([r[3] for r in expected], abs=1e-12)


def test_exact_at_factor_one(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 300)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 20)
    rnd = np.random.default_rng(3)
    centres = rnd.normal(size=(8, 6))
    rows = [(i, (centres[i % 8] + 0.3 * rnd.normal(size=6)).astype("float32").tolist()) for i in range(1200)]
    rows += [(2000 + i, rows[0][1]) for i in range(300)]  # one very frequent vector
    rows += [(3000, None), (3010, []), (3020, [0.0] * 6), (3030, [1.0, None] * 3), (3040, [float("nan")] * 6), (3050, [float("inf")] * 6), (3060, [1.0, 2.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("rank", F.lit("clash"))
    got = collected(neighbours.nearest(df, F.col("vec_id") % 10 == 0))
    assert_same(got, brute_force(rows, lambda i: i % 10 == 0))


def test_shared_embeddings(spark, sf01):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf01}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert_same(collected(neighbours.embedding_neighbours(spark, sf01)), brute_force(rows, lambda i: i % 50 == 0))


def test_relaxed_pruning_keeps_most(monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF_VECTORS", 16)
    rnd = np.random.default_rng(4)
    vectors = rnd.normal(size=(4000, 5))
    ids = np.arange(4000)
    found = {}
    for factor in (1.0, 1.5):
        out = neighbours.search_shard(ids, vectors, ids[:200], vectors[:200], 5, factor)
        found[factor] = set(zip(out["query_id"], out["vec_id"]))
    assert 0.9 <= len(found[1.0] & found[1.5]) / len(found[1.0]) <= 1


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], "vec_id long, embedding array<float>")
    assert collected(neighbours.nearest(df, F.col("vec_id") == 0)) == [(0, 1, 1, 0.0)]
    assert neighbours.nearest(df.limit(0), F.col("vec_id") == 0).count() == 0


def test_vectors_of_one_direction_tie(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 15)
    one = np.array([0.3, -0.7, 0.2])
    rows = [(i, (one * (1 + i * 0.37)).tolist()) for i in range(41)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = collected(neighbours.nearest(df, F.col("vec_id").isin(0, 3)))
    assert [r[2] for r in found] == [1, 2, 3, 4, 5, 0, 1, 2, 4, 5]


def test_many_directions_at_one_distance(monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF_VECTORS", 8)
    vectors = np.vstack([np.eye(60), -np.eye(60)])
    ids = np.arange(120)[::-1].copy()
    found = neighbours.search_shard(ids, vectors, np.array([500]), np.ones((1, 60)), 5, 1.0)
    assert found["vec_id"].tolist() == [60, 61, 62, 63, 64]
