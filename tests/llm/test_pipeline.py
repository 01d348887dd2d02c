import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
        assert docs.columns == columns, name
    assert before * 0.7 < docs.count() < before


def test_whole_run(spark, sf001):
    mix = corpus_pipeline.run(spark, sf001)
    row = mix.agg(F.sum("taken"), F.sum("size"), F.count("*"), F.count_distinct("doc_id")).first()
    assert row[2] == row[3] > 0 and row[0] > 0
    assert mix.filter(F.col("text").rlike("token = .[0-9a-f]{40}")).count() == 0


def test_odd_rows(spark, documents, sf001):
    rows = [(1, None), (2, ""), (3, "..."), (4, "A text with words.", "en", "a"), (5, "A text with words.", None, None), (4, "A text with words.", "en", "a")]
    docs = documents(rows).withColumns({c: F.lit("own") for c in ("score", "component_id", "size", "doc")})
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf001)
        assert {r["doc_id"] for r in docs.collect()} in ({4}, {4, 5}), name
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents([]), sf001).count() == 0
