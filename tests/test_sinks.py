"""Ingest sinks on made-up articles: retries replace, never duplicate; feed
files decode back."""

import datetime as dt
import os
import tempfile
import time

from pyspark.sql import functions as F

from pressroom.operators.feed import decode_feed
from pressroom.plans import ingest
from pressroom.plans.ingest import Store, store_article_rows


def test_store_run_is_idempotent(spark):
    root = tempfile.mkdtemp(prefix="pressroom-store-")
    target = Store(root)
    arts = spark.createDataFrame(
        [
            (1, "a.example", "http://a.example/1", "T1", "<article>x\n\n\n<pre>y</pre></article>"),
            (2, "a.example", "http://a.example/1", "T1", "<article>x\n\n\n<pre>y</pre></article>"),
            (3, None, "item?id=1", "T3", "<article>z</article>"),
            (4, "b.example", "http://b.example/é", "Té \"q\"", "<p>line\nbreak</p>"),
        ],
        "page_id long, domain string, url string, title string, content string",
    )
    when = dt.datetime(2026, 3, 2, 10, 0, 0)
    for _ in range(2):
        run = store_article_rows(arts, target, "run-1", when).collect()
    assert sorted(r.page_id for r in run) == [1, 2, 4]
    keys = {r.page_id: r.body_key for r in run}
    assert keys[1] == keys[2] and keys[1] != keys[4]
    catalog = spark.read.parquet(target.catalog)
    assert catalog.count() == 3
    assert catalog.select(F.countDistinct("date_stored")).first()[0] == 1
    bodies = {r.body_key: r.body for r in spark.read.parquet(target.bodies).collect()}
    assert bodies[keys[1]] == "<article>x\ny"
    rejects = spark.read.parquet(target.rejects).collect()
    assert [(r.id, r.reason) for r in rejects] == [(3, "domain_null")]
    names = [n for n in os.listdir(target.feed) if n.endswith(".json")]
    assert names and all(n.startswith("20260302T100000-run-1-") for n in names)
    lines = decode_feed(spark.read.text(target.feed), keep=()).collect()
    assert len(lines) == 3 and all(r.ok for r in lines)
    assert {(r.url, r.title) for r in lines} == {("http://a.example/1", "T1"), ("http://b.example/é", 'Té "q"')}
    assert any(r.content == "<p>line\nbreak</p>" for r in lines)


def test_runs_without_an_id_keep_each_other(spark, sf001, tmp_path):
    out = str(tmp_path / "store")
    first = ingest.write_catalog(spark, sf001, out).count()
    added = spark.read.parquet(f"{out}/catalog").count()
    assert added > 0 and ingest.write_catalog(spark, sf001, out).count() == first + added


def test_second_incremental_run_stores_nothing(spark, sf001, tmp_path):
    out = str(tmp_path / "store")
    ingest.incremental_ingest(spark, sf001, out).collect()
    stored = spark.read.parquet(f"{out}/catalog").count()
    assert ingest.incremental_ingest(spark, sf001, out).count() == 0
    assert spark.read.parquet(f"{out}/catalog").count() == stored


def test_merging_again_changes_nothing(spark, sf001, tmp_path):
    merged = [sorted(map(str, ingest.merge_catalog(spark, sf001, str(tmp_path), "run").collect())) for _ in range(2)]
    assert merged[0] == merged[1]


def test_feed_records_decode_to_the_articles_of_the_catalog(spark, sf001):
    lines = ingest.article_feed_records(spark, sf001).withColumnRenamed("feed", "value")
    decoded = decode_feed(lines, keep=("page_id",)).collect()
    rows = {r["page_id"]: r for r in ingest.article_catalog_rows(spark, sf001, "run").collect()}
    assert rows and all(r["ok"] for r in decoded) and len(decoded) == len(rows)
    assert all((r["url"], r["title"]) == (rows[r["page_id"]]["url"], rows[r["page_id"]]["title"]) for r in decoded)
