"""Results of the article jobs that have no SQL, on made-up articles."""

import pytest

from pressroom.operators import extract, sketches, words
from pressroom.plans import articles, ingest
from pressroom.session import scratch_dir

PAGE = "page_id long, url string, fetched_at timestamp, status int, content_type string, html string"


@pytest.fixture
def crawl(spark):
    """A folder with a crawled_pages table."""

    def build(contents):
        rows = [
            (i, url, None, 200, None, None if content is None else f"<title>t</title>{content}")
            for i, (url, content) in enumerate(contents, 1)
        ]
        base = scratch_dir(spark, "crawl")
        spark.createDataFrame(rows, PAGE).write.parquet(f"{base}/crawled_pages.parquet")
        return base

    return build


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_duplicate_content_needs_two_addresses(spark, crawl):
    same, other = "<article>same</article>", "<article>other</article>"
    base = crawl([
        ("http://a.example/1", same),
        ("http://b.example/1", same),
        ("http://A.example/1#x", same),
        ("http://c.example/1", other),
        ("http://c.example/1#again", other),
    ])
    assert rows(articles.duplicate_content(spark, base)) == [(1, 3, 2, len("<article>same"))]


def test_content_rule_usage(spark, crawl):
    base = crawl([
        ("http://a.example/1", "<article>x</article>"),
        ("http://a.example/2", "<article>xyz</article>"),
        ("http://a.example/3", '<div id="content">x</div>'),
        ("http://b.example/1", "<p>no match</p>"),
    ])
    plain = len("<article></article>")
    found = {(r["host"], r["rule"]): (r["pages"], r["avg_len"]) for r in articles.content_rule_usage(spark, base).collect()}
    assert found == {
        ("a.example", 9): (2, plain + 2.0),
        ("a.example", 6): (1, len('<div id="content">x</div>')),
        ("b.example", None): (1, 0.0),
    }


def test_sketches_are_near_exact_counts(spark):
    texts = [(i, f"d{i % 2}", " ".join(f"w{k}" for k in range(i % 50 + 1))) for i in range(400)]
    arts = spark.createDataFrame(texts, "page_id long, domain string, content string")
    exact = {r["word"]: r["count"] for r in words.word_count(arts).collect()}
    top = {r["word"]: r["estimate"] for r in sketches.approx_top_words(words.words(arts), 10).collect()}
    assert top == {f"w{k}": exact[f"w{k}"] for k in range(10)}
    distinct = {r["domain"]: r["distinct_words"] for r in sketches.approx_distinct_words(words.words(arts, "content", "domain")).collect()}
    assert distinct == {"d0": 49, "d1": 50}
    lengths = words.article_token_counts(arts).join(arts.select("page_id", "domain"), "page_id")
    medians = {r["domain"]: r["value"] for r in sketches.approx_token_quantiles(lengths).filter("q = 0.5").collect()}
    assert abs(medians["d0"] - 25) <= 2 and abs(medians["d1"] - 26) <= 2


def test_ingest_stores_what_a_crawl_reaches(spark, sf001):
    stored = ingest.ingest_articles(spark, sf001)
    reached = ingest.crawl_articles(*ingest._crawl_tables(spark, sf001)).filter("reason IS NULL")
    assert stored.count() > 0
    assert rows(stored.select("domain", "url", "title")) == rows(reached.select("domain", "url", "title"))
    every = extract.extract_articles(articles.crawled_pages(spark, sf001))
    assert stored.select("url", "title").exceptAll(every.select("url", "title")).isEmpty()


def test_rejects_are_written(spark, crawl):
    base = crawl([("http://a.test/1", "<article>fine</article>"), ("http://a.test/2", None), ("http://a.test/3", "<p>nothing")])
    returned = rows(articles.article_rejects(spark, base, f"{base}/rejects", "run"))
    assert returned == [(2, "http://a.test/2", "no_html"), (3, "http://a.test/3", "no_content")]
    assert rows(spark.read.parquet(f"{base}/rejects").select("id", "url", "reason")) == returned
