"""Jobs scan each page's HTML once, and known or unreached pages not at all."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pressroom.functions import html
from pressroom.operators import extract
from pressroom.plans import articles, catalog, ingest
from pressroom.sources.tables import read_table, successful_fetches


@pytest.fixture
def scanned(spark, monkeypatch):
    """Counts the pages that pass through the HTML scan."""
    count = spark.sparkContext.accumulator(0)
    scan = html._page_parts

    def counted(pages: pd.Series) -> pd.DataFrame:
        count.add(len(pages))
        return scan(pages)

    monkeypatch.setattr(html, "_page_parts_udf", F.pandas_udf(counted, html.PAGE_PARTS).asNondeterministic())
    return count


def fetched(spark, base):
    """Successful fetches without the copies that the writer left."""
    return successful_fetches(read_table(spark, base, "crawled_pages")).dropDuplicates(["page_id"])


@pytest.mark.parametrize(
    "job", [ingest.store_articles, ingest.merge_catalog, ingest.write_feed, articles.changed_articles, articles.near_duplicate_articles]
)
def test_every_page_is_scanned_once(spark, sf001, scanned, job):
    job(spark, sf001).collect()
    assert scanned.value == fetched(spark, sf001).count()


def test_known_urls_are_not_scanned(spark, sf001, scanned):
    catalog.new_articles(spark, sf001).collect()
    known = read_table(spark, sf001, "stored_articles").select("url")
    assert scanned.value == fetched(spark, sf001).join(known, "url", "left_anti").count()


def test_planning_a_crawl_runs_no_job(spark, sf001):
    spark.sparkContext.setJobGroup("planning", "planning")
    try:
        ingest.crawl_articles(*ingest._crawl_tables(spark, sf001))
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("planning")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_equal_api_articles_have_bodies_of_their_own(spark, tmp_path):
    rows = [(i, "h", "http://h.example/", "t", "x", None) for i in (1, 2)]
    columns = "response_id long, domain string, url string, title string, content string, reason string"
    stored = ingest.store_article_rows(
        spark.createDataFrame(rows, columns), ingest.Store(str(tmp_path)), "run", key="response_id", key_names_body=True
    )
    assert stored.select("body_key").distinct().count() == 2


def test_many_matches_on_one_page(spark):
    page = "<title>t</title>" + "<article>a</article>" * 20_000 + "<article>long</article><article>b</article>"
    df = spark.createDataFrame([(1, "http://h.example/", 200, page)], "page_id long, url string, status int, html string")
    for pick in (extract.PICK_LAST_PAIR, extract.PICK_LONGEST):
        assert extract.select_content(df, pick).first()["content"] == "<article>long</article>"
