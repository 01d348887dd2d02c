"""Surplus copies of fetched pages are left out by their place in the files."""

import re

import pytest

from pressroom.plans import articles
from pressroom.session import scratch_dir
from pressroom.sources import tables

PAGE = "page_id long, url string, status int, html string"


@pytest.fixture
def copied(spark):
    """Pages in several files, every third stored twice, one of them many times."""
    rows = [(i, f"http://h.example/{i}", 200, f"<title>t</title><article>{i}</article>") for i in range(90)]
    path = scratch_dir(spark, "copied")
    spark.createDataFrame(rows + rows[::3] + rows[:1] * 50, PAGE).repartition(5).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("broadcast_places", [1_000_000, 1])
def test_each_page_comes_once(copied, monkeypatch, broadcast_places):
    monkeypatch.setattr(tables, "BROADCAST_PLACES", broadcast_places)
    found = tables.each_once(copied)
    assert found.columns == copied.columns
    assert sorted(r["page_id"] for r in found.collect()) == list(range(90))


def test_pages_of_other_origin_are_compared(spark):
    rows = [(1, "u", 200, "a"), (1, "u", 200, "a"), (2, "u", 200, "a")]
    assert tables.each_once(spark.createDataFrame(rows, PAGE)).count() == 2


def test_no_exchange_by_key_carries_page_texts(spark, sf01):
    for job in (articles.extract_articles, articles.scan_pages, articles.select_content):
        text = job(spark, sf01)._jdf.queryExecution().executedPlan().toString()
        exchanged = re.findall(r"Exchange (?:hash|range)partitioning\(([^\n]*)", text)
        assert not [x for x in exchanged if "html" in x or "content" in x], text
