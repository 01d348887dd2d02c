"""Edited passages and the flow of stories between sites, on made-up articles."""

import datetime as dt
import random
from collections import Counter, defaultdict
from statistics import median

from pyspark.sql import functions as F

from pressroom.functions.html import text_passages
from pressroom.operators import syndication
from pressroom.plans import articles
from pressroom.session import scratch_dir

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
PASSAGES = {
    "<p>One <b>t</b>wo<!-- no -->&amp; <a href='x>'>three</A></p>four": ["One two& three", "four"],
    "a\u00a0\u2003 b<br>\n<br/>c <script>no</script> d": ["a b", "c", "d"],
    "<p> </p><textarea>&lt;b> x</textarea><code>y</code>": ["<b> x", "y"],
    "": [],
}


def test_passages(spark):
    rows = spark.createDataFrame([(i, e) for i, e in enumerate(PASSAGES)], "i int, e string")
    got = rows.select("i", text_passages(F.col("e")).alias("p")).orderBy("i").collect()
    assert [r["p"] for r in got] == list(PASSAGES.values())


def test_edits_add_up(spark):
    """Random versions of pages: each row is a change of a count, and all changes of a
    URL lead from its first version to its last."""
    rnd = random.Random(5)
    versions = {(url, n): [rnd.choice("abcdef") for _ in range(rnd.randrange(1, 7))] for url in range(6) for n in range(5)}
    rows = [
        (url * 10 + n, f"http://x.test/{url}", START + dt.timedelta(minutes=50 * n), 200, f"<title>t</title><article><p>{'<p>'.join(v)}</article>")
        for (url, n), v in versions.items()
    ]
    base = scratch_dir(spark, "crawl")
    pages = spark.createDataFrame(rows + rows[:3], "page_id long, url string, fetched_at timestamp, status int, html string")
    pages.write.parquet(f"{base}/crawled_pages.parquet")
    got = {(r["page_id"], r["passage"]): (r["prev_page_id"], r["change"]) for r in articles.article_edits(spark, base).collect()}
    want = {}
    for (url, n), now in versions.items():
        if n:
            now, before = Counter(now), Counter(versions[url, n - 1])
            for p in now | before:
                if now[p] != before[p]:
                    want[url * 10 + n, p] = (url * 10 + n - 1, now[p] - before[p])
    assert got == want


def test_flow_between_sites(spark):
    rnd = random.Random(6)
    sites = ["a.test", "b.test", "c.test", None]
    rows = [(i, rnd.randrange(60), rnd.choice(sites), START + dt.timedelta(minutes=rnd.randrange(0, 600, 20))) for i in range(400)]
    table = spark.createDataFrame(rows, "page_id long, story_id long, domain string, fetched_at timestamp")
    got = syndication.syndication_flow(table.select("page_id", "story_id"), table.drop("story_id")).collect()
    entries = defaultdict(dict)
    for page, story, site, at in sorted(rows, key=lambda r: (r[3], r[0])):
        if site:
            entries[story].setdefault(site, at)
    lags = defaultdict(list)
    for entered in entries.values():
        (origin, first), *others = entered.items()
        for site, at in others:
            lags[origin, site].append((at - first).total_seconds() / 3600)
    assert {(r["origin"], r["follower"]): (r["stories"], round(r["median_hours"], 9)) for r in got} == {
        pair: (len(hours), round(median(hours), 9)) for pair, hours in lags.items()
    }
