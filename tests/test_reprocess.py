"""Stored articles made anew, on made-up stores."""

import datetime as dt
import random
from pressroom.operators.reprocess import latest_fetch

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def at(minutes):
    return START + dt.timedelta(minutes=minutes)


def test_latest_fetch_not_after_storing(spark):
    rnd = random.Random(7)
    stored = [(i, rnd.choice("abc"), rnd.randrange(0, 600, 10)) for i in range(150)]
    fetched = [(i, rnd.choice("ab"), rnd.randrange(100, 600, 10)) for i in range(150)]
    catalog = spark.createDataFrame([(i, u, at(m)) for i, u, m in stored], "article_id long, url string, date_stored timestamp")
    fetches = spark.createDataFrame([(i, u, at(m)) for i, u, m in fetched], "page_id long, url string, fetched_at timestamp")
    want = {i: max(((n, p) for p, v, n in fetched if v == u and n <= m), default=(0, None))[1] for i, u, m in stored}
    got = latest_fetch(catalog, fetches).collect()
    assert len(got) == len(stored) and {r["article_id"]: r["page_id"] for r in got} == want
