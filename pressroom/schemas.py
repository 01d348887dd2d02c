"""Declared schemas of the crawl tables and of the records the jobs produce.

Every read declares its schema; nothing is inferred.
"""

from pyspark.sql import types as T

S, L, I, TS, B = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType(), T.BooleanType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t) for n, t in fields])


START_URLS = _struct(("url", S), ("added_at", TS))
LISTING_PAGES = _struct(
    ("listing_id", L), ("url", S), ("fetched_at", TS), ("status", I), ("html", S)
)
CRAWLED_PAGES = _struct(
    ("page_id", L),
    ("url", S),
    ("fetched_at", TS),
    ("status", I),
    ("content_type", S),
    ("html", S),
)
FEED_LINES = _struct(("file_name", S), ("line_no", I), ("arrived_at", TS), ("value", S))
STORED_ARTICLES = _struct(
    ("article_id", L),
    ("domain", S),
    ("url", S),
    ("title", S),
    ("date_published", S),
    ("date_stored", TS),
    ("body_key", S),
)
STORED_BODIES = _struct(("body_key", S), ("body", S), ("written_at", TS))
API_ARTICLES = _struct(("response_id", L), ("url", S), ("fetched_at", TS), ("body", S))

TABLES = {
    "start_urls": START_URLS,
    "listing_pages": LISTING_PAGES,
    "crawled_pages": CRAWLED_PAGES,
    "feed_lines": FEED_LINES,
    "stored_articles": STORED_ARTICLES,
    "stored_bodies": STORED_BODIES,
    "api_articles": API_ARTICLES,
}

# A JSON feed record, as published for the word-count stream.
FEED_RECORD = _struct(("content", S), ("domain", S), ("url", S), ("title", S))
# A JSON article response of a site API.
JSON_ARTICLE = _struct(
    ("domain", S), ("url", S), ("title", S), ("content", S), ("date_published", S)
)
# Catalog rows as the catalog stores them (article_id is assigned by the store).
CATALOG = _struct(
    ("domain", S),
    ("url", S),
    ("title", S),
    ("date_published", S),
    ("date_stored", TS),
    ("body_key", S),
)
