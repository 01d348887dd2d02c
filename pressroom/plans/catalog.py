"""Jobs over the stored catalog, stored bodies, the feed and API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.operators import catalog as C
from pressroom.operators import extract
from pressroom.operators import feed as FD
from pressroom.operators import words as W
from pressroom.operators.json_articles import articles_from_json as parse_json_articles
from pressroom.plans.articles import crawled_pages
from pressroom.sources.tables import read_table


def _catalog(spark, base):
    return read_table(spark, base, "stored_articles")


def _bodies(spark, base):
    return read_table(spark, base, "stored_bodies")


def _feed(spark, base):
    return read_table(spark, base, "feed_lines")


def catalog_duplicate_urls(spark: SparkSession, base: str) -> DataFrame:
    return C.catalog_duplicate_urls(_catalog(spark, base))


def latest_catalog_rows(spark: SparkSession, base: str) -> DataFrame:
    return C.latest_per_url(_catalog(spark, base))


def domain_article_counts(spark: SparkSession, base: str) -> DataFrame:
    return C.domain_article_counts(_catalog(spark, base))


def daily_stored_counts(spark: SparkSession, base: str) -> DataFrame:
    return C.daily_stored_counts(_catalog(spark, base))


def orphan_bodies(spark: SparkSession, base: str) -> DataFrame:
    return C.orphan_bodies(_bodies(spark, base), _catalog(spark, base))


def missing_bodies(spark: SparkSession, base: str) -> DataFrame:
    return C.missing_bodies(_catalog(spark, base), _bodies(spark, base))


def new_articles(spark: SparkSession, base: str) -> DataFrame:
    """Articles whose exact url the catalog lacks, one per url; pages of known urls
    are not scanned."""
    fetched = extract.fetched_pages(crawled_pages(spark, base))
    fresh = fetched.join(_catalog(spark, base).select("url"), "url", "left_anti")
    return C.first_per_url(extract.articles_of(fresh))


def decode_feed(spark: SparkSession, base: str) -> DataFrame:
    return FD.decode_feed(_feed(spark, base))


def feed_file_audit(spark: SparkSession, base: str) -> DataFrame:
    return FD.feed_file_audit(_feed(spark, base))


def feed_catalog_gaps(spark: SparkSession, base: str) -> DataFrame:
    return FD.feed_catalog_gaps(_feed(spark, base), _catalog(spark, base))


def feed_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Ranked words of every decodable feed record's content."""
    good = FD.decode_feed(_feed(spark, base)).filter(F.col("ok"))
    return W.ranked(W.word_count(good, "content"))


def line_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Ranked words of the raw feed lines, JSON syntax included."""
    return W.ranked(W.word_count(_feed(spark, base), "value"))


def articles_from_json(spark: SparkSession, base: str) -> DataFrame:
    return parse_json_articles(read_table(spark, base, "api_articles"))


# DuckDB SQL stating what the catalog and feed jobs return,
# over views named after the tables; the tests compare each job with it.
CATALOG_DUPLICATE_URLS_SQL = """
SELECT url, count(*) AS rows, min(date_stored) AS first_stored,
       max(date_stored) AS last_stored, count(DISTINCT title) AS titles
FROM stored_articles GROUP BY url HAVING count(*) > 1
"""

LATEST_CATALOG_ROWS_SQL = """
SELECT article_id, domain, url, title, date_published, date_stored, body_key
FROM (SELECT *, row_number() OVER (PARTITION BY url
                                   ORDER BY date_stored DESC, article_id DESC) AS rn
      FROM stored_articles)
WHERE rn = 1
"""

DOMAIN_ARTICLE_COUNTS_SQL = """
SELECT domain, count(*) AS articles, count(DISTINCT url) AS distinct_urls,
       min(date_stored) AS first_stored, max(date_stored) AS last_stored
FROM stored_articles GROUP BY domain
"""

DAILY_STORED_COUNTS_SQL = """
WITH firsts AS (SELECT url, min(date_stored) AS first_stored FROM stored_articles GROUP BY url),
     stored AS (SELECT CAST(timezone('UTC', date_stored) AS DATE) AS day, count(*) AS stored
                FROM stored_articles GROUP BY 1),
     fresh AS (SELECT CAST(timezone('UTC', first_stored) AS DATE) AS day, count(*) AS new_urls
               FROM firsts GROUP BY 1)
SELECT s.day, s.stored, coalesce(f.new_urls, 0) AS new_urls
FROM stored s LEFT JOIN fresh f USING (day)
"""

ORPHAN_BODIES_SQL = """
SELECT b.body_key, b.written_at, length(b.body) AS body_chars
FROM stored_bodies b
WHERE NOT EXISTS (SELECT 1 FROM stored_articles a WHERE a.body_key = b.body_key)
"""

MISSING_BODIES_SQL = """
SELECT a.article_id, a.url, a.body_key, a.date_stored
FROM stored_articles a
WHERE NOT EXISTS (SELECT 1 FROM stored_bodies b WHERE b.body_key = a.body_key)
"""

# Feed lines decoded with JSON types: ok when an object whose content is a string.
DECODE_FEED_SQL = """
WITH parsed AS (
  SELECT file_name, line_no, value,
         CASE WHEN json_valid(value) AND trim(value) <> '' THEN value::JSON END AS j
  FROM feed_lines
), typed AS (
  SELECT *, json_type(j) AS jt, json_type(j, '$.content') AS ct FROM parsed
), judged AS (
  SELECT *, CASE WHEN j IS NULL THEN 'not_json'
                 WHEN jt <> 'OBJECT' THEN 'not_object'
                 WHEN ct IS NULL OR ct = 'NULL' THEN 'no_content'
                 WHEN ct <> 'VARCHAR' THEN 'bad_content' END AS reason
  FROM typed
)
SELECT file_name, line_no, reason IS NULL AS ok, reason,
       CASE WHEN reason IS NULL THEN j->>'$.content' END AS content,
       CASE WHEN reason IS NULL AND json_type(j, '$.domain') = 'VARCHAR' THEN j->>'$.domain' END AS domain,
       CASE WHEN reason IS NULL AND json_type(j, '$.url') = 'VARCHAR' THEN j->>'$.url' END AS url,
       CASE WHEN reason IS NULL AND json_type(j, '$.title') = 'VARCHAR' THEN j->>'$.title' END AS title
FROM judged
"""

# Unicode white space trimmed from both ends of text before splitting at spaces.
_TRIM_WS = (
    "chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)"
    "||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)"
    "||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)"
    "||chr(8239)||chr(8287)||chr(12288)"
)

FEED_WORD_COUNT_SQL = f"""
WITH decoded AS ({DECODE_FEED_SQL})
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(trim(content, {_TRIM_WS}), ' ')) AS word
      FROM decoded WHERE ok)
GROUP BY word
"""

LINE_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(trim(value, {_TRIM_WS}), ' ')) AS word FROM feed_lines)
GROUP BY word
"""

FEED_FILE_AUDIT_SQL = f"""
WITH decoded AS ({DECODE_FEED_SQL}),
files AS (
  SELECT f.file_name, max(f.arrived_at) AS arrived_at, count(*) AS lines,
         count(*) FILTER (WHERE d.ok) AS accepted
  FROM feed_lines f JOIN decoded d USING (file_name, line_no)
  GROUP BY f.file_name
), named AS (
  SELECT *, regexp_extract(regexp_extract(file_name, '[^/]*$'), '(\\d{{8}}T\\d{{6}})', 1) AS stamp
  FROM files
)
SELECT file_name, arrived_at,
       CASE WHEN stamp <> '' THEN try_strptime(stamp, '%Y%m%dT%H%M%S') END AS named_at,
       CASE WHEN stamp <> '' THEN CAST(floor((epoch_us(arrived_at)
            - epoch_us(try_strptime(stamp, '%Y%m%dT%H%M%S'))) / 1000000) AS BIGINT) END AS lag_seconds,
       lines, accepted, lines - accepted AS rejected
FROM named
"""

FEED_CATALOG_GAPS_SQL = f"""
WITH decoded AS ({DECODE_FEED_SQL}),
feed AS (SELECT url, count(*) AS feed_records FROM decoded
         WHERE ok AND content <> '' AND url IS NOT NULL AND url <> '' GROUP BY url),
cat AS (SELECT url, count(*) AS catalog_rows FROM stored_articles GROUP BY url)
SELECT coalesce(feed.url, cat.url) AS url,
       CASE WHEN cat.url IS NULL THEN 'feed_only' ELSE 'catalog_only' END AS side,
       coalesce(feed_records, 0) AS feed_records, coalesce(catalog_rows, 0) AS catalog_rows
FROM feed FULL OUTER JOIN cat ON feed.url = cat.url
WHERE feed.url IS NULL OR cat.url IS NULL
"""

ARTICLES_FROM_JSON_SQL = """
WITH parsed AS (
  SELECT response_id, body::JSON AS j FROM api_articles
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
)
SELECT response_id,
       CASE WHEN json_type(j, '$.domain') = 'VARCHAR' THEN j->>'$.domain' END AS domain,
       CASE WHEN json_type(j, '$.url') = 'VARCHAR' THEN j->>'$.url' END AS url,
       CASE WHEN json_type(j, '$.title') = 'VARCHAR' THEN j->>'$.title' END AS title,
       CASE WHEN json_type(j, '$.content') = 'VARCHAR' THEN j->>'$.content' END AS content,
       CASE WHEN json_type(j, '$.date_published') = 'VARCHAR' THEN j->>'$.date_published' END AS date_published,
       coalesce(json_type(j, '$.domain') NOT IN ('VARCHAR', 'NULL'), false)
         OR coalesce(json_type(j, '$.url') NOT IN ('VARCHAR', 'NULL'), false)
         OR coalesce(json_type(j, '$.title') NOT IN ('VARCHAR', 'NULL'), false)
         OR coalesce(json_type(j, '$.content') NOT IN ('VARCHAR', 'NULL'), false)
         OR coalesce(json_type(j, '$.date_published') NOT IN ('VARCHAR', 'NULL'), false) AS bad_field
FROM parsed
"""
