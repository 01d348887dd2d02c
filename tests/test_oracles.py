"""Jobs whose result SQL can state, compared with that SQL in DuckDB."""

import pytest

from pressroom.plans import articles, catalog
from tests.compare import assert_same, duck

CASES = [
    (catalog.catalog_duplicate_urls, catalog.CATALOG_DUPLICATE_URLS_SQL),
    (catalog.latest_catalog_rows, catalog.LATEST_CATALOG_ROWS_SQL),
    (catalog.domain_article_counts, catalog.DOMAIN_ARTICLE_COUNTS_SQL),
    (catalog.daily_stored_counts, catalog.DAILY_STORED_COUNTS_SQL),
    (catalog.orphan_bodies, catalog.ORPHAN_BODIES_SQL),
    (catalog.missing_bodies, catalog.MISSING_BODIES_SQL),
    (catalog.decode_feed, catalog.DECODE_FEED_SQL),
    (catalog.feed_word_count, catalog.FEED_WORD_COUNT_SQL),
    (catalog.line_word_count, catalog.LINE_WORD_COUNT_SQL),
    (catalog.feed_file_audit, catalog.FEED_FILE_AUDIT_SQL),
    (catalog.feed_catalog_gaps, catalog.FEED_CATALOG_GAPS_SQL),
    (catalog.articles_from_json, catalog.ARTICLES_FROM_JSON_SQL),
    (articles.url_domain, articles.URL_DOMAIN_SQL),
    (articles.canonical_urls, articles.CANONICAL_URLS_SQL),
    (articles.scan_pages, articles.SCAN_PAGES_SQL),
    (articles.crawl_status_summary, articles.CRAWL_STATUS_SUMMARY_SQL),
    (articles.latest_page_snapshot, articles.LATEST_PAGE_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, scale):
    import os

    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, base), duck(base), sql)
