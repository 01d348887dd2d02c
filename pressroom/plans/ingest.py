"""Ingest jobs: from crawled pages (or API responses) to the three sinks.

An ingest run validates first, materialises the accepted articles once in
the shared checkpoint folder (so the HTML scan is not repeated for each
sink), then writes bodies, catalog rows and rejects, and publishes the feed
last.  Sinks are partitioned by run id; rerunning a run id replaces its own
output and leaves every other run untouched.  A run without an id gets a new one.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom import schemas
from pressroom.functions.text import body_key, clean_content
from pressroom.operators import extract
from pressroom.operators import links as L
from pressroom.operators.catalog import CATALOG_COLUMNS, catalog_rows
from pressroom.operators.feed import decode_feed, feed_line, feed_records
from pressroom.operators.json_articles import articles_from_json
from pressroom.session import cut_lineage, scratch_dir
from pressroom.sinks import store
from pressroom.sources.tables import first_places, read_table, spread, successful_fetches, with_places


@dataclass(frozen=True)
class Store:
    """Where a run writes: one folder per sink under ``root``."""

    root: str

    @property
    def bodies(self) -> str:
        return f"{self.root.rstrip('/')}/bodies"

    @property
    def catalog(self) -> str:
        return f"{self.root.rstrip('/')}/catalog"

    @property
    def rejects(self) -> str:
        return f"{self.root.rstrip('/')}/rejects"

    @property
    def feed(self) -> str:
        return f"{self.root.rstrip('/')}/feed"


def store_article_rows(
    articles: DataFrame,
    target: Store,
    run_id: str,
    stored_at: dt.datetime | None = None,
    key: str = "page_id",
    base_path: str = "",
    key_names_body: bool = False,
) -> DataFrame:
    """Write bodies, catalog rows, rejects and the feed from one pass over ``articles``.

    ``articles`` has ``key``, domain, url, title, content and optionally
    date_published and reason: rows with a reason are rejects (without that
    column, the catalog limits decide).  Articles of equal url and content share
    a body, unless ``key_names_body``.  Returns the stored rows with ``key``, the
    catalog columns, body and feed, read from the materialised run.
    """
    spark = articles.sparkSession
    when = store.utc(stored_at) if stored_at else store.run_stored_at(spark, target.catalog, run_id)
    if "date_published" not in articles.columns:
        articles = articles.withColumn("date_published", F.lit(None).cast("string"))
    if "reason" not in articles.columns:
        limits = extract.reject_reason(F.col("domain"), F.col("url"), F.col("title"))
        articles = articles.withColumn("reason", limits)
    owner = F.concat_ws("/", F.lit(run_id), F.col(key)) if key_names_body else F.lit(run_id)
    good = F.col("reason").isNull()
    rows = cut_lineage(
        articles.select(
            key,
            "domain",
            "url",
            "title",
            "date_published",
            F.lit(when).cast("timestamp").alias("date_stored"),
            body_key(owner, F.col("url"), F.col("content"), base_path).alias("body_key"),
            F.when(good, clean_content(F.col("content"))).alias("body"),
            F.when(good, feed_line(F.col("content"), F.col("domain"), F.col("url"), F.col("title"))).alias("feed"),
            "reason",
        )
    )
    run = rows.filter(good).drop("reason")
    store.write_bodies(run, target.bodies, run_id)
    store.write_catalog(run, target.catalog, run_id)
    store.write_rejects(
        rows.filter(~good).select(F.col(key).cast("long").alias("id"), "url", "reason"), target.rejects, run_id
    )
    store.publish_feed(run.select(key, "feed"), target.feed, run_id, when, key)
    return run


def _crawl_tables(spark, base):
    seeds = read_table(spark, base, "start_urls").select("url")
    listings = read_table(spark, base, "listing_pages").select("listing_id", "url", "status", "html")
    pages = read_table(spark, base, "crawled_pages").select("page_id", "url", "fetched_at", "status", "html")
    return seeds, listings, pages


def crawl_articles(
    seeds: DataFrame, listings: DataFrame, pages: DataFrame, known: DataFrame | None = None
) -> DataFrame:
    """The pages reached from the seeds in one hop, as articles with the reason why
    one can't be stored.  Pages whose exact url is in ``known`` are not scanned."""
    reached = L.crawl_links(seeds, listings, pages).select("page_id").distinct()
    # Of the copies of a fetch, the first is read.
    placed = with_places(pages)
    chosen = first_places(placed.join(reached, "page_id", "left_semi").select("page_id", "_file", "_row"), "page_id")
    wanted = spread(successful_fetches(placed)).join(chosen, ["page_id", "_file", "_row"], "left_semi")
    if known is not None:
        wanted = wanted.join(known.select("url"), "url", "left_anti")
    return extract.judged_articles(wanted)


def ingest_articles(
    spark: SparkSession, base: str, out: str | None = None, run_id: str | None = None, stored_at=None
) -> DataFrame:
    """Crawl from the seeds one hop and store every article reached.

    Returns the run's catalog rows.
    """
    target = Store(out or scratch_dir(spark, "ingest"))
    articles = crawl_articles(*_crawl_tables(spark, base))
    run = store_article_rows(articles, target, run_id or store.new_run_id(), stored_at)
    return run.select(*CATALOG_COLUMNS)


def incremental_ingest(
    spark: SparkSession, base: str, out: str | None = None, run_id: str | None = None, stored_at=None
) -> DataFrame:
    """As ``ingest_articles``, but only articles whose exact url the catalog
    (stored catalog plus earlier runs in ``out``) lacks, each url once."""
    target = Store(out or scratch_dir(spark, "incremental"))
    run_id = run_id or store.new_run_id()
    # A retry of this run must not treat its own earlier rows as known.
    earlier = store.read_runs(spark, target.catalog, schemas.CATALOG).filter(F.col(store.RUN_COLUMN) != run_id)
    known = read_table(spark, base, "stored_articles").select("url").unionByName(earlier.select("url"))
    # A crawl reaches one page per address, so each url comes once.
    run = store_article_rows(crawl_articles(*_crawl_tables(spark, base), known), target, run_id, stored_at)
    return run.select(*CATALOG_COLUMNS)


def store_articles(
    spark: SparkSession, base: str, out: str | None = None, run_id: str | None = None, stored_at=None
) -> DataFrame:
    """Store every extracted article of the crawl in the three sinks.

    Returns page_id, url, body_key, body and feed per stored article.
    """
    target = Store(out or scratch_dir(spark, "store"))
    run_id = run_id or store.new_run_id()
    pages = read_table(spark, base, "crawled_pages").select("page_id", "url", "status", "html")
    run = store_article_rows(extract.extract_articles(pages), target, run_id, stored_at)
    return run.select("page_id", "url", "body_key", "body", "feed")


def json_article_ingest(
    spark: SparkSession, base: str, out: str | None = None, run_id: str | None = None, stored_at=None
) -> DataFrame:
    """Store articles delivered as JSON by site APIs like crawled ones.

    Responses with a field of the wrong type are rejected; responses without
    title or content are dropped; catalog limits apply as usual.
    """
    target = Store(out or scratch_dir(spark, "json-ingest"))
    run_id = run_id or store.new_run_id()
    parsed = articles_from_json(read_table(spark, base, "api_articles"))
    usable = parsed.filter("bad_field OR (title <> '' AND content <> '')")
    limits = extract.reject_reason(F.col("domain"), F.col("url"), F.col("title"))
    judged = usable.withColumn("reason", F.when(F.col("bad_field"), F.lit("bad_field")).otherwise(limits))
    run = store_article_rows(judged, target, run_id, stored_at, key="response_id", key_names_body=True)
    return run.select("response_id", *CATALOG_COLUMNS)


def write_catalog(spark: SparkSession, base: str, out: str | None = None, run_id: str | None = None, stored_at=None) -> DataFrame:
    """Append this run's catalog rows to the stored catalog and read the
    whole catalog back."""
    target = Store(out or scratch_dir(spark, "write-catalog"))
    run_id = run_id or store.new_run_id()
    pages = read_table(spark, base, "crawled_pages").select("page_id", "url", "status", "html")
    arts = extract.accepted_articles(extract.extract_articles(pages))
    when = store.utc(stored_at) if stored_at else store.run_stored_at(spark, target.catalog, run_id)
    store.write_catalog(catalog_rows(arts, run_id, F.lit(when)), target.catalog, run_id)
    return store.catalog_view(spark, read_table(spark, base, "stored_articles"), target.catalog)


def write_feed(spark: SparkSession, base: str, out: str | None = None, run_id: str | None = None) -> DataFrame:
    """Publish this run's feed records and read every new line back decoded."""
    target = Store(out or scratch_dir(spark, "write-feed"))
    run_id = run_id or store.new_run_id()
    pages = read_table(spark, base, "crawled_pages").select("page_id", "url", "status", "html")
    arts = extract.accepted_articles(extract.extract_articles(pages))
    lines = cut_lineage(feed_records(arts))
    files = store.publish_feed(lines, target.feed, run_id, dt.datetime.now(dt.timezone.utc))
    if not files:
        return spark.createDataFrame([], "content string, domain string, url string, title string")
    back = spark.read.text(files)
    return decode_feed(back, keep=()).select("content", "domain", "url", "title")


def merge_catalog(spark: SparkSession, base: str, out: str | None = None, run_id: str | None = None, stored_at=None) -> DataFrame:
    """Upsert this run's articles so each exact url keeps one row.

    A url of the run takes the run's row (of several, the latest fetch, ties
    to the larger page_id); other urls keep their latest stored row.  The
    merged table is written to ``<out>/merged/run_id=<run>``, so merging the
    same run again rewrites the same result.
    """
    root = out or scratch_dir(spark, "merge")
    run_id = run_id or store.new_run_id()
    pages = read_table(spark, base, "crawled_pages").select("page_id", "url", "fetched_at", "status", "html")
    arts = extract.accepted_articles(extract.extract_articles(pages, keep=("page_id", "fetched_at")))
    stored = read_table(spark, base, "stored_articles")
    latest = stored.groupBy("url").agg(
        F.max_by(F.struct(*CATALOG_COLUMNS), F.struct("date_stored", "article_id")).alias("_c")
    ).select("_c.*")
    when = store.utc(stored_at) if stored_at else store.merge_time(spark, f"{root.rstrip('/')}/merge_times", run_id)
    # Content turns into its key before rows are compared, so only narrow rows are grouped.
    keyed = arts.withColumn("body_key", body_key(F.lit(run_id), F.col("url"), F.col("content")))
    newest = F.max_by(F.struct("domain", "title", "body_key"), F.struct("fetched_at", "page_id"))
    run_rows = cut_lineage(
        keyed.groupBy("url")
        .agg(newest.alias("_a"))
        .select("url", "_a.*", F.lit(None).cast("string").alias("date_published"), F.lit(when).alias("date_stored"))
        .select(*CATALOG_COLUMNS)
    )
    kept = latest.join(run_rows.select("url"), "url", "left_anti")
    merged = kept.unionByName(run_rows)
    path = f"{root.rstrip('/')}/merged"
    store._write_run(merged, path, run_id)
    return spark.read.parquet(f"{path}/{store.RUN_COLUMN}={run_id}").select(*CATALOG_COLUMNS)


def _accepted(spark: SparkSession, base: str) -> DataFrame:
    pages = read_table(spark, base, "crawled_pages").select("page_id", "url", "status", "html")
    return extract.accepted_articles(extract.extract_articles(pages))


def article_catalog_rows(spark: SparkSession, base: str, run_id: str | None = None, stored_at=None) -> DataFrame:
    """The catalog rows of all storable articles, before any sink has them."""
    when = store.utc(stored_at or dt.datetime.now(dt.timezone.utc))
    return catalog_rows(_accepted(spark, base), run_id or store.new_run_id(), F.lit(when))


def article_feed_records(spark: SparkSession, base: str) -> DataFrame:
    """One JSON feed line for each storable article."""
    return feed_records(_accepted(spark, base))


def article_body_keys(spark: SparkSession, base: str, run_id: str | None = None, base_path: str = "") -> DataFrame:
    """The storage key of each article's body."""
    pages = read_table(spark, base, "crawled_pages").select("page_id", "url", "status", "html")
    key = body_key(F.lit(run_id or store.new_run_id()), F.col("url"), F.col("content"), base_path)
    return extract.extract_articles(pages).select("page_id", key.alias("body_key"))
