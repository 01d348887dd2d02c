"""The article catalog: building rows, reading it back, and audits of what
earlier runs left behind (repeated URLs, orphan and missing bodies).

The catalog is append-only: every crawl adds rows, even for URLs it already
holds, so "current" views are computed, never stored in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressroom.functions.text import body_key, clean_content
from pressroom.operators.feed import decode_feed, usable_records
from pressroom.session import cut_lineage

CATALOG_COLUMNS = ("domain", "url", "title", "date_published", "date_stored", "body_key")


def catalog_rows(articles: DataFrame, run_id: str, stored_at: Column, base_path: str = "") -> DataFrame:
    """page_id plus the catalog columns: content replaced by its body key,
    every row of the run stamped with the same store time."""
    return articles.select(
        "page_id",
        "domain",
        "url",
        "title",
        F.lit(None).cast("string").alias("date_published"),
        stored_at.cast("timestamp").alias("date_stored"),
        body_key(F.lit(run_id), F.col("url"), F.col("content"), base_path).alias("body_key"),
    )


def latest_per_url(catalog: DataFrame) -> DataFrame:
    """For each exact url, the row with the latest date_stored (ties to the
    larger article_id); partial aggregation keeps hot URLs cheap."""
    cols = [c for c in catalog.columns]
    latest = F.max_by(F.struct(*cols), F.struct("date_stored", "article_id"))
    return catalog.groupBy("url").agg(latest.alias("_r")).select(*[F.col(f"_r.{c}").alias(c) for c in cols])


def catalog_duplicate_urls(catalog: DataFrame) -> DataFrame:
    """URLs stored more than once, with first and last store time and the
    number of distinct titles."""
    return (
        catalog.groupBy("url")
        .agg(
            F.count("*").alias("rows"),
            F.min("date_stored").alias("first_stored"),
            F.max("date_stored").alias("last_stored"),
            F.countDistinct("title").alias("titles"),
        )
        .filter(F.col("rows") > 1)
    )


def domain_article_counts(catalog: DataFrame) -> DataFrame:
    return catalog.groupBy("domain").agg(
        F.count("*").alias("articles"),
        F.countDistinct("url").alias("distinct_urls"),
        F.min("date_stored").alias("first_stored"),
        F.max("date_stored").alias("last_stored"),
    )


def utc_day(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def daily_stored_counts(catalog: DataFrame) -> DataFrame:
    """Rows stored per UTC day and how many URLs were stored for the first time."""
    stored = catalog.groupBy(utc_day(F.col("date_stored")).alias("day")).agg(F.count("*").alias("stored"))
    first = (
        catalog.groupBy("url")
        .agg(F.min("date_stored").alias("_first"))
        .groupBy(utc_day(F.col("_first")).alias("day"))
        .agg(F.count("*").alias("new_urls"))
    )
    return stored.join(first, "day", "left").select(
        "day", "stored", F.coalesce("new_urls", F.lit(0)).cast("long").alias("new_urls")
    )


def orphan_bodies(bodies: DataFrame, catalog: DataFrame) -> DataFrame:
    """Bodies no catalog row points to."""
    return bodies.join(catalog.select("body_key"), "body_key", "left_anti").select(
        "body_key", "written_at", F.length("body").cast("long").alias("body_chars")
    )


def missing_bodies(catalog: DataFrame, bodies: DataFrame) -> DataFrame:
    """Catalog rows whose body key names no stored body."""
    return catalog.join(bodies.select("body_key"), "body_key", "left_anti").select(
        "article_id", "url", "body_key", "date_stored"
    )


def first_per_url(articles: DataFrame) -> DataFrame:
    """One article per exact url: the one with the smallest page_id."""
    first = F.min(F.struct("page_id", "domain", "title"))
    return articles.groupBy("url").agg(first.alias("_a")).select(
        "url", "_a.page_id", "_a.domain", "_a.title"
    )


def body_repairs(catalog: DataFrame, bodies: DataFrame, lines: DataFrame) -> DataFrame:
    """body_key, state, body and written_at for every key of the catalog.

    A body that is stored is kept as it is.  A missing one is rebuilt from the
    latest usable feed record with the url of one of the key's catalog rows
    (``lines`` are feed lines; ties go to the larger file name, then the larger
    line number).  Without such a record it is lost.
    """
    keys = catalog.select("body_key").distinct()
    kept = keys.join(bodies, "body_key").select("body_key", F.lit("kept").alias("state"), "body", "written_at")
    gone = cut_lineage(catalog.join(bodies, "body_key", "left_anti").select("body_key", "url").distinct())
    records = usable_records(decode_feed(lines, keep=("file_name", "line_no", "arrived_at"))).join(gone, "url")
    latest = F.max_by("content", F.struct("arrived_at", "file_name", "line_no"))
    rebuilt = records.groupBy("body_key").agg(latest.alias("content"))
    others = gone.select("body_key").distinct().join(rebuilt, "body_key", "left")
    found = F.col("content").isNotNull()
    return kept.unionByName(
        others.select(
            "body_key",
            F.when(found, F.lit("rebuilt")).otherwise(F.lit("lost")).alias("state"),
            clean_content(F.col("content")).alias("body"),
            F.when(found, F.current_timestamp()).alias("written_at"),
        )
    )
