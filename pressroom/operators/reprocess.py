"""Titles and bodies of stored articles, made anew from the pages they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pressroom.session import cut_lineage


def latest_fetch(catalog: DataFrame, fetches: DataFrame) -> DataFrame:
    """article_id and page_id of the last fetch of the row's exact url that is not
    later than its date_stored (ties: the larger page_id), NULL without one.

    ``catalog`` has article_id, url and date_stored; ``fetches`` has page_id, url and
    fetched_at.  Times are compared inside hours first and then from hour to hour, so
    a url with very many fetches is not sorted in one task.
    """
    stored = catalog.select("url", F.col("date_stored").alias("at"), "article_id", F.lit(None).cast("long").alias("page_id"))
    fetched = fetches.select("url", F.col("fetched_at").alias("at"), F.lit(None).cast("long").alias("article_id"), "page_id")
    events = stored.unionByName(fetched).withColumn("_hour", F.date_trunc("hour", "at"))
    # Of one moment, stored rows come last.
    until = Window.partitionBy("url", "_hour").orderBy("at", F.col("article_id").isNotNull(), "page_id")
    events = cut_lineage(events.withColumn("_same", F.last("page_id", ignorenulls=True).over(until)))
    last = F.max(F.when(F.col("page_id").isNotNull(), F.struct("at", "page_id")))["page_id"]
    hours = events.groupBy("url", "_hour").agg(last.alias("_last"))
    earlier = Window.partitionBy("url").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("url", "_hour", F.last("_last", ignorenulls=True).over(earlier).alias("_earlier"))
    found = events.filter("article_id IS NOT NULL").join(hours, ["url", "_hour"])
    return found.select("article_id", F.coalesce("_same", "_earlier").alias("page_id"))


def reprocessed(catalog: DataFrame, bodies: DataFrame, articles: DataFrame) -> DataFrame:
    """``catalog`` with page_id, and title and body as ``articles`` (page_id, url,
    fetched_at, title, body) now give them.

    Rows without a source keep their title and body.  changed tells whether either
    differs from what was stored; a body differs from a missing one.
    """
    sources = latest_fetch(catalog, articles)
    made = articles.select("page_id", F.col("title").alias("_title"), F.col("body").alias("_body"))
    old = catalog.join(bodies.select("body_key", F.col("body").alias("_stored")), "body_key", "left")
    rows = old.join(sources.join(made, "page_id"), "article_id", "left")
    has_source = F.col("page_id").isNotNull()
    title = F.when(has_source, F.col("_title")).otherwise(F.col("title"))
    body = F.when(has_source, F.col("_body")).otherwise(F.col("_stored"))
    same = title.eqNullSafe(F.col("title")) & body.eqNullSafe(F.col("_stored"))
    kept = [c for c in catalog.columns if c != "title"]
    return rows.select(*kept, "page_id", title.alias("title"), body.alias("body"), (~same).alias("changed"))
