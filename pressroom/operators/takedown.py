"""Finding everything that is held from given sites."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressroom.functions.text import url_domain
from pressroom.operators.feed import decoded, is_object, json_string_field, with_json

# Each table's name in reports, and what names a row of it.
STORES = {
    "crawled_pages": ("page", "page_id"),
    "listing_pages": ("listing", "listing_id"),
    "stored_articles": ("catalog", "article_id"),
    "stored_bodies": ("body", "body_key"),
    "feed_lines": ("feed", "concat(file_name, ':', line_no)"),
    "api_articles": ("api", "response_id"),
}


def marked(tables: dict[str, DataFrame], domains: Iterable[str]) -> dict[str, DataFrame]:
    """The tables of STORES with a column _gone, true for rows from ``domains``.

    Subdomains are other sites, and letter case doesn't matter.  Feed lines and
    responses go by the url and domain of their record; without a record, if they
    contain a domain.  Bodies go with the last catalog row that names them.
    """
    sites = sorted({d.lower() for d in domains})

    def listed(url: Column, domain: Column) -> Column:
        return F.coalesce(url_domain(url).isin(sites), F.lit(False)) | F.coalesce(F.lower(domain).isin(sites), F.lit(False))

    def record(text: str, is_record: Column, url: Column, domain: Column) -> Column:
        named = F.lit(False)
        for site in sites:
            named = named | F.coalesce(F.contains(F.lower(text), F.lit(site)), F.lit(False))
        return F.when(is_record, listed(url, domain)).otherwise(named)

    found = {n: tables[n].withColumn("_gone", listed(F.col("url"), F.lit(None))) for n in ("crawled_pages", "listing_pages")}
    catalog = tables["stored_articles"].withColumn("_gone", listed(F.col("url"), F.col("domain")))
    unnamed = catalog.groupBy("body_key").agg(F.bool_and("_gone").alias("_gone")).filter("_gone")
    bodies = tables["stored_bodies"].join(unnamed, "body_key", "left").withColumn("_gone", F.coalesce("_gone", F.lit(False)))
    lines = decoded(tables["feed_lines"]).withColumn("_gone", record("value", F.col("ok"), F.col("url"), F.col("domain")))
    parsed = F.col("_json")
    fields = [json_string_field(parsed, name) for name in ("url", "domain")]
    responses = with_json(tables["api_articles"], "body").withColumn("_gone", record("body", is_object(parsed), *fields))
    found |= {"stored_articles": catalog, "stored_bodies": bodies, "feed_lines": lines, "api_articles": responses}
    return {name: found[name].select(*tables[name].columns, "_gone") for name in STORES}


def removals(marks: dict[str, DataFrame]) -> DataFrame:
    """store and item of each row that ``marked`` found."""
    report = None
    for name, (store, item) in STORES.items():
        gone = marks[name].filter("_gone").select(F.lit(store).alias("store"), F.expr(item).cast("string").alias("item"))
        report = gone if report is None else report.unionByName(gone)
    return report.distinct()
