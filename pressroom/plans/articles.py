"""Jobs over crawled article pages.

Each job takes a session and the folder holding the crawl tables
(``<base>/<table>.parquet``) and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pressroom.functions.html import text_passages
from pressroom.functions.text import clean_content as clean
from pressroom.functions.text import escape_markup as escape
from pressroom.functions.text import url_domain as domain_of
from pressroom.functions.text import url_key, url_slug as slug_of
from pressroom.operators import edits, extract, keywords, sketches, stories, syndication, words
from pressroom.operators.catalog import utc_day
from pressroom.session import cut_lineage, scratch_dir
from pressroom.sinks import store
from pressroom.sources.tables import read_table, scan_pages as scan, successful_fetches

PAGE_COLUMNS = ("page_id", "url", "fetched_at", "status", "html")


def crawled_pages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "crawled_pages").select(*PAGE_COLUMNS)


def articles(spark: SparkSession, base: str, **kw) -> DataFrame:
    return extract.extract_articles(crawled_pages(spark, base), **kw)


def scan_pages(spark: SparkSession, base: str) -> DataFrame:
    """Successful fetches with HTML, each page_id once."""
    return scan(crawled_pages(spark, base))


def extract_title(spark: SparkSession, base: str) -> DataFrame:
    return extract.extract_title(crawled_pages(spark, base))


def content_candidates(spark: SparkSession, base: str) -> DataFrame:
    return extract.content_candidates(crawled_pages(spark, base))


def select_content(spark: SparkSession, base: str, pick: str = extract.PICK_LAST_PAIR) -> DataFrame:
    return extract.select_content(crawled_pages(spark, base), pick)


def url_domain(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct crawled URL with its domain."""
    urls = read_table(spark, base, "crawled_pages").select("url").distinct()
    return urls.select("url", domain_of(F.col("url")).alias("domain"))


def canonical_urls(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct crawled URL with its canonical url_key."""
    urls = read_table(spark, base, "crawled_pages").select("url").distinct()
    return urls.select("url", url_key(F.col("url")).alias("url_key"))


def extract_articles(spark: SparkSession, base: str) -> DataFrame:
    return articles(spark, base)


def catalog_limits(spark: SparkSession, base: str) -> DataFrame:
    return extract.catalog_limits(articles(spark, base))


def article_rejects(spark: SparkSession, base: str, out: str | None = None, run_id: str | None = None) -> DataFrame:
    """Write every page that does not become a storable article to the rejects table
    at ``out``, with the reason, and return the run's rows."""
    found = cut_lineage(extract.article_rejects(crawled_pages(spark, base)))
    rows = found.select(F.col("page_id").alias("id"), "url", "reason")
    store.write_rejects(rows, out or scratch_dir(spark, "rejects"), run_id or store.new_run_id())
    return found


def content_rule_usage(spark: SparkSession, base: str) -> DataFrame:
    return extract.content_rule_usage(crawled_pages(spark, base))


def strip_tags(spark: SparkSession, base: str) -> DataFrame:
    from pressroom.functions.text import strip_tags as strip

    return articles(spark, base).select("page_id", strip(F.col("content")).alias("stripped"))


def dedent(spark: SparkSession, base: str) -> DataFrame:
    from pressroom.functions.text import dedent as dedent_text, strip_tags as strip

    return articles(spark, base).select(
        "page_id", dedent_text(strip(F.col("content"))).alias("dedented")
    )


def clean_content(spark: SparkSession, base: str) -> DataFrame:
    return articles(spark, base).select("page_id", clean(F.col("content")).alias("body"))


def escape_markup(spark: SparkSession, base: str) -> DataFrame:
    return articles(spark, base).select("page_id", escape(F.col("content")).alias("body"))


def url_slug(spark: SparkSession, base: str) -> DataFrame:
    return articles(spark, base).select("page_id", slug_of(F.col("url")).alias("slug"))


def tokenize(spark: SparkSession, base: str) -> DataFrame:
    return words.tokenize(articles(spark, base))


def word_count(spark: SparkSession, base: str) -> DataFrame:
    return words.word_count(articles(spark, base))


def page_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Words of the main content of all crawled article pages that the
    catalog accepts, most frequent first (ties by word)."""
    stored = extract.accepted_articles(articles(spark, base))
    return words.ranked(words.word_count(stored))


def rank_words(spark: SparkSession, base: str) -> DataFrame:
    return words.rank_words(words.word_count(articles(spark, base)))


def top_words(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    return words.top_words(words.word_count(articles(spark, base)), k)


def domain_word_count(spark: SparkSession, base: str) -> DataFrame:
    return words.domain_word_count(articles(spark, base))


def domain_top_words(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return words.domain_top_words(words.domain_word_count(articles(spark, base)), k)


def article_token_counts(spark: SparkSession, base: str) -> DataFrame:
    return words.article_token_counts(articles(spark, base))


def latest_page_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Newest successful fetch per canonical URL, with its fetch count.

    The newest fetch is found without the HTML, which then joins once.
    """
    pages = successful_fetches(crawled_pages(spark, base))
    fetches = pages.select("page_id", "url", "fetched_at").distinct()
    newest = F.max_by(F.struct("page_id", "url", "fetched_at"), F.struct("fetched_at", "page_id"))
    chosen = (
        fetches.groupBy(url_key(F.col("url")).alias("url_key"))
        .agg(newest.alias("_n"), F.count("*").alias("fetch_count"))
        .select("url_key", "_n.*", "fetch_count")
    )
    copies = pages.select("page_id", "html").join(chosen.select("page_id"), "page_id", "left_semi")
    html = copies.groupBy("page_id").agg(F.first("html").alias("html"))
    return chosen.join(html, "page_id").select("url_key", "page_id", "url", "fetched_at", "html", "fetch_count")


def crawl_status_summary(spark: SparkSession, base: str) -> DataFrame:
    """Fetches per host and HTTP status, with how many had HTML and how many
    distinct canonical URLs they cover."""
    pages = (
        read_table(spark, base, "crawled_pages")
        .select("page_id", "url", "status", (F.col("html").isNotNull() & (F.length("html") > 0)).alias("has_html"))
        .distinct()
    )
    return pages.groupBy(domain_of(F.col("url")).alias("host"), "status").agg(
        F.count("*").alias("fetches"),
        F.count(F.when(F.col("has_html"), True)).alias("with_html"),
        F.countDistinct(url_key(F.col("url"))).alias("distinct_urls"),
    )


def changed_articles(spark: SparkSession, base: str) -> DataFrame:
    """For each article after the first fetch of its canonical URL: whether
    its content differs from the fetch just before it."""
    arts = articles(spark, base, keep=("page_id", "fetched_at"))
    return successive_changes(arts)



def successive_changes(arts: DataFrame) -> DataFrame:
    """page_id, url_key, prev_page_id, fetched_at, changed for every article
    that has an earlier fetch (by fetched_at, then page_id) of its url_key.

    Content is compared through a SHA-256 digest plus its length, so no
    window carries page text.  The previous fetch is found in two levels:
    inside each (url_key, hour) slot with a window, and for the first fetch
    of a slot from the last fetch of the URL's previous non-empty slot, taken
    from a per-slot table with one row per URL and hour.
    """
    keyed = cut_lineage(arts.select(
        "page_id",
        url_key(F.col("url")).alias("url_key"),
        "fetched_at",
        F.date_trunc("hour", F.col("fetched_at")).alias("_slot"),
        F.struct(
            F.col("page_id").alias("page_id"),
            F.sha2(F.col("content"), 256).alias("digest"),
            F.length("content").alias("chars"),
        ).alias("_me"),
    ))
    in_slot = Window.partitionBy("url_key", "_slot").orderBy("fetched_at", "page_id")
    local = keyed.withColumn("_prev", F.lag("_me").over(in_slot))
    last_of_slot = keyed.groupBy("url_key", "_slot").agg(
        F.max_by("_me", F.struct("fetched_at", "page_id")).alias("_last")
    )
    across = Window.partitionBy("url_key").orderBy("_slot")
    carried = last_of_slot.select(
        "url_key", "_slot", F.lag("_last").over(across).alias("_carried")
    )
    resolved = local.join(carried, ["url_key", "_slot"], "left").withColumn(
        "_prev", F.coalesce(F.col("_prev"), F.col("_carried"))
    )
    changed = (F.col("_prev.digest") != F.col("_me.digest")) | (F.col("_prev.chars") != F.col("_me.chars"))
    return resolved.filter(F.col("_prev").isNotNull()).select(
        "page_id",
        "url_key",
        F.col("_prev.page_id").alias("prev_page_id"),
        "fetched_at",
        changed.alias("changed"),
    )


def duplicate_content(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned bodies shared by articles under at least two canonical URLs.

    Bodies are grouped by their SHA-256 digest and length instead of the
    text itself, so the shuffle moves fixed-size keys.
    """
    arts = articles(spark, base).select(
        "page_id", url_key(F.col("url")).alias("url_key"), clean(F.col("content")).alias("body")
    ).filter(F.col("body") != "")
    grouped = arts.groupBy(F.sha2("body", 256).alias("_digest"), F.length("body").alias("chars")).agg(
        F.min("page_id").alias("first_page_id"),
        F.countDistinct("page_id").alias("pages"),
        F.countDistinct("url_key").alias("url_keys"),
    )
    return grouped.filter(F.col("url_keys") >= 2).select(
        "first_page_id", "pages", "url_keys", F.col("chars").cast("long")
    )


def approx_top_words(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    return sketches.approx_top_words(words.words(articles(spark, base)), k)


def approx_distinct_words(spark: SparkSession, base: str) -> DataFrame:
    return sketches.approx_distinct_words(words.words(articles(spark, base), "content", "domain"))


def approx_token_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return sketches.approx_token_quantiles(words.article_token_counts(articles(spark, base), "domain"))


def story_clusters(spark: SparkSession, base: str, threshold: float = sketches.SIMILARITY_THRESHOLD) -> DataFrame:
    """The story of each article: syndicated, re-fetched and lightly edited copies
    count as one, also where only a chain of them leads from one to the other."""
    return stories.story_clusters(articles(spark, base).select("page_id", "content"), threshold)


def syndication_flow(spark: SparkSession, base: str) -> DataFrame:
    """Which sites publish stories first, which carry them later, and how much later."""
    fetches = read_table(spark, base, "crawled_pages").select("page_id", domain_of(F.col("url")).alias("domain"), "fetched_at")
    return syndication.syndication_flow(story_clusters(spark, base), fetches)


def article_edits(spark: SparkSession, base: str) -> DataFrame:
    """The passages that each re-fetched article gained or lost since the fetch
    before it."""
    found = articles(spark, base, keep=("page_id", "fetched_at"))
    texts = cut_lineage(found.select("page_id", "url", "fetched_at", text_passages(F.col("content")).alias("passages")))
    successions = successive_changes(texts.withColumn("content", F.array_join("passages", "\n")))
    return edits.passage_changes(texts, successions.filter("changed"))


def article_keywords(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The words of each article's visible text that set it apart from the others."""
    return keywords.article_keywords(articles(spark, base).select("page_id", "content"), k)


def trending_words(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """For each day, the words whose share of articles rose most against the week
    before."""
    dated = articles(spark, base, keep=("page_id", "fetched_at"))
    return keywords.trending_words(dated.select("page_id", utc_day(F.col("fetched_at")).alias("day"), "content"), k)


def near_duplicate_articles(spark: SparkSession, base: str) -> DataFrame:
    return sketches.near_duplicate_articles(articles(spark, base).select("page_id", "content"))


# DuckDB SQL stating the result of the jobs whose answer needs no HTML
# parsing, over views named after the tables; the tests compare each job with it.
_URL_PARTS_RE = (
    r"'(?s)^([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*@)?(\[[^\]]*\]|[^:/?#]*)(:[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?$'"
)


def _url_key_sql(col: str) -> str:
    def part(i: int) -> str:
        return f"regexp_extract({col}, {_URL_PARTS_RE}, {i})"

    return (
        f"CASE WHEN regexp_matches({col}, {_URL_PARTS_RE}) THEN "
        f"lower({part(1)}) || '://' || {part(2)} || lower({part(3)}) || {part(4)} || "
        f"CASE WHEN {part(5)} = '' THEN '/' ELSE {part(5)} END || "
        f"CASE WHEN length({part(6)}) > 1 THEN '?' || "
        f"array_to_string(list_sort(string_split(substr({part(6)}, 2), '&')), '&') ELSE '' END "
        f"ELSE {col} END"
    )


def _domain_sql(col: str) -> str:
    host = (
        f"lower(regexp_extract({col}, "
        r"'^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#]*@)?(\[[^\]]*\]|[^:/?#]*)', 1))"
    )
    return f"nullif(regexp_replace({host}, '^\\[(.*)\\]$', '\\1'), '')"


URL_DOMAIN_SQL = f"SELECT url, {_domain_sql('url')} AS domain FROM (SELECT DISTINCT url FROM crawled_pages)"

CANONICAL_URLS_SQL = f"SELECT url, {_url_key_sql('url')} AS url_key FROM (SELECT DISTINCT url FROM crawled_pages)"

SCAN_PAGES_SQL = """
SELECT DISTINCT page_id, url, fetched_at, html FROM crawled_pages
WHERE status BETWEEN 200 AND 299 AND html IS NOT NULL
"""

CRAWL_STATUS_SUMMARY_SQL = f"""
WITH pages AS (SELECT DISTINCT page_id, url, status,
                      html IS NOT NULL AND length(html) > 0 AS has_html FROM crawled_pages)
SELECT {_domain_sql('url')} AS host, status, count(*) AS fetches,
       count(*) FILTER (WHERE has_html) AS with_html,
       count(DISTINCT {_url_key_sql('url')}) AS distinct_urls
FROM pages GROUP BY 1, 2
"""

LATEST_PAGE_SNAPSHOT_SQL = f"""
WITH pages AS ({SCAN_PAGES_SQL}),
keyed AS (SELECT *, {_url_key_sql('url')} AS url_key FROM pages)
SELECT url_key, page_id, url, fetched_at, html, fetch_count
FROM (SELECT *, count(*) OVER (PARTITION BY url_key) AS fetch_count,
             row_number() OVER (PARTITION BY url_key ORDER BY fetched_at DESC, page_id DESC) AS rn
      FROM keyed)
WHERE rn = 1
"""
