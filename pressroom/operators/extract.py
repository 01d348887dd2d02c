"""Article extraction: title, main-content candidates, the chosen content
element, and the catalog's acceptance rules.

One Arrow-batched scan per page yields the title and the candidate offsets;
choosing among candidates, cutting the content out of the page and every
filter are Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressroom.functions.html import page_parts
from pressroom.functions.text import url_domain
from pressroom.sources.tables import each_once, spread, successful_fetches

PICK_LAST_PAIR = "last_pair"
PICK_LONGEST = "longest"
# Longest value the catalog stores in domain, url and title (characters).
CATALOG_FIELD_LIMIT = 255


def fetched_pages(pages: DataFrame) -> DataFrame:
    """Successful fetches, each once, in enough partitions for the scan.  Joins
    that leave out pages belong between this and the scan."""
    return spread(successful_fetches(each_once(pages)))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Successful fetches with ``title`` and ``candidates`` added."""
    return parse_fetched(fetched_pages(pages))


def parse_fetched(fetched: DataFrame) -> DataFrame:
    """``fetched`` pages with ``title`` and ``candidates`` added."""
    return fetched.withColumn("_parts", page_parts(F.col("html"))).select(
        *[c for c in fetched.columns],
        F.col("_parts.title").alias("title"),
        F.col("_parts.candidates").alias("candidates"),
    )


def winning_matches(candidates: Column) -> Column:
    """The candidates of the highest-numbered rule that has any match: that of
    the last candidate, as they are sorted by rule."""
    return F.filter(candidates, lambda c: c["rule"] == F.get(candidates, F.size(candidates) - 1)["rule"])


def chosen_candidate(matches: Column, pick: str = PICK_LAST_PAIR) -> Column:
    """The match the extraction keeps among the winning rule's ``matches``
    (in start-tag order), or NULL when there is none.

    With ``last_pair`` one match is taken as is, and of several only the
    last two count: the longer wins, a tie goes to the earlier.  ``longest``
    takes the first longest match instead.
    """
    if pick == PICK_LONGEST:
        order = F.transform(matches, lambda c: F.struct(c["len"], -c["start"], c.alias("match")))
        return F.array_max(order)["match"]
    if pick != PICK_LAST_PAIR:
        raise ValueError(f"unknown pick {pick!r}")
    last = F.element_at(matches, -1)
    before = F.element_at(matches, -2)
    return (
        F.when(F.size(matches) == 0, F.lit(None))
        .when(F.size(matches) == 1, last)
        .when(before["len"] >= last["len"], before)
        .otherwise(last)
    )


def with_content(parsed: DataFrame, pick: str = PICK_LAST_PAIR) -> DataFrame:
    """Add ``rule`` and ``content`` (the chosen element's exact source span,
    '' when no rule matched)."""
    matched = parsed.withColumn("_matches", winning_matches(F.col("candidates")))
    chosen = matched.withColumn("_chosen", chosen_candidate(F.col("_matches"), pick))
    return (
        chosen.withColumn("rule", F.col("_chosen.rule"))
        .withColumn(
            "content",
            F.when(F.col("_chosen").isNull(), F.lit("")).otherwise(
                F.col("html").substr(F.col("_chosen.start"), F.col("_chosen.len"))
            ),
        )
        .drop("_chosen", "_matches")
    )


def once_per_page(rows: DataFrame, key: str = "page_id") -> DataFrame:
    """Drop the copies of a page that a stream brings again.

    Only the key is remembered in the state store, so state grows with the
    number of pages, not their text.  A batch holds each page once already.
    """
    return rows.dropDuplicates([key]) if rows.isStreaming else rows


def extract_title(pages: DataFrame) -> DataFrame:
    """page_id, title: the first title text with character references decoded,
    untrimmed; NULL without a title element or text."""
    return once_per_page(parse_pages(pages).select("page_id", "title"))


def content_candidates(pages: DataFrame) -> DataFrame:
    """One row per element matching a content rule: page_id, rule, pos, start, len."""
    return once_per_page(parse_pages(pages).select("page_id", F.inline("candidates")))


def select_content(pages: DataFrame, pick: str = PICK_LAST_PAIR) -> DataFrame:
    """page_id, rule, content: the main-content element of each page."""
    return once_per_page(with_content(parse_pages(pages), pick).select("page_id", "rule", "content"))


def articles_with_rule(pages: DataFrame, pick: str = PICK_LAST_PAIR) -> DataFrame:
    """Every successful fetch with title, rule and content, before filtering
    (each page_id once)."""
    return once_per_page(
        with_content(parse_pages(pages), pick).select(
            "page_id",
            url_domain(F.col("url")).alias("domain"),
            "url",
            "title",
            "rule",
            "content",
        )
    )


def extract_articles(pages: DataFrame, pick: str = PICK_LAST_PAIR, keep=("page_id",)) -> DataFrame:
    """Articles of crawled pages: page_id, domain, url, title, content,
    date_published (always NULL).  Pages without a title or with empty
    content are dropped.  ``keep`` names extra page columns to carry along."""
    return articles_of(fetched_pages(pages), pick, keep)


def articles_of(fetched: DataFrame, pick: str = PICK_LAST_PAIR, keep=("page_id",)) -> DataFrame:
    """As ``extract_articles``, of pages already reduced to those wanted."""
    extra = [c for c in keep if c != "page_id"]
    parsed = with_content(parse_fetched(fetched), pick)
    return once_per_page(
        parsed.filter(F.col("title").isNotNull() & (F.col("content") != "")).select(
            "page_id",
            url_domain(F.col("url")).alias("domain"),
            "url",
            "title",
            "content",
            F.lit(None).cast("string").alias("date_published"),
            *extra,
        )
    )


def reject_reason(domain: Column, url: Column, title: Column) -> Column:
    """Why the catalog refuses a row, or NULL: a NULL domain, else the first
    of domain, url, title longer than the field limit."""
    limit = CATALOG_FIELD_LIMIT
    return (
        F.when(domain.isNull(), F.lit("domain_null"))
        .when(F.length(domain) > limit, F.lit("domain_long"))
        .when(F.length(url) > limit, F.lit("url_long"))
        .when(F.length(title) > limit, F.lit("title_long"))
    )


def catalog_limits(articles: DataFrame) -> DataFrame:
    """page_id, accepted, reason for each article."""
    reason = reject_reason(F.col("domain"), F.col("url"), F.col("title"))
    return articles.select("page_id", reason.isNull().alias("accepted"), reason.alias("reason"))


def accepted_articles(articles: DataFrame) -> DataFrame:
    return articles.filter(reject_reason(F.col("domain"), F.col("url"), F.col("title")).isNull())


def page_rejection() -> Column:
    """Why a page with title and content is no storable article, or NULL."""
    return (
        F.when(F.col("title").isNull(), F.lit("no_title"))
        .when(F.col("content") == "", F.lit("no_content"))
        .otherwise(reject_reason(url_domain(F.col("url")), F.col("url"), F.col("title")))
    )


def judged_articles(fetched: DataFrame, pick: str = PICK_LAST_PAIR) -> DataFrame:
    """Every page of ``fetched``: page_id, domain, url, title, content, and
    the reason why it is no storable article, if so."""
    return once_per_page(
        with_content(parse_fetched(fetched), pick).select(
            "page_id", url_domain(F.col("url")).alias("domain"), "url", "title", "content", page_rejection().alias("reason")
        )
    )


def article_rejects(pages: DataFrame, pick: str = PICK_LAST_PAIR) -> DataFrame:
    """Every page_id that does not become a storable article, with the first
    reason: status, no_html, no_title, no_content, then the catalog limits."""
    base = each_once(pages.select("page_id", "url", "status", "html"))
    failed = base.filter(~F.col("status").between(200, 299) | F.col("html").isNull()).select(
        "page_id",
        "url",
        F.when(~F.col("status").between(200, 299), F.lit("status"))
        .otherwise(F.lit("no_html"))
        .alias("reason"),
    )
    parsed = with_content(parse_fetched(spread(successful_fetches(base))), pick).select(
        "page_id",
        "url",
        page_rejection().alias("reason"),
    )
    return failed.unionByName(parsed.filter(F.col("reason").isNotNull()))


def content_rule_usage(pages: DataFrame, pick: str = PICK_LAST_PAIR) -> DataFrame:
    """Per host and winning rule (NULL when nothing matched): pages and the
    mean character length of the chosen content."""
    chosen = articles_with_rule(pages, pick)
    return chosen.groupBy(F.col("domain").alias("host"), "rule").agg(
        F.count("*").alias("pages"),
        F.avg(F.length("content")).cast("double").alias("avg_len"),
    )
