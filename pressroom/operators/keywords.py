"""What articles are about, from the words of their visible text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pressroom.functions.html import text_words
from pressroom.session import cut_lineage

# Days before a day that its words are compared with.
WEEK = 7


def article_words(articles: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns, page_id, word and occurrences, saved; one row with a NULL
    word for an article without words."""
    words = articles.select("page_id", *keep, text_words(F.col("content")).alias("_words"))
    each = words.select("page_id", *keep, F.explode_outer("_words").alias("word"))
    return cut_lineage(each.groupBy("page_id", *keep, "word").agg(F.count("*").alias("occurrences")))


def article_keywords(articles: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of each article with the highest score: page_id, word, rank,
    occurrences, score.

    The score is occurrences * ln(articles / articles that hold the word), to nine
    decimals; ties go to the smaller word in code point order.
    """
    counts = article_words(articles)
    total = counts.select(F.countDistinct("page_id")).first()[0]
    words = counts.filter("word IS NOT NULL")
    holders = words.groupBy("word").agg(F.count("*").alias("_holders"))
    score = F.round(F.col("occurrences") * F.log(F.lit(float(total)) / F.col("_holders")), 9)
    order = Window.partitionBy("page_id").orderBy(F.col("score").desc(), "word")
    ranked = words.join(holders, "word").withColumn("score", score).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select("page_id", "word", "rank", "occurrences", "score")


def trending_words(articles: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` words of each day whose share of articles rose most against the
    seven days before: day, word, rank, articles, articles_before, rise.

    ``articles`` has page_id, day and content.  Days whose week before holds no
    article are left out; so are words that don't rise.  Shares are compared as
    whole numbers, ties go to the smaller word in code point order.
    """
    pages = article_words(articles, "day")
    # One row for each day and word, where NULL stands for all articles of the day.
    counts = pages.filter("word IS NOT NULL").groupBy("day", "word").agg(F.count("*").alias("articles"))
    totals = pages.groupBy("day").agg(F.countDistinct("page_id").alias("articles"))
    counts, totals = cut_lineage(counts), cut_lineage(totals)
    week = _week_before(totals).withColumnRenamed("articles_before", "_all_before")
    days = totals.select("day", F.col("articles").alias("_all")).join(week, "day")

    rows = counts.join(F.broadcast(days), "day").join(_week_before(counts, "word"), ["day", "word"], "left")
    rows = rows.withColumn("articles_before", F.coalesce("articles_before", F.lit(0)).cast("long"))
    # The rise times both totals, which all words of a day share.
    whole = F.col("articles") * F.col("_all_before") - F.col("articles_before") * F.col("_all")
    order = Window.partitionBy("day").orderBy(F.col("_rise").desc(), "word")
    ranked = rows.withColumn("_rise", whole).filter("_rise > 0").withColumn("rank", F.row_number().over(order))
    rise = F.col("articles") / F.col("_all") - F.col("articles_before") / F.col("_all_before")
    return ranked.filter(F.col("rank") <= k).select(
        "day", "word", "rank", "articles", "articles_before", rise.alias("rise")
    )


def _week_before(counts: DataFrame, *keys: str) -> DataFrame:
    """articles_before of each day after one of ``counts``: the sum over the seven
    days before it."""
    later = F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", WEEK))).alias("day")
    return counts.select(later, *keys, "articles").groupBy("day", *keys).agg(F.sum("articles").alias("articles_before"))
