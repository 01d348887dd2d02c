"""Extraction on the shared pages table, whose content element is a single
closed article, against a plain regular expression."""

import os

from pyspark.sql import functions as F

from pressroom.operators import extract, words


def test_article_span_and_word_totals(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    pages = spark.read.parquet(f"{base}/pages.parquet").select(
        "page_id", "url", F.lit(200).alias("status"), "html"
    )
    arts = extract.extract_articles(pages)
    expected = pages.select("page_id", F.regexp_extract("html", r"(?s)<article>.*</article>", 0).alias("want"))
    joined = arts.join(expected, "page_id", "full_outer")
    assert joined.filter(F.col("content").isNull() | (F.col("content") != F.col("want"))).count() == 0
    counts = words.word_count(arts)
    total, distinct = counts.agg(F.sum("count"), F.count("*")).first()
    assert (total, distinct) == (18977, 7441)
    assert counts.filter(F.col("word") == "the").first()["count"] == 486


def test_rule_variants(spark):
    """Each page's article is rewritten into one of fourteen shapes, chosen by
    page_id % 14; the expected content follows from how the row was built."""
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    pages = spark.read.parquet(f"{base}/pages.parquet")
    whole = F.regexp_extract("html", r"(?s)<article>.*</article>", 0)
    inner = F.regexp_extract("html", r"(?s)<article>(.*)</article>", 1)
    mod = F.col("page_id") % 14

    def wrap(open_tag, close_tag):
        return F.concat(F.lit(open_tag), inner, F.lit(close_tag))

    shapes = {
        0: wrap('<div class="discontent">', "</div>"),
        1: wrap('<div class="site-content">', "</div>"),
        2: wrap('<div class="content-main">', "</div>"),
        3: wrap('<div class="my-article">', "</div>"),
        4: wrap('<div id="content-main">', "</div>"),
        5: wrap('<div id="content">', "</div>"),
        6: wrap('<div id="site-content">', "</div>"),
        7: wrap('<div id="article">', "</div>"),
        9: F.concat(wrap('<div id="content">', "</div>"), F.lit("<article>x</article>")),
        10: F.concat(wrap("<article>", "</article>"), F.lit("<article>x</article><article>yy</article>")),
        11: F.concat(F.lit('<div id="content"><div>x</div>'), inner, F.lit("</div>")),
        12: wrap("<section>", "</section>"),
    }
    replacement = whole
    for value, shape in shapes.items():
        replacement = F.when(mod == value, shape).otherwise(replacement)
    expected = replacement
    expected = F.when(mod == 9, F.lit("<article>x</article>")).when(mod == 10, F.lit("<article>yy</article>")).otherwise(expected)
    variants = pages.select(
        "page_id",
        "url",
        F.lit(200).alias("status"),
        F.when(mod == 13, F.regexp_replace("html", r"(?s)<title>.*?</title>", ""))
        .otherwise(F.replace(F.col("html"), whole, replacement))
        .alias("html"),
        expected.alias("want"),
    )
    arts = extract.extract_articles(variants.drop("want"))
    assert arts.count() == 44
    got = arts.join(variants.select("page_id", "want"), "page_id")
    assert got.filter(F.col("content") != F.col("want")).count() == 0
    longest = extract.select_content(variants.drop("want").filter(mod == 10), extract.PICK_LONGEST)
    assert longest.join(pages.select("page_id", whole.alias("w")), "page_id").filter(F.col("content") != F.col("w")).count() == 0
