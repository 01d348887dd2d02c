"""Content selection, extraction filters and rejects on made-up pages."""

from pyspark.sql import functions as F

from pressroom.operators import extract


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, status int, html string")


def test_last_pair_and_longest(spark):
    a90 = "<article>" + "x" * 71 + "</article>"
    a10 = "<article>y</article>"
    a20 = "<article>" + "z" * 11 + "</article>"
    # Lengths 90, 20, 30: only the last two count, and the longer wins.
    assert (len(a90), len(a10), len(a20)) == (90, 20, 30)
    html = "<title>t</title>" + a90 + a10 + a20
    df = pages(spark, [(1, "http://h.example/a", 200, html)])
    last_pair = extract.select_content(df).collect()[0]
    assert last_pair.rule == 9 and last_pair.content == a20
    longest = extract.select_content(df, extract.PICK_LONGEST).collect()[0]
    assert longest.content == a90


def test_tie_goes_to_earlier_and_later_rule_wins(spark):
    html = '<title>t</title><div id="content">first</div><article>abc</article><article>xyz</article>'
    df = pages(spark, [(1, "http://h.example/a", 200, html)])
    row = extract.select_content(df).collect()[0]
    assert row.rule == 9 and row.content == "<article>abc</article>"


def test_articles_filters_and_reject_reasons(spark):
    long_title = "T" * 256
    rows = [
        (1, "http://ok.example/1", 200, "<title>a</title><article>x</article>"),
        (1, "http://ok.example/1", 200, "<title>a</title><article>x</article>"),
        (2, "http://ok.example/2", 404, "<title>a</title><article>x</article>"),
        (3, "http://ok.example/3", 200, None),
        (4, "http://ok.example/4", 200, "<article>x</article>"),
        (5, "http://ok.example/5", 200, "<title>a</title><section>x</section>"),
        (6, "item?id=6", 200, "<title>a</title><article>x</article>"),
        (7, "http://ok.example/7", 200, f"<title>{long_title}</title><article>x</article>"),
        (8, "http://ok.example/8", 200, ""),
    ]
    df = pages(spark, rows)
    arts = extract.extract_articles(df).collect()
    assert sorted(r.page_id for r in arts) == [1, 6, 7]
    assert [r.date_published for r in arts] == [None, None, None]
    reasons = {r.page_id: r.reason for r in extract.article_rejects(df).collect()}
    assert reasons == {
        2: "status",
        3: "no_html",
        4: "no_title",
        5: "no_content",
        6: "domain_null",
        7: "title_long",
        8: "no_title",
    }
    limits = {r.page_id: (r.accepted, r.reason) for r in extract.catalog_limits(extract.extract_articles(df)).collect()}
    assert limits == {1: (True, None), 6: (False, "domain_null"), 7: (False, "title_long")}


def test_content_is_exact_source_span(spark):
    html = '<title>t</title><div class="entry-content">\n  <p>a<b>b\n</div>\n<footer>f</footer>'
    df = pages(spark, [(1, "https://WWW.Ex.example:8080/x", 200, html)])
    row = extract.extract_articles(df).collect()[0]
    assert row.content == '<div class="entry-content">\n  <p>a<b>b\n</div>'
    assert row.domain == "www.ex.example"
    assert df.select(F.lit(1)).count() == 1
