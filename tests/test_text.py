"""Column functions against Python's standard library and worked examples."""

import textwrap
import time

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pressroom.functions import text


def apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()
    return [r.out for r in rows]


def test_url_domain_examples(spark):
    urls = [
        "https://WWW.Example.COM:8080/a",
        "http://u:p@a.example.com/x",
        "http://a_b.example.com/",
        "http://[::1]:80/",
        "item?id=1",
        "mailto:x@y.example",
        "http:///path",
    ]
    assert apply(spark, text.url_domain, urls) == [
        "www.example.com",
        "a.example.com",
        "a_b.example.com",
        "::1",
        None,
        None,
        None,
    ]


def test_url_key_examples(spark):
    urls = [
        "HTTPS://WWW.A.example/Path?b=2&a=1#frag",
        "https://www.a.example/Path?a=1&b=2",
        "http://a.example",
        "http://a.example/?",
        "http://User@A.example:81/x?utm_source=z",
    ]
    assert apply(spark, text.url_key, urls) == [
        "https://www.a.example/Path?a=1&b=2",
        "https://www.a.example/Path?a=1&b=2",
        "http://a.example/",
        "http://a.example/",
        "http://User@a.example:81/x?utm_source=z",
    ]
    keys = apply(spark, text.url_key, urls)
    assert apply(spark, text.url_key, keys) == keys


def test_strip_tags_example(spark):
    src = '<p>a</p><SCRIPT src="x">b()</script><pre>c</pre><frameset><meta/><presentation><linker>'
    assert apply(spark, text.strip_tags, [src]) == ["<p>a</p>b()c<frameset><presentation><linker>"]


def test_clean_content_examples(spark):
    assert apply(spark, text.clean_content, ["<article>a\n \n\n<script>b</script></article>"]) == [
        "<article>a\nb"
    ]
    assert apply(spark, text.clean_content, ['<form id="content"></form>']) == [""]
    assert apply(spark, text.escape_markup, ["<article>a<pre>b</pre>\n\n</article>"]) == ["&lt;article>ab\n"]


def test_dedent_examples(spark):
    assert apply(spark, text.dedent, ["  a\n    b", "a\r\n \r\nb", "\t a\n\t b\n \n"]) == [
        "a\n  b",
        "a\r\n \r\nb",
        "a\nb\n\n",
    ]


def test_dedent_is_linear_in_lines(spark):
    apply(spark, text.dedent, ["  a"])
    value = "\n".join(f"        line {i}" for i in range(20_000))
    began = time.monotonic()
    assert apply(spark, text.dedent, [value]) == [textwrap.dedent(value)]
    assert time.monotonic() - began < 5


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=" \t\r\nab ", max_size=12), min_size=1, max_size=6))
def test_dedent_matches_textwrap(spark, lines):
    value = "\n".join(lines)
    assert apply(spark, text.dedent, [value]) == [textwrap.dedent(value)]


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet=" \t\n  　ab", max_size=20))
def test_tokens_match_python_split(spark, value):
    assert apply(spark, text.tokens, [value]) == [value.strip().split(" ")]


def test_tokens_examples(spark):
    assert apply(spark, text.tokens, ["  a  b\nc\t ", " a A\n", ""]) == [
        ["a", "", "b\nc"],
        ["a", "A"],
        [""],
    ]


def test_url_slug_and_body_key(spark):
    assert apply(spark, text.url_slug, ["https://a.example/x/y?q=1#f"]) == ["https:__a.example_x_y?q=1#f.md"]
    df = spark.createDataFrame(
        [("r1", "u", "c"), ("r1", "u", "c"), ("r1", "u", "d"), ("r2", "u", "c")], "run string, url string, content string"
    )
    keys = [r.k for r in df.select(text.body_key(F.col("run"), F.col("url"), F.col("content"), "base").alias("k")).collect()]
    assert keys[0] == keys[1] and keys[0] != keys[2] and keys[0] != keys[3]
    assert keys[0].startswith("base/media/") and keys[0].endswith(".md")
