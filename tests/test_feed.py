"""Feed lines: decoding reasons on made-up lines, and encode/decode round trips."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pressroom.operators.feed import batch_start, decode_feed, feed_line, file_time
from pressroom.plans import catalog


def decode(spark, values):
    df = spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(values)], "file_name string, line_no int, value string")
    return [(r.ok, r.reason, r.content, r.url) for r in decode_feed(df).orderBy("line_no").collect()]


def test_reasons(spark):
    lines = [
        '{"content": "a b", "url": "u", "extra": 1}',
        '{bad',
        '{"url":"x"}',
        '{"content":null}',
        "",
        "   ",
        "[1, 2]",
        '{"content": 5}',
        '{"content": {"html": "x"}}',
        '{"content": "", "url": 7}',
        '{"content": "\\u00e9t\\u00e9"}',
    ]
    assert decode(spark, lines) == [
        (True, None, "a b", "u"),
        (False, "not_json", None, None),
        (False, "no_content", None, None),
        (False, "no_content", None, None),
        (False, "not_json", None, None),
        (False, "not_json", None, None),
        (False, "not_object", None, None),
        (False, "bad_content", None, None),
        (False, "bad_content", None, None),
        (True, None, "", None),
        (True, None, "été", None),
    ]


texts = st.one_of(st.none(), st.text(max_size=30))


@settings(max_examples=40, deadline=None)
@given(texts, texts, texts, texts)
def test_round_trip(spark, content, domain, url, title):
    df = spark.createDataFrame([(content, domain, url, title)], "content string, domain string, url string, title string")
    line = df.select(feed_line(F.col("content"), F.col("domain"), F.col("url"), F.col("title")).alias("value"))
    row = decode_feed(line.select(F.lit("f").alias("file_name"), F.lit(1).alias("line_no"), "value")).first()
    assert row.ok
    assert (row.content, row.domain, row.url, row.title) == tuple(v or "" for v in (content, domain, url, title))
    assert "\n" not in line.first().value


def test_batch_start_and_file_time(spark):
    df = spark.createDataFrame(
        [("hdfs:///x/feed/20260304T123657-ab-p00.json", "2026-03-04 12:37:01.5")],
        "file_name string, arrived string",
    ).select("file_name", F.to_timestamp("arrived").alias("arrived_at"))
    row = df.select(batch_start(F.col("arrived_at")).alias("b"), file_time(F.col("file_name")).alias("n")).first()
    # 12:37:00 is on the epoch-aligned 3-second grid, so 12:37:01.5 falls in it.
    assert str(row.b) == "2026-03-04 12:37:00" and str(row.n) == "2026-03-04 12:36:57"


def test_the_last_of_repeated_keys_counts(spark):
    assert decode(spark, ['{"content": "x", "content": "y"}']) == [(True, None, "y", None)]


def test_text_after_the_record_is_not_json(spark):
    good = '{"content": "x"}'
    rest = [" junk", ', {"content": "y"}', "]", "] junk", "],[", ",", ", 5", "}", "\x00"]
    rows = spark.createDataFrame([(good + r,) for r in rest] + [("",), ("][",), (None,)], "value string")
    assert {r["reason"] for r in decode_feed(rows, keep=()).collect()} == {"not_json"}
    assert decode(spark, [good + " \t", f" {good}"]) == [(True, None, "x", None)] * 2


def test_each_line_is_parsed_once(spark, sf01):
    for job in (catalog.decode_feed, catalog.feed_word_count, catalog.articles_from_json):
        plan = job(spark, sf01)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("parse_json") + plan.count("parseJson") == 1, plan
