"""Words of visible text, keywords and trends on hand-worked and random articles."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from pressroom.functions.html import text_words
from pressroom.operators import keywords

WORDS = {
    "<p>One <B class='x y'>two</B>two</p>": "one two two",
    "caf&eacute;s&nbsp;A&amp;B &#x4e2d;&#25991;": "cafés a b 中文",
    "a<!-- no -->b<script>no</script>c<STYLE>no</style >d": "a b c d",
    "x<noscript>y</noscript><iframe>z &eacute;</iframe>": "x y z eacute",
    "<textarea>&eacute;t&eacute; <b></textarea>": "été b",
    "3 < 4 and 5 <a href='>'>six": "3 4 and 5 six",
    "é snake_case ½ it's": "é snake case ½ it s",
    "end <script>never closed": "end",
    "cut <b title='never closed": "cut",
    "": "",
}


def test_words_of_visible_text(spark):
    rows = spark.createDataFrame([(i, e) for i, e in enumerate(WORDS)], "i int, e string")
    got = rows.select("i", text_words(F.col("e")).alias("w")).orderBy("i").collect()
    assert [" ".join(r["w"]) for r in got] == list(WORDS.values())


def test_keywords_by_hand(spark):
    articles = {1: "<p>sea sea SEA the the port", 2: "the port", 3: "the b a", 4: "<br>"}
    rows = spark.createDataFrame(list(articles.items()), "page_id long, content string")
    got = [tuple(r) for r in keywords.article_keywords(rows, 2).orderBy("page_id", "rank").collect()]
    once, port = round(math.log(4), 9), round(math.log(2), 9)
    assert got == [
        (1, "sea", 1, 3, round(3 * math.log(4), 9)),
        (1, "port", 2, 1, port),
        (2, "port", 1, 1, port),
        (2, "the", 2, 1, round(math.log(4 / 3), 9)),
        (3, "a", 1, 1, once),
        (3, "b", 2, 1, once),
    ]


def slow_trends(articles, k):
    held, total = defaultdict(Counter), Counter()
    for _, day, content in articles:
        total[day] += 1
        held[day].update(set(content.lower().split()))
    rows = {}
    for day in total:
        week = [day - dt.timedelta(i) for i in range(1, 8)]
        before = sum(total[d] for d in week)
        if not before:
            continue
        rises = []
        for word, n in held[day].items():
            earlier = sum(held[d][word] for d in week if d in held)
            rise = Fraction(n, total[day]) - Fraction(earlier, before)
            if rise > 0:
                rises.append((-rise, word, n, earlier))
        for rank, (rise, word, n, earlier) in enumerate(sorted(rises)[:k], 1):
            rows[day, word] = (rank, n, earlier, float(-rise))
    return rows


def test_trends_equal_a_slow_count(spark):
    rnd = random.Random(8)
    start = dt.date(2026, 2, 20)
    # Two gaps: one within a week, one longer than a week.
    days = [start + dt.timedelta(d) for d in (0, 1, 2, 5, 6, 20, 21, 28, 29)]
    articles = [(i, rnd.choice(days), " ".join(rnd.choice("aAbBcdefgh") for _ in range(rnd.randrange(5)))) for i in range(200)]
    rows = spark.createDataFrame(articles, "page_id long, day date, content string")
    got = {(r["day"], r["word"]): tuple(r)[2:] for r in keywords.trending_words(rows, 4).collect()}
    want = slow_trends(articles, 4)
    assert {k: v[:3] for k, v in got.items()} == {k: v[:3] for k, v in want.items()}
    assert {k: v[3] for k, v in got.items()} == pytest.approx({k: v[3] for k, v in want.items()})
    assert all(day not in (days[0], days[5]) for day, _ in got)
